"""Session settings and shared storage locations the jobs rely on."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Ride keys hash the text of timestamps and date keys take the calendar date,
    both of which follow the session zone; the warehouse is defined in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Joins that run inside leave rows where they are if some of the join keys already place them.

    By default Spark shuffles both sides again unless all keys do.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder for staged tables and checkpoints.

    This is the folder the session names in ``spark.checkpoint.dir`` (or the
    one set through ``SparkContext.setCheckpointDir``). A session on one machine
    may go without and use the catalog's warehouse folder; on a cluster that
    could be a folder only the driver sees, so a missing setting is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def run_id() -> str:
    """A sortable identifier for one job run (UTC time plus a random suffix)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def now_micros() -> int:
    """The current instant in epoch microseconds."""
    return int(datetime.now(timezone.utc).timestamp() * 1_000_000)
