"""Reading the corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.session import run_id, shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path no other run uses, in the folder that driver and executors share."""
    return f"{shared_folder(spark)}/{name}-{run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts lineage: losing an executor later costs a reread, not the work
    before it. The files stay, since the caller reads the result lazily.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
