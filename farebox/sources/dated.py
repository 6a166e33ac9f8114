"""Warehouse tables with one partition per date, of which a write touches only its own.

The rows lie in a partitioned catalog table (``<name>_files``). Every write adds
its dates under a new version name; what readers see is a view that selects the
current version of each date, so all dates of a write appear at once. A list of
all partitions, current and replaced, is kept beside it as a small Parquet table
(one row per date and kept version: folder, rows, bytes, times). A write reads
that list and never lists, registers or counts the files of other dates.

Replaced partitions stay readable (``before``) until ``remove_replaced``.

A table that is built whole and refreshed by date later needs no folder per date
(``folders=False``): its writes are single folders, and the view leaves out the
rows of dates that a later write replaced. Building it anew drops those rows.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

if TYPE_CHECKING:
    from farebox.sources.warehouse import Warehouse

VERSION = "version"
# Ride keys are hex text, of which only an entropy coder saves half.
COMPRESSION = "zstd"
# Hive's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Stands for the partition of rows without a date in conditions; no date has this key.
NO_DATE = -1
LIST = "date_key int, version string, folder string, rows bigint, bytes bigint, added_at bigint, replaced_at bigint"


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Partition:
    """One date in one version; times are epoch microseconds."""

    date_key: int | None
    version: str
    folder: str
    rows: int
    bytes: int
    added_at: int
    replaced_at: int | None = None


def in_dates(key: Column, dates: Iterable[int | None]) -> Column:
    """Whether a date key is one of ``dates``, which may hold None."""
    dates = list(dates)
    known = key.isin([date for date in dates if date is not None])
    return known | key.isNull() if None in dates else known


class DatedTable:
    """One such table. ``key`` is the column of dates, ints like 20250131 or null."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType, key: str, folders: bool = True):
        self.wh, self.name, self.schema, self.key, self.folders = warehouse, name, schema, key, folders
        self.files = f"{warehouse.name(name)}_files"
        self._read: tuple[str, list[Partition]] | None = None

    # ------------------------------------------------------------ reading

    def properties(self) -> dict[str, str]:
        return {row["key"]: row["value"] for row in self.wh.spark.sql(f"SHOW TBLPROPERTIES {self.wh.name(self.name)}").collect()}

    def partitions(self) -> list[Partition]:
        """All partitions still kept: a row per date, and one per replaced version."""
        folder = self.properties().get("partitions")
        if not folder:
            return []
        if not self._read or self._read[0] != folder:
            self._read = folder, [Partition(*row) for row in self.wh.spark.read.schema(LIST).parquet(folder).collect()]
        return self._read[1]

    def current(self) -> list[Partition]:
        return [part for part in self.partitions() if part.replaced_at is None]

    def changed_since(self, state: str) -> set[int | None]:
        """Dates written since the table's ``partitions`` property was ``state``."""
        then = self.wh.spark.read.schema(LIST).parquet(state).where("replaced_at is null")
        return {date for date, _ in {(part.date_key, part.version) for part in self.current()} ^ {(row.date_key, row.version) for row in then.collect()}}

    def frame(self) -> DataFrame:
        """The current rows, without the column of dates."""
        return self.wh.spark.table(self.wh.name(self.name)).select(*self.schema.fieldNames())

    def rows(self) -> DataFrame:
        """The current rows with the column of dates."""
        return self.wh.spark.table(self.wh.name(self.name))

    def dates(self, keys: Iterable[int | None]) -> DataFrame:
        """The current rows of some dates, with the column of dates; reads no other dates' folders."""
        return self.rows().where(in_dates(F.col(self.key), keys))

    def before(self, moment: int) -> DataFrame:
        """The rows as they were before the first write at or after ``moment``."""
        kept = self.partitions()
        parts = [part for part in kept if part.added_at < moment and (part.replaced_at is None or part.replaced_at >= moment)]
        return self.wh.spark.table(self.files).where(self._condition(parts, kept)).select(*self.schema.fieldNames())

    def _condition(self, parts: list[Partition], kept: list[Partition]) -> str:
        """SQL that is true for the rows of ``parts`` alone, out of all partitions ``kept``."""
        sizes, wanted = Counter(part.version for part in kept), defaultdict(list)
        for part in parts:
            wanted[part.version].append(NO_DATE if part.date_key is None else part.date_key)
        whole = [quoted(version) for version, dates in wanted.items() if len(dates) == sizes[version]]
        terms = [f"{VERSION} IN ({', '.join(whole)})"] if whole else []
        for version, dates in wanted.items():
            if len(dates) < sizes[version]:
                listed = ", ".join(map(str, sorted(dates)))
                terms.append(f"({VERSION} = {quoted(version)} AND coalesce({self.key}, {NO_DATE}) IN ({listed}))")
        return " OR ".join(terms) or "false"

    # ------------------------------------------------------------ writing

    def create(self) -> None:
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in self.schema.fields)
        self.wh.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.files} ({columns}, `{self.key}` int, {VERSION} string) USING PARQUET"
            f" PARTITIONED BY ({f'{self.key}, ' if self.folders else ''}{VERSION}) LOCATION {quoted(self.wh.new_folder(self.name))}"
        )
        self._publish([])

    def _publish(self, parts: list[Partition]) -> None:
        """Write the list and switch the view to it: the moment at which a write takes effect."""
        folder = self.wh.new_folder(f"{self.name}_partitions")
        rows = F.from_json(F.lit(json.dumps([asdict(part) for part in parts])), f"array<struct<{LIST}>>")
        self.wh.spark.range(0, 1, 1, 1).select(F.inline(rows)).write.parquet(folder)
        self._read = folder, parts
        now = [part for part in parts if part.replaced_at is None]
        facts = {"partitions": folder, "rows": sum(part.rows for part in now), "bytes": sum(part.bytes for part in now)}
        properties = ", ".join(f"'{name}' = {quoted(str(value))}" for name, value in facts.items())
        columns = ", ".join(f"`{name}`" for name in [*self.schema.fieldNames(), self.key])
        self.wh.spark.sql(
            f"CREATE OR REPLACE VIEW {self.wh.name(self.name)} TBLPROPERTIES ({properties})"
            f" AS SELECT {columns} FROM {self.files} WHERE {self._condition(now, parts)}"
        )

    def _sizes(self, folder: str) -> dict[int | None, tuple[int, int]]:
        """Rows and bytes of each date in a folder just written (one row per date)."""
        files = self.wh.spark.read.schema(f"{self.key} int").parquet(folder)
        files = files.groupBy(self.key, "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("rows"))
        # A file of several dates counts for each by its rows.
        share = F.col("file_size") * F.col("rows") / F.sum("rows").over(Window.partitionBy("file_path"))
        sizes = files.withColumn("share", share).groupBy(self.key).agg(F.sum("rows"), F.round(F.sum("share")).cast("bigint"))
        return {row[0]: (row[1], row[2]) for row in sizes.collect()}

    def _specs(self, parts: Iterable[Partition]) -> dict[str, str]:
        """The catalog's partitions that hold ``parts``, with their folders."""
        dates = (f"{self.key}={'NULL' if part.date_key is None else part.date_key}, " if self.folders else "" for part in parts)
        return {f"PARTITION ({date}{VERSION}={quoted(part.version)})": part.folder for date, part in zip(dates, parts)}

    def replace(self, content: DataFrame, keys: Iterable[int | None] | None = None) -> None:
        """Replace the listed dates (all if None) with ``content``, all at once.

        ``content`` holds the complete new rows of exactly those dates, with the
        column of dates (it may read them). A date without rows ends empty.
        """
        keys = None if keys is None else set(keys)
        if keys == set():
            return
        folder = self.wh.new_folder(self.name)
        writer = content.select(*self.schema.fieldNames(), self.key).write
        (writer.partitionBy(self.key) if self.folders else writer).parquet(folder, compression=COMPRESSION)
        moment, parts = self.wh.now(), self.partitions()
        version = folder.rpartition("/")[2]
        added = []
        for key, size in self._sizes(folder).items():
            place = f"{folder}/{self.key}={NULL_PARTITION if key is None else key}" if self.folders else folder
            added.append(Partition(key, version, place, *size, moment))
        if added:
            specs = " ".join(f"{spec} LOCATION {quoted(place)}" for spec, place in self._specs(added).items())
            self.wh.spark.sql(f"ALTER TABLE {self.files} ADD {specs}")
        gone = {part for part in parts if part.replaced_at is None and (keys is None or part.date_key in keys)}
        self._publish([replace(part, replaced_at=moment) if part in gone else part for part in parts] + added)

    def remove_replaced(self, before: int) -> list[str]:
        """Forget partitions replaced before the given moment; returns their folders."""
        parts = self.partitions()
        expired = [part for part in parts if part.replaced_at is not None and part.replaced_at < before]
        if not self.folders:  # A folder goes when nothing in it is needed.
            used = {part.folder for part in parts if part not in expired}
            expired = [part for part in expired if part.folder not in used]
        if expired:
            specs = self._specs(expired)
            self.wh.spark.sql(f"ALTER TABLE {self.files} DROP IF EXISTS {', '.join(specs)}")
            self._publish([part for part in parts if part not in expired])
            return list(specs.values())
        return []
