"""The warehouse's tables in the Spark catalog, published atomically.

Every table is an external Parquet table of the session catalog whose files
live under the warehouse root. A write never touches the files a reader
sees: the new content goes to a fresh version folder and the catalog is
pointed at it afterwards, which is a single metadata operation.

* Unpartitioned tables (control table, reference, dimensions) are replaced
  whole: ``ALTER TABLE ... SET LOCATION`` swaps the version.
* The ride fact has one partition per ride date (the pickup date, or the dropoff
  date of a ride without pickup time), and the ride marts are kept by pickup date.
  A write replaces only the dates it touches; see ``farebox.sources.dated``.

Replaced versions stay readable (``before``) until ``remove_replaced`` is told
that nobody needs them any more.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox import schemas
from farebox.session import now_micros, run_id
from farebox.sources.dated import COMPRESSION, DatedTable, quoted

# The six tables every warehouse has, with their schemas.
TABLES: dict[str, StructType] = {
    "etl_watermark": schemas.ETL_WATERMARK,
    "zip_city_reference": schemas.ZIP_CITY_REFERENCE,
    "dim_city": schemas.DIM_CITY,
    "dim_zipcode": schemas.DIM_ZIPCODE,
    "dim_date": schemas.DIM_DATE,
    "fact_taxi_rides": schemas.FACT_TAXI_RIDES,
}
FACT = "fact_taxi_rides"
FACT_PARTITION = "ride_date_key"
# Columns by which the dimensions' rows are sorted, so that close values share files.
SORTED_BY = {
    "dim_date": ["date_key"],
    "dim_zipcode": ["zipcode", "city_key"],
    "dim_city": ["city_name", "state_code"],
}
# Table properties that name the replaced versions of an unpartitioned table.
REPLACED = "replaced."


def ride_date_key(pickup: Column, dropoff: Column) -> Column:
    """The fact partition of a ride with these date keys; null without either time."""
    return F.coalesce(pickup, dropoff)


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """The tables of one warehouse namespace, rooted at a shared folder.

    ``namespace`` is the catalog database; ``root`` the folder (visible to
    every executor) that holds the table files.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str):
        self.spark = spark
        self.namespace = namespace
        self.root = root.rstrip("/")
        self._run = run_id()
        self._versions = itertools.count()
        self._made: set[str] = set()
        self._staged: list[str] = []
        self._moment: int | None = None
        self.fact = DatedTable(self, FACT, TABLES[FACT], FACT_PARTITION)
        self._dated = {FACT: self.fact}

    # ------------------------------------------------------------ names

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def table(self, table: str) -> DataFrame:
        """The table's current content (with its declared column order)."""
        return self.spark.table(self.name(table)).select(*TABLES[table].fieldNames())

    def property(self, table: str, key: str) -> str | None:
        """One of a table's properties in the catalog."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return next((row["value"] for row in rows if row["key"] == key), None)

    def set_property(self, table: str, key: str, value: str) -> None:
        kind = "VIEW" if table in self._dated else "TABLE"
        self.spark.sql(f"ALTER {kind} {self.name(table)} SET TBLPROPERTIES ({quoted(key)} = {quoted(value)})")

    def dated(self, table: str, schema: StructType, key: str) -> DatedTable:
        """A further table that is refreshed by date, created if absent."""
        if table not in self._dated:
            self._dated[table] = DatedTable(self, table, schema, key, folders=False)
        if not self.exists(table):
            self._dated[table].create()
        return self._dated[table]

    def new_folder(self, table: str) -> str:
        """A folder under the root that no other write uses."""
        folder = f"{self.root}/{table}/v-{self._run}-{next(self._versions):04d}"
        self._made.add(folder)
        return folder

    # ------------------------------------------------------------ time

    def now(self) -> int:
        """The moment (epoch microseconds) that writes record."""
        return now_micros() if self._moment is None else self._moment

    @contextmanager
    def at(self, moment: int) -> Iterator[None]:
        """Writes inside record this moment instead of the current time."""
        before, self._moment = self._moment, moment
        try:
            yield
        finally:
            self._moment = before

    # ------------------------------------------------------------ setup

    def create(self) -> list[str]:
        """Create the namespace and any of the six tables that is absent.

        Existing tables and their rows are left alone. Returns the tables
        created by this call.
        """
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")
        created = []
        for table, schema in TABLES.items():
            if self.exists(table):
                continue
            if table == FACT:
                self.fact.create()
            else:
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_columns(schema)}) USING PARQUET"
                    f" LOCATION {quoted(self.new_folder(table))}"
                )
            created.append(table)
        return created

    # ------------------------------------------------------------ publishing

    def replace(self, table: str, content: DataFrame) -> None:
        """Replace an unpartitioned table's content atomically.

        ``content`` may read the table itself: it is written in full to a new
        folder before the catalog switches to it.
        """
        self.replace_together({table: content})

    def replace_together(self, contents: dict[str, DataFrame]) -> None:
        """Replace several unpartitioned tables, or none of them.

        All contents are written before the first table is switched. If a
        switch fails, the tables switched before it are switched back.
        """
        if FACT in contents:
            raise ValueError("the ride fact is published by date; use fact.replace")
        folders = {table: self.new_folder(table) for table in contents}
        for table, content in contents.items():
            rows = content.select(*TABLES[table].fieldNames())
            rows = rows.orderBy(*SORTED_BY[table]) if table in SORTED_BY else rows
            rows.write.mode("errorifexists").parquet(folders[table])
        before = {}
        try:
            for table, folder in folders.items():
                before[table] = self.location(table)
                self._switch(table, folder)
        except Exception:
            for table, folder in before.items():
                self._switch(table, folder)
            raise

    def location(self, table: str) -> str:
        """The folder that holds the table's current content."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        return rows.where(F.col("col_name") == "Location").select("data_type").first()[0]

    def _switch(self, table: str, folder: str) -> None:
        """Point a table at another folder and note the one it leaves."""
        note = f"'{REPLACED}{self.now():020d}.{next(self._versions):04d}' = {quoted(self.location(table))}"
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ({note})")
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {quoted(folder)}")
        self.spark.catalog.refreshTable(self.name(table))

    def publish(self, table: str, content: DataFrame) -> DataFrame:
        """Write a derived table (a mart) and point the catalog at it.

        The content goes to a fresh folder first; the table is created on
        first publication and switched to the new folder afterwards, so its
        readers never see a partial write. Returns the published table.
        """
        folder = self.new_folder(table)
        content.write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
        if self.exists(table):
            self._switch(table, folder)
        else:
            self.spark.sql(f"CREATE TABLE {self.name(table)} USING PARQUET LOCATION {quoted(folder)}")
        return self.spark.table(self.name(table))

    def stage(self, name: str, content: DataFrame) -> DataFrame:
        """Write ``content`` once to a fresh folder under the warehouse root and
        return a reader of the written files.

        Steps that all need one intermediate result read it from there instead
        of each recomputing it from the sources, and all see the same rows.
        ``unstage`` removes the folders staged through this object.
        """
        folder = f"{self.root}/_staged/{name}-{self._run}-{next(self._versions):04d}"
        content.write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
        self._staged.append(folder)
        return self.spark.read.schema(content.schema).parquet(folder)

    def unstage(self) -> None:
        """Remove the folders this object staged, and nothing else."""
        for folder in self._staged:
            self._delete(folder)
        self._staged.clear()

    def _path(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _delete(self, folder: str) -> None:
        files, path = self._path(folder)
        files.delete(path, True)

    def create_view(self, view: str, table: str, columns: Iterable[str]) -> DataFrame:
        """A catalog view selecting the given columns of a warehouse table."""
        cols = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS SELECT {cols} FROM {self.name(table)}")
        return self.spark.table(self.name(view))

    # ------------------------------------------------------------ old versions

    def _replaced(self, table: str) -> list[tuple[int, str, str]]:
        """Replaced versions of an unpartitioned table, oldest first: moment, property and folder."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return sorted((int(row["key"].split(".")[1]), row["key"], row["value"]) for row in rows if row["key"].startswith(REPLACED))

    def before(self, table: str, moment: int) -> DataFrame:
        """A table as it was before the first write at or after ``moment``."""
        if table in self._dated:
            return self._dated[table].before(moment)
        folder = next((folder for replaced, _, folder in self._replaced(table) if replaced >= moment), None)
        if folder is None:
            return self.table(table)
        files, path = self._path(folder)
        if not files.exists(path):  # A table created and never written.
            return self.spark.createDataFrame([], TABLES[table])
        return self.spark.read.schema(TABLES[table]).parquet(folder)

    def remove_replaced(self, before: int, tables: Iterable[str] = tuple(TABLES)) -> list[str]:
        """Forget the versions of tables that were replaced before the given moment.

        Their files are deleted if this object wrote them. Files of earlier
        runs are left to the storage's own retention rule; their folders are
        returned. Versions replaced later, and all current rows, stay.
        """
        expired = []
        for table in tables:
            if table in self._dated:
                expired += self._dated[table].remove_replaced(before)
                continue
            old = [(key, folder) for replaced, key, folder in self._replaced(table) if replaced < before]
            if old:
                self.spark.sql(f"ALTER TABLE {self.name(table)} UNSET TBLPROPERTIES ({', '.join(quoted(key) for key, _ in old)})")
                used = {self.location(table).rpartition("/")[2], *(folder.rpartition("/")[2] for _, _, folder in self._replaced(table))}
                expired += [folder for _, folder in old if folder.rpartition("/")[2] not in used]
        left = []
        for folder in expired:
            # A location reads back with its file system's prefix.
            own = next((made for made in self._made if folder.endswith(made) or f"{made}/" in folder), None)
            if own:
                self._delete(own + folder.partition(own)[2])
            else:
                left.append(folder)
        return left
