"""Source readers with declared schemas (never inferred)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox import schemas


def read_zip_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported ZIP snapshot CSV (header ``zipcode,city,state``) as text.

    ZIP codes keep their leading zeros because every column is declared a string.
    """
    return spark.read.schema(schemas.ZIP_SNAPSHOT).option("header", True).csv(path)


@dataclass(frozen=True)
class SourceTables:
    """The input tables of one warehouse, stored as Parquet under ``folder``.

    Each table lives at ``{folder}/{name}.parquet``.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def trips(self) -> DataFrame:
        """The landing table of trip records (the only large input)."""
        return self.spark.read.schema(schemas.TRIPS).parquet(self.path("taxi_trips"))

    def zip_snapshot(self) -> DataFrame:
        """The exported ZIP-to-city snapshot, read with an all-text schema."""
        return self.spark.read.schema(schemas.ZIP_SNAPSHOT).parquet(self.path("zip_city_snapshot"))

    def zip_reference(self) -> DataFrame:
        """The current ZIP-to-city reference kept by the enrichment job."""
        return self.spark.read.schema(schemas.ZIP_CITY_REFERENCE).parquet(self.path("zip_city_reference"))

    def lookup_responses(self) -> DataFrame:
        """Raw responses of the ZIP lookup service, one row per request."""
        return self.spark.read.schema(schemas.LOOKUP_RESPONSES).parquet(self.path("zip_lookup_responses"))

    def control(self) -> DataFrame:
        """The load control table (high-water mark per process)."""
        return self.spark.read.schema(schemas.ETL_WATERMARK).parquet(self.path("etl_watermark"))
