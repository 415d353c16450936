"""Read the raw layer from a folder holding one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium import schemas


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, folder: str, name: str,
                       schema: T.StructType | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; cast to ``schema`` when given."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform_types(df, schema) if schema is not None else df


_DECLARED = {
    **schemas.RAW_SCHEMAS,
    "pipeline_runs": schemas.PIPELINE_RUNS,
    "country_regions": schemas.COUNTRY_REGIONS,
    **{feed: schemas.feed_schema(t) for feed, t in schemas.FEED_TARGETS.items() if t != "raw_events"},
    "event_feed": schemas.RAW_EVENTS,
}


class TableFolder:
    """Typed access to the raw tables, feeds, lookup and ledger of a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_parquet_table(self.spark, self.folder, name, _DECLARED.get(name))

    @property
    def raw_customers(self) -> DataFrame:
        return self.table("raw_customers")

    @property
    def raw_products(self) -> DataFrame:
        return self.table("raw_products")

    @property
    def raw_orders(self) -> DataFrame:
        return self.table("raw_orders")

    @property
    def raw_events(self) -> DataFrame:
        return self.table("raw_events")

    @property
    def country_regions(self) -> DataFrame:
        return self.table("country_regions")

    @property
    def pipeline_runs(self) -> DataFrame:
        return self.table("pipeline_runs")

    def feed(self, name: str) -> DataFrame:
        return self.table(name)
