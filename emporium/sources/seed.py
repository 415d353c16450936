"""The country-to-region lookup (a seed maintained as a small CSV file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.schemas import COUNTRY_REGIONS
from emporium.sources.tables import conform_types


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV lookup with a header row, typed by the declared schema (no inference)."""
    return spark.read.csv(path, schema=COUNTRY_REGIONS, header=True, enforceSchema=False)


def seed_country_regions(lookup: DataFrame) -> DataFrame:
    """The lookup as published: every row unchanged, typed, repeats and nulls kept."""
    return conform_types(lookup, COUNTRY_REGIONS)
