"""Profiles of whole tables: what every column holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE = ("table_name string, column_name string, row_count bigint, null_rows bigint, blank_rows bigint, "
           "distinct_values bigint, least_value string, greatest_value string, top_value string, top_rows bigint")


def _as_text(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.TimestampType):
        return F.date_format(field.name, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(field.name).cast("string")


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column: missing, blank and distinct values, the range and the most frequent value.

    All columns are counted at once: every row becomes (column, value) pairs,
    whose counts are combined before the shuffle.  The table is read once, and a
    value that fills a column costs one row per task.  Values compare by their
    type, text by code point.  A table without rows still has a row per column.
    """
    fields = df.schema.fields
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), _as_text(f).alias("value")) for i, f in enumerate(fields)]))
    counts = df.select(pairs.alias("pair")).groupBy("pair.at", "pair.value").agg(F.count("*").alias("n"))
    text = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
    others = sorted({f.dataType.simpleString() for f in fields} - {"string"})
    typed = [F.when(F.col("at").isin([i for i, f in enumerate(fields) if f.dataType.simpleString() == kind]),
                    F.col("value").try_cast(kind)) for kind in others]
    value = F.struct(*[c.alias(f"v{i}") for i, c in enumerate(typed)], F.col("value"))
    given = F.col("value").isNotNull()
    figures = counts.groupBy("at").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~given, F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("blank_rows"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(given, value)).alias("least"), F.max(F.when(given, value)).alias("greatest"),
        F.min(F.when(given, F.struct((-F.col("n")).alias("fewer"), value.alias("v")))).alias("top"))
    columns = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "at int, column_name string")
    none = F.lit(0).cast("long")
    return columns.join(figures, "at", "left").select(
        F.lit(name).alias("table_name"), "column_name", F.coalesce("row_count", none).alias("row_count"),
        F.coalesce("null_rows", none).alias("null_rows"),
        F.when(F.col("at").isin(text), F.coalesce("blank_rows", none)).alias("blank_rows"),
        F.coalesce("distinct_values", none).alias("distinct_values"),
        F.col("least.value").alias("least_value"), F.col("greatest.value").alias("greatest_value"),
        F.col("top.v.value").alias("top_value"), F.coalesce(-F.col("top.fewer"), none).alias("top_rows"))
