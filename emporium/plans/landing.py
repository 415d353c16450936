"""Load files that arrive in a landing zone, each of them once.

The zone holds one folder per feed and landing month, with records as lines of
JSON: ``<zone>/<feed>/landing_month=<first day, or undated>/<file>``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium import schemas
from emporium.operators.upsert import new_keys_only
from emporium.session import cut_lineage

UNREADABLE = "unreadable"
TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
UNDATED_LAST = dt.date(9999, 12, 31)

LOADED_FILES = (T.StructType().add("file", T.StringType()).add("feed", T.StringType()).add("landing_month", T.DateType())
                .add("run_number", T.IntegerType()).add("rows_read", T.LongType()).add("rows_rejected", T.LongType())
                .add("rows_loaded", T.LongType()))
QUARANTINE = (T.StructType().add("file", T.StringType()).add("feed", T.StringType()).add("record", T.StringType())
              .add("reason", T.StringType()))


def _feed_schema(feed: str) -> T.StructType:
    table = schemas.FEED_TARGETS[feed]
    return schemas.RAW_EVENTS if table == "raw_events" else schemas.feed_schema(table)


def landed_files(warehouse, zone: str) -> list[str]:
    """Files of the zone, by their path below it."""
    return [f"{feed}/{month}/{name}" for feed in schemas.FEED_TARGETS for month in warehouse.children(f"{zone}/{feed}")
            if month.startswith("landing_month=") for name in warehouse.children(f"{zone}/{feed}/{month}") if name[0] not in "._"]


def read_records(spark, paths: list[str], feed: str) -> DataFrame:
    """A feed's records with their ``file``; an unreadable line has only its text, in ``unreadable``."""
    shape = T.StructType([*_feed_schema(feed).fields, T.StructField(UNREADABLE, T.StringType())])
    rows = spark.read.schema(shape).options(mode="PERMISSIVE", columnNameOfCorruptRecord=UNREADABLE, **TIMESTAMPS).json(paths)
    return rows.withColumn("file", F.regexp_extract("_metadata.file_path", r"([^/]+/landing_month=[^/]+/[^/]+)$", 1))


def load_landed(warehouse, zone: str, run_time: dt.datetime) -> DataFrame:
    """Append the records of all files that no earlier run loaded; return what is known of every file loaded so far.

    Lines that can't be read and records with a null go to the raw table
    ``landing_quarantine``, with their file.  Of the others, one per key not yet
    stored is appended: that of the earliest month, then the least.  The rows,
    the quarantine and the list of loaded files become visible together, so a
    run that stopped has no effect, and the next one loads the same files.
    """
    spark, zone = warehouse.spark, zone.rstrip("/")
    done = warehouse.read_raw("loaded_files", LOADED_FILES)
    files = [(f, f.split("/")[0]) for f in landed_files(warehouse, zone)]
    new = spark.createDataFrame(files, "file string, feed string").join(done, "file", "left_anti").collect()
    if not new:
        return done
    run_number = (done.agg(F.max("run_number")).first()[0] or 0) + 1
    attempt, parts = warehouse.new_attempt(f"landing-{run_number}"), []
    for feed, table in schemas.FEED_TARGETS.items():
        paths = [f"{zone}/{row.file}" for row in new if row.feed == feed]
        if paths:
            parts.append(_load_feed(warehouse, attempt, feed, table, paths, run_time))
    seen, rejected = (reduce(DataFrame.unionByName, frames) for frames in zip(*parts))
    warehouse.write_segment("landing_quarantine", attempt, rejected)
    warehouse.write_segment("loaded_files", attempt, seen.select(
        "file", "feed", _month(F.col("file")).alias("landing_month"), F.lit(run_number).alias("run_number"),
        "rows_read", "rows_rejected", "rows_loaded"))
    warehouse.commit(attempt, {"landing_run": run_number, "files": len(new)})
    return warehouse.read_raw("loaded_files", LOADED_FILES)


def _month(file):
    return F.try_to_date(F.regexp_extract(file, "landing_month=([^/]+)", 1), "yyyy-MM-dd")


def _load_feed(warehouse, attempt: str, feed: str, table: str, paths: list[str], run_time: dt.datetime):
    """Write a feed's new rows; return its figures per file and its rejected records."""
    columns, keys, stamp = _feed_schema(feed).names, schemas.RAW_KEYS[table], schemas.STAMPED_COLUMN.get(table)
    records = cut_lineage(read_records(warehouse.spark, paths, feed))
    faulty = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns], F.col(UNREADABLE).isNotNull())
    good = records.where(~faulty).select(*keys, F.coalesce(_month(F.col("file")), F.lit(UNDATED_LAST)).alias("landing_month"),
                                         *[c for c in columns if c not in keys], F.col("file").alias("landing_file"))
    chosen = new_keys_only(good, warehouse.read_raw(table, schemas.RAW_SCHEMAS[table]), keys)
    if stamp:
        chosen = chosen.withColumn(stamp, F.lit(run_time).cast("timestamp"))
    warehouse.write_segment(table, attempt, chosen.select(*schemas.RAW_SCHEMAS[table].names, "landing_file"))
    loaded = (warehouse.spark.read.parquet(warehouse.segment_path(table, attempt)).groupBy(F.col("landing_file").alias("file"))
              .agg(F.count("*").alias("rows_loaded")))
    found = records.groupBy("file").agg(F.count("*").alias("rows_read"), F.count_if(faulty).alias("rows_rejected"))
    rejected = records.where(faulty).select(
        "file", F.lit(feed).alias("feed"), F.coalesce(UNREADABLE, F.to_json(F.struct(*columns), TIMESTAMPS)).alias("record"),
        F.when(F.col(UNREADABLE).isNotNull(), "unreadable").otherwise("null value").alias("reason"))
    return found.join(loaded, "file", "left").withColumn("feed", F.lit(feed)).fillna(0, ["rows_loaded"]), rejected
