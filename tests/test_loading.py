"""Loading details: the CSV seed and the null report of incoming batches."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from emporium import schemas
from emporium.plans.ingest import conform_batch
from emporium.sources.seed import read_seed_csv, seed_country_regions


def test_seed_csv_keeps_every_row_as_text(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "country_regions.csv")
    with open(path, "w") as f:
        # Made-up lookup rows: a repeated code, a padded code and a missing region.
        f.write("country_code,region\nBR,Latin America\nBR,Latin America\n us,North America\nPT,\n")
    rows = [tuple(r) for r in seed_country_regions(read_seed_csv(spark, path)).collect()]
    assert rows == [("BR", "Latin America"), ("BR", "Latin America"), (" us", "North America"), ("PT", None)]


def test_conform_batch_reports_each_null_once_per_distinct_row(spark):
    t = dt.datetime(2026, 5, 30, tzinfo=dt.timezone.utc)
    # Made-up order feed rows: one row repeated twice with a null status, one row with two nulls,
    # one complete row and one row with an empty (not null) status.
    orders = spark.createDataFrame([
        ("O1", "C1", "P1", t, 1, D("1.00"), D("0.00"), None, t),
        ("O1", "C1", "P1", t, 1, D("1.00"), D("0.00"), None, t),
        (None, "C2", "P2", t, None, D("2.00"), D("0.00"), "completed", t),
        ("O3", "C3", "P3", t, 1, D("3.00"), D("0.00"), "completed", t),
        ("O4", "C4", "P4", t, 1, D("4.00"), D("0.00"), "", t),
    ], schemas.feed_schema("raw_orders"))
    got = sorted((r.table_name, r.column_name, r.row_key, r.occurrences)
                 for r in conform_batch({"order_feed": orders}).collect())
    assert got == [("raw_orders", "order_id", None, 1), ("raw_orders", "quantity", None, 1),
                   ("raw_orders", "status", "O1", 2)]
