"""Keyed upserts, idempotent appends and high-water marks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.latest import least_row_per_key
from emporium.operators.lookup import bounded_broadcast


def keyed_upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``delta`` plus rows of ``target`` whose key is not in ``delta``."""
    kept = target.join(delta.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def new_keys_only(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not stored, one per key (least other columns win).

    Stored rows always win over batch rows with the same key, so running the
    append again after writing its output yields nothing.

    The stored keys are first reduced to those of the batch, whose keys are sent
    to every task if a count shows them to be few.  So the stored table is
    scanned, but not shuffled.
    """
    one_per_key = least_row_per_key(batch, keys)
    known = stored.select(*keys).join(bounded_broadcast(batch.select(*keys)), list(keys), "left_semi")
    return one_per_key.join(known, list(keys), "left_anti")


def micros_of(instant: dt.datetime) -> int:
    """Microseconds since the epoch of an aware instant."""
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_literal(micros: int):
    """Timestamp literal from epoch microseconds, independent of any time zone."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def high_water_mark(target: DataFrame, column: str, empty: dt.datetime) -> int:
    """Greatest ``column`` of ``target`` in epoch microseconds; ``empty`` when there are no rows.

    Fixed as a literal so a later evaluation cannot see a changed target.
    """
    mark = target.agg(F.max(F.unix_micros(F.col(column)))).first()[0]
    return micros_of(empty) if mark is None else int(mark)


def at_or_after(df: DataFrame, column: str, mark_micros: int) -> DataFrame:
    return df.where(F.col(column) >= instant_literal(mark_micros))
