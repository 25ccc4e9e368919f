"""Buckets of a stored table: which one a row is in follows from its key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A table has a power of two of buckets, at least so many, and twice as many
# once their average exceeds two times this number of rows.
LEAST_BUCKETS = 8
ROWS_PER_BUCKET = 1_000_000


def key_text(parts: list[Column]) -> Column:
    """Typed key columns as one text, NULL parts distinct from all others."""
    return F.to_json(F.array(*[p.cast("string") for p in parts]))


def bucket_of(key: Column, buckets: int) -> Column:
    """The bucket of a key given as ``key_text``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def buckets_for(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET, present: int = LEAST_BUCKETS) -> int:
    """How many buckets a table of so many rows needs, if it has ``present`` ones."""
    while rows > 2 * rows_per_bucket * present:
        present *= 2
    return present
