"""Seeded hash buckets for reproducible splits.

A row's bucket depends on its key alone, so split membership does not change
with partitioning, row order or re-execution, and the training set of a larger
ratio contains the training set of every smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def split_bucket(key: Column, seed: int = 7, buckets: int = BUCKETS) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as an integer, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def train_cutoff(train_pct: int, buckets: int = BUCKETS) -> int:
    """Buckets below this value are training rows for a ``train_pct`` split."""
    return round(buckets * train_pct / 100)
