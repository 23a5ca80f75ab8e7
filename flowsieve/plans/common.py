"""Helpers shared by the jobs: code-versioned job folders and run markers."""

from __future__ import annotations

import functools
import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession

from flowsieve.workspace import folder_bytes, input_state, job_dir, path_exists


@functools.cache
def code_digest() -> str:
    """Digest of this package's source, so stored results of older code are not reused."""
    h = hashlib.sha1()
    for p in sorted(pathlib.Path(__file__).resolve().parents[1].rglob("*.py")):
        h.update(p.read_bytes())
    return h.hexdigest()[:12]


def versioned_dir(spark: SparkSession, job: str, root: str, *identity: object) -> str:
    """A job folder tied to the files under ``root``, the job's parameters and the current code.

    For results that are derived anew from their input. Tables that grow over many runs
    belong in ``job_dir``, which outlives changes of input and code.
    """
    return job_dir(spark, job, code_digest(), root, input_state(spark, root), *identity)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


# Target input bytes per task for iterative MLlib fits over a written table.
FIT_PARTITION_BYTES = 64 << 20

# Fewest partitions a fit input is read into.
FIT_MIN_PARTITIONS = 8


def read_for_fitting(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a written table into partitions sized for repeated passes, the same for the same rows.

    Every pass of an iterative fit runs one task per partition. Rows are dealt by a hash of
    ``key`` and sorted by it, as forests draw their bootstrap samples partition by
    partition: a fit then depends neither on how the table was written nor on the cluster. The
    number of partitions is a power of two that follows the table's size, at least
    ``FIT_MIN_PARTITIONS``.
    """
    wanted = FIT_MIN_PARTITIONS
    while wanted * FIT_PARTITION_BYTES < folder_bytes(spark, path):
        wanted *= 2
    return spark.read.parquet(path).repartition(wanted, key).sortWithinPartitions(key)
