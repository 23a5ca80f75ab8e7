"""Insert-if-absent merges into a keyed Parquet table, one folder per batch.

Plain Parquet has no MERGE, so a keyed table is kept as one folder per committed batch.
Merging a batch writes, into ``batch=<name>``, its rows whose key no other committed
batch holds (a left anti join on the key column alone). A batch that was committed
before is skipped, and one that was cut short is written anew, so repeating a merge
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.workspace import path_exists


def committed_batches(spark: SparkSession, table: str) -> list[str]:
    """Folders of all batches whose write has been committed."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/batch=*")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])
    return [f for f in folders if path_exists(spark, f"{f}/_SUCCESS")]


def merge_batch(spark: SparkSession, table: str, rows: DataFrame, key: str, batch: str) -> DataFrame:
    """Insert the rows whose ``key`` is not in the table yet, once per ``batch``; return the table."""
    path = f"{table}/batch={batch}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        fresh = rows.dropDuplicates([key])
        if earlier := committed_batches(spark, table):
            existing = spark.read.schema(rows.schema).parquet(*earlier).select(key)
            fresh = fresh.join(existing, key, "left_anti")
        fresh.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(*committed_batches(spark, table))
