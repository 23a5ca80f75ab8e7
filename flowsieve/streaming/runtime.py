"""Sources, sinks and run helpers shared by the streaming jobs.

Streams read the Parquet files of a table folder as they arrive (the file
source keeps its progress in the query checkpoint). Queries run with the
``availableNow`` trigger: they process everything present, in as many
micro-batches as the source limits allow, and stop; running them again
resumes from the checkpoint and processes only new files.

Stateful operators keep their state in RocksDB, so state larger than memory
spills to local disk and is snapshotted into the checkpoint.

Sinks are either the exactly-once file sink, or ``foreachBatch`` writers that
put each micro-batch in its own ``batch_id=N`` folder with overwrite: a batch
replayed after a failure replaces its own output, so nothing is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowsieve.sources.tables import read_table
from flowsieve.workspace import is_folder, path_exists

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream over the files of table ``name`` in ``root``, with the table's schema.

    A table is a folder of part files, which may gain more, or a single file.
    """
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = f"{root.rstrip('/')}/{name}.parquet"
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_to_files(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append ``stream`` to a Parquet sink until the available input is processed."""
    use_rocksdb_state(stream.sparkSession)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    query.awaitTermination()


def batch_writer(base: str, tables: dict[str, Callable[[DataFrame], DataFrame]]):
    """A ``foreachBatch`` function writing each derived table to ``base/<name>/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, derive in tables.items():
                derive(batch).write.mode("overwrite").parquet(f"{base}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def run_foreach_batch(stream: DataFrame, writer, checkpoint: str, output_mode: str = "append") -> None:
    use_rocksdb_state(stream.sparkSession)
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(writer)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All ``batch_id=N`` folders of a ``foreachBatch`` table, with a ``batch_id`` column."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)
