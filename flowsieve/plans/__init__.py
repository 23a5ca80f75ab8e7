"""Whole jobs over the project tables.

Every public job is a function of ``(spark, root)``: ``root`` is the folder
holding the tables as ``<name>.parquet``. Jobs that write (checkpointed
intermediates, exported files, restartable run stores) do so under the
session's ``spark.checkpoint.dir``.
"""
