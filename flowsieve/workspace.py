"""Where jobs keep the tables they write.

Jobs that must survive a restart or cut a long lineage write into a shared
folder: ``flowsieve.work.dir`` when the session sets it, else the folder the
cluster names in ``spark.checkpoint.dir``. On a local master with neither, a
fresh temporary folder is taken once per session and made the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "flowsieve.work.dir"
_CHECKPOINT_CONF = "spark.checkpoint.dir"


def _configured(spark: SparkSession) -> str | None:
    for source in (lambda: spark.conf.get(WORK_DIR_CONF, None),
                   lambda: spark.conf.get(_CHECKPOINT_CONF, None),
                   lambda: spark.sparkContext.getConf().get(_CHECKPOINT_CONF, None),
                   lambda: spark.sparkContext.getCheckpointDir()):
        value = source()
        if value:
            return value
    return None


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder of this session, creating one only on a local master."""
    root = _configured(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="flowsieve-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *identity: object) -> str:
    """A folder for ``job`` that is the same on every run with the same identity.

    The identity (input paths, parameters) is hashed so a restarted job finds the
    output of its earlier attempt, while a job over other inputs gets its own folder.
    """
    digest = hashlib.sha1(repr(identity).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/flowsieve/{job}/{digest}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder, and read it back.

    Like a checkpoint, this cuts the lineage, but ``df`` is computed once.
    """
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, through the Hadoop file system of the session."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def input_state(spark: SparkSession, root: str) -> str:
    """Digest of the names, sizes and modification times of all files under ``root``.

    It changes whenever a table gains, loses or replaces a file, so results that are
    stored under it are never taken for those of other data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()
