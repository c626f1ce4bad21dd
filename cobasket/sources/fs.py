"""Hadoop FileSystem access through the session's JVM, for any storage URI.

Spark's own writers do the data I/O; this module covers the few file-level
steps a DataFrame writer cannot: existence checks, renames for publishing, and
fresh scratch folders under the cluster's shared checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(hadoop_conf)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path``, e.g. ``file:/data/x``."""
    fs = _fs(spark, path)
    return fs.makeQualified(_path(spark, path)).toString()


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target``; False when the file system refuses."""
    return bool(_fs(spark, source).rename(_path(spark, source), _path(spark, target)))


def delete_own(spark: SparkSession, path: str) -> bool:
    """Recursively delete a folder this process created earlier in the same run."""
    return bool(_fs(spark, path).delete(_path(spark, path), True))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``."""
    statuses = _fs(spark, folder).listStatus(_path(spark, folder))
    return sorted(str(s.getPath().getName()) for s in statuses)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when it is unset: intermediate results of long jobs are written there
    so that they survive the loss of an executor, which a machine-local folder
    would not.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cobasket-{purpose}-{uuid.uuid4()}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a scratch folder and read back, so that steps that share it compute it once."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create the small file ``path`` holding ``text``; fails if it exists.

    The text is written under another name first, so a run that breaks off leaves no partial ``path``.
    """
    unfinished = f"{path}.{uuid.uuid4()}.unfinished"
    out = _fs(spark, path).create(_path(spark, unfinished), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if exists(spark, path) or not rename(spark, unfinished, path):
        delete_own(spark, unfinished)
        raise FileExistsError(f"file already exists: {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The whole content of the small file ``path`` as UTF-8 text."""
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return str(_jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
