"""Small file-system helpers on the Hadoop FileSystem of the session.

They work for any URI the cluster can read (HDFS, object stores, local).
Outputs that can be computed again are replaced with Spark's overwrite mode;
those that later runs depend on are kept in versions. Nothing is removed here.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by a Spark job that finished (it holds _SUCCESS)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def new_version(path: str) -> str:
    """A new folder under ``path`` that sorts behind all earlier versions."""
    return f"{path.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, path: str, finished: str = "") -> str | None:
    """The last version under ``path`` that is complete.

    ``finished`` names the folder inside a version that its writer fills last.
    """
    versions = [f"{path.rstrip('/')}/{n}" for n in list_names(spark, path) if n.startswith("version-")]
    return next((v for v in reversed(versions) if is_complete(spark, f"{v}/{finished}")), None)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text document as a single-file folder, replacing it."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    if not is_complete(spark, path):
        return None
    rows = spark.read.text(path).collect()
    return "\n".join(r.value for r in rows)
