"""Where jobs keep state, and a few session-level defaults.

Jobs that store a model, a dictionary or a stream checkpoint need a folder that
every executor can reach. The folder is taken, in order, from:

1. the session setting ``spark.sparkrec.workspace``;
2. the session's checkpoint folder (``spark.checkpoint.dir``), which on a
   cluster names shared storage;
3. in local mode only, a stable folder under the system temporary directory.

On a cluster with neither setting the job fails instead of writing to a
machine-local folder.
"""

from __future__ import annotations

import hashlib
import math
import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.sparkrec.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _workspace_setting(spark: SparkSession) -> str:
    root = _conf(spark, WORKSPACE_CONF)
    if root:
        return root.rstrip("/")
    checkpoint = _conf(spark, CHECKPOINT_CONF)
    if checkpoint:
        return checkpoint.rstrip("/") + "/sparkrec"
    if is_local(spark):
        return os.path.join(tempfile.gettempdir(), "sparkrec-workspace")
    raise RuntimeError(
        "no shared folder for job state: set spark.checkpoint.dir or "
        f"{WORKSPACE_CONF} to a location every executor can reach"
    )


def workspace_root(spark: SparkSession) -> str:
    """The folder under which jobs keep their stored state."""
    root = _workspace_setting(spark)
    ensure_checkpoint_dir(spark)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a checkpoint folder when none is set.

    ``spark.checkpoint.dir`` is used when configured; otherwise a folder under
    the workspace (which on a cluster must itself be shared storage).
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = _conf(spark, CHECKPOINT_CONF)
    sc.setCheckpointDir(configured or _workspace_setting(spark) + "/checkpoints")


def tables_key(tables_root: str) -> str:
    """A short stable name for a folder of input tables."""
    normalized = os.path.abspath(tables_root) if "://" not in tables_root else tables_root
    return hashlib.sha1(normalized.rstrip("/").encode("utf-8")).hexdigest()[:12]


def state_dir(spark: SparkSession, tables_root: str, job: str) -> str:
    """The stored-state folder of one job over one set of input tables.

    State is kept per library version: restarts of the same code resume it,
    while a new version (whose parsing or coding may differ) starts afresh.
    """
    from sparkrec import __version__

    return f"{workspace_root(spark)}/v{__version__}/{tables_key(tables_root)}/{job}"


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))


def checkpointed(df):
    """Materialise ``df`` in the session's reliable checkpoint folder.

    Cuts the lineage so that later stages (and retries after a lost executor)
    read the stored rows instead of recomputing a random or costly plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def recommended_settings(total_cores: int, input_bytes: int, shuffled_fraction: float = 0.1) -> dict[str, str]:
    """Session settings sized for a cluster and an input size.

    Scan splits of 256 MB; shuffle partitions so that the shuffled share of
    the input (review jobs shuffle a few narrow columns) lands near 200 MB a
    partition, and never fewer than two per core. Adaptive execution may
    coalesce small partitions and split skewed join partitions on top of the
    salting the jobs already do. Checkpoint files are removed once unused.
    """
    target = 200 * 1024 * 1024
    shuffle = max(2 * total_cores, math.ceil(input_bytes * shuffled_fraction / target))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
