"""Session helpers: a local session for command-line use and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the cluster names in
``spark.checkpoint.dir``, which must be a shared file system (HDFS, S3, a mounted volume) on a
cluster.  Only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "chargeatlas", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if a local session has none."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="chargeatlas-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` under the checkpoint folder, one per set of inputs.

    Rerunning a job on the same inputs reuses (and replaces) the same folder.
    """
    tag = hashlib.sha1("\0".join(os.path.abspath(i) if "://" not in i else i for i in inputs).encode()).hexdigest()[:12]
    return join_path(checkpoint_root(spark), "chargeatlas", job, tag)


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def scratch_path(df: DataFrame, name: str) -> str:
    """A new folder for this run under the session's shared checkpoint folder."""
    return join_path(checkpoint_root(df.sparkSession), "chargeatlas", "scratch", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    This cuts the lineage, so a lost executor costs a reread and not a recomputation. Spark also plans with
    the stored size. A checkpoint keeps the size estimated for the plan before it, which loops multiply up.
    """
    path = scratch_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
