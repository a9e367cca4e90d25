"""Spark session settings and shared working folders.

``build_session`` gives a session tuned for the jobs in this package: adaptive
query execution (runtime broadcast decisions from measured sizes, skew-join
splitting, partition coalescing), UTC session time and Arrow transfer for the
few pandas-backed steps.  On a cluster, pass the cluster's own master and keep
its settings; nothing here assumes local mode.

``work_dir`` names a shared folder for job outputs, stream checkpoints and
lineage cuts.  It is derived from the cluster's ``spark.checkpoint.dir``.  Only
a local session may run without that setting: it then gets a fresh local
folder, registered as its checkpoint folder.  A cluster session without it is
an error, since a machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "demandcast",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally if missing."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="demandcast-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/demandcast/{job}/{uuid.uuid4().hex}"


def saved(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to a fresh folder and read back, for jobs that use it more than once."""
    path = f"{work_dir(frame.sparkSession, job)}/saved"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
