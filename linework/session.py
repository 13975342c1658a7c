"""Session defaults and shared scratch storage.

Jobs that must materialise intermediate results (written text files, versioned tables, stream
checkpoints) put them under the folder Spark is told to use for checkpoints,
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage, so it is read from the
session and never invented; only a local-mode session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job in this package is written against.  ANSI mode makes 64-bit overflow an
#: error instead of a silent wrap; AQE re-plans joins from runtime sizes (broadcast only when the
#: measured side is small) and splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Iterative jobs checkpoint every round; remove a round's files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "linework",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses the session's checkpoint directory or ``spark.checkpoint.dir``.  A local-mode session
    without either gets a fresh temporary folder (and it is registered as the checkpoint dir);
    a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linework-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into the scratch folder and read back, for results that are used again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_even_parts(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over four tasks a core, for rows that take far more work than their bytes show.

    Spark sizes tasks by bytes: too few would do that work, or a few more than there are cores.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism)
