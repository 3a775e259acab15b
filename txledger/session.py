"""Session helpers: a builder for command-line runs and the shared work folder."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "txledger", master: str | None = None) -> SparkSession:
    """A session with the settings every job relies on: UTC timestamps and
    adaptive execution (partition coalescing and skew-join splitting)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables,
    named by `spark.checkpoint.dir` (or set with setCheckpointDir).

    A session running in local mode with no such folder gets a fresh
    temporary one, as tests do; on a cluster the setting is required, since
    a machine-local folder is not visible to other executors."""
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="txledger-checkpoints-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/txledger/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and continue from the written
    copy (cuts lineage; survives the loss of executors, unlike a local
    checkpoint)."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
