"""Session helpers: a configured session for command-line runs, and the shared
work folder taken from ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "lendscope",
    shuffle_partitions: int | None = None,
    initial_partitions: int | None = None,
) -> SparkSession:
    """A session with AQE (coalescing and skew-join splitting), UTC time and no UI.

    ``initial_partitions`` is the shuffle width AQE starts from before it
    coalesces small partitions; on a large input set it to about the input
    size over 128 MB, so that no shuffle partition outgrows executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if initial_partitions:
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or land tables write below it. It must be set: a
    machine-local default would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # A single-machine session: its own disk is the shared folder.
        path = tempfile.mkdtemp(prefix="lendscope-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def reusable(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared folder.

    For intermediate tables that a plan reads more than once (the account-day
    totals behind both the decile cuts and the rows they bucket): the large
    inputs are then scanned and aggregated once, and the lineage is cut, so a
    lost executor recomputes from the checkpoint instead of from the scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/lendscope/{job}/{uuid.uuid4().hex}"
