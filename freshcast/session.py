"""Session helpers: a configured local session and the shared work folder for staged tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC week boundaries and adaptive execution (runtime broadcast
# decisions from measured sizes, partition coalescing and skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "freshcast",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults; cluster runs pass their own master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _context(spark: SparkSession):
    """The SparkContext of a classic session (None for a remote, Connect-style session)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables and streaming checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage that every executor
    can reach. Only when it is unset (a local run or a test) is a fresh local folder created and
    registered, so that ``DataFrame.checkpoint`` also works; a cluster session without it is an error,
    since its executors would each write to a disk of their own.
    """
    context = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if not configured:
        if context is None or not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="freshcast-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder path under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
