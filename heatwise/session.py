"""Session settings and the shared folder used to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Partitions (``event_group``) that the events of a written table are spread over.
EVENT_GROUPS = 32


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "heatwise") -> SparkSession:
    """A local session for tests and single-machine runs."""
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if package_root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([package_root] + [p for p in paths if p])
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor can reach;
    only a local session, where driver and executors are one process, falls back to a
    temporary folder.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not current:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        current = tempfile.mkdtemp(prefix="heatwise-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(current)
    # Spark appends a folder of its own to the configured one; callers get the one in use.
    return context.getCheckpointDir() or current


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so retries do not recompute its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared checkpoint folder for one run's tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def run_concurrently(actions: dict[str, Callable[[], object]], max_jobs: int = 4) -> dict[str, object]:
    """Run independent Spark actions (typically table writes) as concurrent jobs.

    The scheduler interleaves their tasks, so one job's fixed costs (file commits,
    a short final stage) overlap with the others' work instead of adding up.  Every
    action runs to its end; the first failure is then raised.
    """
    if not actions:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(actions))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
    return {name: future.result() for name, future in futures.items()}


def partitioned_write(df: DataFrame, path: str, *columns: str) -> Callable[[], None]:
    """A parquet write of ``df`` partitioned by event (within ``columns``, if given), to run later.

    An event's rows all go to the folder ``event_group``, a hash of ``event_id``, and stand
    together there, so one event is read from a small part of the table.  A folder for each
    event would make the number of files, not the rows, decide how long writes and listings
    take.  Rows are rebalanced first, so adaptive execution merges small groups and splits
    oversized ones.  ``path`` must be new: nothing is ever overwritten.
    """
    columns = (*columns, "event_group")
    event = F.coalesce(F.col("event_id").cast("string"), F.lit("")).cast("binary")
    grouped = df.withColumn("event_group", F.pmod(F.crc32(event), F.lit(EVENT_GROUPS)).cast("int"))
    rows = grouped.hint("rebalance", *columns).sortWithinPartitions(*columns, "event_id")
    return lambda: rows.write.partitionBy(*columns).parquet(path)
