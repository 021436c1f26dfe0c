"""A versioned table on a shared file system, for state that a job reads and replaces.

Version ``n`` lives below ``<root>/v=<n>``.  Each write goes to a fresh attempt
folder ``v=<n>/attempt-<uuid>`` holding one or more named tables, and counts
only once an empty marker file ``_committed-attempt-<uuid>`` is created beside
it, after every table is complete.  Readers take the newest committed version;
writers always write a version above the one they read.  So a run never
overwrites what it reads, a stopped run leaves the previous version current,
and nothing is ever deleted: an unfinished attempt is simply never committed.
A single writer per root is assumed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")
_MARKER = "_committed-"
DEFAULT_TABLE = "data"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = _fs(spark, location)
    return fs.exists(path)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def _committed_attempt(spark: SparkSession, vpath: str) -> str | None:
    path, fs = _fs(spark, vpath)
    if not fs.exists(path):
        return None
    markers = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith(_MARKER))
    return markers[0][len(_MARKER):] if markers else None


def newest_first(spark: SparkSession, root: str, below: int | None = None) -> Iterator[int]:
    """Committed versions of ``root`` (only those under ``below`` if given), newest first.

    The folder is listed once; whether a version is committed is looked up when it is asked for.
    """
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return
    names = [_VERSION.match(status.getPath().getName()) for status in fs.listStatus(path)]
    for version in sorted((int(m.group(1)) for m in names if m), reverse=True):
        if (below is None or version < below) and _committed_attempt(spark, version_path(root, version)):
            yield version


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions below ``root``, oldest first; empty when ``root`` does not exist."""
    return sorted(newest_first(spark, root))


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return _committed_attempt(spark, version_path(root, version)) is not None


def table_location(spark: SparkSession, root: str, version: int, table: str = DEFAULT_TABLE) -> str:
    """Folder of ``table`` in committed ``version``."""
    vpath = version_path(root, version)
    attempt = _committed_attempt(spark, vpath)
    if attempt is None:
        raise FileNotFoundError(f"version {version} of {root} is not committed")
    return f"{vpath}/{attempt}/{table}"


def commit_version(spark: SparkSession, root: str, version: int, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a fresh attempt folder of ``version``, then commit it; returns the folder."""
    vpath = version_path(root, version)
    attempt = f"attempt-{uuid.uuid4().hex}"
    write(f"{vpath}/{attempt}")
    marker, fs = _fs(spark, f"{vpath}/{_MARKER}{attempt}")
    fs.create(marker, False).close()
    return f"{vpath}/{attempt}"


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Commit what ``write`` puts into a new folder as the next version of ``root``."""
    done = versions(spark, root)
    return commit_version(spark, root, (done[-1] + 1) if done else 1, write)


def write_version(spark: SparkSession, root: str, version: int, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as ``version`` and commit it; returns the attempt folder."""
    def write(folder: str) -> None:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")

    return commit_version(spark, root, version, write)


def read_current(spark: SparkSession, root: str, empty: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """``table`` of the newest committed version, or ``empty`` when there is none yet.

    Only a missing table counts as empty; any other read error propagates.
    """
    done = versions(spark, root)
    if not done:
        return empty
    return spark.read.schema(empty.schema).parquet(table_location(spark, root, done[-1], table))


def write_next(df: DataFrame, root: str, table: str = DEFAULT_TABLE) -> str:
    """Write ``df`` as the next version and return the folder of its table."""
    folder = publish(df.sparkSession, root, lambda path: df.write.mode("errorifexists").parquet(f"{path}/{table}"))
    return f"{folder}/{table}"
