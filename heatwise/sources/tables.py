"""Access to the landed tables of the warehouse.

Every landed table is one parquet dataset below a base folder, named after the
table.  Readers select the columns they need so that only those reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "division_docs",
    "division_lists",
    "catalog_polls",
    "event_state",
    "rosters",
    "ladder_docs",
    "heat_sheets",
    "site_pages",
    "calendar_events",
    "countries",
    "event_lookup",
    "fix_rules",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one landed table, projecting ``columns`` at the scan when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def stream_path(base_dir: str, name: str) -> str:
    """Path under which a landed table is read as a stream of files.

    The last letter is written as a one-letter class, which makes the path a glob:
    the file source then accepts the table whether it is one file or a folder.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
