"""Reading the project's tables and locating shared working folders.

A *tables folder* holds one Parquet table per name, as ``<folder>/<name>.parquet``
(a file or a directory). Reads always declare nothing beyond the path: Parquet
carries its schema, and projections and filters applied later reach the scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skymart.schema import AIRCRAFT_DIM_SCHEMA, LEDGER_SCHEMA, OBSERVATION_SCHEMA

# Declared column order of each input table.
TABLE_COLUMNS = {
    "observations": OBSERVATION_SCHEMA.fieldNames(),
    "file_ledger": LEDGER_SCHEMA.fieldNames(),
    "aircraft_dim": AIRCRAFT_DIM_SCHEMA.fieldNames(),
    "raw_snapshots": ["source_file", "fetched_at", "payload"],
}


# Makes Spark delete a query's shuffle files when the query ends. Otherwise they stay until the
# session's garbage collector happens to find their owner, which a job of many queries may not live to see.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Working folders made within the innermost :func:`temporary_files`.
_made: ContextVar[list[str] | None] = ContextVar("_made", default=None)


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Scan one table of a tables folder, columns in their declared order."""
    df = spark.read.parquet(table_path(tables, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible working folder: the session's checkpoint directory.

    Jobs that must write intermediate tables or stream checkpoints put them
    here. When the session names none (as in a local test session), a folder
    under the SQL warehouse is used and registered as the checkpoint directory.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a Spark Connect session has no context; its conf still names the folders
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not spark.conf.get("spark.master", "local").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    target = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_skymart_checkpoints"
    if sc is not None:
        sc.setCheckpointDir(target)
        return (sc.getCheckpointDir() or target).rstrip("/")
    return target.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir` for one run."""
    folder = f"{shared_dir(spark)}/skymart-{purpose}-{uuid.uuid4().hex[:12]}"
    if (made := _made.get()) is not None:
        made.append(folder)
    return folder


@contextmanager
def temporary_files(spark: SparkSession) -> Iterator[None]:
    """Shuffle files made inside go with their query, working folders at the end.

    What is to stay must have been written to a folder made outside. After an
    error the folders stay, for a look at them.
    """
    made: list[str] = []
    before, token = spark.conf.get(DROP_SHUFFLES, None), _made.set(made)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        _made.reset(token)
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return  # a Spark Connect session reaches no file system; its folders stay
    for folder in made:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
