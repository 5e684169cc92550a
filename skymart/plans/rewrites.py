"""Rewriting observations that many small loads left in many small files.

The files of finished loads are gathered into segments of few large files. A record of the
segments in use is written last and switches all readers at once; a rewrite that stops
before leaves the table as it was. New loads go on as before and lie beside the segments.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.geo import place_and_time_key
from skymart.plans.store import SCHEMAS, Store
from skymart.sources.tables import new_work_dir, read_table

# One task sorts all rows of a file, about 350 bytes each in memory: more would not fit and spill.
ROWS_PER_FILE = 1_000_000


def rewrite_observations(store: Store, first: list[Column] | None = None, whole: bool = False, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Gather finished loads into a new segment; returns the rows written.

    Loads since the last rewrite are taken, and with them every segment that is no larger
    than what comes after it: each row is rewritten only about as often as the
    table doubles. ``whole`` rewrites everything. Rows are arranged by the expressions
    ``first``, then by time and address, so a filter on these skips files. Rows of
    withdrawn loads are left behind.
    """
    spark, segments = store.spark, store.segments()
    finished = max(store.batch_ids("file_ledger"), default=0)
    rows = store.read("observations").where(F.col("batch_id") <= finished)
    kept = [] if whole else list(segments)
    count = rows.where(F.col("batch_id") > (kept[-1].batch_id if kept else -1)).count()
    if not count:
        return 0
    while kept and kept[-1].row_count <= count:
        count += kept.pop().row_count
    chosen = rows.where(F.col("batch_id") > (kept[-1].batch_id if kept else -1))
    number = max((r.segment for r in segments), default=0) + 1
    order = [*(first or []), *[F.col(c) for c in ("last_contact", "icao24", "longitude", "latitude")]]
    arranged = chosen.repartitionByRange(math.ceil(count / rows_per_file), *order).sortWithinPartitions(*order)
    arranged.write.mode("overwrite").parquet(store.segment_path(number))
    in_use = [(number, r.segment, r.row_count, r.batch_id) for r in kept] + [(number, number, count, finished)]
    store.append(spark.createDataFrame(in_use, SCHEMAS["segments"]).coalesce(1), "segments")
    return count


def store_by_load(store: Store, observations: DataFrame) -> None:
    """Take over a table of observations as one batch per load time, in order, with its files registered."""
    times = [r.ingestion_time for r in observations.select("ingestion_time").distinct().orderBy("ingestion_time").collect()]
    batches = store.spark.createDataFrame(list(enumerate(times, store.next_batch_id())), "batch_id long, ingestion_time timestamp_ntz")
    rows = observations.join(F.broadcast(batches), "ingestion_time")
    store.overwrite_partitions(rows.select(*SCHEMAS["observations"].fieldNames()), "observations")
    files = rows.select("source_file", F.col("ingestion_time").alias("processed_at"), "batch_id").distinct()
    store.overwrite_partitions(files, "file_ledger")


def compact_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Store the observations load by load, gather the loads into few files, and read the table back."""
    store = Store(spark, new_work_dir(spark, "compaction"))
    store_by_load(store, read_table(spark, tables, "observations"))
    rewrite_observations(store)
    return store.read("observations").drop("batch_id")


def arrange_by_place_and_time(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the observations so that those near each other in place and time share files; read them back."""
    store = Store(spark, new_work_dir(spark, "arrangement")).adopt(observations=read_table(spark, tables, "observations"))
    rewrite_observations(store, [place_and_time_key("longitude", "latitude", "last_contact")], whole=True)
    return store.read("observations").drop("batch_id")


ALL_OBSERVATIONS_SQL = "SELECT * FROM observations"
