"""The daily load as a file stream over the landing folders.

Spark's file source records every file it has handed to a micro-batch in
the query checkpoint, so a restarted stream reads only files it has not
seen. Each micro-batch runs the batch load itself (see
:mod:`skymart.plans.ingest`): files the ledger already lists are skipped, the
rest become the next load batch, written by partition overwrite with the
ledger last, so a replayed epoch cannot add rows twice and batch and stream
loads can share one store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.plans.ingest import ingest_new_files
from skymart.plans.store import Store
from skymart.sources.landing import SNAPSHOT_GLOB

# The fixed schema of Spark's binaryFile source, which a stream must declare.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                   source_path: Callable[[Column], Column] | None = None) -> DataFrame:
    """Landed JSON files as a stream of ``(source_file, payload)`` rows, one per file.

    ``source_path`` maps the reader's file URI to the path recorded in the
    tables (for example when the landing zone is mirrored under another root).
    Spark does not hand out zero-byte files.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", SNAPSHOT_GLOB)
    reader = reader.option("recursiveFileLookup", "true")  # files outside date folders, too
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = reader.load(root)
    path = F.col("path")
    return files.select(
        (source_path(path) if source_path else path).alias("source_file"),
        F.col("content").cast("string").alias("payload"),
    )


def load_micro_batch(store: Store, files: DataFrame, epoch_id: int) -> None:
    """Load one micro-batch of landed files exactly as a batch load would.

    The load takes batch number N = highest registered + 1. If Spark replays
    the epoch after a failure, its files are either still unregistered (the
    failure came before the ledger step), so the replay rewrites batch N, or
    already registered, so the replay finds nothing new and writes nothing.
    """
    files = files.persist()
    try:
        as_of = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        ingest_new_files(files.sparkSession, store, files, as_of)
    finally:
        files.unpersist()


def ingest_stream(spark: SparkSession, root: str, store: Store, checkpoint: str,
                  max_files_per_trigger: int | None = None,
                  source_path: Callable[[Column], Column] | None = None) -> None:
    """Load every landed file not yet seen by this stream, then stop (``availableNow``)."""
    stream = landing_stream(spark, root, max_files_per_trigger, source_path)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: load_micro_batch(store, df, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
