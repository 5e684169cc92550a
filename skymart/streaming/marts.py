"""KPI marts maintained continuously from the stream of loaded observations.

Each mart is a streaming aggregation in *update* mode: Spark keeps one state
row per group in its checkpointed state store and, per micro-batch, emits the
groups whose values changed. No watermark is set, so no late row is ever
dropped; state stays bounded by the number of groups (hours, aircraft, grid
cells), not by the number of rows.

The sink is a change log: the changed rows of epoch E are written to
``<table>/epoch=E`` by overwrite, so a replayed epoch replaces its own
output, and the current table is the latest epoch's row per key
(:func:`current_rows`), read from the newest compacted snapshot
(:func:`compact_changes`) plus the epochs after it. After a restart the state
store resumes from the checkpoint, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymart.functions.geo import cell_floor
from skymart.operators.facts import facts
from skymart.operators.kpis import LATEST_BY_INGESTION, POSITION_COLUMNS, latest_struct, traffic_aggregates
from skymart.schema import HOURLY_KPI_COLUMNS, OBSERVATION_SCHEMA

HOURLY_KEYS = ["flight_date", "hour"]
AIRCRAFT_KEYS = ["icao24"]
HEATMAP_KEYS = ["flight_date", "cell_lon", "cell_lat"]


def observation_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Observations appended as Parquet files under ``folder``, read as a stream."""
    reader = spark.readStream.schema(OBSERVATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def hourly_kpi_updates(observations: DataFrame) -> DataFrame:
    """Hourly KPIs per one-hour UTC event-time window (date and hour)."""
    return facts(observations).groupBy(*HOURLY_KEYS).agg(*traffic_aggregates())


def aircraft_activity_updates(observations: DataFrame) -> DataFrame:
    """Snapshot count, mean speed and highest altitude per aircraft."""
    return facts(observations).groupBy(*AIRCRAFT_KEYS).agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.avg("velocity").alias("avg_velocity"),
        F.max("geo_altitude").alias("max_altitude"),
    )


def latest_position_updates(observations: DataFrame) -> DataFrame:
    """Each aircraft's best row under the latest-position order; its ordering fields are the state."""
    best = facts(observations).groupBy(*AIRCRAFT_KEYS).agg(
        F.max(latest_struct(LATEST_BY_INGESTION, POSITION_COLUMNS)).alias("best")
    )
    return best.select("icao24", *[F.col("best." + c).alias(c) for c in POSITION_COLUMNS])


def daily_geo_heatmap_updates(observations: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Observation counts per UTC date and grid cell."""
    f = facts(observations)
    return f.groupBy(
        "flight_date",
        cell_floor("longitude", cell_degrees).alias("cell_lon"),
        cell_floor("latitude", cell_degrees).alias("cell_lat"),
    ).agg(F.count(F.lit(1)).alias("observations"))


def write_changes(changes: DataFrame, epoch_id: int, table: str) -> None:
    """Sink of one micro-batch: its changed rows, replacing any earlier attempt of the epoch."""
    changes.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("epoch").parquet(table)


def run_update_stream(updates: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the aggregation with the change-log sink; with ``available_now`` it stops when caught up."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: write_changes(df, epoch, table))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest_snapshot(spark: SparkSession, table: str) -> tuple[int | None, DataFrame | None]:
    """The newest compacted snapshot of a change log: (last epoch it covers, its rows)."""
    try:
        snaps = spark.read.parquet(f"{table}_snapshots")
    except AnalysisException:
        return None, None
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, None
    return int(upto), snaps.where(F.col("upto") == upto).drop("upto")


def current_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The table's current rows: for each key, the values written by its latest epoch.

    Reads the newest snapshot written by :func:`compact_changes` (if any) and
    only the epochs after it; older epoch partitions are pruned.
    """
    log = spark.read.parquet(table)
    upto, snapshot = _latest_snapshot(spark, table)
    if snapshot is not None:
        log = log.where(F.col("epoch") > upto).unionByName(
            snapshot.withColumn("epoch", F.lit(upto).cast("bigint")), allowMissingColumns=True
        )
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return latest.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def compact_changes(spark: SparkSession, table: str, keys: list[str]) -> int | None:
    """Write the current rows as a snapshot covering every epoch so far; returns that epoch.

    Later reads start from the snapshot, so the cost of :func:`current_rows`
    stays proportional to the number of keys plus recent changes. Epoch
    folders are left in place; retiring them is a storage-retention decision.
    """
    upto = spark.read.parquet(table).agg(F.max("epoch")).first()[0]
    if upto is None:
        return None
    rows = current_rows(spark, table, keys).withColumn("upto", F.lit(int(upto)).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(
        f"{table}_snapshots"
    )
    return int(upto)


def current_hourly_kpi(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, HOURLY_KEYS).select(*HOURLY_KPI_COLUMNS)
