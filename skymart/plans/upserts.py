"""Incremental mart maintenance: merge a new batch into a stored mart instead of rescanning history.

The activity mart is stored as *partial aggregates* (count, speed sum, speed
count, highest altitude) so that merging is a union followed by a
re-aggregation per aircraft; the latest-position mart stores each aircraft's
ordering fields, so a merge is a ``max`` over the stored and the new best
row. Both merges touch one row per aircraft, never the fact history.

Each merge writes a new version folder of the mart and then records the
batch name in an ``applied`` table. A batch already recorded is refused
(the merge returns without writing), so merging the same batch twice cannot
count it twice. A merge that stops before recording rewrites the same
version on retry.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators.facts import facts as to_facts
from skymart.operators.kpis import LATEST_BY_INGESTION, POSITION_COLUMNS, latest_struct
from skymart.sources.tables import new_work_dir, read_table


class VersionedMart:
    """A mart kept as numbered versions plus a record of the batches merged into each."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def applied(self) -> tuple[int, set[str]]:
        """The current version and the names of every batch merged so far (one small read)."""
        try:
            rows = self.spark.read.schema("batch string, version bigint").parquet(f"{self.root}/applied").collect()
        except AnalysisException:
            rows = []
        return max((int(r.version) for r in rows), default=0), {r.batch for r in rows}

    def read(self, version: int) -> DataFrame:
        if version == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={version}")

    def current(self) -> DataFrame:
        return self.read(self.applied()[0])

    def commit(self, rows: DataFrame, batches: list[str], version: int) -> None:
        """Write ``rows`` as ``version``, then record the batches it contains."""
        rows.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        record = self.spark.createDataFrame([(b, version) for b in batches], "batch string, version bigint")
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/applied")

    def pending(self, batches: str | list[str]) -> tuple[int, list[str]]:
        """The current version and the given batch names not merged yet."""
        names = [batches] if isinstance(batches, str) else list(batches)
        version, done = self.applied()
        return version, [n for n in names if n not in done]


ACTIVITY_STATE = "icao24 string, snapshot_count bigint, velocity_sum double, velocity_count bigint, max_altitude double"
LATEST_STATE = (
    "icao24 string, ingestion_time timestamp_ntz, last_contact bigint, longitude double, latitude double, "
    "geo_altitude double, velocity double"
)


def activity_partials(facts: DataFrame) -> DataFrame:
    """Mergeable per-aircraft partial aggregates of a batch of facts."""
    return facts.groupBy("icao24").agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.sum("velocity").alias("velocity_sum"),
        F.count("velocity").alias("velocity_count"),
        F.max("geo_altitude").alias("max_altitude"),
    )


def merge_activity(mart: VersionedMart, batch_facts: DataFrame, batch: str | list[str]) -> bool:
    """Merge a batch (or several, named together) into the activity mart.

    Returns False, writing nothing, when the batch was merged before.
    """
    version, todo = mart.pending(batch)
    if not todo:
        return False
    merged = mart.read(version).unionByName(activity_partials(batch_facts)).groupBy("icao24").agg(
        F.sum("snapshot_count").alias("snapshot_count"),
        F.sum("velocity_sum").alias("velocity_sum"),
        F.sum("velocity_count").alias("velocity_count"),
        F.max("max_altitude").alias("max_altitude"),
    )
    mart.commit(merged, todo, version + 1)
    return True


def activity_view(state: DataFrame) -> DataFrame:
    """The activity mart's columns from its stored partial aggregates."""
    return state.select(
        "icao24", "snapshot_count",
        F.try_divide(F.col("velocity_sum"), F.col("velocity_count").cast("double")).alias("avg_velocity"),
        "max_altitude",
    )


def latest_rows(facts: DataFrame) -> DataFrame:
    """Each aircraft's best fact of a batch, with its ordering fields."""
    best = facts.groupBy("icao24").agg(F.max(latest_struct(LATEST_BY_INGESTION, POSITION_COLUMNS)).alias("b"))
    return best.select("icao24", *[F.col("b." + c).alias(c) for c in LATEST_BY_INGESTION])


def merge_latest(mart: VersionedMart, batch_facts: DataFrame, batch: str | list[str]) -> bool:
    """Merge a batch into the latest-position mart; the stored row wins unless the new one is later."""
    version, todo = mart.pending(batch)
    if not todo:
        return False
    merged = latest_rows(mart.read(version).unionByName(latest_rows(batch_facts)))
    mart.commit(merged, todo, version + 1)
    return True


def latest_view(state: DataFrame) -> DataFrame:
    return state.select("icao24", *POSITION_COLUMNS)


def _split(spark: SparkSession, tables: str, cut: str) -> tuple[DataFrame, DataFrame]:
    f = to_facts(read_table(spark, tables, "observations"))
    t = F.lit(cut).cast("timestamp_ntz")
    return f.where(F.col("ingestion_time") < t), f.where(F.col("ingestion_time") >= t)


def upsert_aircraft_activity(spark: SparkSession, tables: str, cut: str = "2024-03-15") -> DataFrame:
    """Facts loaded before ``cut`` form the stored mart; the rest is merged in as one batch (twice)."""
    prior, batch = _split(spark, tables, cut)
    mart = VersionedMart(spark, new_work_dir(spark, "activity"), ACTIVITY_STATE)
    merge_activity(mart, prior, "before " + cut)
    merge_activity(mart, batch, "from " + cut)
    merge_activity(mart, batch, "from " + cut)
    return activity_view(mart.current())


def upsert_latest_position(spark: SparkSession, tables: str, cut: str = "2024-03-15") -> DataFrame:
    """Facts loaded before ``cut`` form the stored mart; the rest is merged in as one batch (twice)."""
    prior, batch = _split(spark, tables, cut)
    mart = VersionedMart(spark, new_work_dir(spark, "latest"), LATEST_STATE)
    merge_latest(mart, prior, "before " + cut)
    merge_latest(mart, batch, "from " + cut)
    merge_latest(mart, batch, "from " + cut)
    return latest_view(mart.current())
