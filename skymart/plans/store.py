"""A folder of Parquet tables that loads write into and marts are served from.

Layout under the store root::

    observations/batch_id=N/          clean rows of load N
    quarantine/batch_id=N/            what load N set aside, with a reason
    file_ledger/batch_id=N/           files registered by load N (written last)
    aircraft_dim/                     insert-only aircraft dimension
    time_dim/flight_date=D/           insert-only time dimension
    fact_observation/batch_id=N/flight_date=D/
    star_batches/                     load batches already in the fact table
    hourly_batches/                   load batches already in the hourly mart
    hourly_kpi/flight_date=D/         hourly mart, refreshed per date
    activity_state/  latest_state/    versioned per-aircraft state behind the
                                      aircraft_activity and latest_position views
    rewritten/segment=S/              observations of many batches in few large files
    segments/                         which segments stand for which batches
    withdrawals/  withdrawn_parts/    loads taken back, and what each had touched
    country_runs/flight_date=D/       where each aircraft's reports of a country begin
    history_state/                    versioned aircraft_history table built from them

Parquet has no transactions, so retries are made safe by construction: a
load's rows and facts go to their own ``batch_id`` partition, which is
overwritten as a whole, so a retry of batch N replaces what a failed attempt
left, even by nothing; the ledger rows that make a batch final are written
last. One writer per store is assumed.

Two changes of old batches work by a record that readers follow, so that each
takes effect at once when its one small file appears: ``segments`` names rewritten files that
stand for the batches up to a number, and ``withdrawals`` names loads whose rows no
longer count. Files that readers no longer need are left for the storage's own
clean-up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymart.schema import (
    AIRCRAFT_DIM_SCHEMA,
    LEDGER_SCHEMA,
    OBSERVATION_SCHEMA,
    TIME_DIM_SCHEMA,
)

_BATCH = T.StructField("batch_id", T.LongType())

SCHEMAS: dict[str, T.StructType] = {
    "observations": T.StructType(OBSERVATION_SCHEMA.fields + [_BATCH]),
    "quarantine": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("state", T.ArrayType(T.StringType())),
            T.StructField("reason", T.StringType()),
            _BATCH,
        ]
    ),
    "file_ledger": T.StructType(LEDGER_SCHEMA.fields + [_BATCH]),
    "aircraft_dim": AIRCRAFT_DIM_SCHEMA,
    "time_dim": T.StructType(
        [f for f in TIME_DIM_SCHEMA.fields if f.name != "flight_date"]
        + [T.StructField("flight_date", T.DateType())]
    ),
    "fact_observation": T.StructType(
        [
            T.StructField("icao24", T.StringType()),
            T.StructField("aircraft_key", T.LongType()),
            T.StructField("time_key", T.LongType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("geo_altitude", T.DoubleType()),
            T.StructField("velocity", T.DoubleType()),
            T.StructField("vertical_rate", T.DoubleType()),
            T.StructField("on_ground", T.BooleanType()),
            T.StructField("ingestion_time", T.TimestampNTZType()),
            _BATCH,
            T.StructField("flight_date", T.DateType()),
        ]
    ),
    "star_batches": T.StructType([_BATCH]),
    "hourly_batches": T.StructType([_BATCH]),
    # All segments in use since a rewrite; ``batch_id`` is the last batch that one holds.
    "segments": T.StructType([*[T.StructField(n, T.LongType()) for n in ("rewrite", "segment", "row_count")], _BATCH]),
    # A load withdrawn from all batches up to ``batch_id``; ``corrected`` once the marts are right again.
    "withdrawals": T.StructType([
        T.StructField("withdrawal", T.LongType()), T.StructField("run", T.TimestampNTZType()), _BATCH, T.StructField("corrected", T.BooleanType())]),
    "withdrawn_parts": T.StructType([
        *[T.StructField(n, T.StringType()) for n in ("freed_file", "icao24")], T.StructField("flight_date", T.DateType()), T.StructField("withdrawal", T.LongType())]),
    "country_runs": T.StructType([
        T.StructField("icao24", T.StringType()), T.StructField("last_contact", T.LongType()), T.StructField("origin_country", T.StringType()), T.StructField("flight_date", T.DateType())]),
    "hourly_kpi": T.StructType(
        [
            T.StructField("hour", T.IntegerType()),
            T.StructField("total_flights", T.LongType()),
            T.StructField("avg_velocity", T.DoubleType()),
            T.StructField("avg_altitude", T.DoubleType()),
            T.StructField("flights_on_ground", T.LongType()),
            T.StructField("flights_in_air", T.LongType()),
            T.StructField("flight_date", T.DateType()),
        ]
    ),
}

PARTITIONS: dict[str, list[str]] = {
    "observations": ["batch_id"],
    "quarantine": ["batch_id"],
    "file_ledger": ["batch_id"],
    "fact_observation": ["batch_id", "flight_date"],
    "time_dim": ["flight_date"],
    "hourly_kpi": ["flight_date"],
    "country_runs": ["flight_date"],
}

def _activity_view(store: "Store") -> DataFrame:
    from skymart.plans.upserts import ACTIVITY_STATE, VersionedMart, activity_view

    return activity_view(VersionedMart(store.spark, store.path("activity_state"), ACTIVITY_STATE).current())


def _latest_view(store: "Store") -> DataFrame:
    from skymart.plans.upserts import LATEST_STATE, VersionedMart, latest_view

    return latest_view(VersionedMart(store.spark, store.path("latest_state"), LATEST_STATE).current())


def _history_view(store: "Store") -> DataFrame:
    from skymart.plans.history import history_table

    return history_table(store).current()


# Marts read as views over their incrementally merged state.
MART_VIEWS = {"aircraft_activity": _activity_view, "latest_position": _latest_view, "aircraft_history": _history_view}


class Store:
    """Reads and writes the tables of one store folder.

    Tables left by earlier runs can be adopted (:meth:`adopt`): they are read
    in place as load batch 0 beneath the store's own files, never copied, so
    starting a store over years of history costs nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        """The table's rows (adopted rows first), or an empty frame of its schema when it has none.

        With a declared schema no file footer is read to plan the scan; a
        missing folder is detected when the relation is resolved. The
        activity and latest-position marts are served from their versioned
        state (see :mod:`skymart.plans.upserts`).
        """
        if name in MART_VIEWS:
            return MART_VIEWS[name](self)
        rows = self._read_own(name)
        segments = self.segments() if name == "observations" else []
        if segments:
            paths = [self.segment_path(r.segment) for r in segments]
            rewritten = self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
            rows = rewritten.unionByName(rows.where(F.col("batch_id") > max(r.batch_id for r in segments)))
        elif name in self.base:
            rows = self.base[name].unionByName(rows)
        if name in ("observations", "fact_observation"):
            for w in self.withdrawals():
                run = F.lit(str(w.run)).cast("timestamp_ntz")
                rows = rows.where(~F.col("ingestion_time").eqNullSafe(run) | (F.col("batch_id") > w.batch_id))
        elif name == "file_ledger" and (done := self.withdrawals()):
            freed = self._read_own("withdrawn_parts").where(F.col("withdrawal").isin([w.withdrawal for w in done]) & F.col("freed_file").isNotNull())
            through = self.spark.createDataFrame([(w.withdrawal, w.batch_id) for w in done], "withdrawal long, through long")
            freed = freed.join(through, "withdrawal")
            rows = rows.join(freed, (rows.source_file == freed.freed_file) & (rows.batch_id <= freed.through), "left_anti")
        return rows

    def segments(self) -> list[Row]:
        """The rewritten files in use, oldest first: a few rows."""
        rows = self._records("segments")
        latest = max((r.rewrite for r in rows), default=0)
        return sorted((r for r in rows if r.rewrite == latest), key=lambda r: r.batch_id)

    def segment_path(self, segment: int) -> str:
        return f"{self.path('rewritten')}/segment={segment}"

    def withdrawals(self) -> list[Row]:
        """The loads taken back, in order: one row each, ``corrected`` if the marts know of it."""
        rows = sorted(self._records("withdrawals"), key=lambda r: (r.withdrawal, r.corrected))
        return list({r.withdrawal: r for r in rows}.values())

    def _records(self, name: str) -> list[Row]:
        """All rows of a table that has a few at most; most stores lack it, which costs no job."""
        try:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name)).collect()
        except AnalysisException:
            return []

    def _read_own(self, name: str) -> DataFrame:
        schema = SCHEMAS.get(name)
        if schema is None:
            if not self.exists(name):
                raise FileNotFoundError(self.path(name))
            return self.spark.read.parquet(self.path(name))
        try:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return df.select(*schema.fieldNames())

    def append(self, df: DataFrame, name: str) -> None:
        writer = df.write.mode("append")
        if name in PARTITIONS:
            writer = writer.partitionBy(*PARTITIONS[name])
        writer.parquet(self.path(name))

    def overwrite_partitions(self, df: DataFrame, name: str) -> None:
        """Replace exactly the partitions present in ``df``; others stay. Empty input changes nothing."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITIONS[name])
            .parquet(self.path(name))
        )

    def write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Replace everything a batch has in a table by ``df``, which may be empty."""
        df.drop("batch_id").write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def clear_dates(self, name: str, dates: Iterable[dt.date]) -> None:
        """Leave no rows under these event dates of a table partitioned by date."""
        for day in dates:
            nothing = self.spark.createDataFrame([], SCHEMAS[name]).drop("flight_date")
            nothing.write.mode("overwrite").parquet(f"{self.path(name)}/flight_date={day}")

    def replace(self, df: DataFrame, name: str) -> None:
        """Replace the whole table with ``df`` (which must not read this table)."""
        writer = df.write.mode("overwrite")
        if name in PARTITIONS:
            writer = writer.partitionBy(*PARTITIONS[name])
        writer.parquet(self.path(name))

    def batch_ids(self, name: str) -> list[int]:
        """Load batches present in a batch-partitioned table, from partition values only."""
        ids = {int(r.batch_id) for r in self._read_own(name).select("batch_id").distinct().collect()}
        if name in self.base:
            ids.add(0)
        return sorted(ids)

    def next_batch_id(self) -> int:
        """One more than the highest batch ever registered in the ledger (1 for a new store)."""
        return max(self.batch_ids("file_ledger"), default=0) + 1

    def adopt(self, observations: DataFrame | None = None, file_ledger: DataFrame | None = None,
              aircraft_dim: DataFrame | None = None) -> "Store":
        """Read tables left by earlier runs in place, as load batch 0 (nothing is copied)."""
        zero = F.lit(0).cast("bigint").alias("batch_id")
        if observations is not None:
            self.base["observations"] = observations.select(*OBSERVATION_SCHEMA.fieldNames(), zero)
        if file_ledger is not None:
            self.base["file_ledger"] = file_ledger.select(*LEDGER_SCHEMA.fieldNames(), zero)
        if aircraft_dim is not None:
            self.base["aircraft_dim"] = aircraft_dim.select(*AIRCRAFT_DIM_SCHEMA.fieldNames())
        return self

    def keep_adopted(self) -> "Store":
        """Copy adopted tables into the store's own files, as load batch 0; do not adopt them again."""
        for name, rows in self.base.items():
            if name in PARTITIONS:
                self.write_batch(rows, name, 0)
            else:
                self.append(rows, name)
        self.base = {}
        return self
