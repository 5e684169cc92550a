"""Star schema and mart refresh over a store, and the end-to-end daily run.

* :func:`build_star` merges the aircraft and time dimensions from every load
  batch not yet modelled and writes that batch's facts to its own
  ``fact_observation/batch_id=N`` partition (overwrite), then records the batch.
  A rerun adds nothing; a retry replaces the partial batch.
* :func:`refresh_marts` recomputes the hourly mart for the event dates the
  new facts touch, from all facts of those dates (partition pruning on
  ``flight_date``), overwriting just those date partitions; the activity and
  latest-position marts merge each new batch's per-aircraft partial results
  into versioned state instead of rescanning the fact history.
* :func:`refresh_all` is ingest, star schema and marts in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.joins import broadcast_if_small
from skymart.functions.time import utc_date, utc_hour
from skymart.operators import kpis, star
from skymart.operators.facts import facts as to_facts
from skymart.plans.history import correct_history
from skymart.plans.ingest import (
    DEFAULT_AS_OF,
    INGEST_NEW_FILES_SQL,
    _adopted_store,
    _landed,
    ingest_landing,
    ingest_new_files,
)
from skymart.plans.store import SCHEMAS, Store
from skymart.plans.upserts import (
    ACTIVITY_STATE,
    LATEST_STATE,
    VersionedMart,
    activity_partials,
    latest_rows,
    merge_activity,
    merge_latest,
)
from skymart.schema import FACT_COLUMNS, HOURLY_KPI_COLUMNS, TIME_DIM_SCHEMA
from skymart.sources.landing import land_snapshots, read_landed_batches
from skymart.sources.tables import new_work_dir, read_table, shared_dir


def pending_batches(store: Store) -> list[int]:
    """Finished load batches not yet in the fact table (a short list).

    A load is finished once its files are in the ledger; rows of an unfinished
    one may still be replaced. Adopted rows are batch 0.
    """
    finished = {0, *store.batch_ids("file_ledger")} - set(modelled_batches(store))
    return [b for b in store.batch_ids("observations") if b in finished]


def modelled_batches(store: Store, table: str = "star_batches") -> list[int]:
    return sorted({int(r.batch_id) for r in store.read(table).collect()})


def build_star(store: Store) -> list[int]:
    """Merge dimensions and load facts for every batch not yet modelled; returns those batches.

    All pending batches are modelled together: one dimension merge over their
    rows, then one fact write that replaces exactly their ``batch_id``
    partitions. New dimension rows are appended to the table they were
    derived from: the anti join's file listing is fixed when the write is
    planned, and an append commits its files only when the job succeeds.
    """
    spark = store.spark
    shared_dir(spark)
    batches = pending_batches(store)
    if not batches:
        return batches
    obs = store.read("observations").where(F.col("batch_id").isin(batches))
    store.append(star.new_aircraft(store.read("aircraft_dim"), obs), "aircraft_dim")
    # Only time-dimension partitions within the batches' event dates can hold their seconds.
    seconds = obs.where("last_contact is not null").select("last_contact").distinct().checkpoint()
    first, last = seconds.agg(F.min("last_contact"), F.max("last_contact")).first()
    if first is not None:
        times = store.read("time_dim").where(
            F.col("flight_date").between(utc_date(F.lit(first)), utc_date(F.lit(last)))
        )
        store.append(star.new_times(times, seconds).select(*SCHEMAS["time_dim"].fieldNames()), "time_dim")
    fact = star.load_facts(obs, store.read("aircraft_dim"), with_icao24=True, keep=["batch_id"])
    store.overwrite_partitions(fact.withColumn("flight_date", utc_date("time_key")), "fact_observation")
    store.append(spark.createDataFrame([(b,) for b in batches], "batch_id bigint"), "star_batches")
    return batches


def store_facts(store: Store) -> DataFrame:
    """Facts of the store with the calendar columns the marts group by."""
    f = store.read("fact_observation")
    return f.withColumnRenamed("time_key", "last_contact").withColumn("hour", utc_hour("last_contact"))


def refresh_marts(store: Store, rebuild: bool = False) -> None:
    """Bring each mart up to date with the fact table, or ``rebuild`` all from all facts.

    Every mart records the fact batches it holds and takes those it lacks, so a
    run that stopped anywhere is completed by the next one, and no batch counts twice.

    * Hourly: the event dates the batches touch are recomputed from all facts
      of those dates (partition pruning on ``flight_date``) and overwritten.
    * Activity and latest position: each new batch's per-aircraft partial
      aggregates (or best rows) are merged into versioned state, once per
      batch, so a daily run reads the new facts and one row per aircraft,
      never the whole history. The store serves both marts as views over
      that state (one row per aircraft).

    Withdrawals that were recorded but not finished are finished first.
    """
    finish_withdrawals(store)
    facts = store_facts(store)
    cols = [c for c in HOURLY_KPI_COLUMNS if c != "flight_date"] + ["flight_date"]
    activity = VersionedMart(store.spark, store.path("activity_state"), ACTIVITY_STATE)
    latest = VersionedMart(store.spark, store.path("latest_state"), LATEST_STATE)
    batches = modelled_batches(store)
    names = [f"fact batch {b}" for b in batches]
    if rebuild:
        store.replace(kpis.hourly_kpi(facts).select(*cols), "hourly_kpi")
        for mart, rows in ((activity, activity_partials(facts)), (latest, latest_rows(facts))):
            version = mart.applied()[0] + 1
            mart.commit(rows, names or [f"rebuild {version}"], version)
        _record_hourly(store, batches)
        return
    done = modelled_batches(store, "hourly_batches")
    if fresh := [b for b in batches if b not in done]:
        new = facts.where(F.col("batch_id").isin(fresh))
        dates = [r.flight_date for r in new.select("flight_date").distinct().collect()]
        if dates:
            scope = facts.where(F.col("flight_date").isin(dates))
            store.overwrite_partitions(kpis.hourly_kpi(scope).select(*cols), "hourly_kpi")
        _record_hourly(store, fresh)
    for mart, merge in ((activity, merge_activity), (latest, merge_latest)):
        _, todo = mart.pending(names)
        if todo:
            merge(mart, facts.where(F.col("batch_id").isin([int(n.rsplit(" ", 1)[1]) for n in todo])), todo)


def finish_withdrawals(store: Store) -> None:
    """Correct the marts for every withdrawn load that they do not know of yet.

    Sums could lose the load's share, but a maximum or a latest row cannot: the touched
    aircraft are recomputed from the facts that remain, the touched dates as well. All
    other rows stay. A run that stopped anywhere is completed by the next one.
    """
    for w in store.withdrawals():
        if w.corrected:
            continue
        parts = store.read("withdrawn_parts").where(F.col("withdrawal") == w.withdrawal)
        dates = [r.flight_date for r in parts.where("flight_date is not null").select("flight_date").collect()]
        facts = store_facts(store)
        scope = facts.where(F.col("flight_date").isin(dates))
        left = {r.flight_date for r in scope.select("flight_date").distinct().collect()}
        store.overwrite_partitions(kpis.hourly_kpi(scope).select(*[f.name for f in SCHEMAS["hourly_kpi"]]), "hourly_kpi")
        store.clear_dates("hourly_kpi", set(dates) - left)

        touched = broadcast_if_small(parts.where("icao24 is not null").select("icao24"))
        states = ((ACTIVITY_STATE, "activity_state", activity_partials), (LATEST_STATE, "latest_state", latest_rows))
        for schema, table, recomputed in states:
            mart = VersionedMart(store.spark, store.path(table), schema)
            version, todo = mart.pending(f"withdrawal {w.withdrawal}")
            if todo:
                # Fact batches that the mart still lacks are merged later.
                merged = [b for b in modelled_batches(store) if not mart.pending(f"fact batch {b}")[1]]
                rest = facts.where(F.col("batch_id").isin(merged)).join(touched, "icao24", "left_semi")
                mart.commit(mart.read(version).join(touched, "icao24", "left_anti").unionByName(recomputed(rest)), todo, version + 1)
        correct_history(store, dates, f"withdrawal {w.withdrawal}")
        store.append(store.spark.createDataFrame([(w.withdrawal, w.run, w.batch_id, True)], SCHEMAS["withdrawals"]), "withdrawals")


def _record_hourly(store: Store, batches: list[int]) -> None:
    store.append(store.spark.createDataFrame([(b,) for b in batches], "batch_id bigint").coalesce(1), "hourly_batches")


def hourly_table(store: Store) -> DataFrame:
    return store.read("hourly_kpi").select(*HOURLY_KPI_COLUMNS)


def refresh_all(spark: SparkSession, store: Store, landed: DataFrame, as_of=None) -> DataFrame:
    """New landed files through cleaning, the star schema and every mart; safe to rerun."""
    ingest_new_files(spark, store, landed, as_of)
    build_star(store)
    refresh_marts(store)
    return hourly_table(store)


# --- jobs over a tables folder -------------------------------------------------------------


def build_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Model the observations into dimensions and facts; return the facts with their address."""
    store = _adopted_store(spark, tables, "star", observations=True, ledger=False, aircraft=True)
    build_star(store)
    return store.read("fact_observation").select("icao24", *FACT_COLUMNS)


def refresh_marts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Model the observations and rebuild all three marts; return the hourly table."""
    store = _adopted_store(spark, tables, "marts", observations=True, ledger=False, aircraft=True)
    build_star(store)
    refresh_marts(store)
    return hourly_table(store)


def refresh_all_job(spark: SparkSession, tables: str) -> DataFrame:
    """Adopt the existing tables, then load new files through to the marts; return the hourly table."""
    store = _adopted_store(spark, tables, "refresh", observations=True, ledger=True, aircraft=True)
    return refresh_all(spark, store, _landed(spark, tables), DEFAULT_AS_OF)


def hourly_kpi_for_day(spark: SparkSession, tables: str, day: str = "2024-03-16") -> DataFrame:
    """Refresh one event date's partition of a stored hourly table; return that date's rows.

    The table is first written for all dates, then the day is recomputed and
    overwritten alone, leaving every other date partition as it was.
    """
    store = Store(spark, new_work_dir(spark, "hourly"))
    facts = to_facts(read_table(spark, tables, "observations"))
    cols = [c for c in HOURLY_KPI_COLUMNS if c != "flight_date"] + ["flight_date"]
    store.replace(kpis.hourly_kpi(facts).select(*cols), "hourly_kpi")
    store.overwrite_partitions(kpis.hourly_kpi(facts, day=day).select(*cols), "hourly_kpi")
    return hourly_table(store).where(F.col("flight_date") == F.lit(day).cast("date"))


def load_facts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve observations to the given dimension's keys and append them as one fact batch."""
    store = Store(spark, new_work_dir(spark, "facts"))
    obs = read_table(spark, tables, "observations")
    fact = star.load_facts(obs, read_table(spark, tables, "aircraft_dim"), with_icao24=True).withColumns(
        {"batch_id": F.lit(1).cast("bigint"), "flight_date": utc_date("time_key")}
    )
    store.overwrite_partitions(fact, "fact_observation")
    return store.read("fact_observation").select(*FACT_COLUMNS)


def merge_aircraft_job(spark: SparkSession, tables: str) -> DataFrame:
    """Append the observations' new addresses to a copy of the aircraft dimension; return it."""
    store = Store(spark, new_work_dir(spark, "aircraft")).adopt(aircraft_dim=read_table(spark, tables, "aircraft_dim"))
    shared_dir(spark)
    new = star.new_aircraft(store.read("aircraft_dim"), read_table(spark, tables, "observations"))
    store.append(new.checkpoint(eager=True), "aircraft_dim")
    return store.read("aircraft_dim")


def merge_times_job(spark: SparkSession, tables: str, split: str = "2024-03-12") -> DataFrame:
    """Merge event seconds into an empty time dimension in two load batches; return the dimension."""
    store = Store(spark, new_work_dir(spark, "times"))
    shared_dir(spark)
    obs = read_table(spark, tables, "observations")
    cut = F.lit(split).cast("timestamp_ntz")
    for batch in (obs.where(F.col("ingestion_time") < cut), obs.where(F.col("ingestion_time") >= cut)):
        store.append(star.new_times(store.read("time_dim"), batch), "time_dim")
    return store.read("time_dim").select(*TIME_DIM_SCHEMA.fieldNames())


def land_raw_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Land every fetched response under its UTC fetch-date folders; return what was landed."""
    root = new_work_dir(spark, "landing")
    land_snapshots(read_table(spark, tables, "raw_snapshots"), root)
    return read_landed_batches(spark, root).drop("source_file")


def land_and_load(spark: SparkSession, tables: str) -> DataFrame:
    """Land every fetched response, load exactly what was landed, and return the loaded rows."""
    root, store = new_work_dir(spark, "landing"), Store(spark, new_work_dir(spark, "landed"))
    land_snapshots(read_table(spark, tables, "raw_snapshots"), root)
    ingest_landing(spark, store, root, DEFAULT_AS_OF)
    return store.read("observations").drop("batch_id")


# Hourly table after loading the unseen landed files on top of the existing observations.
REFRESH_ALL_SQL = f"""WITH new_rows AS ({INGEST_NEW_FILES_SQL}),
all_rows AS (
  SELECT last_contact, velocity, geo_altitude, on_ground FROM observations
  UNION ALL
  SELECT last_contact, velocity, geo_altitude, on_ground FROM new_rows
),
f AS (
  SELECT *, CAST(make_timestamp(last_contact * 1000000) AS DATE) AS flight_date,
         CAST(hour(make_timestamp(last_contact * 1000000)) AS INTEGER) AS hour
  FROM all_rows WHERE last_contact IS NOT NULL
)
SELECT flight_date, hour, count(*) AS total_flights, avg(velocity) AS avg_velocity,
       avg(geo_altitude) AS avg_altitude,
       count(*) FILTER (WHERE on_ground) AS flights_on_ground,
       count(*) FILTER (WHERE NOT on_ground) AS flights_in_air
FROM f GROUP BY flight_date, hour"""

LAND_RAW_SNAPSHOTS_SQL = """SELECT CAST(year(fetched_at) AS INTEGER) AS year, CAST(month(fetched_at) AS INTEGER) AS month,
       CAST(day(fetched_at) AS INTEGER) AS day, fetched_at,
       regexp_replace(payload, '\r\n|\r|\n', ' ', 'g') AS payload
FROM raw_snapshots WHERE fetched_at IS NOT NULL"""
