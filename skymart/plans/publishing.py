"""The store's tables under names in Spark's catalog, for analysts and dashboards.

Each name is a view over the store's files, so nothing is copied and new files of a load
show at once. Publishing again after a refresh lets the views follow rewritten and
versioned tables; a name always shows either the old contents or the new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skymart.plans.ingest import _adopted_store
from skymart.plans.refresh import build_star, refresh_marts
from skymart.plans.store import SCHEMAS, Store
from skymart.plans.upserts import ACTIVITY_STATE, LATEST_STATE, VersionedMart

# Published name, table of the store.
PUBLISHED = {
    "silver_table": "observations", "bronze_file_tracker": "file_ledger",
    "dimaircraft": "aircraft_dim", "dimtime": "time_dim", "factflightsnapshot": "fact_observation",
    "kpi_hourly": "hourly_kpi", "kpi_aircraft_activity": "aircraft_activity", "kpi_aircraft_latest_position": "latest_position",
}

_ACTIVITY = "icao24, snapshot_count, try_divide(velocity_sum, cast(velocity_count as double)) as avg_velocity, max_altitude"
_LATEST = "icao24, longitude, latitude, geo_altitude, velocity"


def table_sql(store: Store, name: str) -> str:
    """A query over the store's files that gives a table's current rows, without load numbers."""
    if store.base:
        raise ValueError("adopted tables have no files in the store; call keep_adopted() before publishing")
    states = {"aircraft_activity": ("activity_state", ACTIVITY_STATE, _ACTIVITY), "latest_position": ("latest_state", LATEST_STATE, _LATEST)}
    if name in states:
        table, schema, columns = states[name]
        version = VersionedMart(store.spark, store.path(table), schema).applied()[0]
        return f"select {columns} from parquet.`{store.path(table)}/v={version}`" if version else _nothing(store, name)
    columns = ", ".join(f.name for f in SCHEMAS[name] if f.name != "batch_id")
    withdrawn, segments = store.withdrawals(), store.segments() if name == "observations" else []
    shown = ["true"]
    if name in ("observations", "fact_observation"):
        shown = [f"not (ingestion_time <=> timestamp_ntz'{w.run}' and batch_id <= {w.batch_id})" for w in withdrawn]
    elif name == "file_ledger":
        shown = [
            f"not exists (select 1 from parquet.`{store.path('withdrawn_parts')}/withdrawal={w.withdrawal}` where freed_file = source_file and batch_id <= {w.batch_id})"
            for w in withdrawn]
    sources = [(store.segment_path(s.segment), "true") for s in segments]
    if store.exists(name):
        sources.append((store.path(name), f"batch_id > {segments[-1].batch_id}" if segments else "true"))
    condition = " and ".join(shown or ["true"])
    return " union all ".join(f"select {columns} from parquet.`{path}` where {own} and {condition}" for path, own in sources) or _nothing(store, name)


def _nothing(store: Store, name: str) -> str:
    """A query without rows, for a table that no run has written yet."""
    columns = ", ".join(f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in store.read(name).schema if f.name != "batch_id")
    return f"select {columns} where false"


def publish(store: Store, database: str | None = None) -> list[str]:
    """Create or renew the views; returns their names. ``database`` defaults to the current one."""
    names = []
    for published, table in PUBLISHED.items():
        name = f"{database}.{published}" if database else published
        store.spark.sql(f"create or replace view {name} as {table_sql(store, table)}")
        names.append(name)
    return names


def published_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Model all tables, publish them, and count the rows that each name gives."""
    store = _adopted_store(spark, tables, "published", observations=True, ledger=True, aircraft=True).keep_adopted()
    build_star(store)
    refresh_marts(store)
    counts = [spark.sql(f"select '{name}' as table_name, count(*) as rows from {name}") for name in publish(store)]
    return reduce(DataFrame.unionAll, counts)


PUBLISHED_TABLES_SQL = """WITH f AS (SELECT * FROM observations WHERE last_contact IS NOT NULL)
SELECT 'silver_table' AS table_name, count(*) AS rows FROM observations
UNION ALL SELECT 'bronze_file_tracker', count(*) FROM file_ledger
UNION ALL SELECT 'dimaircraft', (SELECT count(*) FROM aircraft_dim)
  + (SELECT count(DISTINCT icao24) FROM observations WHERE icao24 NOT IN (SELECT icao24 FROM aircraft_dim))
UNION ALL SELECT 'dimtime', count(DISTINCT last_contact) FROM f
UNION ALL SELECT 'factflightsnapshot', count(*) FROM f
UNION ALL SELECT 'kpi_hourly', count(DISTINCT last_contact // 3600) FROM f
UNION ALL SELECT 'kpi_aircraft_activity', count(DISTINCT icao24) FROM f
UNION ALL SELECT 'kpi_aircraft_latest_position', count(DISTINCT icao24) FROM f"""
