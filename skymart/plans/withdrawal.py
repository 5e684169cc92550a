"""Taking back a faulty load.

One record makes all rows of the load disappear from the observation and fact tables and frees
its files for another load. What the load had touched is written down before, so that the
marts can be corrected afterwards, also by a later run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.joins import broadcast_if_small
from skymart.functions.time import utc_date
from skymart.plans.ingest import _adopted_store
from skymart.plans.refresh import build_star, finish_withdrawals, hourly_table, refresh_marts
from skymart.plans.store import SCHEMAS, Store


def withdraw_load(store: Store, run: dt.datetime | str) -> bool:
    """Withdraw every observation whose load time is exactly ``run``; False if there is none.

    Dimensions stay. A file leaves the ledger if it had such rows and has no others. Loads
    that come later are not affected, even with the same load time.
    """
    finish_withdrawals(store)
    rows, time = store.read("observations"), F.lit(str(run)).cast("timestamp_ntz")
    lost, rest = rows.where(F.col("ingestion_time") == time), rows.where(F.col("ingestion_time") != time)
    if lost.isEmpty():
        return False
    files = broadcast_if_small(lost.select("source_file").distinct())
    still_loaded = rest.join(files, "source_file", "left_semi").select("source_file").distinct()
    facts = lost.where("last_contact is not null")
    parts = [
        files.join(still_loaded, "source_file", "left_anti").select(F.col("source_file").alias("freed_file")),
        facts.select("icao24").distinct(), facts.select(utc_date("last_contact").alias("flight_date")).distinct()]
    number = max((w.withdrawal for w in store.withdrawals()), default=0) + 1
    touched = store.spark.createDataFrame([], SCHEMAS["withdrawn_parts"]).drop("withdrawal")
    for part in parts:
        touched = touched.unionByName(part, allowMissingColumns=True)
    touched.write.mode("overwrite").parquet(f"{store.path('withdrawn_parts')}/withdrawal={number}")
    run = lost.select("ingestion_time").first()[0]
    record = (number, run, store.next_batch_id() - 1, False)
    store.append(store.spark.createDataFrame([record], SCHEMAS["withdrawals"]).coalesce(1), "withdrawals")
    finish_withdrawals(store)
    return True


def withdraw_latest_load(spark: SparkSession, tables: str) -> DataFrame:
    """Model the observations, then take back the load with the greatest load time; return the hourly table."""
    store = _adopted_store(spark, tables, "withdrawal", observations=True, ledger=True, aircraft=True)
    build_star(store)
    refresh_marts(store)
    run = store.read("observations").agg(F.max("ingestion_time")).first()[0]
    if run is not None:
        withdraw_load(store, run)
    return hourly_table(store)


WITHDRAW_LATEST_LOAD_SQL = """WITH f AS (
  SELECT *, CAST(make_timestamp(last_contact * 1000000) AS DATE) AS flight_date,
         CAST(hour(make_timestamp(last_contact * 1000000)) AS INTEGER) AS hour
  FROM observations
  WHERE last_contact IS NOT NULL AND ingestion_time <> (SELECT max(ingestion_time) FROM observations))
SELECT flight_date, hour, count(*) AS total_flights, avg(velocity) AS avg_velocity, avg(geo_altitude) AS avg_altitude,
       count(*) FILTER (WHERE on_ground) AS flights_on_ground, count(*) FILTER (WHERE NOT on_ground) AS flights_in_air
FROM f GROUP BY flight_date, hour"""
