"""Each aircraft's country of registration as dated versions.

Versions follow from the seconds at which an aircraft reported each country, never from
load order. They are built in two steps: runs of one country within a UTC day,
and versions that join runs over days. A late load therefore changes the runs of its
own days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.time import SECONDS_PER_DAY, utc_date
from skymart.operators.facts import FACTS_CTE
from skymart.operators.sequences import with_previous

HISTORY_COLUMNS = ["icao24", "origin_country", "valid_from", "valid_to", "is_current"]


def _changes(rows: DataFrame, bucket_seconds: int, *within: str) -> DataFrame:
    """Rows whose country differs from that of the row before, with the latter as ``_prev``."""
    before = with_previous(rows, "icao24", [F.col("last_contact")], ["last_contact", "origin_country", *within], bucket_seconds)
    same = F.col("_prev.origin_country") == F.col("origin_country")
    for name in within:
        same = same & (F.col(f"_prev.{name}") == F.col(name))
    return before.where(F.col("_prev").isNull() | ~same)


def country_runs(observations: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Where a run of reports of one country begins, per aircraft and UTC day.

    Of several countries in one second the first in character order counts.
    """
    known = observations.where("last_contact is not null and origin_country is not null")
    seconds = known.groupBy("icao24", "last_contact").agg(F.min("origin_country").alias("origin_country"))
    return _changes(seconds.withColumn("flight_date", utc_date("last_contact")), bucket_seconds, "flight_date").select(
        "icao24", "last_contact", "origin_country", "flight_date")


def versions(runs: DataFrame, bucket_seconds: int = 30 * SECONDS_PER_DAY) -> DataFrame:
    """One row per version: its country, first second, and the first second of the next version.

    A version ends where the next begins, so each change closes the one before it; the
    newest version of an aircraft stays open.
    """
    starts = _changes(runs.select("icao24", "last_contact", "origin_country"), bucket_seconds)
    linked = with_previous(starts.drop("_prev", "_bucket"), "icao24", [F.col("last_contact")], ["last_contact", "origin_country"], bucket_seconds)
    closed = linked.where(F.col("_prev").isNotNull()).select(
        "icao24", F.col("_prev.origin_country").alias("origin_country"), F.col("_prev.last_contact").alias("valid_from"),
        F.col("last_contact").alias("valid_to"), F.lit(False).alias("is_current"))
    newest = starts.groupBy("icao24").agg(F.max(F.struct("last_contact", "origin_country")).alias("v"))
    return closed.unionByName(newest.select(
        "icao24", "v.origin_country", F.col("v.last_contact").alias("valid_from"),
        F.lit(None).cast("bigint").alias("valid_to"), F.lit(True).alias("is_current")))


AIRCRAFT_HISTORY_SQL = f"""WITH {FACTS_CTE},
s AS (SELECT icao24, last_contact, min(origin_country) AS c FROM facts WHERE origin_country IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(c) OVER (PARTITION BY icao24 ORDER BY last_contact) AS pc FROM s)
SELECT icao24, c AS origin_country, last_contact AS valid_from,
       lead(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) AS valid_to,
       lead(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) IS NULL AS is_current
FROM p WHERE pc IS NULL OR pc <> c"""
