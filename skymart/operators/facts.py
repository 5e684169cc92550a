"""Facts: observations that carry an event time, with their UTC calendar.

An observation becomes a fact when ``last_contact`` (the epoch second of its
last message, i.e. the event time) is present. Exact repeats stay: every
loaded row counts. Calendar columns are derived arithmetically from the epoch
second, so they are the same in every session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.time import utc_date, utc_hour, utc_time


def facts(observations: DataFrame) -> DataFrame:
    """Observations with a non-null ``last_contact`` plus ``event_time``, ``flight_date`` and ``hour``.

    The filter is pushed to the Parquet scan; unused calendar columns are
    pruned by the optimizer.
    """
    return observations.where(F.col("last_contact").isNotNull()).withColumns(
        {
            "event_time": utc_time("last_contact"),
            "flight_date": utc_date("last_contact"),
            "hour": utc_hour("last_contact"),
        }
    )


def observation_calendar(observations: DataFrame) -> DataFrame:
    """One row per fact with its UTC event time, date and hour, for time-bucketed reports."""
    return facts(observations).select(
        "icao24", "last_contact", "event_time", "flight_date", "hour",
        "velocity", "geo_altitude", "on_ground",
    )


# DuckDB form of the fact view, shared by the reference SQL of the reports.
FACTS_CTE = """facts AS (
  SELECT *,
         make_timestamp(last_contact * 1000000) AS event_time,
         CAST(make_timestamp(last_contact * 1000000) AS DATE) AS flight_date,
         CAST(hour(make_timestamp(last_contact * 1000000)) AS INTEGER) AS hour
  FROM observations
  WHERE last_contact IS NOT NULL
)"""

OBSERVATION_CALENDAR_SQL = f"""WITH {FACTS_CTE}
SELECT icao24, last_contact, event_time, flight_date, hour, velocity, geo_altitude, on_ground
FROM facts"""
