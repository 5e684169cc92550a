"""The three KPI marts: hourly traffic, per-aircraft activity and latest position.

All three are aggregations over facts (see :mod:`skymart.operators.facts`).
They use only partial-aggregatable functions, so each task reduces its rows
before the shuffle: a hot key such as the shared address ``000000`` costs one
row per task in the exchange, not its full share of the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.operators.facts import FACTS_CTE
from skymart.schema import HOURLY_KPI_COLUMNS

# Tie-break order of "latest": load time first, then event time, then the values.
LATEST_BY_INGESTION = ["ingestion_time", "last_contact", "longitude", "latitude", "geo_altitude", "velocity"]
# Event time first, for backfills where an old state is loaded late.
LATEST_BY_EVENT = ["last_contact", "ingestion_time", "longitude", "latitude", "geo_altitude", "velocity"]

POSITION_COLUMNS = ["longitude", "latitude", "geo_altitude", "velocity"]


def traffic_aggregates() -> list[Column]:
    """count, mean speed, mean altitude and the surface/airborne counts of a group of facts.

    A null ``on_ground`` counts in the total only.
    """
    return [
        F.count(F.lit(1)).alias("total_flights"),
        F.avg("velocity").alias("avg_velocity"),
        F.avg("geo_altitude").alias("avg_altitude"),
        F.count_if(F.col("on_ground")).alias("flights_on_ground"),
        F.count_if(~F.col("on_ground")).alias("flights_in_air"),
    ]


def hourly_kpi(facts: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Per UTC (flight_date, hour): observation count, mean speed and altitude, ground/air counts.

    ``day`` restricts to one event date (the daily refresh of one partition).
    """
    if day is not None:
        # The day's seconds, unlike its computed date, are compared inside the scan.
        first = (dt.date.fromisoformat(str(day)) - dt.date(1970, 1, 1)).days * 86400
        facts = facts.where(F.col("last_contact").between(first, first + 86399))
    return facts.groupBy("flight_date", "hour").agg(*traffic_aggregates()).select(*HOURLY_KPI_COLUMNS)


def ground_air_counts(facts: DataFrame) -> DataFrame:
    """Per UTC event date: facts on the ground, in the air and with an unknown surface flag."""
    return facts.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("on_ground")).alias("on_ground"),
        F.count_if(~F.col("on_ground")).alias("in_air"),
        F.count_if(F.col("on_ground").isNull()).alias("unknown"),
    )


def aircraft_activity(facts: DataFrame) -> DataFrame:
    """Per aircraft address over all history: snapshot count, mean speed, highest altitude."""
    return facts.groupBy("icao24").agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.avg("velocity").alias("avg_velocity"),
        F.max("geo_altitude").alias("max_altitude"),
    )


def latest_struct(order: list[str], payload: list[str] | None = None) -> Column:
    """A struct whose maximum is the latest row under ``order``, all keys descending, nulls last.

    Struct comparison ranks null fields lowest, so ``max`` prefers present
    values, which is "descending, nulls last". Being an aggregate, it is
    combined partially before the shuffle, unlike a ``row_number`` window,
    which would sort a hot key's rows in one task.
    """
    fields = list(order) + [c for c in (payload or []) if c not in order]
    return F.struct(*[F.col(c) for c in fields])


def latest_per_aircraft(facts: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """The latest fact of each ``icao24`` under ``order``, projected to ``columns``."""
    best = facts.groupBy("icao24").agg(F.max(latest_struct(order, columns)).alias("best"))
    return best.select("icao24", *[F.col("best." + c).alias(c) for c in columns])


def latest_position(facts: DataFrame, by: str = "ingestion") -> DataFrame:
    """Latest position, altitude and speed of each aircraft; aircraft never expire.

    ``by="ingestion"`` takes the most recently loaded fact; ``by="event"`` the
    most recent event time, so backfilled old states do not win.
    """
    if by == "ingestion":
        return latest_per_aircraft(facts, LATEST_BY_INGESTION, POSITION_COLUMNS)
    if by == "event":
        return latest_per_aircraft(facts, LATEST_BY_EVENT, ["last_contact"] + POSITION_COLUMNS)
    raise ValueError(f"by must be 'ingestion' or 'event', got {by!r}")


HOURLY_KPI_SQL = f"""WITH {FACTS_CTE}
SELECT flight_date, hour,
       count(*) AS total_flights,
       avg(velocity) AS avg_velocity,
       avg(geo_altitude) AS avg_altitude,
       count(*) FILTER (WHERE on_ground) AS flights_on_ground,
       count(*) FILTER (WHERE NOT on_ground) AS flights_in_air
FROM facts
GROUP BY flight_date, hour"""

HOURLY_KPI_FOR_DAY_SQL = f"""WITH {FACTS_CTE}
SELECT flight_date, hour,
       count(*) AS total_flights,
       avg(velocity) AS avg_velocity,
       avg(geo_altitude) AS avg_altitude,
       count(*) FILTER (WHERE on_ground) AS flights_on_ground,
       count(*) FILTER (WHERE NOT on_ground) AS flights_in_air
FROM facts
WHERE flight_date = DATE '2024-03-16'
GROUP BY flight_date, hour"""

HOURLY_KPI_IN_BOX_SQL = f"""WITH {FACTS_CTE}
SELECT flight_date, hour,
       count(*) AS total_flights,
       avg(velocity) AS avg_velocity,
       avg(geo_altitude) AS avg_altitude,
       count(*) FILTER (WHERE on_ground) AS flights_on_ground,
       count(*) FILTER (WHERE NOT on_ground) AS flights_in_air
FROM facts
WHERE latitude BETWEEN 6 AND 37.5 AND longitude BETWEEN 68 AND 97.5
GROUP BY flight_date, hour"""

GROUND_AIR_COUNTS_SQL = f"""WITH {FACTS_CTE}
SELECT flight_date,
       count(*) AS total,
       count(*) FILTER (WHERE on_ground) AS on_ground,
       count(*) FILTER (WHERE NOT on_ground) AS in_air,
       count(*) FILTER (WHERE on_ground IS NULL) AS unknown
FROM facts
GROUP BY flight_date"""

AIRCRAFT_ACTIVITY_SQL = f"""WITH {FACTS_CTE}
SELECT icao24, count(*) AS snapshot_count, avg(velocity) AS avg_velocity, max(geo_altitude) AS max_altitude
FROM facts
GROUP BY icao24"""

LATEST_POSITION_SQL = f"""WITH {FACTS_CTE},
ranked AS (
  SELECT icao24, longitude, latitude, geo_altitude, velocity,
         row_number() OVER (PARTITION BY icao24
                            ORDER BY ingestion_time DESC NULLS LAST, last_contact DESC NULLS LAST,
                                     longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                                     geo_altitude DESC NULLS LAST, velocity DESC NULLS LAST) AS rn
  FROM facts
)
SELECT icao24, longitude, latitude, geo_altitude, velocity FROM ranked WHERE rn = 1"""

LATEST_POSITION_BY_EVENT_SQL = f"""WITH {FACTS_CTE},
ranked AS (
  SELECT icao24, last_contact, longitude, latitude, geo_altitude, velocity,
         row_number() OVER (PARTITION BY icao24
                            ORDER BY last_contact DESC NULLS LAST, ingestion_time DESC NULLS LAST,
                                     longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                                     geo_altitude DESC NULLS LAST, velocity DESC NULLS LAST) AS rn
  FROM facts
)
SELECT icao24, last_contact, longitude, latitude, geo_altitude, velocity FROM ranked WHERE rn = 1"""
