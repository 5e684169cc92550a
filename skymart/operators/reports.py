"""Dashboard datasets built from facts.

Each function returns the table behind one visual. Means are computed from
facts, never by averaging other means. Every aggregation here is partial, so
hot keys are reduced inside each task before the shuffle. Windows only run
over already-aggregated rows whose count is bounded by the calendar or the
grid (24 hours of day, k rows per hour).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.geo import cell_floor, in_area
from skymart.functions.time import bucket_start, grain_seconds, utc_seconds
from skymart.operators.facts import FACTS_CTE
from skymart.operators.kpis import (
    LATEST_BY_EVENT,
    LATEST_BY_INGESTION,
    POSITION_COLUMNS,
    latest_per_aircraft,
    latest_struct,
)
from skymart.operators.star import dimension_countries, first_country
from skymart.schema import FETCH_AREA


def _as_of_seconds(as_of: dt.datetime | str):
    return utc_seconds(F.lit(str(as_of)).cast("timestamp_ntz"))


def traffic_volume(facts: DataFrame, grain: str = "hour") -> DataFrame:
    """Observations per UTC hour (or day) bucket; empty buckets give no row."""
    width = grain_seconds(grain)
    return facts.groupBy(bucket_start("last_contact", width).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("observations")
    )


def altitude_trend(facts: DataFrame, grain: str = "day") -> DataFrame:
    """Mean geometric altitude per UTC day (or hour) bucket; grounded aircraft count."""
    width = grain_seconds(grain)
    return facts.groupBy(bucket_start("last_contact", width).alias("bucket_start")).agg(
        F.avg("geo_altitude").alias("avg_altitude")
    )


def flights_vs_speed(facts: DataFrame) -> DataFrame:
    """Observation count and mean speed per UTC date and hour."""
    return facts.groupBy("flight_date", "hour").agg(
        F.count(F.lit(1)).alias("total_flights"), F.avg("velocity").alias("avg_velocity")
    )


def in_air_percent(facts: DataFrame) -> DataFrame:
    """One row: 100 x airborne facts / all facts; null without facts."""
    return facts.agg(
        F.try_divide(
            F.count_if(~F.col("on_ground")) * F.lit(100.0), F.count(F.lit(1)).cast("double")
        ).alias("in_air_percent")
    )


def air_ground_ratio(facts: DataFrame) -> DataFrame:
    """One row: airborne and grounded fact counts and their ratio (null without grounded facts)."""
    counts = facts.agg(
        F.count_if(~F.col("on_ground")).alias("in_air"),
        F.count_if(F.col("on_ground")).alias("on_ground"),
    )
    return counts.select(
        "in_air", "on_ground",
        F.try_divide(F.col("in_air").cast("double"), F.col("on_ground").cast("double")).alias("ratio"),
    )


def total_flights(facts: DataFrame) -> DataFrame:
    """One row: fact count (observations, not flights) and distinct addresses beside it."""
    return facts.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_distinct("icao24").alias("distinct_aircraft"),
    )


def peak_hours(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest UTC date-hours; ties go to the earlier date-hour. Planned as a top-k."""
    counts = facts.groupBy("flight_date", "hour").agg(F.count(F.lit(1)).alias("total_flights"))
    order = [F.desc("total_flights"), F.asc("flight_date"), F.asc("hour")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "flight_date", "hour", "total_flights",
    )


def geo_heatmap(facts: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Facts per grid cell named by its south-west corner; cells outside the fetch area stay."""
    return facts.groupBy(
        cell_floor("longitude", cell_degrees).alias("cell_lon"),
        cell_floor("latitude", cell_degrees).alias("cell_lat"),
    ).agg(F.count(F.lit(1)).alias("observations"))


def hourly_distribution(facts: DataFrame) -> DataFrame:
    """Fact count and share per UTC hour of day across all dates; shares sum to 1.

    The share's denominator is a window over the (at most 24) aggregated rows.
    """
    per_hour = facts.groupBy("hour").agg(F.count(F.lit(1)).alias("total_flights"))
    return per_hour.select(
        "hour", "total_flights",
        (F.col("total_flights") / F.sum("total_flights").over(Window.partitionBy())).alias("share"),
    )


def live_map(facts: DataFrame, as_of: dt.datetime | str = "2024-03-16 00:15:00",
             max_age: int = 1800) -> DataFrame:
    """Newest position of each aircraft heard in ``(as_of - max_age, as_of]`` (UTC)."""
    end = _as_of_seconds(as_of)
    recent = facts.where((F.col("last_contact") > end - F.lit(max_age)) & (F.col("last_contact") <= end))
    latest = latest_per_aircraft(recent, LATEST_BY_EVENT, ["event_time"] + POSITION_COLUMNS)
    return latest.select("icao24", "event_time", *POSITION_COLUMNS)


def latest_positions_by_country(observations: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest position of each aircraft with its country from the merged aircraft dimension.

    An address in ``dim`` takes its smallest-key row's country; an address the
    dimension lacks takes the country a merge would give it. One aggregation finds
    both: observations without an event time count for the country only.
    """
    fact = F.when(F.col("last_contact").isNotNull(), latest_struct(LATEST_BY_INGESTION, POSITION_COLUMNS))
    latest = observations.groupBy("icao24").agg(F.max(fact).alias("best"), first_country().alias("_new_country"))
    known = dimension_countries(dim).withColumn("_known", F.lit(True))
    joined = latest.where(F.col("best").isNotNull()).join(known, "icao24", "left")
    country = F.when(F.col("_known"), F.col("origin_country")).otherwise(F.col("_new_country"))
    return joined.select("icao24", country.alias("origin_country"), *[F.col("best." + c).alias(c) for c in POSITION_COLUMNS])


def altitude_bands(facts: DataFrame, width: int = 1000) -> DataFrame:
    """Aircraft per band of latest altitude; a null altitude forms its own band."""
    latest = latest_per_aircraft(facts, LATEST_BY_INGESTION, ["geo_altitude"])
    band = (F.floor(F.col("geo_altitude") / F.lit(float(width))) * F.lit(width)).cast("bigint")
    # latest_per_aircraft yields one row per address, so a plain count is the distinct count.
    return latest.groupBy(band.alias("band_start")).agg(F.count(F.lit(1)).alias("aircraft"))


def country_hourly_traffic(facts: DataFrame) -> DataFrame:
    """Facts and distinct addresses per reported country and UTC date and hour."""
    return facts.groupBy("origin_country", "flight_date", "hour").agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("icao24").alias("aircraft")
    )


def distinct_aircraft_per_hour(facts: DataFrame) -> DataFrame:
    """Exact distinct addresses and fact count per UTC date and hour."""
    return facts.groupBy("flight_date", "hour").agg(
        F.count_distinct("icao24").alias("aircraft"), F.count(F.lit(1)).alias("observations")
    )


def busiest_cells_per_hour(facts: DataFrame, k: int = 3, cell_degrees: float = 1.0) -> DataFrame:
    """For each UTC date and hour, the k grid cells with most facts (ties: smaller lon, then lat)."""
    cells = facts.groupBy(
        "flight_date", "hour",
        cell_floor("longitude", cell_degrees).alias("cell_lon"),
        cell_floor("latitude", cell_degrees).alias("cell_lat"),
    ).agg(F.count(F.lit(1)).alias("observations"))
    w = Window.partitionBy("flight_date", "hour").orderBy(
        F.desc("observations"), F.asc("cell_lon"), F.asc("cell_lat")
    )
    ranked = cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("flight_date", "hour", "rank", "cell_lon", "cell_lat", "observations")


def aircraft_daily_activity(facts: DataFrame) -> DataFrame:
    """Per address and UTC date: count, mean speed, top altitude, first and last contact."""
    return facts.groupBy("icao24", "flight_date").agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.avg("velocity").alias("avg_velocity"),
        F.max("geo_altitude").alias("max_altitude"),
        F.min("last_contact").alias("first_seen"),
        F.max("last_contact").alias("last_seen"),
    )


def stale_aircraft(facts: DataFrame, as_of: dt.datetime | str = "2024-03-24 00:00:00",
                   max_age: int = 21600) -> DataFrame:
    """Aircraft whose last contact at or before ``as_of`` is at least ``max_age`` seconds old."""
    end = _as_of_seconds(as_of)
    seen = facts.where(F.col("last_contact") <= end).groupBy("icao24").agg(
        F.max("last_contact").alias("last_seen")
    )
    return seen.where(F.col("last_seen") <= end - F.lit(max_age)).select(
        "icao24", "last_seen", (end - F.col("last_seen")).alias("seconds_since")
    )


def within_bbox(observations: DataFrame, lat_min: float = FETCH_AREA["lat_min"],
                lat_max: float = FETCH_AREA["lat_max"], lon_min: float = FETCH_AREA["lon_min"],
                lon_max: float = FETCH_AREA["lon_max"]) -> DataFrame:
    """Rows inside the box, edges included; the predicate reaches the Parquet scan."""
    return observations.where(in_area("latitude", "longitude", lat_min, lat_max, lon_min, lon_max))


TRAFFIC_VOLUME_SQL = f"""WITH {FACTS_CTE}
SELECT make_timestamp((last_contact - last_contact % 3600) * 1000000) AS bucket_start, count(*) AS observations
FROM facts GROUP BY 1"""

ALTITUDE_TREND_SQL = f"""WITH {FACTS_CTE}
SELECT make_timestamp((last_contact - last_contact % 86400) * 1000000) AS bucket_start,
       avg(geo_altitude) AS avg_altitude
FROM facts GROUP BY 1"""

FLIGHTS_VS_SPEED_SQL = f"""WITH {FACTS_CTE}
SELECT flight_date, hour, count(*) AS total_flights, avg(velocity) AS avg_velocity
FROM facts GROUP BY flight_date, hour"""

IN_AIR_PERCENT_SQL = f"""WITH {FACTS_CTE}
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE NOT on_ground) / count(*) END AS in_air_percent
FROM facts"""

AIR_GROUND_RATIO_SQL = f"""WITH {FACTS_CTE},
c AS (SELECT count(*) FILTER (WHERE NOT on_ground) AS in_air,
             count(*) FILTER (WHERE on_ground) AS on_ground FROM facts)
SELECT in_air, on_ground, CASE WHEN on_ground = 0 THEN NULL ELSE in_air / on_ground END AS ratio FROM c"""

TOTAL_FLIGHTS_SQL = f"""WITH {FACTS_CTE}
SELECT count(*) AS total_flights, count(DISTINCT icao24) AS distinct_aircraft FROM facts"""

PEAK_HOURS_SQL = f"""WITH {FACTS_CTE},
c AS (SELECT flight_date, hour, count(*) AS total_flights FROM facts GROUP BY flight_date, hour),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_flights DESC, flight_date, hour) AS INTEGER) AS rank,
             flight_date, hour, total_flights FROM c)
SELECT * FROM r WHERE rank <= 5"""

GEO_HEATMAP_SQL = f"""WITH {FACTS_CTE}
SELECT CAST(floor(longitude / 1.0) * 1.0 AS DOUBLE) AS cell_lon,
       CAST(floor(latitude / 1.0) * 1.0 AS DOUBLE) AS cell_lat,
       count(*) AS observations
FROM facts GROUP BY 1, 2"""

HOURLY_DISTRIBUTION_SQL = f"""WITH {FACTS_CTE},
c AS (SELECT hour, count(*) AS total_flights FROM facts GROUP BY hour)
SELECT hour, total_flights, total_flights / sum(total_flights) OVER () AS share FROM c"""

LIVE_MAP_SQL = f"""WITH {FACTS_CTE},
r AS (
  SELECT icao24, event_time, longitude, latitude, geo_altitude, velocity,
         row_number() OVER (PARTITION BY icao24
                            ORDER BY last_contact DESC NULLS LAST, ingestion_time DESC NULLS LAST,
                                     longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                                     geo_altitude DESC NULLS LAST, velocity DESC NULLS LAST) AS rn
  FROM facts
  WHERE event_time > TIMESTAMP '2024-03-16 00:15:00' - INTERVAL 1800 SECOND
    AND event_time <= TIMESTAMP '2024-03-16 00:15:00'
)
SELECT icao24, event_time, longitude, latitude, geo_altitude, velocity FROM r WHERE rn = 1"""

LATEST_POSITIONS_BY_COUNTRY_SQL = f"""WITH {FACTS_CTE},
latest AS (
  SELECT icao24, longitude, latitude, geo_altitude, velocity,
         row_number() OVER (PARTITION BY icao24
                            ORDER BY ingestion_time DESC NULLS LAST, last_contact DESC NULLS LAST,
                                     longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                                     geo_altitude DESC NULLS LAST, velocity DESC NULLS LAST) AS rn
  FROM facts
),
dimc AS (
  SELECT icao24, origin_country,
         row_number() OVER (PARTITION BY icao24 ORDER BY aircraft_key) AS rn
  FROM aircraft_dim
),
firstc AS (
  SELECT icao24, origin_country,
         row_number() OVER (PARTITION BY icao24
                            ORDER BY (origin_country IS NULL), (last_contact IS NULL), last_contact,
                                     origin_country) AS rn
  FROM observations
)
SELECT l.icao24,
       CASE WHEN d.icao24 IS NOT NULL THEN d.origin_country ELSE f.origin_country END AS origin_country,
       l.longitude, l.latitude, l.geo_altitude, l.velocity
FROM latest l
LEFT JOIN dimc d ON d.icao24 = l.icao24 AND d.rn = 1
LEFT JOIN firstc f ON f.icao24 = l.icao24 AND f.rn = 1
WHERE l.rn = 1"""

ALTITUDE_BANDS_SQL = f"""WITH {FACTS_CTE},
latest AS (
  SELECT icao24, geo_altitude,
         row_number() OVER (PARTITION BY icao24
                            ORDER BY ingestion_time DESC NULLS LAST, last_contact DESC NULLS LAST,
                                     longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                                     geo_altitude DESC NULLS LAST, velocity DESC NULLS LAST) AS rn
  FROM facts
)
SELECT CAST(floor(geo_altitude / 1000.0) * 1000 AS BIGINT) AS band_start, count(DISTINCT icao24) AS aircraft
FROM latest WHERE rn = 1 GROUP BY 1"""

COUNTRY_HOURLY_TRAFFIC_SQL = f"""WITH {FACTS_CTE}
SELECT origin_country, flight_date, hour, count(*) AS observations, count(DISTINCT icao24) AS aircraft
FROM facts GROUP BY origin_country, flight_date, hour"""

DISTINCT_AIRCRAFT_PER_HOUR_SQL = f"""WITH {FACTS_CTE}
SELECT flight_date, hour, count(DISTINCT icao24) AS aircraft, count(*) AS observations
FROM facts GROUP BY flight_date, hour"""

BUSIEST_CELLS_PER_HOUR_SQL = f"""WITH {FACTS_CTE},
c AS (
  SELECT flight_date, hour, CAST(floor(longitude) AS DOUBLE) AS cell_lon, CAST(floor(latitude) AS DOUBLE) AS cell_lat,
         count(*) AS observations
  FROM facts GROUP BY 1, 2, 3, 4
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY flight_date, hour
                                    ORDER BY observations DESC, cell_lon, cell_lat) AS INTEGER) AS rank
  FROM c
)
SELECT flight_date, hour, rank, cell_lon, cell_lat, observations FROM r WHERE rank <= 3"""

AIRCRAFT_DAILY_ACTIVITY_SQL = f"""WITH {FACTS_CTE}
SELECT icao24, flight_date, count(*) AS snapshot_count, avg(velocity) AS avg_velocity,
       max(geo_altitude) AS max_altitude, min(last_contact) AS first_seen, max(last_contact) AS last_seen
FROM facts GROUP BY icao24, flight_date"""

STALE_AIRCRAFT_SQL = f"""WITH {FACTS_CTE},
s AS (
  SELECT icao24, max(last_contact) AS last_seen FROM facts
  WHERE last_contact <= epoch(TIMESTAMP '2024-03-24 00:00:00') GROUP BY icao24
)
SELECT icao24, last_seen, CAST(epoch(TIMESTAMP '2024-03-24 00:00:00') AS BIGINT) - last_seen AS seconds_since
FROM s WHERE last_seen <= epoch(TIMESTAMP '2024-03-24 00:00:00') - 21600"""

WITHIN_BBOX_SQL = """SELECT * FROM observations
WHERE latitude BETWEEN 6 AND 37.5 AND longitude BETWEEN 68 AND 97.5"""


# Transponder codes reserved for emergencies, with their standard meanings.
EMERGENCY_SQUAWKS = {"7500": "unlawful interference", "7600": "radio failure", "7700": "general emergency"}


def airline_traffic(facts: DataFrame) -> DataFrame:
    """Facts, distinct aircraft and mean speed per airline and UTC date.

    The airline is the three-letter code before the number of a call sign, in upper
    case; call signs of another form, or none, count under an empty code.
    """
    code = F.upper(F.regexp_extract(F.coalesce("callsign", F.lit("")), "^ *([A-Za-z]{3})[0-9]", 1))
    by_aircraft = facts.groupBy(code.alias("airline"), "flight_date", "icao24").agg(
        F.count(F.lit(1)).alias("n"), F.sum("velocity").alias("speed"), F.count("velocity").alias("speeds"))
    return by_aircraft.groupBy("airline", "flight_date").agg(
        F.sum("n").alias("observations"), F.count(F.lit(1)).alias("aircraft"),
        F.try_divide(F.sum("speed"), F.sum("speeds")).alias("avg_velocity"))


def emergency_squawks(facts: DataFrame) -> DataFrame:
    """Per address and emergency code: meaning, first and last contact, facts and last position.

    The last position comes from a partial ``max`` over a struct ordered by
    event time, like the latest-position mart.
    """
    meaning = F.create_map(*[F.lit(x) for kv in EMERGENCY_SQUAWKS.items() for x in kv])
    alerts = facts.where(F.col("squawk").isin(list(EMERGENCY_SQUAWKS)))
    per = alerts.groupBy("icao24", "squawk").agg(
        F.min("last_contact").alias("first_seen"),
        F.max("last_contact").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.max(F.struct("last_contact", "ingestion_time", "longitude", "latitude")).alias("_last"),
    )
    return per.select(
        "icao24", "squawk", meaning[F.col("squawk")].alias("meaning"), "first_seen", "last_seen",
        "observations", F.col("_last.longitude").alias("last_longitude"),
        F.col("_last.latitude").alias("last_latitude"),
    )


EMERGENCY_SQUAWKS_SQL = f"""WITH {FACTS_CTE},
r AS (
  SELECT icao24, squawk, last_contact, longitude, latitude,
         row_number() OVER (PARTITION BY icao24, squawk
                            ORDER BY last_contact DESC, ingestion_time DESC, longitude DESC, latitude DESC) AS rn
  FROM facts WHERE squawk IN ('7500', '7600', '7700')
)
SELECT icao24, squawk,
       CASE squawk WHEN '7500' THEN 'unlawful interference' WHEN '7600' THEN 'radio failure'
                   ELSE 'general emergency' END AS meaning,
       min(last_contact) AS first_seen, max(last_contact) AS last_seen, count(*) AS observations,
       max(CASE WHEN rn = 1 THEN longitude END) AS last_longitude,
       max(CASE WHEN rn = 1 THEN latitude END) AS last_latitude
FROM r GROUP BY icao24, squawk"""

AIRLINE_TRAFFIC_SQL = f"""WITH {FACTS_CTE}
SELECT upper(regexp_extract(coalesce(callsign, ''), '^ *([A-Za-z]{{3}})[0-9]', 1)) AS airline, flight_date,
       count(*) AS observations, count(DISTINCT icao24) AS aircraft, avg(velocity) AS avg_velocity
FROM facts GROUP BY ALL"""
