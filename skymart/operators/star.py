"""Star schema: aircraft and time dimensions and the observation fact.

Both dimensions are insert-only: a merge appends rows for natural keys the
dimension lacks and never changes existing rows, so running a merge twice
adds nothing the second time. Surrogate keys for new aircraft are the
current maximum plus a rank that is computed per two-character address
prefix, so no single task has to sort every new address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.joins import broadcast_if_small
from skymart.functions.time import date_parts, utc_date, utc_time
from skymart.schema import AIRCRAFT_DIM_SCHEMA, FACT_COLUMNS, TIME_DIM_SCHEMA
from skymart.sources.tables import shared_dir


def first_country() -> Column:
    """An aggregate: the country of a group's earliest-contact observation.

    Among rows with a non-null country, the earliest ``last_contact`` wins
    (null times last), then the alphabetically first country. Null when the
    group never reports a country. A ``min`` over a struct keeps it a
    partial aggregate.
    """
    candidate = F.when(
        F.col("origin_country").isNotNull(),
        F.struct(
            F.col("last_contact").isNull().alias("no_time"),
            F.col("last_contact").alias("last_contact"),
            F.col("origin_country").alias("origin_country"),
        ),
    )
    return F.min(candidate).getField("origin_country")


def distinct_aircraft(observations: DataFrame) -> DataFrame:
    """One row per address with one country, its :func:`first_country`."""
    return observations.groupBy("icao24").agg(first_country().alias("origin_country"))


def time_rows(seconds: DataFrame) -> DataFrame:
    """Time-dimension columns for a one-column frame of distinct epoch seconds ``time_key``."""
    parts = date_parts("time_key")
    return seconds.select(
        F.col("time_key").cast("bigint").alias("time_key"),
        utc_time("time_key").alias("event_time"),
        utc_date("time_key").alias("flight_date"),
        *[parts[p].alias(p) for p in ("year", "month", "day", "hour")],
    )


def distinct_times(observations: DataFrame) -> DataFrame:
    """One row per distinct non-null ``last_contact`` with its UTC calendar parts."""
    seconds = (
        observations.where(F.col("last_contact").isNotNull())
        .select(F.col("last_contact").alias("time_key"))
        .distinct()
    )
    return time_rows(seconds)


def assign_keys(new_rows: DataFrame, existing_keys: DataFrame, natural_key: str,
                key_name: str, prefix_chars: int = 2) -> DataFrame:
    """Give each row of ``new_rows`` (unique on ``natural_key``) a new unique bigint key.

    Keys continue after the largest existing key (one scalar read). Rows are ranked by natural
    key within buckets of its first ``prefix_chars`` characters; each bucket's
    offset is the running total of the bucket sizes before it. The bucket
    table has at most one row per distinct prefix, so its window is small,
    and the per-bucket ranking is spread over many tasks. The result equals a
    plain ``row_number`` over the natural key.
    """
    base = existing_keys.agg(F.max(key_name)).first()[0] or 0
    keyed = new_rows.withColumn("_bucket", F.substring(F.col(natural_key), 1, prefix_chars))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = keyed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(natural_key))
    )
    return (
        ranked.join(offsets, "_bucket")
        .withColumn(key_name, (F.lit(base) + F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_bucket", "_rank", "_offset")
    )


def new_aircraft(dim: DataFrame, observations: DataFrame) -> DataFrame:
    """Dimension rows for addresses of ``observations`` that ``dim`` lacks, with new keys.

    The new addresses are kept in the shared working folder: they are needed twice to number
    them, and the observations are read once.
    """
    shared_dir(observations.sparkSession)
    missing = distinct_aircraft(observations).join(dim.select("icao24"), "icao24", "left_anti").checkpoint()
    keyed = assign_keys(missing, dim.select("aircraft_key"), "icao24", "aircraft_key")
    return keyed.select(*AIRCRAFT_DIM_SCHEMA.fieldNames())


def merge_aircraft(dim: DataFrame, observations: DataFrame) -> DataFrame:
    """The dimension after an insert-only merge: every existing row plus the new ones."""
    return dim.select(*AIRCRAFT_DIM_SCHEMA.fieldNames()).unionByName(new_aircraft(dim, observations))


def new_times(time_dim: DataFrame, observations: DataFrame) -> DataFrame:
    """Time-dimension rows for event seconds of ``observations`` not yet in ``time_dim``."""
    seconds = (
        observations.where(F.col("last_contact").isNotNull())
        .select(F.col("last_contact").alias("time_key"))
        .distinct()
        .join(time_dim.select("time_key"), "time_key", "left_anti")
    )
    return time_rows(seconds).select(*TIME_DIM_SCHEMA.fieldNames())


def merge_times(time_dim: DataFrame, observations: DataFrame) -> DataFrame:
    """The time dimension after an insert-only merge of the batch's event seconds."""
    return time_dim.select(*TIME_DIM_SCHEMA.fieldNames()).unionByName(new_times(time_dim, observations))


def aircraft_keys(dim: DataFrame) -> DataFrame:
    """One key per address: the smallest, so an address with two rows is not doubled."""
    return dim.groupBy("icao24").agg(F.min("aircraft_key").alias("aircraft_key"))


def dimension_countries(dim: DataFrame) -> DataFrame:
    """One country per address: that of its smallest-key row (possibly null)."""
    pick = dim.groupBy("icao24").agg(
        F.min(F.struct("aircraft_key", "origin_country")).alias("pick")
    )
    return pick.select("icao24", F.col("pick.origin_country").alias("origin_country"))


def load_facts(observations: DataFrame, dim: DataFrame, with_icao24: bool = False,
               keep: list[str] | None = None) -> DataFrame:
    """One fact per observation with an event time whose address is in ``dim``.

    ``time_key`` is the event second itself, so no join with the time
    dimension is needed. The per-address key table has one row per aircraft;
    it is broadcast when a count shows it is small, and otherwise joined by
    shuffle, where adaptive execution splits the partitions of hot addresses.
    """
    keys = broadcast_if_small(aircraft_keys(dim))
    facts = observations.where(F.col("last_contact").isNotNull()).join(keys, "icao24", "inner")
    facts = facts.withColumn("time_key", F.col("last_contact"))
    cols = (["icao24"] if with_icao24 else []) + FACT_COLUMNS + list(keep or [])
    return facts.select(*cols)


DISTINCT_AIRCRAFT_SQL = """WITH ranked AS (
  SELECT icao24, origin_country,
         row_number() OVER (PARTITION BY icao24
                            ORDER BY (origin_country IS NULL), (last_contact IS NULL), last_contact,
                                     origin_country) AS rn
  FROM observations
)
SELECT icao24, CASE WHEN origin_country IS NOT NULL THEN origin_country END AS origin_country
FROM ranked WHERE rn = 1"""

DISTINCT_TIMES_SQL = """SELECT DISTINCT last_contact AS time_key,
       make_timestamp(last_contact * 1000000) AS event_time,
       CAST(make_timestamp(last_contact * 1000000) AS DATE) AS flight_date,
       CAST(year(make_timestamp(last_contact * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(last_contact * 1000000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(last_contact * 1000000)) AS INTEGER) AS day,
       CAST(hour(make_timestamp(last_contact * 1000000)) AS INTEGER) AS hour
FROM observations
WHERE last_contact IS NOT NULL"""

# Facts resolved through the given dimension; keys of existing rows are fixed.
LOAD_FACTS_SQL = """WITH keys AS (SELECT icao24, min(aircraft_key) AS aircraft_key FROM aircraft_dim GROUP BY icao24)
SELECT k.aircraft_key, o.last_contact AS time_key, o.longitude, o.latitude, o.geo_altitude, o.velocity,
       o.vertical_rate, o.on_ground, o.ingestion_time
FROM observations o JOIN keys k ON o.icao24 = k.icao24
WHERE o.last_contact IS NOT NULL"""

