"""Approximate aggregates for cheap dashboards over large histories.

Each uses a mergeable sketch, so tasks build partial sketches and only the
sketches cross the shuffle:

* distinct aircraft: HyperLogLog++ (``approx_count_distinct``);
* speed quantiles: the Greenwald-Khanna summary behind ``percentile_approx``,
  whose answers are always values of the input;
* heavy hitters: the frequent-items sketch behind ``approx_top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.operators.facts import FACTS_CTE


def approx_distinct_aircraft_per_hour(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses per UTC date and hour (relative std. error ``rsd``)."""
    return facts.groupBy("flight_date", "hour").agg(
        F.approx_count_distinct("icao24", rsd=rsd).alias("approx_aircraft")
    )


def approx_velocity_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of speed per UTC date and hour (rank error about 1/accuracy)."""
    q = F.percentile_approx("velocity", [0.5, 0.9, 0.99], accuracy)
    per = facts.where(F.col("velocity").isNotNull()).groupBy("flight_date", "hour").agg(q.alias("_q"))
    return per.select(
        "flight_date", "hour",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_aircraft(facts: DataFrame, k: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """The k most frequently heard addresses with estimated fact counts, if at least 1 % of all facts.

    The sketch's count error is bounded by a small fraction of all facts
    (about 3.5 / ``max_items_tracked``), whatever the number of addresses.
    """
    top = facts.agg(
        F.expr(f"approx_top_k(icao24, {int(k)}, {int(max_items_tracked)})").alias("_top"),
        F.count(F.lit(1)).alias("_facts"),
    )
    return top.select(F.explode("_top").alias("_t"), "_facts").where("100 * _t.count >= _facts").select(
        F.col("_t.item").alias("icao24"), F.col("_t.count").cast("bigint").alias("approx_count")
    )


# Exact values the estimates are checked against.
DISTINCT_AIRCRAFT_PER_HOUR_EXACT_SQL = f"""WITH {FACTS_CTE}
SELECT flight_date, hour, count(DISTINCT icao24) AS aircraft FROM facts GROUP BY flight_date, hour"""

AIRCRAFT_FACT_COUNTS_SQL = f"""WITH {FACTS_CTE}
SELECT icao24, count(*) AS n FROM facts GROUP BY icao24"""
