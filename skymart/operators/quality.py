"""Data-quality reports: repeats, conflicting countries, per-file defects, late loads, ledger audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.geo import in_area
from skymart.functions.time import utc_date
from skymart.operators.facts import FACTS_CTE
from skymart.schema import FETCH_AREA, OBSERVATION_COLUMNS, STATE_COLUMNS

# Rows that one task groups by all their columns: some 100 MB of memory.
ROWS_PER_PART = 200_000


def dealt_out(observations: DataFrame, columns: list[str]) -> DataFrame:
    """The rows in as many parts as keep each small, rows that agree on ``columns`` together.

    Grouping whole rows hardly reduces them, so a fixed number of parts would
    need ever more memory each.
    """
    return observations.repartition(observations.count() // ROWS_PER_PART + 1, *columns)


def dedupe_observations(observations: DataFrame) -> DataFrame:
    """One copy of each exact row (all 19 columns, nulls equal).

    Rows differing only in ``source_file`` or ``ingestion_time`` both stay.
    Copies meet in one of many small parts, so memory stays bounded.
    """
    return dealt_out(observations.select(*OBSERVATION_COLUMNS), OBSERVATION_COLUMNS).distinct()


def repeated_states(observations: DataFrame) -> DataFrame:
    """States seen in two or more rows, compared on the 17 state columns (nulls equal)."""
    groups = dealt_out(observations, STATE_COLUMNS).groupBy(*STATE_COLUMNS).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("source_file").alias("files")
    )
    return groups.where(F.col("occurrences") >= 2).select("icao24", "last_contact", "occurrences", "files")


def country_conflicts(observations: DataFrame) -> DataFrame:
    """Addresses reporting two or more distinct non-null countries, with the sorted list."""
    per = observations.groupBy("icao24").agg(
        F.array_sort(F.collect_set("origin_country")).alias("countries"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where(F.size("countries") >= 2)


def quality_by_file(observations: DataFrame) -> DataFrame:
    """Per loaded file: rows, missing or suspicious values and exact repeats.

    Two aggregation levels: identical rows are first collapsed with their
    multiplicity, then summed per file. The number of collapsed rows per file
    is its number of distinct rows, so ``exact_repeats`` needs no second scan.
    """
    outside = ~F.coalesce(
        in_area("latitude", "longitude", FETCH_AREA["lat_min"], FETCH_AREA["lat_max"],
                FETCH_AREA["lon_min"], FETCH_AREA["lon_max"]),
        F.lit(False),
    )
    flags = {
        "null_last_contact": F.col("last_contact").isNull(),
        "null_on_ground": F.col("on_ground").isNull(),
        "null_velocity": F.col("velocity").isNull(),
        "null_geo_altitude": F.col("geo_altitude").isNull(),
        "blank_icao24": F.coalesce(F.col("icao24") == "", F.lit(False)),
        "outside_box": outside,
    }
    rows = dealt_out(observations, OBSERVATION_COLUMNS).groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_file = rows.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        *[F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).alias(name) for name, cond in flags.items()],
        F.count(F.lit(1)).alias("_distinct"),
    )
    return per_file.select(
        "source_file", "rows", *flags, (F.col("rows") - F.col("_distinct")).alias("exact_repeats")
    )


def late_arrivals(observations: DataFrame) -> DataFrame:
    """Rows per (UTC event date, load date) pair and how many days late the load was."""
    dated = observations.where(F.col("last_contact").isNotNull()).select(
        utc_date("last_contact").alias("flight_date"),
        F.col("ingestion_time").cast("date").alias("load_date"),
    )
    counts = dated.groupBy("flight_date", "load_date").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "flight_date", "load_date",
        F.datediff("load_date", "flight_date").cast("int").alias("days_late"), "rows",
    )


def file_ledger_audit(json_paths: DataFrame, ledger: DataFrame, observations: DataFrame) -> DataFrame:
    """Reconcile landed files, loaded rows and the ledger, one row per path.

    ``json_paths``: every landing path ending ``.json``, empty files included. Each input is
    reduced to one row per path before the outer joins, so the joins see unique keys.
    """
    landed = json_paths.select("source_file").distinct().withColumn("landed", F.lit(True))
    entries = ledger.groupBy("source_file").agg(F.count(F.lit(1)).alias("ledger_entries"))
    loaded = observations.groupBy("source_file").agg(F.count(F.lit(1)).alias("observation_rows"))
    paths = (
        landed.join(entries, "source_file", "full")
        .join(loaded, "source_file", "full")
        .where(F.col("source_file").isNotNull())
    )
    le = F.coalesce("ledger_entries", F.lit(0)).cast("bigint")
    orows = F.coalesce("observation_rows", F.lit(0)).cast("bigint")
    is_landed = F.coalesce("landed", F.lit(False))
    status = (
        F.when(le > 1, "registered_twice")
        .when((le == 0) & (orows > 0), "unregistered")
        .when(is_landed & (le == 0), "pending")
        .otherwise("ok")
    )
    return paths.select(
        "source_file", is_landed.alias("landed"), le.alias("ledger_entries"),
        orows.alias("observation_rows"), status.alias("status"),
    )


DEDUPE_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM observations"

REPEATED_STATES_SQL = """SELECT icao24, last_contact, count(*) AS occurrences, count(DISTINCT source_file) AS files
FROM observations
GROUP BY icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude,
         on_ground, velocity, heading, vertical_rate, sensors, geo_altitude, squawk, spi, position_source
HAVING count(*) >= 2"""

COUNTRY_CONFLICTS_SQL = """SELECT icao24, list_sort(list_distinct(list(origin_country))) AS countries, count(*) AS rows
FROM observations GROUP BY icao24
HAVING count(DISTINCT origin_country) >= 2"""

QUALITY_BY_FILE_SQL = """WITH d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM observations) GROUP BY source_file)
SELECT o.source_file, count(*) AS rows,
       count(*) FILTER (WHERE last_contact IS NULL) AS null_last_contact,
       count(*) FILTER (WHERE on_ground IS NULL) AS null_on_ground,
       count(*) FILTER (WHERE velocity IS NULL) AS null_velocity,
       count(*) FILTER (WHERE geo_altitude IS NULL) AS null_geo_altitude,
       count(*) FILTER (WHERE icao24 = '') AS blank_icao24,
       count(*) FILTER (WHERE NOT (latitude BETWEEN 6 AND 37.5 AND longitude BETWEEN 68 AND 97.5)) AS outside_box,
       count(*) - any_value(d.n) AS exact_repeats
FROM observations o JOIN d ON o.source_file = d.source_file
GROUP BY o.source_file"""

LATE_ARRIVALS_SQL = f"""WITH {FACTS_CTE}
SELECT flight_date, CAST(ingestion_time AS DATE) AS load_date,
       CAST(CAST(ingestion_time AS DATE) - flight_date AS INTEGER) AS days_late, count(*) AS rows
FROM facts GROUP BY 1, 2"""

FILE_LEDGER_AUDIT_SQL = """WITH paths AS (
  SELECT source_file FROM raw_snapshots WHERE source_file LIKE '%.json'
  UNION SELECT source_file FROM file_ledger
  UNION SELECT source_file FROM observations
),
landed AS (SELECT DISTINCT source_file FROM raw_snapshots WHERE source_file LIKE '%.json'),
le AS (SELECT source_file, count(*) AS n FROM file_ledger GROUP BY source_file),
ob AS (SELECT source_file, count(*) AS n FROM observations GROUP BY source_file)
SELECT p.source_file, l.source_file IS NOT NULL AS landed, coalesce(le.n, 0) AS ledger_entries,
       coalesce(ob.n, 0) AS observation_rows,
       CASE WHEN coalesce(le.n, 0) > 1 THEN 'registered_twice'
            WHEN coalesce(le.n, 0) = 0 AND coalesce(ob.n, 0) > 0 THEN 'unregistered'
            WHEN l.source_file IS NOT NULL AND coalesce(le.n, 0) = 0 THEN 'pending'
            ELSE 'ok' END AS status
FROM paths p
LEFT JOIN landed l ON l.source_file = p.source_file
LEFT JOIN le ON le.source_file = p.source_file
LEFT JOIN ob ON ob.source_file = p.source_file
WHERE p.source_file IS NOT NULL"""
