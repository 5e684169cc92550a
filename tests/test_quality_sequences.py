"""Quality, sequence and sketch jobs: reference SQL where exact, error bounds where approximate."""

from __future__ import annotations

from pathlib import Path

import pytest
from compare import assert_same_rows, rows_of_sql
from pyspark.sql import functions as F

from skymart.operators import approx, quality, sequences
from skymart.plans import reports as jobs
from skymart.sources.tables import read_table

CASES = {
    "repeated_states": (jobs.repeated_states, quality.REPEATED_STATES_SQL),
    "country_conflicts": (jobs.country_conflicts, quality.COUNTRY_CONFLICTS_SQL),
    "quality_by_file": (jobs.quality_by_file, quality.QUALITY_BY_FILE_SQL),
    "late_arrivals": (jobs.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "file_ledger_audit": (jobs.file_ledger_audit, quality.FILE_LEDGER_AUDIT_SQL),
    "flight_legs": (jobs.flight_legs, sequences.FLIGHT_LEGS_SQL),
    "takeoff_landing_events": (jobs.takeoff_landing_events, sequences.TAKEOFF_LANDING_EVENTS_SQL),
    "implausible_jumps": (jobs.implausible_jumps, sequences.IMPLAUSIBLE_JUMPS_SQL),
    "aircraft_tracks": (jobs.aircraft_tracks, sequences.AIRCRAFT_TRACKS_SQL),
    "callsign_changes": (jobs.callsign_changes, sequences.CALLSIGN_CHANGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("name", ["flight_legs", "takeoff_landing_events", "implausible_jumps", "quality_by_file",
                                  "callsign_changes"])
def test_job_matches_sql_on_odd_rows(spark, odd_tables_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_tables_dir), odd_tables_dir, sql)


def test_sequences_do_not_depend_on_bucket_width(spark, tables_dir):
    from skymart.operators.facts import facts
    from skymart.sources.tables import read_table

    f = facts(read_table(spark, tables_dir, "observations"))
    for op in (sequences.flight_legs, sequences.takeoff_landing_events, sequences.implausible_jumps,
               sequences.callsign_changes):
        a = sorted(map(tuple, op(f, bucket_seconds=600).collect()))
        b = sorted(map(tuple, op(f, bucket_seconds=86400 * 400).collect()))
        assert a == b


def test_approx_distinct_within_bound(spark, tables_dir):
    exact = {(d, h): n for d, h, n in rows_of_sql(tables_dir, approx.DISTINCT_AIRCRAFT_PER_HOUR_EXACT_SQL)}
    got = {(r.flight_date, r.hour): r.approx_aircraft for r in jobs.approx_distinct_aircraft_per_hour(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)


def test_approx_quantiles_within_bound(spark, tables_dir):
    from skymart.operators.facts import facts
    from skymart.sources.tables import read_table

    per = {}
    for r in facts(read_table(spark, tables_dir, "observations")).where("velocity IS NOT NULL").select(
            "flight_date", "hour", "velocity").collect():
        per.setdefault((r.flight_date, r.hour), []).append(r.velocity)
    got = {(r.flight_date, r.hour): (r.p50, r.p90, r.p99) for r in jobs.approx_velocity_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(per)
    for k, vals in per.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9, 0.99), got[k]):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1, (k, q, v)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_approx_top_aircraft_within_bound(spark, tables_dir, size):
    tables_dir = str(Path(tables_dir).parent / size)
    exact = dict(rows_of_sql(tables_dir, approx.AIRCRAFT_FACT_COUNTS_SQL))
    total = sum(exact.values())
    got = {r.icao24: r.approx_count for r in jobs.approx_top_aircraft(spark, tables_dir).collect()}
    assert len(got) <= 10
    for a, n in exact.items():
        if n > 0.05 * total:
            assert a in got
    for a, c in got.items():
        assert abs(c - exact[a]) <= 0.001 * total
        assert exact[a] >= 0.01 * total - 0.001 * total


def test_whole_rows_are_grouped_in_small_parts(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_PART", 500)
    rows = read_table(spark, tables_dir, "observations")
    parts = quality.dealt_out(rows.union(rows), ["icao24", "last_contact", "source_file"]).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in parts) < 2_500
    assert_same_rows(quality.quality_by_file(rows), tables_dir, quality.QUALITY_BY_FILE_SQL)
