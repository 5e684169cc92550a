"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from skymart.sources.tables import read_table
from skymart.operators.facts import facts
from skymart.operators import kpis
from skymart.plans import reports as jobs


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_fact_filter_and_columns_reach_the_scan(spark, tables_dir):
    plan = plan_text(jobs.hourly_kpi(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(last_contact)]" in plan
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    for used in ("last_contact", "velocity", "geo_altitude", "on_ground"):
        assert used in schema
    for unused in ("callsign", "squawk", "sensors", "source_file", "heading"):
        assert unused not in schema


def latest_mart(spark, tables):
    return kpis.latest_position(facts(read_table(spark, tables, "observations")), by="ingestion")


def activity_mart(spark, tables):
    return kpis.aircraft_activity(facts(read_table(spark, tables, "observations")))


@pytest.mark.parametrize("job", [latest_mart, activity_mart, jobs.distinct_aircraft,
                                 jobs.altitude_bands, jobs.live_map])
def test_per_aircraft_results_aggregate_before_the_shuffle(spark, tables_dir, job):
    plan = plan_text(job(spark, tables_dir))
    assert "partial_" in plan, "a partial aggregate reduces hot addresses inside each task"
    assert "Window" not in plan.split("== Physical Plan ==")[1].split("\n\n")[0]


@pytest.mark.parametrize("job", [jobs.flight_legs, jobs.takeoff_landing_events, jobs.implausible_jumps,
                                 jobs.callsign_changes])
def test_sequence_windows_spread_an_address_over_time_buckets(spark, tables_dir, job):
    plan = plan_text(job(spark, tables_dir))
    assert "hashpartitioning(icao24" in plan and "_bucket" in plan
    windows = [line for line in plan.splitlines() if "Arguments:" in line and "row_number" not in line]
    assert windows


@pytest.mark.parametrize("job", [jobs.flight_legs, jobs.takeoff_landing_events, jobs.implausible_jumps,
                                 jobs.callsign_changes, jobs.latest_positions_by_country])
def test_observations_are_read_once(spark, tables_dir, job):
    df = job(spark, tables_dir)
    df.collect()
    final = plan_text(df, "simple").split("Initial Plan")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and "observations.parquet" in line]
    assert len(scans) == 1
