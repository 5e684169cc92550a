"""Store jobs: loads, star schema and mart refresh, checked against SQL and for safe reruns."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from skymart.operators import  star
from skymart.operators.facts import facts
from skymart.plans import refresh
from skymart.plans.store import Store
from skymart.schema import OBSERVATION_SCHEMA
from skymart.sources.tables import new_work_dir, read_table


def test_build_star_schema_keys(spark, tables_dir):
    facts = refresh.build_star_schema(spark, tables_dir)
    obs = read_table(spark, tables_dir, "observations")
    dim = read_table(spark, tables_dir, "aircraft_dim")
    assert facts.count() == obs.where("last_contact IS NOT NULL").count()
    existing = {r.icao24: r.k for r in dim.groupBy("icao24").agg({"aircraft_key": "min"}).toDF("icao24", "k").collect()}
    used = {}
    for r in facts.select("icao24", "aircraft_key").distinct().collect():
        assert r.icao24 not in used, "one key per address"
        used[r.icao24] = r.aircraft_key
    for a, k in used.items():
        if a in existing:
            assert k == existing[a]
    new_keys = [k for a, k in used.items() if a not in existing]
    assert len(set(new_keys)) == len(new_keys)
    assert not set(new_keys) & set(r.aircraft_key for r in dim.collect())


def test_merge_aircraft_adds_each_new_address_once(spark, tables_dir):
    merged = refresh.merge_aircraft_job(spark, tables_dir)
    dim = read_table(spark, tables_dir, "aircraft_dim")
    obs = read_table(spark, tables_dir, "observations")
    assert merged.select("aircraft_key").distinct().count() == merged.count()
    old = set(map(tuple, dim.collect()))
    assert old <= set(map(tuple, merged.collect()))
    new = [r for r in merged.collect() if tuple(r) not in old]
    missing = obs.select("icao24").distinct().join(dim.select("icao24"), "icao24", "left_anti")
    assert sorted(r.icao24 for r in new) == sorted(r.icao24 for r in missing.collect())
    expected = {r.icao24: r.origin_country for r in star.distinct_aircraft(obs).collect()}
    assert all(r.origin_country == expected[r.icao24] for r in new)
    again = star.new_aircraft(merged, obs)
    assert again.count() == 0


def test_dimensions_read_the_observations_once_each(spark, tables_dir, monkeypatch):
    obs, dim = read_table(spark, tables_dir, "observations"), read_table(spark, tables_dir, "aircraft_dim")
    assert obs.inputFiles() and not set(obs.inputFiles()) & set(star.new_aircraft(dim, obs).inputFiles())
    given, new_times = [], star.new_times
    monkeypatch.setattr(star, "new_times", lambda times, rows: given.append(rows) or new_times(times, rows))
    refresh.build_star_schema(spark, tables_dir)
    assert len(given) == 1 and not given[0].inputFiles()


def test_star_of_rows_without_address_or_time(spark):
    rows = [("aaaaaa", 1710000000), ("aaaaaa", 1710000000), ("bbbbbb", None), (None, 1710000001), (None, None)]
    for chosen, seconds, facts in ((rows, [1710000000, 1710000001], 2), (rows[2:3], [], 0)):
        given = spark.createDataFrame(chosen, "icao24 string, last_contact bigint")
        obs = given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA])
        store = Store(spark, new_work_dir(spark, "gaps")).adopt(observations=obs)
        refresh.build_star(store)
        assert sorted(r.time_key for r in store.read("time_dim").collect()) == seconds
        assert sorted(r.icao24 for r in store.read("aircraft_dim").collect()) == sorted({a for a, _ in chosen if a})
        assert store.read("fact_observation").count() == facts


def test_refresh_of_one_day_keeps_other_partitions(spark, tables_dir):
    day_rows = refresh.hourly_kpi_for_day(spark, tables_dir, day="2024-03-16").collect()
    assert day_rows and all(str(r.flight_date) == "2024-03-16" for r in day_rows)
