"""Hotspots, imputation and forecast checked by their own criteria; upserts against full recomputation."""

from __future__ import annotations

import math
import random

import numpy as np
from compare import rows_of_spark, same_rows

from skymart.operators import kpis, models
from skymart.operators.facts import facts
from skymart.plans import reports as jobs
from skymart.plans import upserts
from skymart.sources.tables import read_table


def test_hotspots_are_a_fixed_point(spark, tables_dir):
    clusters = sorted(map(tuple, jobs.hotspot_clusters(spark, tables_dir).collect()))
    assert [c[0] for c in clusters] == list(range(8))
    pts = [(r.longitude, r.latitude) for r in facts(read_table(spark, tables_dir, "observations"))
           .where("on_ground = false").select("longitude", "latitude").collect()]
    members = {i: [] for i in range(8)}
    for x, y in pts:
        d = [math.hypot(x - c[1], y - c[2]) for c in clusters]
        members[d.index(min(d))].append((x, y))
    assert sum(c[3] for c in clusters) == len(pts)
    for cid, cx, cy, n in clusters:
        got = members[cid]
        assert len(got) == n and n > 0
        assert abs(sum(p[0] for p in got) / n - cx) <= 1e-6 and abs(sum(p[1] for p in got) / n - cy) <= 1e-6


def test_centres_move_far_in_few_passes(spark, monkeypatch):
    # Made-up positions, spread evenly: centres take many small steps before they rest.
    rng, passes, plain = random.Random(5), [], models.nearest_centre
    rows = [(rng.uniform(68, 97), rng.uniform(6, 37), False) for _ in range(20_000)]
    monkeypatch.setattr(models, "nearest_centre", lambda *a: passes.append(1) or plain(*a))
    monkeypatch.setattr(models, "BORDER_POINTS", 5_000)
    monkeypatch.setattr(models, "SEED_CELL", 1.0)
    frame = spark.createDataFrame(rows, "longitude double, latitude double, on_ground boolean")
    clusters = sorted(models.hotspot_clusters(frame).collect())
    x, y = np.array([r[:2] for r in rows]).T
    own = np.argmin([(x - c.center_lon) ** 2 + (y - c.center_lat) ** 2 for c in clusters], axis=0)
    for c in clusters:
        mine = own == c.cluster_id
        assert mine.sum() == c.points > 0
        assert abs(x[mine].mean() - c.center_lon) <= 1e-6 and abs(y[mine].mean() - c.center_lat) <= 1e-6
    assert 2 <= len(passes) <= 10

    border = np.column_stack([x, y, np.ones(len(x))])
    start = np.array([(70.0 + i, 10.0) for i in range(8)])
    rest = models.moved_centres(start, np.zeros((8, 3)), border, 1000.0, 1e-9)
    assert np.abs(models.moved_centres(rest, np.zeros((8, 3)), border, 0.0, 1e-9) - rest).max() <= 1e-8


def test_imputation_agrees_on_known_flags(spark, tables_dir):
    rows = jobs.on_ground_imputation(spark, tables_dir)
    known = rows.where("on_ground IS NOT NULL")
    agree = known.where("predicted = on_ground").count() / known.count()
    assert agree >= 0.97
    assert rows.where("predicted IS NULL OR filled IS NULL").count() == 0
    assert rows.where("on_ground IS NOT NULL AND filled <> on_ground").count() == 0
    assert rows.count() == facts(read_table(spark, tables_dir, "observations")).count()


def test_imputation_holds_up_on_later_loads(spark, tables_dir):
    from skymart.operators import models

    f = facts(read_table(spark, tables_dir, "observations"))
    model = models.train_surface_model(f.where("ingestion_time < TIMESTAMP_NTZ'2024-03-15 00:00:00'"))
    later = models.impute_on_ground(f.where("ingestion_time >= TIMESTAMP_NTZ'2024-03-15 00:00:00'"), model)
    known = later.where("on_ground IS NOT NULL")
    assert known.count() > 0
    assert known.where("predicted = on_ground").count() / known.count() >= 0.97


def test_forecast_equals_brute_force(spark, tables_dir):
    import collections
    import datetime as dt

    counts = collections.Counter(
        (r.flight_date, r.hour) for r in facts(read_table(spark, tables_dir, "observations")).select(
            "flight_date", "hour").collect()
    )
    last = max(d for d, _ in counts)
    days = [last - dt.timedelta(days=i) for i in range(7)]
    rows = {r.hour: r for r in jobs.hourly_traffic_forecast(spark, tables_dir).collect()}
    assert sorted(rows) == list(range(24))
    for h, r in rows.items():
        series = [counts.get((d, h), 0) for d in days if (d, h) <= max(counts)]
        assert r.forecast_date == last + dt.timedelta(days=1)
        assert math.isclose(r.forecast_observations, sum(series) / len(series)) and (r.low, r.high) == (min(series), max(series))


def test_upserts_equal_full_recompute_and_ignore_repeats(spark, tables_dir):
    f = facts(read_table(spark, tables_dir, "observations"))
    got = upserts.upsert_aircraft_activity(spark, tables_dir)
    assert same_rows(rows_of_spark(got), rows_of_spark(kpis.aircraft_activity(f)))
    got = upserts.upsert_latest_position(spark, tables_dir)
    assert same_rows(rows_of_spark(got), rows_of_spark(kpis.latest_position(f)))
