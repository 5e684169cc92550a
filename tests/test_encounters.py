"""Close encounters against a comparison of all pairs: at cell edges, poles, 180 degrees, in crowds."""

from __future__ import annotations

import math
import random

import pytest
from compare import assert_same_rows
from skymart.operators import encounters
from skymart.sources.tables import read_table

T0 = 1_709_251_200


def distance(a, b):
    p, q = math.radians(a[3]), math.radians(b[3])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((math.radians(b[2]) - math.radians(a[2])) / 2) ** 2
    return 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(h)))


def brute_force(rows, seconds=10, height=304.8, metres=9260.0):
    out = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and not a[5] and not b[5] and abs(a[1] - b[1]) <= seconds and abs(a[4] - b[4]) < height and (d := distance(a, b)) < metres:
                t = min(a[1], b[1])
                first, least = out.get((a[0], b[0], t // 86400), (t, d))
                out[a[0], b[0], t // 86400] = min(first, t), min(least, d)
    return out


@pytest.mark.parametrize("where", ["equator", "north pole", "south pole", "far north", "date line"])
@pytest.mark.parametrize("crowd", [5, 10_000])
def test_pairs_equal_brute_force(spark, where, crowd):
    # Made-up positions for the test, close together around a place; every third row has the shared address.
    rng = random.Random(where)
    lon, lat = {"equator": (0.0, 0.0), "north pole": (0.0, 89.95), "south pole": (10.0, -89.9), "far north": (100.0, 85.0), "date line": (180.0, 40.0)}[where]
    rows = []
    for i in range(400):
        wide = 180.0 if "pole" in where else 0.4 / math.cos(math.radians(lat))
        x = (lon + rng.uniform(-wide, wide) + 180) % 360 - 180
        y = max(-90.0, min(90.0, lat + rng.uniform(-0.3, 0.3)))
        rows.append(("000000" if i % 3 == 0 else f"a{i % 23:05}", T0 + 86_380 + rng.randint(0, 60), x, y, rng.choice([-10.0, 300.0, 304.8, 609.6, 1219.2, 1300.0]), rng.random() < 0.1))
    frame = spark.createDataFrame(rows + rows[:50], "icao24 string, last_contact long, longitude double, latitude double, geo_altitude double, on_ground boolean")
    got = {(r.icao24_a, r.icao24_b, r.first_time // 86400): (r.first_time, r.min_distance_m) for r in encounters.close_encounters(frame, crowd=crowd).collect()}
    want = brute_force(rows)
    assert want and got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], rel_tol=1e-6, abs_tol=1e-3) for k in want)


def test_rows_are_copied_to_few_cells(spark):
    # Made-up positions for the test, spread evenly.
    rng = random.Random(1)
    rows = [(T0 + rng.randint(0, 86_400), rng.uniform(68.0, 97.5), rng.uniform(6.0, 37.5), rng.uniform(0.0, 12_000.0)) for _ in range(4_000)]
    frame = spark.createDataFrame(rows, "last_contact long, longitude double, latitude double, geo_altitude double")
    assert len(rows) < encounters.Grid(9260.0, 304.8, 10).reached_cells(frame).count() < 3 * len(rows)


def test_table_matches_sql(spark, tables_dir):
    assert_same_rows(encounters.close_encounters(read_table(spark, tables_dir, "observations")), tables_dir, encounters.CLOSE_ENCOUNTERS_SQL)
