"""Sequence analyses on a hot address whose legs cross many time buckets, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

from skymart.operators import history, positions, sequences
from skymart.operators.facts import facts

T0 = dt.datetime(2024, 3, 1)


def _rows():
    # Made-up positions for the test: one hot address with most rows, bursts and long pauses.
    rnd = random.Random(7)
    rows, t = [], 1_709_251_200
    for i in range(3000):
        t += rnd.choice([0, 1, 5, 30, 200, 1799, 1800, 1801, 5000])
        ground = rnd.random() < 0.3
        rows.append(("000000", t, ground, 70.0 + (i % 50) / 10, 20.0 + (i % 30) / 10, T0))
        if rnd.random() < 0.1:
            rows.append(("000000", t, ground, 70.0 + (i % 50) / 10, 20.0 + (i % 30) / 10, T0))
    for a in ("aa0001", "aa0002"):
        for k in range(20):
            rows.append((a, 1_709_251_200 + k * 900, k % 4 == 0, 75.0, 25.0, T0))
    return rows


def _frame(spark):
    df = spark.createDataFrame(
        _rows(), "icao24 string, last_contact bigint, on_ground boolean, longitude double, latitude double, "
                 "ingestion_time timestamp_ntz",
    )
    return facts(df.withColumn("geo_altitude", df.longitude * 100))


def _legs(rows, gap=1800):
    out = []
    for a in sorted({r[0] for r in rows}):
        ts = sorted((r[1], r[3] * 100) for r in rows if r[0] == a)
        prev = None
        for t, alt in ts:
            if prev is None or t - prev > gap:
                out.append([a, t, t, 0, alt])
            leg = out[-1]
            leg[2], leg[3], leg[4] = t, leg[3] + 1, max(leg[4], alt)
            prev = t
    return sorted(tuple(x) for x in out)


def _events(rows):
    out = []
    for a in sorted({r[0] for r in rows}):
        ts = sorted((r[1], r[5], r[2], r[3], r[4]) for r in rows if r[0] == a)
        for (_, _, g0, _, _), (t, _, g1, lon, lat) in zip(ts, ts[1:]):
            if g0 != g1:
                out.append((a, t, "landing" if g1 else "takeoff", lon, lat))
    return sorted(out)


def _jumps(rows, max_speed=350.0):
    import math

    out = []
    for a in sorted({r[0] for r in rows}):
        ts = sorted((r[1], r[5], r[3], r[4]) for r in rows if r[0] == a)
        for (t0, _, lon0, lat0), (t1, _, lon1, lat1) in zip(ts, ts[1:]):
            if t0 == t1:
                continue
            p0, p1 = math.radians(lat0), math.radians(lat1)
            h = math.sin((p1 - p0) / 2) ** 2 + math.cos(p0) * math.cos(p1) * math.sin(
                (math.radians(lon1) - math.radians(lon0)) / 2) ** 2
            d = 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(h)))
            if d / (t1 - t0) > max_speed:
                out.append((a, t0, t1, d))
    return sorted(out)


def test_hot_address_legs_and_events_match_brute_force(spark):
    f = _frame(spark)
    rows = _rows()
    for width in (300, 3600):
        legs = sorted(tuple(r) for r in sequences.flight_legs(f, bucket_seconds=width).collect())
        assert legs == _legs(rows)
        events = sorted(tuple(r) for r in sequences.takeoff_landing_events(f, bucket_seconds=width).collect())
        assert events == _events(rows)
        jumps = sorted((r.icao24, r.from_time, r.to_time, r.distance_m)
                       for r in sequences.implausible_jumps(f, bucket_seconds=width).collect())
        want = _jumps(rows)
        assert [j[:3] for j in jumps] == [w[:3] for w in want]
        assert all(abs(j[3] - w[3]) <= 1e-6 * max(1.0, w[3]) for j, w in zip(jumps, want))


def _routes(rows):
    trips = {}
    for a in sorted({r[0] for r in rows}):
        origin, flying = None, False
        for _, _, ground, lon, lat in sorted({(r[1], r[5], r[2], r[3], r[4]) for r in rows if r[0] == a}):
            here = (math.floor(lon), math.floor(lat))
            if ground:
                if flying and origin:
                    trips.setdefault((*origin, *here), []).append(a)
                origin = here
            flying = not ground
    return sorted((*map(float, k), len(v), len(set(v))) for k, v in trips.items())


def test_routes_over_many_buckets(spark):
    rows = _rows()
    for width in (300, 3600):
        got = sequences.route_matrix(_frame(spark), bucket_seconds=width).collect()
        assert sorted(map(tuple, got)) == _routes(rows)


def test_gaps_at_bucket_edges(spark):
    # Made-up seconds for the test: pauses of about the gap, and some that skip whole buckets.
    rnd, t, times = random.Random(2), 1_709_251_200, []
    for _ in range(3000):
        t += rnd.choice([1, 1, 60, 899, 900, 901, 86_400, 200_000])
        times += [t] * rnd.randint(1, 2)
    heard = spark.createDataFrame([(x,) for x in times], "last_contact long")
    ordered = sorted(set(times))
    want = [(a, b, b - a) for a, b in zip(ordered, ordered[1:]) if b - a > 900]
    for width in (900, 86_400):
        assert sorted(map(tuple, sequences.feed_gaps(heard, bucket_seconds=width).collect())) == want


def test_country_versions_of_a_shared_address(spark):
    # Made-up reports for the test: countries change often, return, and share seconds.
    rnd, t, rows = random.Random(5), 1_709_251_200, []
    for _ in range(4000):
        t += rnd.choice([0, 0, 30, 600, 90_000])
        rows.append((rnd.choice(["000000", "000000", "abc123"]), t, rnd.choice(["India", "India", "India", "Nepal", "", None])))
    want = []
    for a in ("000000", "abc123"):
        seconds = {}
        for address, second, country in rows:
            if address == a and country is not None:
                seconds[second] = min(country, seconds.get(second, country))
        starts = [(s, c) for k, (s, c) in enumerate(sorted(seconds.items())) if not k or sorted(seconds.items())[k - 1][1] != c]
        want += [(a, c, s, following[0] if following else None, not following) for (s, c), following in zip(starts, [*starts[1:], None])]
    reports = spark.createDataFrame(rows, "icao24 string, last_contact long, origin_country string").repartition(5)
    assert sorted(map(tuple, history.versions(history.country_runs(reports)).collect())) == sorted(want)


def _thinned(rows, max_error):
    """Kept points by the rule itself: each point is tried from the last kept one."""

    def off(a, b, m):
        share = (m[1] - a[1]) / (b[1] - a[1])
        lon, lat = a[3] + (b[3] - a[3]) * share, a[4] + (b[4] - a[4]) * share
        p, q = math.radians(m[4]), math.radians(lat)
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon - m[3]) / 2) ** 2
        return 2 * 6371000.0 * math.asin(math.sqrt(h))

    best = {(r[0], r[1]): r for r in sorted(rows, key=lambda r: (r[5], r[3], r[4]))}
    pieces = []
    for r in (best[k] for k in sorted(best)):
        last = pieces[-1][-1] if pieces else None
        if last and last[0] == r[0] and last[1] // 3600 == r[1] // 3600 and r[1] - last[1] <= 1800:
            pieces[-1].append(r)
        else:
            pieces.append([r])
    out = []
    for piece in pieces:
        at = 0
        out.append(piece[0])
        while at < len(piece) - 1:
            to = at + 1
            while to + 1 < len(piece) and all(off(piece[at], piece[to + 1], m) <= max_error for m in piece[at + 1 : to + 1]):
                to += 1
            out.append(piece[to])
            at = to
    return sorted((r[0], r[1], r[3], r[4]) for r in out)


def test_simplified_tracks_keep_the_points_that_the_rule_keeps(spark):
    rnd, t, rows = random.Random(8), 1_709_251_200, []
    lon, lat = 75.0, 25.0
    for i in range(4000):  # made-up flight for the test: mostly straight, with noise and turns
        t += rnd.choice([1, 5, 15, 15, 1900 if i % 50 == 0 else 10])
        lon, lat = lon + 0.002 * ((i // 40) % 3 - 1) + rnd.gauss(0, 0.001), lat + 0.002 + rnd.gauss(0, 0.001) - (4 if lat > 80 else 0)
        rows += [("000000", t, False, lon, lat, T0)] * rnd.randint(1, 2)
    frame = spark.createDataFrame(rows, "icao24 string, last_contact long, on_ground boolean, longitude double, latitude double, ingestion_time timestamp_ntz")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    got = positions.simplified_tracks(frame.selectExpr("*", "longitude * 2 as geo_altitude")).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) < 3500 and all(r.geo_altitude == r.longitude * 2 for r in got)
    assert sorted((r.icao24, r.last_contact, r.longitude, r.latitude) for r in got) == _thinned(rows, 1000.0)
