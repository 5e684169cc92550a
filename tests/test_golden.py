"""Five hand-written snapshots loaded in two runs through to the marts, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from skymart.operators import snapshots as snap
from skymart.plans.refresh import refresh_all
from skymart.plans.store import Store
from skymart.sources.landing import read_landing

# Made-up snapshots for the test: padded, blank and null call signs, a null surface flag on the
# corner of the area, a null id, null coordinates, a null event time, a load-time tie, a second
# country, a repeated state, a late file, a country change and an empty snapshot.
FIRST_LOAD = {
    "year=2024/month=01/day=01/snap_100010.json": """{"time": 1704103210, "states": [
  ["aaa001","ALP101  ","India",1704103199,1704103200,77.0,28.5,9900.0,false,200.0,90.0,0.0,null,10000.0,"0123",false,0],
  ["aaa002","        ","India",1704103200,1704103200,72.75,19.0,null,true,0,180.0,null,[1,2],null,null,false,0],
  ["aaa003",null,"Nepal",1704103205,1704103205,97.5,37.5,4900.0,null,null,0.0,0.0,null,5000.0,null,false,2],
  [null,"NOID    ","India",1704103200,1704103200,80.0,13.0,900.0,false,90.0,0.0,0.0,null,1000.0,null,false,0],
  ["aaa004","NOLON   ","India",null,1704103200,null,13.0,900.0,false,90.0,0.0,0.0,null,1000.0,null,false,0],
  ["aaa005","NOTIME  ","India",null,null,88.0,22.5,900.0,false,90.0,0.0,0.0,null,1000.0,null,false,0]
]}""",
    "year=2024/month=01/day=01/snap_110010.json": """{"time": 1704106810, "states": [
  ["aaa001","ALP101  ","India",1704106800,1704106800,78.0,27.5,10900.0,false,240.0,95.0,1.5,null,11000.0,"0123",false,0],
  ["aaa003","GAM303  ","Bhutan",1704106800,1704106800,98.0,37.0,5900.0,false,100.0,10.0,2.0,null,6000.0,null,true,2],
  ["aaa002","        ","India",1704103200,1704103200,72.75,19.0,null,true,0,180.0,null,[1,2],null,null,false,0],
  ["aaa004","NOLAT   ","India",null,1704106800,80.0,null,900.0,false,90.0,0.0,0.0,null,1000.0,null,false,0]
]}""",
}
SECOND_LOAD = {
    "year=2024/month=01/day=01/snap_235950.json": """{"time": 1704153590, "states": [
  ["aaa002","BET202  ","India",1704153590,1704153590,73.0,19.25,450.0,false,80.0,270.0,8.0,null,500.0,"2000",false,0]
]}""",
    "year=2024/month=01/day=02/snap_000500.json": """{"time": 1704153900, "states": [
  ["aaa001","ALP102  ","Oman",1704153900,1704153900,70.0,22.0,8900.0,false,220.0,280.0,-3.0,null,9000.0,"0123",false,0]
]}""",
    "year=2024/month=01/day=02/snap_000600.json": '{"time": 1704153960, "states": []}',
}


def _land(root: str, files: dict[str, str]) -> None:
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)


def _counts(spark, store: Store, root: str) -> tuple:
    states = snap.flatten_states(snap.read_snapshots(read_landing(spark, root))).count()
    return (
        store.read("file_ledger").count(), states, store.read("observations").count(),
        store.read("aircraft_dim").count(), store.read("time_dim").count(), store.read("fact_observation").count(),
    )


def test_golden_snapshots_through_the_marts(spark):
    root = tempfile.mkdtemp(prefix="golden-landing-")
    store = Store(spark, tempfile.mkdtemp(prefix="golden-store-"))

    _land(root, FIRST_LOAD)
    refresh_all(spark, store, read_landing(spark, root), as_of=dt.datetime(2024, 1, 1, 11, 10))
    assert _counts(spark, store, root) == (2, 10, 7, 4, 3, 6)

    _land(root, SECOND_LOAD)
    refresh_all(spark, store, read_landing(spark, root), as_of=dt.datetime(2024, 1, 2, 0, 10))
    assert _counts(spark, store, root) == (5, 12, 9, 4, 5, 8)
    refresh_all(spark, store, read_landing(spark, root), as_of=dt.datetime(2024, 1, 3, 0, 10))
    assert _counts(spark, store, root) == (5, 12, 9, 4, 5, 8)

    dim = sorted(tuple(r) for r in store.read("aircraft_dim").collect())
    assert dim == [(1, "aaa001", "India"), (2, "aaa002", "India"), (3, "aaa003", "Nepal"), (4, "aaa005", "India")]

    hourly = {(str(r.flight_date), r.hour): r for r in store.read("hourly_kpi").collect()}
    want = {
        ("2024-01-01", 10): (4, 200 / 3, 7500.0, 2, 1),
        ("2024-01-01", 11): (2, 170.0, 8500.0, 0, 2),
        ("2024-01-01", 23): (1, 80.0, 500.0, 0, 1),
        ("2024-01-02", 0): (1, 220.0, 9000.0, 0, 1),
    }
    assert set(hourly) == set(want)
    for key, (n, vel, alt, ground, air) in want.items():
        r = hourly[key]
        assert (r.total_flights, r.flights_on_ground, r.flights_in_air) == (n, ground, air)
        assert math.isclose(r.avg_velocity, vel) and math.isclose(r.avg_altitude, alt)

    activity = {r.icao24: (r.snapshot_count, r.avg_velocity, r.max_altitude)
                for r in store.read("aircraft_activity").collect()}
    assert set(activity) == {"aaa001", "aaa002", "aaa003"}
    assert activity["aaa001"] == (3, 220.0, 11000.0) and activity["aaa003"] == (2, 100.0, 6000.0)
    assert activity["aaa002"][0] == 3 and math.isclose(activity["aaa002"][1], 80 / 3)
    assert activity["aaa002"][2] == 500.0

    latest = {r.icao24: (r.longitude, r.latitude, r.geo_altitude, r.velocity)
              for r in store.read("latest_position").collect()}
    assert latest == {
        "aaa001": (70.0, 22.0, 9000.0, 220.0),
        "aaa002": (73.0, 19.25, 500.0, 80.0),
        "aaa003": (98.0, 37.0, 6000.0, 100.0),
    }
