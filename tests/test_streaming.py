"""Streaming ingest and marts: final state equals the batch result, across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from compare import rows_of_spark, same_rows
from pyspark.sql import functions as F

from skymart.operators import kpis
from skymart.operators.facts import facts
from skymart.plans.store import Store
from skymart.sources.tables import read_table
from skymart.streaming import marts
from skymart.streaming.ingest import ingest_stream


def test_mart_streams_survive_restart(spark, small_tables_dir):
    obs = read_table(spark, small_tables_dir, "observations")
    work = tempfile.mkdtemp(prefix="marts-")
    arrivals = work + "/arrivals"
    wave = F.pmod(F.xxhash64(*obs.columns), F.lit(2))
    builds = {
        "hourly": (marts.hourly_kpi_updates, marts.HOURLY_KEYS, kpis.hourly_kpi(facts(obs))),
        "activity": (marts.aircraft_activity_updates, marts.AIRCRAFT_KEYS, kpis.aircraft_activity(facts(obs))),
        "latest": (marts.latest_position_updates, marts.AIRCRAFT_KEYS, kpis.latest_position(facts(obs))),
    }
    for w in range(2):
        obs.where(wave == w).repartition(2).write.mode("append").parquet(arrivals)
        for name, (build, _, _) in builds.items():
            updates = build(marts.observation_stream(spark, arrivals, max_files_per_trigger=1))
            marts.run_update_stream(updates, f"{work}/{name}", f"{work}/{name}-cp").awaitTermination()
        if w == 0:
            for name, (_, keys, _) in builds.items():
                assert marts.compact_changes(spark, f"{work}/{name}", keys) is not None
    for name, (_, keys, batch) in builds.items():
        got = marts.current_rows(spark, f"{work}/{name}", keys).select(*batch.columns)
        assert same_rows(rows_of_spark(got), rows_of_spark(batch)), name


def test_file_stream_loads_each_file_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = work + "/landing/year=2024/month=01/day=01"
    os.makedirs(landing)
    # Made-up responses for the test.
    docs = {
        "a.json": '{"time": 1, "states": [["aa0001","X1","India",1,100,77.0,28.0,null,false,10,0,0,null,5,"0001",false,0]]}',
        "b.json": '{"time": 2,\n "states": [["aa0002","X2","India",1,200,78.0,27.0,null,true,0,0,null,null,null,null,false,0], [null,"X3"]]}',
        "c.json": "",
        "notes.md": "not a snapshot",
    }
    store = Store(spark, work + "/store")
    for i, (name, text) in enumerate(docs.items()):
        with open(os.path.join(landing, name), "w") as fh:
            fh.write(text)
        ingest_stream(spark, work + "/landing", store, work + "/cp", max_files_per_trigger=1)
    rows = store.read("observations").select("icao24", "last_contact").collect()
    assert sorted((r.icao24, r.last_contact) for r in rows) == [("aa0001", 100), ("aa0002", 200)]
    ledger = sorted(r.source_file.rsplit("/", 1)[1] for r in store.read("file_ledger").collect())
    assert ledger == ["a.json", "b.json"]
