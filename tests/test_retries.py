"""A run that stops between two writes is completed by the next one."""

from __future__ import annotations

import tempfile

import pytest
from skymart.operators import snapshots as snap
from skymart.plans import refresh
from skymart.plans.store import Store
from skymart.sources.tables import new_work_dir


def landed(spark, *files):
    return spark.createDataFrame(list(files), "source_file string, payload string")


def state(icao, second, lon=70.0):
    return f'["{icao}","CALL","India",{second},{second},{lon},20.0,1000.0,false,200.0,90.0,0.0,null,1000.0,"1200",false,0]'


def day(second, *icaos):
    return f'{{"time":{second},"states":[{",".join(state(i, second) for i in icaos)}]}}'


FILES = [("a.json", day(1710000000, "aaaaaa", "bbbbbb")), ("b.json", day(1710003600, "aaaaaa"))]
TABLES = ("hourly_kpi", "aircraft_activity", "latest_position", "observations", "fact_observation", "aircraft_dim")


def contents(store):
    return {t: sorted(map(str, store.read(t).drop("aircraft_key").collect())) for t in TABLES}


@pytest.fixture(scope="module")
def clean(spark):
    store = Store(spark, new_work_dir(spark, "clean"))
    refresh.refresh_all(spark, store, landed(spark, *FILES), "2024-04-01 00:00:00")
    return contents(store)


@pytest.mark.parametrize("stop", range(1, 10))
def test_retry_after_any_write_equals_a_clean_run(spark, clean, monkeypatch, stop):
    store = Store(spark, new_work_dir(spark, "stopped"))
    writes = iter(range(1, 100))

    def stopping(write):
        def run(*args, **kwargs):
            write(*args, **kwargs)
            if next(writes) == stop:
                raise KeyboardInterrupt
        return run

    with monkeypatch.context() as m:
        for name in ("append", "overwrite_partitions", "write_batch"):
            m.setattr(Store, name, stopping(getattr(Store, name)))
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_all(spark, store, landed(spark, *FILES), "2024-04-01 00:00:00")
    refresh.refresh_all(spark, store, landed(spark, *FILES), "2024-04-01 00:00:00")
    assert contents(store) == clean


@pytest.mark.parametrize("payload, states", [
    ('{"time":1.5,"states":[["aaaaaa"]]}', [["aaaaaa"]]),
    ('{"time":"5","states":[["aaaaaa"]]}', [["aaaaaa"]]),
    ('{"time":5,"states":[["aaaaaa"],["bbbbbb",1]]}', [["aaaaaa"], ["bbbbbb", "1"]]),
])
def test_well_formed_objects_keep_their_states(spark, payload, states):
    row = snap.parse_payloads(landed(spark, ("x.json", payload))).first()
    assert row.valid and row.states == states
