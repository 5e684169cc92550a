"""Changes of a store's old loads: withdrawal, rewriting, history and published names, also when interrupted."""

from __future__ import annotations

import random
import shutil
import tempfile
from pathlib import Path

import pytest
from compare import rows_of_spark, same_rows
from pyspark.sql import functions as F
from skymart.functions.geo import place_and_time_key
from skymart.plans import history, refresh, rewrites, withdrawal
from skymart.plans.store import Store
from skymart.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from skymart.sources.landing import landed_json_files
from skymart.sources.tables import read_table

LOADS = ["2024-04-01 00:10:00", "2024-04-02 00:10:00", "2024-04-03 00:10:00"]
TABLES = ["observations", "file_ledger", "fact_observation", "hourly_kpi", "aircraft_activity", "latest_position", "aircraft_history"]


@pytest.fixture(scope="module")
def parts(spark, tables_dir):
    """The landed files dealt to three loads, so that their event dates overlap."""
    landed = landed_json_files(read_table(spark, tables_dir, "raw_snapshots"))
    return [landed.where(f"pmod(hash(source_file), 3) = {i}") for i in range(3)]


def load(spark, store, part, time):
    refresh.refresh_all(spark, store, part, time)
    history.refresh_history(store)


@pytest.fixture(scope="module")
def loaded(spark, parts):
    """Stores that saw some of the loads; each test changes a copy."""
    kept = {}
    for which in ((0, 2), (0, 1, 2)):
        kept[which] = Store(spark, tempfile.mkdtemp(prefix="store-"))
        for i in which:
            load(spark, kept[which], parts[i], LOADS[i])
    return kept


def copy(store):
    return Store(store.spark, shutil.copytree(store.root, tempfile.mkdtemp(prefix="store-"), dirs_exist_ok=True))


def same_tables(one, other):
    for name in TABLES:
        left, right = (s.read(name).drop("batch_id", "aircraft_key") for s in (one, other))
        if name == "file_ledger":  # files without rows stay registered when their load is withdrawn
            left, right = (t.join(s.read("observations"), "source_file", "left_semi") for t, s in ((left, one), (right, other)))
        assert same_rows(rows_of_spark(left), rows_of_spark(right)), name


def test_withdrawn_load_leaves_no_trace(spark, parts, loaded):
    store = copy(loaded[0, 1, 2])
    keys = store.read("aircraft_dim").count()
    assert withdrawal.withdraw_load(store, LOADS[1])
    same_tables(store, loaded[0, 2])
    assert not withdrawal.withdraw_load(store, LOADS[1])
    assert len(store.withdrawals()) == 1 and store.read("aircraft_dim").count() == keys
    # Its files may now be loaded again, even under the same load time.
    load(spark, store, parts[1], LOADS[1])
    same_tables(store, loaded[0, 1, 2])


def test_interrupted_withdrawal_is_finished_by_the_next_refresh(loaded, monkeypatch):
    store = copy(loaded[0, 1, 2])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, "correct_history", stop)
        with pytest.raises(RuntimeError):
            withdrawal.withdraw_load(store, LOADS[1])
    refresh.refresh_marts(store)
    same_tables(store, loaded[0, 2])


def test_history_does_not_depend_on_load_order(spark):
    # Made-up reports for the test: late loads fall into the middle of older versions.
    rng = random.Random(4)
    rows = [("00000%d" % rng.randint(0, 2), 1_709_251_200 + rng.randint(0, 40) * 9_000, rng.choice(["India", "India", "Nepal"])) for _ in range(150)]
    results = []
    for order in ([0, 1, 2], [2, 1, 0]):
        store = Store(spark, tempfile.mkdtemp(prefix="history-"))
        for batch, part in enumerate(order, 1):
            frame = spark.createDataFrame(rows[part::3], "icao24 string, last_contact long, origin_country string")
            rest = [f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in OBSERVATION_SCHEMA if f.name not in frame.columns]
            store.write_batch(frame.selectExpr("*", *rest), "observations", batch)
            store.write_batch(spark.createDataFrame([(f"f{part}",)], "source_file string").selectExpr("*", "cast(null as timestamp_ntz) as processed_at"), "file_ledger", batch)
            history.refresh_history(store)
        results.append(rows_of_spark(store.read("aircraft_history")))
    assert results[0] == results[1] and len(results[0]) > 20


def test_compaction_keeps_rows_through_loads_and_stops(spark, parts, loaded, monkeypatch):
    store = copy(loaded[0, 2])
    before = rows_of_spark(store.read("observations"))
    with monkeypatch.context() as m:  # stops after the files, before the record of them
        m.setattr(Store, "append", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            rewrites.rewrite_observations(store)
    assert rows_of_spark(store.read("observations")) == before
    assert rewrites.rewrite_observations(store) == len(before)
    assert rows_of_spark(store.read("observations")) == before
    assert rewrites.rewrite_observations(store) == 0
    load(spark, store, parts[1], LOADS[1])
    rewrites.rewrite_observations(store)
    same_tables(store, loaded[0, 1, 2])
    withdrawal.withdraw_load(store, LOADS[1])
    rewrites.rewrite_observations(store, whole=True)
    same_tables(store, loaded[0, 2])


def test_files_follow_the_data_not_the_loads(spark, tables_dir):
    store = Store(spark, tempfile.mkdtemp(prefix="compact-"))
    observations = read_table(spark, tables_dir, "observations")
    rewrites.store_by_load(store, observations)
    loads, n = len(store.batch_ids("observations")), observations.count()
    assert loads > 10 and len(store.read("observations").inputFiles()) >= loads
    rewrites.rewrite_observations(store, rows_per_file=n // 3 + 1)
    segment = store.segment_path(store.segments()[-1].segment)
    assert len(list(Path(segment).glob("*.parquet"))) == 3
    assert rows_of_spark(store.read("observations").select(*OBSERVATION_COLUMNS)) == rows_of_spark(observations)


def test_rows_of_a_file_fit_in_the_memory_of_a_sorting_task(spark, tables_dir):
    observations = read_table(spark, tables_dir, "observations")
    texts = sum(F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in observations.dtypes if kind == "string")
    row_bytes = 8 * (len(observations.columns) + 2) + observations.agg(F.avg(texts)).first()[0]
    assert rewrites.ROWS_PER_FILE * row_bytes < 400e6


def test_box_query_reads_few_row_groups(spark, tables_dir):
    import pyarrow.parquet as pq

    store = Store(spark, tempfile.mkdtemp(prefix="arranged-")).adopt(observations=read_table(spark, tables_dir, "observations"))
    n = rewrites.rewrite_observations(store, [place_and_time_key("longitude", "latitude", "last_contact")], whole=True, rows_per_file=200)
    box = {"longitude": (77.0, 78.0), "latitude": (28.0, 29.0), "last_contact": (1_710_028_800, 1_710_115_199)}
    groups = [g for f in Path(store.segment_path(1)).glob("*.parquet") for m in [pq.ParquetFile(f).metadata] for g in map(m.row_group, range(m.num_row_groups))]

    def overlaps(group):
        stats = {c.path_in_schema: c.statistics for c in map(group.column, range(group.num_columns))}
        return all(not stats[k].has_min_max or (stats[k].min <= high and stats[k].max >= low) for k, (low, high) in box.items())

    assert len(groups) > 100 and sum(g.num_rows for g in groups if overlaps(g)) < n / 10
    condition = " and ".join(f"{k} between {low} and {high}" for k, (low, high) in box.items())
    assert store.read("observations").where(condition).count() == read_table(spark, tables_dir, "observations").where(condition).count()
