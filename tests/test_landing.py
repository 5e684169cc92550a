"""Landing zone on real files: reading, folder pruning, once-only loads and the landed-batch round trip."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile
from skymart.plans.store import Store
from skymart.sources.landing import land_snapshots, read_landed_batches, read_landing

# Made-up responses for the test; one is pretty-printed, one truncated.
STATE = '["ab{n:04d}","CS{n}    ","India",{t},{t},77.5,28.5,1000.0,false,120.5,90.0,0.0,null,1050.0,"0123",false,0]'


def _doc(t: int, n: int, pretty: bool = False) -> str:
    sep = ",\n  " if pretty else ", "
    return "{" + f'"time": {t}{sep}"states": [' + STATE.format(n=n, t=t) + "]}"


def _write(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _landing() -> str:
    root = tempfile.mkdtemp(prefix="landing-")
    _write(root, "year=2024/month=03/day=01/s_000001.json", _doc(1709251201, 1, pretty=True))
    _write(root, "year=2024/month=03/day=01/s_000002.json", '{"time": 1709251202, "states": [["ab')
    _write(root, "year=2024/month=03/day=01/notes.md", "collector restarted\n")
    _write(root, "year=2024/month=03/day=02/s_000003.json", _doc(1709337603, 3))
    _write(root, "year=2024/month=03/day=02/s_000003_copy.json", _doc(1709337603, 3))
    return root


def test_read_landing_reads_whole_json_files(spark):
    root = _landing()
    rows = {r.source_file.rsplit("/", 1)[1]: r for r in read_landing(spark, root).collect()}
    assert sorted(rows) == ["s_000001.json", "s_000002.json", "s_000003.json", "s_000003_copy.json"]
    assert rows["s_000001.json"].payload == _doc(1709251201, 1, pretty=True)
    assert (rows["s_000003.json"].year, rows["s_000003.json"].month, rows["s_000003.json"].day) == (2024, 3, 2)


def test_day_range_prunes_folders(spark):
    root = _landing()
    df = read_landing(spark, root, "2024-03-02", "2024-03-02")
    assert sorted(r.source_file.rsplit("/", 1)[1] for r in df.collect()) == ["s_000003.json", "s_000003_copy.json"]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    scan = [line for line in out.getvalue().splitlines() if "PartitionFilters" in line]
    assert scan and "day" in scan[0].split("PartitionFilters")[1]


def test_landed_batches_round_trip(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    responses = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 0, 0, 3, 123456), '{"time": 1,\n"states": []}'),
         (dt.datetime(2024, 3, 1, 0, 0, 3, 123456), '{"time": 1,\n"states": []}'),
         (dt.datetime(2024, 12, 31, 23, 59, 59), "é unicode  spaces "),
         (None, "not a response")],
        "fetched_at timestamp_ntz, payload string",
    )
    land_snapshots(responses, root)
    assert os.path.isdir(os.path.join(root, "year=2024", "month=03", "day=01"))
    back = sorted((r.year, r.month, r.day, r.fetched_at, r.payload) for r in read_landed_batches(spark, root).collect())
    assert back == [
        (2024, 3, 1, dt.datetime(2024, 3, 1, 0, 0, 3, 123456), '{"time": 1, "states": []}'),
        (2024, 3, 1, dt.datetime(2024, 3, 1, 0, 0, 3, 123456), '{"time": 1, "states": []}'),
        (2024, 12, 31, dt.datetime(2024, 12, 31, 23, 59, 59), "é unicode  spaces "),
    ]


def test_check_landing_day_on_files(spark):
    import pytest

    from skymart.sources.landing import check_landing_day

    root = _landing()
    _write(root, "year=2024/month=03/day=05/empty.json", "")
    _write(root, "year=2024/month=03/day=06/readme.md", "notes only")
    counts = check_landing_day(root, "2024-03-01")
    assert (counts["json_files"], counts["nonempty_files"], counts["other_files"]) == (2, 2, 1)
    with pytest.raises(FileNotFoundError):
        check_landing_day(root, "2024-03-09")
    with pytest.raises(ValueError):
        check_landing_day(root, "2024-03-05")
    with pytest.raises(ValueError):
        check_landing_day(root, "2024-03-06")
    with pytest.raises(FileNotFoundError):
        check_landing_day(root + "/nowhere", "2024-03-01")


def test_command_line_refresh_and_rerun(spark):
    from skymart.__main__ import main

    root = _landing()
    store = tempfile.mkdtemp(prefix="cli-store-")
    first = main(["refresh", "--landing", root, "--store", store, "--as-of", "2024-03-03 00:10:00"])
    assert first["new_files"] == 4 and first["modelled_batches"] == [1]
    again = main(["refresh", "--landing", root, "--store", store])
    assert again["new_files"] == 0 and again["modelled_batches"] == []
    assert main(["check-day", "--landing", root, "--day", "2024-03-02"])["json_files"] == 2
    hourly = Store(spark, store).read("hourly_kpi").collect()
    assert sum(r.total_flights for r in hourly) == 3
