"""Snapshot parsing jobs against reference SQL, plus bad-input cases built in the test."""

from __future__ import annotations

import pytest

from skymart.operators import snapshots as snap
from skymart.sources.landing import landed_json_files


def _files(spark, rows):
    return landed_json_files(spark.createDataFrame(rows, "source_file string, payload string"))


def test_bad_inputs_decode_as_specified(spark):
    # Made-up responses for the test: short, long, typed-as-string and broken vectors.
    rows = [
        ("/l/year=2024/month=01/day=01/a.json",
         '{"time": 5, "states": [["ab0001","  XY1   ","India",1,2,77.5,"28.25",null,false,"abc",0,null,[1, 2],100,"0123",false,1,7],'
         '["ab0002",null,"X",1,2,70,20], [null,"c","X",1,2,70,20], ["ab0003","c","X",1,2,"abc",20], ["","c","X",1,2,70,999]]}'),
        ("/l/year=2024/month=01/day=01/b.json", '{"time": 6, "states": [["ab0004"'),
        ("/l/year=2024/month=01/day=01/c.json", '{"time": 7, "states": null}'),
        ("/l/year=2024/month=01/day=01/d.json", '{"time": 8}'),
        ("/l/year=2024/month=01/day=01/e.json", '{\n "time": 9,\n "states": []\n}'),
        ("/l/year=2024/month=01/day=01/f.json", ""),
        ("/l/year=2024/month=01/day=01/notes.md", "not json"),
    ]
    files = _files(spark, rows)
    snaps = snap.read_snapshots(files)
    sizes = {r.source_file.rsplit("/", 1)[1]: (r.time, r.state_count) for r in snap.snapshot_sizes(snaps).collect()}
    assert sizes == {"a.json": (5, 5), "b.json": (None, 0), "c.json": (7, 0), "d.json": (8, 0), "e.json": (9, 0)}

    decoded = snap.decode_states(snap.flatten_states(snaps)).collect()
    first = [r for r in decoded if r.icao24 == "ab0001"][0]
    assert first.callsign == "XY1" and first.latitude == 28.25 and first.velocity is None
    assert first.sensors == "[1,2]" and first.squawk == "0123" and first.position_source == 1
    short = [r for r in decoded if r.icao24 == "ab0002"][0]
    assert short.latitude == 20.0 and short.baro_altitude is None and short.position_source is None

    clean = snap.clean_states(snaps).collect()
    assert sorted(r.icao24 for r in clean) == ["", "ab0001", "ab0002"]

    reasons = sorted((r.source_file.rsplit("/", 1)[1], r.reason) for r in snap.quarantine(files).collect())
    assert reasons == [("a.json", "no_id"), ("a.json", "no_position"), ("b.json", "malformed_file")]


def test_check_day_fails_missing_and_empty_days(spark):
    # Made-up landing listing for the test.
    inventory = spark.createDataFrame(
        [("/l/year=2024/month=01/day=01/a.json", 10, 2024, 1, 1),
         ("/l/year=2024/month=01/day=02/a.json", 0, 2024, 1, 2),
         ("/l/year=2024/month=01/day=03/n.md", 5, 2024, 1, 3)],
        "source_file string, length int, year int, month int, day int",
    )
    report = snap.validate_days(inventory)
    assert snap.check_day(report, "2024-01-01")["json_files"] == 1
    with pytest.raises(FileNotFoundError):
        snap.check_day(report, "2024-01-09")
    with pytest.raises(ValueError):
        snap.check_day(report, "2024-01-02")
    with pytest.raises(ValueError):
        snap.check_day(report, "2024-01-03")


def test_text_behind_the_object_makes_a_response_invalid(spark):
    # Made-up responses: only the first and the last are one object each.
    payloads = ['{"time":1,"states":[]}', '{"time":1} more', '{"time":1}{"time":2}', '{"time":1},{"time":2}', '{"time":1}]', '[1]', ' {"time":"5"}\n']
    raw = spark.createDataFrame([(str(i), p) for i, p in enumerate(payloads)], "source_file string, payload string")
    rows = sorted((int(r.source_file), r.valid, r.time) for r in snap.parse_payloads(raw).collect())
    assert rows == [(0, True, 1)] + [(i, False, None) for i in range(1, 6)] + [(6, True, 5)]
