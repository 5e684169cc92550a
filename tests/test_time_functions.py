"""UTC calendar expressions agree with Python's datetime for any epoch second, in any session zone."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from skymart.functions.time import bucket_start, date_parts, utc_date, utc_hour, utc_seconds, utc_time

EPOCH = dt.datetime(1970, 1, 1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-2_000_000_000, max_value=4_000_000_000), min_size=1, max_size=200))
def test_calendar_parts_match_python(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s bigint")
    parts = date_parts("s")
    rows = df.select(
        "s", utc_time("s").alias("t"), utc_date("s").alias("d"), utc_hour("s").alias("h"),
        bucket_start("s", 3600).alias("hb"), bucket_start("s", 86400).alias("db"),
        utc_seconds(utc_time("s")).alias("back"), *[parts[p].alias(p) for p in ("year", "month", "day")],
    ).collect()
    for r in rows:
        want = EPOCH + dt.timedelta(seconds=r.s)
        assert r.t == want and r.d == want.date() and r.h == want.hour
        assert (r.year, r.month, r.day) == (want.year, want.month, want.day)
        assert r.hb == want.replace(minute=0, second=0) and r.db == dt.datetime(want.year, want.month, want.day)
        assert r.back == r.s
