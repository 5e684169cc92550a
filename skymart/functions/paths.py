"""Folder-date expressions over landing paths such as ``.../year=2024/month=03/day=28/x.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folder_part(path: Column | str, name: str) -> Column:
    """Integer value of a ``name=NN`` folder in a path; null when absent."""
    p = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(p, rf"/{name}=(\d+)/", 1)
    return F.when(text != "", text.cast("int"))


def folder_date(year: Column | str = "year", month: Column | str = "month",
                day: Column | str = "day") -> Column:
    """The folder date from year, month and day columns; null when a part is missing or invalid."""
    c = [F.col(x) if isinstance(x, str) else x for x in (year, month, day)]
    return F.try_make_timestamp_ntz(c[0], c[1], c[2], F.lit(0), F.lit(0), F.lit(0)).cast("date")
