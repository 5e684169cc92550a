"""The stored table of dated country versions, kept up to date load by load.

A load changes the country runs of the event dates that it holds rows of, however late they
come. Those dates are recomputed from the observations and overwritten; versions are
then joined from the runs, a few rows per aircraft and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.time import SECONDS_PER_DAY, utc_date
from skymart.operators.history import HISTORY_COLUMNS, country_runs, versions
from skymart.plans.store import Store
from skymart.plans.upserts import VersionedMart
from skymart.sources.tables import new_work_dir, read_table

HISTORY_STATE = "icao24 string, origin_country string, valid_from bigint, valid_to bigint, is_current boolean"


def history_table(store: Store) -> VersionedMart:
    return VersionedMart(store.spark, store.path("history_state"), HISTORY_STATE)


def on_dates(seconds: str, dates: Iterable[dt.date]) -> Column:
    """Whether an epoch second lies on one of the UTC dates, as ranges that reach the scan."""
    days = sorted((d - dt.date(1970, 1, 1)).days for d in dates)
    ends = [i for i, d in enumerate(days) if i + 1 == len(days) or days[i + 1] != d + 1]
    found, start = F.lit(False), 0
    for end in ends:
        found = found | F.col(seconds).between(days[start] * SECONDS_PER_DAY, (days[end] + 1) * SECONDS_PER_DAY - 1)
        start = end + 1
    return found


def _reported(rows: DataFrame) -> list[dt.date]:
    """UTC dates of the reports that name a country."""
    known = rows.where("last_contact is not null and origin_country is not null")
    return [r.day for r in known.select(utc_date("last_contact").alias("day")).distinct().collect()]


def _rebuild(store: Store, dates: list[dt.date], names: list[str], version: int) -> None:
    runs = country_runs(store.read("observations").where(on_dates("last_contact", dates)))
    store.overwrite_partitions(runs, "country_runs")
    history_table(store).commit(versions(store.read("country_runs")).select(*HISTORY_COLUMNS), names, version)


def refresh_history(store: Store) -> DataFrame:
    """Bring the history up to date with all finished loads; returns the table.

    Loads may come in any order: the result depends on their rows alone.
    """
    finished = {0, *store.batch_ids("file_ledger")}
    version, todo = history_table(store).pending([f"load {b}" for b in store.batch_ids("observations") if b in finished])
    if todo:
        new = store.read("observations").where(F.col("batch_id").isin([int(n.split()[1]) for n in todo]))
        if dates := _reported(new):
            _rebuild(store, dates, todo, version + 1)
    return store.read("aircraft_history")


def correct_history(store: Store, dates: list[dt.date], name: str) -> None:
    """Recompute some dates after rows were taken away, if the store keeps a history."""
    version, todo = history_table(store).pending(name)
    if version and todo and dates:
        store.clear_dates("country_runs", set(dates) - set(_reported(store.read("observations").where(on_dates("last_contact", dates)))))
        _rebuild(store, dates, todo, version + 1)


def aircraft_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write the country history of all observed aircraft; return it read back."""
    return refresh_history(Store(spark, new_work_dir(spark, "history")).adopt(observations=read_table(spark, tables, "observations")))
