"""Joining a table of texts with a much smaller selection of its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.joins import broadcast_if_small
from skymart.sources.tables import new_work_dir

# Narrow rows, or entries of their lists, that are sent to all tasks, so that the texts need
# no shuffle; a longer selection is joined by a shuffle.
SENT_ROWS = 1_000_000


def selection(df: DataFrame, entries: str | None = None) -> DataFrame:
    """``df`` computed once, into the shared working folder, and sent along if short enough.

    ``entries`` names a column of lists, whose entries then count instead of the rows.
    """
    path = new_work_dir(df.sparkSession, "selection")
    df.write.parquet(path)
    held = df.sparkSession.read.schema(df.schema).parquet(path)
    if entries and (held.agg(F.sum(F.size(entries))).first()[0] or 0) > SENT_ROWS:
        return held
    return broadcast_if_small(held, SENT_ROWS)
