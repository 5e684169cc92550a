"""The landing zone: raw snapshot responses stored under year=/month=/day= folders.

Two layouts are handled:

* **Poller files**: one response per ``*.json`` file, possibly pretty-printed
  over many lines, under ``<root>/year=YYYY/month=MM/day=DD/``. They are read
  with the ``binaryFile`` source, so a file is one row whatever its line
  breaks, the folder parts become partition columns (a date range prunes
  folders before listing their files) and the same reader works as a stream.
* **Landed batches** written by :func:`land_snapshots`: many responses per
  text part, one JSON record ``{"fetched_at", "payload"}`` per line.

Either way the rest of the library sees *landed files*: ``source_file``,
``payload`` and the folder ``year``, ``month`` and ``day``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymart.functions.paths import folder_date, folder_part

SNAPSHOT_GLOB = "*.json"
BATCH_GLOB = "part-*.txt"

LANDED_RECORD_SCHEMA = T.StructType(
    [T.StructField("fetched_at", T.StringType()), T.StructField("payload", T.StringType())]
)


def with_folder_parts(files: DataFrame, path: str = "source_file") -> DataFrame:
    """Add the ``year``, ``month`` and ``day`` folder parts parsed from each path."""
    return files.withColumns({p: folder_part(path, p) for p in ("year", "month", "day")})


def landed_json_files(raw: DataFrame, empty: bool = False) -> DataFrame:
    """Landed snapshot files from a table of ``(source_file, payload)`` rows.

    Keeps paths ending ``.json`` (case as written); other files, such as notes, are
    ignored. A zero-byte file yields nothing when read, so only loads, which register
    every file, ask for ``empty`` ones too.
    """
    kept = raw.where(F.col("source_file").endswith(".json"))
    if not empty:
        kept = kept.where(F.length("payload") >= 1)
    return with_folder_parts(kept.select("source_file", "payload"))


def read_landing(spark: SparkSession, root: str, start: dt.date | str | None = None,
                 end: dt.date | str | None = None) -> DataFrame:
    """Read poller files under ``root`` as landed files, one row per ``*.json`` file.

    ``start`` and ``end`` (inclusive folder dates) become a filter on the
    partition columns, so folders outside the range are never listed.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", SNAPSHOT_GLOB)
        .load(root)
        .select(
            F.col("path").alias("source_file"),
            F.col("content").cast("string").alias("payload"),
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.col("day").cast("int").alias("day"),
        )
    )
    return select_days(files, start, end)


def select_days(files: DataFrame, start: dt.date | str | None = None,
                end: dt.date | str | None = None) -> DataFrame:
    """Keep landed files whose folder date lies in ``[start, end]``.

    On a file scan the predicate only touches partition columns, so Spark
    prunes the folders out of the listing.
    """
    day = folder_date()
    if start is not None:
        files = files.where(day >= F.lit(str(start)).cast("date"))
    if end is not None:
        files = files.where(day <= F.lit(str(end)).cast("date"))
    return files


def land_snapshots(responses: DataFrame, root: str) -> None:
    """Append fetched responses ``(fetched_at, payload)`` under their UTC fetch date.

    Folders are ``year=YYYY/month=MM/day=DD``, zero-padded. Line breaks in a
    payload become single spaces so every response is one line of a text
    part; many responses share a part, so the zone holds few, splittable
    files. Appending never touches parts already landed.
    """
    day = F.col("fetched_at").cast("date")
    lines = responses.where(F.col("fetched_at").isNotNull()).select(
        F.lpad(F.year(day).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(day).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0").alias("day"),
        F.to_json(
            F.struct(
                # Exact text keeps the microseconds a JSON timestamp format would round.
                F.col("fetched_at").cast("string").alias("fetched_at"),
                F.regexp_replace("payload", r"\r\n|\r|\n", " ").alias("payload"),
            )
        ).alias("value"),
    )
    lines.write.mode("append").partitionBy("year", "month", "day").text(root)


def read_landed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Read back what :func:`land_snapshots` wrote: one row per response.

    ``source_file`` is the text part that holds the response, so a load
    registers whole parts.
    """
    text = spark.read.format("text").option("pathGlobFilter", BATCH_GLOB).load(root)
    rec = F.from_json("value", LANDED_RECORD_SCHEMA)
    return text.select(
        F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("source_file"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
        rec.getField("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        rec.getField("payload").alias("payload"),
    )


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty file under ``root`` with its size, without reading file contents.

    Spark's file scans skip zero-byte files, so they are absent here; use
    :func:`check_landing_day` to inspect one day folder including them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return with_folder_parts(files.select(F.col("path").alias("source_file"), F.col("length")))


def check_landing_day(root: str, day: dt.date | str) -> dict:
    """Validate one landed day folder before cleaning it; returns its file counts.

    Raises ``FileNotFoundError`` when the day folder is missing, and
    ``ValueError`` when it holds no JSON files or only empty ones. This is a
    metadata listing of one folder through ``pyarrow.fs`` (local, HDFS, S3,
    GCS): Spark's file scans skip zero-byte files, so they cannot tell an
    empty file from a missing one.
    """
    import pyarrow.fs as pafs

    d = dt.date.fromisoformat(str(day))
    if "://" in root:
        fs, base = pafs.FileSystem.from_uri(root)
    else:
        fs, base = pafs.LocalFileSystem(), root.removeprefix("file:")
    folder = f"{base.rstrip('/')}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}"
    if fs.get_file_info(folder).type != pafs.FileType.Directory:
        raise FileNotFoundError(f"no landing folder for {d}: {folder}")
    files = [f for f in fs.get_file_info(pafs.FileSelector(folder)) if f.type == pafs.FileType.File]
    json_files = [f for f in files if f.base_name.endswith(".json")]
    counts = {
        "folder_day": d,
        "json_files": len(json_files),
        "nonempty_files": sum(1 for f in json_files if f.size > 0),
        "other_files": len(files) - len(json_files),
    }
    if counts["json_files"] == 0:
        raise ValueError(f"landing folder for {d} holds no JSON files")
    if counts["nonempty_files"] == 0:
        raise ValueError(f"landing folder for {d} holds only empty JSON files")
    return counts
