"""Snapshot responses: parsing, flattening and decoding state vectors.

A payload is parsed once with ``from_json`` against a declared envelope
schema. The schema carries a corrupt-record column, so a truncated or
non-JSON payload is recognised in the same pass instead of by a second
parser. State slots are read as strings: a JSON string keeps its characters
(padding included), a number or boolean becomes its text, a nested list its
compact JSON text and JSON null becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymart.functions.paths import folder_date
from skymart.functions.states import decoded_columns, has_position
from skymart.schema import SNAPSHOT_SCHEMA, STATE_COLUMNS
from skymart.sources.tables import shared_dir

CORRUPT = "_corrupt_record"
_ENVELOPE = T.StructType(SNAPSHOT_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])


def parsed_envelope(payload: str = "payload"):
    return F.from_json(F.col(payload), _ENVELOPE, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def parse_payloads(raw: DataFrame) -> DataFrame:
    """One row per stored response: whether it is one well-formed JSON object, its time and states.

    ``states`` is null when absent, JSON null or the payload is invalid; an
    empty array stays empty.
    """
    # JSON parsers stop after the first value. As the first of two elements of a list, a payload
    # with text or another object behind its end is found out.
    alone = F.coalesce(F.expr("json_array_length(concat('[', payload, ',0]')) = 2"), F.lit(False))
    env = raw.select("source_file", "payload", parsed_envelope().alias("_env"), alone.alias("_alone"))
    typed = F.col("_alone") & F.col("_env").isNotNull() & F.col("_env." + CORRUPT).isNull()
    # An object whose fields have unexpected types is still well-formed: take what can be read.
    loose = F.when(F.col("_alone") & ~typed, F.expr("try_parse_json(payload)"))
    read = env.select("source_file", "_env", typed.alias("_typed"), loose.alias("_loose"))
    valid = F.col("_typed") | F.coalesce(F.expr("schema_of_variant(_loose) LIKE 'OBJECT%'"), F.lit(False))
    return read.select(
        "source_file",
        valid.alias("valid"),
        F.when(F.col("_typed"), F.col("_env.time")).otherwise(F.expr("try_variant_get(_loose, '$.time', 'bigint')")).alias("time"),
        F.when(F.col("_typed"), F.col("_env.states")).otherwise(F.expr("try_variant_get(_loose, '$.states', 'array<array<string>>')")).alias("states"),
    )


def read_snapshots(files: DataFrame) -> DataFrame:
    """Landed files -> one snapshot per file: ``source_file``, ``time``, ``states``.

    Malformed documents keep their row with null ``time`` and ``states``.
    """
    return parse_payloads(files).select("source_file", "time", "states")


def snapshot_sizes(snapshots: DataFrame) -> DataFrame:
    """States per snapshot before cleaning; 0 when states is missing, null, empty or unreadable."""
    return snapshots.select(
        "source_file", "time",
        F.coalesce(F.array_size("states"), F.lit(0)).cast("bigint").alias("state_count"),
    )


def distinct_source_files(snapshots: DataFrame) -> DataFrame:
    """Distinct paths the read produced rows from, malformed files included."""
    return snapshots.select("source_file").distinct()


def flatten_states(snapshots: DataFrame) -> DataFrame:
    """One row per state vector, tagged with its file; no states give no rows."""
    return snapshots.select("source_file", F.explode("states").alias("state"))


def decode_states(flat: DataFrame) -> DataFrame:
    """The seventeen typed observation columns of each state, nothing dropped."""
    return flat.select(*decoded_columns("state"), "source_file")


def require_position(decoded: DataFrame) -> DataFrame:
    """Drop states lacking an id or a coordinate; odd but present values stay."""
    return decoded.where(has_position())


def stamp_load(clean: DataFrame, as_of) -> DataFrame:
    """Add the load time shared by every row of one run, before ``source_file``."""
    stamped = clean.withColumn("ingestion_time", F.lit(str(as_of)).cast("timestamp_ntz"))
    return stamped.select(*STATE_COLUMNS, "ingestion_time", "source_file")


def clean_states(snapshots: DataFrame) -> DataFrame:
    """Snapshots -> decoded states that carry an id and a position."""
    return require_position(decode_states(flatten_states(snapshots)))


def quarantine(files: DataFrame) -> DataFrame:
    """What cleaning would drop, with a reason, instead of losing it silently.

    One row per file that is not one well-formed JSON object (reason
    ``malformed_file``, null state) and one per state whose decoded id is null
    (``no_id``) or, otherwise, whose longitude or latitude is null
    (``no_position``).
    """
    return quarantine_parsed(parse_payloads(files))


def quarantine_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`quarantine` over already parsed responses (the output of :func:`parse_payloads`)."""
    bad_files = parsed.where(~F.col("valid")).select(
        "source_file", F.lit(None).cast("array<string>").alias("state"), F.lit("malformed_file").alias("reason")
    )
    flat = flatten_states(parsed.where(F.col("valid")))
    decoded = flat.select("source_file", "state", *decoded_columns("state"))
    reason = F.when(F.col("icao24").isNull(), F.lit("no_id")).when(
        F.col("longitude").isNull() | F.col("latitude").isNull(), F.lit("no_position")
    )
    bad_states = decoded.select("source_file", "state", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return bad_files.unionByName(bad_states)


def content_key(payload: str = "payload"):
    """A 256-bit digest plus length identifying a payload's exact bytes.

    Grouping by this instead of the payload itself keeps shuffle keys small
    for responses of hundreds of kilobytes.
    """
    return F.concat_ws(":", F.length(payload).cast("string"), F.sha2(F.col(payload), 256))


def duplicate_payload_files(files: DataFrame) -> DataFrame:
    """Files whose content equals another file's under a different path.

    Groups are aggregated first (count and smallest path per content), then
    joined back to the files; a group holding many copies is a skewed key in
    that join, which adaptive execution splits. The paths and digests are kept
    in the shared working folder, so every payload is read and hashed once.
    """
    shared_dir(files.sparkSession)
    keyed = files.select("source_file", content_key().alias("_content")).checkpoint()
    groups = keyed.groupBy("_content").agg(
        F.count(F.lit(1)).alias("copies"), F.min("source_file").alias("first_file")
    ).where(F.col("copies") >= 2)
    return keyed.join(groups, "_content").select("source_file", "first_file", "copies")


def unseen_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed files whose exact path the ledger does not list."""
    return files.select("source_file").distinct().join(ledger.select("source_file"), "source_file", "left_anti")


def new_file_snapshots(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Snapshots from files the ledger does not list (an anti join, so each once)."""
    return snapshots.join(ledger.select("source_file"), "source_file", "left_anti")


def validate_days(inventory: DataFrame) -> DataFrame:
    """Per folder day holding any file: JSON, non-empty JSON and other file counts, and a status.

    ``inventory`` has ``source_file``, ``length`` (characters or bytes) and
    the folder parts ``year``, ``month``, ``day``.
    """
    is_json = F.col("source_file").endswith(".json")
    per_day = (
        inventory.withColumn("folder_day", folder_date())
        .where(F.col("folder_day").isNotNull())
        .groupBy("folder_day")
        .agg(
            F.count_if(is_json).alias("json_files"),
            F.count_if(is_json & (F.col("length") >= 1)).alias("nonempty_files"),
            F.count_if(~is_json).alias("other_files"),
        )
    )
    status = (
        F.when(F.col("json_files") == 0, F.lit("no_json_files"))
        .when(F.col("nonempty_files") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return per_day.withColumn("status", status)


def check_day(report: DataFrame, day) -> dict:
    """Fail a requested folder day that is missing, has no JSON files or only empty ones.

    Returns the day's counts when it is usable. Reads one row of the report.
    """
    row = report.where(F.col("folder_day") == F.lit(str(day)).cast("date")).first()
    if row is None:
        raise FileNotFoundError(f"no landing folder for {day}")
    if row["status"] == "no_json_files":
        raise ValueError(f"landing folder for {day} holds no JSON files")
    if row["status"] == "empty":
        raise ValueError(f"landing folder for {day} holds only empty JSON files")
    return row.asDict()
