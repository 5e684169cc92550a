"""Corpus jobs over a folder of Parquet tables: ``(spark, tables) -> DataFrame``.

Each job applies one operator to a whole table and returns its decisions or digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm import decontamination, html, infill, jaccard, kernel_quality, lines, packing, personal, quality, records, toxicity, urls
from skymart.sources.tables import new_work_dir, table_path


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def token_records(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as binary token records and digest them as read back.

    ``start`` counts the ids of all documents before one; ``ids_crc32`` covers its own.
    """
    written = records.write_records(read(spark, tables, "documents"), new_work_dir(spark, "records"))
    return records.read_records(spark, written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens; one row per piece."""
    return packing.pack_documents(read(spark, tables, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out_fifth() -> Column:
    """Whether a document's label is kept for tests: its id, as text, has a CRC-32 divisible by 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model fitted to the labelled ones outside a held-out fifth."""
    docs, held_out = read(spark, tables, "documents"), held_out_fifth()
    model = toxicity.train(docs, read(spark, tables, "labels").where(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every region of a document that holds a passage of the benchmark."""
    return decontamination.benchmark_passages(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def shingle_join(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by 90 % or more."""
    return jaccard.shingle_groups(read(spark, tables, "documents"), jaccard.Similarity(words=3, percent=90))


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that an earlier one repeats, with counts of lines."""
    return lines.drop_repeated_lines(read(spark, tables, "documents")).select("doc_id", "text", "n_lines", "n_dropped")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, rule failures and verdict of every document, its source's record included."""
    return quality.judge_documents(read(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "host_rate")


# Sections of known hosts: English and, on .net, Spanish and French pages are not wanted.
HOST_RULES = [
    urls.HostRule("com", "/", "allow"), urls.HostRule("example.com", "/en/", "block"), urls.HostRule("www.example.com", "/en/", "allow"),
    urls.HostRule("net", "/es/", "block"), urls.HostRule("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding host rule and verdict of every page's url."""
    return urls.judge_urls(read(spark, tables, "pages").select("page_id", "url"), HOST_RULES).drop("url")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_main_text(read(spark, tables, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and digest of pattern matches, and all spans."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: s["found_by"] == "pattern")
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.PATTERN_KINDS]
    return personal.personal_spans(read(spark, tables, "documents")).select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed("spans").alias("spans"))


def infill_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, digested, with the digest of the text restored from each."""
    return infill.fill_in_middle(read(spark, tables, "documents")).select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.restored(), 256).alias("restored_sha256"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a kernel model fitted to the labelled ones outside a held-out fifth."""
    stats, held_out = kernel_quality.text_statistics(read(spark, tables, "documents")), held_out_fifth()
    model = kernel_quality.train(stats, read(spark, tables, "labels").where(~held_out))
    return kernel_quality.score_documents(stats, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
