"""Token sequences in length-delimited binary record files with a separate offset index.

A dataset is a folder of shards, each a pair of files:

* ``NAME.rec``: one frame per document: payload length (8 bytes), masked checksum of
  those 8 bytes (4), payload, masked checksum of the payload (4). The payload holds
  the id (8 bytes, signed), a flag byte (1 if the id is null) and the token ids,
  2 bytes each when all ids of the vocabulary fit, else 4.
* ``NAME.idx``: one entry of 16 bytes per frame: its byte offset in the ``.rec`` file
  and the number of tokens before it in the shard. Readers that shuffle seek by it.

All numbers are little-endian. A checksum is CRC-32, rotated right by 15 bits plus
``MASK_DELTA``, so that checksums of data holding checksums stay useful.

Every task writes under a name of its own and reports it when done; a shard of a lost
or repeated task is in the folder but never in the list of shards, so readers ignore it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.tokens import END_ID, encoder, tokenizer_json

MASK_DELTA = 0xA282EAD8
HEAD = struct.Struct("<QI")
CHECK = struct.Struct("<I")
KEY = struct.Struct("<q?")
INDEX = np.dtype([("offset", "<u8"), ("tokens", "<u8")])

# Frames that one reading task takes from a shard.
FRAMES_PER_TASK = 50_000

SHARD_SCHEMA = "part int, name string, width int, documents long, tokens long"


class CorruptRecord(ValueError):
    """A frame whose length or payload does not match its checksum."""


@dataclass(frozen=True)
class RecordSet:
    """A written dataset: its folder and shards in stream order (one row per writing task)."""

    folder: str
    shards: pd.DataFrame


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, CHECK.pack(masked_crc(length)), payload, CHECK.pack(masked_crc(payload))))


def read_frame(stream) -> bytes:
    """The next payload of a stream; raises :class:`CorruptRecord` on any mismatch."""
    head = stream.read(HEAD.size)
    if len(head) < HEAD.size:
        raise CorruptRecord("file ends inside a frame")
    length, check = HEAD.unpack(head)
    if masked_crc(head[:8]) != check:
        raise CorruptRecord("length does not match its checksum")
    payload, check = stream.read(length), stream.read(CHECK.size)
    if len(payload) < length or len(check) < CHECK.size or masked_crc(payload) != CHECK.unpack(check)[0]:
        raise CorruptRecord("payload does not match its checksum")
    return payload


def document_payload(key: int | None, ids: np.ndarray, width: int) -> bytes:
    return KEY.pack(key or 0, key is None) + ids.astype(f"<u{width}").tobytes()


def parse_payload(payload: bytes, width: int) -> tuple[int | None, np.ndarray]:
    key, missing = KEY.unpack_from(payload)
    return None if missing else key, np.frombuffer(payload, f"<u{width}", offset=KEY.size)


def write_records(docs: DataFrame, folder: str, definition: str | None = None) -> RecordSet:
    """Encode every whole ``text`` and write the ids in ascending ``doc_id`` order.

    Null texts count as empty; each document ends with id 1. Null ids come first; rows
    that share an id follow each other in a fixed order, each with a frame of its own.
    An empty table gives a dataset without shards. Other columns are ignored.

    Only document texts are shuffled, once, into ranges of the id. ``folder`` must be
    reachable from all executors (a ``file:``, ``hdfs:`` or ``s3:`` URI or plain path).
    """
    definition = definition or tokenizer_json()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        width = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4
        encode, end = encoder(definition).encode, END_ID.to_bytes(4, "little")
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex[:12]}"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        offset = tokens = documents = 0
        with store.open_output_stream(f"{path}/{name}.rec") as data, store.open_output_stream(f"{path}/{name}.idx") as index:
            while first is not None:
                entries = []
                for key, text in zip(first["doc_id"], first["text"], strict=True):
                    ids = np.frombuffer(encode(text) + end, "<u4")
                    record = frame(document_payload(None if pd.isna(key) else int(key), ids, width))
                    data.write(record)
                    entries.append((offset, tokens))
                    offset, tokens = offset + len(record), tokens + len(ids)
                index.write(np.array(entries, INDEX).tobytes())
                documents += len(entries)
                first = next((b for b in batches if len(b)), None)
        yield pd.DataFrame({"part": [part], "name": name, "width": width, "documents": documents, "tokens": tokens})

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    # One row per task comes back: the shard list grows with the partitions, not the documents.
    shards = (
        texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
        .select(F.col("doc_id").cast("long"), "text").mapInPandas(write, SHARD_SCHEMA).toPandas()
    )
    return RecordSet(folder, shards.sort_values("part", ignore_index=True))


def read_records(spark: SparkSession, records: RecordSet) -> DataFrame:
    """Every document of a dataset: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit, as binary).

    Tasks take runs of frames found through the offset index, so large shards are read
    in parallel. A damaged frame fails the read.
    """
    folder, tasks, before = records.folder, [], 0
    for shard in records.shards.itertuples():
        tasks += [(f"{folder}/{shard.name}", int(shard.width), at, before) for at in range(0, shard.documents, FRAMES_PER_TASK)]
        before += int(shard.tokens)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for task in batch.itertuples():
                store, path = fs.FileSystem.from_uri(task.shard)
                with store.open_input_file(f"{path}.idx") as f:
                    f.seek(task.first * INDEX.itemsize)
                    entries = np.frombuffer(f.read(FRAMES_PER_TASK * INDEX.itemsize), INDEX)
                with store.open_input_stream(f"{path}.rec", buffer_size=1 << 20) if not task.first else store.open_input_file(f"{path}.rec") as f:
                    if task.first:
                        f.seek(int(entries["offset"][0]))
                    rows, size = [], 0
                    for entry in entries:
                        key, ids = parse_payload(read_frame(f), task.width)
                        rows.append((key, task.before + int(entry["tokens"]), len(ids), ids.astype("<u4").tobytes()))
                        size += len(ids)
                        if size > 2_000_000:
                            yield table(rows)
                            rows, size = [], 0
                    yield table(rows)

    def table(rows: list) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])
        return out.astype({"doc_id": "Int64", "start": "int64", "n_tokens": "int64"})

    plan = spark.createDataFrame(tasks, "shard string, width int, first long, before long")
    return plan.repartition(max(1, len(tasks))).mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
