"""Token ids stored in patched frame-of-reference blocks.

A stored table has one row per segment, a run of whole documents in order of their
id. Its ids lie in blocks of 1,024: each stores its smallest id, the differences to it
packed at the width that most of them need, and the high bits of the few larger ones as
exceptions. ``block_starts`` tells where each block begins, so a reader can open any
block alone. The table is Parquet: Spark commits it whole or not at all, on any file
system, and readers skip segments by ``first_token`` and the document ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.llm import text_arrays as ta
from feeledger.llm.bpe import worker_encoder

BLOCK = 1024
#: A segment is closed once it has so many ids; a longer document still is one segment.
SEGMENT_IDS = 65_536
#: The share of a block's differences that the packed width must hold.
PACKED_SHARE = 0.95
HEADER = struct.Struct("<IHH")  # smallest id, packed width, number of exceptions

SEGMENT_SCHEMA = (
    "part int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "block_starts array<int>, payload binary"
)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 1,024 numbers of ``width`` bits: 32 lanes of 32 numbers side by side."""
    lanes = values.reshape(-1, 32, 32)
    words = np.zeros((len(lanes), width, 32), np.uint32)
    for place in range(32 if width else 0):
        word, shift = divmod(place * width, 32)
        words[:, word] |= lanes[:, place] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= lanes[:, place] >> np.uint32(32 - shift)
    return words.reshape(len(lanes), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(len(words), width, 32)
    lanes = np.zeros((len(words), 32, 32), np.uint32)
    for place in range(32 if width else 0):
        word, shift = divmod(place * width, 32)
        lanes[:, place] = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            lanes[:, place] |= words[:, word + 1] << np.uint32(32 - shift)
    return lanes.reshape(len(words), BLOCK) & np.uint32((1 << width) - 1)


def pack_blocks(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The blocks of ``ids`` as bytes, and the place where each block starts."""
    if not len(ids):
        return b"", []
    blocks = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1], ids.dtype)).astype(np.uint32).reshape(-1, BLOCK)
    least = blocks.min(axis=1)
    above = blocks - least[:, None]
    place = int(BLOCK * PACKED_SHARE) - 1
    widths = np.frexp(np.partition(above, place, axis=1)[:, place].astype(np.float64))[1]
    packed: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        high = above[rows] >> np.uint32(width) if width < 32 else np.zeros((len(rows), BLOCK), np.uint32)
        words = _pack(above[rows] & np.uint32((1 << width) - 1), width)
        for row, word, rest in zip(rows.tolist(), words, high, strict=True):
            large = np.flatnonzero(rest)
            head = HEADER.pack(int(least[row]), width, len(large))
            packed[row] = b"".join((head, word.tobytes(), large.astype(np.uint16).tobytes(), rest[large].tobytes()))
    starts = np.cumsum([0, *map(len, packed)])[:-1]
    return b"".join(packed), starts.tolist()


def unpack_blocks(payload: bytes, starts: list[int], n_ids: int) -> np.ndarray:
    """The ids that :func:`pack_blocks` stored."""
    heads = [HEADER.unpack_from(payload, start) for start in starts]
    ids = np.zeros((len(starts), BLOCK), np.uint32)
    widths = np.array([head[1] for head in heads], dtype=np.int64)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        words = [np.frombuffer(payload, np.uint32, 32 * width, starts[row] + HEADER.size) for row in rows]
        ids[rows] = _unpack(np.stack(words), width)
    for row, (start, (least, width, n_large)) in enumerate(zip(starts, heads, strict=True)):
        if n_large:
            at = start + HEADER.size + 128 * width
            large = np.frombuffer(payload, np.uint16, n_large, at)
            ids[row, large] |= np.frombuffer(payload, np.uint32, n_large, at + 2 * n_large) << np.uint32(width)
        ids[row] += np.uint32(least)
    return ids.reshape(-1)[:n_ids]


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode each whole ``text``, append ``end_id``, and store the ids in order of ``doc_id``.

    Documents are dealt to tasks by ranges of ``doc_id``. A null id comes first, a null
    or empty text holds the end id alone, and rows that share an id follow one another
    in no particular order. Columns other than ``doc_id`` and ``text`` are not stored.
    An empty table stores no segment. ``folder`` must be new.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, encoder = TaskContext.get().partitionId(), 0, worker_encoder(tokenizer_file)
        for batch in (part for whole in batches for part in ta.slices(whole, "text")):
            ids, ends = encoder.encode(*ta.text_bytes(batch.column("text")))
            ids = np.insert(ids, ends[1:], np.uint32(end_id))
            ends = ends + np.arange(len(ends))
            doc_ids = batch.column("doc_id")
            edges = [0, *(np.flatnonzero(np.diff(ends[1:] // SEGMENT_IDS)) + 1).tolist(), len(batch)]
            rows = []
            for start, end in zip(edges, edges[1:]):
                payload, starts = pack_blocks(ids[ends[start] : ends[end]])
                size = int(ends[end] - ends[start])
                lengths = np.diff(ends[start : end + 1]).tolist()
                rows.append((part, first, size, doc_ids[start:end].to_pylist(), lengths, starts, payload))
                first += size
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    names = ["part", "first_token", "n_tokens", "doc_ids", "lengths", "block_starts", "payload"]
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.list_(pa.int32()), pa.binary()]
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(segments, SEGMENT_SCHEMA)
        .write.parquet(folder)
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``token_ids``."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, first, size, doc_ids, lengths, starts, payload = (c[row].as_py() for c in batch.columns)
                ids = unpack_blocks(payload, starts, size)
                ends = np.cumsum([0, *lengths])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
                columns = [pa.array([part] * len(doc_ids), pa.int32()), pa.array(doc_ids, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(first + ends[:-1]), lists], names)

    names = ["part", "doc_id", "place", "token_ids"]
    found = stored.mapInArrow(documents, "part int, doc_id long, place long, token_ids array<int>")
    # One row for each task that wrote, so both the window and the broadcast stay small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("offset") + F.col("place")).alias("start"), "token_ids"
    )


def token_checksums(stored: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and ``ids_crc32``, the checksum of the ids as 32-bit little-endian numbers; drop the ids."""
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ends = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset : lists.offset + len(lists) + 1]
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            crc = [zlib.crc32(ids[start:end]) for start, end in zip(ends, ends[1:])]
            counts = pa.array(np.diff(ends), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.select(names[:2]).columns, counts, pa.array(crc, pa.int64())], names)

    return stored.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
