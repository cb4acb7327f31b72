"""Removal of passages that earlier documents already hold.

Texts are cut into small content-defined chunks, which an insertion elsewhere does not
shift. A chunk whose digest an earlier document has is a copy, and copies that follow one
another form a passage. It is extended byte by byte on both sides as far as the document
that has its outer chunk first agrees; passages of some length are then cut out.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm import text_arrays as ta
from feeledger.llm.chunks import minimum_cuts
from feeledger.plans.storage import cut_lineage, run_folder

#: Bytes on either side within which a chunk's end is the smallest hash.
REACH = 24
#: A copied passage counts once it has so many bytes, about twenty words.
MIN_BYTES = 120
#: Cuts depend on about 40 bytes around them, in which there are at most two others. So a
#: passage begins and ends at most so many chunks from its outermost copied one.
CHUNKS_AROUND = 3

SPANS_SCHEMA = "doc_id long, body long, start int, end int, copied_from array<long>, left long, right long"
CUT_SCHEMA = "doc_id long, n_removed long, starts array<long>, ends array<long>, copied_from array<long>, text string"


def text_chunks(docs: DataFrame) -> DataFrame:
    """Every chunk of every text: ``doc_id``, ``body`` (the text's hash), ``start`` and ``size`` in bytes, and its 64-bit ``digest``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = ta.text_bytes(batch.column("text"))
        cuts = minimum_cuts(data, offsets, REACH)
        whole, ends = data.tobytes(), cuts.tolist()
        digests = np.fromiter((xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(ends, ends[1:])), np.uint64)
        text = np.searchsorted(offsets, cuts[:-1], side="right") - 1
        ids = [batch.column(name).take(pa.array(text)) for name in ("doc_id", "body")]
        columns = [*ids, pa.array(cuts[:-1] - offsets[text], pa.int32()), pa.array(np.diff(cuts), pa.int32())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(digests.view(np.int64))], ["doc_id", "body", "start", "size", "digest"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("body"), "text")
    rows = rows.where("doc_id is not null and length(text) > 0")
    return rows.mapInArrow(ta.by_slice("text", work), "doc_id long, body long, start int, size int, digest long")


def _copied_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of copied chunks, the documents that have them first, and the digests of their outer chunks."""
    names = ["doc_id", "body", "start", "end", "copied_from", "left", "right"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int64()]
    for batch in batches:
        rows: list[list] = []
        for row in range(len(batch)):
            doc_id, body, chunks = (column[row].as_py() for column in batch.columns)
            seen: dict[int, int] = {}
            end = None
            for chunk in sorted(chunks, key=lambda c: c["start"]):
                start, digest, first_doc = chunk["start"], chunk["digest"], chunk["first_doc"]
                if seen.setdefault(digest, start) == start and first_doc == doc_id:
                    continue
                if end != start:
                    rows.append([doc_id, body, start, end, set(), digest, digest])
                end = start + chunk["size"]
                rows[-1][3], rows[-1][6] = end, digest
                rows[-1][4].add(first_doc)
        columns = zip(*[[*r[:4], sorted(r[4]), *r[5:]] for r in rows]) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after chunks, where their digest occurs first."""
    for batch in batches:
        rows = []
        for row in range(len(batch)):
            text, places = (column[row].as_py() for column in batch.columns)
            data = text.encode()
            cuts = minimum_cuts(np.frombuffer(data, np.uint8), np.array([0, len(data)]), REACH)
            for place in places:
                start, end = place["start"], place["start"] + place["size"]
                if xxhash.xxh3_64_intdigest(data[start:end]) != place["digest"] % (1 << 64):
                    continue  # it belongs to another row with this doc_id
                first = max(0, int(np.searchsorted(cuts, start)) - CHUNKS_AROUND)
                last = min(len(cuts) - 1, int(np.searchsorted(cuts, end)) + CHUNKS_AROUND)
                rows.append((place["digest"], data[cuts[first] : start], data[end : cuts[last]]))
        columns = zip(*rows) if rows else [[]] * 3
        kinds = [pa.int64(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["digest", "before", "after"])


def _extended_spans(data: bytes, spans: list[dict]) -> list[tuple[int, int, set[int]]]:
    """The passages of one text to cut out: start, end, and the documents that have them first.

    Each run of copied chunks comes twice, to be extended to the left and to the right.
    """
    longer = []
    for span in spans:
        start, end = span["start"], span["end"]
        before, after = (span["before"], b"") if span["is_left"] else (b"", span["after"])
        same = len(os.path.commonprefix([data[max(0, start - len(before)) : start][::-1], before[::-1]]))
        end += len(os.path.commonprefix([data[end : end + len(after)], after]))
        longer.append((start - same, end, span["copied_from"]))
    whole: list[list] = []
    for start, end, first in sorted(longer):
        if whole and whole[-1][1] >= start:
            whole[-1][1] = max(whole[-1][1], end)
            whole[-1][2].update(first)
        else:
            whole.append([start, end, set(first)])
    return [(start, end, first) for start, end, first in whole if end - start >= MIN_BYTES]


def _character_start(data: bytes, place: int, step: int) -> int:
    while 0 < place < len(data) and data[place] & 0xC0 == 0x80:
        place += step
    return place


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in range(len(batch)):
            doc_id, text, body, found = (column[row].as_py() for column in batch.columns)
            data = text.encode()
            if xxhash.xxh64_intdigest(data, 42) != body % (1 << 64):  # as Spark's xxhash64
                continue  # the passages belong to another row with this doc_id
            spans = [
                (_character_start(data, start, 1), _character_start(data, end, -1), first)
                for start, end, first in _extended_spans(data, found)
            ]
            if spans:
                starts, ends = [s[0] for s in spans], [s[1] for s in spans]
                rest = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])).decode()
                removed = len(data) - len(rest.encode())
                rows.append((doc_id, removed, starts, ends, sorted(set().union(*(s[2] for s in spans))), rest))
        longs = pa.list_(pa.int64())
        kinds = [pa.int64(), pa.int64(), longs, longs, longs, pa.string()]
        names = ["doc_id", "n_removed", "starts", "ends", "copied_from", "text"]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents that repeat passages, one row each, with those passages cut out.

    Returns ``doc_id``, ``n_removed`` bytes, the passages' byte offsets ``starts`` and
    ``ends``, the documents they are ``copied_from``, and the rest of the ``text``. The
    copy in the smallest ``doc_id`` stays, and within a document the first one; documents
    without copies, with a null id or without text are not returned. Rows that share a
    ``doc_id`` are compared with other documents but not with one another.
    """
    folder = run_folder(docs.sparkSession, "chunks")
    text_chunks(docs).write.parquet(folder)
    chunks = docs.sparkSession.read.parquet(folder)
    first = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
    first = first.where("n > 1").drop("n")
    # A document's list is bounded by its own text.
    copies = chunks.join(first, "digest").groupBy("doc_id", "body")
    copies = copies.agg(F.collect_list(F.struct("start", "size", "digest", "first_doc")).alias("chunks"))
    spans = cut_lineage(copies.mapInArrow(_copied_spans, SPANS_SCHEMA))
    # Both joins need the texts by doc_id alone, so that these are shuffled once.
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")

    outer = spans.select(F.explode(F.array("left", "right")).alias("digest")).distinct()
    places = chunks.join(outer, "digest").groupBy("digest").agg(F.min(F.struct("doc_id", "start", "size")).alias("at"))
    places = places.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("at.start", "at.size", "digest")).alias("places")
    )
    around = texts.join(places, "doc_id").select("text", "places")
    around = around.mapInArrow(_surroundings, "digest long, before binary, after binary").dropDuplicates(["digest"])
    side = F.explode(F.create_map(F.lit(True), "left", F.lit(False), "right")).alias("is_left", "digest")
    sides = spans.select("*", side).join(around, "digest")
    span = F.struct("start", "end", "copied_from", "is_left", "before", "after")
    found = sides.groupBy("doc_id", "body").agg(F.collect_list(span).alias("spans"))
    return texts.join(found, "doc_id").select("doc_id", "text", "body", "spans").mapInArrow(_cut, CUT_SCHEMA)
