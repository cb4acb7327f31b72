"""Near duplicates by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.llm import text_arrays as ta
from feeledger.llm.components import connected_components
from feeledger.plans.storage import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42


def fingerprints_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprint of each text: a bit is set where it is in over half of the shingles' hashes."""
    words = ta.split_words(texts, ta.NOT_BLANK, lower=True)
    counts = np.diff(words.first)
    shingles = np.where(counts, np.maximum(counts - shingle_words + 1, 1), 0)
    edges = np.concatenate(([0], np.cumsum(shingles)))
    starts = np.repeat(words.first[:-1] - edges[:-1], shingles) + np.arange(edges[-1])
    ends = np.minimum(starts + shingle_words, np.repeat(words.first[1:], shingles))
    data, hashed = words.data.tobytes(), xxhash.xxh64_intdigest
    spans = zip(words.bounds[starts].tolist(), (words.bounds[ends] - 1).tolist(), strict=True)
    hashes = np.fromiter((hashed(data[start:end], HASH_SEED) for start, end in spans), np.uint64, edges[-1])
    found = np.zeros(len(counts), np.uint64)
    for text in np.flatnonzero(shingles).tolist():
        own = hashes[edges[text] : edges[text + 1]]
        votes = np.zeros(64, np.int64)
        for at in range(0, len(own), 65_536):
            bits = np.unpackbits(own[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes += np.add.reduce(bits, axis=0, dtype=np.int64)
        found[text] = np.packbits(2 * votes > len(own), bitorder="little").view(np.uint64)[0]
    return found


def simhash_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the 64-bit SimHash of each row's whole ``text``, as a signed number.

    A text with fewer words than a shingle is one shingle; one without words, or null,
    has fingerprint zero.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = fingerprints_of(batch.column("text"), shingle_words).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ta.by_slice("text", work), "doc_id long, bits long")


def segments_for(n_prints: int) -> int:
    """Into how many segments to cut fingerprints: each as wide as it takes to number them all."""
    return min(4, max(2, 64 // max(16, math.ceil(math.log2(n_prints + 1)))))


def segment_plan(segments: int, max_bits: int) -> list[tuple[int, int, int]]:
    """First bit, width and search radius of each segment.

    The radii plus one add up to ``max_bits`` plus one, so two fingerprints that differ
    in at most ``max_bits`` bits are within the radius in at least one segment.
    """
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    share, more = divmod(max_bits + 1, segments)
    return [(a, b - a, share + (i < more) - 1) for i, (a, b) in enumerate(zip(edges, edges[1:])) if share + (i < more)]


def _ball(width: int, radius: int) -> list[int]:
    """All patterns of ``width`` bits with at most ``radius`` bits set."""
    found = {0}
    for _ in range(radius):
        found |= {pattern | 1 << bit for pattern in found for bit in range(width)}
    return sorted(found)


def _segment(bits: str, first: int, width: int) -> Column:
    return F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << width) - 1))


def _keys(plan: list[tuple[int, int, int]], near: bool) -> Column:
    """The lookup keys of a fingerprint: its segments, or also every value within a segment's radius."""
    keys = []
    for number, (first, width, radius) in enumerate(plan):
        own = _segment("bits", first, width).bitwiseOR(F.lit(number << 40))
        keys += [own.bitwiseXOR(F.lit(pattern)) for pattern in (_ball(width, radius) if near else [0])]
    return F.explode(F.array(*keys)).alias("key")


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of the distinct fingerprints in ``bits`` that chains of close ones connect.

    Returns ``bits`` and ``least``, the smallest fingerprint of its group.

    Each fingerprint is filed under its segments' values and looked up under all values
    within a small distance, so every pair within ``max_bits`` meets. A crowd of near
    copies would meet in all pairs; therefore each is first linked to the smallest one
    in its own files where that is close enough, and then only pairs that are not yet
    connected leave the search. The groups are those that all close pairs would give.
    """
    plan = segment_plan(segments_for(prints.count()), max_bits)
    filed = prints.select("bits", _keys(plan, near=False))

    def close(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits

    least = filed.groupBy("key").agg(F.min("bits").alias("least"), F.max("bits").alias("most")).where("least < most")
    hubs = filed.join(least, "key").select("bits", F.explode(F.array("least", "most")).alias("hub"))
    crowded = connected_components(hubs.where(close("bits", "hub")).select(F.col("bits").alias("a"), F.col("hub").alias("b")))
    group = F.coalesce("component", "bits").alias("group")
    grouped = cut_lineage(prints.join(crowded, prints.bits == crowded.node, "left").select("bits", group))
    near = grouped.select("bits", "group", _keys(plan, near=True))
    filed = grouped.select(F.col("bits").alias("other"), F.col("group").alias("other_group"), _keys(plan, near=False))
    met = near.join(filed, "key").where((F.col("bits") < F.col("other")) & (F.col("group") != F.col("other_group")) & close("bits", "other"))
    joined = connected_components(met.select(F.col("group").alias("a"), F.col("other_group").alias("b")))
    return grouped.join(joined, grouped.group == joined.node, "left").select("bits", F.coalesce("component", "group").alias("least"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ
    in at most ``max_bits`` bits, the row's own included. Texts without words all have
    fingerprint zero and so form one group. A row whose ``doc_id`` is null lends no id
    to its group and has a component of null if no other row of the group has one.
    """
    prints = cut_lineage(simhash_fingerprints(docs, shingle_words))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    distinct = cut_lineage(distinct)
    groups = cut_lineage(link_fingerprints(distinct.select("bits"), max_bits).join(distinct, "bits"))
    first = groups.groupBy("least").agg(F.min("first_id").alias("component_id"))
    member = groups.join(first, "least").select("bits", "component_id")
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return prints.join(member, "bits").select("doc_id", fingerprint, "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without the later members of each near-duplicate group.

    The row with a group's smallest ``doc_id`` stays. Rows with a null ``doc_id`` stay,
    and rows that share a ``doc_id`` stay or go together.
    """
    later = near_duplicate_groups(docs, shingle_words, max_bits).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")
