"""Phrases whose words occur together more often than their parts suggest.

A phrase matters from a least number of occurrences on, but most phrases of a corpus occur
once, and counting them all would move far more than the corpus. So they are counted twice:

1. Phrases are hashed and dealt to partitions by hash. Each slice of text sends every
   partition a summary of its phrases; a partition merges its summaries by Misra and Gries.
   A summary with more counters than its mass (all occurrences) divided by the threshold
   never loses a phrase that reaches the threshold. What is left becomes a bitmap.
2. Phrases in the bitmap are counted exactly, as text. A phrase let through by chance falls
   below the threshold here.

Both passes cover all texts. The bitmap has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm import text_arrays as ta
from feeledger.plans.sizing import row_count_at_most
from feeledger.plans.storage import cut_lineage

LONGEST = 3
THRESHOLD = 10
#: Bytes of text for each partition of phrase hashes; its summary takes about twice as many.
PARTITION_BYTES = 16_000_000
#: Summaries count a slice's occurrences of a phrase up to this; no threshold may be higher.
MOST_COUNTED = 255
#: Size of the bitmap of all partitions together.
BITMAP_BYTES = 1 << 24
#: Phrase parts up to this many rows are broadcast to the candidates; else hot parts are salted.
BROADCAST_PARTS = 300_000
SALTS = 16

BREAKS = ta.byte_class((0x0A, 0x0D)) | np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))
WORD = ~(BREAKS | ta.byte_class((0x09, 0x09), (0x20, 0x20)))
MIX = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """All phrases of a slice: hash, first word and number of words. Words are as in ``text_arrays``."""

    words: ta.Words
    codes: np.ndarray
    hashes: list[np.ndarray]
    starts: list[np.ndarray]
    langs: np.ndarray


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes that depends on their order."""
    a = (a ^ (a >> np.uint64(29))) * MIX + b
    return (a ^ (a >> np.uint64(32))) * MIX


def phrases(texts: pa.Array, langs: pa.Array) -> Phrases:
    """The phrases of up to :data:`LONGEST` words that no punctuation or line end divides."""
    words = ta.split_words(texts, WORD, lower=True)
    data, _ = ta.ended_texts(texts)
    inside = WORD[data]
    first_bytes = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    piece = np.cumsum(BREAKS[data], dtype=np.int32)[first_bytes]
    coded = ta.pieces(words.data, words.bounds).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    distinct = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    lang = pc.fill_null(langs.cast(pa.string()), "und").dictionary_encode()
    of_text = np.array([xxhash.xxh3_64_intdigest(x) for x in lang.dictionary.to_pylist()], np.uint64)
    of_word = np.repeat(lang.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(words.first))
    word_hash = distinct[codes] if len(codes) else np.zeros(0, np.uint64)
    running = _mixed(of_text[of_word], word_hash) if len(codes) else word_hash
    hashes, starts, places = [running], [np.arange(len(codes))], np.arange(len(codes))
    for more in range(1, LONGEST):
        places = places[places + more < len(codes)]
        places = places[piece[places] == piece[places + more]]
        running = _mixed(hashes[-1][np.searchsorted(starts[-1], places)], word_hash[places + more])
        hashes.append(running)
        starts.append(places)
    return Phrases(words, codes, hashes, starts, of_word)


def _summaries(batch: pa.RecordBatch, partitions: int) -> pa.RecordBatch:
    """The slice's phrase counts, one row for each partition of hashes."""
    hashes = np.sort(np.concatenate(phrases(batch.column("text"), batch.column("lang")).hashes))
    # A partition's number goes in front; 32 bits of the hash tell its phrases apart.
    keys = np.sort((hashes >> np.uint64(32)) % np.uint64(partitions) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF))
    new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts, keys = np.diff(new, append=len(keys)).astype(np.uint32), keys[new]
    bounds = np.searchsorted(keys, np.arange(partitions + 1, dtype=np.uint64) << np.uint64(32))
    rows = [(p, a, b) for p, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
    return pa.RecordBatch.from_pydict({
        "part": pa.array([p for p, _, _ in rows], pa.int32()),
        "mass": pa.array([int(counts[a:b].sum()) for _, a, b in rows], pa.int64()),
        "keys": pa.array([keys[a:b].astype(np.uint32).tobytes() for _, a, b in rows], pa.binary()),
        "counts": pa.array([np.minimum(counts[a:b], MOST_COUNTED).astype(np.uint8).tobytes() for _, a, b in rows], pa.binary()),
    })


def merge_summaries(summaries: list[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge counters of keys, keeping at most ``capacity``; also return what each may lack.

    Where there are more, the largest counter that finds no room is taken off all. So a key
    lacks less than the mass of all summaries divided by the capacity.
    """
    keys, counts = (np.concatenate(column) for column in zip(*summaries))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1))
    keys, counts = keys[new], np.add.reduceat(counts, new) if len(new) else counts
    if len(keys) <= capacity:
        return keys, counts, 0
    lost = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
    kept = counts > lost
    return keys[kept], counts[kept] - lost, int(lost)


def frequent_keys(rows: list[tuple[bytes, bytes]], mass: int, threshold: int) -> np.ndarray:
    """Keys of a partition that may reach the threshold; none that does is missing."""
    capacity, lost = mass // threshold + 1, 0
    merged = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    waiting, size = [], 0
    for number, (keys, counts) in enumerate(rows, 1):
        waiting.append((np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint8).astype(np.int64)))
        size += len(waiting[-1][0])
        if size > 4 * capacity or number == len(rows):
            *merged, less = merge_summaries([merged, *waiting], capacity)
            lost, waiting, size = lost + less, [], 0
    return merged[0][merged[1] + lost >= threshold]


def phrase_filter(docs: DataFrame, threshold: int) -> np.ndarray:
    """Bitmaps of the phrases that may be frequent, a row for each partition of hashes."""
    if not 1 <= threshold <= MOST_COUNTED:
        raise ValueError(f"threshold must be from 1 to {MOST_COUNTED}, got {threshold}")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = 1 + total // PARTITION_BYTES
    bits = max(8 * BITMAP_BYTES // partitions, 8) // 8 * 8
    summaries = docs.mapInArrow(
        ta.by_slice("text", lambda batch: _summaries(batch, partitions)), "part int, mass long, keys binary, counts binary"
    )

    def merge(table: pa.Table) -> pa.Table:
        rows = list(zip(table.column("keys").to_pylist(), table.column("counts").to_pylist()))
        found = frequent_keys(rows, pc.sum(table.column("mass")).as_py(), threshold)
        marked = np.zeros(bits, np.uint8)
        marked[found % np.uint32(bits)] = 1
        return pa.table({"part": table.column("part")[:1], "bitmap": pa.array([np.packbits(marked).tobytes()], pa.binary())})

    bitmaps = np.zeros((partitions, bits // 8), np.uint8)
    for row in summaries.groupBy("part").applyInArrow(merge, "part int, bitmap binary").collect():
        bitmaps[row["part"]] = np.frombuffer(row["bitmap"], np.uint8)
    return bitmaps


def _counted(batch: pa.RecordBatch, bitmaps: np.ndarray) -> pa.RecordBatch:
    """The slice's counts of phrases in the bitmaps, and of all its words as phrases of no words."""
    found = phrases(batch.column("text"), batch.column("lang"))
    names = pc.fill_null(batch.column("lang").cast(pa.string()), "und").dictionary_encode().dictionary
    text, bounds, distinct = found.words.data, found.words.bounds, int(found.codes.max(initial=0)) + 1
    langs, lengths, texts, counts = [], [], [], []
    totals = np.bincount(found.langs, minlength=len(names))
    for number in np.flatnonzero(totals):
        langs.append(number), lengths.append(0), texts.append(b""), counts.append(totals[number])
    partitions, bits = len(bitmaps), np.uint64(8 * bitmaps.shape[1])
    for more, (hashes, starts) in enumerate(zip(found.hashes, found.starts)):
        part, bit = (hashes >> np.uint64(32)) % np.uint64(partitions), (hashes & np.uint64(0xFFFFFFFF)) % bits
        chosen = starts[bitmaps[part, bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1 == 1]
        # Equal numbers mean equal language and words: ranks keep the products small, whatever the slice's size.
        same = found.langs[chosen]
        for k in range(more + 1):
            same = np.unique(same * distinct + found.codes[chosen + k], return_inverse=True)[1]
        _, places, times = np.unique(same, return_index=True, return_counts=True)
        places = chosen[places]
        langs.extend(found.langs[places]), lengths.extend([more + 1] * len(places)), counts.extend(times)
        texts.extend(text[a : b - 1].tobytes() for a, b in zip(bounds[places], bounds[places + more + 1]))
    return pa.RecordBatch.from_pydict({
        "lang": names.take(pa.array(langs, pa.int64())), "length": pa.array(lengths, pa.int32()),
        "phrase": pa.array(texts, pa.binary()).cast(pa.string()), "count": pa.array(counts, pa.int64()),
    })


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Exact counts of all phrases of up to three words that reach the threshold in a language.

    ``docs`` has ``text`` (null: empty) and ``lang`` (null: ``und``); other columns are
    ignored, repeated rows count again. A phrase without words counts all words of its
    language. Columns: ``lang, length, phrase, count``.
    """
    texts = docs.select("text", "lang")
    bitmaps = docs.sparkSession.sparkContext.broadcast(phrase_filter(texts, threshold))
    counted = texts.mapInArrow(
        ta.by_slice("text", lambda batch: _counted(batch, bitmaps.value)), "lang string, length int, phrase string, count long"
    )
    sums = counted.groupBy("lang", "length", "phrase").agg(F.sum("count").alias("count"))
    return sums.where((F.col("count") >= threshold) | (F.col("length") == 0))


def _with_counts(rows: DataFrame, counts: DataFrame, few: bool, part: str, name: str) -> DataFrame:
    """Add to each row how often its phrase part occurs. Very many rows may share a part."""
    counts = counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    if few:
        return rows.join(F.broadcast(counts), ["lang", part])
    salted = counts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int")).join(salted, ["lang", part, "salt"]).drop("salt")


def collocations(docs: DataFrame, most: int = 2000, threshold: int = THRESHOLD) -> DataFrame:
    """The phrases of each language whose words belong together most.

    A candidate has two or three words and occurs ``a >= threshold`` times. Cut in two, its
    parts occur ``l`` and ``r`` times; the score is a * a / (l * r) in millionths, and the
    lowest-scoring cut counts (the first of equal ones). Two words are left out where three
    words with them occur at least half as often. An empty table gives no rows.

    Returns each language's first ``most`` by score, ``a`` and phrase. Columns: ``lang,
    rank, phrase, a, l, r, n`` (words of the language) and ``score``.
    """
    counts = cut_lineage(frequent_phrases(docs, threshold))
    parts = counts.where("length between 1 and 2")
    few = row_count_at_most(parts, BROADCAST_PARTS)
    candidates = counts.where("length >= 2").select("lang", "length", "phrase", F.col("count").alias("a"))
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"),
        "right": F.expr("substring_index(phrase, ' ', cut - length)"),
    })
    cuts = _with_counts(_with_counts(cuts, parts, few, "left", "l"), parts, few, "right", "r")
    # Decimals of 38 digits hold these products exactly for counts of up to 13 digits.
    exact = "cast(cast({} as decimal(13,0)) * cast({} as decimal(13,0)) as decimal(26,0))"
    score = F.expr(f"cast(cast(1000000 as decimal(7,0)) * {exact.format('a', 'a')} as decimal(38,0)) div {exact.format('l', 'r')}")
    scored = cuts.withColumn("score", score).groupBy("lang", "length", "phrase", "a").agg(
        F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut")).alias("best")
    )
    inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    longer = candidates.where("length = 3").select("lang", inner.alias("phrase"), F.col("a").alias("around"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("around is null or 100 * around < 50 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = counts.where("length = 0").select("lang", F.col("count").alias("n"))
    return top.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )
