"""Quality rules kept as a ledger of failure bits.

:func:`measure_texts` measures every text once, :func:`rule_ledger` evaluates every
rule once and stores the failures as bits of one number. Policies are versioned sets
of rules: applying one, or asking what each of its rules costs, only looks at the bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.llm import text_arrays as ta

#: Each rule's condition of failure, over the measurements. A rule's bit is its place in this list.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "10 * n_capitals > 3 * n_ascii_letters",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "words_without_letters": "10 * n_letter_words < 7 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
#: What every policy includes.
BASE = ("few_words", "repeated_windows")
#: Published policies; a new version is a new entry, so earlier decisions can be repeated.
POLICIES = {
    1: (*BASE, "symbols"),
    2: (*BASE, "symbols", "capitals", "repeated_lines", "words_without_letters", "word_length"),
}
CURRENT_POLICY = 2

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letter_words", "n_capitals", "n_ascii_letters",
]

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CAPITALS = ta.byte_class((0x41, 0x5A))
ASCII_LETTERS = CAPITALS | ta.byte_class((0x61, 0x7A))
LETTERS = ASCII_LETTERS | ta.byte_class((0x80, 0xFF))
CONTINUATION = ta.byte_class((0x80, 0xBF))


def _repeat_words(words: ta.Words) -> np.ndarray:
    """For each word, whether it lies in a window of three words found twice or more in its text."""
    n = len(words.bounds) - 1
    repeated = np.zeros(n, dtype=bool)
    if n < 3:
        return repeated
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    word = ta.codes(ta.pieces(words.data, words.bounds))
    pair = ta.codes(word[:-1] << 32 | word[1:])
    triple = ta.codes(pair[:-1] << 32 | word[2:])
    starts = np.flatnonzero(text[:-2] == text[2:])
    window = ta.codes(triple[starts] << 32 | text[starts])
    starts = starts[np.bincount(window)[window] > 1] if len(window) else starts
    for place in range(3):
        repeated[starts + place] = True
    return repeated


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column("text")
    words = ta.split_words(texts, ta.NOT_BLANK)
    data, offsets = ta.ended_texts(texts)

    def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[edges])

    line_ends = np.flatnonzero(data == 0x0A) + 1
    lines = np.concatenate(([0], line_ends))
    line_edges = np.searchsorted(lines, offsets)
    has_word = per_text(ta.NOT_BLANK[data], lines) > 0
    text_of_line = np.repeat(np.arange(len(texts)), np.diff(line_edges))
    same = ta.codes(ta.codes(ta.pieces(data, lines)) << 32 | text_of_line)
    seen = np.maximum.accumulate(np.concatenate(([-1], same)))[:-1] if len(same) else same
    letters = np.add.reduceat(LETTERS[words.data], words.bounds[:-1], dtype=np.int64) if len(words.bounds) > 1 else []
    found = {
        "n_words": np.diff(words.first),
        "word_chars": per_text(ta.NOT_BLANK[data] & ~CONTINUATION[data], offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": per_text(has_word & (same <= seen), line_edges),
        "n_repeat_words": per_text(_repeat_words(words), words.first),
        "n_lines": per_text(has_word, line_edges),
        "n_letter_words": per_text(np.asarray(letters) > 0, words.first),
        "n_capitals": per_text(CAPITALS[data], offsets),
        "n_ascii_letters": per_text(ASCII_LETTERS[data], offsets),
    }
    kept = {name: batch.column(name) for name in batch.schema.names if name not in found}
    return pa.RecordBatch.from_pydict(kept | {name: pa.array(found[name], pa.int64()) for name in MEASURES})


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the measurements of :data:`MEASURES` to each row, from its whole ``text``.

    Null and empty texts measure zero throughout. Other columns pass through, save
    those named like a measurement, which the measurement replaces. No row is merged
    or dropped, so repeated rows stay; an empty table gives an empty table.
    """
    kept = [field.name for field in docs.schema.fields if field.name not in MEASURES]
    schema = docs.select(*kept).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return docs.select(*kept).mapInArrow(ta.by_slice("text", _measure), schema)


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def rule_ledger(measured: DataFrame) -> DataFrame:
    """Add ``failures``: bit ``i`` is set where the ``i``-th rule of :data:`RULES` fails."""
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(mask: int) -> Column:
    """Whether a ledger row fails none of the rules in ``mask``."""
    return F.col("failures").bitwiseAND(F.lit(mask)) == 0


def rule_ablation(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy costs: one row per rule, from the failure bits alone.

    ``n_failed`` counts the rows that fail the rule, ``n_only`` those that no other
    rule of the policy rejects, so they would return if the rule went. The ledger is
    first counted by its distinct bit patterns, of which there are few.
    """
    mask = policy_mask(POLICIES[version])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).alias("bit")) for r in POLICIES[version]]))
    return (
        patterns.select("failed", "count", rules.alias("of"))
        .groupBy("of.rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("of.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("of.bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )
