"""Toxic texts by compression distance.

Two zstandard dictionaries are trained, one on what sets toxic texts apart and one on
ordinary texts. Every word of a text is a window that is compressed with both: an insult
takes fewer bytes with the toxic dictionary, an ordinary word with the other. How much a
difference tells for words of a length is learned from labelled texts, and so is the way
from a text's most telling words to a probability.

The dictionaries know parts of words too, so unseen forms of an insult are recognised.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm import text_arrays as ta

#: Labelled texts of each class that are learned from at most, and the longest ones used, in characters.
TRAINING_TEXTS = {1: 3000, 0: 6000}
TRAINING_LENGTH = 20_000
TOXIC_BYTES, ORDINARY_BYTES = 4096, 16_384
#: A word start sets toxic texts apart if it is in so many of them, and so many times likelier there.
START_LETTERS = range(4, 13)
LEAST_TEXTS, LEAST_ODDS = 4, 20.0
WORD = ta.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Zstandard finds no match in the last bytes of its input, so some known text follows each word.
CONTEXT_BYTES = 40
LONGEST, MOST = 14, 7
#: Words count as evidence, or as strong evidence, from these log odds of toxicity on.
EVIDENCE, STRONG_EVIDENCE = 1.0, 3.0
SIGNS = 7
SETTINGS = dict(
    compression_level=3, strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=16, hash_log=15, chain_log=15,
    search_log=5, write_content_size=False, write_checksum=False, write_dict_id=False,
)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on samples; too few samples make one themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _distinct_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct lower-cased words, each followed by a space, every word's number, and the texts' bounds."""
    words = ta.split_words(texts, WORD, lower=True)
    coded = ta.pieces(words.data, words.bounds).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.first


@dataclass
class ToxicityModel:
    """Two dictionaries, the log odds of each kind of window, and weights of a text's evidence."""

    toxic: bytes
    ordinary: bytes
    odds: np.ndarray
    weights: np.ndarray

    def __getstate__(self) -> dict:
        """Compressors stay behind when the model is sent to tasks."""
        return {name: self.__dict__[name] for name in ("toxic", "ordinary", "odds", "weights")}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(**SETTINGS)
        found = []
        for content in (self.toxic, self.ordinary):
            known = zstandard.ZstdCompressionDict(content + self.context, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            found.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))
        return found

    @property
    def context(self) -> bytes:
        return self.ordinary[-CONTEXT_BYTES:]

    def kinds(self, words: list[bytes]) -> np.ndarray:
        """A number for each word's length and for the bytes that the toxic dictionary saves."""
        toxic, ordinary = (c.compress for c in self.compressors)
        context = self.context
        saved = [len(ordinary(w)) - len(toxic(w)) for w in (b" " + word + context for word in words)]
        lengths = np.minimum([len(word) - 1 for word in words], LONGEST)
        return (lengths * (2 * MOST + 1) + np.clip(saved, -MOST, MOST) + MOST).astype(np.int64)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """What each text's words tell: a row of :data:`SIGNS` numbers a text."""
        words, numbers, first = _distinct_words(texts)
        size, lengths = len(texts), np.diff(first)
        if not len(numbers):
            return np.eye(1, SIGNS).repeat(size, 0)
        odds = self.odds[self.kinds(words)][numbers]
        owner = np.repeat(np.arange(size), lengths)
        telling, strong = odds > EVIDENCE, odds > STRONG_EVIDENCE
        order = np.lexsort((-odds, owner))
        top = order[np.arange(len(odds)) - first[owner] < 3]
        highest = np.zeros(size)
        np.maximum.at(highest, owner, odds)
        return np.column_stack((
            np.ones(size),
            np.log1p(lengths),
            np.log1p(np.bincount(owner[telling], odds[telling], size)),
            np.log1p(np.bincount(owner[telling], minlength=size)),
            np.log1p(np.bincount(owner[strong], minlength=size)),
            np.bincount(owner[top], np.maximum(odds[top], 0), size),
            highest,
        ))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.weights, -30, 30)))


def _toxic_words(texts: list[list[bytes]], toxic: np.ndarray) -> set[bytes]:
    """Words with a start, or being one, that toxic texts have much more often than ordinary ones."""
    def starts(word: bytes) -> set[bytes]:
        return {word[:n] for n in START_LETTERS if n < len(word)} | {word}

    counts = Counter()
    for words, label in zip(texts, toxic):
        if label:
            counts.update(set().union(*map(starts, words)))
    counts = {start: n for start, n in counts.items() if n >= LEAST_TEXTS}
    ordinary = Counter()  # of these starts only: ordinary texts have very many others
    for words, label in zip(texts, toxic):
        if not label:
            ordinary.update({start for word in words for start in starts(word) if start in counts})
    share = (len(toxic) - toxic.sum() + 1) / (toxic.sum() + 1)
    telling = {start for start, n in counts.items() if (n + 0.5) / (ordinary[start] + 0.5) * share >= LEAST_ODDS}
    return {word for words, label in zip(texts, toxic) if label for word in words if starts(word) & telling}


def _fit(evidence: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    weights = np.zeros(evidence.shape[1])
    penalty = np.diag([1e-6, *[0.1] * (len(weights) - 1)])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (importance * (toxic - chance)) - penalty @ weights
        weights += np.linalg.solve((evidence * (importance * chance * (1 - chance))[:, None]).T @ evidence + penalty, slope)
    return weights


def train(texts: list[str], toxic: list[int], importance: list[float]) -> ToxicityModel | None:
    """Fit a model; None unless both classes have texts with words that tell them apart.

    ``importance`` says how many labelled texts of its class each text stands for.
    """
    labels, importance = np.array(toxic, int), np.array(importance, float)
    column = pa.array(texts, pa.large_string())
    words, numbers, first = _distinct_words(column)
    by_text = [numbers[a:b] for a, b in zip(first, first[1:])]
    special = _toxic_words([[words[i] for i in np.unique(found)] for found in by_text], labels)
    if not special or labels.all():
        return None
    is_special = np.array([word in special for word in words])
    insults = [b" " + words[i] for found, label in zip(by_text, labels) if label for i in found[is_special[found]]]
    rng = np.random.default_rng(1)
    mixed = [b"".join(insults[i] for i in rng.integers(0, len(insults), 6)) for _ in range(12_000)]
    plain = [text.encode().lower() for text, label in zip(texts, labels) if not label]
    pieces = [text[i : i + 64] for text in plain for i in range(0, min(len(text), 2048), 64)][:60_000]
    empty = np.zeros((LONGEST + 1) * (2 * MOST + 1))
    model = ToxicityModel(_dictionary(mixed, TOXIC_BYTES), _dictionary(pieces, ORDINARY_BYTES), empty, np.zeros(SIGNS))
    kinds = model.kinds(words)[numbers]
    is_toxic = np.repeat(labels, np.diff(first)).astype(bool)
    counts = [np.bincount(kinds[which], minlength=len(empty)) + 0.5 for which in (~is_toxic, is_toxic)]
    model.odds = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    model.weights = _fit(model.evidence(column), labels, importance)
    return model


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit a model on a bounded sample of the labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored). The sample is the
    :data:`TRAINING_TEXTS` of each class that come first by a hash of ``doc_id``, without
    those longer than :data:`TRAINING_LENGTH`.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.where(f"toxic = {c}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for c, n in TRAINING_TEXTS.items()]
    short = docs.where(F.length("text") <= TRAINING_LENGTH).select("doc_id", "text")
    rows = short.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    drawn = Counter(row["toxic"] for row in rows)
    if len(drawn) < 2:
        return None
    return train([r["text"] for r in rows], [r["toxic"] for r in rows], [sizes[r["toxic"]] / drawn[r["toxic"]] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``toxicity``, the probability that each row's whole ``text`` is toxic, and drop ``text``.

    A null text counts as empty; texts without telling words get the share of toxic ones
    among such texts. Without a model every score is 0. Other columns pass through, but for
    one already named ``toxicity``, which is replaced. Repeated rows stay.
    """
    others = [c for c in docs.columns if c not in ("text", "toxicity")]
    if model is None:
        return docs.select(*others, F.lit(0.0).alias("toxicity"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                scores = pa.array(model.scores(part.column("text")))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), scores], [*others, "toxicity"])

    return docs.select(*others, "text").mapInArrow(run, docs.select(*others).schema.add("toxicity", "double"))
