"""Phrase mining against a plain count, and toxicity on held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feeledger.llm import collocations, queries, toxicity


def plain_collocations(rows, most, threshold):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= threshold}
        around = {part for p, b in candidates.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * b >= 50 * count[part]}
        scored = []
        for p, a in candidates.items():
            if p not in around:
                cuts = [(10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("most, threshold", [(2000, 10), (5, 3)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, most, threshold):
    monkeypatch.setattr(collocations, "PARTITION_BYTES", 50_000)
    monkeypatch.setattr(collocations, "BROADCAST_PARTS", 0 if most == 5 else 1000)
    rng = random.Random(1)
    words = ["the", "The", "a", "New", "York", "city", "naïve", "x y", "of", "漢字", *map(str, range(300))]
    texts = [
        "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "; "]) for _ in range(rng.randrange(900)))
        for _ in range(120)
    ]
    texts += ["new york city " * 30, "", None, " ,;\r\n", "spam " * 800_000]  # the last one is 4 MB long
    rows = [(text, rng.choice(["en", "de", None])) for text in texts]
    docs = spark.createDataFrame([(*row, 1, "x") for row in [*rows, *rows[:9]]], "text string, lang string, a int, phrase string")
    found = collocations.collocations(docs.repartition(5), most, threshold)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations([*rows, *rows[:9]], most, threshold)
    assert collocations.collocations(docs.limit(0)).isEmpty()


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(2)
    rare, often = rng.integers(0, 2**32, 40_000, dtype=np.uint32), np.repeat(np.arange(50, dtype=np.uint32), 10)
    stream = rng.permutation(np.concatenate((rare, often)))
    rows = [(part.tobytes(), np.ones(len(part), np.uint8).tobytes()) for part in np.array_split(stream, 60)]
    kept = collocations.frequent_keys(rows, len(stream), 10)
    assert set(range(50)) <= set(kept.tolist()) and len(kept) < 5000


def made_up_text(rng, toxic):
    """A text of made-up syllables; toxic ones hold a few made-up insults."""
    words = ["".join(rng.choices(["ka", "lo", "mi", "ten", "sur", "pa"], k=rng.randrange(1, 4))) for _ in range(80)]
    for _ in range(4 * toxic):
        words[rng.randrange(80)] = rng.choice(["blorghead", "snivelrat", "Dungwit"]) + rng.choice(["", "", "s"])
    return " ".join(words)


def test_held_out_toxic_texts_are_found(spark):
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i < 500], "doc_id long, toxic int")
    model = toxicity.train_on_labels(docs, labels)
    found = {r.doc_id: r.toxicity >= 0.5 for r in toxicity.score_toxicity(docs, model).collect()}
    right = [found[i] == bool(toxic) for i, _, toxic in rows[500:]]
    assert sum(right) / len(right) >= 0.97


def test_odd_texts_and_missing_labels(spark, sf0001):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "ab " * 1_500_000), (None, "…")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    assert toxicity.train_on_labels(docs, none) is None
    assert {r.toxicity for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}
    stored = [queries.read(spark, sf0001, name) for name in ("documents", "labels")]
    model = toxicity.train_on_labels(*stored)
    scores = [r.toxicity for r in toxicity.score_toxicity(docs, model).collect()]
    assert len(scores) == 5 and all(0 <= score <= 1 for score in scores)
    assert toxicity.score_toxicity(docs.limit(0), model).isEmpty()
