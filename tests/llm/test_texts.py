"""Operators on single texts: encoding, stored tokens, quality rules, licences, against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feeledger.llm import bpe, licenses, quality, queries, text_arrays, token_files
from feeledger.plans.storage import run_folder

# Made-up texts: blanks, odd characters, special tokens, repeats, licence phrases.
PROSE = "The quick brown fox, it's said, jumps over 12 lazy dogs; don't they?  Été à São Paulo:\n\n naïve café × 3. "
TEXTS = [
    None,
    "",
    " ",
    "\n\n  \n",
    "one",
    PROSE * 60,
    "x " + PROSE * 60,
    "a<|endoftext|>b <|endoftext|> c\u00a0d\u2003e\u3000f . 漢字かな交じり文 🙂🙂",
    "we'll 'tis 're'd rock'n'roll... (yes)!? " * 30,
    "zz" * 5000,
    "spam spam spam\nspam spam spam\n## $$ %%\nspam spam spam",
    "Licensed under CC BY 4.0. MIT License; the mit license. GNU  General-Public\nLicense",
    "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and its documentation files",
]


def table(spark, texts=TEXTS):
    rows = [(number, text, "other") for number, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-2:]], "doc_id long, text string, token_ids string")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file())


def test_ids_and_decoded_texts_equal_the_tokenizers(spark, tokenizer):
    encoded = bpe.encode_texts(table(spark), queries.tokenizer_file())
    found = bpe.decode_texts(encoded, queries.tokenizer_file()).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_stored_tokens_read_back_in_order(spark, tokenizer):
    folder = run_folder(spark, "tokens")
    docs = table(spark).dropDuplicates(["doc_id"]).repartition(5)
    token_files.write_tokens(docs, folder, queries.tokenizer_file(), 2)
    start = 0
    for row in token_files.read_tokens(spark, folder).orderBy("doc_id").collect():
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.start, row.token_ids) == (start, [*ids, 2])
        start += len(ids) + 1


@pytest.mark.parametrize("top", [1, 2, 300, 70_000, 2**32 - 1])
def test_blocks_round_trip(top):
    rng = np.random.default_rng(top)
    for size in (0, 1, 1023, 1024, 5000):
        ids = rng.integers(0, min(top, 40) + 1, size, dtype=np.uint32)
        ids[::97] = top  # a few outliers
        assert np.array_equal(token_files.unpack_blocks(*token_files.pack_blocks(ids), size), ids)


def test_measurements_equal_a_plain_count(spark):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in quality.measure_texts(table(spark)).collect():
        text = TEXTS[row.doc_id] or ""
        words = word.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_repeat_words) == (len(re.findall(r"[#*$%&|<>]", text)), len(repeated))
        assert (row.n_lines, row.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))


def test_ablation_counts_what_each_rule_rejects_alone(spark):
    few, symbols = quality.policy_mask(("few_words",)), quality.policy_mask(("symbols",))
    ledger = spark.createDataFrame([(0,), (few,), (few,), (few | symbols,)], "failures long")
    found = {row.rule: (row.n_failed, row.n_only) for row in quality.rule_ablation(ledger, 1).collect()}
    assert found == {"few_words": (3, 2), "symbols": (1, 0), "repeated_windows": (0, 0)}


def test_licences(spark):
    found = {row.doc_id: row for row in licenses.scan_licenses(table(spark)).collect()}
    last = len(TEXTS) - 1
    assert (found[0].n_words, found[0].n_base, found[0].labels, found[0].score) == (0, 0, "", 0.0)
    phrases = found[last - 1]
    assert (phrases.n_base, phrases.first_word, phrases.last_word, phrases.base_labels) == (4, 2, 11, "cc-by,gpl,mit")
    assert (found[last].n_base, found[last].labels) == (0, "mit") and found[last].score >= 0.8


def test_licence_notices_are_told_apart(spark):
    lesser = next(text for label, text in licenses.NOTICES if label == "lgpl" and len(text) > 50)
    texts = {
        "GNU Lesser General Public License": "lgpl",
        "under the GNU GPL version 3": "gpl",
        "# SPDX-License-Identifier: Apache-2.0": "apache",
        "SPDX-License-Identifier: LGPL-2.1-only": "lgpl",
        "under the licensed license apache version 2 0": "",
        f"so {lesser.replace('library', 'program')} and more": "lgpl",
        " ".join(sorted(lesser.split())): "",
        "": "",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.labels for row in found} == dict(enumerate(texts.values()))


def test_notices_with_changed_words_equal_a_plain_search(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        words = rng.choice(licenses.TEMPLATES).copy()
        for _ in range(rng.randint(0, 8)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([[], ["other"], ["the"]])
            words = words or ["none"]
        texts.append(" ".join(["before", *words, "after"]))
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        fits = {}
        for template, label, edits in zip(licenses.TEMPLATES, licenses.LABELS, licenses.EDITS):
            # Edit distance to the best stretch of the text, by the textbook table.
            costs = [0] * (len(texts[row.doc_id].split()) + 1)
            for wanted in template:
                last, costs[0] = costs[0], costs[0] + 1
                for at, word in enumerate(texts[row.doc_id].split(), 1):
                    last, costs[at] = costs[at], min(last + (word != wanted), costs[at] + 1, costs[at - 1] + 1)
            if min(costs) <= edits:
                fits[label] = max(fits.get(label, 0), 1 - min(costs) / len(template))
        assert set(filter(None, row.labels.split(","))) <= set(fits)
        assert row.score == pytest.approx(max(fits.values(), default=0))


def test_empty_tables(spark):
    none = table(spark).limit(0)
    assert bpe.encode_texts(none, queries.tokenizer_file()).isEmpty()
    assert quality.measure_texts(none).isEmpty()
    assert licenses.scan_licenses(none).isEmpty()
    folder = run_folder(spark, "tokens")
    token_files.write_tokens(none, folder, queries.tokenizer_file(), 2)
    assert token_files.read_tokens(spark, folder).isEmpty()


def test_lists_of_token_ids_are_sliced_by_size():
    lists = pa.array([[1] * 600, None, [], [2] * 500, [3] * 3000, [4]], pa.list_(pa.int32()))
    parts = list(text_arrays.slices(pa.record_batch([lists], ["token_ids"]), "token_ids", 4000))
    assert [row for part in parts for row in part.column(0).to_pylist()] == lists.to_pylist()
    assert [len(part) for part in parts] == [3, 1, 2]
