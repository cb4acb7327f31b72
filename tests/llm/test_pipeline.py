"""The corpus pipeline: every stage on made-up documents with odd rows, and the whole of it on stored ones."""

from __future__ import annotations

import random

import corpus_pipeline
from tokenizers import Tokenizer

from feeledger.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, failures string, row string"


def prose(seed: int) -> str:
    """Made-up lines of distinct words."""
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(12)) for _ in range(10))


def test_stages_keep_clean_documents_and_their_columns(spark):
    texts = [prose(1), prose(2), prose(2) + " end", "too short", "", None, prose(3) + "\n" + prose(1).split("\n")[4]]
    rows = [(i, text, None, "own", len(text or ""), "a", "b", "c") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        found = {row.doc_id: row for row in docs.collect()}
        assert set(found) == {0, 1, 2, 6}
        assert all((row.n_words, row.failures, row.row, row.n_chars) == ("a", "b", "c", len(row.text)) for row in found.values())
    assert found[6].text == prose(3) and found[2].text == prose(2).split("\n")[-1] + " end"
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs.limit(0), "")
        assert docs.isEmpty()
        if "text" not in docs.columns:
            break


def test_finished_corpus_holds_token_ids(spark, sf0001):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    found = corpus_pipeline.run(spark, sf0001).collect()
    assert found and all(row.n_tokens == len(row.token_ids) for row in found)
    for row in found[:20]:
        text = tokenizer.decode(row.token_ids, skip_special_tokens=False)
        assert tokenizer.encode(text, add_special_tokens=False).ids == row.token_ids
