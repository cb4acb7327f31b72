"""The corpus operators wired to a folder of stored tables.

Every function takes ``(spark, data_dir)``, reads ``<name>.parquet`` tables below
``data_dir`` whole, and returns a DataFrame. Texts come from ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm import (
    bpe,
    collocations,
    embeddings,
    licenses,
    line_runs,
    mixing,
    passages,
    quality,
    simhash,
    token_files,
    toxicity,
    url_templates,
)
from feeledger.plans.storage import run_folder

#: The id appended to each stored document.
END_ID = 2


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoding_digests(docs: DataFrame, *more: str) -> DataFrame:
    """Encode and decode each whole text; return digests of the ids and of the decoded text.

    ``more`` names further columns to return, such as ``token_ids``.
    """
    path = tokenizer_file()
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), path)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return bpe.decode_texts(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        *more,
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encoding_digests(read(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every document's token ids in packed blocks and read them back with checksums."""
    folder = run_folder(spark, "tokens")
    token_files.write_tokens(read(spark, data_dir, "documents"), folder, tokenizer_file(), END_ID)
    return token_files.token_checksums(token_files.read_tokens(spark, folder))


def judge_quality(docs: DataFrame, version: int = quality.CURRENT_POLICY) -> DataFrame:
    """Add the rule ledger to each row, and what the base rules and the whole policy say."""
    ledger = quality.rule_ledger(quality.measure_texts(docs))
    mask = quality.policy_mask(quality.POLICIES[version])
    return ledger.withColumns(
        {"base_failed": ~quality.passes(quality.policy_mask(quality.BASE)), "kept": quality.passes(mask)}
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict by the current policy."""
    judged = judge_quality(read(spark, data_dir, "documents").select("doc_id", "text"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *first, *[m for m in quality.MEASURES if m not in first], "failures")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that repeat passages of earlier ones, without those passages."""
    return passages.cut_repeated_passages(read(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence phrases and notices."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated or dropped so that sources reach their target weights, in random order."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's near-duplicate links and group."""
    return embeddings.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier in the corpus."""
    return line_runs.remove_repeated_lines(read(spark, data_dir, "documents")).select("doc_id", "removed", "text")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict."""
    return url_templates.filter_urls(read(spark, data_dir, "pages"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being toxic, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.train_on_labels(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def mined_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations.collocations(read(spark, data_dir, "documents"))
