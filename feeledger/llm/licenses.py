"""Search for licence notices by voting on diagonals.

All pairs of neighbouring words of all texts are joined, by hash, to the places where the
notices' own word pairs stand. A notice inside a text gives many hits of equal distance
between the two places: a diagonal. Words added or left out move the rest of the notice to a
neighbouring diagonal, so neighbours vote together. Where the votes suffice, the text is
aligned with the notice word by word, in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm import text_arrays as ta

#: Phrases that count wherever they stand exactly, with their labels.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: Names that follow "SPDX-License-Identifier:", whatever the version after them.
SPDX_NAMES = {
    "agpl": "agpl", "apache": "apache", "bsd": "bsd", "cc0": "public-domain", "epl": "epl", "gpl": "gpl",
    "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "public-domain",
}
#: Licences whose notices differ in little but their name.
GNU_LICENSES = {
    "agpl": "gnu affero general public license",
    "gpl": "gnu general public license",
    "lgpl": "gnu lesser general public license",
}
#: Short forms and sentences of notices. The long ones are found also when some words differ.
NOTICES = [
    ("agpl", "gnu agpl"),
    ("agpl", "gnu affero general public license"),
    ("all-rights-reserved", "all rights reserved"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("bsd", "bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"),
    ("epl", "eclipse public license"),
    ("gpl", "gnu gpl"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lgpl"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("mpl", "mozilla public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
    *(
        (label, f"this {work} is free software you can redistribute it and or modify it under the terms of the {name} as published by the free software foundation")
        for label, name in GNU_LICENSES.items()
        for work in ("program", "library")
    ),
    *((label, f"spdx license identifier {name}") for name, label in SPDX_NAMES.items()),
]
#: Notices of so many words may differ from a text in one word of EDIT_EVERY; shorter ones may not.
LONG_WORDS = 11
EDIT_EVERY = 5

TEMPLATES = [text.split() for _, text in PHRASES + NOTICES]
LABELS = [label for label, _ in PHRASES + NOTICES]
#: Words of each template that may be added, left out or replaced.
EDITS = [len(words) // EDIT_EVERY if len(words) >= LONG_WORDS else 0 for words in TEMPLATES]

RESULT = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def pair_hashes(words: ta.Words) -> np.ndarray:
    """A 64-bit hash of each word and the next; the last word of all has none.

    A word's hash is a polynomial in its bytes, taken from sums over the whole array:
    dividing by the power at its start makes it the same wherever the word stands.
    """
    base = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.full(len(words.data), base, np.uint64))
    inverse = np.cumprod(np.full(len(words.data), pow(base, -1, 1 << 64), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * powers)))
    starts = words.bounds[:-1]
    own = (sums[words.bounds[1:]] - sums[starts]) * inverse[starts]
    own ^= own >> np.uint64(32)
    return own[:-1] * np.uint64(0xD6E8FEB86659FD93) + own[1:]


def _template_pairs() -> list[tuple[int, int, int, int]]:
    """Hash, template, place in it, and the votes a text needs: each edit breaks two pairs at most."""
    words = ta.split_words(pa.array([" ".join(t) for t in TEMPLATES]), ta.LETTERS_AND_DIGITS)
    hashes = pair_hashes(words).view(np.int64).tolist()
    spans = zip(words.first.tolist(), words.first[1:].tolist())
    return [
        (hashes[at], number, at - start, end - start - 1 - 2 * EDITS[number])
        for number, (start, end) in enumerate(spans)
        for at in range(start, end - 1)
    ]


def _hash_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = ta.split_words(batch.column("text"), ta.LETTERS_AND_DIGITS, lower=True)
    # The pair that a text's last word forms with the next text's first is left out.
    first, counts = words.first, np.maximum(np.diff(words.first) - 1, 0)
    ends = np.concatenate(([0], np.cumsum(counts)))
    places = np.repeat(first[:-1] - ends[:-1], counts) + np.arange(ends[-1])
    hashes = pair_hashes(words)[places] if len(places) else np.zeros(0, np.uint64)
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "pairs"])


def vote(docs: DataFrame) -> DataFrame:
    """Diagonals with hits enough to look at: ``doc_id``, ``template``, ``diagonal``.

    A diagonal is the place in the text where the template would begin. Its votes and those of
    neighbours that edits may lead to add up; no notice within its edits has too few.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(_template_pairs(), "pair long, template int, at int, needed int")  # a few hundred rows
    pairs = docs.mapInArrow(ta.by_slice("text", _hash_words), "doc_id long, pairs array<long>")
    hits = pairs.select("doc_id", F.posexplode("pairs").alias("place", "pair")).join(F.broadcast(templates), "pair")
    diagonals = hits.groupBy("doc_id", "template", "needed", (F.col("place") - F.col("at")).alias("diagonal")).agg(F.count("*").alias("votes"))
    near = Window.partitionBy("doc_id", "template").orderBy("diagonal").rangeBetween(-max(EDITS), max(EDITS))
    return diagonals.withColumn("votes", F.sum("votes").over(near)).where("votes >= needed").drop("votes", "needed")


def _align(template: list[str], words: list[str]) -> tuple[int, int, int]:
    """The fewest edits between the template and any stretch of ``words``, and that stretch's bounds."""
    best = [(0, start) for start in range(len(words) + 1)]
    for wanted in template:
        row = [(best[0][0] + 1, best[0][1])]
        for at, word in enumerate(words):
            (same, start), (fewer, left), (more, right) = best[at], best[at + 1], row[at]
            row.append(min((same + (word != wanted), start), (fewer + 1, left), (more + 1, right)))
        best = row
    return min((edits, start, end) for end, (edits, start) in enumerate(best))


def _places(diagonals: dict[int, list[int]], words: list[str]) -> list[tuple[int, int, float]]:
    """Verified places: template, first word, share of the template that needs no edit.

    Long notices resemble each other, so where several fit the same words the best one counts.
    """
    found, long = [], []
    for number, starts in diagonals.items():
        template, edits, reached = TEMPLATES[number], EDITS[number], -1
        for start in sorted(set(starts)):
            if not edits:
                if start >= 0 and words[start : start + len(template)] == template:
                    found.append((number, start, 1.0))
            elif start >= reached:
                first = max(start - edits, 0)
                needed, begin, end = _align(template, words[first : max(start, 0) + len(template) + edits])
                if needed <= edits:
                    reached = first + end
                    long.append((needed / len(template), number, first + begin, reached))
    taken = np.zeros(len(words), bool)
    for differing, number, start, end in sorted(long):
        if not taken[start:end].any():
            taken[start:end] = True
            found.append((number, start, 1 - differing))
    return found


def _verify(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = ta.split_words(batch.column("text"), ta.LETTERS_AND_DIGITS, lower=True)
    rows = []
    for row, votes in enumerate(batch.column("votes").to_pylist()):
        first, end = words.first[row], words.first[row + 1]
        places = []
        if votes:
            own = words.data[words.bounds[first] : words.bounds[end]].tobytes().decode().split(" ")[:-1]
            diagonals: dict[int, list[int]] = {}
            for vote_ in votes:
                diagonals.setdefault(vote_["template"], []).append(vote_["diagonal"])
            places = _places(diagonals, own)
        base = [start for number, start, _ in places if number < len(PHRASES)]
        base_labels = sorted({LABELS[number] for number, _, _ in places if number < len(PHRASES)})
        labels = sorted({LABELS[number] for number, _, _ in places})
        score = max((share for _, _, share in places), default=0.0)
        bounds = (min(base), max(base)) if base else (None, None)
        rows.append((int(end - first), len(base), *bounds, ",".join(base_labels), ",".join(labels), score))
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in each row's whole ``text``, one result row per row.

    ``n_base`` counts the places of the exact phrases, from ``first_word`` to
    ``last_word`` (null without any); ``base_labels`` names them. ``labels`` adds the
    notices found in whole or, if long, nearly so; ``score`` is the best agreement, from 0 to 1.
    Labels are sorted and joined by commas. Null and empty texts have no words and no
    labels. Rows that share a ``doc_id`` are each judged by their own text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    voted = vote(docs).groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list(F.struct("template", "diagonal")).alias("votes"))
    joined = docs.join(voted, F.col("doc_id").eqNullSafe(F.col("doc")), "left").select("doc_id", "text", "votes")
    return joined.mapInArrow(ta.by_slice("text", _verify), RESULT)
