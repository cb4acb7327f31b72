"""Near-duplicate vectors by a forest of random-projection trees.

Each tree is fitted on a bounded sample and deals all vectors to leaves. Both sides of a
split share a margin as wide as close vectors lie apart, so that close pairs are seldom
parted, and a pair that one tree parts meets in another. A node that no split makes
much smaller, such as a large group of near copies, stays one leaf. Within a leaf all
vectors are compared, in blocks that are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.components import connected_components
from feeledger.plans.storage import cut_lineage

MIN_COSINE = 0.98
TREES = 6
#: Vectors that the trees are fitted on; all vectors are indexed.
SAMPLE_ROWS = 20_000
#: About how many vectors a leaf, or a block of a larger leaf, is to hold.
CELL_ROWS = 4_000
#: Vectors of a leaf that are compared with the others at a time.
LEAF_ROWS = 512
#: The margin of a split, in standard deviations of the gap between two vectors that just link.
MARGIN = 2.0
#: Directions tried for a split, and the share of a node's comparisons that may remain after it.
DIRECTIONS = 8
MOST_LEFT = 0.8

DEALT = "cell long, low int, high int, block int, cells array<long>, first long, label int, n long, embedding array<double>"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def split_node(vectors: np.ndarray, margin: float, rng: np.random.Generator) -> tuple[np.ndarray, float, float] | None:
    """The direction that saves most comparisons, with the projections up to which vectors go left, and from which right."""
    best, least = None, MOST_LEFT * len(vectors) ** 2
    for direction in rng.standard_normal((DIRECTIONS, vectors.shape[1])):
        along = np.sort(vectors @ direction)
        for middle in np.quantile(along, [0.3, 0.5, 0.7]):
            low, high = middle - margin / 2, middle + margin / 2
            left, right = np.searchsorted(along, high, "right"), len(along) - np.searchsorted(along, low)
            if float(left) ** 2 + float(right) ** 2 < least:
                best, least = (direction, high, low), float(left) ** 2 + float(right) ** 2
    return best


def grow_tree(vectors: np.ndarray, leaf_rows: float, margin: float, rng: np.random.Generator) -> tuple | int:
    """Nested nodes ``(direction, left_up_to, right_from, left, right)``; a leaf is the number of its vectors."""
    if len(vectors) <= leaf_rows or (node := split_node(vectors, margin, rng)) is None:
        return len(vectors)
    along = vectors @ node[0]
    sides = vectors[along <= node[1]], vectors[along >= node[2]]
    return (*node, *(grow_tree(side, leaf_rows, margin, rng) for side in sides))


def leaves(tree: tuple | int, vectors: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The number of each leaf that vectors reach, how many it was fitted on, and the rows that reach it."""
    todo = [(tree, np.arange(len(vectors)), 1)]
    while todo:
        node, rows, number = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield number, node, rows
        else:
            along = vectors[rows] @ node[0]
            todo.append((node[3], rows[along <= node[1]], 2 * number))
            todo.append((node[4], rows[along >= node[2]], 2 * number + 1))


def share_a_cell(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """For each of ``left`` and each of ``right``, whether the two lists of cells have one in common."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def marks(lists: list[np.ndarray]) -> np.ndarray:
        cells, rows = np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        known = np.isin(cells, common)
        found = np.zeros((len(lists), len(common)), np.float32)
        found[rows[known], np.searchsorted(common, cells[known])] = 1
        return found

    return marks(left) @ marks(right).T > 0


def compare_blocks(part: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Link the vectors of a leaf's block ``low`` with those of its block ``high``.

    Pairs that share an earlier cell are left to that one, so each counts once. Returns a
    row ``a``, null, ``others`` for each linked vector, and rows ``a``, ``b``, 0 that connect what the
    links connect: about one for each vector, not for each link.
    """
    cell, low, high = (int(part[name].iloc[0]) for name in ("cell", "low", "high"))
    ids, weights, block = (part[name].to_numpy() for name in ("first", "n", "block"))
    own = unit_rows(np.stack(part["embedding"].to_numpy()).astype(np.float64))
    earlier = [cells[cells < cell] for cells in part["cells"]]
    rows, columns = np.flatnonzero(block == low), np.flatnonzero(block == high)
    others, joined = np.zeros(len(part), np.int64), [np.zeros((0, 2), np.int64)]
    last = np.full(len(part), -1)  # the latest vector that each one is known to be connected with
    for at in range(0, len(rows) if len(columns) else 0, LEAF_ROWS):
        some = rows[at : at + LEAF_ROWS]
        near = (own[some] @ own[columns].T >= min_cosine) & (some[:, None] != columns)
        some, linked = some[near.any(1)], columns[near.any(0)]
        if not len(some):
            continue
        near = near[near.any(1)][:, near.any(0)]
        near &= ~share_a_cell([earlier[i] for i in some], [earlier[i] for i in linked])
        others[some] += near @ weights[linked]
        if low != high:
            others[linked] += weights[some] @ near
        for row, links in zip(some, near):
            reached = linked[links]
            ends = np.unique(np.where(last[reached] < 0, reached, last[reached]))
            joined.append(np.stack([np.full(len(ends), row), ends], axis=1))
            last[reached] = row
    pairs, counted = ids[np.concatenate(joined)], np.flatnonzero(others)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return pd.DataFrame({
        "a": np.concatenate([ids[counted], pairs[:, 0]]),
        "b": pd.array([None] * len(counted) + pairs[:, 1].tolist(), "Int64"),
        "others": np.concatenate([others[counted], np.zeros(len(pairs), np.int64)]),
    })


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES) -> DataFrame:
    """Link vectors with equal labels and at least the cosine; the columns are those of :func:`compare_blocks`.

    ``first`` is a vector's id and ``n`` how many it counts as.
    """
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("first")).limit(SAMPLE_ROWS).select("embedding").toPandas()
    if total < 2:
        return vectors.sparkSession.createDataFrame([], "a long, b long, others long")
    fitted = unit_rows(np.stack(sample["embedding"].to_numpy()).astype(np.float64))
    rows_each = total / len(fitted)
    leaf_rows = max(16, CELL_ROWS / rows_each)
    margin = MARGIN * np.sqrt(max(0.0, 2 - 2 * min_cosine))
    forest = [grow_tree(fitted, leaf_rows, margin, np.random.default_rng(seed)) for seed in range(trees)]
    cell_rows = CELL_ROWS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own = unit_rows(np.stack(batch.column("embedding").to_numpy(zero_copy_only=False)).astype(np.float64))
            mixed = batch.column("first").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            found = [(leaf * trees + number, size, rows) for number, tree in enumerate(forest) for leaf, size, rows in leaves(tree, own)]
            reached = np.concatenate([rows for _, _, rows in found])
            cells = np.repeat([cell for cell, _, _ in found], [len(rows) for _, _, rows in found])[np.argsort(reached, kind="stable")]
            ends = np.concatenate(([0], np.cumsum(np.bincount(reached, minlength=len(batch)))))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cells, pa.int64()))
            for cell, size, rows in found:
                blocks = int(np.ceil(size * rows_each / cell_rows / 1.5))
                block = (mixed[rows] % np.uint64(blocks)).astype(np.int32)
                taken = [lists.take(pa.array(rows)), *batch.take(pa.array(rows)).columns]
                for other in range(blocks):
                    place = [np.full(len(rows), cell), np.minimum(block, np.int32(other)), np.maximum(block, np.int32(other)), block]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, place), *taken], ["cell", "low", "high", "block", "cells", *batch.schema.names])

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        return compare_blocks(part, min_cosine)

    dealt = vectors.select("first", "label", "n", "embedding").mapInArrow(deal, DEALT)
    return dealt.groupBy("label", "cell", "low", "high").applyInPandas(compare, "a long, b long, others long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES) -> DataFrame:
    """Each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Rows link when their labels are equal and their cosine is at least ``min_cosine``.
    ``component_id`` is the smallest ``vec_id`` reachable over links and ``kept`` marks
    the row that has it. Rows without label, and vectors that are null, empty, zero or hold
    null or non-finite parts, link with nothing. Equal vectors are searched for as one
    and counted as many. Vectors of different lengths are not allowed. Extra columns
    are ignored; rows that share a ``vec_id`` count as rows of their own.
    """
    whole = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & finite, F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), whole.alias("embedding"))
    rows = rows.withColumn("usable", usable)
    alike = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
    alike = cut_lineage(alike.where("first is not null"))
    links = cut_lineage(link_vectors(alike, min_cosine, trees))
    linked = links.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("others").alias("others"))
    groups = connected_components(links.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    alike = alike.join(linked, "first", "left").join(groups, "first", "left").select(
        F.col("label").alias("of_label"),
        F.col("embedding").alias("of"),
        (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
        F.coalesce("component", "first").alias("group"),
    )
    same = F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of"))
    component = F.coalesce("group", "vec_id")
    return rows.join(alike, same, "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
