"""Removal of runs of lines that occur earlier in the corpus.

The suffixes of all documents' line sequences are ranked by prefix doubling: ranks by
one line give ranks by two, then four, and so on. Suffixes of equal rank share a prefix
of that many lines, which makes them one interval of the suffix array. A suffix that
is alone in its interval repeats nothing longer and drops out, so each round
handles fewer.

A repeated run counts if it has enough characters. Any such run is covered by windows that
would have too few with one line less, so these are looked up besides those of 2^k lines: two
windows of equal length share that prefix if the ranks of their first and last 2^k lines agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.plans.storage import cut_lineage, store_rows

#: A repeated run of lines counts if it has so many characters, blanks at line ends aside.
MIN_CHARS = 20

PLACE = ["doc_id", "body", "line"]


def text_lines(docs: DataFrame) -> DataFrame:
    """Every line of every text: its document, number, hash and characters."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(F.split("text", "\n")).alias("line", "words"))
    return lines.select(*PLACE, F.xxhash64("words").alias("left"), F.lit(0).cast("long").alias("right"), F.length(F.trim("words")).alias("chars"))


def rank_suffixes(suffixes: DataFrame) -> DataFrame:
    """Rank suffixes by ``left``, then ``right``; those without an equal drop out.

    Equal suffixes get equal ranks, and ranks rise with the sort order. ``first`` is the
    place of the interval's first suffix in the corpus.
    """
    place = F.struct(*PLACE)
    intervals = suffixes.groupBy("left", "right").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    ranked = intervals.where("n > 1").drop("n").orderBy("left", "right").withColumn("rank", F.monotonically_increasing_id())
    ranks = suffixes.join(cut_lineage(ranked), ["left", "right"]).select(*PLACE, "chars", "rank", "first")
    return store_rows(ranks, "line-ranks")


def shortest_windows(lines: DataFrame, min_chars: int) -> DataFrame:
    """The shortest windows with ``min_chars`` characters that start or end at each line.

    Returns the place of the window's first line and ``size``, for sizes that are no power of two.
    ``start`` and ``end`` are the characters of the text before and through a line, so a
    count over a range of them says how many lines lie outside a window.
    """
    text = Window.partitionBy("doc_id", "body")
    before = Window.unboundedPreceding
    lines = lines.withColumn("end", F.sum("chars").over(text.orderBy("line").rowsBetween(before, 0)))
    lines = lines.withColumns({"start": F.col("end") - F.col("chars"), "all": F.sum("chars").over(text)})
    lines = lines.withColumn("after", F.count("*").over(text.orderBy("start").rangeBetween(before, min_chars - 1)))
    lines = lines.withColumn("from", F.count("*").over(text.orderBy("end").rangeBetween(before, -min_chars)))
    ahead = F.when(F.col("all") - F.col("start") >= min_chars, F.struct("line", (F.col("after") - F.col("line")).alias("size")))
    back = F.when(F.col("end") >= min_chars, F.struct(F.col("from").alias("line"), (F.col("line") + 1 - F.col("from")).alias("size")))
    windows = lines.where(F.col("chars") < min_chars).select("doc_id", "body", F.explode(F.array(ahead, back)).alias("window"))
    return windows.select("doc_id", "body", "window.*").where("size > 2 and bit_count(size) > 1").distinct()


def _at(ranked: DataFrame, name: str) -> DataFrame:
    """The ranks by place, under names that a join can tell apart."""
    return ranked.select(F.col("doc_id").alias("doc"), F.col("body").alias("of"), F.col("line").alias("at"), F.col("rank").alias(name))


def _is_at(line: Column) -> Column:
    return F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("body") == F.col("of")) & (F.col("at") == line)


def _later_copies(windows: DataFrame, ranked: DataFrame, span: int) -> DataFrame:
    """Those of ``windows`` that occur earlier, told by the ranks of their first and last ``span`` lines."""
    known = windows.join(_at(ranked, "head"), _is_at(F.col("line"))).drop("doc", "of", "at")
    known = known.join(_at(ranked, "tail"), _is_at(F.col("line") + F.col("size") - span)).drop("doc", "of", "at")
    known = cut_lineage(known)
    key, place = ["size", "head", "tail"], F.struct(*PLACE)
    intervals = known.groupBy(*key).agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    return known.join(intervals, key).where(place > F.col("first")).select(*PLACE, (F.col("line") + F.col("size")).alias("after"))


def repeated_windows(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Windows of lines that occur earlier in the corpus: place of the first line, and the line ``after`` the last.

    Together they cover exactly the runs of any length that have ``min_chars`` characters and occur earlier.
    """
    lines = text_lines(docs)
    windows = cut_lineage(shortest_windows(lines.select(*PLACE, "chars").distinct(), min_chars))
    longest = windows.agg(F.max("size")).first()[0] or 0
    found, span = [], 1
    suffixes = rank_suffixes(lines)
    while True:
        later = suffixes.where((F.struct(*PLACE) > F.col("first")) & (F.col("chars") >= min_chars))
        found.append(later.select(*PLACE, (F.col("line") + span).alias("after")))
        if suffixes.isEmpty():
            return reduce(DataFrame.unionByName, found)
        if 1 < span < longest:
            found.append(_later_copies(windows.where(F.col("size").between(span + 1, 2 * span - 1)), suffixes, span))
        following = suffixes.select(
            F.col("doc_id").alias("doc"), F.col("body").alias("of"), (F.col("line") - span).alias("at"),
            F.col("rank").alias("right"), F.col("chars").alias("more"),
        )
        doubled = suffixes.join(following, _is_at(F.col("line")))
        suffixes = rank_suffixes(doubled.select(*PLACE, F.col("rank").alias("left"), "right", (F.col("chars") + F.col("more")).alias("chars")))
        span *= 2


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Delete from each ``text`` the runs of lines that occur earlier in the corpus.

    "Earlier" is by ``doc_id`` (null first), then by line. Adds ``removed``, the deleted
    runs as pairs of first line and line after the last, counted from 0; a column of that
    name is replaced. Every row stays, a text that repeats others whole becomes empty, and
    a null text stays null. Rows equal in ``doc_id`` and ``text`` lose the same lines: as
    one document they do not count as copies of each other.
    """
    by_text = Window.partitionBy("doc_id", "body").orderBy("line")
    reached = F.max("after").over(by_text.rowsBetween(Window.unboundedPreceding, -1))
    widest = repeated_windows(docs, min_chars).groupBy(*PLACE).agg(F.max("after").alias("after"))
    runs = widest.withColumn("new", F.coalesce((F.col("line") > reached).cast("int"), F.lit(1)))
    runs = runs.withColumn("run", F.sum("new").over(by_text)).groupBy("doc_id", "body", "run")
    runs = runs.agg(F.min("line").alias("line"), F.max("after").alias("after")).groupBy("doc_id", "body")
    runs = runs.agg(F.array_sort(F.collect_list(F.struct("line", "after"))).alias("removed"))
    runs = runs.select(F.col("doc_id").alias("doc"), F.col("body").alias("of"), "removed")
    # The rows travel as one column, so their own column names meet no others.
    docs = docs.select(F.struct(*[c for c in docs.columns if c != "removed"]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc")) & (F.xxhash64("row.text") == F.col("of"))
    # What stays are the lines between one deleted run and the next.
    kept = """array_join(flatten(zip_with(
        concat(array(0), removed.after), concat(removed.line, array(size(lines))),
        (start, end) -> slice(lines, start + 1, end - start))), '\\n')"""
    joined = docs.join(runs, same, "left").withColumn("lines", F.split("row.text", "\n"))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.expr(kept))
    return joined.select(F.col("row").withField("text", text).alias("row"), "removed").select("row.*", "removed")
