"""Repair of conversations whose turns are lost, repeated, cut off or out of order.

A conversation should read ``system? (user assistant)*``. The cheapest edits that make it
so are found by dynamic programming over its rows. For each row and each role that the
repaired conversation may end with, only the best edits so far are kept. These share their
beginnings: an edit is a node that points to the edit before it. Of equally cheap edits the
alphabetically least is wanted, so two chains are compared by searching for their longest
common beginning with rolling hashes and pointers that jump far back.

Rows are handled in order without gathering texts. Each row becomes one character, the
characters of a conversation are joined into one string, however many tasks they came from,
and the texts pass once more, in order, to be rewritten or hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feeledger.plans.storage import cut_lineage

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
FAULTS = ["", "blank", "duplicate", "truncated"]
INITIALS = "sua"
VISIBLE = r"[^\x20\x09-\x0D]"
#: What the repaired conversation ends with: nothing yet, or a system, user or assistant row.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
BATCH_ROWS = 1000
MODULUS, BASE = (1 << 61) - 1, 1_000_003


class Edits:
    """Chains of edits that share their beginnings. A chain is the number of its last edit; 0 is empty."""

    def __init__(self):
        self.letter, self.before, self.jump, self.depth, self.hash = [""], [0], [0], [0], [0]

    def add(self, chain: int, letter: str) -> int:
        """The chain with one more edit."""
        far = self.jump[chain]
        even = self.depth[chain] - self.depth[far] == self.depth[far] - self.depth[self.jump[far]]
        self.letter.append(letter)
        self.before.append(chain)
        self.jump.append(self.jump[far] if even else chain)
        self.depth.append(self.depth[chain] + 1)
        self.hash.append((self.hash[chain] * BASE + ord(letter)) % MODULUS)
        return len(self.letter) - 1

    def beginning(self, chain: int, length: int) -> int:
        """The first ``length`` edits of a chain."""
        while self.depth[chain] > length:
            chain = self.jump[chain] if self.depth[self.jump[chain]] >= length else self.before[chain]
        return chain

    def same(self, a: int, b: int) -> bool:
        """Whether two chains of one length are equal; equal hashes are verified edit by edit."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.before[a], self.before[b]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether chain ``a`` comes before ``b`` in the alphabet."""
        shorter = self.depth[a] < self.depth[b]
        length = min(self.depth[a], self.depth[b])
        a, b = self.beginning(a, length), self.beginning(b, length)
        if self.same(a, b):
            return shorter
        while not self.same(self.before[a], self.before[b]):
            if self.same(self.jump[a], self.jump[b]):
                a, b = self.before[a], self.before[b]
            else:
                a, b = self.jump[a], self.jump[b]
        return self.letter[a] < self.letter[b]

    def text(self, chain: int) -> str:
        letters = []
        while chain:
            letters.append(self.letter[chain])
            chain = self.before[chain]
        return "".join(reversed(letters))


def _row(code: str) -> tuple[str, str]:
    number = ord(code) - ord("A")
    return ("-" + INITIALS)[number // 4], FAULTS[number % 4]


def _after(state: int) -> int:
    """What follows when a user or assistant row is put in: they alternate, user first."""
    return ASSISTANT if state == USER else USER


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The lowest cost of repairing a conversation and the least edits that reach it, one letter each."""
    edits = Edits()
    best: dict[int, tuple[int, int]] = {NOTHING: (0, 0)}

    def offer(found: dict, state: int, cost: int, chain: int, letter: str) -> None:
        known = found.get(state)
        if known and known[0] < cost:
            return
        new = edits.add(chain, letter)
        if not known or cost < known[0] or edits.less(new, known[1]):
            found[state] = cost, new

    def insert(found: dict) -> None:
        # Two rows put in one after the other reach every state that any number reaches.
        for _ in range(2):
            for state, (cost, chain) in list(found.items()):
                offer(found, _after(state), cost + INSERT_COST, chain, INSERT)

    insert(best)
    for code in codes:
        initial, fault = _row(code)
        extra, found = TRUNCATED_COST if fault == "truncated" else 0, {}
        for state, (cost, chain) in best.items():
            offer(found, state, cost + DELETE_COST, chain, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            offer(found, _after(state), cost + REROLE_COST + extra, chain, REROLE)
            if initial == "s" and state == NOTHING:
                offer(found, SYSTEM, cost + extra, chain, KEEP)
            elif initial == ("a" if state == USER else "u"):
                offer(found, _after(state), cost + extra, chain, KEEP)
        insert(found)
        best = found
    ends = [best[state] for state in (NOTHING, ASSISTANT) if state in best]
    cost, chain = ends[0]
    for other in ends[1:]:
        if other[0] < cost or other[0] == cost and edits.less(other[1], chain):
            cost, chain = other
    return cost, edits.text(chain)


_remembered = lru_cache(100_000)(cheapest_edits)

ORDER = ["turn", "role", "digest"]


def _ordered(rows: DataFrame) -> DataFrame:
    """Rows without nulls in role and text, and ``digest``, which orders rows of one turn and role."""
    filled = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return filled.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))


def _coded_rows(rows: DataFrame) -> DataFrame:
    """One character for each row: its role initial and first fault. Equal rows of a turn come as one.

    A row is blank without a visible character, a duplicate when an earlier row of its
    conversation has its role and text, and truncated when its last visible character ends
    no sentence. Columns: ``conv_id, turn, role, digest, codes``.
    """
    ends = rows.select(
        "conv_id", *ORDER, (~F.col("text").rlike(VISIBLE)).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )
    groups = ends.groupBy(*ends.columns).count()
    # Looked up per role and text, so that a long conversation is spread over many groups.
    first = F.min(F.struct("turn")).over(Window.partitionBy("conv_id", "role", "digest"))
    initial = F.when(F.length("role") > 0, F.instr(F.lit(INITIALS), F.substring("role", 1, 1))).otherwise(0)

    def code(duplicate: Column) -> Column:
        fault = F.when(F.col("blank"), 1).when(duplicate, 2).when(F.col("truncated"), 3).otherwise(0)
        return F.char(F.lit(ord("A")) + 4 * initial + fault)

    repeats = F.repeat(code(F.lit(True)), F.col("count").cast("int") - 1)
    later = ~F.struct("turn").eqNullSafe(F.col("first"))
    return groups.withColumn("first", first).select("conv_id", *ORDER, F.concat(code(later), repeats).alias("codes"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _by_row(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], added: str) -> DataFrame:
    """Apply ``work`` to the stream of each partition's rows; its rows have ``conv_id`` and the ``added`` columns."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(added)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = work(_rows(batches))
        while some := list(islice(made, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), arrow.types)], schema=arrow)

    return rows.mapInArrow(run, schema)


def _join_codes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Join the characters of consecutive rows of one conversation."""
    for (conversation, part), group in groupby(rows, key=lambda row: row[:2]):
        yield conversation, part, "".join(row[2] for row in group)


def _judge(conversations: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, gaps, codes in conversations:
        rows = [_row(code) for code in codes]
        faults = [sum(fault == each for _, each in rows) for fault in FAULTS[1:]]
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(rows))
        yield conversation, gaps, *faults, illegal, *(_remembered(codes) if len(codes) <= 64 else cheapest_edits(codes))


def audit_conversations(rows: DataFrame) -> DataFrame:
    """Each conversation's faults and the cheapest edits that give it an orderly structure.

    ``rows`` has ``conv_id``, ``turn`` (null first), ``role`` and ``text``; other columns are
    ignored. Rows of one turn are taken by role, then by a digest of their text. A null role
    or text counts as empty. Repeated rows are duplicates. An empty table gives no rows.

    Columns: ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated`` (rows by their first fault), ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``: a letter for
    each edit (K keep, R change the role, D delete, I insert an empty row), in order.
    """
    rows = _ordered(rows)
    spread = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = rows.groupBy("conv_id").agg(F.coalesce(spread, F.lit(0)).cast("long").alias("gaps"))
    coded = _coded_rows(rows)
    # By range, so that a conversation of any length is spread over tasks and still in order.
    in_order = coded.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    parts = _by_row(in_order.select("conv_id", F.spark_partition_id().alias("part"), "codes"), _join_codes, "part int, codes string")
    both = parts.withColumn("gaps", F.lit(None).cast("long")).unionByName(gaps, allowMissingColumns=True)
    codes = F.sort_array(F.collect_list(F.when(F.col("part").isNotNull(), F.struct("part", "codes"))))
    joined = both.groupBy("conv_id").agg(F.max("gaps").alias("gaps"), F.array_join(codes["codes"], "").alias("codes"))
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return _by_row(joined, _judge, f"{counts}, audit string")


ROLES = {USER: "user", ASSISTANT: "assistant"}


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply each conversation's edits, which precede its rows, and number the rows that remain."""
    conversation, edits, state, place = None, iter(""), NOTHING, 0

    def inserted() -> Iterator[tuple]:
        """Rows to put in before the next edit of a stored row, which is kept in ``letter``."""
        nonlocal state, place, letter
        for letter in edits:
            if letter != INSERT:
                return
            state, place = _after(state), place + 1
            yield conversation, place, ROLES[state], ""
        letter = ""

    letter = ""
    for name, is_row, role, text in rows:
        if not is_row:
            yield from inserted()
            conversation, edits, state, place = name, iter(text), NOTHING, 0
            continue
        yield from inserted()
        if letter == DELETE:
            continue
        state = SYSTEM if letter == KEEP and role.startswith("s") else _after(state)
        place += 1
        yield conversation, place, role if letter == KEEP else ROLES[state], text
    yield from inserted()


def repair_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after the edits of :func:`audit_conversations`.

    Texts stream through in order and are never gathered. The rows of a conversation follow
    each other in one partition. Columns: ``conv_id, place`` (from 1), ``role, text``.
    """
    texts = _ordered(rows).withColumn("is_row", F.lit(True))
    edits = audits.select("conv_id", F.lit(False).alias("is_row"), F.col("audit").alias("text"))
    order = ["conv_id", "is_row", *ORDER]
    streamed = texts.unionByName(edits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
    return _by_row(streamed.select("conv_id", "is_row", "role", "text"), _edited, "place long, role string, text string")


def hash_conversations(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, joined by line feeds.

    ``repaired`` comes from :func:`repair_conversations`, whose order it relies on.
    Conversations without rows are absent. Columns: ``conv_id, repaired_sha256``.
    """
    def hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, group in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, place, role, text in group:
                digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield conversation, digest.hexdigest()

    return _by_row(repaired.select("conv_id", "place", "role", "text"), hashed, "repaired_sha256 string")


def repair_report(rows: DataFrame) -> DataFrame:
    """The audit of each conversation with the hash of its repaired rows (that of nothing if none remain)."""
    audits = cut_lineage(audit_conversations(rows))
    hashes = hash_conversations(repair_conversations(rows, audits)).withColumnRenamed("conv_id", "_id")
    joined = audits.join(hashes, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())))
