"""Conversation repair against plain versions; all conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from feeledger.llm import conversations as conv

SCHEMA = "conv_id long, turn long, role string, text string, place string"
PATTERN = re.compile(r"(s?(ua)+)?\Z")


def every_repair(rows, at=0, out="", cost=0, audit="", inserted=0):
    """All ways to edit coded rows into an orderly conversation, with at most two inserts in a row."""
    if at == len(rows) and PATTERN.match(out):
        yield cost, audit
    if inserted < 2:
        for role in "ua":
            yield from every_repair(rows, at, out + role, cost + 3, audit + "I", inserted + 1)
    if at == len(rows):
        return
    initial, fault = rows[at]
    yield from every_repair(rows, at + 1, out, cost + 4, audit + "D")
    if fault in ("blank", "duplicate"):
        return
    cost += 3 * (fault == "truncated")
    for role in "ua":
        yield from every_repair(rows, at + 1, out + role, cost + 3, audit + "R")
    if initial != "-":
        yield from every_repair(rows, at + 1, out + initial, cost, audit + "K")


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(5)
    for _ in range(60):
        codes = "".join(chr(65 + 4 * rng.randrange(4) + rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(5)))
        assert conv.cheapest_edits(codes) == min(every_repair([conv._row(code) for code in codes])), codes


def test_chains_compare_like_their_texts_even_when_hashes_collide(monkeypatch):
    rng = random.Random(6)
    for modulus in (conv.MODULUS, 3):
        monkeypatch.setattr(conv, "MODULUS", modulus)
        edits, chains = conv.Edits(), [0]
        for _ in range(300):
            chains.append(edits.add(rng.choice(chains[-6:]), rng.choice("DK")))
        for a, b in zip(rng.choices(chains, k=500), rng.choices(chains, k=500)):
            assert edits.less(a, b) == (edits.text(a) < edits.text(b))


def plain_report(rows):
    """Faults, gaps, illegal neighbours, edits and hash of one conversation."""
    rows = sorted(((turn is not None, turn or 0, role or "", hashlib.sha256((text or "").encode()).hexdigest(), text or "")
                   for turn, role, text in rows))
    seen, codes = set(), ""
    for _, _, role, _, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = 1 if not visible else 2 if (role, text) in seen else 3 * (visible[-1] not in ".!?")
        seen.add((role, text))
        codes += chr(65 + 4 * ("sua".find(role[0]) + 1 if role else 0) + fault)
    faults = [(ord(c) - 65) % 4 for c in codes]
    roles = [row[2][:1] for row in rows]
    turns = {row[1] for row in rows if row[0]}
    cost, audit = conv.cheapest_edits(codes)
    stored, repaired = iter(rows), []
    for letter in audit:
        role = "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
        row = None if letter == "I" else next(stored)
        if letter != "D":
            repaired.append((row[2] if letter == "K" else role, row[4] if row else ""))
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count(1), faults.count(2), faults.count(3),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
        hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest(),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_reports_equal_a_plain_version(spark, partitions):
    rng = random.Random(7)
    texts = ["Fine.", "Yes!", "cut of", "", " \n", None, "Ça va ?", "long " * 50_000 + "end."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    rows = [
        (number, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), "x")
        for number in [*range(40), None] for _ in range(rng.randrange(1, 9))
    ]
    rows += [(99, turn, roles[turn % 3], f"Turn {turn % 400}.", "x") for turn in range(700)]  # one long conversation
    table = spark.createDataFrame([*rows, *rows[:3]], SCHEMA).repartition(partitions)
    expected = {}
    for number, *row, _ in [*rows, *rows[:3]]:
        expected.setdefault(number, []).append(row)
    found = {r.conv_id: tuple(r)[1:] for r in conv.repair_report(table).collect()}
    assert found == {number: plain_report(group) for number, group in expected.items()}


def test_repaired_rows_alternate(spark):
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "user", "Are you there?", ""), (2, 0, "user", "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    repaired = conv.repair_conversations(table, conv.audit_conversations(table)).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in repaired] == [(1, 1, "user", "Hi."), (1, 2, "assistant", "Are you there?")]
    assert conv.repair_report(table.limit(0)).isEmpty()
