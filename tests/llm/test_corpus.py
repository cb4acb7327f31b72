"""Operators on whole corpora: duplicates, repeats, mixing, URLs, against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feeledger.llm import components, embeddings, line_runs, mixing, passages, simhash, url_templates

DOCS = "doc_id long, text string, source string, removed string"


def words(seed: int, n: int) -> str:
    """Made-up prose."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))


def groups(links, nodes):
    """Each node's smallest reachable node, by following links."""
    least = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(5, 5), (200, 150), (150, 201)]
    found = components.connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()
    expected = groups([link for link in links if link != (5, 5)], {node for link in links for node in link} - {5})
    assert {row.node: row.component for row in found} == expected


@pytest.mark.parametrize("segments", [2, 3, 4])
def test_close_fingerprints_always_meet(spark, segments, monkeypatch):
    monkeypatch.setattr(simhash, "segments_for", lambda n: segments)
    rng = random.Random(segments)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for start in list(prints):
        for _ in range(4):
            prints.add(start := start ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "bits long")).collect()
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    expected, found = groups(close, signed), {row.bits: row.least for row in found}
    assert {(a, b) for a in signed for b in signed if found[a] == found[b]} == {
        (a, b) for a in signed for b in signed if expected[a] == expected[b]
    }


def test_near_duplicates_keep_the_first(spark):
    text = words(1, 400)
    rows = [(5, text), (3, text + " end"), (4, words(2, 300)), (8, None), (9, ""), (None, "x"), (None, text)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)
    kept = simhash.keep_one_of_each(docs)
    assert sorted((row.doc_id or -1) for row in kept.collect()) == [-1, -1, 3, 4, 8]
    assert simhash.keep_one_of_each(docs.limit(0)).isEmpty()


def test_repeated_passages_are_cut_from_later_documents(spark):
    passage = words(3, 55)
    rows = [(i, f"{words(10 + i, 80)} é {passage} ü {words(50 + i, 90)}") for i in range(6)]
    rows += [(20 + i, words(90 + i, 200)) for i in range(4)] + [(40, rows[0][1]), (41, None), (42, ""), (None, passage)]
    found = passages.cut_repeated_passages(spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)).collect()
    assert {row.doc_id for row in found} == {1, 2, 3, 4, 5, 40}
    for row in found:
        whole = dict(rows)[row.doc_id]
        assert passage not in row.text and len(row.text.encode()) == len(whole.encode()) - row.n_removed
        assert row.copied_from == [0]
    assert next(row.text for row in found if row.doc_id == 40) == ""


def test_short_passages_are_cut_to_their_ends(spark):
    kept = {i: (f"{words(300 + i, 60)} <", f"> {words(400 + i, 60)}") for i in range(60)}
    copied = {i: f"[{words(500 + i, 60)[:250]}]" for i in range(60)}
    rows = [(i, copied[i].join(kept[i])) for i in kept]
    rows += [(100 + i, f"{words(600 + i, 50)} ({copied[i]}) {words(700 + i, 50)}") for i in kept]
    found = passages.cut_repeated_passages(spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)).collect()
    assert {row.doc_id: row.text for row in found} == {100 + i: f"{words(600 + i, 50)} () {words(700 + i, 50)}" for i in kept}


@pytest.mark.parametrize("seed", [4, 5])
def test_repeated_lines_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    pool = ["", " ", "}", "short", "nine char", "else:", *(words(i, 6) for i in range(12 if seed == 4 else 1))]
    texts = {i: "\n".join(rng.choices(pool, k=rng.randint(0, 14))) for i in range(40)}
    docs = spark.createDataFrame([*((i, t, None, "own") for i, t in texts.items()), (99, None, None, None)], DOCS)
    lines = {i: t.split("\n") for i, t in texts.items()}
    deleted = {i: set() for i in texts}
    for span in range(1, 16):
        seen = set()
        for i in sorted(lines):
            for at in range(len(lines[i]) - span + 1):
                window = tuple(lines[i][at : at + span])
                if window in seen and sum(len(line.strip(" ")) for line in window) >= line_runs.MIN_CHARS:
                    deleted[i].update(range(at, at + span))
                seen.add(window)
    expected = {i: "\n".join(x for at, x in enumerate(lines[i]) if at not in deleted[i]) for i in texts} | {99: None}
    assert {row.doc_id: row.text for row in line_runs.remove_repeated_lines(docs).collect()} == expected
    assert line_runs.remove_repeated_lines(docs.limit(0)).isEmpty()


def test_run_of_short_lines_counts_as_a_whole(spark):
    run = "first one\nsecond on\nthird one"
    docs = spark.createDataFrame([(1, f"a\n{run}\nb", None, None), (2, f"c\n{run}\nd", None, None)], DOCS)
    found = {row.doc_id: (row.text, [tuple(r) for r in row.removed or []]) for row in line_runs.remove_repeated_lines(docs).collect()}
    assert found == {1: (f"a\n{run}\nb", []), 2: ("c\nd", [(1, 4)])}


def test_ranking_long_copies_keeps_plans_small(spark):
    text = "\n".join(words(i, 5) for i in range(40))
    suffixes = line_runs.text_lines(spark.createDataFrame([(i, text, None, None) for i in (1, 2)], DOCS))
    for span in (1, 2, 4, 8):
        suffixes = line_runs.rank_suffixes(suffixes.select(*line_runs.PLACE, "left", "right", "chars"))
        following = suffixes.select("doc_id", "body", (F.col("line") - span).alias("line"), F.col("rank").alias("right"))
        suffixes = suffixes.withColumnRenamed("rank", "left").join(following, line_runs.PLACE)
    assert suffixes.count() == 2 * (40 - 15)
    assert suffixes._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 64


def test_columns_with_clashing_names_stay(spark):
    names = ["lines", "doc", "of", "row", "order", "steps", "chance", "copies", "of_source", "body", "line"]
    docs = spark.createDataFrame([(i, words(1, 9), "own", *names) for i in (1, 2)], ["doc_id", "text", "source", *names])
    for found in (line_runs.remove_repeated_lines(docs), mixing.mix_sources(docs, {"own": 1})):
        assert found.columns[:-1] == docs.columns
        assert {tuple(row[name] for name in names) for row in found.collect()} <= {tuple(names)}
    assert line_runs.remove_repeated_lines(docs).count() == 2


def test_mixing_reaches_its_weights(spark):
    rows = [(i, words(i, 20), "big" if i % 4 else "small", None) for i in range(4000)] + [(9000, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 3})
    share = {row.source: row.n for row in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert share["small"] / share["big"] == pytest.approx(3, rel=0.1)
    counts = mixed.where("source = 'small'").groupBy("doc_id").count().agg(F.sum("count"), F.var_samp("count")).first()
    assert counts[0] / 1000 == pytest.approx(3, rel=0.1)
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_poisson_steps(spark):
    steps = spark.sql("select 2.0D as rate").select(mixing.poisson_steps("rate")).first()[0]
    assert steps[:3] == pytest.approx([0.135335, 0.406006, 0.676676], abs=1e-6) and steps[-1] == pytest.approx(1)


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 200)
    monkeypatch.setattr(embeddings, "LEAF_ROWS", 40)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((300, 32))
    made = np.concatenate([centres, centres[:150] + 0.08 * rng.standard_normal((150, 32)), centres[:20] * 2, centres[:20]])
    labels = [int(i % 3) for i in range(300)] + [int(i % 3) for i in range(150)] + [int(i % 3) for i in range(20)] * 2
    rows = [(i, [float(x) for x in v], label, 1) for i, (v, label) in enumerate(zip(made, labels))]
    odd = [(900, None, 1, 1), (901, [0.0] * 32, 1, 1), (902, [float("nan")] * 32, 1, 1), (903, rows[0][1], None, 1), (904, [], 1, 1)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, n long")
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    expected = linked.sum(1) - 1
    found = {row.vec_id: row for row in embeddings.near_duplicate_vectors(docs).collect()}
    assert len(found) == len(rows) + 5 and all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= expected).all() and links.sum() >= 0.9 * expected.sum()
    assert embeddings.near_duplicate_vectors(docs.limit(0)).isEmpty()


def test_large_group_of_near_copies_links_whole(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 300)
    monkeypatch.setattr(embeddings, "LEAF_ROWS", 40)
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(32)
    made = np.concatenate([centre + 0.09 * rng.standard_normal((1500, 32)), rng.standard_normal((1500, 32))])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(made)]
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum(1) - 1
    found = {row.vec_id: row for row in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= expected).all() and links.sum() >= 0.98 * expected.sum()
    assert {found[i].component_id for i in range(1500) if expected[i] > 20} == {0}


def test_urls(spark):
    urls = {
        1: ("http://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        2: ("https://example.org/en/2#t", "example.org", "/en/2", "org/", "allow"),
        3: ("x://shop.com/de/7", "shop.com", "/de/7", "com/de/", "block"),
        4: ("no scheme", "", "", None, "allow"),
        5: (None, "", "", None, "allow"),
        6: ("http://myexample.net", "myexample.net", "", None, "allow"),
        7: ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    }
    pages = spark.createDataFrame([(i, row[0], "") for i, row in urls.items()], "page_id long, url string, host string")
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_templates.filter_urls(pages).collect()}
    assert found == {i: row[1:] for i, row in urls.items()}


def test_one_blocked_page_leaves_its_host_open(spark):
    urls = ["http://blog.com/bad/1", *(f"http://blog.com/{name}/{i}" for name in ("a", "b") for i in range(20))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_templates.filter_urls(pages, [("blog.com", "/bad/", "block")])
    assert [row.page_id for row in found.where("verdict = 'block'").collect()] == [0]


def test_templates_with_blocked_pages_are_rejected(spark):
    rules = [("shop.com", "/spam/1", "block"), ("shop.com", "/news/1", "allow")]
    rows = [(kind * 1000 + i, f"http://shop.com/{name}/{i}") for kind, name in enumerate(["spam", "news"]) for i in range(100, 300)]
    found = url_templates.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules)
    verdicts = {(row.template, row.verdict) for row in found.where("rule is null").collect()}
    assert verdicts == {("/spam/*", "block"), ("/news/*", "allow")}


def test_branches_deep_in_a_path_are_told_apart(spark):
    rules = [("shop.com", "/u/x/spam/1", "block"), ("shop.com", "/u/x/news/1", "allow")]
    rows = [(kind * 1000 + i, f"http://shop.com/u/x/{name}/{i}") for kind, name in enumerate(["spam", "news"]) for i in range(100, 300)]
    found = url_templates.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules)
    verdicts = {(row.template, row.verdict) for row in found.where("rule is null").collect()}
    assert verdicts == {("/u/x/spam/*", "block"), ("/u/x/news/*", "allow")}


def test_small_blocked_branches_count_together(spark):
    rules = [("shop.com", f"/{name}/{i}/1", "block" if name == "bad" else "allow") for name in ("bad", "good") for i in "abcdefghijklmnop"]
    urls = [f"http://shop.com/{name}/{i}/{n}" for name in ("bad", "good") for i in "abcdefghijklmnop" for n in (1, 20, 30, 40, 50)]
    found = url_templates.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    verdicts = {(row.path.split("/")[1], row.template, row.verdict) for row in found.where("rule is null").collect()}
    assert verdicts == {("bad", "/bad/a#16/*", "block"), ("good", "/good/a#16/*", "allow")}


def plain_templates(pages):
    """Template and purity of each (host, segments), from pages given as (host, segments, labelled, blocked)."""
    ut, found = url_templates, {}

    def smooth(rows, share):
        return (sum(r[3] for r in rows) + ut.PRIOR_PAGES * share) / (sum(r[2] for r in rows) + ut.PRIOR_PAGES)

    def split(rows, level, node, beside):
        values = {}
        for row in rows:
            values.setdefault(row[1][level] if level < len(row[1]) else "/", []).append(row)
        inner = {v: r for v, r in values.items() if v != "/"}
        varies = len(inner) > ut.MAX_VALUES and sum(map(len, inner.values())) < ut.PAGES_PER_VALUE * len(inner)
        groups = {}
        for value, own in values.items():
            share = smooth(own, smooth([r for r in rows if r not in own], beside))
            step = (math.asin(share**0.5) - math.asin(smooth(rows, beside) ** 0.5)) // ut.MERGE_STEP
            key = "/" if value == "/" else "*" if varies else step if any(r[2] for r in own) else f"={value}"
            groups.setdefault(key, []).append(value)
        for key, names in groups.items():
            own = [r for name in names for r in values[name]]
            outside = smooth([r for r in rows if r not in own], beside)
            name = {"/": "", "*": "/*"}.get(key, f"/{min(names)}" + (f"#{len(names)}" if len(names) > 1 else ""))
            if key == "/" or len({r[1] for r in own}) == 1 or not any(r[2] for r in own):
                purity = smooth(own, outside) if any(r[2] for r in own) else None
                found.update({r[:2]: ("/".join([node + name, *r[1][level + 1 :]]), purity) for r in own})
            else:
                split(own, level + 1, node + name, outside)

    for host in {row[0] for row in pages}:
        split([r for r in pages if r[0] == host], 0, "", smooth([r for r in pages if r[0] != host], 0.5))
    return found


def test_templates_equal_a_plain_walk(spark):
    rng = random.Random(8)
    rules = [("a.com", "/x/", "block"), ("com", "/y/x", "allow"), ("b.com", "/y/", "block"), ("com", "/x/y/z/", "allow"), ("a.com", "/z/x/w", "block")]
    paths = ["/".join(["", *(rng.choice(["x", "y", "z", "w", "", *"klmnopqr"][: rng.choice([3, 4, 13])]) for _ in range(rng.randint(0, 6)))]) for _ in range(500)]
    rows = [(i, f"http://{rng.choice('abc')}.com{path}") for i, path in enumerate(paths)]
    found = url_templates.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    # The number makes each page's tuple differ from those of like pages.
    pages = [(row.host, tuple(row.path[1:].split("/")), int(row.rule is not None), int(bool(row.rule) and row.verdict == "block"), row.page_id) for row in found]
    expected = plain_templates(pages)
    assert len(found) == 500 and any(row.purity and row.template.count("/") > 3 for row in found)
    for row in found:
        template, purity = expected[row.host, tuple(row.path[1:].split("/"))]
        assert row.template == template and row.purity == (purity and pytest.approx(purity))
        assert row.rule or row.verdict == ("block" if (purity or 0) >= url_templates.MIN_PURITY else "allow")
