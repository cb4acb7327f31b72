"""URL filtering by rules and by a tree of path templates.

Each host's paths form a tree. Segments that vary from page to page become wildcards and
similar branches merge, so pages fall under few templates. Pages that a rule judges are the
labelled ones; a template is rejected when, smoothed, nearly all its labelled pages are blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.plans.sizing import broadcast_if_small
from feeledger.plans.storage import cut_lineage

#: Host, start of path, verdict. The longest rule that fits a page decides.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Segments with a digit are variable, and so is a branching with over this many values that
#: have on average under this many pages each.
MAX_VALUES = 8
PAGES_PER_VALUE = 4.0
#: Labelled pages that a branch borrows from those beside it, and these in turn from further up.
PRIOR_PAGES = 4.0
#: Sibling branches merge if their blocked shares lie within one step on the angular scale, where
#: a share's standard error depends on its pages alone: this is the error of four pages.
MERGE_STEP = 0.25
MIN_PURITY = 0.8
#: Stands for the end of a path among the segments that may follow; no segment holds a slash.
END = "/"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its text and verdict, or null."""
    found = [
        F.when(
            ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for host, path, verdict in sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    ]
    return F.coalesce(*found)


def smoothed(blocked: Column | str, labelled: Column | str, share: Column | str) -> Column:
    """The share of blocked among labelled pages, with ``PRIOR_PAGES`` more pages of the given share."""
    blocked, labelled, share = (F.col(c) if isinstance(c, str) else c for c in (blocked, labelled, share))
    return (blocked + PRIOR_PAGES * share) / (labelled + PRIOR_PAGES)


def _branches(tree: DataFrame, level: int) -> DataFrame:
    """What follows each node of the tree: one row per ``host``, ``node`` and ``value`` of the next segment.

    ``branch`` names the branch that the value belongs to. Values that vary share the branch
    ``*``; siblings with labelled pages and similar blocked shares merge into one, named after the
    first of them and their number. ``beside`` is the smoothed share of the labelled pages
    outside the branch, so no page counts twice in the branch's own ``purity``.
    """
    sums = [F.sum(c).alias(c) for c in ("paths", "pages", "labelled", "blocked")]
    values = cut_lineage(tree.groupBy("host", "node", "beside", F.get("segments", F.lit(level)).alias("value")).agg(*sums).fillna(END, ["value"]))
    nodes = values.groupBy("host", "node").agg(
        F.sum("labelled").alias("all_labelled"),
        F.sum("blocked").alias("all_blocked"),
        F.count_if(F.col("value") != END).alias("n_values"),
        F.sum(F.when(F.col("value") != END, F.col("pages"))).alias("n_pages"),
    )
    values = values.join(broadcast_if_small(cut_lineage(nodes)), ["host", "node"])
    others = smoothed(F.col("all_blocked") - F.col("blocked"), F.col("all_labelled") - F.col("labelled"), "beside")
    varies = (F.col("n_values") > MAX_VALUES) & (F.col("n_pages") < PAGES_PER_VALUE * F.col("n_values"))
    angle = F.asin(F.sqrt(smoothed("blocked", "labelled", others))) - F.asin(F.sqrt(smoothed("all_blocked", "all_labelled", "beside")))
    alike = F.when(F.col("value") == END, END).when(varies, "*").when(F.col("labelled") > 0, F.floor(angle / MERGE_STEP).cast("string"))
    # A value without labelled pages resembles none; its slash keeps it apart from the other keys.
    values = cut_lineage(values.withColumns({"varies": varies, "alike": F.coalesce(alike, F.concat(F.lit("/="), "value"))}))
    merged = values.groupBy("host", "node", "alike").agg(
        *sums,
        F.min("value").alias("named"),
        F.count("*").alias("n"),
        *[F.first(c).alias(c) for c in ("varies", "all_labelled", "all_blocked", "beside")],
    )
    name = F.when(F.col("named") == END, "").when(F.col("varies"), "/*")
    name = name.when(F.col("n") > 1, F.concat(F.lit("/"), "named", F.lit("#"), "n")).otherwise(F.concat(F.lit("/"), "named"))
    merged = merged.select(
        "host", "node", "alike", name.alias("branch"), others.alias("beside"),
        F.when(F.col("labelled") > 0, smoothed("blocked", "labelled", others)).alias("purity"),
        ((F.col("named") == END) | (F.col("paths") == 1) | (F.col("labelled") == 0)).alias("ends"),
    )
    return values.select("host", "node", "value", "alike").join(broadcast_if_small(cut_lineage(merged)), ["host", "node", "alike"]).drop("alike")


def path_templates(pages: DataFrame) -> DataFrame:
    """The ``template`` and ``purity`` of each distinct ``host`` and ``shape`` of ``pages``.

    Walks down each host's tree one segment at a time, to the deepest. A branch is done when
    its paths end, when one path is left of it, or when none of its pages is labelled, as
    nothing below could then be rejected. ``purity`` is null without labelled pages.
    """
    shapes = cut_lineage(
        pages.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    )
    hosts = shapes.groupBy("host").agg(F.sum("labelled").alias("own_labelled"), F.sum("blocked").alias("own_blocked"))
    total = shapes.agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    beside = smoothed(F.col("all_blocked") - F.col("own_blocked"), F.col("all_labelled") - F.col("own_labelled"), F.lit(0.5))
    hosts = cut_lineage(hosts.crossJoin(F.broadcast(total)).select("host", beside.alias("beside")))  # total is one row
    tree = shapes.join(broadcast_if_small(hosts), "host").withColumns(
        {"paths": F.lit(1), "node": F.lit(""), "segments": F.split(F.expr("substring(shape, 2)"), "/")}
    )
    found, level = [], 0
    while True:
        branches = cut_lineage(_branches(tree, level))
        value = F.coalesce(F.get("segments", F.lit(level)), F.lit(END))
        tree = tree.drop("beside").withColumn("value", value).join(broadcast_if_small(branches), ["host", "node", "value"])
        tree = cut_lineage(tree.withColumn("node", F.concat("node", "branch")).drop("value", "branch"))
        rest = F.expr(f"slice(segments, {level + 2}, size(segments))")
        template = F.concat_ws("/", F.array("node"), rest)
        found.append(tree.where("ends").select("host", "shape", template.alias("template"), "purity"))
        tree, level = tree.where("not ends").drop("ends", "purity"), level + 1
        if tree.isEmpty():
            return reduce(DataFrame.unionByName, found)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge each row's ``url``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    The longest fitting rule decides; where none fits, the page's template does: it is
    blocked if it has labelled pages and a purity of ``MIN_PURITY`` or more. URLs that are null
    or have no ``://`` have empty host and path and are allowed. Every row stays, repeated ones
    too, and columns other than ``page_id`` and ``url`` are ignored.
    """
    host, path = url_parts("url")
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("by", rule_for(rules))
    judged = judged.withColumn("shape", F.regexp_replace("path", "/[^/]*[0-9][^/]*", "/*"))
    labels = {"labelled": F.col("by").isNotNull().cast("long"), "blocked": F.coalesce(F.col("by.verdict") == "block", F.lit(False)).cast("long")}
    templates = broadcast_if_small(cut_lineage(path_templates(judged.withColumns(labels))))
    verdict = F.coalesce("by.verdict", F.when(F.col("purity") >= MIN_PURITY, "block").otherwise("allow"))
    return judged.join(templates, ["host", "shape"], "left").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"), verdict.alias("verdict"), "template", "purity"
    )
