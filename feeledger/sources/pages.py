"""Anchors of stored web pages, extracted with Spark's regular expressions."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Markup whose text holds no anchors: comments, scripts and style sheets.
COMMENT = r"(?s)<!--.*?-->"
RAW_TEXT_ELEMENT = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
# An <a> start tag in any case; quoted attribute values may hold '>'.
ANCHOR_TAG = r"""(?i)<a(?:\s(?:"[^"]*+"|'[^']*+'|[^'">]++)*+)?>"""
# The href attribute of a tag: double-quoted, single-quoted or bare value. The attributes
# before it are passed one by one, so "href=" inside another attribute's value is no match.
HREF_ATTR = (
    r"""(?i)^<a(?:[\s/]++(?!href\s*=)[^\s=>/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?+)*+"""
    r"""[\s/]++href\s*=\s*(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))"""
)

# A value's parts: character references, and the text between them.
REFERENCE_OR_TEXT = r"&#[xX][0-9a-fA-F]{1,6};|&#[0-9]{1,7};|&[A-Za-z][A-Za-z0-9]*;|[^&]++|&"


def _character(code: Column, reference: Column) -> Column:
    """The character with a number, or the reference as it stands if no character has it."""
    valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(reference)


def decode_entities(value: Column) -> Column:
    """Decode an attribute value's numeric and named character references, once."""
    names = F.create_map(*[F.lit(x) for name, code in name2codepoint.items() for x in (name, chr(code))], F.lit("apos"), F.lit("'"))

    def decoded(part: Column) -> Column:
        number = F.when(part.rlike("^&#[xX]"), F.conv(F.regexp_extract(part, "([0-9a-fA-F]+);", 1), 16, 10))
        number = number.otherwise(F.regexp_extract(part, "([0-9]+);", 1)).cast("long")
        named = F.coalesce(F.try_element_at(names, F.regexp_extract(part, "^&(.*);$", 1)), part)
        return F.when(part.rlike("^&#.+;$"), _character(number, part)).when(part.rlike("^&.+;$"), named).otherwise(part)

    parts = F.regexp_extract_all(value, F.lit(REFERENCE_OR_TEXT), 0)
    return F.when(value.contains("&"), F.array_join(F.transform(parts, decoded), "")).otherwise(value)


def visible_markup(html: Column) -> Column:
    """HTML without comments, scripts and style sheets."""
    return F.regexp_replace(F.regexp_replace(html, COMMENT, ""), RAW_TEXT_ELEMENT, "")


def _href_of(tag: Column) -> Column:
    value = F.coalesce(
        F.nullif(F.regexp_extract(tag, HREF_ATTR, 1), F.lit("")),
        F.nullif(F.regexp_extract(tag, HREF_ATTR, 2), F.lit("")),
        F.nullif(F.regexp_extract(tag, HREF_ATTR, 3), F.lit("")),
        F.lit(""),
    )
    return F.when(tag.rlike(HREF_ATTR), decode_entities(value))


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per ``<a>`` element with an ``href``, in document order.

    ``pos`` counts from 0 among the page's anchors that carry an ``href``.
    Anchors inside comments and scripts are ignored; a page with null html
    yields nothing. Columns: ``page_id, url, fetched_at, pos, href``.
    """
    tags = F.regexp_extract_all(visible_markup(F.col("html")), F.lit(ANCHOR_TAG), 0)
    hrefs = F.filter(F.transform(tags, _href_of), lambda h: h.isNotNull())
    return pages.filter(F.col("html").isNotNull()).select(
        "page_id", "url", "fetched_at", F.posexplode(hrefs).alias("pos", "href")
    ).withColumn("pos", F.col("pos").cast("int"))
