"""Detect licenses by hashing normalized text, using only built-in Spark functions.

Normalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, list
markers, copyright lines and differences between equivalent spellings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwise.llm.documents import KEY, select_keyed_texts, text_or_empty
from clipwise.llm.licenses.catalog import load_license_catalog

# Maps variant stems to canonical ones. Variants differing only by a space or hyphen need no entry.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancell": "cancel",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_DECORATION = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT = (
    r"(?:copyright:?\h*+(?:\(c\)|©|\d{4}|[\[<{])|\(c\)\h*+(?:\d{4}|copyright\h++\d)|©)"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"
_IGNORED = rf"\n{_DECORATION}(?:{_COPYRIGHT}[^\n]*?(?=all rights reserved|\n|\z)|{_LIST_MARKER})"
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def normalize_lines(text: Column) -> Column:
    """Normalize text for license matching, preserving newlines."""
    lines = F.concat(F.lit("\n"), F.lower(text))
    lines = F.replace(F.regexp_replace(lines, _IGNORED, "\n"), F.lit("&"), F.lit("and"))
    # Strip spaces with a literal replace first, so the regex has far fewer matches to process.
    lines = F.regexp_replace(F.replace(lines, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")
    for variant, canonical in SPELLINGS.items():
        lines = F.replace(lines, F.lit(variant), F.lit(canonical))
    return lines


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a license catalog.

    ``catalog`` has a ``license`` name and a ``text`` for each variant, and defaults to
    :func:`~clipwise.llm.licenses.catalog.load_license_catalog`. Returns one row per document:
    ``doc_id``, the ``canonical_sha256`` of its text, the ``text_license`` matching the full text,
    if any, and the sorted names of all ``licenses`` found. Matching is exact after normalization,
    so a changed or added word prevents a match.

    Null and empty texts never match, and duplicate rows are reported once. A variant listed under
    several names matches all of them, and the first in sort order is used as ``text_license``.
    """
    catalog = load_license_catalog(docs.sparkSession) if catalog is None else catalog
    catalog_digests = _hash_passages(
        catalog.select("license", normalize_lines(text_or_empty()).alias("passage"))
    )
    catalog_digests = catalog_digests.filter(F.col("digest") != F.sha2(F.lit(""), 256))

    lines = F.col("lines")
    passages = F.concat(F.array(lines), F.split(lines, "\n\n"), F.split(lines, "\n"))
    doc_passages = (
        select_keyed_texts(docs)
        .select(KEY, normalize_lines(F.col("text")).alias("lines"))
        .select(
            KEY, F.posexplode(F.array_distinct(passages)).alias("position", "passage")
        )
    )
    is_full_text = F.col("position") == 0
    return (
        _hash_passages(doc_passages)
        .join(catalog_digests, "digest", "left")
        .filter(is_full_text | F.col("license").isNotNull())
        .groupBy(KEY)
        .agg(
            F.min(F.when(is_full_text, F.col("digest"))).alias("canonical_sha256"),
            F.min(F.when(is_full_text, F.col("license"))).alias("text_license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
        .select(
            F.col(KEY).doc_id.alias("doc_id"),
            "canonical_sha256",
            "text_license",
            "licenses",
        )
    )


def _hash_passages(passages: DataFrame) -> DataFrame:
    """Replace ``passage`` with its SHA-256 ``digest``.

    A standalone "all rights reserved" is kept as a notice. When it precedes other text, it is
    treated as part of the copyright line and stripped.
    """
    passage = F.col("passage")
    has_preamble = passage.startswith(_ALL_RIGHTS_RESERVED) & (
        passage != _ALL_RIGHTS_RESERVED
    )
    body = F.when(
        has_preamble, F.substr(passage, F.lit(len(_ALL_RIGHTS_RESERVED) + 1))
    ).otherwise(passage)
    return (
        passages.withColumn("passage", F.replace("passage", F.lit("\n")))
        .withColumn("digest", F.sha2(body, 256))
        .drop("passage")
    )
