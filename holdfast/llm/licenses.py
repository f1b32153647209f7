"""Detect licences by the digest of their canonical text, using only built-in Spark functions.

Two texts match if they differ only in ways the SPDX matching guidelines consider insignificant:
case, whitespace, punctuation, list numbering, copyright lines and equivalent spellings. Any other
difference, even one added word, changes the digest and prevents a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    flatten,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
    url_decode,
    when,
)

from holdfast.llm.license_texts import LONG_TEXT_DIGESTS, iter_license_texts
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.sizing import create_local_df

# Maps spelling variants, or their stems, to a canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Matches indentation, comment markers and bullets before the first word of a line.
_LINE_PREFIX = r"[^\p{L}\p{N}\n©(]*+"
# Require a symbol or year to avoid matching a sentence that happens to wrap before "copyright".
_COPYRIGHT_LINE = (
    rf"(?:copyright[ \t:]*+(?:\(c\)|©|\d{{4}}|[<\[{{])|©|\(c\)[ \t]*+\d{{4}})[^\n]*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved)?"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
_IGNORED_PREFIX = rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"


def build_catalog(license_texts: DataFrame) -> DataFrame:
    """Map (`license`, `text`) rows to (`license`, `digest`), dropping empty canonical texts."""
    canonical = license_texts.select(
        "license", _remove_newlines(canonical_lines("text")).alias("wording")
    )
    non_empty = canonical.where(col("wording") != "")
    return non_empty.select("license", sha2("wording", 256).alias("digest"))


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of common licences, file headers and one-line notices."""
    inline_catalog = build_catalog(
        create_local_df(spark, iter_license_texts(), "license string, text string")
    )
    return inline_catalog.union(
        create_local_df(spark, LONG_TEXT_DIGESTS, "license string, digest string")
    )


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load a catalogue from a folder with one `<identifier>.txt` per licence, like the SPDX list."""
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    identifier = regexp_replace(file_name, r"\.txt$", "").alias("license")
    texts = spark.read.text(folder, wholetext=True)
    return build_catalog(texts.select(identifier, col("value").alias("text")))


def scan_licenses(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each document's full text, and each complete paragraph and line, against `catalog`.

    Returns one row per document:

    - `doc_id`, and `digest`, the hex-encoded SHA-256 of the full canonical text;
    - `license`, the identifier matching the full text, if any (the first by name if several do);
    - `licenses`, the sorted identifiers matching the full text, a paragraph or a line.

    A null or empty text has the digest of the empty string and matches nothing. Long texts are not
    truncated. Rows with the same id (including null) and canonical text are deduplicated. Catalogue
    rows with a null `license` or `digest` are ignored, as are other columns in either input.
    """
    entries = catalog.select("license", unhex("digest").alias("key")).dropna()
    licenses_by_key = entries.groupBy("key").agg(collect_set("license").alias("names"))
    canonical = documents.select("doc_id", canonical_lines("text").alias("lines"))
    # Skip single-line paragraphs, which the per-line lookup already covers.
    paragraphs = F.filter(split("lines", "\n\n+"), lambda lines: lines.contains("\n"))
    segments = concat(transform(paragraphs, _remove_newlines), split("lines", "\n"))
    digests = canonical.select(
        "doc_id",
        _digest(_remove_newlines(col("lines"))).alias("digest"),
        transform(array_remove(segments, ""), _digest).alias("parts"),
    )
    lookup_keys = digests.select(
        "doc_id",
        "digest",
        explode_outer(array_append("parts", col("digest"))).alias("key"),
    )
    is_full_text = col("key") == col("digest")
    return (
        skew_safe_join(lookup_keys, licenses_by_key, ["key"], "left")
        .where(is_full_text | col("names").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(is_full_text, array_min("names"))).alias("license"),
            sort_array(array_distinct(flatten(collect_set("names")))).alias("licenses"),
        )
        .withColumn("digest", lower(F.hex("digest")))
    )


def canonical_lines(column_name: str) -> Column:
    """Normalize a text column to its significant lowercase letters and digits, keeping newlines."""
    text = lower(coalesce(col(column_name), lit("")))
    text = regexp_replace(text, _IGNORED_PREFIX, "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    text = regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")
    return regexp_replace(text, r"copyright(\n*)owner", "copyright$1holder")


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _digest(wording: Column | str) -> Column:
    return unhex(sha2(wording, 256))
