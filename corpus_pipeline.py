"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages but the last are filters that preserve
the input columns, regardless of their names. Every stage returns an empty DataFrame for empty
input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from holdfast.llm import jaccard, language, quality
from holdfast.llm.queries import packing_layout, read, trusted_documents
from holdfast.plans.scratch import materialize, scratch_scope

# Keep a document if its predicted language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted ones in `sf_dir`.

    Null and empty texts are dropped. Duplicate rows and null ids get no special handling.
    """
    model = quality.fit_quality_model(docs, trusted_documents(spark, sf_dir))
    return (
        quality.evaluate_quality(_wrap_row_in_struct(docs), model)
        .where("kept")
        .select("document.*")
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages labelled in `docs`.

    Null texts and texts without letters are always dropped. A null `lang` only excludes a row from
    training. If there are no usable training rows, the language score filter is skipped.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = language.identify_languages(_wrap_row_in_struct(docs), model)
    return predictions.where(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (five-word shingles, Jaccard threshold 0.8), keeping the lowest doc_id.

    Identical rows are deduplicated, null ids are dropped, and all texts without words are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence; a null text yields only the EOS id."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_clear_language),
    ("near_duplicates", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with scratch_scope(spark) as keep:
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(last_stage(spark, docs, sf_dir))


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a struct so operators cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))
