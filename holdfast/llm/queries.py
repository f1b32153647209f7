"""Predefined queries that apply each corpus operator to a full table in a data directory.

The directory contains `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality, toxic),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from holdfast.llm import (
    class_lm,
    jaccard,
    language,
    licenses,
    neighbours,
    packing,
    quality,
    segmentation,
    token_files,
    warc,
)
from holdfast.llm.shingles import SimilarityConfig
from holdfast.llm.tokenizing import tokenizer_path, with_token_ids
from holdfast.plans.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
SEQUENCE_TOKENS = 4096


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = read(spark, data_dir, "labels")
    return labels.where((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with its ids replaced by a checksum."""
    tokenized_df = with_token_ids(documents, tokenizer_path(WORD_TOKENIZER), END_ID)
    pieces = packing.split_into_pieces(tokenized_df, SEQUENCE_TOKENS)
    return packing.pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, similarity to trusted text and quality filter flags."""
    documents = read(spark, data_dir, "documents")
    model = quality.fit_quality_model(documents, trusted_documents(spark, data_dir))
    scored_df = quality.evaluate_quality(documents, model)
    return scored_df.select(
        "doc_id", *quality.METRIC_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalize them and read each record back via the index."""
    streams = warc.write_archives(
        read(spark, data_dir, "pages"), new_scratch_path(spark, "streams")
    )
    archive_dir = new_scratch_path(spark, "archives")
    warc.normalize_archives(streams, archive_dir)
    return warc.read_archives(warc.read_index(spark, archive_dir)).select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return one row per piece."""
    return packing_layout(read(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's position, length and checksum."""
    documents = read(spark, data_dir, "documents")
    token_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        documents, token_dir, tokenizer_path(WORD_TOKENIZER), END_ID
    )
    return _with_checksum(token_files.read_token_files(spark, token_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one fifth of them from training."""
    documents = read(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = language.fit_language_model(documents.where(~col("held_out")))
    predictions = language.identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 85% Jaccard similarity over four-word shingles."""
    documents = read(spark, data_dir, "documents")
    return jaccard.jaccard_components(
        documents, SimilarityConfig(width=4, percent=85)
    ).drop("digest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out one seventh of them from training."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = class_lm.fit_class_model(documents.where(~held_out))
    scores = class_lm.score_documents(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct segmentations per document and verify each by decoding it."""
    documents = read(spark, data_dir, "documents")
    return segmentation.sample_segmentations(documents, tokenizer_path(PIECE_MODEL))


def detected_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences detected in it."""
    documents = read(spark, data_dir, "documents")
    return licenses.scan_licenses(documents, licenses.builtin_catalog(spark))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
