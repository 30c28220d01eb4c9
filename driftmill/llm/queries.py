"""Queries that run each operator on its full input table with production settings."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from driftmill.llm.bpe import Vocabulary, encode, tokenizer_file
from driftmill.llm.extraction import extract_main_text
from driftmill.llm.jaccard import jaccard_join
from driftmill.llm.language_model import score_with_word_classes
from driftmill.llm.licences import find_licences
from driftmill.llm.packing import decompose_documents, bucket_by_length
from driftmill.llm.quality import QualityClassifier, train_quality
from driftmill.llm.tables import read_corpus_table
from driftmill.llm.toxicity import ToxicityClassifier, train_toxicity
from driftmill.llm.vector_dedup import find_near_duplicate_vectors
from driftmill.llm.vector_search import GraphIndex

PACKING_VOCABULARY = "byte_bpe_50k.json"
# Decision threshold: classifier scores at or above this value are predicted positive.
DECISION_SCORE = 0.3


def read_duckdb_statement(name: str) -> str:
    """Read the DuckDB statement in ``sql/`` that reproduces the SQL-expressible part of a query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to this fold; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False))


def _classify_documents(
    spark: SparkSession,
    data_dir: str,
    train: Callable[[DataFrame, DataFrame], QualityClassifier | ToxicityClassifier],
    held_out: Column,
) -> DataFrame:
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train(docs, labels.where(~held_out))
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= DECISION_SCORE).cast("int")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), k=20
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (Jaccard >= 0.85 on four-word shingles)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(docs, shingle_words=4, threshold=0.85)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the licence mentions (``base_labels``) and notices in each document.

    ``n_base`` counts the mentions; ``first_word`` and ``last_word`` are the word offsets of the
    first and last one. ``score`` is the best match score, or 0 if there are no matches.
    """
    matches_df = find_licences(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter("matches", lambda match: match["is_base"])

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return matches_df.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels from training."""
    return _classify_documents(spark, data_dir, train_toxicity, _in_fold(2, of=4))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_with_word_classes(docs, held_out=_in_fold(2, of=7))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary(tokenizer_file("word_bpe_49k.json"))
    token_ids_str = array_join(col("token_ids").cast("array<string>"), " ")
    return encode(docs, vocabulary, keep=["doc_id"], with_decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens, replacing token ids with a checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    segments = decompose_documents(docs, Vocabulary(tokenizer_file(PACKING_VOCABULARY)))
    checksum = crc32("token_ids").alias("ids_crc32")
    return bucket_by_length(
        segments.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a fifth of the labels from training."""
    return _classify_documents(spark, data_dir, train_quality, _in_fold(0, of=5))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, along with its character count."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, keep=["page_id", "url"])
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group within its label (cosine >= 0.98)."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, threshold=0.98, within="label")
