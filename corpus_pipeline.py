"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Every stage takes the Spark session, the previous stage's output, and the source table directory.
The classifiers are trained on that directory's ``labels`` and the ``documents`` they refer to. All
stages but the last return the retained rows unchanged, including any extra columns. An empty input
produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmill.llm.bpe import Vocabulary, tokenizer_file
from driftmill.llm.jaccard import drop_near_duplicates
from driftmill.llm.packing import decompose_documents, bucket_by_length
from driftmill.llm.quality import train_quality
from driftmill.llm.queries import DECISION_SCORE, PACKING_VOCABULARY
from driftmill.llm.tables import read_corpus_table
from driftmill.llm.toxicity import train_toxicity
from driftmill.session import scratch_path


def _read_training_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    ]


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality classifier, including null or wordless texts."""
    model = train_quality(*_read_training_tables(spark, sf_dir))
    return docs.where(model.score() >= DECISION_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with any toxic text window. Documents without text are kept."""
    model = train_toxicity(*_read_training_tables(spark, sf_dir))
    return docs.where(model.score() < DECISION_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Keeps the smallest id in each cluster, one copy of duplicate rows, and all texts without words.
    A row with a duplicate or null id is evaluated on its own text.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise into sequences of power-of-two lengths; null or empty text yields only EOS."""
    return bucket_by_length(
        decompose_documents(docs, Vocabulary(tokenizer_file(PACKING_VOCABULARY)))
    )


STAGES = [
    ("quality", drop_junk),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    output_dir = scratch_path(spark, "corpus")
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{output_dir}/{name}")
        df = spark.read.parquet(f"{output_dir}/{name}")
    return df
