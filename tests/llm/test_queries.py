"""Named queries and the corpus pipeline on sample, empty and synthetic tables."""

import zlib
from functools import partial
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from driftmill.llm import queries
from driftmill.llm.bpe import tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, insulting, junk, prose
from tests.support import (
    QueryResults,
    assert_same_table,
    make_df,
    sample_dir,
    collect_tuples,
)

SCORES_SCHEMA = "doc_id int64, held_out bool, score double, predicted int32"
EXPECTED_SCHEMAS = {
    "nearest_neighbours": "query_id int64, rank int32, vec_id int64, score double",
    "jaccard_groups": "doc_id int64, n_shingles int64, component_id int64, n_links int64",
    "licence_scan": "doc_id int64, n_words int64, n_base int64, first_word int64, last_word int64, "
    "base_labels string, labels string, score double",
    "toxicity_scores": SCORES_SCHEMA,
    "language_model_scores": "doc_id int64, held_out bool, n_tokens int64, n_known int64, "
    "train_tokens int64, base_score double, score double, perplexity double",
    "bpe_round_trip": "doc_id int64, n_tokens int64, ids_sha256 string, decoded_sha256 string",
    "packed_sequences": "doc_id int64, start int64, length int64, ids_crc32 int64, "
    "doc_tokens int64, sequence_id int64, offset int64, bucket int32",
    "quality_scores": SCORES_SCHEMA,
    "main_texts": "page_id int64, url string, text string, n_chars int64",
    "embedding_duplicates": "vec_id int64, n_links int64, component_id int64, kept bool",
}
QUERIES = {name: getattr(queries, name) for name in EXPECTED_SCHEMAS} | {
    "pipeline": corpus_pipeline.run
}
STATEMENTS = {
    "jaccard_groups": "jaccard_groups",
    "licence_scan": "licence_base_phrases",
    "language_model_scores": "unigram_scores",
}


def sample(name):
    return pq.read_table(f"{sample_dir('sf0.01')}/{name}.parquet")


@pytest.fixture(scope="module")
def on_sample(spark):
    return QueryResults(spark, QUERIES, sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(sample(name).slice(0, 0), data_dir / f"{name}.parquet")
    return QueryResults(spark, QUERIES, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_returns_expected_schema(on_sample, name):
    assert (
        ", ".join(f"{x.name} {x.type}" for x in on_sample[name].schema)
        == EXPECTED_SCHEMAS[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_empty_results(on_sample, on_empty, name):
    assert on_empty[name].num_rows == 0 < on_sample[name].num_rows
    assert on_empty[name].schema.types == on_sample[name].schema.types


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_duckdb_reference(on_sample, name):
    statement = queries.read_duckdb_statement(STATEMENTS[name])
    with duckdb.connect() as connection:
        connection.register("documents", sample("documents"))
        expected = pa.table(connection.sql(statement).arrow())
    assert_same_table(on_sample[name].select(expected.column_names), expected)


def test_digests_match_reference_tokenizer(on_sample):
    texts = sample("documents").to_pandas().set_index("doc_id")["text"]
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for row in on_sample["bpe_round_trip"].to_pandas().itertuples():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert (
            row.decoded_sha256
            == sha256(tokenizer.decode(ids, False).encode()).hexdigest()
        )

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_VOCABULARY))
    ids = texts.map(lambda text: np.array([*tokenizer.encode(text).ids, 0], "<u4"))
    chunks = on_sample["packed_sequences"].to_pandas()
    assert chunks["length"].sum() == ids.map(len).sum()
    for row in chunks.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "floor"),
    [
        (queries.quality_scores, "quality", 0, 5, 0.99),
        (queries.toxicity_scores, "toxic", 2, 4, 0.96),
    ],
)
def test_held_out_accuracy_meets_threshold(spark, query, label, fold, folds, floor):
    scored = query(spark, sample_dir("sf0.1")).toPandas()
    fold_ids = scored["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds
    )
    assert (scored["held_out"] == (fold_ids == fold)).all()
    labels = pd.read_parquet(f"{sample_dir('sf0.1')}/labels.parquet")
    held_out = scored.query("held_out").merge(labels)
    assert (held_out["predicted"] == held_out[label]).mean() >= floor


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    generators = [junk, insulting, prose, prose]
    labelled = [(n, generators[n % 4](n)) for n in range(400)]
    documents(spark, labelled).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n % 4 != 0), int(n % 4 == 1)) for n in range(400)]
    labels = make_df(spark, "doc_id bigint, quality int, toxic int", labels)
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    texts = [
        None,
        junk(901),
        insulting(902),
        prose(903),
        prose(903) + " kalo",
        prose(904),
    ]
    docs = documents(spark, [*enumerate(texts), (5, texts[5])])
    expected_by_stage = [[2, 3, 4, 5, 5], [3, 4, 5, 5], [3, 5]]
    *filters, pack = (
        partial(x, spark, sf_dir=str(tmp_path)) for _, x in corpus_pipeline.STAGES
    )
    for stage, expected in zip(filters, expected_by_stage, strict=True):
        result = stage(docs)
        assert result.dtypes == docs.dtypes
        docs = result.checkpoint()
        assert collect_tuples(docs, "doc_id") == [(doc_id,) for doc_id in expected]
    assert collect_tuples(pack(docs).select("doc_id").distinct()) == [(3,), (5,)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    result = stage(spark, documents(spark, EDGE_CASE_ROWS), sample_dir("sf0.001"))
    assert (
        set()
        < set(collect_tuples(result, "doc_id"))
        <= {(doc_id,) for doc_id, _ in EDGE_CASE_ROWS}
    ), name
