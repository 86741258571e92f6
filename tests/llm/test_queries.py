"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

import os
import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_minhash import brute_force_near_duplicates
from tests.llm.test_warc import PAGE_SCHEMA
from tests.support import make_arrow_table, to_multiset, collect_records, run_sql
from touchloom.llm import queries, queries_sql
from touchloom.llm.distribute import materialize

TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "embeddings": "vec_id long, embedding array<float>",
    "labels": "doc_id long, quality int",
    "pages": PAGE_SCHEMA,
}
QUERIES = [
    queries.archived_pages,
    queries.document_languages,
    queries.mixture_rates,
    queries.duplicate_documents,
    queries.duplicate_embeddings,
    queries.nearest_embeddings,
    queries.document_tokens,
    queries.document_quality,
    queries.document_likelihoods,
]


def run_concurrently(spark, folder: str, functions: list) -> dict:
    with ThreadPoolExecutor(4) as pool:
        return {
            f: pool.submit(lambda f: f(spark, folder).toArrow(), f) for f in functions
        }


@pytest.fixture(scope="module")
def result_of(spark, sample_folder):
    futures = run_concurrently(spark, sample_folder, QUERIES)
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def table(sample_folder):
    return lambda name: pd.read_parquet(f"{sample_folder}/{name}.parquet")


def in_fold(pdf: pd.DataFrame, fold: int, num_folds: int) -> list[bool]:
    return [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in pdf["doc_id"]
    ]


@pytest.mark.parametrize("query", [queries.archived_pages, queries.duplicate_documents])
def test_results_match_reference_sql(result_of, sample_folder, query):
    expected = run_sql(
        getattr(queries_sql, query.__name__.upper()), sample_folder, TABLE_SCHEMAS
    )
    assert result_of(query).column_names == expected.column_names
    assert to_multiset(result_of(query)) == to_multiset(expected)


def test_held_out_languages(result_of, table):
    pdf = (
        result_of(queries.document_languages)
        .to_pandas()
        .merge(table("documents"), "outer")
    )
    assert pdf["held_out"].tolist() == in_fold(pdf, 0, 5)
    assert (pdf["lang"] == pdf["lang_pred"])[pdf["held_out"]].mean() > 0.98


def test_held_out_quality(result_of, table):
    pdf = result_of(queries.document_quality).to_pandas().merge(table("labels"))
    assert pdf["held_out"].tolist() == in_fold(pdf, 1, 3)
    assert (pdf["quality"] == pdf["predicted"])[pdf["held_out"]].mean() > 0.97


def test_held_out_likelihood(result_of, table):
    pdf = (
        result_of(queries.document_likelihoods)
        .to_pandas()
        .merge(table("documents"), "outer")
    )
    assert pdf["held_out"].tolist() == in_fold(pdf, 2, 7)
    assert pdf["n_tokens"].tolist() == [
        len(split_words(text)) + 1 for text in pdf["text"]
    ]
    assert set(pdf["train_tokens"]) == {pdf["n_tokens"][~pdf["held_out"]].sum()}
    assert (pdf["score"] > pdf["base_score"])[pdf["held_out"]].mean() > 0.95


def test_mixture_rates_balance_tokens_across_languages(result_of):
    rows = collect_records(result_of(queries.mixture_rates))
    shares = np.array([[entry["share"] for entry in row["membership"]] for row in rows])
    totals = np.array([row["rate"] * row["n_tokens"] for row in rows]) @ shares
    assert totals == pytest.approx(totals.mean(), rel=1e-3)


def test_embeddings_against_brute_force(result_of, table):
    pdf = table("embeddings").sort_values("vec_id")
    ids = pdf["vec_id"].to_numpy()
    vectors = np.stack(pdf["embedding"]).astype(float)
    dot_products = vectors @ vectors.T
    cosines = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    link_counts = result_of(queries.duplicate_embeddings).sort_by("vec_id")["n_links"]
    assert link_counts.to_pylist() == ((cosines >= 0.9).sum(axis=1) - 1).tolist()

    np.fill_diagonal(dot_products, -np.inf)
    top_k_ids = ids[np.argsort(-dot_products)[:, :20]]
    expected = {
        (query_id, id_)
        for query_id, neighbors in zip(ids, top_k_ids)
        if query_id % 20 == 0
        for id_ in neighbors
    }
    actual = to_multiset(
        result_of(queries.nearest_embeddings).select(["query_id", "vec_id"])
    )
    assert actual.total() == len(expected)
    assert len(expected & set(actual)) >= 0.95 * len(expected)


def test_each_pipeline_stage_produces_expected_output(spark, sample_folder, table):
    docs, texts_by_stage = queries.read_table(spark, sample_folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, sample_folder))
        assert docs.dtypes == input_df.dtypes
        assert to_multiset(docs) <= to_multiset(input_df)
        texts_by_stage[name] = {
            row["doc_id"]: row["text"] for row in collect_records(docs)
        }

    labels = table("labels")
    assert (
        labels["doc_id"].isin(texts_by_stage["quality"]) == labels["quality"]
    ).mean() > 0.99
    assert len(texts_by_stage["language"]) > 0.99 * len(texts_by_stage["quality"])
    groups = brute_force_near_duplicates(texts_by_stage["language"].items(), 80)
    assert set(texts_by_stage["near_duplicates"]) == {
        doc_id for doc_id, _, _, is_kept in groups if is_kept
    }
    assert (
        0.3
        < len(texts_by_stage["mixing"]) / len(texts_by_stage["near_duplicates"])
        < 0.8
    )

    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    )
    expected = [
        (doc_id, reference_tokenizer.encode(text).ids)
        for doc_id, text in texts_by_stage["mixing"].items()
    ]
    tokens = corpus_pipeline.tokenize(spark, docs, sample_folder)
    assert to_multiset(tokens, "doc_id", "ids") == to_multiset(expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_preserves_input_columns(
    spark, sample_folder, name
):
    rows = [(n, text, "en") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a a"),
        (20, "a"),
    ] * 2
    conflicting_columns = (
        "score",
        "predicted",
        "lang_pred",
        "document",
        "kept",
        "domain",
        "rate",
        "copies",
    )
    docs = with_conflicting_columns(documents(spark, rows), *conflicting_columns)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_folder)
    if name == "tokens":
        assert to_multiset(result.drop("ids", "n_tokens")) == to_multiset(
            docs.drop("text")
        )
    else:
        assert result.dtypes == docs.dtypes
        assert Counter() < to_multiset(result) <= to_multiset(docs)


def test_pipeline_resumes_from_failed_stage(
    spark, sample_folder, tmp_path, monkeypatch
):
    started_stages = []

    def make_filter_stage(name: str, condition: str) -> tuple:
        return name, lambda spark, docs, folder: started_stages.append(
            name
        ) or docs.where(condition)

    def run(condition: str) -> dict:
        stages = (
            make_filter_stage("a", "doc_id IN (1, 2, 3)"),
            make_filter_stage("b", condition),
            make_filter_stage("c", "false"),
        )
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_and_save(spark, sample_folder, str(tmp_path))

    with pytest.raises(Exception, match="stopped midway"):
        run("assert_true(doc_id < 3, 'stopped midway') IS NULL")
    assert run("doc_id < 3") == run("false") == {"a": 3, "b": 2, "c": 0}
    assert started_stages == ["a", "b", "b", "c"]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/b"), "doc_id") == to_multiset(
        [(1,), (2,)]
    )


def test_language_filter_drops_texts_in_no_known_language(spark):
    labelled_rows = [(n, generate_text(random.Random(n), 50), "ka") for n in range(20)]
    unlabelled_rows = [
        (20, "kaki muto", None),
        (21, None),
        (22, "12 + 34"),
        (23, "未知の言葉で書かれた文"),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, labelled_rows + unlabelled_rows), ""
    )
    assert set(to_multiset(filtered_df, "doc_id")) == {
        (doc_id,) for doc_id in range(21)
    }


@pytest.mark.parametrize("label", [None, "en"])
def test_language_filter_drops_unknown_latin_script_language_and_keeps_clean_texts(
    spark, table, label
):
    pdf = table("documents").merge(table("labels").query("quality == 1"))
    known_rows = list(
        pdf.query("lang != 'de'")[["doc_id", "text", "lang"]].itertuples(False, None)
    )
    short_rows = [
        (-1 - n, " ".join(text.split()[:4]), None) for n, text, _ in known_rows[:20]
    ]
    german_pdf = pdf.query("lang == 'de' and n_chars > 500").head(10)
    german_rows = [
        (n, text, label) for n, text in zip(german_pdf["doc_id"], german_pdf["text"])
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, known_rows + short_rows + german_rows), ""
    )
    assert len(german_rows) == 10
    assert to_multiset(filtered_df, "doc_id") == to_multiset(
        [row[:1] for row in known_rows + short_rows]
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), tmp_path / f"{name}.parquet")
    futures = run_concurrently(spark, str(tmp_path), [corpus_pipeline.run, *QUERIES])
    assert [future.result().num_rows for future in futures.values()] == [0] * len(
        futures
    )
