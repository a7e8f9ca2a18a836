"""Tests for the queries and the corpus pipeline on the sample tables."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from gridloom.definitions import load_sql_definition
from gridloom.llm import queries
from gridloom.llm.vocabularies import resolve_tokenizer_path
from gridloom.scratch import materialize
from tests.comparison import assert_same_rows, to_pandas
from tests.llm import corpus
from tests.llm.corpus import documents, collect_sorted_rows
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_suffix_dedup import reference_suffix_dedup

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def sample(small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.mark.parametrize(
    "name",
    ["nearest_embeddings", "repeated_words", "similar_documents", "benchmark_matches"],
)
def test_queries_match_sql_definitions(spark, sample_dir, name):
    expected = corpus.run_sql(load_sql_definition(name), sample_dir)
    assert expected.num_rows > 0
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_repeated_bytes_matches_reference(spark, small_dir, sample):
    result = queries.repeated_bytes(spark, small_dir)
    sizes = {row[0]: len(row[1].encode()) for row in sample}
    assert collect_sorted_rows(result, *result.columns) == corpus.sort_rows(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, spans, kept_bytes in reference_suffix_dedup(
            [row[:2] for row in sample], 200
        )
    )


def test_fingerprints_are_unsigned_hex(spark, small_dir, sample):
    actual = collect_sorted_rows(
        queries.near_duplicates(spark, small_dir), "doc_id", "fingerprint"
    )
    assert dict(actual) == {
        row[0]: f"{reference_simhash(row[1]) % 2**64:016x}" for row in sample
    }


def test_token_counts_match_sentencepiece(spark, small_dir, sample):
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    result = queries.document_token_counts(spark, small_dir)
    counts = (
        (row[0], len(row[1].encode()), len(tokenizer.encode(row[1]))) for row in sample
    )
    assert collect_sorted_rows(result, *result.columns) == corpus.sort_rows(
        (*r, r[2] > 4096) for r in counts
    )


def test_token_id_digests_match_reference_tokenizer(spark, small_dir, sample):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    )
    result = queries.token_id_digests(spark, small_dir)
    encoded = (
        (row, tokenizer.encode(row[1], add_special_tokens=False).ids) for row in sample
    )
    assert collect_sorted_rows(result, *result.columns) == corpus.sort_rows(
        (row[0], len(ids), sha256(",".join(map(str, ids))), sha256(row[1]))
        for row, ids in encoded
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = queries.read_documents(spark, sample_dir).select("doc_id", "lang")
    predictions = to_pandas(
        queries.document_languages(spark, sample_dir).join(labels_df, "doc_id")
    )
    evaluated = predictions[predictions.held_out & (predictions.lang_pred != "und")]
    assert 0.2 < predictions.held_out.mean() < 0.3
    assert (evaluated.lang_pred == evaluated.lang).mean() > 0.98


def test_source_mix_is_within_tolerance_of_targets(spark, sample_dir):
    shares = to_pandas(queries.source_mix(spark, sample_dir))
    by_source = shares.groupby("source").agg({"target": "max", "taken": "sum"})
    assert by_source.target.sum() == pytest.approx(1.5 * shares["size"].sum())
    assert (abs(by_source.taken - by_source.target) <= shares["size"].max()).all()
    assert (shares.taken <= 2 * shares["size"]).all()


def test_each_pipeline_stage_takes_effect(spark, sample):
    longest = sorted(sample, key=lambda row: -row[4])[:3]
    reversed_texts = [" ".join(row[1].split()[::-1]) for row in longest]
    # Synthetic rows: texts without letters, a duplicate text, a duplicate row, a shared passage and nulls.
    synthetic_rows = [
        (9001, None, "en", "src0", None),
        (9002, "12 34 ...", "en", "src0", 9),
        (9003, *longest[0][1:]),
        longest[1],
        (
            9004,
            f"{reversed_texts[0][:900]}#{reversed_texts[2][:400]}",
            None,
            None,
            None,
        ),
        (
            None,
            f"{reversed_texts[1][:900]}%{reversed_texts[2][:400]}",
            None,
            None,
            None,
        ),
    ]
    docs_df = documents(spark, sample + synthetic_rows, DOCUMENT_SCHEMA)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, ""))
        )
    identified, deduplicated, trimmed, mixed, encoded = (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id"))
        for result in results
    )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert (
        identified[9001],
        identified[9002],
        identified[9003],
        identified[longest[1][0]],
    ) == (0, 0, 1, 2)
    assert identified.total() > 0.97 * len(sample)
    assert (deduplicated[9003], deduplicated[None], max(deduplicated.values())) == (
        0,
        1,
        1,
    )
    trimmed_rows = collect_sorted_rows(
        results[2].where("doc_id = 9004"), "text", "n_chars"
    )
    assert trimmed_rows == [(f"{reversed_texts[0][:900]}#", 901)]
    assert mixed.keys() <= trimmed.keys() and max(mixed.values()) == 2
    assert encoded == mixed and results[-1].where("NOT decodes_to_text").isEmpty()


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
