"""Tests for each query and each pipeline stage in isolation, on synthetic edge cases and empty input."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from gridloom.llm import queries
from gridloom.llm.vocabularies import resolve_tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import documents, sort_rows, collect_sorted_rows
from tests.llm.test_passage_dedup import reference_passage_dedup
from tests.llm.test_queries import DOCUMENT_SCHEMA, sha256
from tests.llm.test_ranked_search import brute_force_search
from tests.llm.test_simhash import reference_simhash, brute_force_cluster_roots
from tests.llm.test_suffix_dedup import reference_suffix_dedup

TEXTS = [*corpus.make_edge_case_texts(), (20, None), (40, "la la"), (60, "...")]
ROWS = [
    (*row, ["xx", None][i % 2], ["a", None, ""][i % 3], None)
    for i, row in enumerate(TEXTS)
]
VECTORS = [
    (0, [1, 0]),
    (1, [2, 0]),
    (2, [3, 0]),
    (3, [1, 1]),
    (4, [0, 0]),
    (5, [1, None]),
]
VECTORS += [(50, None), (100, [math.nan, 1])]
ITEMS = [(1, None), (2, ""), (3, "LA ka"), (3, "LA ka"), (None, TEXTS[3][1])]
PAGES = [(1, None, None), (2, "u", ""), (3, "u", "<p>é🙂"), (3, "u", "<p>é🙂")]

LONG, TEXT = pa.int64(), pa.string()
TABLES = {
    "documents": (
        ROWS,
        dict(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
    ),
    "embeddings": (VECTORS, dict(vec_id=LONG, embedding=pa.list_(pa.float32()))),
    "benchmark": (ITEMS, dict(item_id=LONG, text=TEXT)),
    "pages": (PAGES, dict(page_id=LONG, url=TEXT, html=TEXT)),
}


def write_corpus(output_dir, n_rows=None):
    for name, (rows, column_types) in TABLES.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        for column in corpus.CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("mine", len(rows)))
        pq.write_table(table[:n_rows], output_dir / f"{name}.parquet")
    return str(output_dir)


def has_letter(text):
    return any(map(str.isalpha, text or ""))


def n_words(text):
    return len((text or "").encode().split())


def expected_token_ids():
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in TEXTS
    ]


def expected_neighbours():
    return [(0, 1, 1), (0, 2, 2), (0, 3, 3)]


def expected_sizes():
    totals = Counter()
    for _, text, _, source, _ in ROWS:
        totals[source] += n_words(text)
    return [
        (doc_id, n_words(text), totals[source]) for doc_id, text, _, source, _ in ROWS
    ]


def expected_bytes():
    for doc_id, spans, kept_bytes in reference_suffix_dedup(TEXTS, 200):
        n_removed = sum(span["end"] - span["start"] for span in spans)
        yield doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), sha256(
            kept_bytes
        )


def expected_languages():
    for doc_id, text in TEXTS:
        held_out = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        yield doc_id, held_out, *(("xx", 1.0) if has_letter(text) else ("und", 0.0))


def expected_counts():
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    for doc_id, text in TEXTS:
        n_tokens = len(tokenizer.encode(text or ""))
        yield doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096


def expected_words():
    for doc_id, total_words, _, kept_words in reference_passage_dedup(TEXTS, 50):
        yield doc_id, total_words, total_words - len(kept_words), sha256(
            b" ".join(kept_words)
        )


def expected_digests():
    for (doc_id, text), ids in zip(TEXTS, expected_token_ids(), strict=True):
        yield doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or "")


def expected_groups():
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in TEXTS]
    roots = brute_force_cluster_roots(
        {fingerprint for _, fingerprint in fingerprints}, 3
    )
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other in fingerprints
            if roots[other] == roots[fingerprint] and other_id is not None
        ]
        yield doc_id, f"{fingerprint % 2**64:016x}", min(member_ids, default=None)


def expected_ranks():
    n_matches = sum("la" in (text or "").split() for _, text in TEXTS)
    return [(40, rank + 1) for rank in range(n_matches)]


# Maps each query to a function that produces the expected values of its leading columns.
EXPECTED = {
    queries.nearest_embeddings: expected_neighbours,
    queries.source_mix: expected_sizes,
    queries.repeated_bytes: expected_bytes,
    queries.document_languages: expected_languages,
    queries.document_token_counts: expected_counts,
    queries.repeated_words: expected_words,
    queries.token_id_digests: expected_digests,
    queries.similar_documents: expected_ranks,
    queries.near_duplicates: expected_groups,
    queries.benchmark_matches: lambda: brute_force_search(TEXTS, ITEMS, 10),
    queries.page_texts: lambda: [
        (1, None, "", 0),
        (2, "u", "", 0),
        *[(3, "u", "é🙂", 2)] * 2,
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_handles_edge_cases_and_empty_input(spark, tmp_path_factory, query):
    expected = sort_rows(EXPECTED[query]())
    result = query(spark, write_corpus(tmp_path_factory.mktemp("odd")))
    assert collect_sorted_rows(result, *result.columns[: len(expected[0])]) == expected
    assert (
        query(spark, write_corpus(tmp_path_factory.mktemp("empty"), n_rows=0)).collect()
        == []
    )


def check_languages(result):
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(
        r for r in TEXTS if has_letter(r[1])
    )


def check_near_copies(result):
    roots = brute_force_cluster_roots({reference_simhash(text) for _, text in TEXTS}, 3)
    min_id_by_root = {}
    for doc_id, text in sorted(
        TEXTS, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        min_id_by_root.setdefault(roots[reference_simhash(text)], doc_id)
    actual = [
        (roots[reference_simhash(text)], doc_id)
        for doc_id, text in collect_sorted_rows(result, "doc_id", "text")
    ]
    assert sort_rows(actual) == sort_rows(min_id_by_root.items())


def check_cuts(result):
    deduplicated = reference_suffix_dedup(TEXTS, 200)
    expected = [
        (doc_id, kept_bytes.decode(errors="ignore"))
        for doc_id, spans, kept_bytes in deduplicated
        if kept_bytes or not spans
    ]
    actual = collect_sorted_rows(result, "doc_id", "text")
    assert sort_rows((doc_id, text or "") for doc_id, text in actual) == sort_rows(
        expected
    )
    assert {(1, None), (2, "")} <= set(actual)


def check_mix(result):
    output_counts = Counter(collect_sorted_rows(result, "doc_id", "text"))
    input_counts = Counter(TEXTS)
    assert output_counts and all(
        n_words(row[1]) and n <= 2 * input_counts[row]
        for row, n in output_counts.items()
    )
    output_size, input_size = (
        sum(n_words(text) for _, text in counts.elements())
        for counts in (output_counts, input_counts)
    )
    assert input_size <= output_size <= 1.5 * input_size


def check_encoding(result):
    expected = (
        (row[0], ids, True)
        for row, ids in zip(TEXTS, expected_token_ids(), strict=True)
    )
    assert collect_sorted_rows(result, "doc_id", "ids", "decodes_to_text") == sort_rows(
        expected
    )


CHECKS = (check_languages, check_near_copies, check_cuts, check_mix, check_encoding)
STAGES = [
    (stage, check)
    for (_, stage), check in zip(corpus_pipeline.STAGES, CHECKS, strict=True)
]


@pytest.mark.parametrize(("stage", "check"), STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, stage, check):
    docs_df = documents(spark, ROWS, DOCUMENT_SCHEMA)
    result = stage(spark, docs_df, "")
    check(result)
    if check is not check_encoding:
        assert result.dtypes == docs_df.dtypes
        corpus.assert_preserves_other_columns(result)
    assert stage(spark, documents(spark, [], DOCUMENT_SCHEMA), "").collect() == []
