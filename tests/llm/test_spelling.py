"""Test spelling variant grouping against brute-force edit enumeration. All words are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm import spelling
from gridloom.llm.grams import LONGEST, GramDictionary, GramIndex, to_code_point_matrix
from gridloom.llm.spelling import (
    find_frequent_grams,
    group_spelling_variants,
    extract_latin_words,
)
from gridloom.scratch import materialize
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_texts,
    collect_sorted_rows,
)

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def find_near_words(words) -> dict[str, set[str]]:
    replacements = {"", *"".join(words)}
    neighbors = {word: set() for word in words}
    for word in words:
        edits = (
            word[:i] + char + word[i + 1 :]
            for i in range(len(word))
            for char in replacements
        )
        for other in neighbors.keys() & set(edits) - {word}:
            neighbors[word].add(other)
            neighbors[other].add(word)
    return neighbors


def brute_force_spelling_groups(tokens, min_length=7, min_count=2, min_ratio=10):
    counts = {
        w: c
        for w, c in Counter(tokens).items()
        if w and len(w) >= min_length and c >= min_count
    }
    neighbors, forms = find_near_words(counts), {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = (
            best if best and counts[best] >= min_ratio * counts[word] else None
        )

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return sort_rows(
        (w, forms[w], find_root(w), counts[w], len(neighbors[w]), counts.get(forms[w]))
        for w in counts
    )


def run_spelling_grouping(spark, tokens, **options):
    words_df = documents(spark, [(word,) for word in tokens], "word string")
    return collect_sorted_rows(group_spelling_variants(words_df, **options), *COLUMNS)


def build_single_cell_index(words, word_length, frequent_grams):
    cells = np.zeros(len(words), np.int64)
    zones = np.ones((len(words), word_length + 1), bool)
    return (
        GramIndex(
            pa.array(words, pa.string()),
            word_length,
            cells,
            GramDictionary(frequent_grams),
        ),
        zones,
    )


@given(
    st.data(),
    st.integers(1, 7),
    st.sets(st.text("\0ab", min_size=2, max_size=LONGEST - 1)),
)
@settings(deadline=None, max_examples=200, database=None)
def test_finds_all_near_pairs_with_any_gram_dictionary(
    data, word_length, frequent_grams
):
    words = list(
        data.draw(
            st.sets(
                st.text("\0ab", min_size=word_length, max_size=word_length + 1),
                min_size=1,
            )
        )
    )
    index, zones = build_single_cell_index(words, word_length, frequent_grams)
    actual = [
        {words[a], words[b]}
        for pairs in index.near_pairs(zones)
        for a, b in zip(*pairs)
    ]
    neighbors = find_near_words(words)
    expected = {
        frozenset([a, b]) for a in words for b in neighbors[a] if len(a) == word_length
    }
    assert len(actual) == len(expected) and set(map(frozenset, actual)) == expected


def test_frequent_substrings_extend_grams_and_adjust_bounds(spark):
    words_df = spark.createDataFrame(
        [(f"ation{suffix}",) for suffix in "bcd"], "word string"
    )
    frequent_grams = find_frequent_grams(words_df)
    assert {"at", "ati", "atio", "on"} <= set(frequent_grams) and not {
        "nb",
        "onb",
    } & set(frequent_grams)

    _, gram_lengths = GramDictionary(frequent_grams).decompose(
        to_code_point_matrix(pa.array(["ationxyz"]), 8)
    )
    assert gram_lengths[0, LONGEST - 1 : LONGEST + 7].tolist() == [
        5,
        5,
        4,
        3,
        2,
        2,
        2,
        2,
    ]
    assert build_single_cell_index(["ationxyz"], 8, frequent_grams)[0].affected[
        0, 4:8
    ].tolist() == [5, 5, 2, 2]


def test_count_filter_prunes_most_candidate_pairs():
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("abcde", k=rng.randint(7, 8))) for _ in range(5000)}
    )
    frequent_grams = [
        a + b + c for a in "abcde" for b in "abcde" for c in ["", "a", "b"]
    ]
    index, zones = build_single_cell_index(words, 7, frequent_grams)
    n_candidates = sum(len(pairs[0]) for pairs in index.candidates(zones))
    n_near_pairs = sum(len(pairs[0]) for pairs in index.near_pairs(zones))
    assert 1000 < n_near_pairs <= n_candidates < 0.005 * math.comb(len(words), 2)


def test_dense_vocabulary_with_oversized_cells_matches_brute_force(spark):
    rng = random.Random(1)
    stems = ["".join(rng.choices("aé🙂", k=rng.randint(1, 7))) for _ in range(1500)]
    tokens = [word for stem in stems for word in (stem, f"same start {stem}")]
    options = {"min_length": 1, "min_count": 1, "min_ratio": 2}
    expected = brute_force_spelling_groups(tokens, **options)
    assert any(form and form != root for _, form, root, *_ in expected)
    assert (
        run_spelling_grouping(spark, tokens, max_cell_words=12, **options) == expected
    )


def test_common_prefix_does_not_skew_cell_sizes(spark):
    words_df = spark.range(20_000).selectExpr(
        "concat('a common start ', 100000 + id) word", "2 n"
    )
    cell_sizes_df = (
        spelling._assign_cells(words_df, 500, materialize).groupBy("cell").count()
    )
    assert cell_sizes_df.filter("count > 500").isEmpty()


def test_handles_variant_chains_ties_and_thresholds(spark):
    counts = {"abcdefghijk"[: 7 + step]: 2 * 10**step for step in range(5)} | {
        None: 5,
        "": 5,
    }
    counts |= {"zzzzzzz": 2, "zzzzzzé": 20, "zzzzzzy": 20, "zzzzzzx": 1, "zzzzzz": 99}
    counts |= {
        "qqqqqqq": 2,
        "qqqqqqqq": 19,
        "w" * 30_000: 20,
        "w" * 15_000 + "v" + "w" * 15_000: 2,
    }
    actual = {
        row[0]: row[1:]
        for row in run_spelling_grouping(spark, Counter(counts).elements())
    }
    assert actual["abcdefg"] == ("abcdefgh", "abcdefghijk", 2, 1, 20)
    assert actual["zzzzzzz"] == ("zzzzzzy", "zzzzzzy", 2, 2, 20)
    assert actual["qqqqqqq"] == (None, "qqqqqqq", 2, 1, None)
    assert actual[list(counts)[-1]][0] == "w" * 30_000 and len(actual) == 12


def test_edge_case_documents_match_brute_force(spark):
    rows = [*make_edge_case_texts(), (20, "ÉCOLIERS Écoliers écoliers×2 ÉcoliersĀ")]
    lowercased = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "") for _, text in rows
    )
    tokens = [word for text in lowercased for word in re.findall("[a-zÀ-ÿ]+", text)]
    actual = collect_sorted_rows(
        group_spelling_variants(extract_latin_words(documents(spark, rows))), *COLUMNS
    )
    assert actual == brute_force_spelling_groups(tokens)
    assert ("Écoliers", None, "Écoliers", 3, 0, None) in actual


def test_accepts_empty_input_and_rejects_invalid_min_ratio(spark):
    assert run_spelling_grouping(spark, []) == []
    with pytest.raises(ValueError, match="min_ratio"):
        run_spelling_grouping(spark, [], min_ratio=1)
