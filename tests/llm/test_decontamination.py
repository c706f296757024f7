import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.corpus import read_table
from duebook.llm.decontamination import MAX_BROADCAST_BYTES, find_leaks
from duebook.llm.queries import benchmark_contamination
from duebook.llm.tiling import find_greedy_tiles
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.plans import count_shuffles

HASHES = np.random.default_rng(0).integers(0, 2**64, 3, np.uint64)
SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=25)
BENCHMARK_WORDS = generate_text(1, 40).split()
PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)


def compute_expected_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(doc) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == doc[doc_start : doc_start + length]
                ):
                    item[item_start : item_start + length] = ["taken"] * length
                    doc[doc_start : doc_start + length] = ["used"] * length
                    tiles.append((item_start, doc_start, length))
    return tiles


def get_benchmark_excerpt(start, end):
    return " ".join(BENCHMARK_WORDS[start:end])


def collect_leaks(leaks_df):
    def as_tuple(leak):
        return leak.item_id, leak.coverage, list(map(tuple, leak.tiles))

    rows = leaks_df.orderBy("doc_id").collect()
    return [(row.doc_id, list(map(as_tuple, row.leaks))) for row in rows]


@settings(max_examples=500, deadline=None, database=None)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY, st.integers(1, 4))
def test_tiling_matches_brute_force(item, doc, min_match):
    assert find_greedy_tiles(
        HASHES[item], HASHES[doc], min_match
    ) == compute_expected_tiles(item, doc, min_match)


def test_flags_only_injected_leaks_in_sample(spark, sample, sample_texts):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        normalize(text)
        for [text] in collect_sorted_rows(
            read_table(spark, sample, "benchmark"), "text"
        )
    ]
    docs = {doc_id: normalize(text) for doc_id, text in sorted(sample_texts.items())}
    expected = [
        (doc_id, any(item in doc for item in items)) for doc_id, doc in docs.items()
    ]
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, sample), "doc_id", "contaminated"
        )
        == expected
    )
    assert sum(is_contaminated for _, is_contaminated in expected) > 10


@PARAMETRIZE_JOIN_STRATEGIES
def test_detects_reordered_reformatted_and_partial_passages(spark, limit):
    texts = [
        f"{get_benchmark_excerpt(25, 40)} and then {get_benchmark_excerpt(0, 10)}\n{generate_text(2, 3)} {get_benchmark_excerpt(10, 25)}",
        get_benchmark_excerpt(0, 40).upper().replace(" ", "!! — "),
        get_benchmark_excerpt(5, 25),
        get_benchmark_excerpt(5, 24),
        " ".join([get_benchmark_excerpt(0, 15)] * 5),
        " x ".join(
            get_benchmark_excerpt(start, start + 4) for start in range(0, 40, 4)
        ),
        f"{generate_text(3, 100_000)} {get_benchmark_excerpt(0, 40)}",
        "これは試験です。",
    ]
    benchmark = table(
        spark,
        "benchmark",
        [(1, get_benchmark_excerpt(0, 40)), (2, "試験です、これは"), (3, "は試験です")],
    )
    assert collect_leaks(
        find_leaks(make_documents_df(spark, texts), benchmark, broadcast_bytes=limit)
    ) == [
        (0, [(1, 1.0, [(0, 17, 10), (10, 30, 15), (25, 0, 15)])]),
        (1, [(1, 1.0, [(0, 0, 40)])]),
        (2, [(1, 0.5, [(5, 0, 20)])]),
        (3, []),
        (4, []),
        (5, []),
        (6, [(1, 1.0, [(0, 100_000, 40)])]),
        (7, [(3, 1.0, [(0, 2, 5)])]),
    ]


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_nulls_duplicates_and_conflicting_columns(spark, limit):
    full_text = get_benchmark_excerpt(0, 40)
    rows = [
        (None, full_text),
        (1, full_text),
        (1, full_text),
        *((2, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = add_conflicting_columns(
        table(spark, "documents", rows), "leaks", "item_id", "seed"
    )
    items = [
        (7, full_text),
        (7, full_text),
        (None, full_text),
        (8, None),
        (9, ""),
        (10, "one"),
    ]
    benchmark = add_conflicting_columns(
        table(spark, "benchmark", items), "doc_id", "item"
    )
    expected_leaks = [(None, 1.0, [(0, 0, 40)]), (7, 1.0, [(0, 0, 40)])]
    assert collect_leaks(find_leaks(docs, benchmark, broadcast_bytes=limit)) == [
        (None, expected_leaks),
        (1, expected_leaks),
        (1, expected_leaks),
        *[(2, [])] * len(EDGE_CASE_TEXTS),
    ]


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_empty_tables(spark, limit):
    benchmark, empty_benchmark = (
        table(spark, "benchmark", rows)
        for rows in ([(1, get_benchmark_excerpt(0, 40))], [])
    )
    assert (
        collect_leaks(
            find_leaks(make_documents_df(spark, []), benchmark, broadcast_bytes=limit)
        )
        == []
    )
    docs = make_documents_df(spark, [get_benchmark_excerpt(0, 40)])
    assert collect_leaks(find_leaks(docs, empty_benchmark, broadcast_bytes=limit)) == [
        (0, [])
    ]


def test_small_benchmark_avoids_shuffle(spark, sample):
    tables = (read_table(spark, sample, name) for name in ("documents", "benchmark"))
    assert count_shuffles(find_leaks(*tables)) == 0
