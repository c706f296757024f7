import random

import pytest

import corpus_pipeline
from duebook.llm import line_dedup
from duebook.llm.corpus import DOCUMENT_FIELDS
from duebook.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)

LEAKED_TEXT = generate_text(900, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = table(spark, "benchmark", [(1, LEAKED_TEXT), (None, None)])
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def rewrap_text(text, words_per_line):
    words = text.split()
    starts = range(0, len(words), words_per_line)
    return "\n".join(
        " ".join(words[start : start + words_per_line]) for start in starts
    )


def test_each_stage_processes_edge_case_rows(spark, folder):
    clean_rows = [
        (n, generate_text(n, 120), "xx", "web", len(generate_text(n, 120)))
        for n in range(20)
    ]
    edge_case_rows = [
        (20, None, "xx"),
        (21, ""),
        (22, generate_text(0, 200, "жа ку ми ро ще фы")),
        (23, generate_text(1, 120)),
        (24, f"{generate_text(24, 120)}\n{generate_text(2, 120)}", None, None, 1),
        (25, rewrap_text(generate_text(3, 120), 17)),
        (26, f"{generate_text(26, 50)} {LEAKED_TEXT}"),
        (27, generate_text(27, 50_000)),
        (28, generate_text(28, 120)),
        (28, generate_text(28, 120)),
        (None, generate_text(29, 120)),
    ]
    docs_df = table(spark, "documents", clean_rows + edge_case_rows)
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        unmatched_rows = collect_sorted_rows(docs_df, "doc_id")
        conflicting_df = add_conflicting_columns(
            docs_df, "rejected", "n_removed", "leaks", "token_ids", "decoded"
        )
        docs_df = materialize(stage(spark, conflicting_df, folder))
        for output_row in collect_sorted_rows(docs_df, "doc_id"):
            unmatched_rows.remove(output_row)
        dropped_ids_by_stage[name] = [doc_id for [doc_id] in unmatched_rows]
        assert docs_df.dtypes == list(DOCUMENT_FIELDS.items()) or name == "byte_bpe"
    assert dropped_ids_by_stage == {
        "language_id": [20, 21, 22],
        "line_dedup": [23],
        "near_duplicates": [25, 28],
        "decontamination": [26],
        "byte_bpe": [],
    }
    assert collect_sorted_rows(docs_df.filter("doc_id <= 24"), *DOCUMENT_FIELDS) == [
        *clean_rows,
        (24, generate_text(24, 120), "xx", None, len(generate_text(24, 120))),
    ]
    assert docs_df.filter("NOT round_trips OR n_tokens = 0").isEmpty()


def test_removes_near_duplicate_with_small_edits_in_several_lines(spark, folder):
    lines = [generate_text(seed, 30) for seed in range(8)]
    edited_lines = lines[:2] + [
        replace_random_words(line, seed, 4) for seed, line in enumerate(lines[2:])
    ]
    docs_df = make_documents_df(spark, map("\n".join, [lines, edited_lines]))
    stages = dict(corpus_pipeline.STAGES)
    for name in ("line_dedup", "near_duplicates"):
        docs_df = materialize(stages[name](spark, docs_df, folder))
    assert collect_sorted_rows(docs_df, "doc_id", "text") == [(0, "\n".join(lines))]


def test_downstream_stages_preserve_null_and_empty_texts(spark, folder):
    docs_df = table(spark, "documents", [(None, None), (1, None), (2, "")])
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert collect_sorted_rows(
            stage(spark, docs_df, folder), *DOCUMENT_FIELDS
        ) == collect_sorted_rows(docs_df)


def test_handles_empty_corpus(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [
        *DOCUMENT_FIELDS,
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert collect_sorted_rows(result_df) == []


def test_lines_sharing_only_a_prefix_are_not_compared_pairwise(spark, monkeypatch):
    """The vocabulary is so small that even a line's rarest words occur in many other lines."""
    rng = random.Random(0)
    vocabulary = generate_text(0, 400).split()
    texts = [
        " ".join([generate_text(1, 30), *rng.sample(vocabulary, 30)])
        for _ in range(300)
    ]
    pair_counts = []
    original_attach = line_dedup.attach_to_pairs

    def count_and_attach(pairs_df, values_df):
        pair_counts.append(pairs_df.count())
        return original_attach(pairs_df, values_df)

    monkeypatch.setattr(line_dedup, "attach_to_pairs", count_and_attach)
    docs_df = make_documents_df(spark, [*texts, replace_random_words(texts[0], 0, 12)])
    deduplicated_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, "")
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(texts)
    )
    assert sum(pair_counts) < len(texts)
