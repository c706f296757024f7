import re
from collections import Counter

from duebook.llm.corpus import read_table
from duebook.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
    apply_policy,
    compute_rule_ablations,
    evaluate_rules,
)
from duebook.llm.queries import quality_rule_ablations, quality_verdicts
from duebook.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.plans import get_physical_plan, count_shuffles

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_metrics(text):
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_metrics_match_brute_force_and_clean_documents_pass(
    spark, sample, sample_texts
):
    verdicts_df = quality_verdicts(spark, sample)
    expected = [
        (doc_id, *compute_expected_metrics(text))
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert collect_sorted_rows(verdicts_df, *METRIC_COLUMNS, "base_failed") == [
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in expected
    ]
    labelled_df = verdicts_df.join(read_table(spark, sample, "labels"), "doc_id").where(
        "NOT base_failed"
    )
    assert set(collect_sorted_rows(labelled_df, "quality", "kept")) == {
        (0, False),
        (1, True),
    }
    assert verdicts_df.where("base_failed AND kept").isEmpty()


def test_edge_case_and_long_text_metrics_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "x\n \n \nx\nx \nx"]
    texts += ["a b c " * 40_000, generate_text(0, 90_000)]
    assert collect_sorted_rows(
        evaluate_rules(make_documents_df(spark, texts)), *METRIC_COLUMNS
    ) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_metric_equal_to_threshold_passes(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    over_half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 49)} {generate_text(1, 25)}"
    )
    rule_results_df = evaluate_rules(
        make_documents_df(
            spark,
            [
                generate_text(0, 49),
                generate_text(0, 50),
                half_repeated,
                over_half_repeated,
            ],
        )
    )
    verdicts = collect_sorted_rows(
        apply_policy(rule_results_df, BASE_POLICY), "doc_id", "kept", "policy_version"
    )
    assert verdicts == [(0, False, 1), (1, True, 1), (2, True, 1), (3, False, 1)]


def test_policies_and_ablations_require_only_rule_results(spark):
    clean_text = generate_text(0, 60)
    texts = [
        clean_text,
        clean_text.upper(),
        "SHORT AND LOUD",
        f"{clean_text} {generate_text(0, 15)}",
    ]
    rule_results_df = materialize(evaluate_rules(make_documents_df(spark, texts)))
    passing_ids_by_version = {
        policy.version: collect_sorted_rows(
            apply_policy(rule_results_df, policy).where("kept"), "doc_id"
        )
        for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
    }
    assert passing_ids_by_version == {1: [(0,), (1,), (3,)], 2: [(0,), (3,)], 3: [(0,)]}
    too_short_bit, uppercase_bit, too_long_bit = (
        RULE_BITS[name] for name in ("too_short", "shouting", "too_long")
    )
    assert collect_sorted_rows(
        compute_rule_ablations(
            rule_results_df, QualityPolicy(9, ("too_short", "shouting", "too_long"))
        )
    ) == [
        ("shouting", uppercase_bit, 2, 1, 60, 0, too_short_bit),
        ("too_long", too_long_bit, 0, 0, 0, 0, 0),
        ("too_short", too_short_bit, 1, 0, 0, uppercase_bit, uppercase_bit),
    ]


def test_ablation_matches_policy_with_rule_disabled(spark, sample):
    failure_masks = [
        row[0]
        for row in collect_sorted_rows(quality_verdicts(spark, sample), "failed_bits")
    ]
    num_passing = sum(not mask & STANDARD_POLICY.mask for mask in failure_masks)
    for bit, num_regained in collect_sorted_rows(
        quality_rule_ablations(spark, sample), "bit", "docs_regained"
    ):
        assert (
            sum(not mask & STANDARD_POLICY.mask & ~bit for mask in failure_masks)
            == num_passing + num_regained
        )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = table(spark, "documents", [(None, "two words")] * 2)
    conflicting_df = add_conflicting_columns(
        docs_df, "n_words", "failed_bits", "measured"
    )
    rule_results_df = evaluate_rules(
        conflicting_df, keep=["doc_id", "n_words", "failed_bits", "measured", "kept"]
    )
    verdicts = collect_sorted_rows(
        apply_policy(rule_results_df),
        "doc_id",
        "n_words",
        "failed_bits",
        "measured",
        "kept",
    )
    assert verdicts == [(None, 2, RULE_BITS["too_short"], "clash", False)] * 2
    empty_df = evaluate_rules(make_documents_df(spark, []))
    assert (
        collect_sorted_rows(empty_df)
        == collect_sorted_rows(compute_rule_ablations(empty_df))
        == []
    )


def test_metrics_are_computed_once_without_python_udfs_or_shuffles(spark, sample):
    passing_df = apply_policy(
        evaluate_rules(read_table(spark, sample, "documents"))
    ).where("kept")
    assert count_shuffles(passing_df) == 0 and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(passing_df)
    )
    assert get_physical_plan(passing_df).count("sort_array") == 1
