"""Heuristic quality rules, with failures recorded as a bitmask per document.

The texts are scanned once to evaluate all rules. A policy is just a mask over the failure bits, so
applying a different policy or running a rule ablation does not rescan the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_or,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from duebook.llm.corpus import text_or_empty
from duebook.llm.expressions import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Failure condition of each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "shouting": "100 * n_capitals > 50 * (word_chars - n_non_letters)",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "somewhat_repetitive": "100 * n_repeat_words > 20 * n_words",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. Bump the version whenever a policy changes."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def failures(self) -> Column:
        """Return ``failed_bits`` masked to the rules in this policy."""
        return col("failed_bits").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy(1, ("too_short", "repetitive"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "shouting",
        "mostly_repeated_lines",
    ),
)
STRICT_POLICY = QualityPolicy(
    3,
    (*STANDARD_POLICY.rules, "some_repeated_lines", "somewhat_repetitive", "too_long"),
)


def evaluate_rules(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each row's ``keep`` columns, text metrics and ``failed_bits``, to persist for reuse.

    Words are split on ASCII whitespace and lines on line feeds. ``n_lines`` counts non-blank lines
    and ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts the words
    covered by trigrams that occur more than once.

    Null texts are treated as empty: all metrics are 0 and ``too_short`` fails. Long texts are not
    truncated, and a metric exactly at its threshold passes. Duplicate rows are preserved and empty
    input yields empty output. Output columns overwrite ``keep`` columns of the same name; other
    columns are ignored.
    """
    with_metrics = docs.select(
        struct(*keep).alias("kept"), _text_metrics().alias("measured")
    )
    metric_names = with_metrics.schema["measured"].dataType.names
    passthrough_cols = [
        col("kept")[name].alias(name) for name in keep if name not in metric_names
    ]
    failed_bits = sum(
        when(expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    # Using a generator keeps filter pushdown from duplicating the metric expressions.
    metrics = with_metrics.select(*passthrough_cols, inline(array("measured")))
    return metrics.withColumn("failed_bits", failed_bits.cast("bigint"))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept`` (whether the row passes the policy) and ``policy_version`` to rule results."""
    return rule_results.withColumns(
        {"kept": policy.failures() == 0, "policy_version": lit(policy.version)}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report what each rule in a policy rejects, and what removing the rule would recover.

    ``always_with`` and ``ever_with`` are bitmasks of the other rules failed by all, or by any, of
    the documents that the rule rejects. Empty input yields empty output.
    """
    failure_patterns = rule_results.groupBy(policy.failures().alias("bits")).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(name), lit(RULE_BITS[name])) for name in dict.fromkeys(policy.rules)
    ]
    patterns_by_rule = failure_patterns.select(
        "*", inline(array(*rules)).alias("rule", "bit")
    )
    failed_bits = col("bits")
    rule_bit = col("bit")
    fails_rule = failed_bits.bitwiseAND(rule_bit) != 0
    is_only_failure = failed_bits == rule_bit
    other_failures = when(fails_rule, failed_bits.bitwiseXOR(rule_bit))
    aggregations = {
        "docs_failing": F.sum(when(fails_rule, col("docs"))),
        "docs_regained": F.sum(when(is_only_failure, col("docs"))),
        "words_regained": F.sum(when(is_only_failure, col("words"))),
        "always_with": bit_and(other_failures),
        "ever_with": bit_or(other_failures),
    }
    return patterns_by_rule.groupBy("rule", "bit").agg(
        *(
            zeroifnull(aggregation).alias(name)
            for name, aggregation in aggregations.items()
        )
    )


def _text_metrics() -> Column:
    text = text_or_empty()

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_non_letters": regexp_count(text, lit(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def build_trigram(start: Column) -> Column:
        phrase = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                get(sorted_trigrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (trigram["phrase"] == prev_phrase) | (
                trigram["phrase"] == next_phrase
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        positions = transform(starts, lambda start: array(start, start + 1, start + 2))
        return size(array_distinct(flatten(positions)))

    return let(
        sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram)),
        count_covered_words,
    )
