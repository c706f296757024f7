import random

import pytest
from pyspark.sql.functions import split, transform, xxhash64

from duebook.llm.edit_candidates import EditThreshold
from duebook.llm.edit_distance import is_within_edit_threshold, encode_words_as_chars
from duebook.sources.tables import create_df_from_rows
from tests.compare import collect_sorted_rows
from tests.llm.corpora import generate_text
from tests.llm.test_line_dedup import edit_distance, apply_random_edits


@pytest.mark.parametrize("percent", [70, 80, 95])
def test_threshold_check_matches_full_edit_distance(spark, percent):
    rng, pairs = random.Random(0), []
    for size in range(1, 75):
        words = generate_text(size, size).split()
        pairs += [
            (words, apply_random_edits(words, rng, size // divisor))
            for divisor in (2, 3, 4, 5, 20)
        ]
        pairs += [
            (words[size // 5 :], words),
            (words, [*words, *["x"] * (size // 4 + size % 2)]),
        ]
    rows = [
        {"number": pair_id, "one": " ".join(left), "other": " ".join(right)}
        for pair_id, (left, right) in enumerate(pairs)
    ]
    pairs_df = create_df_from_rows(
        spark, {"number": "int", "one": "string", "other": "string"}, rows
    )
    for column in ("one", "other"):
        pairs_df = pairs_df.withColumn(
            column, transform(split(column, " "), lambda word: xxhash64(word))
        )
    is_similar = is_within_edit_threshold(
        encode_words_as_chars("one"),
        encode_words_as_chars("other"),
        EditThreshold(percent / 100),
    )
    expected = [
        100 * edit_distance(left, right) <= (100 - percent) * max(len(left), len(right))
        for left, right in pairs
    ]
    assert collect_sorted_rows(
        pairs_df.select("number", is_similar.alias("is_link"))
    ) == list(enumerate(expected))
    assert 50 < sum(expected) < len(pairs) - 50
