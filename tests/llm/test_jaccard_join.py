import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duebook.llm import jaccard_join, shingles
from duebook.llm.jaccard_join import drop_near_duplicates, jaccard_components
from duebook.llm.queries import near_duplicate_components
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)


def build_shingle_set(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    return {b" ".join(words[start : start + width]) for start in starts}


def cluster_by_brute_force(texts, width=5, percent=75):
    shingle_sets = [build_shingle_set(text, width) for text in texts]

    def is_similar(left, right):
        min_size, max_size = sorted(map(len, (left, right)))
        if not min_size or 100 * min_size < percent * max_size:
            return False
        overlap = len(left & right)
        return 100 * overlap >= percent * (min_size + max_size - overlap)

    pairs = combinations(range(len(shingle_sets)), 2)
    roots = find_connected_components(
        len(shingle_sets),
        (
            pair
            for pair in pairs
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    component_sizes = Counter(roots)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, component_sizes[root])
        for doc_id, root in enumerate(roots)
    ]


def generate_near_threshold_texts():
    """Generate edit chains, excerpts and texts with a shared prefix, many near the threshold."""
    rng, texts = random.Random(0), []
    for seed in range(20):
        variants = [generate_text(seed, rng.randint(40, 120))]
        for step in range(8):
            parent = rng.choice(variants)
            excerpt = " ".join(
                parent.split()[: int(len(parent.split()) * rng.uniform(0.7, 0.9))]
            )
            edited = replace_random_words(parent, 100 * seed + step, rng.randint(1, 3))
            variants.append(rng.choice([excerpt, edited]))
        texts += variants
    texts += [
        f"{generate_text(99, 60)} {generate_text(200 + n, rng.randint(5, 25))}"
        for n in range(90)
    ]
    rng.shuffle(texts)
    return texts


def test_sample_matches_brute_force(spark, sample, sample_texts):
    expected = cluster_by_brute_force(
        [sample_texts[doc_id] for doc_id in range(len(sample_texts))]
    )
    assert collect_sorted_rows(near_duplicate_components(spark, sample)) == expected


def test_near_threshold_and_edge_case_texts_match_brute_force(spark):
    pair_at_threshold = ["a b c d e f g", "A B\tC d e f g h"]
    long_text = generate_text(77, 60_000)
    short_texts = ["one two", "ONE  two", "one two three", "É", "é", None, ""]
    texts = [
        *pair_at_threshold,
        *generate_near_threshold_texts(),
        *EDGE_CASE_TEXTS,
        *short_texts,
        long_text,
        replace_random_words(long_text, 0, 900),
    ]
    expected = cluster_by_brute_force(texts)
    assert expected[1] == (1, 4, 0, 2) and expected[-1][3] == 2
    assert (
        collect_sorted_rows(jaccard_components(make_documents_df(spark, texts)))
        == expected
    )


def test_matrix_step_finds_all_edges_without_initial_groups(spark, monkeypatch):
    def return_no_groups(sets_df, threshold):
        return sets_df.select(col("key").alias("node"), col("key").alias("root")).limit(
            0
        )

    monkeypatch.setattr(jaccard_join, "_partition", return_no_groups)
    texts = generate_near_threshold_texts()
    assert collect_sorted_rows(
        jaccard_components(make_documents_df(spark, texts))
    ) == cluster_by_brute_force(texts)


def test_custom_parameters_match_brute_force_on_small_vocabulary(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(1, 12))) for _ in range(250)]
    result_df = jaccard_components(
        make_documents_df(spark, texts), shingle_words=2, min_similarity=0.5
    )
    assert collect_sorted_rows(result_df) == cluster_by_brute_force(
        texts, width=2, percent=50
    )


def test_finds_shared_tokens_across_multiple_shards_and_batches(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_SHARD_ENTRIES", 200)
    texts = generate_near_threshold_texts() * 2
    shingle_sets = {frozenset(build_shingle_set(text)) for text in texts}
    token_counts = Counter(
        token for shingle_set in shingle_sets for token in shingle_set
    )
    expected = [
        sum(token_counts[token] > 1 for token in shingle_set)
        for shingle_set in shingle_sets
    ]
    shared_tokens_df = shingles.find_shared_tokens(
        make_documents_df(spark, texts).repartition(7), 5, total_size=2000
    )
    assert collect_sorted_rows(shared_tokens_df.select(F.size("tokens"))) == sorted(
        (size,) for size in expected if size
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = generate_text(0, 100)
    rows = [
        (None, text),
        (9, replace_random_words(text, 0, 1), "en"),
        (9, replace_random_words(text, 0, 1), "en"),
        (9, generate_text(1, 100)),
        (12, text),
        (None, generate_text(2, 100)),
        (3, None),
        (4, None),
    ]
    docs = add_conflicting_columns(
        table(spark, "documents", rows), "size", "component_id", "first", "_id"
    )
    assert collect_sorted_rows(
        jaccard_components(docs), "doc_id", "component_id", "component_size"
    ) == [
        (None, None, 1),
        (None, 9, 4),
        (3, 3, 1),
        (4, 4, 1),
        (9, 9, 1),
        (9, 9, 4),
        (9, 9, 4),
        (12, 9, 4),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_rows = Counter(rows[index][:2] for index in (1, 3, 5, 6, 7))
    assert (
        Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == expected_rows
    )


def test_handles_empty_input(spark):
    assert collect_sorted_rows(jaccard_components(make_documents_df(spark, []))) == []


def test_rejects_zero_min_similarity(spark):
    with pytest.raises(ValueError, match="above 0"):
        jaccard_components(make_documents_df(spark, []), min_similarity=0)
