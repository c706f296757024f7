import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    raise_error,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from duebook.llm.edit_candidates import EditThreshold, build_candidate_buckets
from duebook.llm.line_dedup import deduplicate_lines
from duebook.llm.simhash import MAX_SHORT_TEXT_WORDS, SimHash
from duebook.sources import scratch
from duebook.sources.folders import Folder, OwnFolder
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    find_connected_components,
    make_documents_df,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)


def compute_signatures(spark, lines, simhash, few_words=False):
    words_df = make_documents_df(spark, lines).withColumn("words", split("text", " "))
    blocks = [
        block
        for _, _, block in collect_sorted_rows(
            simhash.sign(words_df, "doc_id", "words", few_words)
        )
    ]
    return [
        blocks[start : start + simhash.blocks]
        for start in range(0, len(blocks), simhash.blocks)
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("few_words", "most"),
    [(True, MAX_SHORT_TEXT_WORDS), (False, 3 * MAX_SHORT_TEXT_WORDS)],
)
def test_simhash_bits_are_majority_vote_of_distinct_word_hashes(spark, few_words, most):
    lines = [
        "one",
        "tie vote",
        "a a a a b c",
        generate_text(0, 700),
        " ".join(map(str, range(most))),
    ]
    words_df = make_documents_df(spark, lines).select(
        "doc_id", explode(split("text", " ")).alias("word")
    )
    hash_cols = [xxhash64(xxhash64("word").bitwiseXOR(part)) for part in range(2)]
    hash_rows = collect_sorted_rows(words_df.distinct().select("doc_id", *hash_cols))
    for doc_id, blocks in enumerate(
        compute_signatures(spark, lines, SimHash(blocks=3), few_words)
    ):
        majority_bits = [
            int(2 * sum(word_hash >> bit & 1 for word_hash in hashes) > len(hashes))
            for hashes in zip(*(row[1:] for row in hash_rows if row[0] == doc_id))
            for bit in reversed(range(64))
        ]
        assert [
            int(bit) for block in blocks for bit in f"{block:032b}"
        ] == majority_bits[:96]


def test_most_single_word_edits_share_a_block_and_unrelated_lines_do_not(spark):
    lines = [generate_text(seed, 50) for seed in range(300)]
    signatures = compute_signatures(
        spark, lines + [replace_random_words(line, 0, 1) for line in lines], SimHash()
    )
    buckets = [set(enumerate(blocks)) for blocks in signatures]
    assert sum(bool(buckets[i] & buckets[i + 300]) for i in range(300)) > 0.7 * 300
    assert not any(left & right for left, right in combinations(buckets[:300], 2))


def test_clusters_match_brute_force_despite_bucket_collisions(spark):
    """Four-bit blocks make unrelated lines collide, so comparing with bucket leaders rarely suffices."""
    rng, lines = random.Random(0), []
    for seed in range(25):
        variants = [generate_text(seed, rng.choice([5, 10, 20]))]
        for step in range(rng.randint(0, 9)):
            variants.append(
                replace_random_words(
                    rng.choice(variants), 100 * seed + step, rng.randint(1, 3)
                )
            )
        lines += variants
    rng.shuffle(lines)
    simhash = SimHash(blocks=3, block_bits=4)
    words = [line.split() for line in lines]
    edges = (
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if 5 * edit_distance(words[i], words[j]) <= max(len(words[i]), len(words[j]))
    )
    roots = find_connected_components(len(lines), edges)
    deduplicated_df = deduplicate_lines(
        make_documents_df(spark, lines), simhash=simhash
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (doc_id, line if roots[doc_id] == doc_id else "")
        for doc_id, line in enumerate(lines)
    ]
    assert 30 < len(set(roots)) < len(lines) - 30


def apply_random_edits(words, rng, num_edits):
    """Replace, insert and delete words at random."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_deleted] = [f"new{rng.getrandbits(32)}"] * num_inserted
    return words


def test_default_settings_find_all_pairs_at_threshold(spark):
    """Edits are spaced to alter as many segments as possible, and many lines share a prefix."""
    rng, lines = random.Random(0), []
    for size in [*range(3, 42), 50, 64]:
        words = generate_text(size, size).split()
        lines += [
            words,
            [f"x{size}" if i % 5 == 4 else word for i, word in enumerate(words)],
        ]
        words = generate_text(100 + size, size).split()
        lines += [words, [word for i, word in enumerate(words) if i % 5 != 2]]
        words = generate_text(200 + size, size).split()
        lines += [
            words,
            *(apply_random_edits(words, rng, size // 5 + extra) for extra in (0, 2)),
        ]
    for seed in range(60):
        words = f"{generate_text(300, 12)} {generate_text(400 + seed, 8)}".split()
        lines += [
            words,
            [*words[:12], *(["y"] * 4), *words[16:]],
            apply_random_edits(words, rng, 4),
        ]
    rng.shuffle(lines)
    edges = (
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if set(lines[i]) & set(lines[j])
        and 5 * edit_distance(lines[i], lines[j]) <= max(len(lines[i]), len(lines[j]))
    )
    roots = find_connected_components(len(lines), edges)
    deduplicated_df = deduplicate_lines(make_documents_df(spark, map(" ".join, lines)))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "n_removed") == [
        (doc_id, int(root != doc_id)) for doc_id, root in enumerate(roots)
    ]
    assert 150 < len(set(roots)) < len(lines) - 150


def test_handles_edge_case_rows_and_many_near_duplicates(spark):
    long_line = generate_text(1, 90_000)
    boilerplate = generate_text(2, 400)
    near_duplicates = [
        (
            100 + n,
            f"{replace_random_words(boilerplate, n, 1)}\n{generate_text(100 + n, 8)}",
        )
        for n in range(100)
    ]
    rows = [
        (None, "All rights reserved.\nonly here"),
        (1, "First line\n\n---\nall  RIGHTS, reserved!\r\nfirst line.\n---\n"),
        (2, "twice\nFirst line"),
        (2, "twice\nFirst line"),
        (3, None),
        (4, ""),
        (5, f"{long_line}\n{boilerplate}"),
        (6, long_line.upper()),
        *near_duplicates,
    ]
    docs_df = add_conflicting_columns(
        table(spark, "documents", rows), "removed", "n_lines", "raw"
    )
    assert collect_sorted_rows(
        deduplicate_lines(docs_df, keep=["doc_id", "n_lines", "removed"])
    ) == [
        (doc_id, "clash", *result)
        for doc_id, *result in [
            (None, "only here", 2, 1),
            (1, "First line\n\n---\nall  RIGHTS, reserved!\r\n---\n", 7, 1),
            (2, "twice", 2, 1),
            (2, "twice", 2, 1),
            (3, None, 0, 0),
            (4, "", 1, 0),
            (5, f"{long_line}\n{boilerplate}", 2, 0),
            (6, "", 1, 1),
            *(
                (doc_id, generate_text(doc_id, 8), 2, 1)
                for doc_id, _ in near_duplicates
            ),
        ]
    ]


def test_scratch_tables_never_store_texts_twice(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    vocabulary = [rng.randbytes(100).hex() for _ in range(20_000)]
    texts = [" ".join(rng.choices(vocabulary, k=50)) for _ in range(200)]
    folder = Folder(spark, str(tmp_path))
    original_remove = OwnFolder.remove
    sizes = []

    def record_size_and_remove(table_folder):
        sizes.append(folder.size())
        original_remove(table_folder)

    monkeypatch.setattr(scratch, "shared_folder", lambda _: folder)
    monkeypatch.setattr(OwnFolder, "remove", record_size_and_remove)
    deduplicated_df = deduplicate_lines(make_documents_df(spark, texts))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(texts)
    )
    assert 0 < max(sizes) < sum(map(len, texts))


def test_long_near_duplicates_are_matched_without_full_levenshtein(spark, monkeypatch):
    original_call_function = call_function

    def call_with_length_guard(name, text, *args):
        if name == "levenshtein":
            text = when(F.length(text) < 100, text).otherwise(
                raise_error("aligned whole")
            )
        return original_call_function(name, text, *args)

    monkeypatch.setattr(F, "call_function", call_with_length_guard)
    first = generate_text(0, 1000)
    second = generate_text(1, 1000)
    docs_df = make_documents_df(
        spark, [first, replace_random_words(first, 0, 200), second, f"one {second}"]
    )
    assert collect_sorted_rows(
        deduplicate_lines(docs_df), "doc_id", "n_removed"
    ) == list(enumerate([0, 1, 0, 1]))


def test_singleton_ngrams_are_only_counted(spark, monkeypatch):
    original_min, guarded_cols = F.min, []

    def min_with_singleton_guard(column):
        if isinstance(column, str) and column == "line":
            column = when(col("line") < 2, col("line")).otherwise(
                raise_error("lone run")
            )
            guarded_cols.append(column)
        return original_min(column)

    monkeypatch.setattr(F, "min", min_with_singleton_guard)
    threshold = EditThreshold(0.8)
    docs_df = make_documents_df(
        spark,
        [
            replace_random_words(generate_text(0, 30), 0, 3),
            *(generate_text(seed, 30) for seed in range(5)),
        ],
    )
    word_hashes = transform(split("text", " "), lambda word: xxhash64(word))
    lines_df = docs_df.select(
        "doc_id", word_hashes, threshold.widths(F.size(word_hashes))
    )
    buckets_df = build_candidate_buckets(
        lines_df.toDF("line", "words", "widths"), threshold
    )
    assert collect_sorted_rows(buckets_df, "line") == [(0,), (1,)]
    assert guarded_cols


@pytest.mark.parametrize("percent", [30, 75, 76, 80, 90, 99, 100])
def test_segment_widths_cover_all_lengths_within_threshold(spark, percent):
    def expected_widths(size):
        candidate_lengths = range(size, size * 100 // percent + 1)
        max_edits = {
            length: length * (100 - percent) // 100 for length in candidate_lengths
        }
        return sorted(
            {
                min(length // (edits + 1), 4)
                for length, edits in max_edits.items()
                if edits
            }
        )

    widths_col = EditThreshold(percent / 100).widths(col("id").cast("int"))
    actual = spark.range(1, 300).select("id", sort_array(widths_col)).collect()
    assert dict(actual) == {size: expected_widths(size) for size in range(1, 300)}


def test_handles_empty_input(spark):
    assert collect_sorted_rows(deduplicate_lines(make_documents_df(spark, []))) == []


def test_rejects_blocks_wider_than_64_bits():
    with pytest.raises(ValueError, match="block"):
        SimHash(block_bits=65)
