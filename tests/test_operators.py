"""Test the generic operators against brute-force implementations on synthetic, skewed data."""

from collections import defaultdict
from itertools import product
from math import ceil
from random import Random
from string import ascii_lowercase

import pytest

from duebook.operators import fuzzy, ordered
from duebook.operators.asof import as_of_join
from duebook.operators.fuzzy import similar_texts
from duebook.operators.graphs import connected_components, find_roots
from duebook.operators.latest import upsert
from duebook.operators.ranks import select_values_at_ranks
from duebook.operators.salting import find_hot_keys, join_many_to_many, lookup
from duebook.sources.tables import create_df_from_rows
from tests.compare import collect_sorted_rows


def table(spark, columns, rows, data_type="bigint"):
    column_names = columns.split()
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return create_df_from_rows(spark, dict.fromkeys(column_names, data_type), records)


def generate_skewed_rows(num_rows, seed=0):
    """Generate (key, unique position, value) rows with a hot key and some null keys and values."""
    rng = Random(seed)
    keys = [7] * 12 + [None] * 5 + list(range(12))
    positions = rng.sample(range(num_rows), num_rows)
    return [
        (rng.choice(keys), position, rng.choice([None, *range(-5, 20)]))
        for position in positions
    ]


def build_sorted_groups(rows):
    groups = defaultdict(list)
    for key, position, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append((position, value))
    return groups


def get_non_null_values(pairs):
    return [value for _, value in pairs if value is not None]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("count", [0, 3, 300])
def test_running_aggregates(spark, keys, count):
    rows = generate_skewed_rows(count)
    result_df = ordered.with_running(
        table(spark, "key place value", rows),
        keys,
        ["place"],
        count=ordered.count_preceding(),
        before=ordered.sum_preceding("value"),
        after=ordered.sum_following("value"),
        greatest=ordered.max_preceding("value"),
        least=ordered.min_following("value"),
        previous=ordered.previous_row("value"),
    )
    expected = [
        (
            position,
            index,
            sum(get_non_null_values(group[:index])),
            sum(get_non_null_values(group[index + 1 :])),
            max(get_non_null_values(group[:index]), default=None),
            min(get_non_null_values(group[index + 1 :]), default=None),
            {"value": group[index - 1][1]} if index else None,
        )
        for group in build_sorted_groups(
            rows if keys else [(0, *row[1:]) for row in rows]
        ).values()
        for index, (position, _) in enumerate(group)
    ]
    assert collect_sorted_rows(result_df.drop("key", "value")) == sorted(expected)


def test_trailing_values_span_chunk_boundaries(spark):
    rows = generate_skewed_rows(20_000)
    result_df = ordered.add_trailing_values(
        table(spark, "key place value", rows), ["key"], ["place"], "value", 5
    )
    expected = [
        (position, get_non_null_values(group[max(index - 5, 0) : index]))
        for group in build_sorted_groups(rows).values()
        for index, (position, _) in enumerate(group)
    ]
    assert collect_sorted_rows(result_df, "place", "trailing") == sorted(expected)


def test_join_by_position_matches_rows_one_to_one(spark):
    left_rows = generate_skewed_rows(200, seed=1)
    right_rows = generate_skewed_rows(120, seed=2)
    input_dfs = (
        table(spark, "key place value", rows) for rows in (left_rows, right_rows)
    )
    expected = [
        (left_row[0], right_row[0])
        for key, group in build_sorted_groups(left_rows).items()
        for left_row, right_row in zip(
            group, build_sorted_groups(right_rows)[key], strict=False
        )
        if key is not None
    ]
    joined_df = ordered.join_by_position(*input_dfs, ["key"])
    assert collect_sorted_rows(joined_df, "left.place", "right.place") == sorted(
        expected
    )


@pytest.mark.parametrize("small_load_rows", [0, 1000])
def test_upsert_keeps_latest_row_per_key_regardless_of_load_size(
    spark, small_load_rows
):
    existing_rows = [(key, 90, key) for key in range(-5, 9)]
    new_rows = [
        row for row in generate_skewed_rows(100) if row[0] is not None and row[1] != 90
    ] * 2
    input_dfs = (
        table(spark, "key place value", rows) for rows in (existing_rows, new_rows)
    )
    expected = [
        (key, *group[-1])
        for key, group in build_sorted_groups(existing_rows + new_rows).items()
    ]
    assert collect_sorted_rows(
        upsert(*input_dfs, "key", ["place"], small_load_rows)
    ) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_native_join_with_mismatched_key_types(spark, how):
    df = table(spark, "key place value", generate_skewed_rows(200) * 2)
    lookup_df = table(
        spark, "key total", [(key, 1) for key in (None, 0, 1, 1, 7, 99)], "int"
    )
    assert collect_sorted_rows(
        lookup(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_matches_native_join_when_both_sides_are_skewed(spark):
    left_df = table(spark, "key place value", generate_skewed_rows(150, seed=1) * 2)
    right_df = table(
        spark, "key other_place other_value", generate_skewed_rows(60, seed=2)
    )
    salted_df = join_many_to_many(
        left_df, right_df, "key", find_hot_keys(left_df, "key")
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )


def test_select_values_at_ranks(spark):
    rows = generate_skewed_rows(400)
    result_df = select_values_at_ranks(
        table(spark, "key place value", rows),
        ["key"],
        "value",
        third=lambda count: count / 3,
        last=lambda count: count,
    )
    values_by_key = {
        key: sorted(get_non_null_values(group))
        for key, group in build_sorted_groups(rows).items()
    }
    assert set(collect_sorted_rows(result_df)) == {
        (key, len(values), values[ceil(len(values) / 3) - 1], values[-1])
        for key, values in values_by_key.items()
    }


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    rows = generate_skewed_rows(200, seed=1)
    events = generate_skewed_rows(80, seed=2)

    def find_nearest_event(key, time):
        candidates = [
            (event_time, event_id)
            for event_key, event_id, event_time in events
            if None not in (key, time, event_time) and event_key == key
            if (event_time >= time if forward else event_time <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))

    input_dfs = table(spark, "key row time", rows), table(spark, "key event at", events)
    result_df = as_of_join(*input_dfs, "key", "time", "at", forward=forward)
    expected = [(row_id, *find_nearest_event(key, time)) for key, row_id, time in rows]
    assert collect_sorted_rows(result_df, "row", "at", "event") == sorted(expected)


def test_find_roots_handles_trees_long_chains_and_cycles(spark):
    rng = Random(3)
    chain = rng.sample(range(1000, 1300), 300)
    cycle = rng.sample(range(2000, 2037), 37)
    parents = {node: rng.randrange(-20, 200) for node in range(200)}
    parents |= dict(zip(chain, chain[1:], strict=False))
    parents |= dict(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    parents |= {-100: -101, -101: cycle[0], 5000: 5000}

    def find_expected_root(node):
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return min(path[path.index(node) :]) if node in path else node

    result_df = find_roots(table(spark, "node parent", parents.items()))
    assert collect_sorted_rows(result_df) == sorted(
        (node, find_expected_root(node)) for node in parents
    )


def test_connected_components(spark):
    rng = Random(4)
    path = rng.sample(range(1000, 1100), 100)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(100)]
    edges += [
        *zip(path, path[1:], strict=False),
        *((leaf, 9999) for leaf in range(2000, 2050)),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        table(spark, "one other", [*edges, (None, 1), (-1, -1)])
    )
    expected = [(node, min(members)) for node, members in components.items()]
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in expected if node != root
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_similar_texts_finds_all_pairs_within_two_edits(spark, crowd):
    rng = Random(5)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"aé商📦"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    words = [
        "".join(rng.choices("abéè商会📦", k=length)) for length in [*range(14), 40] * 4
    ]
    words += [f"customer{number:03}" for number in range(40)]
    texts = {add_typos(word) for word in words * 3}
    expected = {
        (text, word, distance)
        for text, word in product(texts, words)
        if text and word and (distance := edit_distance(text, word)) <= 2
    }
    input_dfs = (
        table(spark, "text", zip([*values, None]), "string")
        for values in (texts, words)
    )
    assert collect_sorted_rows(similar_texts(*input_dfs, crowd)) == sorted(expected)


@pytest.mark.parametrize("crowd", [0, 1000])
def test_similar_texts_matches_word_after_any_two_edits(spark, crowd):
    def generate_single_edits(text):
        edits = product(range(len(text) + 1), ("", "x"), (0, 1))
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos, inserted, num_deleted in edits
        }

    words = [ascii_lowercase[:length] for length in range(1, 17)]
    expected = {
        (text, word)
        for word in words
        for variant in generate_single_edits(word)
        for text in generate_single_edits(variant)
    }
    input_dfs = (
        table(spark, "text", zip(values), "string")
        for values in (dict(expected), words)
    )
    actual = set(collect_sorted_rows(similar_texts(*input_dfs, crowd), "text", "match"))
    assert {text for text, _ in expected - actual} == {""}


def test_fuzzy_match_skips_signature_search_for_texts_within_one_edit(
    spark, monkeypatch
):
    rng, searched_texts = Random(6), []
    texts, words = (
        {"".join(rng.choices("aé📦", k=rng.randint(1, 7))) for _ in range(count)}
        for count in (200, 40)
    )
    best_matches = {
        text: min((edit_distance(text, word), word) for word in words) for text in texts
    }

    def similar_texts_spy(unmatched_df, dictionary_df):
        searched_texts.extend(text for [text] in collect_sorted_rows(unmatched_df))
        return similar_texts(unmatched_df, dictionary_df)

    monkeypatch.setattr(fuzzy, "similar_texts", similar_texts_spy)
    dictionary_df = table(spark, "text label", zip(words, words), "string")
    matches_df = fuzzy.fuzzy_match_labels(
        table(spark, "text", zip(texts), "string"), dictionary_df
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (text, *best) for text, best in best_matches.items() if best[0] <= 2
    )
    assert searched_texts == sorted(
        text for text in texts if best_matches[text][0] >= 2
    )


def test_fuzzy_match_finds_single_edit_at_any_position_and_word_length(spark):
    words = ["aé商📦efghijk"[:length] for length in range(1, 12)]
    texts = {
        word[:pos] + inserted + word[pos + num_deleted :]
        for word in words
        for pos, inserted, num_deleted in product(
            range(len(word) + 1), ("", "x"), (0, 1)
        )
    }
    best_matches = {
        text: min((edit_distance(text, word), word) for word in words) for text in texts
    }
    dictionary_df = table(spark, "text label", zip(words, words), "string")
    matches_df = fuzzy.fuzzy_match_labels(
        table(spark, "text", zip(texts), "string"), dictionary_df
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (text, *best) for text, best in best_matches.items() if text
    )


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        ([], []),
        (
            [(None, "A"), ("", "B"), ("b", "D"), ("ac", "C"), ("ad", None)],
            [("a", 1, "C")],
        ),
    ],
)
def test_fuzzy_match_skips_null_and_empty_texts_and_deduplicates(
    spark, entries, expected
):
    texts_df = table(spark, "text", zip(["a", "a", "", None, "unrelated"]), "string")
    matches_df = fuzzy.fuzzy_match_labels(
        texts_df, table(spark, "text label", entries, "string")
    )
    assert collect_sorted_rows(matches_df) == expected
