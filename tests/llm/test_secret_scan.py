"""All credentials in this module are fake test data."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from duebook.llm.trigrams import (
    build_trigram_query,
)
from tests.llm.corpora import table

REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)", "é"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "*", "{2}", "{1,4}"])).map(
            "(?i:%s)%s".__mod__
        ),
    ),
    max_leaves=8,
)


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    REGEX_STRATEGY,
    st.lists(st.lists(st.sampled_from(["abc", "cab", *"aAbBcé "]), max_size=6)),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, text)
        for text in map("".join, texts)
        if re.search(pattern, text)
    )
