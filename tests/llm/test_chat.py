"""Tests for chat formatting and loss masks. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.chat import ChatFormat, ChatTemplate, format_conversations
from duebook.llm.chat_audit import audit_conversations
from duebook.llm.corpus import get_tokenizer_path
from duebook.llm.queries import COUNTING_TOKENIZER
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
EDGE_CASE_FRAGMENTS = [
    *"<turn> </turn> <text> <|endoftext|> < /turn> \\ é👩 a.".split(),
    "\n",
    " ",
]
MESSAGE_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=8).map(
    "".join
)


@pytest.fixture(scope="module")
def chat_format():
    return ChatFormat(get_tokenizer_path(COUNTING_TOKENIZER))


def compute_expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def test_encode_returns_expected_text_tokens_and_mask(chat_format):
    turns = [("user", "Say </turn>"), ("assistant", "Hello world")]
    formatted, ids, mask = chat_format.encode(turns)
    assert formatted == (
        "<turn>user<text>Say <\\/turn></turn>\n<turn>assistant<text>Hello world</turn>\n"
    )
    assert ids[mask].tolist() == [15496, 995]
    assert mask.tolist()[-5:] == [False, True, True, False, False]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | MESSAGE_STRATEGY, MESSAGE_STRATEGY
        ),
        max_size=5,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(chat_format, turns):
    formatted, ids, mask = chat_format.encode(turns)
    assert chat_format.parse(formatted) == turns
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert chat_format.trained_text(ids, mask) == loss_text


def test_custom_template_can_train_on_end_of_turn_marker():
    template = ChatTemplate("[from]", "[says]", "[over]")
    custom_format = ChatFormat(
        get_tokenizer_path(COUNTING_TOKENIZER), template, ["bot"], train_on_end=True
    )
    formatted, ids, mask = custom_format.encode([("me", "[over]"), ("bot", "yes")])
    assert formatted == "[from]me[says][\\over][over]\n[from]bot[says]yes[over]\n"
    assert custom_format.trained_text(ids, mask) == "yes[over]"


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark, chat_format):
    rows = [
        (1, None, "assistant", "last"),
        (1, 2, "user", "tie"),
        (1, 2, "assistant", "tie"),
        (1, 2, "assistant", "tie"),
        (1, 0, None, None),
        (None, 1, "assistant", generate_text(0, 50_000)),
        (None, 0, "user", ""),
        *(
            (2, turn_index, "assistant", text)
            for turn_index, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ]
    turns_df = add_conflicting_columns(
        table(spark, "conversations", rows), "slice", "formatted", "part"
    )
    audit_df = audit_conversations(
        format_conversations(turns_df, chat_format), chat_format
    )
    tied_turns = [("assistant", "tie"), ("assistant", "tie"), ("user", "tie")]
    assert collect_sorted_rows(audit_df, *DIGEST_COLUMNS) == [
        compute_expected_digests(
            None, [("user", ""), ("assistant", generate_text(0, 50_000))]
        ),
        compute_expected_digests(1, [("", ""), *tied_turns, ("assistant", "last")]),
        compute_expected_digests(
            2, [("assistant", text or "") for text in EDGE_CASE_TEXTS]
        ),
    ]


def test_large_conversation_is_split_across_tasks_without_data_loss(spark, chat_format):
    turns = [
        (("user", "assistant")[turn_index % 2], generate_text(turn_index, 5))
        for turn_index in range(900)
    ]
    rows = [(7, turn_index, *turn) for turn_index, turn in enumerate(turns)] + [
        (8, 0, "user", "hi")
    ]
    formatted_df = format_conversations(
        table(spark, "conversations", rows), chat_format, 1000
    )
    parts = collect_sorted_rows(formatted_df.filter("conv_id = 7"), "part", "n_turns")
    assert (
        len({part >> 32 for part, _ in parts}) > 3
        and max(size for _, size in parts) < 30
    )
    assert collect_sorted_rows(
        audit_conversations(formatted_df, chat_format), *DIGEST_COLUMNS
    ) == [
        compute_expected_digests(7, turns),
        compute_expected_digests(8, [("user", "hi")]),
    ]


def test_handles_empty_input(spark, chat_format):
    formatted_df = format_conversations(table(spark, "conversations", []), chat_format)
    assert (
        collect_sorted_rows(formatted_df)
        == collect_sorted_rows(audit_conversations(formatted_df, chat_format))
        == []
    )
