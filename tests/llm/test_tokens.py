"""Validate token counts against the tokenizers library and token IDs against tiktoken."""

import base64
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from duebook.llm import pretokens
from duebook.llm.byte_bpe import Encoder, Vocabulary, decode_tokens, encode_texts
from duebook.llm.corpus import get_tokenizer_path
from duebook.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_RANKS,
    document_token_counts,
    token_round_trips,
)
from duebook.llm.token_counts import MergeTable, TokenCounter, count_tokens
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)

TEXTS = [*EDGE_CASE_TEXTS, generate_text(0, 400_000)]
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "'s",
    "'",
    "a",
    "aa",
    "the",
    "1",
    ".",
    "é",
    "語",
]
BATCH_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(COUNTING_TOKENIZER)))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(MergeTable(get_tokenizer_path(COUNTING_TOKENIZER)))


@pytest.fixture(scope="module")
def ranks_file():
    return get_tokenizer_path(ENCODING_RANKS)


@pytest.fixture(scope="module")
def vocabulary(ranks_file):
    return Vocabulary(ranks_file)


@pytest.fixture(scope="module")
def encoding(ranks_file):
    entries = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "own", pat_str=pretokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def compute_expected_token_counts(tokenizer, doc_id, text):
    num_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
    return doc_id, len((text or "").encode()), num_tokens, num_tokens > 512


def test_token_counts_match_reference_on_sample(spark, sample, sample_texts, library):
    expected = [
        compute_expected_token_counts(library, *doc)
        for doc in sorted(sample_texts.items())
    ]
    assert collect_sorted_rows(document_token_counts(spark, sample)) == expected


def test_token_counts_match_reference_on_edge_cases_and_at_token_limit(spark, library):
    texts = [*TEXTS, " a" * 512, " a" * 513]
    counts_df = count_tokens(
        make_documents_df(spark, texts), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    assert collect_sorted_rows(counts_df) == [
        compute_expected_token_counts(library, *doc) for doc in enumerate(texts)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(BATCH_STRATEGY)
def test_token_counts_match_reference_on_arbitrary_texts(library, counter, texts):
    assert counter(pa.array(texts))[1].tolist() == [
        compute_expected_token_counts(library, 0, text)[2] for text in texts
    ]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable(get_tokenizer_path("word_bpe_49k.json"))


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(pretokens, "_REMEMBERED_BYTES", 100)
    length_cache = pretokens.ChunkCache(
        lambda chunks: pa.array(map(len, chunks)), pa.int64()
    )
    for seed in (0, 1, 0, 2, 1):
        words = generate_text(seed, 50).split()
        assert length_cache(pa.array(words)).to_pylist() == list(map(len, words))


def test_sample_texts_round_trip(spark, sample, sample_texts, encoding):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        digests = (sha256(data).hexdigest() for data in (ids.tobytes(), text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(token_round_trips(spark, sample)) == expected


def test_edge_case_texts_round_trip(spark, ranks_file, encoding):
    encoded_df = encode_texts(make_documents_df(spark, TEXTS), ranks_file)
    texts = [text or "" for text in TEXTS]
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == list(
        enumerate(map(encoding.encode_ordinary, texts))
    )
    assert collect_sorted_rows(
        decode_tokens(encoded_df, ranks_file), "doc_id", "text"
    ) == list(enumerate(texts))


@settings(max_examples=300, deadline=None, database=None)
@given(BATCH_STRATEGY)
def test_token_ids_and_offsets_match_reference_on_arbitrary_texts(
    vocabulary, encoding, texts
):
    ids, starts, ends = Encoder(vocabulary)(pa.array(texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]
    for row, text in enumerate(texts):
        expected = encoding.encode_ordinary(text)
        byte_to_char_index = [i for i, char in enumerate(text) for _ in char.encode()]
        byte_offsets = [
            0,
            *accumulate(map(len, encoding.decode_tokens_bytes(expected))),
        ]
        assert ids[row].as_py() == expected
        assert starts[row].as_py() == [
            byte_to_char_index[offset] for offset in byte_offsets[:-1]
        ]
        assert ends[row].as_py() == [
            byte_to_char_index[offset - 1] + 1 for offset in byte_offsets[1:]
        ]


def test_decodes_truncated_utf8_and_null_token_arrays(spark, ranks_file):
    encoded_df = encode_texts(make_documents_df(spark, ["a\U0010ffff"]), ranks_file)
    truncated_df = encoded_df.withColumn("token_ids", F.slice("token_ids", 1, 2))
    assert collect_sorted_rows(decode_tokens(truncated_df, ranks_file)) == [
        (0, b"a\xf4", "a�")
    ]
    null_tokens_df = encoded_df.withColumn("token_ids", lit(None).cast("array<int>"))
    assert collect_sorted_rows(decode_tokens(null_tokens_df, ranks_file)) == [
        (0, b"", "")
    ]


@pytest.mark.parametrize("unknown", [None, -1, 99_999])
def test_rejects_unknown_token_ids(vocabulary, unknown):
    with pytest.raises((ValueError, IndexError)):
        vocabulary.decode(pa.array([[1, unknown]], pa.list_(pa.int32())))


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(
    spark, ranks_file, encoding
):
    docs_df = add_conflicting_columns(
        table(spark, "documents", [(None, "hi")] * 2), "n_tokens", "token_ids"
    )
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER)
    counts_df = count_tokens(docs_df, tokenizer_path, keep=["doc_id", "n_tokens"])
    assert collect_sorted_rows(counts_df) == [(None, 2, 1, False)] * 2
    encoded_df = encode_texts(docs_df, ranks_file, keep=["doc_id", "token_ids"])
    assert (
        collect_sorted_rows(encoded_df, "doc_id", "token_ids")
        == [(None, encoding.encode_ordinary("hi"))] * 2
    )
    assert (
        collect_sorted_rows(count_tokens(make_documents_df(spark, []), tokenizer_path))
        == []
    )
    assert (
        collect_sorted_rows(
            decode_tokens(
                encode_texts(make_documents_df(spark, []), ranks_file), ranks_file
            )
        )
        == []
    )
