"""Compression-based language identification.

Each language has a raw-content zstandard dictionary of sample text. A text is assigned the language
whose dictionary compresses it best, and is rejected if the runner-up is nearly as good.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from duebook.llm.batches import map_texts, broadcast_model
from duebook.llm.words import normalise_texts

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_COMPRESSION_LEVEL = 5
# Without chunking, a long text would soon back-reference itself rather than the dictionary.
_CHUNK_BYTES = 4096


def train_dictionaries(
    labelled_docs: DataFrame,
    excerpts: int = 256,
    excerpt_chars: int = 400,
    max_languages: int = 300,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from a bounded sample of ``text``, most frequent language first.

    Each language's texts are hashed into ``excerpts`` buckets. Each bucket contributes
    ``excerpt_chars`` characters from the middle of one text, so duplicates are sampled only once.
    Rows with a null language or no letters are ignored. Raises ``ValueError`` if there are more
    than ``max_languages`` languages.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    text_hash = xxhash64("text")
    start = greatest(((length("text") - excerpt_chars) / 2).cast("int"), lit(1))
    excerpt = substring("text", start, excerpt_chars)
    buckets = valid_docs.groupBy("lang", pmod(text_hash, excerpts).alias("slot")).agg(
        min_by(excerpt, text_hash).alias("excerpt"), count("*").alias("texts")
    )
    sample = (
        buckets.orderBy("slot", "lang").limit(max_languages * excerpts + 1).collect()
    )
    excerpts_by_language = defaultdict(list)
    text_counts = Counter()
    for row in sample:
        excerpts_by_language[row["lang"]].append(row["excerpt"])
        text_counts[row["lang"]] += row["texts"]
    if len(excerpts_by_language) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    languages = sorted(
        excerpts_by_language, key=lambda language: (-text_counts[language], language)
    )
    texts = pa.array(
        [" ".join(excerpts_by_language[language]) for language in languages],
        pa.string(),
    )
    return dict(zip(languages, _normalise_texts(texts)))


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, followed by ``lang_pred``, ``score`` and ``rejected``.

    The score is a margin from 0 to 1: the fraction of bytes the best dictionary saves over the
    runner-up, which may be compression with no dictionary. A text scoring below ``min_margin`` is
    rejected but still gets a prediction. Ties go to the earlier dictionary, with score 0.

    Null texts and texts without letters are rejected as ``und`` with score 0, as is every text if
    ``dictionaries`` is empty. Long texts are not truncated. Duplicate rows each get a result, empty
    input returns empty output, and only the ``text`` column affects the prediction.
    """
    broadcast_dictionaries = broadcast_model(docs, dict(dictionaries))
    result_schema = "lang_pred string, score double, rejected boolean"
    return map_texts(
        docs,
        lambda: _LanguageClassifier(broadcast_dictionaries.value, min_margin),
        result_schema,
        keep,
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self._languages = list(dictionaries)
        self._packers = [
            _build_compressor(content) for content in (*dictionaries.values(), None)
        ]
        self._min_margin = min_margin

    def __call__(self, texts: pa.Array) -> list[tuple]:
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        predictions = [
            (
                self._classify(text)
                if has_letter and self._languages
                else (UNDETERMINED, 0.0, True)
            )
            for text, has_letter in zip(_normalise_texts(texts), letter_mask)
        ]
        return list(zip(*predictions))

    def _classify(self, text: bytes) -> tuple[str, float, bool]:
        chunks = [
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self._packers
        ]
        best_index = sizes.index(min(sizes[:-1]))
        best_size = sizes.pop(best_index)
        margin = max(1 - best_size / min(sizes), 0.0)
        return self._languages[best_index], margin, margin < self._min_margin


def _build_compressor(content: bytes | None) -> zstandard.ZstdCompressor:
    dictionary = None
    if content is not None:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Reduce texts to lowercase words, so that casing and markup don't obscure the language."""
    normalised = normalise_texts(texts).cast(pa.binary()).to_pylist()
    return [b" ".join([b"", *text.split(), b""]) for text in normalised]
