"""Trigram inverted index, and translation of regular expressions into queries against it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012).
"""

import re
import warnings
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode_outer,
    expr,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    shiftright,
    struct,
    substring,
    zeroifnull,
)

# Stop expanding a subpattern into its exact matching strings once there would be more than this.
_MAX_EXACT_STRINGS = 8
# Constructs that Java's regex engine interprets differently from Python's parser.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\\v|\[\^?(\\.|[^\]\\])*\[")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR over trigrams and nested queries."""

    needs_all: bool
    terms: tuple["str | TrigramQuery", ...]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def evaluate(self, get_bitmap: Callable[[str], Column]) -> Column:
        """Combine the trigram bitmaps returned by ``get_bitmap`` using bitwise AND and OR."""
        bitmaps = [
            get_bitmap(term) if isinstance(term, str) else term.evaluate(get_bitmap)
            for term in self.terms
        ]
        if self.needs_all:
            return reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), bitmaps, lit(-1))
        return reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), bitmaps, lit(0))


MATCH_ALL = TrigramQuery(needs_all=True, terms=())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query for the lowercase trigrams that any text matching the pattern must contain.

    Returns ``MATCH_ALL`` if no trigram is required or the pattern uses Java-only syntax.
    """
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            return _to_trigram_query(_analyse_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def document_block_id() -> Column:
    """Return the document's block id. Each block of 64 ids shares a bitmap; null ids count as 0."""
    return shiftright(zeroifnull("doc_id").cast("bigint"), 6)


def document_bit_mask() -> Column:
    """Return the mask that selects the document's bit in its block's bitmaps."""
    return expr("shiftleft(1L, int(zeroifnull(doc_id) & 63))")


def build_index(docs: DataFrame) -> DataFrame:
    """Index the byte trigrams of the lowercased texts as ``(trigram, block, bitmap)`` rows.

    The index is pattern-independent, so persist it for later scans. Posting lists are split into
    blocks of ids, which spreads even the most frequent trigram across all tasks. Documents with
    the same id share their postings, which can only add false-positive candidates.
    """
    texts = docs.select(
        document_block_id().alias("block"),
        document_bit_mask().alias("bit"),
        lower("text").cast("binary").alias("bytes"),
    )
    start_positions = F.sequence(lit(1), greatest(length("bytes") - 2, lit(1)))
    return (
        texts.withColumn("start", explode_outer(start_positions))
        .groupBy(substring("bytes", "start", 3).alias("trigram"), "block")
        .agg(bit_or("bit").alias("bitmap"))
    )


def find_candidate_bitmaps(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return ``(block, bitmaps)`` rows with one bitmap of matching documents per query."""
    query_trigrams = sorted(
        {trigram for query in queries for trigram in query.trigrams()}
    )
    postings = index.filter(
        col("trigram").isin([trigram.encode() for trigram in query_trigrams])
    )
    entry = struct(col("trigram").cast("string"), "bitmap")
    blocks = postings.groupBy("block").agg(
        map_from_entries(collect_list(entry)).alias("postings")
    )
    bitmaps = [
        query.evaluate(lambda trigram: coalesce(col("postings")[trigram], lit(0)))
        for query in queries
    ]
    candidates = blocks.select(
        "block", array(*bitmaps).cast("array<bigint>").alias("bitmaps")
    )
    return candidates.filter(exists("bitmaps", lambda bitmap: bitmap != 0))


# Analysis result for a subpattern: the exact set of strings it can match, or else a trigram query.
_RegexInfo = frozenset[str] | TrigramQuery


def _analyse_sequence(sequence: Iterable[tuple]) -> _RegexInfo:
    """Expand a concatenation into exact strings, ANDing the parts where it has to be split."""
    parts, exact = [], frozenset([""])
    for info in (_analyse_item(*item) for item in sequence):
        if isinstance(info, TrigramQuery):
            parts += [exact, info]
            exact = frozenset([""])
        elif len(exact) * len(info) > _MAX_EXACT_STRINGS:
            parts.append(exact)
            exact = info
        else:
            exact = frozenset(prefix + suffix for prefix in exact for suffix in info)
    return _all_of(map(_to_trigram_query, [*parts, exact])) if parts else exact


def _analyse_item(opcode: object, argument: object) -> _RegexInfo:
    match opcode, argument:
        case syntax.LITERAL, code_point if code_point < 128:
            return frozenset([chr(code_point).lower()])
        case syntax.IN, members:
            return _merge_alternatives([_analyse_item(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, inner):
            return _analyse_sequence(inner)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return frozenset([""])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            inner,
        ):
            if (min_count, max_count) == (0, 1):
                return _merge_alternatives([frozenset([""]), _analyse_sequence(inner)])
            # More than three repetitions produce no new trigrams.
            return _to_trigram_query(_analyse_sequence(list(inner) * min(min_count, 3)))
    return MATCH_ALL


def _merge_alternatives(alternatives: Sequence[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(alternative, frozenset) for alternative in alternatives):
        return frozenset().union(*alternatives)
    return _any_of(map(_to_trigram_query, alternatives))


def _to_trigram_query(known: _RegexInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(
            True, tuple(dict.fromkeys(text[i : i + 3] for i in range(len(text) - 2)))
        )
        for text in sorted(known)
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = (
        term
        for query in queries
        for term in (query.terms if query.needs_all else [query])
    )
    return TrigramQuery(True, tuple(dict.fromkeys(terms)))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(dict.fromkeys(queries))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        alternatives[0] if len(alternatives) == 1 else TrigramQuery(False, alternatives)
    )
