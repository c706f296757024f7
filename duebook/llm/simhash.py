"""SimHash signatures of word sets, computed in generated code (Charikar, 2002).

Each bit of a signature is the majority vote of one hash bit of every distinct word. A sum per bit
would be far too slow, so the votes on 64 bits are counted together: those of fifteen words at a
time by bitwise adders, and these subtotals by sums that each hold several counters side by side.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    explode_outer,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

# The votes of so many words fit counters of 16 bits. Those of 32 bits suffice for any array.
MAX_SHORT_TEXT_WORDS = 0x7FFF

# So many votes add up to a number of four binary digits.
_WORDS_PER_CHUNK = 15
_NIBBLE_LOW_BIT_MASK = 0x1111_1111_1111_1111


@dataclass(frozen=True)
class SimHash:
    """A signature made of ``blocks`` blocks of ``block_bits`` bits.

    Signatures that differ in fewer bits than there are blocks must agree in a whole block, and
    many that differ in more do so too. More blocks find more distant texts. Unrelated texts agree
    in a block by chance, so keep ``block_bits`` some five above log2 of the number of texts.
    """

    blocks: int = 12
    block_bits: int = 32

    def __post_init__(self) -> None:
        if self.blocks < 1 or not 1 <= self.block_bits <= 64:
            raise ValueError("A signature needs at least one block, of 1 to 64 bits")

    def sign(
        self, texts: DataFrame, key: str, words: str, few_words: bool = False
    ) -> DataFrame:
        """Give ``key``, ``number`` and ``block`` for every block of every row's signature.

        Keys must be unique, and ``words`` is a non-empty array. Rows that are already partitioned
        by their key are not shuffled. With ``few_words``, the caller vouches that no row has more
        than ``FEW_WORDS``, and gets the same signatures from half as many sums.
        """
        hashes = transform(words, lambda word: xxhash64(word))
        return self.sign_hashes(texts.withColumn(words, hashes), key, words, few_words)

    def sign_hashes(
        self, texts: DataFrame, key: str, hashes: str, few_words: bool = False
    ) -> DataFrame:
        """Like :meth:`sign`, for an array of the words' 64-bit ``hashes``."""
        per_part = 64 // self.block_bits
        ballots = _hash_word_chunks(
            texts, key, hashes, parts=ceil(self.blocks / per_part)
        )
        majorities = _majority_bits(counter_bits=16 if few_words else 32)
        parts = (
            _count_bit_votes(ballots).groupBy(key, "part").agg(majorities.alias("bits"))
        )
        place = col("place")
        from_place = call_function("shiftleft", col("bits"), place * self.block_bits)
        blocks = parts.withColumn("place", _explode_range(per_part)).select(
            key,
            (col("part") * per_part + place).alias("number"),
            shiftrightunsigned(from_place, 64 - self.block_bits).alias("block"),
        )
        return blocks.filter(col("number") < self.blocks)


def _hash_word_chunks(texts: DataFrame, key: str, hashes: str, parts: int) -> DataFrame:
    """Give a row for each panel of words and each 64-bit ``part``, with one ballot per word."""
    voters = array_distinct(hashes)
    first_seats = sequence(lit(1), size("voters"), lit(_WORDS_PER_CHUNK))
    ballots = (
        f"if(size(panel) > {seat}, xxhash64(get(panel, {seat}) ^ part), 0) AS ballot{seat}"
        for seat in range(_WORDS_PER_CHUNK)
    )
    return (
        texts.select(key, voters.alias("voters"))
        .withColumn("first", explode_outer(first_seats))
        .selectExpr(
            key,
            "size(voters) AS turnout",
            f"slice(voters, first, {_WORDS_PER_CHUNK}) AS panel",
        )
        .withColumn("part", _explode_range(parts))
        .selectExpr(key, "turnout", "part", *ballots)
    )


def _count_bit_votes(ballots: DataFrame) -> DataFrame:
    """Count each row's votes: hexadecimal digit d of ``subtotal<s>`` has those for bit 4 d + s."""
    digits = []
    addends = [f"ballot{seat}" for seat in range(_WORDS_PER_CHUNK)]
    while addends:
        total, carries = addends[0], []
        for one, other in zip(addends[1::2], addends[2::2]):
            ballots = ballots.selectExpr(
                "*",
                f"{total} ^ {one} ^ {other} AS {other}_sum",
                f"({total} & {one}) | ({other} & ({total} | {one})) AS {other}_carry",
            )
            total = f"{other}_sum"
            carries.append(f"{other}_carry")
        digits.append(total)
        addends = carries

    def subtotal(shift: int) -> str:
        return " | ".join(
            f"shiftleft(shiftright({digit}, {shift}) & {_NIBBLE_LOW_BIT_MASK}, {weight})"
            for weight, digit in enumerate(digits)
        )

    return ballots.selectExpr(
        "*", *(f"{subtotal(shift)} AS subtotal{shift}" for shift in range(4))
    )


def _majority_bits(counter_bits: int) -> Column:
    ones = sum(1 << start for start in range(0, 64, counter_bits))
    flag = counter_bits - 2
    # With this added to it, a counter reaches its flag bit just if it holds a majority.
    bias = f"({(1 << flag) - 1} - shiftright(max(turnout), 1)) * {ones}"
    counters = (
        f"sum(shiftright(subtotal{bit % 4}, {bit - bit % 4}) & {15 * ones})"
        for bit in range(counter_bits)
    )
    return expr(
        " | ".join(
            f"shiftleft(shiftright({votes} + {bias}, {flag}) & {ones}, {bit})"
            for bit, votes in enumerate(counters)
        )
    )


def _explode_range(count: int) -> Column:
    return explode_outer(lit(list(range(count))))
