"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebook.llm.corpus import TABLE_SCHEMAS
from duebook.sources.tables import create_df_from_rows

# Texts that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n\x0b\x0c",
    "one",
    "  leading and trailing  ",
    "it's they'll 'tis O'NEIL'S ''s",
    "tabs\tand\x0bfeeds\x0cand\rreturns\r\n",
    "no break   em space \u0085 wide　 　x \x1c\x1f y",
    "héllo wörld ÉCOLE İstanbul ΟΔΟΣ é",
    "日本語のテキスト 中文 한국어 ",
    "emoji 👩‍👩‍👧 🇫🇷 𝒜𝒷 \U0010ffff",
    "nul\x00byte 12345 3.14 ½ ٣",
    "<|endoftext|>",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  <|endoftext",
    "a" * 5001,
    "=" * 777 + " " * 333 + "ab" * 500,
]


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a corpus DataFrame from positional rows; omitted trailing columns are null."""
    schema = TABLE_SCHEMAS[table_name]
    return create_df_from_rows(spark, schema, [dict(zip(schema, row)) for row in rows])


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names and the names that operators use internally."""
    internal_names = "doc kept key row line words group block count _salt a.b".split()
    return df.withColumns(dict.fromkeys([*internal_names, *names], lit("clash")))


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu va zo"
) -> str:
    """Generate a text of random words, nearly all of them distinct."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots
