"""Helpers for building small test corpora. All text, including malformed text, is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.plans.sizing import create_local_df

SYLLABLES = {
    "north": ["sk", "jo", "rn", "vä", "ld", "hy", "kk"],
    "south": ["ma", "ri", "llo", "ñe", "que", "ta", "bi"],
    "east": ["жи", "ва", "ст", "но", "ли", "ще", "ру"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO\tthree\n",
    "one two three",
    "a a a a a a\na a a a a a\n \n \n",
    "É é no-break space \x1c \x00 \x85",
    "it's 'S don't J̌. ΟΔΟΣ, İ é ́x 12,5.",
    "#*$%&|<> x<|endoftext|>. <|ENDOFTEXT|> end!!'s a&b",
    "音楽 \U0001f3b5 \U00013000\r\n音楽 \U0001f3b5 \U00013000\r\n",
    "x" * 3_000,
    "1234 5678",
]


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    """Generate sentences of synthetic words, with short words recurring most often."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        parts.append(word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]))
    return "".join(parts).strip()


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply up to `num_edits` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.random()}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_df(spark, rows, schema).coalesce(2)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*column_names, "a.b c"], lit("extra")))
