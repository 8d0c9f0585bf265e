"""Small test corpora. All text is synthetic, and the edge cases are intentional."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "variant content digest fingerprint word key host page kept doc line lines item row ids size vector length "
    "offset piece rank count payload template"
).split()

# Texts that tokenizers tend to get wrong.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\n  two  spaces \t\r\n",
    "It's 12,345.6; they'LL say: \"we've won!\"?",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ǅ é Å ß x  y\u0085\x1c\x00",
    "日本語のテキスト 😀👩‍💻 ٣٤ ½",
    "a" * 3_000,
    "ab" * 700 + " " * 600 + "=" * 257,
]


def prose(rng: random.Random, num_words: int, prefix: str = "w") -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    return " ".join(
        f"{prefix}{int(rng.paretovariate(0.3)) % 5_000}" for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with extra columns to expose column name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, duplicate rows, a duplicate ID and a null ID."""
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(rng, 60_000),
                *(prose(rng, rng.randrange(200)) for _ in range(40)),
            ]
        )
    )
    return [
        *rows,
        rows[4],
        rows[4],
        rows[1],
        (5, "another text under the same id"),
        (None, "no id"),
    ]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
