"""Shared test data and reference implementations for the corpus tests. All texts are synthetic."""

import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargetrace.llm.queries import TOKENIZER_FILE
from chargetrace.llm.tokenizer import vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "one",
    "It's  we'll\u00a0 they've\u2003\u2003x \u3000 y\x85 z\x1c w\r\n\r\n  indented\x0b\x0c",
    "naïve café ß 漢字かな 🙂🙂 e\u0301 \x00 nul",
    "<|endoftext|> 12345 3.14 ''s 'll'",
    "a" * 700,
]
# Column names that the operators use for output and intermediate columns.
_INTERNAL_COLUMN_NAMES = (
    "anchor block component_id count data decoded digest fingerprint grade kept key label mask n_words offset part"
    " place predicted rank removed score sequence_id shard size source title vector"
).split()
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of pseudo-words built from random syllables."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def read_table_rows(folder: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            folder / f"{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in _INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    )


def reference_hash_mix(key: int) -> int:
    """Apply the feature-hash mixing function to a single Python integer."""
    key = key * _HASH_MULTIPLIER % 2**64
    return (key ^ key >> 32) * _HASH_MULTIPLIER % 2**64


@cache
def plain_hash(word: bytes) -> int:
    """Compute the classifiers' feature hash for a word in pure Python."""
    return reference_hash_mix(
        sum(
            reference_hash_mix((len(word) - i) * 256 + byte)
            for i, byte in enumerate(word)
        )
    )


def tokenizer_path() -> str:
    """Return the path to the byte-level tokenizer file."""
    return vocabulary_path(TOKENIZER_FILE)


def library_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    """Encode the full text with the ``tokenizers`` library and append the EOS token id."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer
