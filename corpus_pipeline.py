"""From raw documents to packed training sequences: filter, de-duplicate, pack.

Each stage takes a SparkSession, the previous stage's output, and the data directory with the labels used to train the
classifiers. All stages but the last preserve their input columns, regardless of name and including nulls.
Every stage processes texts in full, without truncation, and returns empty output for empty input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.llm import packing, quality, queries, repeats, simhash, toxicity
from chargetrace.llm.batches import materialize_to_storage
from chargetrace.llm.tokenizer import vocabulary_path
from chargetrace.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and the quality classifier.

    Null and empty texts are dropped. Duplicate rows are classified identically.
    """
    return quality.drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are classified as toxic, either overall or in any span.

    Null texts are scored as empty strings. Duplicate rows are classified identically.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each cluster of exact and near duplicates.

    Null, empty and blank texts form a single cluster. Only one copy of a duplicate row is kept.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes or over 50 words, and recompute ``n_chars`` if present.

    Documents with no remaining words are dropped, including null and empty texts and all copies of a long duplicate row.
    """
    deduped_docs = repeats.strip_repeats(docs, min_words=repeats.PASSAGE_WORDS).where(
        F.col("text").rlike(r"\S")
    )
    return (
        deduped_docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence.

    A null or empty text yields one chunk with the EOS token. Duplicate rows are each packed; other columns are ignored.
    """
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared storage.

    The first stage drops null and empty texts, and the third drops duplicate rows. Empty input yields empty output.
    """
    return _apply_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training sequences, including token ids, for the packing layout that ``run`` produces."""
    chunks = packing.tokenize_and_split(
        _apply_stages(STAGES[:-1], spark, sf_dir),
        vocabulary_path(queries.TOKENIZER_FILE),
    )
    return packing.assemble_sequences(packing.pack_pieces(chunks))


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize_to_storage(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args()
    training_sequences(build_session(), options.data).write.parquet(options.output)
