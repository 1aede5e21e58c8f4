"""Queries that run each corpus operator on a directory of Parquet tables, reducing large outputs to checksums.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.llm import (
    alignment,
    bpe,
    embedding_dedup,
    html_text,
    lexical,
    link_counts,
    packing,
    quality,
    repeats,
    simhash,
    token_files,
    top_k,
    toxicity,
)
from chargetrace.llm.batches import text_or_empty
from chargetrace.llm.linear import is_held_out
from chargetrace.llm.tokenizer import vocabulary_path
from chargetrace.session import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier, excluding held-out documents and labels."""
    return quality.train_quality(*_read_training_tables(spark, data_dir))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, excluding held-out documents and labels."""
    return toxicity.train_from_labels(*_read_training_tables(spark, data_dir))


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        docs, vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that is duplicated in the corpus, and summarize each document's remaining text.

    Repeated passages of over 50 words are often shorter than 400 bytes. ``n_passage_bytes`` counts the bytes in such
    passages, whether or not they were removed.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = repeats.annotate_repeats(
        docs, min_words=repeats.PASSAGE_WORDS, cut_passages=False
    )
    return annotated.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        (F.octet_length(text_or_empty()) - F.octet_length("kept"))
        .cast("long")
        .alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.expr(
            "aggregate(passages, 0L, (so_far, run) -> so_far + run.stop - run.start)"
        ).alias("n_passage_bytes"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, excluding self-matches."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.search_top_k(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-pair encoding, adding digests of the token ids and the decoded text."""
    ranks_path = vocabulary_path(RANK_FILE, tokenizer_dir)
    encoded = bpe.encode_documents(
        read_table(spark, data_dir, "documents"), ranks_path
    ).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
        }
    )
    decoded = bpe.decode_documents(encoded, ranks_path)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's base rule statistics and flag whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.assess_quality(docs, train_quality_model(spark, data_dir)).drop(
        "text"
    )


def write_and_read_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files to shared storage, then read them back and checksum their token ids."""
    output_dir = new_work_dir(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return (
        token_files.read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def align_tokenizers(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    tokenizer_paths = (
        vocabulary_path(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, PIECE_MODEL_FILE)
    )
    aligned = alignment.align_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        *tokenizer_paths,
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = link_counts.score_links(
        aligned.withColumn("groups_sha256", digest).drop("text", "groups")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 10 documents for each benchmark item using lexical search."""
    return lexical.rank_documents(
        read_table(spark, data_dir, "benchmark"),
        read_table(spark, data_dir, "documents"),
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the minimum id in its group."""
    return embedding_dedup.deduplicate_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def _read_training_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name).where(~is_held_out())
        for name in ("documents", "labels")
    ]
