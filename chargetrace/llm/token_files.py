"""Store a tokenised corpus as compressed binary files with random access for training.

A corpus folder contains ``*.tokens`` files and a Parquet table, ``manifest``, that lists each file with its global
token offset. Tasks use unique file names and Spark commits the manifest, so orphan files from failed or retried tasks
are never read. File layout (all values little-endian):

    header          8 magic bytes, then the document count and block count (8 bytes each)
    document ids    8 bytes each
    document index  token offset of each document, then the total token count (8 bytes each)
    block index     byte offset of each block in the blocks section, then the section size (8 bytes each)
    null mask       1 byte per document, set if its id is null
    blocks          patched frame-of-reference blocks of 128 tokens (see ``pfor``)
"""

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.llm.batches import (
    Columns,
    map_partitions,
    materialize_to_storage,
    text_or_empty,
    iter_text_slices,
)
from chargetrace.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from chargetrace.llm.ragged import Ragged, lengths_to_offsets, iter_batch_slices
from chargetrace.llm.tokenizer import (
    ID_TYPE,
    TOKENIZER_SLICE_BYTES,
    get_document_encoder,
)
from chargetrace.operators.skew import repartition_for_compute, get_parallelism
from chargetrace.sources.folders import Folder

_MAGIC = b"PFORIDS1"
_HEADER = struct.Struct("<8sqq")
_TOKENS_PER_READ = 1 << 19
_BOUND_CHARS = 128


@dataclass(frozen=True)
class TokenFile:
    """A parsed token file. ``starts`` holds each document's token offset, followed by the total token count."""

    doc_ids: pa.Array
    starts: np.ndarray
    blocks: Ragged

    @classmethod
    def parse(cls, content: bytes | pa.Buffer) -> Self:
        """Create a view over a file's bytes, which may be memory-mapped, without decoding any blocks."""
        if len(content) < _HEADER.size or _HEADER.unpack_from(content)[0] != _MAGIC:
            raise InputError("Not a token file")
        _, n_docs, n_blocks = _HEADER.unpack_from(content)
        section_ends = np.cumsum(
            [_HEADER.size, 8 * n_docs, 8 * (n_docs + 1), 8 * (n_blocks + 1), n_docs]
        )
        _, id_bytes, doc_index, block_index, null_mask, data = np.split(
            np.frombuffer(content, np.uint8), section_ends
        )
        if len(content) < section_ends[-1] or len(data) != block_index.view("<i8")[-1]:
            raise InputError("The token file is cut off")
        doc_ids = pa.array(id_bytes.view("<i8"), mask=null_mask.view(bool))
        return cls(
            doc_ids, doc_index.view("<i8"), Ragged(data, block_index.view("<i8"))
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in ``[start, stop)``, decoding only the blocks that contain them."""
        first_block, offset = divmod(start, BLOCK_SIZE)
        return decode_blocks(self.blocks[first_block : -(-stop // BLOCK_SIZE)])[
            offset : offset + stop - start
        ]


class _FileBuilder:
    """Buffers documents for one file and encodes their tokens as soon as they fill complete blocks."""

    def __init__(self, percentile: float) -> None:
        self.n_tokens = 0
        self._percentile = percentile
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []
        self._blocks: list[Ragged] = []
        self._uncoded = np.empty(0, ID_TYPE)

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        self.n_tokens += len(token_ids.values)
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(token_ids.lengths)
        tokens = np.concatenate([self._uncoded, token_ids.values])
        aligned_tokens, self._uncoded = np.split(
            tokens, [len(tokens) - len(tokens) % BLOCK_SIZE]
        )
        self._blocks.append(encode_blocks(aligned_tokens, self._percentile))

    def write(self, folder: str, shard_id: int, file_index: int) -> Columns:
        """Write the file and return its manifest row."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        blocks = [*self._blocks, encode_blocks(self._uncoded, self._percentile)]
        block_index = lengths_to_offsets(
            np.concatenate([chunk.lengths for chunk in blocks])
        )
        sections = [
            doc_ids.fill_null(0).to_numpy(),
            lengths_to_offsets(np.concatenate(self._lengths)),
            block_index,
        ]
        file_name = f"{shard_id:06d}-{file_index:05d}-{uuid.uuid4().hex}.tokens"
        fs, root = _resolve_filesystem(folder)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{file_name}") as out:
            out.write(_HEADER.pack(_MAGIC, len(doc_ids), len(block_index) - 1))
            out.write(np.concatenate(sections).astype("<i8"))
            out.write(doc_ids.is_null().to_numpy(zero_copy_only=False))
            for chunk in blocks:
                out.write(chunk.values)
        return [[file_name], [shard_id], [len(doc_ids)], [self.n_tokens]]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    percentile: float = 90.0,
    file_tokens: int = 1 << 24,
) -> None:
    """Tokenise ``text``, append ``end_id`` to each document and write them in ascending integer ``doc_id`` order.

    ``folder`` must not already contain a corpus and must be accessible to both Spark and Arrow. A file rolls over once
    it reaches ``file_tokens`` tokens. Each block's bit width fits ``percentile`` per cent of its tokens.

    Null text is treated as empty and produces only ``end_id``. Null ids sort first. Rows with duplicate ids are all
    written, ordered by text. Other columns are ignored, and empty input produces an empty corpus.
    """
    if not 0 <= percentile <= 100:
        raise InputError("percentile must be from 0 to 100")
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.glob("manifest/*.parquet"):
        raise InputError(f"{folder} already holds a corpus")
    folder = target.uri()
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = get_document_encoder(tokenizer_broadcast.value)
        shard_id = TaskContext.get().partitionId()
        builder, file_index = _FileBuilder(percentile), 0
        for batch in batches:
            for doc_slice in iter_text_slices(
                batch["text"], min(TOKENIZER_SLICE_BYTES, file_tokens)
            ):
                builder.add(
                    batch["doc_id"][doc_slice],
                    encoder.encode(batch["text"][doc_slice], end_id),
                )
                if builder.n_tokens >= file_tokens:
                    yield builder.write(folder, shard_id, file_index)
                    builder = _FileBuilder(percentile)
                    file_index = file_index + 1
        if builder.n_tokens:
            yield builder.write(folder, shard_id, file_index)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    # Add a text prefix so rows with the same id can span partitions in text order while range bounds stay small.
    partition_keys = ["doc_id", F.substring("text", 1, _BOUND_CHARS)]
    shards = texts.repartitionByRange(
        get_parallelism(spark), *partition_keys
    ).sortWithinPartitions("doc_id", "text")
    files = materialize_to_storage(
        map_partitions(
            shards, write_shard, "file string, shard int, n_docs long, n_tokens long"
        ),
        "files",
    )
    _with_token_offsets(files).write.parquet(f"{folder}/manifest", mode="append")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, folder).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = _resolve_filesystem(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                file = TokenFile.parse(source.read_buffer())
            for doc_slice in iter_batch_slices(np.diff(file.starts), _TOKENS_PER_READ):
                offsets = file.starts[doc_slice.start : doc_slice.stop + 1]
                token_ids = Ragged(
                    file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield [
                    file.doc_ids[doc_slice],
                    entry["start"] + offsets[:-1],
                    token_ids.lengths,
                    token_ids.to_binary(),
                ]

    manifest = repartition_for_compute(
        spark.read.parquet(f"{folder}/manifest").select("file", "start")
    )
    return map_partitions(
        manifest, read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _with_token_offsets(files: DataFrame) -> DataFrame:
    """Add each file's global token offset. The single-partition window processes only one row per write task."""
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    shards = (
        files.groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
        .select("shard", shard_offset.alias("start"))
    )
    file_offset = F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("file")
    ) - F.col("n_tokens")
    return files.join(shards, "shard").select(
        "file", (F.col("start") + file_offset).alias("start"), "n_docs", "n_tokens"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
