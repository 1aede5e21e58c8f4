"""Format conversations as training text with a loss mask, using vectorised byte operations.

A turn has five segments: its role, its text and three markers around them. One cumulative sum over a batch's segment
lengths gives every segment's offset, and each segment type is then scattered into one preallocated Arrow buffer.
"""

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.llm.batches import (
    SLICE_BYTES,
    Columns,
    column_ddl,
    map_partitions,
    make_struct_udf,
    text_or_empty,
    iter_text_slices,
)
from chargetrace.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from chargetrace.operators.skew import OrderedGroups, has_hot_key, skew_join
from chargetrace.session import make_importable

TURNS_PER_PART = 1024
# The id is wrapped in a struct to make the join key null-safe.
_BLOCK_KEY = ["conversation", "block"]
_TEXT_SEGMENT = 3
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn markers, the control strings they contain, and the role whose text contributes to the loss.

    A control string inside a role or text is escaped with a backslash after its first character. If it already has
    backslashes there, it gets one more, so escaping is reversible and content cannot be mistaken for a marker.
    """

    before_role: str = "<s>[INST]"
    before_text: str = "[/INST]\n"
    after_text: str = "</s>\n"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learnt_role: str = "assistant"

    def __post_init__(self) -> None:
        reserved = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved & set(control[1:])
            for control in self.controls
        ):
            raise InputError(
                "After its first character, a control string needs more, of which none may open another"
            )
        markers = (self.before_role, self.before_text, self.after_text)
        if not all(marker.startswith(self.controls) for marker in markers):
            raise InputError("Every marker must begin with a control string")

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape the control strings in a text column."""
        for control in self.controls:
            pattern = rf"({re.escape(control[0])})(\\*{re.escape(control[1:])})"
            texts = pc.replace_substring_regex(texts, pattern, r"\1\\\2")
        return texts

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` for a single string."""
        for control in self.controls if "\\" in text else ():
            text = re.sub(
                rf"({re.escape(control[0])})\\(\\*{re.escape(control[1:])})",
                r"\1\2",
                text,
            )
        return text

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(self.before_role)
            for turn in formatted.split(self.after_text)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.before_text))) for turn in turns
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format turns (one per row) into rows of ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``.

    Each span holds the ``start`` and ``stop``, in code points, of one text included in the loss. A conversation yields
    one row unless it has turn numbers outside ``[0, part_turns)`` or more than ``part_turns`` turns. It is then split
    into parts that are formatted by separate tasks; concatenating them in ``part`` order gives the full text.

    Turns are sorted by ``turn`` (nulls last), then ``role`` and ``text``; duplicate rows count as separate turns. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. A turn's text is
    never split. Empty input gives empty output, and other columns are ignored.
    """
    if part_turns < 1:
        raise InputError("part_turns must be at least 1")
    block = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(2**63 - 1)).alias(
        "block"
    )
    message_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    df = turns.select(
        F.struct(F.col("conv_id").alias("conv_id")).alias("conversation"),
        "turn",
        block,
        *message_cols,
    )
    blocks = df.groupBy(*_BLOCK_KEY).agg(
        F.ceil(F.count("*") / part_turns).alias("pieces")
    )
    totals = blocks.groupBy("conversation").agg(F.sum("pieces").alias("n_parts"))
    part_counts = skew_join(blocks.drop("pieces"), totals, ["conversation"])

    # A block can only be too large for one task if its turn numbers are null or duplicated.
    is_skewed = has_hot_key(df, _BLOCK_KEY)
    df = (
        skew_join(df, part_counts, _BLOCK_KEY)
        if is_skewed
        else df.join(part_counts, _BLOCK_KEY)
    )
    # Include n_parts in the keys so that a downstream filter on it is pushed below the sort.
    keys = [*_BLOCK_KEY, "n_parts"]
    df = (
        OrderedGroups.of(df, keys, ["turn", "role", "text"], is_skewed)
        .number("place")
        .rows
    )
    parts = df.groupBy(
        *keys, F.floor((F.col("place") - 1) / part_turns).alias("piece")
    ).agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"),
        F.sum(F.octet_length("role") + F.octet_length("text")).alias("size"),
    )

    def assemble(sizes: pa.Array, turn_lists: pa.Array) -> Columns:
        slices = [
            assemble_turns(turn_lists[part], template)
            for part in iter_batch_slices(sizes.to_numpy(), SLICE_BYTES)
        ]
        return [pa.concat_arrays(column) for column in zip(*slices)]

    make_importable(turns.sparkSession)
    assemble_udf = make_struct_udf(
        assemble, "text string, loss_spans array<struct<start: long, stop: long>>"
    )
    parts = parts.withColumn("assembled", assemble_udf("size", "turns"))
    return parts.select(
        "conversation.conv_id",
        F.struct("block", "piece").alias("part"),
        "n_parts",
        "assembled.*",
    )


def assemble_turns(
    conversations: pa.Array, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Return the formatted text and loss spans of each conversation, given as a list of ``(role, text)`` structs."""
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    roles = template.escape(turns.field("role"))
    texts = template.escape(turns.field("text"))
    columns = [
        pa.array([template.before_role]),
        roles,
        pa.array([template.before_text]),
        texts,
    ]
    columns.append(pa.array([template.after_text]))

    def compute_offsets(length_func: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        lengths = [
            np.broadcast_to(length_func(column).to_numpy(), len(turns))
            for column in columns
        ]
        return lengths_to_offsets(np.stack(lengths, axis=1).ravel())

    byte_offsets = compute_offsets(pc.binary_length)
    stride = len(columns)
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    sizes = np.diff(byte_offsets)
    for idx, column in enumerate(columns):
        source = Ragged.of_bytes(column).values
        targets = concat_ranges(byte_offsets[idx:-1:stride], sizes[idx::stride])
        output[targets.reshape(-1, max(1, len(source)))] = source if len(source) else 0
    offsets_buffer = pa.py_buffer(byte_offsets[stride * turn_offsets])
    formatted = pa.Array.from_buffers(
        pa.large_string(), len(conversations), [None, offsets_buffer, buffer]
    )

    char_offsets = compute_offsets(pc.utf8_length)
    loss_turns = np.flatnonzero(
        pc.equal(turns.field("role"), template.learnt_role).to_numpy(
            zero_copy_only=False
        )
    )
    conv_starts = char_offsets[stride * turn_offsets[:-1]].repeat(
        np.diff(turn_offsets)
    )[loss_turns]
    spans = [
        char_offsets[stride * loss_turns + _TEXT_SEGMENT + edge] - conv_starts
        for edge in (0, 1)
    ]
    span_offsets = pa.array(loss_turns.searchsorted(turn_offsets), pa.int32())
    return formatted, pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(spans, ["start", "stop"])
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for reconciliation with their source.

    Returns ``n_turns``; ``turns_sha256``, over each turn's newline-terminated role and text; ``loss_chars`` and
    ``loss_sha256``, over the unescaped text in the loss spans; and ``formatted_chars``. Hashing is order-dependent, so
    a multi-part conversation streams through one task, a batch at a time. Single-part conversations are not shuffled.
    """

    def compute_digest(conv_id: object, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            text, turns = part["text"], template.parse(part["text"])
            loss_text = "".join(
                template.unescape(text[span["start"] : span["stop"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + len(turns)
            loss_chars = loss_chars + len(loss_text)
            formatted_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = (
            row
            for batch in batches
            for part in iter_text_slices(batch["text"])
            for row in batch[part].to_pylist()
        )
        digests = (
            compute_digest(conv_id, group)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield list(map(list, zip(*rows)))

    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered = formatted.where("n_parts = 1").union(ordered)
    return map_partitions(
        ordered, digest_partition, f"{column_ddl(formatted, 'conv_id')}, {schema}"
    )
