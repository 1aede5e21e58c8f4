"""Helpers for applying vectorised functions to a DataFrame's Arrow batches and materializing the results."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargetrace.llm.ragged import iter_batch_slices
from chargetrace.llm.workers import task_memory
from chargetrace.session import make_importable, settings, new_work_dir

# Process texts in slices of about this size, so temporary arrays are bounded by it or by a single long text.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64
_MATERIALIZE_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

Columns = Sequence[pa.Array | np.ndarray | list]


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary column, each of about ``target_bytes``."""
    return iter_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, target_bytes
    )


def column_ddl(df: DataFrame, name: str) -> str:
    """Return a column's name and type as DDL, for passing it through to an output schema."""
    return f"`{name}` {df.select(name).schema[0].dataType.simpleString()}"


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield lists of columns in ``schema`` order."""
    make_importable(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with task_memory():
            yield from (
                _to_record_batch(columns, arrow_schema)
                for columns in func(filter(len, batches))
            )

    return df.mapInArrow(process_partition, schema)


def map_text_slices(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of rows, each holding about ``target_bytes`` of ``text_col``."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[part])
            for batch in batches
            for part in iter_text_slices(batch[text_col], target_bytes)
        )

    return map_partitions(df, process_slices, schema)


def with_derived_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns that ``func`` derives from ``inputs``, replacing existing columns with the same names.

    Only the inputs are sent to Python, in slices if the first is text; the other columns stay in the JVM.
    """
    make_importable(df.sparkSession)
    # Mark the UDF nondeterministic so that a downstream filter on a new column does not evaluate it a second time.
    result = make_struct_udf(func, schema).asNondeterministic()(*inputs)
    temp_col = temp_column_name()
    new_columns = {
        name: F.col(temp_col)[name] for name in StructType.fromDDL(schema).names
    }
    return df.withColumn(temp_col, result).withColumns(new_columns).drop(temp_col)


def make_struct_udf(func: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns structs with the given ``schema``."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(batch: pa.Array | tuple[pa.Array, ...]) -> pa.Array:
        batch = batch if isinstance(batch, tuple) else (batch,)
        slices = (
            [slice(None)]
            if pa.types.is_primitive(batch[0].type)
            else iter_text_slices(batch[0])
        )
        results = (func(*(column[part] for column in batch)) for part in slices)
        structs = [
            _to_record_batch(columns, arrow_schema).to_struct_array()
            for columns in results
        ]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_memory():
            yield from map(process_batch, batches)

    return F.arrow_udf(process_batches, return_type)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that every batch but the last holds about ``target_bytes``, or a single oversized row."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            n_rows = -(-remaining_bytes * len(batch) // max(1, batch.nbytes))
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - pending[-1].nbytes
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no key spans two batches. Keys must be non-null, and equal keys must be adjacent."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        ready_indices = np.flatnonzero(keys != keys[-1])
        if len(ready_indices):
            yield pending[: ready_indices[-1] + 1]
            pending = pending[ready_indices[-1] + 1 :]
    if pending is not None:
        yield pending


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a non-null 128-bit hash of ``doc_id`` and ``text``, which distinguishes duplicate texts by id."""
    hash_input = F.concat_ws(
        " ",
        F.octet_length(text_or_empty()),
        F.col("doc_id").cast("string"),
        text_or_empty(),
    )
    return F.coalesce(F.unhex(F.md5(hash_input)), F.lit(b""))


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def materialize_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, which survives executor loss and allows column pruning."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    with settings(spark, _MATERIALIZE_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
