"""Run NumPy kernels on the Arrow batches of a DataFrame with bounded working memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smogmill.llm.arrays import iter_chunks, run_offsets
from smogmill.llm.tables import unique_column_name
from smogmill.session import apply_default_settings

# Target input size per kernel call. Kernels use tens of bytes of memory per byte of text.
SLICE_BYTES = 2**20

# Spark's 64 MB default is too large: a JVM-Python round trip holds several copies of each batch.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[..., Sequence]


def with_computed_columns(
    df: DataFrame,
    kernel: Kernel,
    inputs: Sequence[Column],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Compute the columns in ``schema`` with ``kernel``, replacing any with the same names.

    ``kernel`` takes one Arrow array per input and returns one array or list per new column.
    Batches are sliced by the size of the text in the first input. Only the input columns are
    sent from the JVM to Python.
    """
    apply_default_settings(df.sparkSession, SMALL_BATCH_CONF)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0), slice_bytes):
                columns = kernel(*batch[row_slice].flatten())
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            # Python workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = unique_column_name(df, "computed")
    # Wrap the UDF in explode so a later filter on the new columns can't run the kernel twice.
    result_expr = explode(array(arrow_udf(apply_kernel, result_type)(input_struct)))
    new_columns = {name: col(result_col)[name] for name in result_type.names}
    return (
        df.withColumn(result_col, result_expr).withColumns(new_columns).drop(result_col)
    )


def map_text_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on rows that contain full texts, in batches of a few megabytes."""
    apply_default_settings(df.sparkSession, SMALL_BATCH_CONF)
    return df.mapInArrow(function, schema)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch of texts or vectors at row boundaries into slices of about ``slice_bytes``."""
    if pa.types.is_list(texts.type):
        return iter_chunks(8 * pc.list_value_length(texts).to_numpy(), slice_bytes)
    return iter_chunks(pc.binary_length(texts).to_numpy(), slice_bytes)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input that is sorted by ``key`` so that no key spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_key_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_key_start or buffered and buffered[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. They must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
