"""Apply vectorised Python functions to a column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Target input size per step call, in text bytes or list elements. Larger values are never split.
SLICE_SIZE = 2 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Step = Callable[[pa.Array], Sequence]


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already configures a size."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * SLICE_SIZE)


def with_computed_columns(
    df: DataFrame, input_col: Column, step: Step, schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``step`` to slices of ``input_col``.

    Only the input column is sent to Python. Existing columns with the same names are replaced.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch.type)
                else pc.binary_length
            )
            for start, end in chunk_by_size(
                length_fn(batch).fill_null(0).to_numpy(), SLICE_SIZE
            ):
                outputs = zip(step(batch[start:end]), fields, strict=True)
                columns = [
                    _to_arrow_array(values, field.type) for values, field in outputs
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Wrap the UDF in a generator so it is evaluated once, even if downstream filters use its result.
    computed_cols = F.inline(F.array(F.arrow_udf(compute, output_schema)(input_col)))
    passthrough_cols = (
        f"`{name.replace('`', '``')}`" for name in df.drop(*output_schema.names).columns
    )
    return df.select(*passthrough_cols, computed_cols)


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges that exceed ``limit`` by at most their last item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent index of each element after flattening lists of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the size of each list."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and the byte length of each value."""
    buffers = [
        None,
        pa.array(sizes_to_offsets(sizes), pa.int32()).buffers()[1],
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and each string's offset."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
