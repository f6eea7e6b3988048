"""Apply Arrow kernels to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from epipanel.functions.columns import column
from epipanel.llm.ragged import sizes_to_offsets

# A kernel's working memory is tens of times the size of its input.
BATCH_BYTES = 2**20

Kernel = Callable[[pa.Array], Mapping[str, Any]]


def annotate_with_kernel(
    docs: DataFrame,
    text: Column,
    kernel: Kernel,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs``, replacing existing columns with the same names.

    ``kernel`` takes a batch of texts, with nulls replaced by empty strings, and returns one array
    per column. Only the text is sent to Python; all other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_text_batches(batch, batch_bytes):
                outputs = kernel(batch[row_slice].fill_null(""))
                arrays = [pa.array(outputs[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            # Python workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    # Wrap the UDF in a generator so filter pushdown on the new columns cannot evaluate it twice.
    new_columns = inline(array(arrow_udf(apply, output_schema)(text.cast("string"))))
    return docs.select(*columns_except(docs, output_schema.names), new_columns)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def slice_text_batches(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split ``texts`` into contiguous slices that exceed ``batch_bytes`` by at most one text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)
