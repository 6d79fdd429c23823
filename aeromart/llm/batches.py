"""Helpers for processing texts with NumPy inside Spark tasks, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeromart.llm.corpus import null_to_empty

SLICE_BYTES = 1 << 21

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size, excluding the last item, is under ``limit``."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def concat_aranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def to_list_array(values: np.ndarray, sizes: Sequence[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), values)


def select_utf8_texts(docs: DataFrame, *carried: str) -> DataFrame:
    """Select the ``carried`` pass-through columns and ``text`` as UTF-8 bytes, treating null text as empty.

    Spark's default Arrow batch is tens of megabytes, and a task holds several copies off-heap. Unless the session
    already sets the batch size, it is lowered to ``SLICE_BYTES``. The setting is not restored, because plans read
    it at execution time.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))
    return docs.select(*carried, null_to_empty("text").cast("binary").alias("text"))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield rows of :func:`select_utf8_texts` and their texts, about ``limit`` bytes at a time. No text is split."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            batch_slice = batch.slice(start, stop - start)
            yield batch_slice, batch_slice["text"].to_pylist()


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[list[bytes]], Iterable],
    output_ddl: str,
    carried: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``batch_fn`` to the texts and return the ``carried`` columns plus those declared in ``output_ddl``.

    ``batch_fn`` takes a list of UTF-8 texts and returns one sequence of values per new column.
    """
    texts_df = select_utf8_texts(docs, *carried)
    schema = StructType(
        texts_df.schema.fields[:-1] + StructType.fromDDL(output_ddl).fields
    )
    types = to_arrow_schema(schema).types[len(carried) :]

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice, texts in iter_text_slices(batches):
            new_columns = [
                pa.array(values, dtype)
                for values, dtype in zip(batch_fn(texts), types, strict=True)
            ]
            yield pa.record_batch(
                [*batch_slice.columns[:-1], *new_columns], names=schema.names
            )

    return texts_df.mapInArrow(map_partition, schema)
