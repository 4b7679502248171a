"""Running Python on texts in Arrow batches of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A function sees this much at a time, plus one text, so its working arrays stay small.
CHUNK_BYTES = 1 << 19
ROW_OVERHEAD_BYTES = 512


def map_texts(
    function: Callable[..., pa.Array | Sequence],
    result_type: str,
    text: Column,
    *others: Column,
) -> Column:
    """The column that `function` computes from Arrow arrays of `text` and `others`.

    The function gets an empty text for a null, and U+FFFD for bytes that are not UTF-8.
    """
    readable = coalesce(make_valid_utf8(text), lit(""))
    return map_chunks(function, result_type, readable, *others)


def map_chunks(
    function: Callable[..., pa.Array | Sequence], result_type: str, *columns: Column
) -> Column:
    """The column that `function` computes from `columns`, of which the first is text or a list."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(batch.flatten()):
                yield pa.array(function(*chunk), arrow_type)

    apply.__name__ = function.__name__
    arguments = struct(
        *(column.alias(f"_{place}") for place, column in enumerate(columns))
    )
    # The mark keeps Spark from evaluating the function a second time for a filter on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()(arguments)


def to_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Cut `values` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    return to_list_array(matrix.ravel(), [matrix.shape[1]] * len(matrix))


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size with its class. A worker keeps it from task to task."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    """Unpickles as the object that it wraps, even where that object's module is not installed."""

    def __init__(self, model: object):
        self._payload = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._payload,)


def _iter_chunks(arrays: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    measure = (
        pc.list_value_length if pa.types.is_list(arrays[0].type) else pc.binary_length
    )
    sizes = (
        measure(arrays[0]).fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    chunk_of_row = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    _, starts, counts = np.unique(chunk_of_row, return_index=True, return_counts=True)
    for start, count in zip(starts, counts):
        yield [array.slice(start, count) for array in arrays]
