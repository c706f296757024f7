"""Apply vectorised Arrow and NumPy transforms to a text column in slices of a few megabytes."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

BatchTransform = Callable[[pa.Array], Sequence[object]]


def map_texts(
    df: DataFrame,
    transform_factory: Callable[[], BatchTransform],
    result_ddl: str,
    keep: Sequence[str],
    source: str = "text",
) -> DataFrame:
    """Return each row's ``keep`` columns, then the ``result_ddl`` columns computed from its text.

    ``transform_factory`` is called once per task. The transform it returns receives slices of the
    ``source`` column, with nulls replaced by empty values, and returns one array or list per result
    column. A result column replaces a ``keep`` column of the same name; all other input columns
    are ignored.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_columns = [name for name in keep if name not in result_schema.names]
    schema = StructType([*df.select(*passthrough_columns).schema, *result_schema])

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            values = _fill_null_strings(batch.column(source))
            for start, end in split_row_ranges(get_offsets(values), SLICE_BYTES):
                results = map(
                    _to_arrow_array, transform(values[start:end]), arrow_types
                )
                columns = [
                    *(batch.column(name)[start:end] for name in passthrough_columns),
                    *results,
                ]
                yield pa.record_batch(columns, schema.names)

    return df.select(*dict.fromkeys([*passthrough_columns, source])).mapInArrow(
        transform_batches, schema
    )


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its code, to be unpickled once per Python worker."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValueWrapper(model))


def split_row_ranges(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split a ragged array into ranges of whole rows, each with about ``target_size`` values."""
    boundaries = np.searchsorted(
        offsets, np.arange(target_size, offsets[-1], target_size)
    )
    return pairwise(np.unique([0, *boundaries, len(offsets) - 1]).tolist())


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list, rebased to 0, plus the final end offset."""
    offsets = np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )
    return offsets - offsets[0]


def get_byte_buffer(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]


def build_binary_array(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to offsets: their cumulative sum, with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row of a ragged array."""
    return np.diff(lengths_to_offsets(values)[offsets])


class _PickleByValueWrapper:
    """Serialise a value with cloudpickle, as tasks do; broadcasts pickle classes by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _fill_null_strings(values: pa.Array) -> pa.Array:
    if pa.types.is_list(values.type):
        return values.fill_null([])
    return values.cast(pa.string()).fill_null("")


def _to_arrow_array(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
