"""Helpers for running NumPy code over a column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 2 << 20
# Fixed overhead added to each row's length. This caps the row count of a slice of very short texts.
_ROW_OVERHEAD_BYTES = 1024

SliceTransform = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def map_slices(
    column: Column,
    transform: SliceTransform,
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``transform``, which must yield one value per row, to each task's slices of ``column``.

    The other columns stay in the JVM. The UDF is marked nondeterministic only to keep the optimizer
    from inlining it into every filter and projection that uses its result.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(slice_batches(batches, slice_bytes))

    return F.arrow_udf(
        transform_batches, from_arrow_type(return_type)
    ).asNondeterministic()(column)


def slice_batches(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split string or list arrays at row boundaries into slices that exceed ``slice_bytes`` by at most one row."""
    for values in filter(len, batches):
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = (
            np.cumsum(
                length_fn(values).fill_null(0).to_numpy().astype(np.int64)
                + _ROW_OVERHEAD_BYTES
            )
            // slice_bytes
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
        ):
            yield values.slice(start, stop - start)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets followed by the total length."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TimeMajorLayout:
    """Time-major ordering for vectorizing across sequences: all first items, then all second items, and so on.

    ``order`` indexes into the concatenated sequences. ``steps`` holds each time step's range in that order.
    Longer sequences come first within a step, so the active sequences are a prefix of the previous step's.
    """

    def __init__(self, lengths: np.ndarray):
        starts = (np.cumsum(lengths) - lengths)[
            np.argsort(-lengths, kind="stable")
        ].astype(np.int32)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        bounds = np.concatenate([[0], np.cumsum(batch_sizes)]).astype(np.int32)
        step = np.repeat(np.arange(len(batch_sizes), dtype=np.int32), batch_sizes)
        self.order = (
            starts[
                np.arange(len(step), dtype=np.int32)
                - np.repeat(bounds[:-1], batch_sizes)
            ]
            + step
        )
        self.steps = list(pairwise(bounds.tolist()))
