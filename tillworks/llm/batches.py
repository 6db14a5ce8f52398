"""Running array code over a table in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.arrays import run_start_mask
from tillworks.llm.frames import repartition_for_compute

SLICE_SIZE = 1 << 19

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]


def map_batches(
    rows: DataFrame,
    compute: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Like `mapInArrow`, for a function that yields plain columns in the order of `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def mapped(batches: Batches) -> Batches:
        for columns in compute(batches):
            typed = [
                _to_arrow_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(typed, schema=arrow_schema)

    mapped.__name__ = compute.__name__
    return rows.mapInArrow(mapped, schema)


def with_computed_columns(
    rows: DataFrame,
    sized_by: str,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns that `compute` makes of each slice. They replace columns of the same names in place."""
    added = StructType.fromDDL(schema)
    fields = [*rows.schema, *added]
    computed = {
        name.lower(): index for index, name in enumerate(added.names, len(rows.columns))
    }
    picked = [
        computed.get(name.lower(), index) for index, name in enumerate(rows.columns)
    ]
    picked = list(dict.fromkeys([*picked, *computed.values()]))

    def extended(batches: Batches) -> Iterator[Columns]:
        for part in slice_batches(batches, sized_by, size):
            columns = [*part.columns, *compute(part)]
            yield [columns[index] for index in picked]

    extended.__name__ = compute.__name__
    return map_batches(rows, extended, StructType([fields[index] for index in picked]))


def slice_batches(batches: Batches, column: str, size: int = SLICE_SIZE) -> Batches:
    """Cut batches so that a text or list column holds at most `size` bytes or items, and one row more."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        filled = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(filled)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
) -> DataFrame:
    """Call `compute` on each group of rows with equal non-null numeric keys. The caller bounds the groups.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch.
    """

    def grouped(batches: Batches) -> Iterator[Columns]:
        return filter(
            None,
            (
                compute(pa.concat_batches(list(parts)))
                for parts in iter_groups(batches, keys)
            ),
        )

    grouped.__name__ = compute.__name__
    return map_batches(
        repartition_for_compute(rows, *keys).sortWithinPartitions(*keys),
        grouped,
        schema,
    )


def iter_groups(batches: Batches, keys: Sequence[str]) -> Iterator[Batches]:
    """Split batches that are sorted by non-null numeric keys into one stream for each group."""

    def keyed_parts() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(*columns)), len(batch)]
            ):
                yield [column[start] for column in columns], batch.slice(
                    start, end - start
                )

    return (
        map(itemgetter(1), parts) for _, parts in groupby(keyed_parts(), itemgetter(0))
    )


def _to_arrow_array(
    column: np.ndarray | pa.Array | list, kind: pa.DataType
) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
