"""Apply a NumPy function to each series on the executors.

Each group is one series with one row per day, so its size is bounded by the date range.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.operators.partitioning import repartition_by_key
from gridloom.schema import DATE, SERIES

Columns = dict[str, Sequence | np.ndarray | pa.ChunkedArray]

SERIES_PER_CALL = 64


def to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a float matrix, with NaN for nulls."""
    return np.column_stack([table[name].to_numpy() for name in columns]).astype(
        float, copy=False
    )


def get_model_array(model: pa.Table, column: str) -> np.ndarray:
    """Return an array column of a single-row model table as a NumPy array."""
    return model[column][0].values.to_numpy(zero_copy_only=False)


def _result_builder(schema: StructType) -> Callable[[Columns | None], pa.Table]:
    arrow_schema = to_arrow_schema(schema)

    def to_table(columns: Columns | None) -> pa.Table:
        return (
            arrow_schema.empty_table()
            if columns is None
            else pa.table(columns, arrow_schema)
        )

    return to_table


def apply_per_series(
    df: DataFrame,
    func: Callable[[pa.Table], Columns | None],
    schema: str,
    sort_col: str = DATE,
) -> DataFrame:
    """Apply ``func`` to each series' sorted rows. It returns columns, or None for no output."""
    struct = StructType.fromDDL(schema)
    to_table = _result_builder(struct)
    return df.groupBy(SERIES).applyInArrow(
        lambda rows: to_table(func(rows.sort_by(sort_col))), struct
    )


def _iter_series_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per series from batches sorted by series. A series may span batches."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        ends = pc.run_end_encode(table[SERIES].combine_chunks()).run_ends.to_pylist()
        starts = [0, *ends[:-1]]
        yield from (table[start:end] for start, end in pairwise(starts))
        pending = table[starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def apply_per_series_batch(
    df: DataFrame, func: Callable[[list[pa.Table]], Columns | None], schema: str
) -> DataFrame:
    """Like ``apply_per_series``, but pass ``func`` up to ``SERIES_PER_CALL`` series at a time."""
    struct = StructType.fromDDL(schema)
    to_table = _result_builder(struct)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        series_tables = _iter_series_tables(batches)
        while series_batch := list(islice(series_tables, SERIES_PER_CALL)):
            yield from to_table(func(series_batch)).to_batches()

    return (
        repartition_by_key(df)
        .sortWithinPartitions(SERIES, DATE)
        .mapInArrow(process_partition, struct)
    )


def apply_with_models(
    df: DataFrame,
    models_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns | None],
    schema: StructType | str,
    sort_col: str = DATE,
) -> DataFrame:
    """Apply ``func`` to the rows and the single-row model of each series that has both.

    A cogroup sends each model to its task once, whereas a join would copy it onto every row.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    to_table = _result_builder(struct)

    def process_group(rows: pa.Table, model: pa.Table) -> pa.Table:
        has_both = rows.num_rows and model.num_rows
        return to_table(func(rows.sort_by(sort_col), model) if has_both else None)

    # Models usually share lineage with df; new column IDs avoid ambiguous references.
    aliased_df = models_df.toDF(*models_df.columns)
    return (
        df.groupBy(SERIES)
        .cogroup(aliased_df.groupBy(SERIES))
        .applyInArrow(process_group, struct)
    )
