"""Helpers to query the input tables with DuckDB and compare results regardless of row order."""

import contextlib
import io
from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gridloom.definitions import load_sql_definition
from gridloom.schema import INPUT_TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                # Parquet statistics exclude NaN, so DuckDB would otherwise assume there are none.
                scan = f"read_parquet('{files}', can_have_nan = true)"
                connection.execute(f"CREATE VIEW {name} AS FROM {scan}")
        return pa.table(connection.sql(statement))


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL definitions and return the result as a pandas DataFrame."""
    return run_sql(load_sql_definition(name), data_dir).to_pandas()


def _to_arrow_table(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data.toArrow() if isinstance(data, DataFrame) else data


def _assert_same_values(name: str, actual, expected, tolerance: float) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            *map(pc.list_value_length, (actual, expected)), name
        )
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
    elif pa.types.is_floating(actual.type):
        values = (
            column.drop_null().to_numpy().astype(float) for column in (actual, expected)
        )
        np.testing.assert_allclose(
            *values, 1e-9, tolerance, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual.drop_null(), expected.drop_null(), name)


def assert_same_rows(
    actual, expected, tolerances: Mapping[str, float] | None = None
) -> None:
    """Assert that columns, rows and nulls match. Doubles default to atol=1e-6 and rtol=1e-9."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name], expected[name], (tolerances or {}).get(name, 1e-6)
        )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, converting nulls to NaN."""
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def scores(forecasts: pd.DataFrame, ranked: bool = False) -> pd.DataFrame:
    """Compute reference accuracy metrics per series for each model column against ``actual_mw``."""
    rows = []
    for series_id, series_df in forecasts.groupby("series_id"):
        for model in series_df.columns.drop("actual_mw"):
            pairs = series_df[["actual_mw", model]].dropna()
            actual = pairs.actual_mw
            error = pairs.actual_mw - pairs[model]
            if len(pairs):
                mape = 100 * (error / actual).abs().mean() if actual.all() else None
                ss_total = ((actual - actual.mean()) ** 2).sum()
                r2 = 1 - (error**2).sum() / ss_total if actual.nunique() > 1 else None
                rmse = np.sqrt((error**2).mean())
                mae = error.abs().mean()
                rows.append((series_id, model, len(pairs), rmse, mae, mape, r2))
    columns = ["series_id", "model_name", "n_pairs", "rmse", "mae", "mape", "r2"]
    metrics_df = pd.DataFrame(rows, columns=columns)
    if ranked:
        sorted_df = metrics_df.assign(key=metrics_df.mape.round(3)).sort_values(
            ["key", "model_name"]
        )
        metrics_df["model_rank"] = sorted_df.groupby("series_id").cumcount() + 1
    return metrics_df


def assert_matches_reference_query(actual, name: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of the named SQL definition."""
    assert_same_rows(actual, run_sql(load_sql_definition(name), data_dir))


def write_daily_table_from_sql(
    statement: str, source_dir: str, target_dir: Path
) -> str:
    """Write a query result as the daily table of a new data directory and return the directory."""
    target_dir.mkdir()
    pq.write_table(run_sql(statement, source_dir), target_dir / "grid_daily.parquet")
    return str(target_dir)
