"""Helpers for comparing Spark results with SQL and plain Python reference results."""

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from cardsieve.schema import TABLE_SCHEMAS


def run_sql(data_dir, query) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def sql_to_pandas(data_dir, query) -> pd.DataFrame:
    return run_sql(data_dir, query).to_pandas()


def to_sorted_pandas(df, *sort_cols) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert multiset equality, tolerating float error from summation order and treating NaNs as equal."""
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, query):
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[None, labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


def _normalize_type(arrow_type):
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row):
    def value_key(value):
        if value is None or value != value:
            return (0, value is None)
        return (1, float(f"{value:.9g}") if isinstance(value, float) else value)

    return [value_key(value) for value in row]


def _is_close(found, wanted):
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
