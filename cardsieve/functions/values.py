"""Predicates and arithmetic for doubles that may be null, NaN or infinite."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.schema import DAY


def is_finite(*col_names: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null.

    Comparing on ``abs`` prevents predicate pushdown. Parquet row group statistics exclude NaN, so pushing down the
    negated predicate would skip rows that it should match.
    """
    return F.expr(
        " AND ".join(f"(abs(`{name}`) < double('inf')) IS TRUE" for name in col_names)
    )


def is_number(*col_names: str) -> Column:
    """Return true if none of the columns is null or NaN. Infinities are allowed, and the result is never null.

    Each column gets its own predicate. With a single predicate over all 28 features, such as on their sum, Spark's
    constraint propagation would infer a constraint for every combination of aliases and run out of memory.
    """
    return F.expr(
        " AND ".join(f"(abs(`{name}`) <= double('inf')) IS TRUE" for name in col_names)
    )


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column's finite values over the matching rows, returning 0 if there are none."""
    return F.coalesce(
        F.sum(F.when(condition & is_finite(col_name), F.col(col_name))), F.lit(0.0)
    )


def round_half_up(value: Column, places: int) -> Column:
    """Round half up for display. Values too large to represent at this precision are left unchanged."""
    scale = float(10**places)
    return F.when(
        F.abs(value) < 2.0**52 / scale, F.floor(value * scale + 0.5) / scale
    ).otherwise(value)


def period_no(seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing ``txn_time``; negative before time 0."""
    return F.floor(F.col("txn_time") / seconds)


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_name) / DAY).cast("int"))


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up a name by the zero-based index in ``index_col``."""
    return F.split(F.lit(",".join(names)), ",")[F.col(index_col)]


def double_literal_sql(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def case_when_sql(col_name: str, threshold: float, then_sql: str, else_sql: str) -> str:
    """Build SQL that branches on ``col_name <= threshold``. Nested ``CASE`` parses and runs faster than ``if``."""
    return f"CASE WHEN `{col_name}` <= {double_literal_sql(threshold)} THEN {then_sql} ELSE {else_sql} END"


def bin_index_sql(col_name: str, edges: Sequence[float], offset: int = 0) -> str:
    """Build a SQL binary search that counts the ascending ``edges`` strictly below the column's value."""
    if not edges:
        return str(offset)
    middle = len(edges) // 2
    lower_sql = bin_index_sql(col_name, edges[:middle], offset)
    upper_sql = bin_index_sql(col_name, edges[middle + 1 :], offset + middle + 1)
    return case_when_sql(col_name, edges[middle], lower_sql, upper_sql)
