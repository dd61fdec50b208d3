"""DuckDB reference SQL for the feature queries."""

from cardsieve.plans.inputs_sql import (
    DECODED,
    FEATURE_SELECT_LIST,
    LABEL_GROUP,
    LABELLED,
    IS_SCORABLE,
    count_where,
    ratio,
)
from cardsieve.schema import FEATURES


def _unpivot_sql(relation: str, columns: list[str]) -> str:
    """Build a subquery that unpivots ``columns`` into (clazz, column_name, x) rows."""
    return f"(SELECT clazz, unnest({columns}) AS column_name, unnest([{', '.join(columns)}]) AS x FROM {relation})"


FEATURE_VECTORS = f"SELECT txn_id, [{FEATURE_SELECT_LIST}] AS features, clazz FROM card_txns WHERE {IS_SCORABLE}"

FEATURE_PROFILE = f"""
SELECT {LABEL_GROUP} AS label_group, column_name, {count_where("x IS NULL")} AS null_count,
       {count_where("isnan(x)")} AS nan_count, {count_where("isinf(x)")} AS infinite_count,
       count(finite) AS finite_count, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_samp(finite) AS std_dev
FROM (SELECT *, CASE WHEN isfinite(x) THEN x END AS finite FROM {_unpivot_sql("card_txns", ["txn_time", *FEATURES, "amount"])})
GROUP BY label_group, column_name
"""

_CORRELATED = [*FEATURES, "amount", "clazz"]
_PAIRS = ", ".join(
    f"{{'column_a': '{a}', 'column_b': '{b}', 'txns': count(*), 'r': corr({a}, {b})}}"
    for index, a in enumerate(_CORRELATED)
    for b in _CORRELATED[index + 1 :]
)

# Subtract each column's minimum first, because corr loses precision on values far from 0.
FEATURE_CORRELATION = f"""
SELECT column_a, column_b, txns, CASE WHEN isfinite(r) THEN r END AS correlation
FROM (
    SELECT unnest([{_PAIRS}], recursive := true)
    FROM (
        SELECT {", ".join(f"{name} - min({name}) OVER () AS {name}" for name in _CORRELATED)}
        FROM {LABELLED} WHERE {" AND ".join(f"isfinite({name})" for name in _CORRELATED)}
    )
)
"""

FEATURE_SEPARATION = f"""
WITH counted AS (
    SELECT column_name, x,
           sum(clazz::INTEGER) OVER whole AS f, sum(1 - clazz::INTEGER) OVER whole AS h,
           sum(clazz::INTEGER) OVER up_to AS f_below, sum(1 - clazz::INTEGER) OVER up_to AS h_below
    FROM {_unpivot_sql(LABELLED, [*FEATURES, "amount"])} WHERE isfinite(x)
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x)
), widest AS (
    SELECT *, abs(f_below * h - h_below * f) AS gap FROM counted
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY gap DESC, x) = 1
)
SELECT column_name, coalesce(f, 0)::BIGINT AS frauds, coalesce(h, 0)::BIGINT AS honest,
       {ratio("gap", "f * h")} AS max_gap, CASE WHEN f * h > 0 THEN x END AS best_cut
FROM unnest({[*FEATURES, "amount"]}) listed(column_name) LEFT JOIN widest USING (column_name)
"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT 'history' AS side, * FROM {_unpivot_sql("card_txns", FEATURES)} WHERE isfinite(x)
    UNION ALL SELECT 'live', * FROM {_unpivot_sql(DECODED, FEATURES)} WHERE isfinite(x)
), deciles AS (
    SELECT column_name, list_transform(range(1, 10), lambda k: ordered[(k * len(ordered) + 9) // 10]) AS edges
    FROM (SELECT column_name, list(x ORDER BY x) AS ordered FROM sides WHERE side = 'history' GROUP BY column_name)
), binned AS (
    SELECT side, column_name, coalesce(len(list_filter(edges, lambda edge: edge < x)), 0) AS bin_no
    FROM sides LEFT JOIN deciles USING (column_name)
), counts AS (
    SELECT column_name, {count_where("side = 'history'")} AS h, {count_where("side = 'live'")} AS l
    FROM (SELECT column_name, unnest(range(10)) AS bin_no FROM unnest({FEATURES}) listed(column_name))
    LEFT JOIN binned USING (column_name, bin_no) GROUP BY column_name, bin_no
), shares AS (
    SELECT *, (h::DOUBLE + 0.5) / (sum(h) OVER whole + 5) AS h_share,
           (l::DOUBLE + 0.5) / (sum(l) OVER whole + 5) AS l_share
    FROM counts WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name AS feature, sum(h)::BIGINT AS history_values, sum(l)::BIGINT AS live_values,
       CASE WHEN sum(h) > 0 AND sum(l) > 0 THEN sum((l_share - h_share) * ln(l_share / h_share)) END AS psi
FROM shares GROUP BY column_name
"""
