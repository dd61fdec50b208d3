"""DuckDB reference SQL for the report queries."""

from cardsieve.plans.alerts_sql import ALERT_UPSERT
from cardsieve.plans.inputs_sql import (
    ALERT_SELECT_LIST,
    TRUE_POSITIVE_COUNT,
    DAY_NO,
    FALSE_POSITIVE_COUNT,
    FEED,
    HOUR_NO,
    LABEL_GROUP,
    FALSE_NEGATIVE_COUNT,
    FEED_AGGREGATES,
    count_where,
    sum_amount_where,
    ratio,
)

ALERT_FEED_EXPORT = f"SELECT row_number() OVER (ORDER BY txn_time, amount) AS feed_no, {ALERT_SELECT_LIST} FROM {FEED}"

DASHBOARD_REPORT = f"""
SELECT alert_count, round(avg_probability, 2) AS avg_probability, round(avg_amount, 2) AS avg_amount,
       round(max_amount, 2) AS max_amount, latest_time
FROM (SELECT {FEED_AGGREGATES} FROM {FEED})
"""

DASHBOARD_FIXED_ADDRESS = f"""
SELECT edition_no, alert_count AS feed_rows, alert_count AS series_rows, alert_count AS table_rows, high_risk_count,
       alert_count, round(avg_probability, 2) AS avg_probability, round(avg_amount, 2) AS avg_amount,
       round(max_amount, 2) AS max_amount, latest_time
FROM (
    SELECT 1 AS edition_no, {count_where("fraud_probability > 0.8")} AS high_risk_count, {FEED_AGGREGATES} FROM {FEED}
    UNION ALL
    SELECT 2, {count_where("fraud_probability > 0.8")}, {FEED_AGGREGATES} FROM ({ALERT_UPSERT}) WHERE prediction = 1
)
"""

PROBABILITY_SERIES = f"""
SELECT row_number() OVER (ORDER BY txn_time, amount) AS point_no, txn_time, fraud_probability FROM {FEED}
"""

PROBABILITY_SERIES_DOWNSAMPLE = f"""
WITH spans AS (SELECT *, min(txn_time) OVER () AS lo, max(txn_time) OVER () AS hi FROM {FEED}),
     points AS (
         SELECT *, CASE WHEN hi = lo THEN 0 ELSE least(floor(500 * (txn_time - lo) / (hi - lo)), 499) END AS bucket
         FROM spans
     )
SELECT bucket::INTEGER AS bucket_no, txn_time, amount, fraud_probability,
       count(*) OVER (PARTITION BY bucket) AS bucket_alerts
FROM points
QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY fraud_probability, txn_time, amount) = 1
     OR row_number() OVER (PARTITION BY bucket ORDER BY fraud_probability DESC, txn_time, amount) = 1
"""

RECENT_ALERTS = f"""
SELECT row_number() OVER (ORDER BY txn_time DESC, amount DESC) AS row_no, txn_time, amount,
       floor(1000 * feed.fraud_probability + 0.5) / 1000 AS fraud_probability, feed.fraud_probability > 0.8 AS high_risk
FROM {FEED} feed
"""

LABELLED_FRAUD_FEED = f"""
SELECT row_number() OVER (ORDER BY txn_time, amount) AS feed_no, {ALERT_SELECT_LIST}, prediction = 0 AS missed
FROM stored_alerts WHERE clazz = 1
"""

ALERT_OUTCOMES_BY_DAY = f"""
SELECT {DAY_NO} AS day_no, {TRUE_POSITIVE_COUNT} AS caught, {FALSE_POSITIVE_COUNT} AS false_alarms,
       {count_where(f"prediction = 1 AND {LABEL_GROUP} = 'unlabelled'")} AS unlabelled, {FALSE_NEGATIVE_COUNT} AS missed,
       {sum_amount_where("prediction = 1 AND clazz = 1")} AS caught_amount,
       {sum_amount_where("prediction = 0 AND clazz = 1")} AS missed_amount,
       {ratio("caught", "caught + false_alarms")} AS alert_precision,
       {ratio("caught", "caught + missed")} AS fraud_recall
FROM stored_alerts GROUP BY day_no
"""

_ROLLUP_AGGREGATES = (
    f"{FEED_AGGREGATES}, {count_where('fraud_probability > 0.8')} AS high_risk_count"
)

ALERT_TIME_ROLLUP = f"""
SELECT grain, period_no, alert_count, high_risk_count, avg_probability, avg_amount, max_amount, latest_time
FROM (
    SELECT 'hour' AS grain, {HOUR_NO} AS period_no, {_ROLLUP_AGGREGATES} FROM {FEED} GROUP BY period_no
    UNION ALL SELECT 'day', {DAY_NO} AS period_no, {_ROLLUP_AGGREGATES} FROM {FEED} GROUP BY period_no
    UNION ALL SELECT 'all', 0, {_ROLLUP_AGGREGATES} FROM {FEED}
)
"""

DAILY_REVIEW_QUEUE = f"""
SELECT day_no,
       (row_number() OVER (PARTITION BY day_no ORDER BY expected_loss DESC, txn_time, amount))::INTEGER AS queue_no,
       txn_time, amount, fraud_probability, expected_loss, fraud_probability > 0.8 AS high_risk
FROM (SELECT *, {DAY_NO} AS day_no, fraud_probability * amount AS expected_loss FROM {FEED})
QUALIFY queue_no <= 20
"""

ALERT_HOURLY_TREND = f"""
WITH alerts AS (SELECT {HOUR_NO} AS hour_no, txn_time FROM {FEED}),
     calendar AS (SELECT unnest(generate_series(min(hour_no), max(hour_no))) AS hour_no FROM alerts),
     counts AS (
         SELECT hour_no, count(txn_time) AS alert_count FROM calendar LEFT JOIN alerts USING (hour_no) GROUP BY hour_no
     )
SELECT *, {ratio("alert_count", "previous_mean")} AS surge
FROM (
    SELECT *, (sum(alert_count) OVER (ORDER BY hour_no))::BIGINT AS running_count,
           avg(alert_count) OVER (ORDER BY hour_no ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS previous_mean
    FROM counts
)
"""
