"""DuckDB SQL for the final results of the streaming queries. All are independent of micro-batch boundaries."""

from cardsieve.plans.alerts_sql import ALERT_UPSERT
from cardsieve.plans.inputs_sql import (
    ALERT_SELECT_LIST,
    ALL_MODELS,
    TRUE_POSITIVE_COUNT,
    DECODED,
    FALSE_POSITIVE_COUNT,
    HOUR_NO,
    IS_ALERT,
    HAS_VALID_KEY,
    FALSE_NEGATIVE_COUNT,
    IS_SCORABLE,
    SCORED_HISTORY,
    SCORED_MESSAGES,
    SENT_DATE,
    FEED_AGGREGATES,
    count_where,
    sum_amount_where,
    ratio,
    scored,
)

_NEWEST_FIRST = "sent_at DESC, shard_id DESC, msg_offset DESC"
_LAST_SENT = (
    f"row_number() OVER (PARTITION BY txn_time, amount ORDER BY {_NEWEST_FIRST}) = 1"
)
_TENTH = "least(floor(10 * fraud_probability), 9)"

STREAM_ALERTS = f"SELECT {ALERT_SELECT_LIST} FROM {SCORED_MESSAGES} WHERE {IS_ALERT} AND {HAS_VALID_KEY} QUALIFY {_LAST_SENT}"

SCORE_STREAM_TO_ALERTS = f"""
WITH winners AS ({STREAM_ALERTS})
SELECT * FROM winners UNION ALL SELECT {ALERT_SELECT_LIST} FROM stored_alerts ANTI JOIN winners USING (txn_time, amount)
"""

SCORE_STREAM_RESTART = f"""
SELECT shard_id, msg_offset, {ALERT_SELECT_LIST},
       CASE WHEN NOT {HAS_VALID_KEY} THEN 'set_aside' WHEN {_LAST_SENT} THEN 'current' ELSE 'replaced' END AS status
FROM {SCORED_MESSAGES} WHERE {IS_ALERT}
"""

LIVE_DASHBOARD = f"SELECT {FEED_AGGREGATES} FROM ({ALERT_UPSERT}) WHERE prediction = 1"

LIVE_REPORT = f"""
SELECT txn_time, amount, floor(1000 * merged.fraud_probability + 0.5) / 1000 AS fraud_probability,
       merged.fraud_probability > 0.8 AS high_risk
FROM ({ALERT_UPSERT}) merged WHERE prediction = 1
"""

STREAM_SCORE_ARCHIVE = f"""
SELECT shard_id, msg_offset, {SENT_DATE} AS sent_date, {ALERT_SELECT_LIST}, prediction IS NULL AS quarantined
FROM {DECODED}
LEFT JOIN (SELECT shard_id, msg_offset, fraud_probability, prediction FROM {SCORED_MESSAGES})
USING (shard_id, msg_offset)
"""

STREAM_HOURLY_QUALITY = f"""
SELECT {HOUR_NO} AS hour_no, count(*) AS scored, {count_where("prediction = 1")} AS flagged, {TRUE_POSITIVE_COUNT} AS caught,
       {FALSE_POSITIVE_COUNT} AS false_alarms, {FALSE_NEGATIVE_COUNT} AS missed, avg(fraud_probability) AS avg_probability
FROM {SCORED_MESSAGES} WHERE isfinite(txn_time) GROUP BY hour_no
"""

STREAM_SLIDING_ALERT_RATE = f"""
SELECT window_start, count(*) AS scored, {count_where("prediction = 1")} AS flagged,
       {count_where("fraud_probability > 0.8")} AS high_risk_count, flagged / scored AS flagged_rate,
       {sum_amount_where("prediction = 1")} AS flagged_amount
FROM (
    SELECT *, 600 * (floor(txn_time / 600)::BIGINT - unnest(range(6))) AS window_start
    FROM {SCORED_MESSAGES} WHERE isfinite(txn_time)
)
GROUP BY window_start
"""

STREAM_SCORE_DRIFT = f"""
WITH live AS (SELECT {SENT_DATE} AS sent_date, {_TENTH} AS tenth FROM {SCORED_MESSAGES}),
     baseline AS (SELECT {_TENTH} AS tenth, count(*) AS b FROM {SCORED_HISTORY} GROUP BY 1),
     counts AS (
         SELECT sent_date, coalesce(d, 0) AS d, coalesce(b, 0) AS b
         FROM (SELECT sent_date, unnest(range(10)) AS tenth FROM (SELECT DISTINCT sent_date FROM live))
         LEFT JOIN (SELECT sent_date, tenth, count(*) AS d FROM live GROUP BY ALL) USING (sent_date, tenth)
         LEFT JOIN baseline USING (tenth)
     )
SELECT sent_date, sum(d)::BIGINT AS scored, sum(difference) / 2 AS distance
FROM (
    SELECT *, abs(d / sum(d) OVER same_day - {ratio("b", "sum(b) OVER same_day")}) AS difference
    FROM counts WINDOW same_day AS (PARTITION BY sent_date)
)
GROUP BY sent_date
"""

STREAM_ALERT_BURSTS = f"""
WITH pauses AS (
    SELECT *, txn_time - lag(txn_time) OVER (PARTITION BY amount ORDER BY txn_time) AS pause
    FROM {SCORED_MESSAGES} WHERE prediction = 1 AND {HAS_VALID_KEY}
)
SELECT amount, min(txn_time) AS first_time, max(txn_time) AS last_time, count(*) AS alerts,
       max(fraud_probability) AS max_probability
FROM (SELECT *, {count_where("pause > 600")} OVER (PARTITION BY amount ORDER BY txn_time) AS burst_no FROM pauses)
GROUP BY amount, burst_no
"""

STREAM_MODEL_ROLLOVER = f"""
WITH assigned AS (
    SELECT shard_id, msg_offset,
           (SELECT model_id FROM forest_models WHERE saved_at <= sent_at ORDER BY saved_at DESC, model_id DESC LIMIT 1)
               AS model_id
    FROM {DECODED} WHERE {IS_SCORABLE}
)
SELECT shard_id, msg_offset, model_id, fraud_probability, prediction
FROM assigned LEFT JOIN {scored(DECODED, "shard_id, msg_offset", ALL_MODELS)} USING (shard_id, msg_offset, model_id)
"""
