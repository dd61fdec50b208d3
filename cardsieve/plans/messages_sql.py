"""DuckDB reference SQL for the topic queries."""

from cardsieve.plans.inputs_sql import (
    DECODED,
    FEATURE_SELECT_LIST,
    FRAUD_COUNT,
    HAS_VALID_KEY,
    IS_SCORABLE,
    TXN_SELECT_LIST,
    count_where,
)

MESSAGE_DECODE = f"SELECT shard_id, msg_offset, {TXN_SELECT_LIST}, {IS_SCORABLE} AS scorable FROM {DECODED}"

MESSAGE_REJECT_AUDIT = f"""
SELECT shard_id,
       CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
            WHEN NOT well_formed THEN 'malformed'
            WHEN list_count([{FEATURE_SELECT_LIST}]) < 28 THEN 'missing_feature'
            WHEN NOT {IS_SCORABLE} THEN 'nan_feature'
            WHEN NOT {HAS_VALID_KEY} THEN 'no_key'
            ELSE 'ok' END AS outcome,
       count(*) AS messages, {FRAUD_COUNT} AS frauds, min(msg_offset) AS first_offset
FROM {DECODED} GROUP BY shard_id, outcome
"""

TOPIC_GAP_AUDIT = """
SELECT shard_id, lag(msg_offset) OVER shard + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER shard - 1 AS missing_count,
       make_timestamp(epoch_us(lag(sent_at) OVER shard)) AS sent_before,
       make_timestamp(epoch_us(sent_at)) AS sent_after
FROM txn_messages WINDOW shard AS (PARTITION BY shard_id ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

MESSAGE_LATENESS = f"""
WITH delays AS (
    SELECT shard_id, greatest(0, max(txn_time) OVER (
        PARTITION BY shard_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - txn_time) AS delay
    FROM {DECODED} WHERE isfinite(txn_time)
)
SELECT shard_id, count(*) AS messages, {count_where("delay > 0")} AS late,
       {count_where("delay > 60")} AS late_over_minute, {count_where("delay > 3600")} AS late_over_hour,
       max(delay) AS max_delay, avg(delay) AS avg_delay
FROM delays GROUP BY shard_id
"""
