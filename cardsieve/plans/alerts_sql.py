"""DuckDB SQL reference implementations of the alert table queries."""

from cardsieve.plans.inputs_sql import (
    ALERT_SELECT_LIST,
    ALERT_TIEBREAK_ORDER,
    FEATURE_SELECT_LIST,
    FEED,
    FRAUD_COUNT,
    IS_ALERT,
    HAS_VALID_KEY,
    IS_SCORABLE,
    SCORED_HISTORY,
    SCORED_MESSAGES,
    count_where,
)

ALERT_BACKFILL = f"""
SELECT {ALERT_SELECT_LIST} FROM {SCORED_HISTORY} WHERE {IS_ALERT} AND {HAS_VALID_KEY}
QUALIFY row_number() OVER (PARTITION BY txn_time, amount ORDER BY txn_id DESC) = 1
"""

ALERT_LOG_COMPACTION = f"""
SELECT {ALERT_SELECT_LIST}, batch_id, count(*) OVER (PARTITION BY txn_time, amount) AS write_count
FROM alert_writes WHERE {HAS_VALID_KEY}
QUALIFY row_number() OVER (PARTITION BY txn_time, amount ORDER BY batch_id DESC, {ALERT_TIEBREAK_ORDER}) = 1
"""

ALERT_UPSERT = f"""
WITH winners AS ({ALERT_LOG_COMPACTION})
SELECT {ALERT_SELECT_LIST}, 'updated' AS merge_result FROM winners SEMI JOIN stored_alerts USING (txn_time, amount)
UNION ALL SELECT {ALERT_SELECT_LIST}, 'inserted' FROM winners ANTI JOIN stored_alerts USING (txn_time, amount)
UNION ALL SELECT {ALERT_SELECT_LIST}, 'kept' FROM stored_alerts ANTI JOIN winners USING (txn_time, amount)
"""

ALERT_RESCORE_MERGE = f"""
WITH winners AS ({ALERT_BACKFILL}),
     scorable AS (SELECT txn_time, amount FROM card_txns WHERE {IS_SCORABLE}),
     others AS (SELECT * FROM stored_alerts ANTI JOIN winners USING (txn_time, amount))
SELECT {ALERT_SELECT_LIST}, 'updated' AS merge_result FROM winners SEMI JOIN stored_alerts USING (txn_time, amount)
UNION ALL SELECT {ALERT_SELECT_LIST}, 'inserted' FROM winners ANTI JOIN stored_alerts USING (txn_time, amount)
UNION ALL SELECT {ALERT_SELECT_LIST}, 'deleted' FROM others SEMI JOIN scorable USING (txn_time, amount)
UNION ALL SELECT {ALERT_SELECT_LIST}, 'kept' FROM others ANTI JOIN scorable USING (txn_time, amount)
"""

_DEDUPLICATED_BATCH_WRITES = f"""
SELECT * FROM alert_writes WHERE {HAS_VALID_KEY}
QUALIFY row_number() OVER (PARTITION BY txn_time, amount, batch_id ORDER BY {ALERT_TIEBREAK_ORDER}) = 1
"""

ALERT_VERSION_HISTORY = f"""
WITH starts AS (
    SELECT * FROM ({_DEDUPLICATED_BATCH_WRITES}) WINDOW by_batch AS (PARTITION BY txn_time, amount ORDER BY batch_id)
    QUALIFY lag(fraud_probability) OVER by_batch IS DISTINCT FROM fraud_probability
         OR lag(prediction) OVER by_batch IS DISTINCT FROM prediction
         OR lag(clazz) OVER by_batch IS DISTINCT FROM clazz
)
SELECT txn_time, amount, (row_number() OVER by_start)::INTEGER AS version_no, batch_id AS from_batch,
       lead(batch_id) OVER by_start AS to_batch, fraud_probability, prediction, clazz
FROM starts WINDOW by_start AS (PARTITION BY txn_time, amount ORDER BY batch_id)
"""

FEED_CHANGES_PER_BATCH = f"""
WITH steps AS (
    SELECT batch_id, prediction AS now, coalesce(lag(prediction) OVER by_batch, 0) AS was,
           lag(fraud_probability) OVER by_batch <> fraud_probability
               OR lag(clazz) OVER by_batch IS DISTINCT FROM clazz AS differs
    FROM (({_DEDUPLICATED_BATCH_WRITES}) UNION ALL BY NAME SELECT * FROM stored_alerts)
    WINDOW by_batch AS (PARTITION BY txn_time, amount ORDER BY batch_id NULLS FIRST)
), changes AS (
    SELECT batch_id, {count_where("now > was")} AS entered, {count_where("now < was")} AS withdrawn,
           {count_where("now = 1 AND was = 1 AND differs")} AS revised
    FROM (SELECT DISTINCT batch_id FROM alert_writes) LEFT JOIN steps USING (batch_id) GROUP BY batch_id
)
SELECT *, ((SELECT count(*) FROM {FEED}) + sum(entered - withdrawn) OVER (ORDER BY batch_id))::BIGINT AS feed_size
FROM changes
"""

ALERT_KEY_COLLISIONS = f"""
SELECT txn_time, amount, count(*) AS alerts, {FRAUD_COUNT} AS frauds, {count_where("prediction = 1")} AS predicted,
       count(DISTINCT [{FEATURE_SELECT_LIST}]) AS distinct_txns,
       min(fraud_probability) AS min_probability, max(fraud_probability) AS max_probability
FROM {SCORED_HISTORY} WHERE {IS_ALERT} AND {HAS_VALID_KEY} GROUP BY txn_time, amount HAVING count(*) > 1
"""

FRAUD_ALERT_COVERAGE = f"""
SELECT txn_id, txn_time, amount,
       CASE WHEN NOT {HAS_VALID_KEY} THEN 'no_key' WHEN prediction = 1 THEN 'reported' WHEN prediction = 0 THEN 'hidden'
            WHEN NOT {IS_SCORABLE} THEN 'unscorable' ELSE 'lost' END AS status,
       fraud_probability
FROM card_txns LEFT JOIN stored_alerts USING (txn_time, amount) WHERE card_txns.clazz = 1
"""

TOPIC_ALERT_RECONCILIATION = f"""
SELECT txn_time, amount, shard_id, msg_offset, sent.fraud_probability, sent.prediction, sent.clazz,
       kept.fraud_probability AS stored_probability,
       CASE WHEN kept.prediction IS NULL THEN 'missing'
            WHEN kept.prediction <> sent.prediction OR kept.clazz IS DISTINCT FROM sent.clazz THEN 'differs'
            ELSE 'agrees' END AS status
FROM (SELECT * FROM {SCORED_MESSAGES} WHERE {IS_ALERT} AND {HAS_VALID_KEY}) sent
LEFT JOIN stored_alerts kept USING (txn_time, amount)
QUALIFY row_number() OVER (PARTITION BY txn_time, amount ORDER BY sent_at DESC, shard_id DESC, msg_offset DESC) = 1
"""

ALERT_TRAFFIC_CONTEXT = f"""
SELECT feed.txn_time, feed.amount, feed.fraud_probability,
       {count_where("near.txn_time = feed.txn_time AND near.amount = feed.amount")} AS same_key_txns,
       count(near.txn_id) AS nearby_txns, {count_where("near.clazz = 1")} AS nearby_frauds
FROM {FEED} feed LEFT JOIN card_txns near ON near.txn_time BETWEEN feed.txn_time - 60 AND feed.txn_time + 60
GROUP BY feed.txn_time, feed.amount, feed.fraud_probability
"""
