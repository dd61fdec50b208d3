"""DuckDB reference SQL for the individual pipeline steps."""

from cardsieve.plans.alerts_sql import ALERT_LOG_COMPACTION
from cardsieve.plans.inputs_sql import (
    ALERT_SELECT_LIST,
    DECODED,
    FEATURE_SELECT_LIST,
    FEED,
    FINITE_TXN_SELECT_LIST,
    IS_ALERT,
    IS_SCORABLE,
    SCORED_HISTORY,
    SCORED_MESSAGES,
    TXN_SELECT_LIST,
)
from cardsieve.plans.reports_sql import ALERT_FEED_EXPORT

FEATURE_SELECT = f"SELECT txn_id, {FEATURE_SELECT_LIST} FROM card_txns"
INVALID_ROW_SKIP = (
    f"SELECT txn_id, {TXN_SELECT_LIST} FROM card_txns WHERE {IS_SCORABLE}"
)
FEATURE_ASSEMBLE = f"SELECT txn_id, [{FEATURE_SELECT_LIST}] AS features FROM card_txns WHERE {IS_SCORABLE}"

MESSAGE_PUBLISH = f"SELECT {FINITE_TXN_SELECT_LIST} FROM card_txns"
MESSAGE_SUBSCRIBE = """
SELECT shard_id, msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at,
       octet_length(payload)::INTEGER AS payload_bytes
FROM txn_messages
"""
PAYLOAD_CAST = "SELECT shard_id, msg_offset, try(decode(payload)) AS payload_text FROM txn_messages"
JSON_DECODE = (
    f"SELECT shard_id, msg_offset, well_formed, {TXN_SELECT_LIST} FROM {DECODED}"
)
STRUCT_FLATTEN = f"SELECT {TXN_SELECT_LIST} FROM {DECODED}"
STREAM_SCORE = (
    f"SELECT shard_id, msg_offset, {ALERT_SELECT_LIST} FROM {SCORED_MESSAGES}"
)

ALERT_FILTER = f"SELECT txn_id, {TXN_SELECT_LIST}, fraud_probability, prediction FROM {SCORED_HISTORY} WHERE {IS_ALERT}"
ALERT_PROJECT = f"SELECT {ALERT_SELECT_LIST} FROM {SCORED_HISTORY} WHERE {IS_ALERT}"
LATEST_PER_KEY = f"SELECT {ALERT_SELECT_LIST} FROM ({ALERT_LOG_COMPACTION})"

ALERT_SCAN = f"SELECT {ALERT_SELECT_LIST} FROM stored_alerts"
PREDICTED_FILTER = f"SELECT {ALERT_SELECT_LIST} FROM {FEED}"
ALERT_FEED = ALERT_FEED_EXPORT
FIXED_DECIMALS = f"SELECT * REPLACE (floor(1000 * fraud_probability + 0.5) / 1000 AS fraud_probability) FROM {FEED}"
HIGH_RISK_TAG = (
    f"SELECT {ALERT_SELECT_LIST}, fraud_probability > 0.8 AS high_risk FROM {FEED}"
)

ALERT_COUNT = f"SELECT count(*) AS alert_count FROM {FEED}"
AVG_PROBABILITY = f"SELECT avg(fraud_probability) AS avg_probability FROM {FEED}"
AVG_AMOUNT = f"SELECT avg(amount) AS avg_amount FROM {FEED}"
MAX_AMOUNT = f"SELECT greatest(max(amount), 0) AS max_amount FROM {FEED}"
LATEST_TIME = f"SELECT greatest(max(txn_time), 0) AS latest_time FROM {FEED}"
