"""Column names, table schemas and thresholds shared by all jobs."""

# Feature column prefixes in CSV files and tables. Time and amount are not features.
CSV_FEATURE_PREFIX = "V"
TABLE_FEATURE_PREFIX = "v"
FEATURES = [f"v{number}" for number in range(1, 29)]

# The 31 transaction fields, as named in tables and in the wire format (CSV files and messages).
TXN_COLUMNS = ["txn_time", *FEATURES, "amount", "clazz"]
WIRE_FIELDS = ["Time", *(name.upper() for name in FEATURES), "Amount", "Class"]

ALERT_KEY = ["txn_time", "amount"]
ALERT_VALUES = ["fraud_probability", "prediction", "clazz"]
# The five alert fields, as named in tables and in external sinks (the JSON feed and databases).
ALERT_COLUMNS = [*ALERT_KEY, *ALERT_VALUES]
ALERT_FIELDS = ["time", "amount", "fraud_probability", "prediction", "clazz"]

# The unique key of a message, and the ordering that determines precedence in alert upserts.
MESSAGE_POSITION = ["shard_id", "msg_offset"]
ARRIVAL_ORDER = ["sent_at", *MESSAGE_POSITION]

# A transaction is predicted as fraud, or tagged as high risk, strictly above these probabilities.
FRAUD_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.80

MINUTE = 60
HOUR = 3600
DAY = 86400


def column_name(field: str) -> str:
    """Map a CSV or message field to its table column name. For features, this lowercases the first letter."""
    return dict(zip(WIRE_FIELDS, TXN_COLUMNS)).get(field, field[0].lower() + field[1:])


def field_name(column: str) -> str:
    return dict(zip(TXN_COLUMNS, WIRE_FIELDS)).get(
        column, column[0].upper() + column[1:]
    )


def build_double_schema(columns: list[str]) -> str:
    """Build a DDL schema string with every given column typed as double."""
    return ", ".join(f"{name} double" for name in columns)


TXN_SCHEMA = build_double_schema(TXN_COLUMNS)
ALERT_SCHEMA = build_double_schema(ALERT_COLUMNS)
ALERT_WRITE_SCHEMA = f"batch_id bigint, {ALERT_SCHEMA}"
MESSAGE_SCHEMA = "shard_id bigint, msg_offset bigint, sent_at timestamp, payload binary"
MODEL_SCHEMA = "model_id bigint, saved_at timestamp, tree_count int, max_depth int"
NODE_SCHEMA = (
    "model_id bigint, tree_no bigint, node_no bigint, feature_index int, threshold double, "
    "left_no bigint, right_no bigint, train_rows bigint, fraud_share double"
)

TABLE_SCHEMAS = {
    "card_txns": f"txn_id bigint, {TXN_SCHEMA}",
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "txn_messages": MESSAGE_SCHEMA,
    "stored_alerts": ALERT_SCHEMA,
    "alert_writes": ALERT_WRITE_SCHEMA,
    "forest_models": MODEL_SCHEMA,
    "forest_nodes": NODE_SCHEMA,
}
