"""Shared DuckDB subqueries for CSV parsing, message decoding and scoring, used to build the reference SQL."""

from cardsieve.schema import FEATURES, TXN_COLUMNS, WIRE_FIELDS

TXN_SELECT_LIST = ", ".join(TXN_COLUMNS)
FEATURE_SELECT_LIST = ", ".join(FEATURES)
ALERT_SELECT_LIST = "txn_time, amount, fraud_probability, prediction, clazz"

IS_SCORABLE = (
    "coalesce(" + " AND ".join(f"NOT isnan({name})" for name in FEATURES) + ", false)"
)
HAS_VALID_KEY = "coalesce(isfinite(txn_time) AND isfinite(amount), false)"
IS_ALERT = "(prediction = 1 OR clazz = 1)"
LABEL_GROUP = (
    "CASE clazz WHEN 1 THEN 'fraud' WHEN 0 THEN 'honest' ELSE 'unlabelled' END"
)
DAY_NO = "floor(txn_time / 86400)::BIGINT"
HOUR_NO = "floor(txn_time / 3600)::BIGINT"
SENT_DATE = "make_timestamp(epoch_us(sent_at))::DATE"
ALERT_TIEBREAK_ORDER = "fraud_probability DESC, prediction DESC, clazz DESC NULLS LAST"
FINITE_TXN_SELECT_LIST = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in TXN_COLUMNS
)

FEED = "(SELECT * FROM stored_alerts WHERE prediction = 1)"
LABELLED = "(SELECT * FROM card_txns WHERE clazz IN (0, 1))"

FEED_AGGREGATES = """
    count(*) AS alert_count, avg(fraud_probability) AS avg_probability, avg(amount) AS avg_amount,
    greatest(max(amount), 0) AS max_amount, greatest(max(txn_time), 0) AS latest_time"""

CSV_NUMBER_PATTERN = r"NaN| *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

CSV_FIELDS = """(
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',((?:"[^"]*"?|[^,"])*)', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\\1')
    ) AS fields
    FROM csv_lines
)"""

CSV_DATA_LINES = f"(SELECT * FROM {CSV_FIELDS} WHERE trim(line_text, ' ') <> '' AND fields <> {WIRE_FIELDS})"

_CSV_VALUES = ", ".join(
    f"CASE WHEN status = 'good' THEN try_cast(fields[{index}] AS DOUBLE) END AS {name}"
    for index, name in enumerate(TXN_COLUMNS, 1)
)

PARSED_LINES = f"""(
    SELECT file_id, line_no, status, {_CSV_VALUES}
    FROM (
        SELECT *, CASE
            WHEN len(fields) <> 31 THEN 'field_count'
            WHEN list_bool_and(list_transform(fields, lambda field: regexp_full_match(field, '|{CSV_NUMBER_PATTERN}')))
                THEN 'good'
            ELSE 'bad_value'
        END AS status
        FROM {CSV_DATA_LINES}
    )
)"""

_JSON_VALUES = ", ".join(
    f"""try_cast(CASE WHEN members[{index}]::VARCHAR IN ('"NaN"', '"Infinity"', '"-Infinity"')
        THEN members[{index}] ->> '$' ELSE members[{index}]::VARCHAR END AS DOUBLE) AS {name}"""
    for index, name in enumerate(TXN_COLUMNS, 1)
)

# DuckDB's JSON parser is more lenient than the message format and keeps the first value of a duplicate key.
DECODED = f"""(
    SELECT shard_id, msg_offset, sent_at, payload, members IS NOT NULL AS well_formed, {_JSON_VALUES}
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{{]') THEN body END,
                               {[f"$.{field}" for field in WIRE_FIELDS]}) AS members
        FROM (SELECT *, try(decode(payload)) AS body FROM txn_messages)
    )
)"""

ALL_MODELS = "true"
CURRENT_MODEL = "model_id = (SELECT max(model_id) FROM forest_nodes)"


def visited_nodes(rows: str, key: str, models: str = CURRENT_MODEL) -> str:
    """Build a subquery of each scorable row's decision paths, with each step's split feature and fraud share delta."""
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT {key}, [{FEATURE_SELECT_LIST}] AS x, root.*, NULL::INTEGER AS via_feature, 0::DOUBLE AS credit
            FROM (SELECT *, 0 AS start_no FROM {rows} WHERE {IS_SCORABLE}) scorable
            JOIN (SELECT * FROM forest_nodes WHERE {models}) root ON root.node_no = start_no
            UNION ALL
            SELECT {key}, x, child.*, walk.feature_index, child.fraud_share - walk.fraud_share
            FROM walk JOIN forest_nodes child
              ON child.model_id = walk.model_id AND child.tree_no = walk.tree_no AND child.node_no =
                 CASE WHEN x[walk.feature_index + 1] <= walk.threshold THEN walk.left_no ELSE walk.right_no END
        )
        SELECT * EXCLUDE (x) FROM walk
    )"""


def scored(rows: str, key: str = "txn_id", models: str = CURRENT_MODEL) -> str:
    """Build a subquery of scorable rows with each selected model's fraud probability and prediction."""
    return f"""(
        SELECT *, (fraud_probability > 0.5)::DOUBLE AS prediction
        FROM {rows} source JOIN (
            SELECT {key}, model_id,
                   list_reduce(list(fraud_share ORDER BY tree_no), lambda total, vote: total + vote) AS fraud_votes,
                   fraud_votes / count(*) AS fraud_probability
            FROM {visited_nodes(rows, key, models)} WHERE left_no = -1 GROUP BY {key}, model_id
        ) verdicts USING ({key})
    )"""


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def sum_amount_where(condition: str) -> str:
    return f"coalesce(sum(amount) FILTER (isfinite(amount) AND {condition}), 0)"


def ratio(numerator: str, denominator: str) -> str:
    return f"({numerator}) / nullif({denominator}, 0)"


SCORED_HISTORY = scored("card_txns")
SCORED_LABELLED = scored(LABELLED)
SCORED_MESSAGES = scored(DECODED, "shard_id, msg_offset")

TRUE_POSITIVE_COUNT = count_where("prediction = 1 AND clazz = 1")
FALSE_POSITIVE_COUNT = count_where("prediction = 1 AND clazz = 0")
FALSE_NEGATIVE_COUNT = count_where("prediction = 0 AND clazz = 1")
FRAUD_COUNT = count_where("clazz = 1")
LEGITIMATE_COUNT = count_where("clazz = 0")
