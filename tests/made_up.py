"""Test data builders. All transactions, messages, CSV lines and models here are synthetic."""

import json
import math
import os
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from cardsieve.models.forest import Forest, Node
from cardsieve.schema import FEATURES, TABLE_SCHEMAS, TXN_COLUMNS, WIRE_FIELDS

NAN, INF = math.nan, math.inf
HEADER = ",".join(WIRE_FIELDS)
START_TIME = datetime(2025, 3, 10, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table_name, rows) -> pa.Table:
    fields = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table_name, rows):
    """Build a multi-partition DataFrame from the rows, using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows)).repartition(3)


def add_file(data_dir, table_name, rows) -> str:
    """Append a Parquet file with a later modification time than the previous files and return the table path."""
    table_dir = f"{data_dir}/{table_name}.parquet"
    os.makedirs(table_dir, exist_ok=True)
    file_index = len(os.listdir(table_dir))
    pq.write_table(make_arrow_table(table_name, rows), f"{table_dir}/.writing")
    os.utime(f"{table_dir}/.writing", (START_TIME.timestamp() + file_index,) * 2)
    os.rename(f"{table_dir}/.writing", f"{table_dir}/part-{file_index:03d}.parquet")
    return table_dir


def make_txn(**values) -> tuple:
    """Build a 31-field transaction. Unless overridden, it is non-fraudulent and all features are 0."""
    defaults = {"txn_time": 100.0, "amount": 5.0}
    return tuple(values.get(name, defaults.get(name, 0.0)) for name in TXN_COLUMNS)


def payload(values) -> bytes:
    return json.dumps(dict(zip(WIRE_FIELDS, values)), separators=(",", ":")).encode()


def make_message(offset, second=0, shard=0, **values) -> tuple:
    return (
        shard,
        offset,
        START_TIME + timedelta(seconds=second),
        payload(make_txn(**values)),
    )


def csv_line(values) -> str:
    return ",".join(
        "" if value is None else "NaN" if value != value else str(value)
        for value in values
    )


def make_step_tree_nodes(model_id=1, shares=(0.125, 0.625, 0.875)) -> list[Node]:
    """Build one tree whose fraud probabilities for v1 <= 0, 0 < v1 <= 1 and v1 > 1 are given by `shares`."""
    return [
        Node(model_id, 0, 0, 0, 0.0, 1, 2, 100, 0.25),
        Node(model_id, 0, 1, -1, 0.0, -1, -1, 80, shares[0]),
        Node(model_id, 0, 2, 0, 1.0, 3, 4, 20, 0.75),
        Node(model_id, 0, 3, -1, 0.0, -1, -1, 10, shares[1]),
        Node(model_id, 0, 4, -1, 0.0, -1, -1, 10, shares[2]),
    ]


def make_forest(nodes) -> Forest:
    tree_numbers = sorted({node.tree_no for node in nodes})
    return Forest(
        nodes[0].model_id,
        [
            {node.node_no: node for node in nodes if node.tree_no == tree_no}
            for tree_no in tree_numbers
        ],
    )


def random_nodes(rng: random.Random, model_id, trees, depth) -> list[Node]:
    """Generate unbalanced trees that split on the first six features.

    Fraud probabilities are multiples of 1/16 to produce ties, including at exactly 0.5.
    """
    nodes = []

    def build_subtree(tree_no, node_no, remaining_depth):
        fraud_share = rng.randint(0, 16) / 16
        if remaining_depth == 0 or rng.random() < 0.12:
            nodes.append(
                Node(model_id, tree_no, node_no, -1, 0.0, -1, -1, 1, fraud_share)
            )
            return
        left, right = 2 * node_no + 2, 2 * node_no + 1
        feature_index = rng.randrange(6)
        threshold = rng.randint(-4, 4) / 4
        nodes.append(
            Node(
                model_id,
                tree_no,
                node_no,
                feature_index,
                threshold,
                left,
                right,
                2,
                fraud_share,
            )
        )
        build_subtree(tree_no, left, remaining_depth - 1)
        build_subtree(tree_no, right, remaining_depth - 1)

    for tree_no in range(trees):
        build_subtree(tree_no, 0, depth)
    return nodes


def reference_predict_proba(forest: Forest, features) -> float:
    """Compute the fraud probability for one row by traversing each tree and averaging the leaf values."""
    probability_sum = 0.0
    for tree in forest.trees:
        node = tree[0]
        while node.left_no != -1:
            node = tree[
                (
                    node.left_no
                    if features[node.feature_index] <= node.threshold
                    else node.right_no
                )
            ]
        probability_sum += node.fraud_share
    return probability_sum / len(forest.trees)


def make_edge_case_txn(rng: random.Random) -> tuple:
    """Generate a random transaction. About a third share a hot key, and many contain null, NaN or infinity."""
    clazz = rng.choice([0.0] * 6 + [1.0] * 3 + [None, -1.0])
    values = {name: round(4 * rng.gauss(clazz == 1, 1)) / 4 for name in FEATURES}
    values.update(
        v7=rng.gauss(0, 1), v8=rng.gauss(1e6, 1), v9=rng.gauss(0, 1e-7), clazz=clazz
    )
    if rng.random() < 2 / 3:
        values["txn_time"] = rng.choice(
            [rng.randint(-20, 40) * 60.0, rng.uniform(-9e4, 3e5), -0.0, 86400.0]
        )
        values["amount"] = rng.choice(
            [5.0, 10.0, 0.0, -3.5, 100.0, 1000.0, round(rng.uniform(0, 2000), 2)]
        )
    for columns in (FEATURES[:3], ["txn_time", "amount"]):
        if rng.random() < 0.15:
            values[rng.choice(columns)] = rng.choice([None, NAN, INF, -INF])
    return make_txn(**values)


def make_edge_case_tables(seed=7) -> dict[str, list[tuple]]:
    """Generate small versions of all tables, covering the edge cases their data contracts allow."""
    rng = random.Random(seed)
    txns = [make_edge_case_txn(rng) for _ in range(400)]
    txns += rng.sample(txns, 40)

    bodies = [payload(make_edge_case_txn(rng)) for _ in range(240)] + [
        payload(values) for values in txns[:30]
    ]
    bodies += [
        None,
        b"",
        b"ping",
        b"{}",
        b"[1]",
        b"\xff\xfe",
        bodies[0][:50],
        bodies[1].replace(b'"V3"', b'"v3"'),
    ]
    bodies += [body.replace(b",", b",\n ") for body in bodies[:20]] + [
        payload(make_txn(clazz=1.0))
    ] * 120
    rng.shuffle(bodies)
    offsets = {0: 2**33 - 40, 1: -5, 7: 0}
    messages = []
    for body in bodies:
        shard = rng.choice([0, 0, 1, 7])
        offsets[shard] += rng.choice([1] * 12 + [2, 9, 40_000])
        messages.append(
            (
                shard,
                offsets[shard],
                START_TIME + timedelta(hours=6 * rng.randint(-1, 12)),
                body,
            )
        )

    lines = [(9, 1, HEADER)]
    edge_case_lines = ["", "  ", HEADER, "1,2,3", csv_line(make_txn()) + ",1"]
    edge_case_lines += [
        csv_line(make_txn(v4="1,5")),
        csv_line(make_txn(v4='"1,5"')),
        "né",
    ]
    for file_id, row_count in ((2**35, 200), (3, 60)):
        file_lines = [csv_line(make_edge_case_txn(rng)) for _ in range(row_count)] + (
            edge_case_lines if file_id == 3 else []
        )
        rng.shuffle(file_lines)
        lines += [
            (file_id, line_no, text)
            for line_no, text in enumerate([HEADER, *file_lines], 1)
        ]

    def generate_prediction_fields():
        probability = rng.choice([0.0, 0.5, 0.8, 0.8004, 0.8125, 1.0])
        return probability, rng.choice([0.0, 1.0, 1.0]), rng.choice([0.0, 1.0, None])

    txn_keys = {(row[0], row[-2]) for row in txns}
    valid_keys = sorted(
        key
        for key in txn_keys
        if all(value is not None and math.isfinite(value) for value in key)
    )
    write_keys = [*valid_keys[::3], *[(100.0, 5.0)] * 30, (None, 1.0), (1.0, None)]
    writes = [
        (
            rng.choice([-2, 0, 1, 5, 6, 2**34]),
            *rng.choice(write_keys),
            *generate_prediction_fields(),
        )
        for _ in range(400)
    ]
    tables = {
        "card_txns": [(3 * i - 200, *values) for i, values in enumerate(txns)],
        "csv_lines": lines,
        "txn_messages": messages,
        "stored_alerts": [
            (*key, *generate_prediction_fields())
            for key in sorted({*valid_keys[::2], (100.0, 5.0), (7.5, 7.5)})
        ],
        "alert_writes": [*writes, *writes[:30], (3, None, None, 0.9, 1.0, 1.0)],
        "forest_models": [
            (2, START_TIME + timedelta(days=1), 4, 3),
            (5, START_TIME + timedelta(days=1), 2, 2),
            (9, START_TIME, 4, 4),
        ],
        "forest_nodes": [
            *random_nodes(rng, 2, 4, 3),
            *random_nodes(rng, 5, 2, 2),
            *random_nodes(rng, 9, 4, 4),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_tables(data_dir, tables, files=3) -> str:
    for table_name, rows in tables.items():
        for file_index in range(files):
            add_file(data_dir, table_name, rows[file_index::files])
    return str(data_dir)
