"""Test message decoding against Python's JSON parser. All payloads, including corrupted ones, are synthetic."""

import json
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.operators.messages import (
    decode_messages,
    encode_messages,
    message_outcome,
)
from cardsieve.plans import steps
from cardsieve.schema import TXN_COLUMNS, WIRE_FIELDS
from tests.comparing import to_tuples, run_sql
from tests.made_up import (
    INF,
    NAN,
    START_TIME,
    make_df,
    make_edge_case_txn,
    payload,
    make_txn,
)

VALID_PAYLOAD = payload(make_txn(v1=1.5))
NON_FINITE_LITERALS = {"NaN": NAN, "Infinity": INF, "-Infinity": -INF}


def with_v1(text: str) -> bytes:
    return VALID_PAYLOAD.replace(b'"V1":1.5', f'"V1":{text}'.encode())


def reference_decode(body: bytes | None) -> tuple:
    """Return whether the payload is well formed, followed by its 31 field values."""
    try:
        parsed = json.loads((body or b"").decode(), parse_int=float)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return False, *[None] * len(WIRE_FIELDS)
    values = (parsed.get(name) for name in WIRE_FIELDS)
    return True, *(
        value if isinstance(value, float) else NON_FINITE_LITERALS.get(str(value))
        for value in values
    )


def make_messages_df(spark, bodies):
    return make_df(
        spark,
        "txn_messages",
        [(0, offset, START_TIME, body) for offset, body in enumerate(bodies)],
    )


def assert_decode_matches_reference(spark, bodies):
    decoded_df = decode_messages(make_messages_df(spark, bodies)).select(
        "msg_offset", "well_formed", *TXN_COLUMNS
    )
    actual = {offset: values for offset, *values in to_tuples(decoded_df.toArrow())}
    assert len(actual) == len(bodies)
    for offset, body in enumerate(bodies):
        pairs = zip(actual[offset], reference_decode(body), strict=True)
        assert all(a == b or (a != a and b != b) for a, b in pairs), body[:500]


def nullify_non_finite(values):
    return [
        value if value is not None and math.isfinite(value) else None
        for value in values
    ]


def test_decode_handles_valid_and_invalid_field_values(spark):
    numbers = [
        "1",
        "-0",
        "1e3",
        "-2.5E-3",
        "1e999",
        "-1e999",
        "1e-999",
        "9" * 40,
        "0." + "3" * 2000,
    ]
    non_finite = [
        "NaN",
        '"NaN"',
        "Infinity",
        '"Infinity"',
        "-Infinity",
        '"-Infinity"',
        '"\\u004eaN"',
    ]
    others = [
        "null",
        "true",
        '"1.5"',
        '""',
        '"x"',
        '"nan"',
        '"+INF"',
        '"_NaN"',
        '"\\"Infinity\\""',
        "[1]",
        '{"V1":2}',
    ]
    malformed = [
        "+1",
        "01",
        "1.",
        ".5",
        "0x10",
        "1d",
        "nan",
        "+INF",
        "-NaN",
        "+Infinity",
        "'1'",
        "",
        "1 2",
        '"open',
    ]
    assert_decode_matches_reference(
        spark, [with_v1(text) for text in numbers + non_finite + others + malformed]
    )


def test_decode_handles_key_variants_field_order_and_whitespace(spark):
    duplicate_keys = [
        '1,"V1":2',
        '1,"V1":null',
        '1,"V1":"2"',
        '"x","V1":2',
        '1,"V1":[]',
        '1,"\\u00561":3',
    ]
    bodies = [
        *map(with_v1, duplicate_keys),
        VALID_PAYLOAD.replace(b'"V1"', b'"v1"'),
        VALID_PAYLOAD.replace(b",", b" ,\n\t"),
        b" \r\n" + VALID_PAYLOAD + b"\n",
        json.dumps(dict(reversed(json.loads(VALID_PAYLOAD).items()))).encode(),
        with_v1('1,"previous":{"V1":7,"hops":[NaN,{}]}'),
        with_v1('1,"broken":"yes","last":1,"body":[]'),
        with_v1('1,"note":"' + 'é}\\"' * 20_000 + '"'),
        b"{}",
    ]
    assert_decode_matches_reference(spark, bodies)


def test_decode_returns_nulls_unless_payload_is_single_json_object(spark):
    suffixes = [
        b"x",
        b"}",
        b"]",
        b",",
        b" 1",
        VALID_PAYLOAD,
        b"," + VALID_PAYLOAD,
        b',{"last":1}]}',
        b"\x00",
        b"//",
    ]
    bodies = [
        None,
        b"",
        b" ",
        b"}",
        b"null",
        b"null}",
        b"null }",
        b"12",
        b'"{}"',
        b"[]",
        b"[]}",
        b"[" + VALID_PAYLOAD + b"]",
    ]
    bodies += [
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD[:-1] + b",}",
        VALID_PAYLOAD.replace(b'"', b"'"),
        b"{NaN:1}",
        b"\xef\xbb\xbf" + VALID_PAYLOAD,
    ]
    bodies += [
        VALID_PAYLOAD[:-1] + b',"note":"\xff"}',
        VALID_PAYLOAD.decode().encode("utf-16"),
        *(VALID_PAYLOAD + suffix for suffix in suffixes),
    ]
    assert not any(reference_decode(body)[0] for body in bodies)
    assert_decode_matches_reference(spark, bodies)


def test_decode_handles_fuzzed_payloads(spark):
    rng = random.Random(3)
    fragments = [b"", b"NaN", b"-Infinity", b"null", b'"V2":', b"\xc3"]
    fragments += [bytes([byte]) for byte in b'{}[]",:\\ \n-.e01_']
    bodies = []
    for _ in range(4000):
        body = payload(make_edge_case_txn(rng))
        for _ in range(rng.randint(1, 2)):
            position = rng.choice(
                [0, len(body) - 1, len(body), *rng.sample(range(len(body)), 9)]
            )
            body = (
                body[:position]
                + rng.choice(fragments)
                + body[position + rng.choice([0, 1, 3]) :]
            )
        bodies.append(body)
    assert_decode_matches_reference(spark, bodies)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.floats()] * len(TXN_COLUMNS)),
        min_size=5,
        max_size=10,
    )
)
def test_encode_decode_round_trip_preserves_finite_values_exactly(spark, txns):
    txns_df = make_df(
        spark, "card_txns", [(txn_id, *values) for txn_id, values in enumerate(txns)]
    ).orderBy("txn_id")
    decoded = decode_messages(encode_messages(txns_df)).select(*TXN_COLUMNS).collect()
    assert [list(row) for row in decoded] == [
        nullify_non_finite(values) for values in txns
    ]


def test_encoded_messages_contain_all_fields_in_order(spark, odd_dir):
    payloads = dict(steps.json_encode(spark, odd_dir).collect())
    txns = to_tuples(run_sql(odd_dir, "FROM card_txns"))
    assert len(payloads) == len(txns)
    for txn_id, *values in txns:
        assert list(json.loads(payloads[txn_id]).items()) == list(
            zip(WIRE_FIELDS, nullify_non_finite(values))
        )


def test_first_rejection_reason_takes_precedence(spark):
    cases = [
        (None, "empty"),
        (b"", "empty"),
        (b" ", "malformed"),
        (b"[1]", "malformed"),
        (b"{}", "missing_feature"),
        (payload(make_txn(v1=NAN, v2=None)), "missing_feature"),
        (payload(make_txn(v1=NAN, amount=None)), "nan_feature"),
        (payload(make_txn(amount=INF)), "no_key"),
        (payload(make_txn(v1=INF, v2=-INF, clazz=None)), "ok"),
    ]
    decoded_df = decode_messages(make_messages_df(spark, [body for body, _ in cases]))
    outcomes = sorted(decoded_df.select("msg_offset", message_outcome()).collect())
    assert [outcome for _, outcome in outcomes] == [outcome for _, outcome in cases]
