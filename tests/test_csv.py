"""Tests for reading CSV exports. All lines, including the deliberately malformed ones, are synthetic."""

import json
import math
from pathlib import Path

import pytest

from cardsieve.jobs.exports import (
    PublishReport,
    ingest_lines,
    publish_exports,
    train_and_publish,
)
from cardsieve.models.store import load_forest
from cardsieve.operators.csv_lines import infer_column_types, parse_csv_lines
from cardsieve.plans import exports
from cardsieve.plans.inputs_sql import FINITE_TXN_SELECT_LIST, PARSED_LINES
from cardsieve.schema import TXN_COLUMNS, WIRE_FIELDS
from cardsieve.sources.csv_exports import (
    feature_columns,
    read_exports,
    restore_exports,
    scan_csv,
    with_line_ids,
)
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import checkpoint_rows
from cardsieve.sources.topics import FolderTopic
from tests.comparing import to_tuples, assert_same_rows, run_sql
from tests.made_up import HEADER, NAN, csv_line, make_df, make_txn


def make_csv_lines_df(spark, lines, file_id=1):
    return make_df(
        spark,
        "csv_lines",
        [(file_id, line_no, text) for line_no, text in enumerate(lines, 1)],
    )


def test_parser_accepts_only_decimal_nan_or_empty_values(spark):
    valid_fields = {
        "1": 1.0,
        "+1.50": 1.5,
        "-.5": -0.5,
        "2.": 2.0,
        "1E+2": 100.0,
        " 7 ": 7.0,
        '"3"': 3.0,
        '" 3 "': 3.0,
    }
    valid_fields |= {
        "": None,
        '""': None,
        "NaN": NAN,
        '"NaN"': NAN,
        "007": 7.0,
        "0." + "3" * 5000: 1 / 3,
    }
    invalid_fields = [
        "12d",
        "0x1p3",
        "Inf",
        "Infinity",
        "nan",
        "1e",
        "-",
        ".",
        " ",
        "1 2",
        '"1,5"',
        "1_000",
        "١٢",
        '1"2"',
        "\t1",
    ]
    parsed_df = parse_csv_lines(
        make_csv_lines_df(
            spark,
            [
                csv_line(make_txn(v3=field, v4=4.0))
                for field in [*valid_fields, *invalid_fields]
            ],
        )
    )
    expected = [("good", value, 4.0) for value in valid_fields.values()] + [
        ("bad_value", None, None)
    ] * len(invalid_fields)
    assert_same_rows(
        parsed_df.select("line_no", "status", "v3", "v4").collect(),
        [(line_no, *row) for line_no, row in enumerate(expected, 1)],
    )


def test_parser_assigns_line_status(spark):
    line = csv_line(make_txn())
    cases = {
        "": "blank",
        "   ": "blank",
        HEADER: "header",
        ",".join(f'"{name}"' for name in WIRE_FIELDS): "header",
        HEADER.lower(): "bad_value",
        "," * 30: "good",
        f"{line},": "field_count",
        line.partition(",")[2]: "field_count",
        f'"{line}': "field_count",
        "ошибка " * 20_000: "field_count",
    }
    assert (
        dict(
            parse_csv_lines(make_csv_lines_df(spark, cases))
            .select("line_text", "status")
            .collect()
        )
        == cases
    )


def test_type_inference_includes_malformed_lines(spark):
    lines = [
        '"Value",v2,Time,Void',
        "1,1.0,x",
        "",
        '" -2 ",NaN,3,"",surplus',
        "3",
        HEADER,
    ]
    assert sorted(
        infer_column_types(make_csv_lines_df(spark, lines)).drop("file_id").collect()
    ) == [
        (1, "Value", True, "integer", 0),
        (2, "v2", False, "double", 1),
        (3, "Time", False, "string", 1),
        (4, "Void", True, "string", 3),
    ]


def test_digit_stripping_preserves_inferred_type(spark):
    fields_by_type = {
        "integer": ["-12", "+7", '"-3"', " -4 "],
        "double": ["-1.", "-.5", "12.50", '"-2e-3"', "1.5E7"],
    }
    fields_by_type["string"] = [
        "--1",
        "1.2.3",
        "1..2",
        "-",
        "1-2",
        '"1,-2"',
        '1"2"',
        "12a",
        "1.e",
    ]
    cases = [
        (field, data_type)
        for data_type, fields in fields_by_type.items()
        for field in fields
    ]
    lines = [
        ",".join(f"C{i}" for i in range(len(cases))),
        ",".join(field for field, _ in cases),
    ]
    inferred = (
        infer_column_types(make_csv_lines_df(spark, lines))
        .orderBy("column_no")
        .collect()
    )
    assert [column.inferred_type for column in inferred] == [
        data_type for _, data_type in cases
    ]


def test_ingest_writes_transactions_and_quarantines_malformed_lines(spark, tmp_path):
    ingest_lines(
        make_csv_lines_df(
            spark, [HEADER, csv_line(make_txn(v1=2.0)), "", "1,2"], file_id=8
        ),
        str(tmp_path),
    )
    lines_path = f"{PublishedFolder(spark, str(tmp_path)).latest().path}/lines"
    assert spark.read.parquet(f"{lines_path}/area=transactions").select(
        *TXN_COLUMNS
    ).collect() == [make_txn(v1=2.0)]
    quarantined_df = spark.read.parquet(f"{lines_path}/area=quarantine").select(
        "file_id", "line_no", "line_text", "status"
    )
    assert quarantined_df.collect() == [(8, 4, "1,2", "field_count")]


def test_restored_exports_preserve_line_numbers(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "500")
    line_numbers = [
        line_no for line_no in range(2, 40) if line_no not in (5, 11, 12, 20)
    ]
    line_ids = [
        (file_id, line_no) for file_id in (-3, 2**40) for line_no in line_numbers
    ]
    archive = [
        (file_id, line_no, csv_line(make_txn(v1=line_no)))
        for file_id, line_no in line_ids
    ]
    archive += [(-3, 1, HEADER), (2**40, 1, HEADER)]
    restore_exports(
        make_df(spark, "csv_lines", archive), f"{tmp_path}/csv", piece_lines=10
    )

    part_files = list(Path(tmp_path).rglob("part-*"))
    assert len(part_files) == 8 and all(
        part_file.read_text().startswith(f"{HEADER}\n") for part_file in part_files
    )
    lines_df = with_line_ids(
        checkpoint_rows(read_exports(spark, f"{tmp_path}/csv"))
    ).where("status = 'good'")
    assert sorted(lines_df.select("file_id", "line_no", "fields.V1").collect()) == [
        (*line_id, line_id[1]) for line_id in line_ids
    ]


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    lines = [HEADER, *(csv_line(make_txn(v1=line_no)) for line_no in range(2, 60))]
    (tmp_path / "windows.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "unix.csv").write_text("\n".join(lines) + "\n")
    rows = with_line_ids(checkpoint_rows(read_exports(spark, str(tmp_path)))).collect()
    assert (
        len({(row.file_id, row.line_no) for row in rows}) == len(rows) == 2 * len(lines)
    )
    assert all(
        row.status == "header" if row.line_no == 1 else row.fields.V1 == row.line_no
        for row in rows
    )


def test_scan_resolves_columns_by_header_name(spark, tmp_path):
    rows = [make_txn(v1=1.5, clazz=1), make_txn(v2="n/a", amount=None, clazz=0)]
    lines = [
        ",".join(["Note", *reversed(WIRE_FIELDS)]),
        *(csv_line(["x", *reversed(row)]) for row in rows),
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    scanned_df = scan_csv(spark, str(tmp_path))
    assert scanned_df.dtypes == [(name, "double") for name in TXN_COLUMNS]
    assert scanned_df.collect() == [
        make_txn(v1=1.5, clazz=1.0),
        make_txn(v2=None, amount=None),
    ]


def test_publish_counts_malformed_lines_and_sends_valid_rows(spark, tmp_path):
    rows = [make_txn(v1=math.pi), make_txn(v1=math.pi), make_txn(v1=NAN, clazz=None)]
    (tmp_path / "export.csv").write_text(
        "\n".join([HEADER, *map(csv_line, rows), "", "1,2", HEADER])
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    assert publish_exports(spark, f"{tmp_path}/export.csv", topic) == PublishReport(
        messages=3, bad_lines=1
    )
    published_rows = [
        tuple(json.loads(row.payload).values())
        for row in topic.read(spark).orderBy("msg_offset").collect()
    ]
    assert published_rows == [rows[0], rows[1], make_txn(v1=None, clazz=None)]


def test_column_order_does_not_affect_messages_or_model(spark, tmp_path):
    rows = [
        make_txn(amount=999.5 * (i % 2), v1=i % 7, v2=i % 5, clazz=i % 2)
        for i in range(60)
    ]
    results = []
    for name, column_order in {
        "usual": range(31),
        "amount_second": [0, 29, *range(1, 29), 30],
    }.items():
        (tmp_path / name).mkdir()
        lines = (
            csv_line([row[i] for i in column_order]) for row in [WIRE_FIELDS, *rows]
        )
        (tmp_path / name / "export.csv").write_text("\n".join(lines))
        topic, model_dir = (
            FolderTopic(f"{tmp_path}/{name}-topic"),
            f"{tmp_path}/{name}-model",
        )
        assert train_and_publish(spark, f"{tmp_path}/{name}", model_dir, topic) < 0.8
        results.append(
            (
                sorted(row.payload for row in topic.read(spark).collect()),
                load_forest(spark, model_dir),
            )
        )
    assert results[0] == results[1]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/a.csv").write_text(
        '"V10",Note,V2,Time\n1,"paid, late",2,3\n4,17,NaN,6\nV10,Note,V2,Time\nx,y,7,8'
    )
    (tmp_path / "csv/b.csv").write_text("\nAmount,V2\n9.5,10\n1,2,3")
    topic = FolderTopic(f"{tmp_path}/topic")
    assert publish_exports(spark, f"{tmp_path}/csv", topic) == PublishReport(
        messages=3, bad_lines=2
    )
    assert sorted(row.payload.decode() for row in topic.read(spark).collect()) == [
        '{"Time":3.0,"V2":2.0,"V10":1.0,"Amount":null,"Note":"paid, late"}',
        '{"Time":6.0,"V2":null,"V10":4.0,"Amount":null,"Note":17}',
        '{"Time":null,"V2":10.0,"V10":null,"Amount":9.5,"Note":null}',
    ]
    assert feature_columns(read_exports(spark, f"{tmp_path}/csv")) == ["v2", "v10"]


@pytest.mark.parametrize(
    "first_line",
    [csv_line(make_txn()), "V1,V1,Class", "V1,v1,Class"],
    ids=["none", "twice", "case"],
)
def test_rejects_file_with_missing_or_invalid_header(spark, tmp_path, first_line):
    (tmp_path / "export.csv").write_text(first_line)
    with pytest.raises(ValueError, match="no header|only in case"):
        read_exports(spark, str(tmp_path))


def test_valid_lines_round_trip_through_topic(spark, data_dir):
    messages = to_tuples(exports.publish_transactions(spark, data_dir).toArrow())
    for payload_json, *values in messages:
        assert list(json.loads(payload_json).items()) == list(zip(WIRE_FIELDS, values))
    valid_lines = run_sql(
        data_dir,
        f"SELECT {FINITE_TXN_SELECT_LIST} FROM {PARSED_LINES} WHERE status = 'good'",
    )
    assert_same_rows([values for _, *values in messages], to_tuples(valid_lines))
