"""Read and write CSV transaction exports. Each file has its own header, usually Time, V1..V28, Amount, Class."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions import csv_text
from cardsieve.operators.csv_lines import is_good_line
from cardsieve.operators.features import resolve_feature_columns
from cardsieve.operators.projection import with_columns_evaluated_once
from cardsieve.schema import (
    CSV_FEATURE_PREFIX,
    TXN_COLUMNS,
    WIRE_FIELDS,
    column_name,
    field_name,
)
from cardsieve.sources.text_files import number_lines, read_lines

LINES_PER_CHUNK = 50_000
# Each distinct header adds a parser to the query plan.
MAX_HEADER_LAYOUTS = 64


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read every line with its ``status``, parsing ``good`` lines into the ``fields`` struct.

    Each file is parsed using its own header. The struct merges the columns of all files, with nulls for missing ones,
    in a canonical order: Time, features by number, Amount, Class, then any others. Lines are not shuffled.
    """
    lines = read_lines(spark, path)
    text = F.col("line_text")
    *other_layouts, (default_header, _) = _collect_header_layouts(
        read_lines(spark, path, first_splits=True)
    ) or [(WIRE_FIELDS, [])]
    names = sorted(
        {*default_header, *(name for header, _ in other_layouts for name in header)},
        key=_field_sort_key,
    )
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"Some of the columns {names} differ only in case")

    def dispatch_by_layout(build_expr) -> Column:
        expr = build_expr(default_header)
        for header, path_hashes in other_layouts:
            expr = F.when(
                F.xxhash64("file_path").isin(path_hashes), build_expr(header)
            ).otherwise(expr)
        return expr

    def parse_fields(header: Sequence[str]) -> Column:
        def align_fields(record: Column) -> Column:
            return F.struct(
                *(record[name] if name in header else F.lit(None) for name in names)
            )

        parsed = F.array(
            F.from_csv(
                text, csv_text.build_fields_schema(header).toDDL(), {"escape": '"'}
            )
        )
        return F.transform(parsed, align_fields)[0].cast(
            csv_text.build_fields_schema(names)
        )

    classified_df = with_columns_evaluated_once(
        lines,
        status=dispatch_by_layout(lambda header: csv_text.classify_line(text, header)),
    )
    return with_columns_evaluated_once(
        classified_df, fields=F.when(is_good_line(), dispatch_by_layout(parse_fields))
    )


def feature_columns(lines: DataFrame) -> list[str]:
    """Return the table column names of the features in the output of ``read_exports``."""
    return [
        column_name(name)
        for name in resolve_feature_columns(
            lines.select("fields.*"), CSV_FEATURE_PREFIX
        )
    ]


def field_columns(lines: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return ``read_exports`` fields aliased to their table column names. Fields absent from all files are null."""
    available_fields = lines.schema["fields"].dataType.names
    fields = (
        F.col("fields")[name] if name in available_fields else F.lit(None)
        for name in map(field_name, columns)
    )
    return [
        field.cast("double").alias(column) for field, column in zip(fields, columns)
    ]


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add ``file_id`` and ``line_no`` to the materialized output of ``read_exports``.

    Exports from ``restore_exports`` keep their ids and line numbers. Any other file's id is a hash of its name.
    """
    numbered_df = number_lines(lines, "line_no")
    if {"file_id", "lines_before"} <= set(lines.columns):
        id_columns = {
            "file_id": F.col("file_id").cast("bigint"),
            "line_no": F.col("line_no") + F.col("lines_before"),
        }
        return numbered_df.withColumns(id_columns).drop("lines_before")
    return numbered_df.withColumn(
        "file_id", F.xxhash64(F.substring_index("file_path", "/", -1))
    )


def restore_exports(
    lines: DataFrame, path: str, piece_lines: int = LINES_PER_CHUNK
) -> None:
    """Write archived lines (file_id, line_no, line_text) back out as CSV files.

    Large exports are split into chunks and written in parallel, each as a CSV file with a header in the partition
    ``file_id=<id>/lines_before=<n>``. A line's number is its position in the chunk plus ``n``. Lines missing from
    the archive are written as blanks to preserve the numbering.
    """
    chunk_index = F.expr(f"(line_no - 1) div {piece_lines}")
    chunked_df = lines.withColumn(
        "lines_before", F.greatest(chunk_index * piece_lines - 1, F.lit(0))
    )
    prev_line_no = F.lag("line_no").over(
        Window.partitionBy("file_id", "lines_before").orderBy("line_no")
    )
    header = F.when(
        prev_line_no.isNull() & (chunk_index > 0), ",".join(WIRE_FIELDS) + "\n"
    ).otherwise("")
    missing_count = (
        F.col("line_no") - F.coalesce(prev_line_no, chunk_index * piece_lines) - 1
    )
    text = F.concat(
        header, F.repeat(F.lit("\n"), missing_count.cast("int")), "line_text"
    )
    (
        chunked_df.withColumn("value", text)
        .sortWithinPartitions("file_id", "lines_before", "line_no")
        .select("file_id", "lines_before", "value")
        .write.partitionBy("file_id", "lines_before")
        .text(path)
    )


def scan_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read transactions from CSV files whose header contains the 31 fields in any order, ignoring extra columns.

    Without an explicit schema, types are inferred at the cost of a second pass. Values are always cast to double,
    and non-numeric values become null.
    """
    df = spark.read.csv(
        path,
        header=True,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
    )
    return df.select(*(F.col(field).try_cast("double") for field in WIRE_FIELDS)).toDF(
        *TXN_COLUMNS
    )


def _collect_header_layouts(lines: DataFrame) -> list[tuple[Sequence[str], list[int]]]:
    """Return each distinct header with the path hashes of its files, ordered from least to most common."""
    line = F.col("line_text")
    # A line with no uppercase letter cannot be a header, so keep only a prefix for the error message.
    header_text = (
        F.when(line.rlike("[A-Z]"), line)
        .otherwise(F.left(line, F.lit(20)))
        .alias("text")
    )
    non_blank_df = lines.where(~csv_text.is_blank(line)).select(
        F.xxhash64("file_path").alias("file"), header_text, "_position"
    )
    first_lines_df = non_blank_df.groupBy("file").agg(
        F.min_by("text", "_position").alias("text")
    )
    # This collects one hash per file, which is smaller than the file listing already on the driver.
    header_rows = (
        first_lines_df.groupBy("text")
        .agg(F.collect_list("file"))
        .orderBy("text")
        .head(MAX_HEADER_LAYOUTS + 1)
    )
    layouts: dict[tuple[str, ...], list[int]] = {}
    for text, path_hashes in header_rows:
        header = tuple(next(csv.reader([text])))
        if len(set(header)) < len(header) or not any(map(csv_text.is_measure, header)):
            raise ValueError(
                f"A file starts with {text[:200]!r}, which is no header of transactions"
            )
        layouts.setdefault(header, []).extend(path_hashes)
    if len(header_rows) > MAX_HEADER_LAYOUTS:
        raise ValueError(
            f"The files have more than {MAX_HEADER_LAYOUTS} different headers"
        )
    return sorted(layouts.items(), key=lambda layout: len(layout[1]))


def _field_sort_key(name: str) -> tuple[int, int, str]:
    group = {"Time": 0, "Amount": 2, "Class": 3}.get(
        name, 1 if name.startswith(CSV_FEATURE_PREFIX) else 4
    )
    return group, len(name), name
