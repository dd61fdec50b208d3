"""Parse and validate raw CSV lines, and infer their column types."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions import csv_text
from cardsieve.functions.values import name_at
from cardsieve.operators.projection import with_columns_evaluated_once
from cardsieve.schema import CSV_FEATURE_PREFIX


def is_good_line() -> Column:
    return F.col("status") == "good"


def is_bad_line() -> Column:
    return F.col("status").isin("field_count", "bad_value")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Add the ``status`` of each ``line_text`` and the 31 transaction columns, which are null unless the line is valid."""
    text = F.col("line_text")
    classified = with_columns_evaluated_once(lines, status=csv_text.classify_line(text))
    parsed = with_columns_evaluated_once(
        classified, _txn=F.when(is_good_line(), csv_text.parse_transaction_line(text))
    )
    return parsed.select("*", "_txn.*").drop("_txn")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the empty values for each file and header field.

    Malformed lines are included, since they are what would break a load: missing fields count as empty and extra
    fields are ignored. Lines are first grouped by normalized pattern, so only a file's few distinct patterns are split.
    """
    text = F.col("line_text")
    field = F.col("field")
    is_first = F.col("is_first")
    patterns = (
        lines.withColumn("is_first", F.col("line_no") == 1)
        .where(is_first | ~(csv_text.is_blank(text) | csv_text.is_header(text)))
        .groupBy(
            "file_id",
            "is_first",
            F.when(is_first, text)
            .otherwise(csv_text.normalize_numbers(text))
            .alias("shape"),
        )
        .count()
    )
    field_types = patterns.select(
        "*",
        F.posexplode(csv_text.split_fields(F.col("shape"))).alias("position", "field"),
    ).select(
        "file_id",
        "position",
        "count",
        F.when(is_first, csv_text.unquote(field)).alias("name"),
        F.when(~is_first, csv_text.infer_field_type(field)).alias("kind"),
    )
    column_stats = field_types.groupBy("file_id", "position").agg(
        F.max("name").alias("column_name"),
        F.max("kind").alias("kind"),
        F.sum(F.when(F.col("kind") >= 0, F.col("count")).otherwise(0)).alias("present"),
        F.sum(F.when(F.col("kind") > 0, F.col("count")).otherwise(0)).alias("filled"),
    )
    # Every line has a first field, so the highest "present" count equals the number of data lines.
    data_line_count = F.max("present").over(Window.partitionBy("file_id"))
    return column_stats.select(
        "file_id",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        F.col("column_name").startswith(CSV_FEATURE_PREFIX).alias("is_feature"),
        F.when(F.col("filled") > 0, name_at(csv_text.FIELD_TYPES, "kind"))
        .otherwise("string")
        .alias("inferred_type"),
        (data_line_count - F.col("filled")).alias("empty_values"),
    ).where(F.col("column_name").isNotNull())
