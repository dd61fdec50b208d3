"""Read text files with line numbers, without forcing a whole file through a single task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.ordering import number_rows_by_block


def read_lines(spark: SparkSession, path: str, first_splits: bool = False) -> DataFrame:
    """Return each line's ``line_text``, ``file_path``, partition columns and ordering columns for ``number_lines``.

    If ``first_splits`` is set, read only the first input split of each file.
    """
    return (
        spark.read.text(path, lineSep="\n")
        .where("_metadata.file_block_start = 0" if first_splits else "true")
        .withColumns(
            {
                "line_text": F.rtrim("value", F.lit("\r")),
                "file_path": F.col("_metadata.file_path"),
                "_split": F.col("_metadata.file_block_start"),
                "_position": F.monotonically_increasing_id(),
            }
        )
        .drop("value")
    )


def number_lines(
    lines: DataFrame, output_col: str, across_files: bool = False
) -> DataFrame:
    """Add 1-based line numbers to the full output of ``read_lines``, per file or across files in name order.

    The input is evaluated twice, so checkpoint or write it first, ideally after parsing to keep that cheap.
    """
    group_cols, block_cols = (
        ([], ["file_path", "_split"]) if across_files else (["file_path"], ["_split"])
    )
    return number_rows_by_block(lines, output_col, block_cols, group_cols).drop(
        "_split"
    )
