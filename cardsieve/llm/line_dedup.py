"""Deleting the later copies of repeated runs of lines, with a suffix array over line ids.

A line that occurs once can't be part of a repeat, so documents fall apart into stretches of recurring lines. Only
the distinct stretches enter the suffix array, and the texts are shuffled once, to meet their deletions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.frames import (
    WORD_PATTERN,
    materialize_for_session,
    unwrap_row,
    word_count,
    workspace,
)
from cardsieve.llm.suffix_array import (
    build_lcp_array,
    compute_repeat_lengths,
    build_suffix_array,
)
from cardsieve.operators.projection import with_columns_evaluated_once


def remove_duplicate_line_runs(
    docs: DataFrame,
    min_lines: int = 2,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    boilerplate_words: int = 20,
) -> DataFrame:
    """Every document without the runs of lines that already stand under a smaller id, or higher up in itself.

    A run counts if it has ``min_lines`` lines, ``min_words`` words or a line of boilerplate. That is a recurring line
    whose occurrences in the corpus have ``boilerplate_words`` words together: by default ten words twice, two words ten
    times or one word twenty times. Only a line that is both short and rare is taken to recur by chance. Lines end
    at ``\\n`` and must be equal to the byte, which is judged by a 128-bit digest. Lines without a word are passed over
    and always stay. Two columns are added or replaced, with lines numbered from 0: ``removed_lines``, and
    ``repeated_runs``, the (first_line, last_line) of each maximal run that stands anywhere else, first copies included.

    Null and empty texts are unchanged, and a text may become empty. Null ids come first, and texts with the same id
    are ordered by their hash. Rows with the same id and text are one document, and each gets its result. No rows give
    no rows. Work grows as n log n in the lines of a document, however repetitive it is.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word")
    text = F.col(text_column).cast("string")
    document = F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("version")
    ).alias("document")

    def counts(lines: Column, weight: Column) -> Column:
        return (lines >= min_lines) | (weight >= min_words)

    with workspace(docs.sparkSession, "line-dedup") as store:
        all_lines = store(
            _explode_and_hash_lines(docs.select(document, text.alias("text")))
        )
        stretched = _build_duplicate_spans(
            all_lines,
            store(_find_duplicate_lines(all_lines, min_words, boilerplate_words)),
        )
        lines = store(
            stretched.where(
                counts(F.col("offset") + F.col("remaining"), F.col("stretch_weight"))
            )
        )
        suffixes = build_suffix_array(store(_deduplicate_spans(lines)), store)
        repeats = compute_repeat_lengths(
            store(build_lcp_array(suffixes, store)), min_lines
        ).select(
            "sequence.document",
            "sequence.start",
            "offset",
            F.when(F.col("sequence.copies") == 1, F.col("elsewhere")).alias(
                "elsewhere"
            ),
            "earlier",
        )
        in_order = Window.partitionBy("document").orderBy("position")
        weights = F.collect_list("weight").over(in_order.rowsBetween(0, min_lines - 1))
        matched = lines.join(
            repeats, ["document", "start", "offset"], "left"
        ).withColumn("next_weights", weights)

        def run_end(match: str) -> Column:
            # Where the suffix array has no figure, the whole rest of the stretch is a copy.
            length = F.coalesce(match, "remaining")
            weight = F.aggregate(
                F.slice("next_weights", 1, length),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            )
            return F.when(counts(length, weight), F.col("position") + length)

        ends = matched.withColumns(
            {"end": run_end("elsewhere"), "copy_end": run_end("earlier")}
        )
        findings = materialize_for_session(_aggregate_repeats(ends), "repeated-lines")

    # Only the narrow findings are held in memory, and the texts stream past them without being sorted.
    carried = docs.select(F.struct("*").alias("row"), document).join(
        findings.hint("shuffle_hash"), "document", "left"
    )
    return _rebuild_text(carried, text_column)


def _non_blank_line_numbers(lines: Column) -> Column:
    """The numbers of the lines that have a word. A line's position is its index in this list."""
    return F.array_compact(
        F.transform(
            lines, lambda line, number: F.when(line.rlike(WORD_PATTERN), number)
        )
    )


def _explode_and_hash_lines(texts: DataFrame) -> DataFrame:
    worded = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    lines = texts.select("document", F.posexplode(worded).alias("position", "line"))
    return lines.withColumns(
        {"digest": F.unhex(F.md5("line")), "words": word_count(F.col("line"))}
    ).drop("line")


def _find_duplicate_lines(
    lines: DataFrame, min_words: int, boilerplate_words: int
) -> DataFrame:
    """An id and a weight for each content that recurs. The weight is its words; boilerplate weighs a whole run's."""
    # A repeated row is no further occurrence.
    counted = lines.groupBy("digest", "words").agg(
        F.count_distinct("document", "position").alias("count")
    )
    weight = F.when(
        F.col("count") * F.col("words") >= boilerplate_words, min_words
    ).otherwise(F.col("words"))
    line_id = F.monotonically_increasing_id()
    return counted.where("count > 1").select(
        "digest", line_id.alias("line_id"), weight.alias("weight")
    )


def _build_duplicate_spans(lines: DataFrame, recurring: DataFrame) -> DataFrame:
    """The lines that recur, with the id and weight of their content and their place in a stretch of such lines."""
    gaps = F.col("position") - F.row_number().over(
        Window.partitionBy("document").orderBy("position")
    )
    stretch = Window.partitionBy("document", "gaps")
    start = F.min("position").over(stretch)
    # A repeated row has brought its lines more than once.
    identified = lines.join(recurring, "digest").drop("digest", "words").distinct()
    return identified.withColumn("gaps", gaps).select(
        "document",
        "position",
        "line_id",
        "weight",
        start.alias("start"),
        (F.col("position") - start).alias("offset"),
        (F.max("position").over(stretch) - F.col("position") + 1).alias("remaining"),
        F.sum("weight").over(stretch).alias("stretch_weight"),
    )


def _deduplicate_spans(lines: DataFrame) -> DataFrame:
    """The symbols for the suffix array: each sequence of line ids once, named by its earliest copy."""
    ids = F.sort_array(F.collect_list(F.struct("offset", "line_id")))["line_id"]
    stretches = lines.groupBy("document", "start").agg(ids.alias("ids"))
    sequence = F.min(F.struct("document", "start")).withField("copies", F.count("*"))
    distinct = (
        stretches.groupBy("ids")
        .agg(sequence.alias("sequence"))
        .withColumn("length", F.size("ids"))
    )
    symbols = distinct.select(
        "sequence", "length", F.posexplode("ids").alias("offset", "symbol")
    )
    return symbols.select(
        "sequence",
        "offset",
        (F.col("length") - F.col("offset")).alias("remaining"),
        "symbol",
    )


def _aggregate_repeats(ends: DataFrame) -> DataFrame:
    """Per document, the positions that a later copy covers, and the repeated runs that no other one contains."""
    in_order = Window.partitionBy("document").orderBy("position")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ends.select(
        "document",
        F.when(
            F.col("position") < F.max("copy_end").over(in_order), F.col("position")
        ).alias("copied"),
        F.when(
            F.col("end") > F.coalesce(reached, F.lit(0)), F.struct("position", "end")
        ).alias("run"),
    )
    return marked.groupBy("document").agg(
        F.sort_array(F.collect_list("copied")).alias("copied"),
        F.sort_array(F.collect_list("run")).alias("runs"),
    )


def _rebuild_text(carried: DataFrame, text_column: str) -> DataFrame:
    text = F.col("row")[text_column].cast("string")
    lines = F.when(F.size("runs") > 0, F.split(text, "\n"))
    # As ordinary columns, these could be inlined into the lambdas below, and the text be split once for each line.
    numbered = with_columns_evaluated_once(
        carried, lines=lines, numbers=_non_blank_line_numbers(lines)
    )

    def run_lines(run: Column) -> Column:
        first = F.get("numbers", run["position"])
        last = F.get("numbers", run["end"] - 1)
        return F.struct(first.alias("first_line"), last.alias("last_line"))

    located = numbered.withColumns(
        {
            "removed": F.coalesce(
                F.transform("copied", lambda position: F.get("numbers", position)),
                F.array(),
            ),
            "runs": F.coalesce(F.transform("runs", run_lines), F.array()),
        }
    )
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    shortened = F.array_join(
        F.transform(staying, lambda number: F.get("lines", number)), "\n"
    )
    new_text = F.when(F.size("removed") > 0, shortened).otherwise(text)
    return unwrap_row(
        located,
        **{text_column: new_text},
        removed_lines=F.col("removed"),
        repeated_runs=F.col("runs")
    )
