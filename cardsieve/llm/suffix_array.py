"""Generalized suffix array, longest common prefix (LCP) array and LCP intervals for integer sequences, as DataFrames.

The input has one row per symbol: ``sequence`` (any orderable value), ``offset`` (zero-based), ``remaining`` (the
length of the suffix at that offset) and ``symbol`` (non-negative). Occurrences are ordered by (sequence, offset).
Windows over the array are partitioned into buckets (``lane``) of at most about sqrt(n) rows for n suffixes.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.frames import Materializer, sqrt_row_count_bits, with_prefix_sum

_END_SENTINEL = -1


def build_suffix_array(symbols_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Add ``rank``, the number of smaller suffixes, by prefix doubling (Manber and Myers, 1993).

    Equal suffixes share a rank, and ``size`` counts them. ``split`` is the known common prefix length when a suffix
    was first distinguished from its predecessor in the array, so their LCP is in [split, 2 * split).
    Each iteration sorts only the suffixes that are still tied, and sequences with no ties skip later iterations.
    """
    bucket_bits = sqrt_row_count_bits(symbols_df)
    initial_df = symbols_df.withColumns(
        {"rank": F.lit(0), "split": F.lit(0), "ahead": F.col("symbol")}
    )
    ranked_df = _break_ties(initial_df, 0, bucket_bits)
    columns = ranked_df.columns
    resolved_dfs = []
    depth = 1
    sequence_window = Window.partitionBy("sequence")
    while True:
        is_tied = (F.col("size") > 1) & (F.col("remaining") >= depth)
        lookahead_rank = F.lead("rank", depth, _END_SENTINEL).over(
            sequence_window.orderBy("offset")
        )
        iteration_df = materialize(
            ranked_df.withColumns(
                {
                    "tied": is_tied,
                    "open": F.max(is_tied).over(sequence_window),
                    "ahead": lookahead_rank,
                }
            )
        )
        resolved_dfs.append(iteration_df.where("NOT open").select(columns))
        if iteration_df.where("tied").isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        untied_df = iteration_df.where("open AND NOT tied").select(columns)
        ranked_df = (
            _break_ties(iteration_df.where("tied"), depth, bucket_bits)
            .select(columns)
            .union(untied_df)
        )
        depth *= 2


def build_lcp_array(suffixes_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the first occurrence of each distinct suffix, its predecessor (``before``) and their ``lcp``.

    If two adjacent suffixes remain adjacent after dropping their first symbol, their LCP decreases by one. Only the
    other pairs are compared, for O(n log n) symbol comparisons in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    with_tails_df = suffixes_df.withColumn("tail", F.lead("rank").over(sequence_window))
    first_occurrence = F.min(
        F.struct("sequence", "offset", "remaining", "size", "split", "tail")
    ).alias("earliest")
    distinct_df = (
        with_tails_df.groupBy("rank").agg(first_occurrence).select("rank", "earliest.*")
    )
    predecessors_df = distinct_df.select(
        F.struct("sequence", "offset", "rank", "tail").alias("before"),
        (F.col("rank") + F.col("size")).alias("rank"),
    )
    is_reducible = (F.lag("split").over(sequence_window) > 0) & (
        F.lag("before.tail").over(sequence_window) == F.col("before.rank")
    )
    pairs_df = materialize(
        distinct_df.join(predecessors_df, "rank", "left").withColumn(
            "follows", F.coalesce(is_reducible, F.lit(False))
        )
    )

    steps = F.explode(F.sequence("split", 2 * F.col("split") - 1))
    comparisons_df = pairs_df.where("split > 1 AND NOT follows").select(
        "sequence", "offset", "before", steps.alias("step")
    )
    for side, prefix in (("own", ""), ("other", "before.")):
        position = F.struct(
            f"{prefix}sequence",
            (F.col(f"{prefix}offset") + F.col("step")).alias("offset"),
        )
        symbol_lookup_df = suffixes_df.select(
            F.struct("sequence", "offset").alias("place"), F.col("symbol").alias(side)
        )
        comparisons_df = comparisons_df.withColumn("place", position).join(
            symbol_lookup_df, "place", "left"
        )
    mismatches_df = comparisons_df.where("own IS DISTINCT FROM other")
    first_mismatch_df = mismatches_df.groupBy("sequence", "offset").agg(
        F.min("step").alias("step")
    )

    match_end = F.col("offset") + F.when(F.col("split") <= 1, F.col("split")).otherwise(
        F.col("step")
    )
    lcp = F.last(match_end, ignorenulls=True).over(sequence_window) - F.col("offset")
    joined_df = pairs_df.join(first_mismatch_df, ["sequence", "offset"], "left")
    return joined_df.select(
        "rank", "size", "sequence", "offset", "remaining", "before", lcp.alias("lcp")
    )


def compute_repeat_lengths(lcp_df: DataFrame, depth: int) -> DataFrame:
    """Return the longest repeated prefix lengths for each suffix from ``build_lcp_array``.

    ``elsewhere`` is the longest match at any other position, and ``earlier`` is the longest match at an earlier
    position, capped at ``depth``. Suffixes sharing a prefix of length d form an interval of the array in which every
    LCP is at least d. The earliest suffix in the interval is the prefix's first occurrence; the rest are repeats.
    """
    depths = F.explode(F.sequence(F.lit(1), F.least("remaining", F.lit(depth))))
    prefixes_df = lcp_df.select(
        "rank",
        "lcp",
        F.struct("sequence", "offset").alias("place"),
        depths.alias("depth"),
    )
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("rank"))
    prefixes_df = prefixes_df.withColumns(
        {
            "lane": F.shiftright("rank", sqrt_row_count_bits(lcp_df)),
            "opening": interval_start,
        }
    )
    preceding_buckets = (
        Window.partitionBy("depth")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets_df = prefixes_df.groupBy("depth", "lane").agg(
        F.max("opening").alias("opening")
    )
    prior_starts_df = buckets_df.select(
        "depth", "lane", F.max("opening").over(preceding_buckets).alias("inherited")
    )
    interval = F.coalesce(
        F.max("opening").over(Window.partitionBy("depth", "lane").orderBy("rank")),
        "inherited",
    )
    intervals_df = prefixes_df.join(prior_starts_df, ["depth", "lane"]).withColumn(
        "interval", interval
    )
    first_occurrences_df = intervals_df.groupBy("depth", "interval").agg(
        F.min("place").alias("place")
    )

    repeat_length = F.when(F.col("size") > 1, F.col("remaining")).otherwise(
        F.col("lcp")
    )
    candidate_dfs = [
        lcp_df.select(
            "sequence", "offset", repeat_length, F.least("remaining", F.lit(depth))
        ),
        lcp_df.where("lcp > 0").select(
            "before.sequence", "before.offset", "lcp", F.lit(None)
        ),
        first_occurrences_df.select("place.*", F.lit(None), F.col("depth") - 1),
    ]
    combined_df = reduce(DataFrame.union, candidate_dfs).toDF(
        "sequence", "offset", "elsewhere", "earlier"
    )
    return combined_df.groupBy("sequence", "offset").agg(
        F.max("elsewhere").alias("elsewhere"), F.min("earlier").alias("earlier")
    )


def _break_ties(tied_df: DataFrame, depth: int, bucket_bits: int) -> DataFrame:
    """Re-rank tied suffixes by ``ahead``. Only distinct (rank, ahead) pairs are sorted, so duplicates share one row."""
    pairs_df = tied_df.groupBy("rank", "ahead").agg(F.count("*").alias("size"))
    joined_df = tied_df.drop("size").join(
        with_prefix_sum(pairs_df, "size", "rank", "ahead", bucket_bits),
        ["rank", "ahead"],
    )
    split = F.when(F.col("before") > 0, depth).otherwise(F.col("split"))
    return joined_df.withColumns(
        {"rank": F.col("rank") + F.col("before"), "split": split}
    ).drop("ahead", "before")
