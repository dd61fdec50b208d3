"""Sample a corpus to target weights using a tree of token budgets, for example by domain, language and source.

A node's capacity is the token count of its leaves times the maximum number of epochs. Its budget is split among its
children by weight, and any amount above a child's capacity is redistributed to its siblings. A shortfall propagates up
the tree only when all siblings are at capacity. Each leaf then contributes full epochs of its documents plus a prefix
of one more epoch, each in its own seeded order.

The texts are not shuffled. One cutoff per leaf is computed from a narrow table of token counts and applied in a scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.frames import (
    materialize_for_session,
    sqrt_row_count_bits,
    text_or_empty,
    unwrap_row,
    with_prefix_sum,
    word_count,
    workspace,
)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the grouping key that assigns documents to nodes, and relative sibling weights."""

    key: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in [self.other, *self.weights.values()]
        ):
            raise ValueError("Weights must be finite and not negative")

    def name(self) -> Column:
        return (F.col(self.key) if isinstance(self.key, str) else self.key).cast(
            "string"
        )

    def weight(self, name: Column) -> Column:
        cases = (
            F.when(name == key, float(weight)) for key, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(float(self.other)))


def sample_weighted_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    token_budget: int | None = None,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per sampled document and 0-based ``epoch``, with ``n_tokens`` and the sort key ``draw``.

    ``token_budget`` defaults to the corpus size, and ``tokens`` to the text's word count. Sorting by epoch and draw
    gives a leaf's read order. Documents are never truncated: each leaf takes the prefix closest to its budget.

    A null key forms its own node and gets the level's ``other`` weight. Nodes with weight 0 are excluded. Null and
    empty texts count as zero tokens, and leaves with no tokens are excluded. Rows with the same id (including null)
    and text are sampled together. Empty input returns an empty DataFrame. Existing ``epoch``, ``n_tokens`` and
    ``draw`` columns are overwritten.
    """
    if not levels or max_epochs < 1 or (token_budget or 0) < 0:
        raise ValueError("A mixture needs a level, an epoch and a budget of 0 or more")
    text = text_or_empty(text_column)
    docs_with_counts = docs.select(
        F.struct("*").alias("row"),
        F.array(*(level.name() for level in levels)).alias("path"),
        F.xxhash64(id_column, text).alias("identity"),
        F.greatest(
            word_count(text) if tokens is None else tokens.cast("long"), F.lit(0)
        ).alias("tokens"),
    )

    def build_sort_key(epoch_column: str) -> Column:
        return F.xxhash64(F.lit(seed), epoch_column, "identity")

    with workspace(docs.sparkSession, "mixing") as materialize:
        token_counts = materialize(docs_with_counts.drop("row"))
        leaves = materialize(
            token_counts.groupBy("path").agg(F.sum("tokens").alias("supply"))
        )
        epochs = materialize(
            allocate_leaf_budgets(leaves, levels, token_budget, max_epochs).select(
                "path",
                F.expr("budget div supply").cast("int").alias("whole_epochs"),
                (F.col("budget") % F.col("supply")).alias("rest"),
            )
        )
        last_epoch = token_counts.join(epochs.where("rest > 0"), "path").withColumn(
            "draw", build_sort_key("whole_epochs")
        )
        draws = last_epoch.groupBy("path", "rest", "draw").agg(
            F.sum("tokens").alias("tokens")
        )
        prefix_sums = with_prefix_sum(
            draws,
            "tokens",
            "path",
            "draw",
            lane_bits=64 - sqrt_row_count_bits(token_counts),
        )
        prefixes = prefix_sums.where("2 * before + tokens <= 2 * rest")
        cutoffs = prefixes.groupBy("path").agg(F.max("draw").alias("last_draw"))
        sampling_plan = materialize_for_session(
            epochs.join(cutoffs, "path", "left"), "mixture"
        )

    num_epochs = F.col("whole_epochs") + F.when(
        build_sort_key("whole_epochs") <= F.col("last_draw"), 1
    ).otherwise(0)
    epoch = F.explode(F.sequence(F.lit(0), num_epochs - 1))
    sampled_docs = (
        docs_with_counts.join(sampling_plan, "path")
        .where(num_epochs > 0)
        .withColumn("epoch", epoch)
    )
    return unwrap_row(
        sampled_docs,
        epoch=F.col("epoch"),
        n_tokens=F.col("tokens"),
        draw=build_sort_key("epoch"),
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    token_budget: int | None,
    max_epochs: int,
) -> DataFrame:
    """Return the leaves (``path``, ``supply``) with a positive token count and weight, adding a ``budget`` column.

    The budgets sum to ``token_budget`` or to the total capacity of those leaves, whichever is smaller.
    """
    eligible = leaves.where("supply > 0")
    for depth, level in enumerate(levels):
        eligible = eligible.where(level.weight(F.col("path")[depth]) > 0)
    if token_budget is None:
        token_budget = leaves.agg(F.sum("supply")).first()[0] or 0

    budgets = None
    for depth, level in enumerate(levels):
        nodes = eligible.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum("supply").alias("supply")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": level.weight(F.col("path")[depth]),
                "capacity": F.col("supply") * max_epochs,
            }
        )
        if budgets is None:
            nodes = nodes.withColumn("offered", F.lit(token_budget).cast("long"))
        else:
            nodes = nodes.join(
                budgets.select("path", "budget").toDF("parent", "offered"), "parent"
            )
        budgets = _allocate_sibling_budgets(nodes)
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: siblings get equal tokens per unit of weight, capped at their capacity."""
    by_parent = Window.partitionBy("parent")
    by_capacity_ratio = by_parent.orderBy(
        F.col("capacity") / F.col("weight"), "path"
    ).rowsBetween(Window.unboundedPreceding, 0)
    remaining_tokens = (
        F.col("offered") - F.sum("capacity").over(by_capacity_ratio) + F.col("capacity")
    )
    following_weight = F.greatest(
        F.sum("weight").over(by_parent) - F.sum("weight").over(by_capacity_ratio),
        F.lit(0.0),
    )
    remaining_weight = following_weight + F.col("weight")
    # Each row's candidate rate assumes only the preceding siblings are at capacity. The actual rate is the maximum.
    rates = nodes.withColumn("rate", remaining_tokens / remaining_weight)
    shares = rates.withColumn(
        "share",
        F.least(F.col("capacity"), F.max("rate").over(by_parent) * F.col("weight")),
    )

    base_budget = F.floor("share")
    has_capacity = base_budget < F.col("capacity")
    by_remainder = by_parent.orderBy(
        has_capacity.desc(), (F.col("share") - base_budget).desc(), "path"
    )
    rounds_up = has_capacity & (
        F.row_number().over(by_remainder)
        <= F.col("offered") - F.sum(base_budget).over(by_parent)
    )
    return shares.select(
        "path", "supply", (base_budget + rounds_up.cast("long")).alias("budget")
    )
