"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A linear classifier scores each block's log-odds of being content, which sets its edge capacity from the source
(content) or to the sink (boilerplate). Edges between adjacent blocks and between DOM siblings penalize differing
labels. As a result, a standalone link between two paragraphs is kept, while a long line in a menu is dropped.

Pages are independent, so the whole job is a single scan with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cardsieve.llm.frames import text_or_empty, unwrap_row, workspace
from cardsieve.llm.html_blocks import FEATURES, extract_block_features
from cardsieve.llm.min_cut import solve_min_cut

# Content log-odds per feature: priors based on typical page structure, for crawls without labelled training data.
FEATURE_WEIGHTS = {
    "length": 1.8,
    "link_share": -4.0,
    "prose_tag": 0.5,
    "sentence_end": 0.4,
    "headline": 1.5,
    "in_story": 3.8,
    "beside_article": -2.0,
    "in_furniture": -12.0,
}
# Capacities are scaled to integer hundredths so that flow arithmetic is exact.
_COST_SCALE = 100
_FEATURE_TYPES = dict.fromkeys(FEATURES, pa.float32())
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "distance": pa.int32(),
            "sibling": pa.int32(),
            **_FEATURE_TYPES,
        }
    )
)


@dataclass(frozen=True)
class CutCosts:
    """Classifier parameters, and the costs of separating adjacent blocks (decaying with DOM distance) and siblings."""

    weights: Mapping[str, float] = field(default_factory=FEATURE_WEIGHTS.copy)
    bias: float = -2.8
    adjacency: float = 0.8
    siblings: float = 0.5

    def capacities(self, block: Column) -> Column:
        log_odds = sum(
            (weight * block[name] for name, weight in self.weights.items()),
            F.lit(self.bias),
        )
        adjacency_cost = 2 * self.adjacency / F.greatest(block["distance"], F.lit(2))
        scaled_costs = (
            F.rint(_COST_SCALE * cost).cast("int")
            for cost in (log_odds, adjacency_cost, F.lit(self.siblings))
        )
        return F.array(*scaled_costs, block["sibling"])


def label_blocks(
    pages: DataFrame, costs: CutCosts = CutCosts(), html_column: str = "html"
) -> DataFrame:
    """Add or replace ``blocks``: an array of (text, is_content) structs in document order. See ``extract_main_text``."""
    return unwrap_row(
        _classify_blocks(pages, costs, html_column), blocks=F.col("blocks")
    )


def extract_main_text(
    pages: DataFrame, costs: CutCosts = CutCosts(), html_column: str = "html"
) -> DataFrame:
    """Add or replace ``text``: all of the page's content blocks, joined by single spaces.

    Character references are decoded and runs of Unicode whitespace collapse to one space. Scripts, styles, form
    controls and hidden elements are excluded. Malformed HTML is parsed best-effort at any nesting depth, and plain text
    is a single block. Null, empty and all-boilerplate pages produce an empty string. Rows are processed independently,
    so duplicates are preserved and empty input gives empty output.
    """
    content_texts = F.filter("blocks", lambda block: block["is_content"])["text"]
    return unwrap_row(
        _classify_blocks(pages, costs, html_column),
        text=F.array_join(content_texts, " "),
    )


def fit_block_classifier(
    pages: DataFrame,
    reg_param: float = 0.001,
    html_column: str = "html",
    text_column: str = "text",
) -> CutCosts:
    """Fit costs by logistic regression on all pages with known main text, labelling blocks found in that text as content."""
    labelled_df = pages.where(F.col(text_column).isNotNull())
    parsed_df = labelled_df.select(
        F.col(text_column).alias("main_text"),
        _parse_blocks(html_column).alias("blocks"),
    )

    def build_example(block: Column) -> Column:
        label = F.col("main_text").contains(block["text"]).cast("double")
        return F.struct(
            label.alias("label"),
            F.array(*(block[name] for name in FEATURES)).alias("features"),
        )

    train_df = parsed_df.select(
        F.inline(F.transform("blocks", build_example))
    ).withColumn("features", array_to_vector("features"))
    with workspace(pages.sparkSession, "html-blocks") as materialize:
        train_df = materialize(train_df)
        if train_df.select("label").distinct().count() < 2:
            raise ValueError("Learning needs both content and boilerplate blocks")
        model = LogisticRegression(regParam=reg_param).fit(train_df)
    return CutCosts(
        dict(zip(FEATURES, model.coefficients.toArray().tolist())), model.intercept
    )


def _parse_blocks(html_column: str) -> Column:
    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def read_blocks(html_batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([extract_block_features(html.as_py())], _BLOCKS_TYPE)
                for html in html_batch
            ]
        )

    # Mark the UDF nondeterministic so that the optimizer doesn't re-parse a page for each reference to its blocks.
    return read_blocks.asNondeterministic()(text_or_empty(html_column))


def _classify_blocks(pages: DataFrame, costs: CutCosts, html_column: str) -> DataFrame:
    @F.arrow_udf("array<boolean>")
    def apply_min_cut(graphs: pa.Array) -> pa.Array:
        cost_tables = (
            graph.values.flatten().to_numpy().reshape(-1, 4) for graph in graphs
        )
        return pa.array(
            [_label_by_min_cut(table.tolist()) for table in cost_tables],
            pa.list_(pa.bool_()),
        )

    parsed_df = pages.select(
        F.struct("*").alias("row"), _parse_blocks(html_column).alias("blocks")
    )
    labelled_df = parsed_df.select(
        "row",
        "blocks.text",
        apply_min_cut(F.transform("blocks", costs.capacities)).alias("is_content"),
    )
    return labelled_df.select("row", F.arrays_zip("text", "is_content").alias("blocks"))


def _label_by_min_cut(blocks: list[list[int]]) -> list[bool]:
    edges = []
    for i, (_, adjacency_cost, sibling_cost, sibling_index) in enumerate(blocks[1:], 1):
        edges.append((i - 1, i, adjacency_cost))
        if sibling_index >= 0:
            edges.append((sibling_index, i, sibling_cost))
    return solve_min_cut([block[0] for block in blocks], edges)
