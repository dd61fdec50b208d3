"""Test hierarchical token budget allocation and the prefix sampling that fills each budget."""

from collections import Counter

import pyarrow as pa
import pytest

from cardsieve.llm import queries
from cardsieve.llm.mixing import (
    MixtureLevel,
    allocate_leaf_budgets,
    sample_weighted_mixture,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    assert_native_plan,
    to_multiset,
    add_conflicting_columns,
    make_doc,
    make_df,
    random_text,
    sample,
    split_words,
)

MIX_LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1}),
    MixtureLevel("lang", {"en": 1, "de": 1}, other=0),
    MixtureLevel("source"),
]
AVAILABLE_BY_GROUP = {
    "web/en/a": 1000,
    "web/en/b": 10,
    "web/de/a": 100,
    "web/xx/a": 500,
    "books/en/c": 300,
    "books/de/c": 0,
}


@pytest.mark.parametrize(
    "budget, expected",
    [
        (40, [8, 7, 15, 10]),
        (400, [130, 20, 150, 100]),
        (800, [380, 20, 200, 200]),
        (2600, [1780, 20, 200, 600]),
        (10**12, [2000, 20, 200, 600]),
    ],
    ids=[
        "by weight",
        "source runs dry",
        "language runs dry",
        "domain runs dry",
        "corpus runs dry",
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, budget, expected
):
    schema = pa.schema({"path": pa.list_(pa.string()), "supply": pa.int64()})
    leaves_df = make_df(
        spark,
        [(path.split("/"), tokens) for path, tokens in AVAILABLE_BY_GROUP.items()],
        schema,
    )
    budgets = {
        "/".join(row.path): row.budget
        for row in allocate_leaf_budgets(
            leaves_df, MIX_LEVELS, budget, max_epochs=2
        ).collect()
    }
    assert budgets == dict(
        zip(["web/en/a", "web/en/b", "web/de/a", "books/en/c"], expected)
    )


def test_each_leaf_samples_epoch_prefix_closest_to_budget(spark):
    docs = [
        make_doc(n, random_text(n, 1 + n % 9), source="small" if n < 18 else "large")
        for n in range(180)
    ]

    def collect_mixture(budget, partitions=3, seed=0):
        mixed_df = sample_weighted_mixture(
            make_df(spark, docs, partitions=partitions),
            [MixtureLevel("source")],
            budget,
            3,
            seed,
        )
        return sorted(
            mixed_df.select("source", "epoch", "draw", "doc_id", "n_tokens").collect()
        )

    all_rows, cumulative_tokens, expected = collect_mixture(10**9), Counter(), []
    for row in all_rows:
        expected += [row] * (cumulative_tokens[row.source] + row.n_tokens / 2 <= 230)
        cumulative_tokens[row.source] += row.n_tokens
    assert collect_mixture(460, partitions=7) == expected
    epoch_orders = {
        tuple(row.doc_id for row in all_rows if row.epoch == epoch)
        for epoch in range(3)
    }
    assert len(epoch_orders) == 3 and all(
        sorted(order) == list(range(180)) for order in epoch_orders
    )
    assert {row.doc_id for row in collect_mixture(460, seed=1)} != {
        row.doc_id for row in expected
    }


def test_sample_mixture_matches_domain_weights(spark, sample_dir):
    mixed_df = queries.query_source_mixture(spark, sample_dir)
    assert_native_plan(mixed_df)
    total_tokens = sum(
        len(split_words(text)) for _, text, *_ in sample(sample_dir, "documents")
    )
    shares = {
        domain: tokens / total_tokens
        for domain, tokens in mixed_df.groupBy("domain").sum("n_tokens").collect()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.02)


def test_single_full_epoch_preserves_edge_case_rows(spark):
    rows = sample_weighted_mixture(
        add_conflicting_columns(make_df(spark, EDGE_CASE_DOCS)),
        [MixtureLevel("lang", {"en": 9}), MixtureLevel("source")],
    ).collect()
    assert to_multiset(
        (*row[:5], row.epoch, row.n_tokens) for row in rows
    ) == to_multiset((*row, 0, len(split_words(row[1]))) for row in EDGE_CASE_DOCS)
    assert_extra_columns_preserved(rows, "epoch", "n_tokens")


def test_input_without_tokens_returns_no_rows(spark):
    for docs in ([], [make_doc(1, None), make_doc(2, " ")]):
        assert sample_weighted_mixture(
            make_df(spark, docs), [MixtureLevel("source")], 100
        ).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("source", {"a": -1})
