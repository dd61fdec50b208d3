"""Test the quality filter cascade against SQL and check its rule ordering. The low-quality texts are synthetic."""

import duckdb
import numpy as np
import pyarrow.parquet as pq

from cardsieve.llm.quality import (
    RULES,
    TextMetrics,
    QualityRule,
    apply_quality_rules,
    order_by_rejection_per_cost,
)
from cardsieve.llm.queries import query_quality_results
from cardsieve.llm.queries_sql import QUALITY_RESULTS_SQL
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    to_multiset,
    add_conflicting_columns,
    make_doc,
    make_df,
    random_text,
    sample,
    table,
)

LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 19),
    "repeated_passages": f"{random_text(1, 9)} {random_text(2, 30)} {random_text(1, 9)}",
    "repeated_lines": "\n".join([random_text(1, 30), *["menu"] * 7]),
    "symbols": random_text(1, 30).replace(" ", "$$ "),
    "odd_word_length": " ".join(word * 9 for word in random_text(1, 30).split()),
    "one_word_dominates": random_text(1, 30).replace(" ", " buy "),
    "shouting": random_text(1, 30).upper(),
    "few_letters": " ".join([random_text(1, 20), *map(str, range(100, 120))]),
}


def test_each_rule_rejects_only_its_target_text():
    failed_rules = {
        name: [rule.name for rule in RULES if rule.rejects(TextMetrics(text))]
        for name, text in LOW_QUALITY_TEXTS.items()
    }
    assert failed_rules == {rule.name: [rule.name] for rule in RULES}


def test_metrics_and_filter_results_match_sql(spark, sample_dir, tmp_path):
    docs = [
        *sample(sample_dir, "documents"),
        *EDGE_CASE_DOCS,
        *(make_doc(-20, text) for text in LOW_QUALITY_TEXTS.values()),
    ]
    for name, rows in (("filled", docs), ("empty", [])):
        (tmp_path / name).mkdir()
        pq.write_table(table(rows), tmp_path / name / "documents.parquet")
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE TABLE documents AS FROM '{tmp_path}/{name}/documents.parquet'"
            )
            expected = connection.sql(QUALITY_RESULTS_SQL).fetchall()
        assert to_multiset(
            query_quality_results(spark, f"{tmp_path}/{name}").collect()
        ) == to_multiset(expected)


def test_cheap_rule_runs_before_equivalent_expensive_rule(spark):
    rules = [
        QualityRule("dear", lambda m: sum(range(200_000)) and not m.words),
        QualityRule("cheap", lambda m: not m.text.strip()),
    ]
    rows = apply_quality_rules(
        add_conflicting_columns(make_df(spark, EDGE_CASE_DOCS)), rules
    ).collect()
    assert to_multiset((row.rejected_by, row.kept) for row in rows) == {
        ("cheap", False): 4,
        (None, True): len(EDGE_CASE_DOCS) - 4,
    }
    assert_extra_columns_preserved(rows, "kept")


def test_rules_are_ranked_on_rows_passing_earlier_rules():
    rejections = np.array([[1, 1, 0]] * 6 + [[0, 0, 1]] * 3 + [[0, 0, 0]], bool)
    assert order_by_rejection_per_cost(
        rejections, np.tile([2.0, 1.0, 3.0], (10, 1))
    ) == [1, 2, 0]


def test_metrics_are_computed_lazily():
    metrics = TextMetrics("two words")
    assert RULES[0].rejects(metrics) and set(vars(metrics)) == {
        "text",
        "raw",
        "words",
        "n_words",
    }
