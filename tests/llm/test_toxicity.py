"""Test the toxicity classifier's held-out accuracy. The toxic word and the labels built here are synthetic."""

import math
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardsieve.llm.queries import query_toxicity_scores
from cardsieve.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparing import pairwise_auc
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

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
TOXIC_WORD = "zorkwaffle"


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    dataset_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels_by_id = {doc_id: toxic for doc_id, _, toxic in sample(dataset_dir, "labels")}
    rows = query_toxicity_scores(spark, dataset_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        row[0] for row in sample(dataset_dir, "documents")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )

    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    confusion_matrix = to_multiset(
        (labels_by_id[row.doc_id], row.predicted) for row in held_out_rows
    )
    assert (
        confusion_matrix[1, 1] > 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    )
    assert (
        pairwise_auc(
            [labels_by_id[row.doc_id] for row in held_out_rows],
            [row.score for row in held_out_rows],
        )
        > 0.95
    )


def test_accuracy_is_robust_to_duplicates_of_long_non_toxic_text(
    spark, sample_dir, tmp_path
):
    dataset_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs = sample(dataset_dir, "documents")
    labels_by_id = {doc_id: toxic for doc_id, _, toxic in sample(dataset_dir, "labels")}
    long_text = min(
        (
            text
            for doc_id, text, *_ in docs
            if labels_by_id.get(doc_id) == 0 and len(text) >= 10_000
        ),
        key=len,
    )
    duplicates = [make_doc(10**9 + n, long_text) for n in range(len(labels_by_id) // 2)]
    pq.write_table(table(docs + duplicates), tmp_path / "documents.parquet")
    pq.write_table(
        table(
            [*labels_by_id.items(), *((row[0], 0) for row in duplicates)], LABEL_SCHEMA
        ),
        tmp_path / "labels.parquet",
    )

    held_out_rows = (
        query_toxicity_scores(spark, str(tmp_path)).where("held_out").collect()
    )
    confusion_matrix = to_multiset(
        (labels_by_id[row.doc_id], row.predicted)
        for row in held_out_rows
        if row.doc_id in labels_by_id
    )
    assert (
        confusion_matrix[1, 1] > 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    )


def test_duplicate_examples_do_not_change_model(spark):
    train_docs = [
        make_doc(n, f"{random_text(n, 6)} {TOXIC_WORD * (n % 2)}") for n in range(20)
    ]
    duplicates = [
        make_doc(n, train_docs[n % 2][1]) for n in range(20, 60)
    ] + train_docs[2:4] * 10
    labels_df = make_df(spark, [(n, n % 2) for n in range(60)], LABEL_SCHEMA)
    baseline_model, model_with_duplicates = (
        train_toxicity_model(make_df(spark, docs), labels_df)
        for docs in (train_docs, train_docs + duplicates)
    )
    assert model_with_duplicates.features.tolist() == baseline_model.features.tolist()
    assert [
        model_with_duplicates.bias,
        *model_with_duplicates.weights,
    ] == pytest.approx([baseline_model.bias, *baseline_model.weights], abs=1e-6)


def test_predictive_ngram_is_retained_among_many_stronger_ngrams(spark):
    # The passage shares no letters, and therefore no n-grams, with TOXIC_WORD.
    passage = random_text("passage", 1_200, letters="bcdghijmnpqstuvxy")
    train_docs = [
        make_doc(n, f"{n} {passage if n < 40 else TOXIC_WORD if n < 60 else ''}")
        for n in range(120)
    ]
    labels = [(n, int(n < 60)) for n in range(120)]
    model = train_toxicity_model(
        make_df(spark, train_docs), make_df(spark, labels, LABEL_SCHEMA)
    )
    scored_df = score_toxicity(
        make_df(spark, [make_doc(0, "7"), make_doc(1, f"7 {TOXIC_WORD}")]), model
    )
    assert sorted(scored_df.select("doc_id", "predicted").collect()) == [(0, 0), (1, 1)]


def test_detects_toxic_word_at_any_position_and_scores_edge_cases(spark):
    train_docs = [
        make_doc(
            n, f"{random_text(n, 20)} {TOXIC_WORD * (n % 3 == 0)} {random_text(-n, 5)}"
        )
        for n in range(60)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(60)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (-1, 0),
        (-9, 0),
    ]
    model = train_toxicity_model(
        add_conflicting_columns(make_df(spark, train_docs + EDGE_CASE_DOCS)),
        add_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA)),
    )

    docs = [
        *EDGE_CASE_DOCS,
        make_doc(1, f"{random_text('long', 40_000)} {TOXIC_WORD.upper()}"),
        make_doc(2, TOXIC_WORD),
    ]
    rows = score_toxicity(
        add_conflicting_columns(make_df(spark, docs)), model
    ).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(docs)
    assert {row.doc_id for row in rows if row.predicted} == {1, 2}
    assert [row.score for row in rows if not row.text] == pytest.approx(
        [1 / (1 + math.exp(-model.bias))] * 3
    )
    assert_extra_columns_preserved(rows, "score", "predicted")
    assert score_toxicity(make_df(spark, []), model).isEmpty()


def test_model_learns_from_small_training_set(spark):
    train_df = make_df(
        spark,
        [make_doc(n, f"{random_text(n, 6)} {TOXIC_WORD * (n % 2)}") for n in range(8)],
    )
    model = train_toxicity_model(
        train_df, make_df(spark, [(n, n % 2) for n in range(8)], LABEL_SCHEMA)
    )
    scored_df = score_toxicity(
        make_df(spark, [make_doc(0, "good day"), make_doc(1, f"you {TOXIC_WORD}")]),
        model,
    )
    assert sorted(scored_df.select("doc_id", "predicted").collect()) == [(0, 0), (1, 1)]


@pytest.mark.parametrize("labelled, share", [(0, 1 / 3), (30, 1 / 13)])
def test_missing_class_yields_constant_score_from_capped_sample(spark, labelled, share):
    docs_df = make_df(spark, [make_doc(n, random_text(n, 5)) for n in range(30)])
    model = train_toxicity_model(
        docs_df,
        make_df(spark, [(n, 0) for n in range(labelled)], LABEL_SCHEMA),
        max_examples=10,
    )
    assert [
        row.score for row in score_toxicity(docs_df, model).collect()
    ] == pytest.approx([share] * 30)
