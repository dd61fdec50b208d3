"""Test the corpus pipeline on a synthetic corpus with a case for each stage. The toxic term and labels are also synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    to_multiset,
    add_conflicting_columns,
    make_doc,
    make_df,
    random_text,
    table,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
TOXIC_IDS = set(range(0, 60, 3))
PASSAGE = random_text("passage", 55)
DOCS = [
    *(
        make_doc(
            n,
            f"{random_text(n, 30)} {'zorkwaffle' * (n in TOXIC_IDS)}",
            ["en", "de"][n % 2],
            "src10",
        )
        for n in range(60)
    ),
    make_doc(100, f"first\n{PASSAGE}"),
    make_doc(101, f"{PASSAGE}\n{random_text('own', 30)}"),
    make_doc(102, PASSAGE),
    *(make_doc(n, f"{random_text('base', 900)} {n}") for n in (200, 201, 202)),
    *EDGE_CASE_DOCS,
]


def write_corpus(data_dir, docs, labels) -> str:
    pq.write_table(table(docs), data_dir / "documents.parquet")
    pq.write_table(table(labels, LABEL_SCHEMA), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        DOCS,
        [(n, int(n in TOXIC_IDS)) for n in range(60)],
    )
    docs_df = add_conflicting_columns(make_df(spark, DOCS))
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_toxicity_stage_removes_only_toxic_documents(outputs):
    assert to_multiset(row[:5] for row in outputs["toxicity"]) == to_multiset(
        row for row in DOCS if row[0] not in TOXIC_IDS
    )


def test_line_dedup_keeps_first_occurrence_of_passage(outputs):
    before, after = (
        to_multiset(row[:5] for row in outputs[name])
        for name in ("toxicity", "line_dedup")
    )
    assert {row[0] for row in before - after} == {
        101,
        102,
    } and after - before == to_multiset([make_doc(101, random_text("own", 30))])


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    removed = to_multiset(outputs["line_dedup"]) - to_multiset(
        outputs["simhash_near_dedup"]
    )
    assert to_multiset(row[:1] for row in removed.elements()) == to_multiset(
        [n] for n in (201, 202, -9, -9, -1, -2, None)
    )


def test_mixing_upsamples_underrepresented_domain(outputs):
    before = to_multiset(outputs["simhash_near_dedup"])
    after = to_multiset(outputs["source_mixing"])
    assert set(after) <= set(before) and {
        after[row] for row in before if row[3] == "src10"
    } == {2}


def test_every_mixed_row_is_tokenized_and_round_trips(outputs):
    assert to_multiset(row[:1] for row in outputs["byte_bpe"]) == to_multiset(
        row[:1] for row in outputs["source_mixing"]
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in outputs["byte_bpe"]
    )


def test_cleaning_stages_preserve_extra_columns(outputs):
    assert outputs["source_mixing"][0].__fields__ == outputs["toxicity"][0].__fields__
    assert_extra_columns_preserved(outputs["source_mixing"])


def test_line_dedup_scales_linearly_with_repeated_lines(spark):
    unique_lines = [f"line {i}" for i in range(30_000)]
    docs_df = make_df(
        spark,
        [
            make_doc(1, "Home\nContact"),
            make_doc(2, "\nHome\nContact\n".join(unique_lines)),
        ],
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, "")
    assert sorted(deduped_df.collect()) == [
        make_doc(1, "Home\nContact"),
        make_doc(2, "\n".join(unique_lines)),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
