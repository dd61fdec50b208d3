"""Helpers for building test corpora. All texts defined here are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row id document position rank code root block ids path tokens label verdict lines count "
    "score predicted shard slot epoch n_tokens kept removed_lines token_ids lang_pred blocks a.b"
).split()


def random_text(seed, num_words, letters="abcdefghilmnoprstu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_doc(doc_id, text, lang="en", source="src0") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCS = [
    make_doc(-1, None),
    make_doc(-2, ""),
    make_doc(-3, " \n\t\r\n"),
    make_doc(-4, "Hi"),
    make_doc(-5, "12 345 !!! \x00\x1c"),
    make_doc(
        -6, "İstanbul ǅ ÉTÉ 東京 \U0001f600 no\xa0break space\x85next it's\r\nend  "
    ),
    make_doc(-7, random_text("long", 40_000)),
    make_doc(-8, "x" * 70_000),
    *[make_doc(-9, random_text("repeated", 60))] * 3,
    make_doc(-10, random_text("one", 30)),
    make_doc(-10, random_text("other", 30)),
    make_doc(None, random_text("unnamed", 30)),
    make_doc(2**62, random_text("bare", 30), None, None),
    (None,) * 5,
]


def table(rows, schema=DOCUMENT_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return spark.createDataFrame(table(rows, schema)).repartition(partitions)


def add_conflicting_columns(df):
    """Add extra columns whose names collide with the operators' intermediate and output columns."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def assert_extra_columns_preserved(rows, *overwritten_cols):
    assert len(set(rows[0].__fields__)) == len(rows[0])
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_cols
    } == {"extra"}


def sample(data_dir, table_name) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
