"""Test byte-level BPE against tiktoken and with encode/decode round trips."""

import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from cardsieve.llm.bpe import (
    Vocabulary,
    decode_token_ids,
    encode_texts,
    encode_word,
    split_words,
)
from cardsieve.llm.queries import load_default_vocabulary, query_token_digests
from cardsieve.llm.varints import pack, unpack
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    add_conflicting_columns,
    make_doc,
    make_df,
    random_text,
    sample,
)
from tests.test_scaling import inject_task_failures

BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def encode(vocabulary):
    reference_encoder = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: reference_encoder.encode_ordinary(text or "")


def test_sample_encoding_matches_tiktoken(spark, sample_dir, encode):
    expected = []
    for doc_id, text, *_ in sample(sample_dir, "documents"):
        token_ids = encode(text)
        digests = (
            hashlib.sha256(raw).hexdigest()
            for raw in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert to_multiset(query_token_digests(spark, sample_dir).collect()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("block_bytes", [1, 2000])
def test_edge_cases_match_tiktoken_and_round_trip(
    spark, setting, vocabulary, encode, block_bytes
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    docs = [
        *EDGE_CASE_DOCS,
        make_doc(1, "<|endoftext|> we'll   see\n\n\n 1234567 I'LL"),
    ]
    encoded_df = encode_texts(
        add_conflicting_columns(make_df(spark, docs)),
        vocabulary,
        ["doc_id", "block"],
        block_bytes=block_bytes,
    )
    rows = encoded_df.withColumn(
        "decoded", decode_token_ids(F.col("token_ids"), vocabulary)
    ).collect()
    assert to_multiset(
        (row.doc_id, row.block, tuple(row.token_ids), row.decoded.decode())
        for row in rows
    ) == to_multiset(
        (doc_id, "extra", tuple(encode(text)), text or "") for doc_id, text, *_ in docs
    )


def test_task_retries_do_not_change_token_ids(spark, vocabulary, encode):
    docs = [make_doc(doc_id, random_text(doc_id, 50)) for doc_id in range(30)]
    encoded_df = encode_texts(
        inject_task_failures(make_df(spark, docs)), vocabulary, block_bytes=500
    )
    assert sorted(encoded_df.collect()) == [
        (doc_id, encode(text)) for doc_id, text, *_ in docs
    ]


def test_empty_input_returns_no_rows_and_plan_has_two_shuffles(spark, vocabulary):
    encoded_df = encode_texts(make_df(spark, []), vocabulary)
    assert (
        encoded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert encoded_df.isEmpty() and not spark.catalog.listTables()


def test_unknown_ids_decode_to_null(spark):
    token_ids_df = spark.sql(
        "VALUES (array(104, 105)), (array()), (array(104, 256)), (array(NULL)), (NULL)"
    ).coalesce(1)
    decoded_df = token_ids_df.select(
        decode_token_ids(F.col("col1"), Vocabulary(BYTE_VOCAB))
    ).collect()
    assert [row[0] for row in decoded_df] == [b"hi", b"", None, None, None]


@settings(deadline=None)
@given(strategies.text("abe t'l\n\x1c\x85é東1!", max_size=60))
def test_word_merges_match_tiktoken(vocabulary, encode, text):
    words = regex.findall(vocabulary.pattern, text)
    assert [
        token
        for word in words
        for token in encode_word(word.encode(), vocabulary.ranks)
    ] == encode(text)


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.text("as'  \n\x1c\x85\xa0\u1680\u2003\u3000—é1!", max_size=20),
        min_size=1,
    )
)
def test_split_words_matches_regex_on_full_texts(vocabulary, texts):
    words, word_indices = split_words(
        pa.array(["passed over ", *texts])[1:], vocabulary.pattern
    )
    actual = [
        [word.decode() for word in words[unpack(packed)]]
        for packed in word_indices.to_pylist()
    ]
    assert actual == [regex.findall(vocabulary.pattern, text) for text in texts]


@settings(deadline=None)
@given(strategies.lists(strategies.integers(0, 2**62)))
def test_varints_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
