"""Test language ID on held-out data and its Bloom filters against exact sets. The languages defined here are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pytest

from cardsieve.llm import ngrams
from cardsieve.llm.language_id import (
    BloomFilterConfig,
    identify_languages,
    train_language_filters,
)
from cardsieve.llm.queries import query_language_predictions
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    to_multiset,
    add_conflicting_columns,
    make_doc,
    make_df,
    random_text,
    sample,
)

ALPHABETS = {
    f"l{index}": [chr(0x4E00 + 6 * index + offset) for offset in range(6)]
    for index in range(11)
}


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_langs = {
        doc_id: lang for doc_id, _, lang, *_ in sample(sample_dir, "documents")
    }
    rows = query_language_predictions(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in sorted(true_langs)
    ]
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_multiple_language_bitmasks_and_edge_cases(spark):
    train_docs = [
        make_doc(1, random_text(1, 800, letters), lang)
        for lang, letters in ALPHABETS.items()
    ]
    filters = train_language_filters(
        add_conflicting_columns(make_df(spark, train_docs + EDGE_CASE_DOCS))
    )
    assert sorted(filters.languages) == sorted([*ALPHABETS, "en"])

    docs = [
        make_doc(2, random_text(2, 10, letters), lang)
        for lang, letters in ALPHABETS.items()
    ] + EDGE_CASE_DOCS
    rows = identify_languages(
        add_conflicting_columns(make_df(spark, docs)), filters
    ).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(docs)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred == (row.lang or "en")
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert_extra_columns_preserved(rows, "lang_pred", "score")


def test_coverage_corrects_for_bloom_filter_false_positives(spark):
    train_docs = [
        make_doc(1, random_text(1, 150), "crowded"),
        make_doc(2, "zyx zyx", "sparse"),
    ]
    filters = train_language_filters(
        make_df(spark, train_docs), BloomFilterConfig(cell_bits=11)
    )
    assert filters.false_positive_rates[0] > 0.5
    unseen_coverage, seen_coverage = filters.coverage(
        [
            random_text(3, 5000, [chr(0x4E00 + offset) for offset in range(500)]),
            random_text(1, 150),
        ]
    )
    assert unseen_coverage == pytest.approx([0, 0], abs=0.03) and seen_coverage[
        0
    ] == pytest.approx(1)


def test_empty_training_set_predicts_undetermined(spark):
    filters = train_language_filters(make_df(spark, []))
    assert identify_languages(make_df(spark, [make_doc(1, "words")]), filters).first()[
        -2:
    ] == ("und", 0)
    assert identify_languages(make_df(spark, []), filters).isEmpty()


def test_ngram_counts_are_independent_of_batch_size(monkeypatch):
    monkeypatch.setattr(ngrams, "CHARACTERS_AT_ONCE", 7)
    monkeypatch.setattr(ngrams, "_COUNTS_AT_ONCE", 8)
    texts = ["Abab,  ABAB!", "", "b", "abab ab"]
    normalized = [" abab abab ", " ", " b ", " abab ab "]
    hashed_chunks = ngrams.hash_ngrams(texts, (2, 4), str.isalpha)
    valid_chunks = [
        (text_ids[text_ids < len(texts)], hashes[text_ids < len(texts)])
        for text_ids, hashes in hashed_chunks
    ]
    expected_ngrams = [
        (i, text[start : start + n])
        for i, text in enumerate(normalized)
        for n in (2, 4)
        for start in range(len(text) - n + 1)
    ]
    assert Counter(
        np.concatenate([text_ids for text_ids, _ in valid_chunks]).tolist()
    ) == Counter(i for i, _ in expected_ngrams)
    counts = Counter()
    for batch in ngrams.iter_partial_counts(hashes for _, hashes in valid_chunks):
        counts.update(dict(zip(*batch.to_pydict().values())))
    assert sorted(counts.values()) == sorted(
        Counter(ngram for _, ngram in expected_ngrams).values()
    )
