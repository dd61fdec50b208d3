"""Test the suffix array against a naive sort and line deduplication against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from os.path import commonprefix

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardsieve.llm import suffix_array
from cardsieve.llm.frames import workspace
from cardsieve.llm.line_dedup import remove_duplicate_line_runs
from cardsieve.llm.queries import query_deduplicated_lines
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


def brute_force_dedup(texts, min_lines, min_words, boilerplate_words) -> list[tuple]:
    """Deduplicate texts in input order, returning (cleaned text, removed line numbers, maximal repeated runs) for each."""
    doc_lines = [(text or "").split("\n") for text in texts]
    nonblank_line_nos = [
        [line_no for line_no, line in enumerate(lines) if split_words(line)]
        for lines in doc_lines
    ]
    nonblank_lines = [
        [lines[line_no] for line_no in line_nos]
        for lines, line_nos in zip(doc_lines, nonblank_line_nos)
    ]
    occurrences = defaultdict(list)
    for doc_idx, lines in enumerate(nonblank_lines):
        for offset, line in enumerate(lines):
            occurrences[line].append((doc_idx, offset))
    boilerplate = {
        line
        for line, positions in occurrences.items()
        if len(positions) * len(split_words(line)) >= boilerplate_words
    }

    results = []
    for doc_idx, lines in enumerate(nonblank_lines):
        removed, runs, line_nos = set(), [], nonblank_line_nos[doc_idx]
        for offset, line in enumerate(lines):
            max_run_length = 0
            for other_idx, other_offset in set(occurrences[line]) - {(doc_idx, offset)}:
                run = commonprefix(
                    [lines[offset:], nonblank_lines[other_idx][other_offset:]]
                )
                if (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                    or boilerplate & set(run)
                ):
                    max_run_length = max(max_run_length, len(run))
                    removed.update(
                        line_nos[offset : offset + len(run)]
                        if (other_idx, other_offset) < (doc_idx, offset)
                        else []
                    )
            if max_run_length and (
                not runs or line_nos[offset + max_run_length - 1] > runs[-1][1]
            ):
                runs.append((line_nos[offset], line_nos[offset + max_run_length - 1]))
        cleaned_text = "\n".join(
            line
            for line_no, line in enumerate(doc_lines[doc_idx])
            if line_no not in removed
        )
        results.append(
            (cleaned_text if removed else texts[doc_idx], sorted(removed), runs)
        )
    return results


def test_suffix_and_lcp_arrays_match_naive_sort(spark):
    rng = random.Random(1)
    sequences = [
        tuple(rng.choices([0, 0, 0, 7, 2**40], k=rng.randint(1, 14))) for _ in range(40)
    ] + [(0,) * 15] * 2
    suffixes = sorted(
        (seq[offset:], seq_id, offset)
        for seq_id, seq in enumerate(sequences)
        for offset in range(len(seq))
    )
    schema = pa.schema(
        {
            "sequence": pa.int32(),
            "offset": pa.int32(),
            "remaining": pa.int32(),
            "symbol": pa.int64(),
        }
    )
    symbols_df = make_df(
        spark,
        [
            (seq_id, offset, len(suffix), suffix[0])
            for suffix, seq_id, offset in suffixes
        ],
        schema,
    )
    with workspace(spark, "test") as materialize:
        lcp_df = materialize(
            suffix_array.build_lcp_array(
                suffix_array.build_suffix_array(symbols_df, materialize), materialize
            )
        )
        actual = lcp_df.select("rank", "sequence", "offset", "lcp").collect()
        actual_lengths = suffix_array.compute_repeat_lengths(lcp_df, depth=6).collect()

    expected, expected_lengths = [], []
    for rank, (suffix, *position) in enumerate(suffixes):
        prev_suffix = suffixes[rank - 1][0] if rank else ()
        if suffix != prev_suffix:
            expected.append((rank, *position, len(commonprefix([suffix, prev_suffix]))))
            matches = [
                (len(commonprefix([suffix, other])), other_pos < position)
                for other, *other_pos in suffixes
                if other_pos != position
            ]
            expected_lengths.append(
                (
                    *position,
                    max(matches)[0],
                    min(max(lcp * is_earlier for lcp, is_earlier in matches), 6),
                )
            )
    assert sorted(actual) == expected and to_multiset(actual_lengths) == to_multiset(
        expected_lengths
    )


def test_sample_dedup_matches_brute_force(spark, sample_dir):
    deduped_df = query_deduplicated_lines(spark, sample_dir)
    assert_native_plan(deduped_df)
    texts = [text for _, text, *_ in sorted(sample(sample_dir, "documents"))]
    expected = brute_force_dedup(texts, min_lines=2, min_words=50, boilerplate_words=20)
    assert [row[1:] for row in sorted(deduped_df.collect())] == expected


def test_removes_boilerplate_lines_and_keeps_repeats_below_threshold(spark):
    boilerplate = (
        ["Advertisement"] * 20 + ["Read more"] * 10 + [random_text("notice", 10)] * 2
    )
    lines = (
        boilerplate
        + ["Yes."] * 19
        + ["Thank you."] * 9
        + [random_text("saying", 9)] * 2
    )
    docs = [
        make_doc(n, f"above {n}\n{line}\nbelow {n}") for n, line in enumerate(lines)
    ]
    docs += docs[-1:] * 10
    expected = []
    for n, text, *_ in docs:
        runs = [(1, 1)] if lines[n] in boilerplate else []
        expected.append(
            (n, f"above {n}\nbelow {n}", [1], runs)
            if lines[n] in boilerplate[:n]
            else (n, text, [], runs)
        )
    assert (
        sorted(
            remove_duplicate_line_runs(
                make_df(spark, docs).select("doc_id", "text")
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "boilerplate_words", [10**9, 100], ids=["no boilerplate", "some boilerplate"]
)
def test_overlapping_runs_and_edge_cases_match_brute_force(spark, boilerplate_words):
    thresholds = {
        "min_lines": 3,
        "min_words": 8,
        "boilerplate_words": boilerplate_words,
    }
    rng = random.Random(2)
    line_pool = ["hot"] * 4 + [
        "a b",
        "c",
        "d e f g",
        "",
        " ",
        "hot\r",
        random_text(1, 9),
    ]
    docs = [
        make_doc(
            n, "\n".join(rng.choices([*line_pool, f"only {n}"], k=rng.randint(1, 12)))
        )
        for n in range(80)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        make_doc(-20, "again\n" * 15),
        make_doc(None, "x\ny\nz"),
        make_doc(3, "x\ny\nz"),
        make_doc(3, "w\nx\ny\nz"),
    ]
    docs.append(make_doc(90, EDGE_CASE_DOCS[6][1]))
    versioned_df = add_conflicting_columns(make_df(spark, docs)).withColumns(
        {"version": F.xxhash64("text"), "original": F.col("text")}
    )
    rows = remove_duplicate_line_runs(versioned_df, **thresholds).collect()
    assert to_multiset((row.doc_id, row.original) for row in rows) == to_multiset(
        row[:2] for row in docs
    )

    def sort_key(row):
        return row.doc_id is not None, row.doc_id or 0, row.version

    originals = dict(sorted((sort_key(row), row.original) for row in rows))
    expected = dict(
        zip(originals, brute_force_dedup(list(originals.values()), **thresholds))
    )
    assert [(row.text, row.removed_lines, row.repeated_runs) for row in rows] == [
        expected[sort_key(row)] for row in rows
    ]
    assert {row.text for row in rows if row.doc_id in (-20, 90)} == {"again\n", ""}
    assert_extra_columns_preserved(rows, "removed_lines")


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_line_runs(make_df(spark, [])).isEmpty()
