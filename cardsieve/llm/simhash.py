"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints close in Hamming distance.

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the similarity search, so exact
duplicates add no search cost regardless of their number.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.components import find_connected_components
from cardsieve.llm.frames import (
    materialize_for_session,
    row_hash,
    text_or_empty,
    with_group_aggregates,
    workspace,
)
from cardsieve.llm.pigeonhole import CODE_BITS, find_hamming_edges

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text column.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes, counting duplicates. Lowercasing
    and whitespace splitting are ASCII-only. A text shorter than ``shingle_words`` forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(raw.as_py() or b"", shingle_words) for raw in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, hex ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts have
    fingerprint 0, which is matched like any other. Duplicate rows and IDs each produce an output row, grouped by
    text. ``component_id`` is null only if all IDs in the component are null. Empty input returns an empty result.
    Other columns are ignored.
    """
    clustered_df = _cluster_by_fingerprint(
        docs_df, F.col(id_column), text_column, shingle_words, max_distance
    )
    return with_group_aggregates(
        clustered_df, "root", F.min("document").alias("component_id")
    ).select(
        F.col("document").alias(id_column),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by ``find_near_duplicate_groups``.

    The row with the smallest ID is kept (nulls last). Ties are broken by row hash, and identical rows are deduplicated.
    """
    doc_key = F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        row_hash(docs_df).alias("content"),
    )
    clustered_df = _cluster_by_fingerprint(
        docs_df, doc_key, text_column, shingle_words, max_distance
    )
    canonical_df = clustered_df.groupBy("root").agg(F.min("document").alias("document"))
    # Match the materialized key type exactly; a cast in the join would shuffle the texts a second time.
    join_key = doc_key.cast(canonical_df.schema["document"].dataType).alias("document")
    distinct_df = docs_df.select(F.struct("*").alias("row"), join_key).dropDuplicates(
        ["document"]
    )
    return distinct_df.join(canonical_df, "document", "left_semi").select("row.*")


def _cluster_by_fingerprint(
    docs_df: DataFrame,
    doc_key: Column,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each ``document`` key, its fingerprint (``code``) and its cluster's smallest fingerprint (``root``)."""
    fingerprint_col = fingerprint(text_or_empty(text_column), shingle_words)
    fingerprints_df = materialize_for_session(
        docs_df.select(doc_key.alias("document"), fingerprint_col.alias("code")),
        "fingerprints",
    )
    with workspace(docs_df.sparkSession, "simhash") as materialize:
        edges_df = find_hamming_edges(
            materialize(fingerprints_df.select("code").distinct()),
            max_distance,
            materialize,
        )
        roots_df = materialize_for_session(
            find_connected_components(edges_df, materialize).toDF("code", "root"),
            "fingerprint-groups",
        )
    return fingerprints_df.join(roots_df, "code", "left").withColumn(
        "root", F.coalesce("root", "code")
    )


def _simhash(raw: bytes, shingle_words: int) -> int:
    words = raw.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(CODE_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
                for shift in range(width)
            )
        )
        digests = b"".join(
            [
                xxhash.xxh64_digest(shingle, HASH_SEED)
                for shingle in map(b" ".join, shingles)
            ]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, CODE_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
