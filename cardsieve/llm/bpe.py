"""Byte-level BPE tokenization with a given vocabulary, encoding each distinct word in the corpus once.

1. Split texts into words (pre-tokens), one block of documents at a time. Each block is dictionary-encoded: every
   distinct word gets an index (its slot), and a document becomes a sequence of slots (``positions``). Even the most
   frequent word is therefore shuffled once per block, not once per occurrence.
2. Hash-partition the words into buckets and encode each distinct word as token ids.
3. Join the ids back to their blocks and reassemble them in document order. The positions are never shuffled, because
   they are stored in a table bucketed by block.

Decoding is a map-side join of the ids with the token table, which has a fixed size and is shipped to the tasks.
"""

import array
import base64
import functools
import heapq
import itertools
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.llm.frames import text_or_empty, unwrap_row
from cardsieve.llm.varints import pack, pack_each, unpack
from cardsieve.sources.scratch import create_session_folder

# Pre-tokenization pattern for the public 50k rank files: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}
BLOCK_BYTES = 16 * 2**20
# Per-task LRU cache size, which bounds memory use. If a task's buckets hold more words, rare ones are re-encoded.
WORD_CACHE_SIZE = 2**19
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
# True for bytes that cannot start a whitespace character in UTF-8.
_NON_WHITESPACE_MASK = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_BLOCK_SCHEMA = "block long, positions binary, bucket int, slots binary, words binary"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks, which are also the token ids, and the pre-tokenization pattern.

    The pattern must start a new word at every space that is not followed by whitespace. Letter and digit classes
    follow the Unicode version of the installed ``regex`` package.
    """

    ranks: Mapping[bytes, int] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    def token_table(self) -> pa.RecordBatch:
        return pa.record_batch(
            {"id": pa.array(self.ranks.values(), pa.int32()), "bytes": list(self.ranks)}
        )


def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a rank file with one Base64-encoded token and its rank per line. Only the driver needs the file."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep_columns: Sequence[str] = ("doc_id",),
    forms: Sequence[str] = ("token_ids",),
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row's full text, returning ``keep_columns`` (at least one) and one column per format in ``forms``.

    The formats are ``token_ids``; ``packed_ids``, the ids as little-endian 32-bit integers for training data loaders;
    and ``decoded``, which equals ``decode_token_ids`` of the ids but avoids a second round trip to Python.

    No special tokens are used. Null and empty texts produce no ids. Rows are never joined on their id, so null ids and
    duplicate rows are preserved. Empty input gives empty output. An output column replaces a kept one of the same name.
    """
    spark = docs.sparkSession
    pattern = vocabulary.pattern
    token_table = vocabulary.token_table()
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranks_bc = spark.sparkContext.broadcast(dict(vocabulary.ranks))
    texts_df = docs.select(
        F.struct(*keep_columns).alias("row"), text_or_empty(text_column).alias("text")
    )
    row_type = texts_df.schema.toNullable()["row"].dataType
    texts_df = texts_df.withColumn("row", F.col("row").cast(row_type))

    def schema_with_row(ddl: str) -> StructType:
        return StructType.fromDDL(ddl).add("row", row_type)

    def pretokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, block in enumerate(_iter_blocks(batches, block_bytes)):
            yield _split_block(
                block,
                TaskContext.get().partitionId() << 32 | index,
                pattern,
                num_buckets,
            )
        # Python workers are reused across tasks and would otherwise retain the memory of their largest block.
        pa.default_memory_pool().release_unused()

    def build_output(documents: pa.Table, encoded_buckets: pa.Table) -> pa.Table:
        id_lists = _reassemble(documents["positions"], encoded_buckets)
        columns = {
            "token_ids": id_lists,
            "packed_ids": _packed(id_lists),
            "row": documents["row"],
        }
        if "decoded" in forms:
            columns["decoded"] = _decode(id_lists, token_table)
        return pa.table(columns).select([*forms, "row"])

    blocks_df = _write_bucketed_blocks(
        texts_df.mapInArrow(pretokenize, schema_with_row(_BLOCK_SCHEMA)), num_buckets
    )
    words_df = (
        blocks_df.where("bucket IS NOT NULL")
        .drop("row", "positions")
        .repartitionById(num_buckets, "bucket")
    )
    ids_df = words_df.mapInArrow(
        lambda batches: _encode_words(batches, ranks_bc.value),
        "block long, slots binary, ids binary",
    )
    positions_df = blocks_df.where("bucket IS NULL").select("block", "row", "positions")
    cogrouped = positions_df.groupBy("block").cogroup(ids_df.groupBy("block"))
    encoded_df = cogrouped.applyInArrow(
        build_output,
        schema_with_row(", ".join(f"{form} {OUTPUT_TYPES[form]}" for form in forms)),
    )
    return unwrap_row(encoded_df, **{form: F.col(form) for form in forms})


def decode_token_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. The result is null if the array is null or contains a null or unknown id."""
    token_table = vocabulary.token_table()

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, token_table)

    return decode(token_ids)


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word in O(n log n) steps: merge the lowest-ranked adjacent pair, leftmost first, until no pair is a token."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Linked list of subwords, indexed by start offset: the end (0 if none starts there) and the previous subword's start.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def split_words(texts: pa.Array, pattern: str) -> tuple[np.ndarray, pa.Array]:
    """Pre-tokenize and dictionary-encode texts. Return the distinct words by slot and each text's packed slot sequence.

    Texts are first chunked before each space guaranteed to start a word, so the regex runs only on distinct chunks.
    """
    chunks, text_offsets = _split_into_chunks(texts)
    find_words = regex.compile(pattern).findall
    word_to_index = defaultdict(itertools.count().__next__)
    word_indices = array.array("i")
    chunk_offsets = array.array("i", [0])
    for start in range(0, len(chunks.dictionary), 4096):
        for chunk in chunks.dictionary[start : start + 4096].to_numpy(
            zero_copy_only=False
        ):
            word_indices.extend(
                [word_to_index[word.encode()] for word in find_words(chunk)]
            )
            chunk_offsets.append(len(word_indices))
    word_indices = np.asarray(word_indices)
    chunk_offsets = np.asarray(chunk_offsets)
    # Give frequent words the lowest slots, which fit in a one-byte varint.
    word_counts = np.bincount(
        word_indices, np.bincount(chunks.indices).repeat(np.diff(chunk_offsets))
    )
    frequency_order = np.argsort(-word_counts, kind="stable")
    words = np.fromiter(word_to_index, object)[frequency_order]
    word_to_index.clear()

    def concat_by_offsets(parts: pa.Array, offsets: Sequence[int]) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")

    slots_by_chunk = concat_by_offsets(
        pack_each(np.argsort(frequency_order)[word_indices]), chunk_offsets
    )
    return words, concat_by_offsets(slots_by_chunk.take(chunks.indices), text_offsets)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks of all texts in order, and the offsets at which each text's chunks begin."""
    texts = texts.cast(pa.large_string())
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data_buffer = texts.buffers()[2].slice(
        text_offsets[0], text_offsets[-1] - text_offsets[0]
    )
    raw_bytes = np.frombuffer(data_buffer, np.uint8)
    text_offsets = text_offsets - text_offsets[0]
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    is_boundary[:-2] = (raw_bytes[:-1] == ord(" ")) & _NON_WHITESPACE_MASK[
        raw_bytes[1:]
    ]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    ).dictionary_encode()
    pa.default_memory_pool().release_unused()
    return chunks, np.searchsorted(boundaries, text_offsets)


def _split_block(
    texts: pa.Table, block_id: int, pattern: str, num_buckets: int
) -> pa.RecordBatch:
    """Pre-tokenize a block into one ``positions`` row per document and one ``slots``/``words`` row per non-empty bucket."""
    words, positions = split_words(texts["text"].combine_chunks(), pattern)
    word_buckets = (
        np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % num_buckets
    )
    bucket_order = np.argsort(word_buckets, kind="stable")
    bucket_ids, bucket_starts = np.unique(word_buckets[bucket_order], return_index=True)
    bucket_slots = np.split(bucket_order, bucket_starts)[1:]
    compressed_words = [
        zstandard.compress(_SEPARATOR.join(words[slots])) for slots in bucket_slots
    ]

    doc_nulls = [None] * len(texts)
    bucket_nulls = [None] * len(bucket_slots)
    return pa.record_batch(
        {
            "block": np.full(len(texts) + len(bucket_slots), block_id),
            "positions": pa.concat_arrays(
                [positions, pa.nulls(len(bucket_slots), pa.binary())]
            ),
            "bucket": pa.array(doc_nulls + bucket_ids.tolist(), pa.int32()),
            "slots": pa.array(
                doc_nulls + [pack(np.diff(slots, prepend=0)) for slots in bucket_slots],
                pa.binary(),
            ),
            "words": pa.array(doc_nulls + compressed_words, pa.binary()),
            "row": pa.concat_arrays(
                [*texts["row"].chunks, pa.nulls(len(bucket_slots), texts["row"].type)]
            ),
        }
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Yield blocks of consecutive documents, flushing once ``block_bytes`` is reached. Each row adds 64 bytes of overhead."""
    buffered, size = [], 0
    for batch in batches:
        start = 0
        for end, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
            size += length + 64
            if size >= block_bytes:
                yield pa.Table.from_batches([*buffered, batch[start:end]])
                buffered, size, start = [], 0, end
        buffered.append(batch[start:])
    if size:
        yield pa.Table.from_batches(buffered)


def _write_bucketed_blocks(df: DataFrame, num_buckets: int) -> DataFrame:
    """Write the blocks to a bucketed table in shared storage, which also keeps block ids and slots stable across retries."""
    spark = df.sparkSession
    table_name = f"bpe_blocks_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    path = f"{create_session_folder(spark, 'bpe')}/blocks"
    df.write.bucketBy(num_buckets, "block").saveAsTable(
        table_name, format="parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        # The bucket spec is stored only in the catalog, but a resolved DataFrame retains it and the files survive the drop.
        spark.sql(f"DROP TABLE {table_name}")


def _encode_words(
    batches: Iterable[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``words`` with ``ids``: the token count of each word, followed by all of their token ids."""
    encode_cached = functools.lru_cache(WORD_CACHE_SIZE)(
        lambda word: tuple(encode_word(word, ranks))
    )
    for batch in batches:
        compressed_ids = []
        for words in batch["words"]:
            token_ids = list(
                map(
                    encode_cached, zstandard.decompress(words.as_py()).split(_SEPARATOR)
                )
            )
            lengths_and_ids = itertools.chain(
                map(len, token_ids), itertools.chain.from_iterable(token_ids)
            )
            compressed_ids.append(
                zstandard.compress(pack(np.fromiter(lengths_and_ids, np.int64)))
            )
        yield batch.select(["block", "slots"]).append_column(
            "ids", pa.array(compressed_ids, pa.binary())
        )


def _reassemble(
    doc_positions: pa.ChunkedArray, encoded_buckets: pa.Table
) -> pa.ListArray:
    slots, lengths, token_ids = ([np.empty(0, np.int32)] for _ in range(3))
    for packed_slots, packed_ids in zip(
        encoded_buckets["slots"], encoded_buckets["ids"]
    ):
        slots.append(unpack(packed_slots.as_py()).cumsum())
        lengths_and_ids = unpack(zstandard.decompress(packed_ids.as_py())).astype(
            np.int32
        )
        lengths.append(lengths_and_ids[: len(slots[-1])])
        token_ids.append(lengths_and_ids[len(slots[-1]) :])
    ids_by_word = pa.ListArray.from_arrays(
        np.append(0, np.concatenate(lengths).cumsum()), np.concatenate(token_ids)
    )
    ids_by_slot = ids_by_word.take(np.argsort(np.concatenate(slots)))
    id_buffer, offsets = bytearray(), [0]
    for positions in doc_positions:
        doc_token_ids = ids_by_slot.take(unpack(positions.as_py())).flatten().to_numpy()
        id_buffer += doc_token_ids.tobytes()
        offsets.append(offsets[-1] + len(doc_token_ids))
    return pa.ListArray.from_arrays(offsets, np.frombuffer(id_buffer, np.int32))


def _packed(id_lists: pa.ListArray) -> pa.Array:
    offsets = 4 * id_lists.offsets.to_numpy()
    ids = id_lists.values.to_numpy().astype("<i4", copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def _decode(id_lists: pa.ListArray, token_table: pa.RecordBatch) -> pa.Array:
    """Decode ids with a hash join against the token table, in batches of about a million ids."""
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    batch_offsets = [
        0,
        *(np.flatnonzero(np.diff(lengths.cumsum() >> 20)) + 1),
        len(id_lists),
    ]
    decoded = []
    for start, end in itertools.pairwise(batch_offsets):
        batch = id_lists[start:end]
        token_bytes = token_table["bytes"].take(
            pc.index_in(batch.flatten(), token_table["id"])
        )
        offsets = pa.array(np.append(0, lengths[start:end].cumsum()), pa.int32())
        decoded.append(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes, mask=batch.is_null()),
                b"",
            )
        )
    return pa.concat_arrays(decoded)
