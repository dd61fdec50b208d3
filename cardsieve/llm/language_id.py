"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced, with one bit per language
in every cell, so the bitwise AND of an n-gram's cells is the set of all languages that contain it. The predicted
language is the one with the highest hit rate after correcting for its filter's false positive rate.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.frames import text_or_empty, unwrap_row, workspace
from cardsieve.llm.ngrams import hash_ngrams, iter_partial_counts, batch_texts

UNDETERMINED = "und"
# Together with the cell count, this bounds the model size: at most 64 MB by default, and 1 MB for eight languages.
MAX_LANGUAGES = 512


@dataclass(frozen=True)
class BloomFilterConfig:
    orders: Sequence[int] = (2, 3, 4)
    cell_bits: int = 20
    probes: int = 3

    def cells(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cell index of every n-gram for each probe, using double hashing."""
        stride = hashes >> 12 | 1
        for _ in range(self.probes):
            yield hashes & (2**self.cell_bits - 1)
            hashes = hashes + stride


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, ordered from most to least frequent language.

    Bit b of ``masks[plane, cell]`` belongs to ``languages[8 * plane + b]``.
    """

    shape: BloomFilterConfig
    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        bit_lookup = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        # N-gram counts per text and mask, with an extra row for n-grams that cross a text boundary.
        mask_counts = np.zeros((len(self.masks), 256 * (len(texts) + 1)))
        for text_indices, hashes in hash_ngrams(texts, self.shape.orders, str.isalpha):
            hits = np.bitwise_and.reduce(
                [self.masks.take(cells, axis=1) for cells in self.shape.cells(hashes)]
            )
            for counts, masks in zip(mask_counts, hits):
                counts += np.bincount(text_indices * 256 + masks, minlength=len(counts))
        mask_counts = mask_counts.reshape(len(self.masks), len(texts) + 1, 256)[
            :, :-1
        ].swapaxes(0, 1)
        hit_rates = (
            mask_counts
            @ bit_lookup
            / np.maximum(mask_counts.sum(axis=2, keepdims=True), 1)
        )
        hit_rates = hit_rates.reshape(len(texts), -1)[:, : len(self.languages)]
        return (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )


def train_language_filters(
    docs: DataFrame,
    config: BloomFilterConfig = BloomFilterConfig(),
    min_share: float = 2e-6,
    min_ratio: float = 0.25,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageFilters:
    """Build one Bloom filter per language from the n-gram counts of the labelled texts.

    A filter holds the n-grams with a relative frequency of at least ``min_share`` in its language, so at most
    ``1 / min_share`` of them. N-grams less than ``min_ratio`` times as frequent as in another language are excluded,
    such as those from foreign-language quotes. Duplicate rows are counted each time. Rows with no label or no letters
    are ignored.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]):
                text_batches = batch_texts(
                    batch["text"].filter(pc.equal(batch["language"], language))
                )
                hashes = (
                    ngram_hashes[text_indices < len(text_batch)]
                    for text_batch in text_batches
                    for text_indices, ngram_hashes in hash_ngrams(
                        text_batch, config.orders, str.isalpha
                    )
                )
                for counts in iter_partial_counts(hashes):
                    yield counts.append_column(
                        "language", pa.repeat(language, len(counts))
                    )

    def build_filter(profile: pa.Table) -> pa.Table:
        bits = np.zeros(2**config.cell_bits, bool)
        for cells in config.cells(profile["gram"].to_numpy()):
            bits[cells] = True
        return profile.select(["language", "total"])[:1].append_column(
            "bits", pa.array([np.packbits(bits).tobytes()])
        )

    examples = docs.select(
        F.col(label_column).cast("string"), text_or_empty(text_column)
    ).toDF("language", "text")
    partial_counts = examples.dropna().mapInArrow(
        count_ngrams, "gram long, n long, language string"
    )
    with workspace(docs.sparkSession, "language-id") as materialize:
        counts = materialize(
            partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
        )
        totals = materialize(counts.groupBy("language").agg(F.sum("n").alias("total")))
        if totals.count() > MAX_LANGUAGES:
            raise ValueError(
                f"{label_column} names more than {MAX_LANGUAGES} languages"
            )
        shares = counts.join(F.broadcast(totals), "language").withColumn(
            "share", F.col("n") / F.col("total")
        )
        max_share = F.max("share").over(Window.partitionBy("gram"))
        frequent = shares.where(F.col("share") >= min_share).withColumn(
            "best", max_share
        )
        profiles = frequent.where(F.col("share") >= min_ratio * F.col("best")).select(
            "language", "total", "gram"
        )
        filters = profiles.groupBy("language").applyInArrow(
            build_filter, "language string, total long, bits binary"
        )
        filter_rows = filters.collect()

    filter_rows.sort(key=lambda row: (-row.total, row.language))
    masks = np.zeros(((len(filter_rows) + 7) // 8, 2**config.cell_bits), np.uint8)
    false_positive_rates = []
    for index, row in enumerate(filter_rows):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        masks[index // 8] |= bits << index % 8
        false_positive_rates.append(bits.mean() ** config.probes)
    return LanguageFilters(
        config,
        [row.language for row in filter_rows],
        masks,
        np.array(false_positive_rates),
    )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its n-gram coverage of the full text (0 to 1) as ``score``.

    Ties go to the language with more training text. Null texts and texts with no letters get ``und`` with score 0,
    as do all texts if the model has no languages. Rows are scored independently, including duplicates, and empty
    input returns an empty DataFrame. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    @F.arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        predictions = []
        for text_batch in batch_texts(texts):
            for text, coverage in zip(
                text_batch, filters.coverage(text_batch).clip(0, 1)
            ):
                if filters.languages and any(map(str.isalpha, text)):
                    predictions.append(
                        (filters.languages[coverage.argmax()], coverage.max())
                    )
                else:
                    predictions.append((UNDETERMINED, 0.0))
        return pa.array(
            predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
        )

    scored_docs = docs.select(
        F.struct("*").alias("row"),
        identify(text_or_empty(text_column)).alias("verdict"),
    )
    return unwrap_row(
        scored_docs, lang_pred=F.col("verdict.language"), score=F.col("verdict.score")
    )
