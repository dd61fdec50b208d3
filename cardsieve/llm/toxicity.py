"""Toxicity scoring with a linear classifier on naive Bayes-weighted character n-grams (Wang and Manning, 2012).

Each feature is a binary indicator for a hashed n-gram, scaled by its log-count ratio between toxic and non-toxic
texts. Logistic regression on these features stays close to naive Bayes unless the labels contradict it. Binary
indicators, unlike frequencies, are not diluted by text length, so a few insults in a long text still count.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.frames import Materializer, text_or_empty, workspace
from cardsieve.llm.logistic import BLOCK_FIELDS, BLOCK_SCHEMA, fit_logistic, pack_block
from cardsieve.llm.ngrams import hash_ngrams, batch_texts
from cardsieve.llm.varints import pack, unpack

NGRAM_ORDERS = (3, 4, 5, 6, 7)
FEATURE_BITS = 22
THRESHOLD = 0.5
_COUNT_SLICES = 256
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Linear log-odds model over hashed ``features``. Each weight is a coefficient times its log-count ratio."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    min_g_statistic: float = 15.0,
    smoothing: float = 1.0,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` labelled ids, sampled by hash to bound the broadcast size.

    Selects every n-gram whose G-test statistic against the label is at least ``min_g_statistic``; the hash space bounds
    the feature count. For small training sets, the threshold is capped at half the statistic of a perfect predictor.
    ``smoothing`` is added to the naive Bayes counts, and ``penalty`` is the L2 regularisation strength relative to the
    summed loss. Null ids and labels other than 0 and 1 are ignored. An id with both labels is treated as toxic.
    Examples are deduplicated on text and label, since duplicates add no information. If a class is missing or no n-gram
    is selected, the model always predicts the smoothed toxic rate, which is 1/3 when there are no examples.
    """
    raw_labels = labels.select(
        F.col(id_column).alias("id"),
        F.col(label_column).try_cast("double").alias("label"),
    )
    id_labels = (
        raw_labels.dropna()
        .where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    with workspace(docs.sparkSession, "toxicity") as materialize:
        labelled = texts.join(
            F.broadcast(
                _sample_labels(materialize(id_labels), max_examples, materialize)
            ),
            "id",
        )
        examples = materialize(labelled.select("label", "text").distinct())
        class_counts = dict(examples.groupBy("label").count().collect())
        num_clean = class_counts.get(0, 0)
        num_toxic = class_counts.get(1, 0)
        if num_clean and num_toxic:
            selected_ngrams = _select_ngram_features(
                examples, num_clean, num_toxic, min_g_statistic
            ).sort_by("gram")
            if len(selected_ngrams):
                features, clean_counts, toxic_counts = (
                    column.to_numpy() for column in selected_ngrams.columns
                )
                toxic_likelihoods = (toxic_counts + smoothing) / (
                    num_toxic + 2 * smoothing
                )
                log_ratios = np.log(
                    toxic_likelihoods
                    * (num_clean + 2 * smoothing)
                    / (clean_counts + smoothing)
                )
                num_partitions = math.ceil((num_clean + num_toxic) / _EXAMPLES_PER_TASK)
                blocks = materialize(
                    _encode_feature_blocks(examples, features)
                ).coalesce(num_partitions)
                weights, bias = fit_logistic(
                    blocks,
                    log_ratios,
                    penalty,
                    math.log(num_toxic / num_clean),
                    max_steps=60,
                )
                return ToxicityModel(features, weights, bias)
    return ToxicityModel(
        np.empty(0, np.int64), np.empty(0), math.log((num_toxic + 1) / (num_clean + 2))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted``: 1 if ``score`` >= 0.5, else 0.

    Null text is treated as empty and scored by the bias alone. Rows are scored independently, including duplicates,
    and empty input returns empty output. Existing ``score`` and ``predicted`` columns are overwritten.
    """

    @F.arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_index = _build_feature_index(model.features)
        for texts in batches:
            weight_sums = [np.empty(0)]
            for text_batch in batch_texts(texts):
                text_indices, feature_ids = _distinct_text_ngram_pairs(
                    text_batch, feature_index
                )
                weight_sums.append(
                    np.bincount(
                        text_indices,
                        model.weights[feature_ids],
                        minlength=len(text_batch),
                    )
                )
            yield pa.array(
                np.exp(-np.logaddexp(0, -model.bias - np.concatenate(weight_sums)))
            )

    scored = docs.withColumn("score", predict_toxicity(text_or_empty(text_column)))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _sample_labels(
    labels: DataFrame, size: int, materialize: Materializer
) -> DataFrame:
    """Sample the ``size`` labelled ids with the smallest hashes. A pre-filter limits the input to the top-k task."""
    total = labels.count()
    if total <= size:
        return labels
    sample_key = F.xxhash64("id") / 2.0**64 + 0.5
    return materialize(
        labels.where(sample_key < (2 * size + 100) / total)
        .orderBy(sample_key, "id")
        .limit(size)
    )


def _select_ngram_features(
    examples: DataFrame, num_clean: int, num_toxic: int, min_g_statistic: float
) -> pa.Table:
    """Select n-grams by G-test and return them with their clean and toxic document frequencies."""
    pooled_rate = (F.col("clean") + F.col("toxic")) / (num_clean + num_toxic)
    g_statistic = F.lit(0.0)
    for doc_freq, size in ((F.col("clean"), num_clean), (F.col("toxic"), num_toxic)):
        for observed, expected in (
            (doc_freq, size * pooled_rate),
            (size - doc_freq, size * (1 - pooled_rate)),
        ):
            g_statistic += F.coalesce(
                2 * observed * F.log(F.try_divide(observed, expected)), F.lit(0.0)
            )
    threshold = min(
        min_g_statistic,
        sum(n * math.log((num_clean + num_toxic) / n) for n in (num_clean, num_toxic)),
    )
    return (
        _count_document_frequencies(examples).where(g_statistic >= threshold).toArrow()
    )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each hashed n-gram.

    Each task sees much of the hash space, so partial counts are shuffled as compressed array slices instead of rows.
    """
    slice_width = 2**FEATURE_BITS // _COUNT_SLICES

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
        for batch in batches:
            for label, label_counts in enumerate(counts):
                for text_batch in batch_texts(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    np.add.at(
                        label_counts,
                        _distinct_text_ngram_pairs(text_batch)[1],
                        np.int32(1),
                    )
        if counts.any():
            slices = [
                zstandard.compress(pack(part.ravel()))
                for part in np.hsplit(counts, _COUNT_SLICES)
            ]
            yield pa.record_batch(
                {"first": slice_width * np.arange(_COUNT_SLICES), "counts": slices}
            )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for offset, counts in zip(*batch.to_pydict().values()):
                totals[offset] += unpack(zstandard.decompress(counts)).reshape(
                    2, slice_width
                )
        for offset, (clean, toxic) in totals.items():
            nonzero = np.flatnonzero(clean + toxic)
            yield pa.record_batch(
                {
                    "gram": offset + nonzero,
                    "clean": clean[nonzero],
                    "toxic": toxic[nonzero],
                }
            )

    partial_counts = examples.mapInArrow(
        count_partition, "first long, counts binary"
    ).repartition("first")
    return partial_counts.mapInArrow(merge_counts, "gram long, clean long, toxic long")


def _encode_feature_blocks(examples: DataFrame, features: np.ndarray) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(features)
        for batch in batches:
            labels, offset = batch["label"].to_numpy(), 0
            for texts in batch_texts(batch["text"]):
                block = pack_block(
                    labels[offset : offset + len(texts)],
                    *_distinct_text_ngram_pairs(texts, feature_index),
                )
                yield pa.record_batch(
                    {name: [value] for name, value in zip(BLOCK_FIELDS, block)}
                )
                offset += len(texts)

    return examples.mapInArrow(encode, BLOCK_SCHEMA)


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Build a lookup array from n-gram hash to its index in ``features``, or -1 if it is not a feature."""
    feature_index = np.full(2**FEATURE_BITS, -1, np.min_scalar_type(-1 - len(features)))
    feature_index[features] = np.arange(len(features))
    return feature_index


def _distinct_text_ngram_pairs(
    texts: Sequence[str], feature_index: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash) pairs as two arrays.

    If ``feature_index`` is given, hashes are mapped to feature indices and unmatched n-grams are dropped.
    """
    chunks = []
    pair_dtype = np.min_scalar_type((len(texts) + 1) << FEATURE_BITS)
    for text_indices, hashes in hash_ngrams(
        texts, NGRAM_ORDERS, lambda character: not character.isspace()
    ):
        feature_ids = hashes & (2**FEATURE_BITS - 1)
        if feature_index is not None:
            feature_ids = feature_index.take(feature_ids)
            hits = np.flatnonzero(feature_ids >= 0)
            text_indices = text_indices[hits]
            feature_ids = feature_ids[hits]
        chunks.append(
            text_indices.astype(pair_dtype) << FEATURE_BITS
            | feature_ids.astype(pair_dtype)
        )
        if len(chunks) > 64:
            chunks = [_deduplicate_values(np.concatenate(chunks))]
    pairs = _deduplicate_values(np.concatenate(chunks))
    pairs = pairs[: np.searchsorted(pairs, len(texts) << FEATURE_BITS)]
    return (pairs >> FEATURE_BITS).astype(np.int32), (
        pairs & (2**FEATURE_BITS - 1)
    ).astype(np.int32)


def _deduplicate_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:].compress(values[1:] != values[:-1])])
