"""Queries that run each operator with its production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.bpe import Vocabulary, encode_texts, load_vocabulary
from cardsieve.llm.frames import text_or_empty
from cardsieve.llm.html_extraction import extract_main_text
from cardsieve.llm.language_id import identify_languages, train_language_filters
from cardsieve.llm.line_dedup import remove_duplicate_line_runs
from cardsieve.llm.mixing import MixtureLevel, sample_weighted_mixture
from cardsieve.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, apply_quality_rules
from cardsieve.llm.sharding import assign_shards
from cardsieve.llm.simhash import find_near_duplicate_groups
from cardsieve.llm.top_k import quantize_vector, top_k_search
from cardsieve.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from cardsieve.sources.tables import table_path

SHARDS = 24
RECORD_HEADER_BYTES = 8
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
QUANTIZATION_SCALE = 256
QUERY_STRIDE = 50
NEIGHBOURS = 5

# Training mixture. Unlisted sources default to the web domain, and sources within a language are weighted equally.
DOMAIN_SOURCES = {
    "books": ("src10", "src11", "src12", "src13", "src14"),
    "news": ("src15", "src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.6, "books": 0.25, "news": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.05
MAX_EPOCHS = 2


def query_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def query_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def query_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    docs_df = read_table(spark, data_dir, "documents")
    return with_digests(
        encode_texts(
            docs_df, load_default_vocabulary(), forms=("packed_ids", "decoded")
        )
    )


def query_language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained without the 20% holdout set."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs_df, train_language_filters(docs_df.where(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def query_shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. ``law = "rows"`` means shard row counts differ by at most one."""
    text = text_or_empty("text").cast("binary")
    size = F.octet_length(text).cast("long") + RECORD_HEADER_BYTES
    docs_df = read_table(spark, data_dir, "documents")
    records_df = docs_df.select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    assigned_df = assign_shards(records_df, SHARDS).withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    )
    return assigned_df.select(
        *records_df.columns, "law", "shard", "slot", "grown_shard", "home_shard"
    )


def query_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a classifier trained without the 20% holdout set."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), build_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def query_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    vector = quantize_vector(F.col("embedding"), QUANTIZATION_SCALE)
    corpus_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return top_k_search(
        corpus_df.where(F.col("vec_id") % QUERY_STRIDE == 0), corpus_df, NEIGHBOURS
    )


def query_deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report the positions of the repeated runs."""
    deduplicated_df = remove_duplicate_line_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select("doc_id", "text", "removed_lines", "repeated_runs")


def query_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a weighted mixture the size of the corpus, with one row each time a document is sampled."""
    mixture_df = sample_weighted_mixture(
        read_table(spark, data_dir, "documents"),
        build_mixture_levels(),
        max_epochs=MAX_EPOCHS,
    )
    return mixture_df.select(
        "doc_id",
        _map_source_to_domain().alias("domain"),
        "lang",
        "source",
        "epoch",
        "draw",
        "n_tokens",
    )


def query_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=metrics
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return evaluated_df.select("doc_id", *metrics, failed.alias("base_failed"), "kept")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag a deterministic 20% holdout by ID. Null IDs yield null, so those rows are scored but not trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels_df)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def build_mixture_levels() -> list[MixtureLevel]:
    return [
        MixtureLevel(_map_source_to_domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def with_digests(encoded_df: DataFrame) -> DataFrame:
    """Replace ``packed_ids`` and ``decoded`` with their SHA-256 digests and add ``n_tokens``."""
    digests = {
        "n_tokens": F.expr("length(packed_ids) div 4"),
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(digests).drop("packed_ids", "decoded")


def _map_source_to_domain() -> Column:
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*domain_cases, F.lit("web"))
