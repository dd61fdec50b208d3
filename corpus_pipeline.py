"""Build a tokenised training mixture from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import queries
from cardsieve.llm.bpe import OUTPUT_TYPES, encode_texts
from cardsieve.llm.frames import WORD_PATTERN, unwrap_row, workspace
from cardsieve.llm.line_dedup import remove_duplicate_line_runs
from cardsieve.llm.mixing import sample_weighted_mixture
from cardsieve.llm.simhash import drop_near_duplicates
from cardsieve.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    scored = score_toxicity(
        _pack_rows(docs, "text"), queries.build_toxicity_model(spark, sf_dir)
    )
    return unwrap_row(scored.where("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence.

    Documents that lose all their words as a result are dropped. Documents with null text are kept.
    """
    # The text is shuffled as its own column, so clear it in the struct to avoid shuffling it twice.
    packed = _pack_rows(docs, "doc_id", "text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduplicated = remove_duplicate_line_runs(packed)
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return unwrap_row(
        deduplicated.where(is_unchanged | F.col("text").rlike(WORD_PATTERN)),
        text=F.col("text"),
        n_chars=n_chars,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates share a cluster, as do all texts without words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain, language and source weights. A document sampled twice produces two rows."""
    packed = _pack_rows(docs, "doc_id", "text", "lang", "source")
    return unwrap_row(
        sample_weighted_mixture(
            packed, queries.build_mixture_levels(), max_epochs=queries.MAX_EPOCHS
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and their digests.

    ``round_trip`` indicates whether the tokens decode to the original text, treating null text as empty.
    """
    hashed_docs = docs.withColumn(
        "text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    passthrough_cols = ("doc_id", "lang", "source", "text_sha256")
    encoded = queries.with_digests(
        encode_texts(
            hashed_docs,
            queries.load_default_vocabulary(),
            passthrough_cols,
            tuple(OUTPUT_TYPES),
        )
    )
    return encoded.withColumn(
        "round_trip", F.col("decoded_sha256") == F.col("text_sha256")
    ).drop("text_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results as Parquet to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # The tokeniser materialises its output before returning, so the intermediate files can be deleted.
        return final_stage(spark, docs, sf_dir)


def _pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct of all columns, so operator output cannot overwrite the originals."""
    return docs.select(F.struct("*").alias("row"), *input_cols)
