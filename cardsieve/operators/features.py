"""Feature column selection, row filtering and train/test splitting."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardsieve.functions.values import is_number
from cardsieve.functions.verdicts import is_labelled
from cardsieve.schema import FEATURES, TABLE_FEATURE_PREFIX

TRAIN_FRACTION = 0.7
SEED = 1


def resolve_feature_columns(
    rows: DataFrame,
    prefix: str = TABLE_FEATURE_PREFIX,
    names: Sequence[str] | None = None,
) -> list[str]:
    """Return ``names`` if given, else the columns with the case-sensitive prefix in schema order (v2 before v10)."""
    feature_cols = (
        [name for name in rows.columns if name.startswith(prefix)]
        if names is None
        else list(names)
    )
    if missing_cols := [name for name in feature_cols if name not in rows.columns]:
        raise ValueError(f"The table lacks the features {missing_cols}")
    if not feature_cols:
        raise ValueError(f"No feature columns among {rows.columns}")
    return feature_cols


def is_scorable(feature_cols: Sequence[str] = FEATURES) -> Column:
    """Check that no feature is null or NaN. Infinities are allowed because they can be compared with a threshold."""
    return is_number(*feature_cols)


def observe_skipped_rows(
    rows: DataFrame,
    observation: Observation | str,
    feature_cols: Sequence[str] = FEATURES,
) -> DataFrame:
    """Attach ``rows`` and ``skipped`` metrics, collected by the job that reads the rows. For streams, pass a name."""
    return rows.observe(
        observation,
        F.count("*").alias("rows"),
        F.count_if(~is_scorable(feature_cols)).alias("skipped"),
    )


def filter_trainable_rows(
    txns: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the labelled, scorable transactions."""
    return txns.where(is_labelled() & is_scorable(feature_cols))


def with_feature_array(
    txns: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the scorable rows with their raw feature values in a ``features`` array column."""
    return txns.where(is_scorable(feature_cols)).withColumn(
        "features", F.array(*feature_cols)
    )


def feature_vector(feature_cols: Sequence[str] = FEATURES) -> Column:
    """Assemble the features of a scorable row into a Spark ML vector."""
    return array_to_vector(F.array(*feature_cols))


def is_held_out(
    id_cols: Sequence[str], train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Check whether a row belongs to the test set of a random, unstratified split.

    The split hashes the row's ``id_cols``, so unlike ``randomSplit`` it needs no sort and is deterministic
    regardless of partitioning, cluster size or retries.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 11) / 2.0**53
    )
    return normalized_hash >= train_fraction
