"""Feature preparation and profiling queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.verdicts import is_labelled
from cardsieve.jobs.history import assemble_features
from cardsieve.operators import feature_statistics
from cardsieve.operators.features import is_held_out
from cardsieve.plans import inputs
from cardsieve.schema import FEATURES
from cardsieve.sources.scratch import result_folder


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature array and label of each scorable transaction."""
    assembled = assemble_features(
        inputs.history(spark, data_dir), result_folder(spark, "features")
    )
    return assembled.select("txn_id", "features", "clazz")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign transactions to a reproducible random 70/30 train/test split."""
    subset = F.when(is_held_out(["txn_id"]), "test").otherwise("train")
    return inputs.history(spark, data_dir).select(
        "txn_id", subset.alias("subset"), "clazz"
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input column for fraudulent, legitimate and unlabelled transactions."""
    return feature_statistics.profile_columns(
        inputs.history(spark, data_dir), ["txn_time", *FEATURES, "amount"]
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the features, amount and label."""
    labelled = inputs.history(spark, data_dir).where(is_labelled())
    return feature_statistics.compute_correlations(
        labelled, [*FEATURES, "amount", "clazz"]
    )


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KS statistic and best class-separating threshold for each feature and the amount."""
    return feature_statistics.compute_ks_statistics(
        inputs.history(spark, data_dir), [*FEATURES, "amount"]
    )


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the edges of the 32 equal-frequency bins per feature used for tree training."""
    return feature_statistics.compute_approx_bin_edges(inputs.history(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between historical and live transactions."""
    history = inputs.history(spark, data_dir)
    live = inputs.read_decoded_messages(spark, data_dir)
    return feature_statistics.compute_psi(history, live)
