"""Switch model versions without restarting the stream.

Each message is scored by the latest model as of its send time, so its score is the same whether it is processed
immediately, late, or in a replay.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.models.registry import ModelRegistry
from cardsieve.operators.features import is_scorable
from cardsieve.operators.messages import decode_messages
from cardsieve.operators.scoring import score
from cardsieve.schema import MESSAGE_POSITION
from cardsieve.sources.published import PublishedFolder
from cardsieve.streaming.running import start_foreach_batch

_SCHEMA = "shard_id bigint, msg_offset bigint, model_id bigint, fraud_probability double, prediction double"
_PREDICTION_COLUMNS = ["fraud_probability", "prediction"]


def start_rollover(
    messages: DataFrame,
    registry: ModelRegistry,
    output: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write each scorable message's score with its ``model_id``, re-reading the registry for every micro-batch."""
    folder = PublishedFolder(messages.sparkSession, output)
    folder.claim(checkpoint_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder.add_batch(batch_id, scores=score_as_of_send_time(batch, registry))

    return start_foreach_batch(messages, write_batch, checkpoint_dir, trigger_interval)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    return PublishedFolder(spark, output).read_batches("scores", _SCHEMA)


def score_as_of_send_time(messages: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Score each message with the model active at its send time. Messages that predate every model get nulls.

    Messages are routed by send time before decoding, so each is scored by only one model.
    """
    sent_us = F.unix_micros("sent_at")
    min_sent_us, max_sent_us = (
        bound or 0 for bound in messages.agg(F.min(sent_us), F.max(sent_us)).first()
    )
    activations = registry.takeovers(min_sent_us, max_sent_us)
    models_by_id = {
        model.model_id: model
        for model in registry.forests([model_id for _, model_id in activations])
    }

    def score_period(start_us: int, end_us: int, model_id: int | None) -> DataFrame:
        txns = decode_messages(
            messages.where((sent_us >= start_us) & (sent_us < end_us))
        )
        if model_id is None:
            scored = txns.where(is_scorable()).withColumns(
                dict.fromkeys(_PREDICTION_COLUMNS, F.lit(None).cast("double"))
            )
        else:
            scored = score(txns, models_by_id[model_id])
        return scored.select(
            *MESSAGE_POSITION,
            F.lit(model_id).cast("bigint").alias("model_id"),
            *_PREDICTION_COLUMNS
        )

    if not activations or activations[0][0] > min_sent_us:
        activations.insert(0, (min_sent_us, None))
    periods = pairwise([*activations, (max_sent_us + 1, None)])
    return reduce(
        DataFrame.union,
        (
            score_period(start_us, end_us, model_id)
            for (start_us, model_id), (end_us, _) in periods
        ),
    )
