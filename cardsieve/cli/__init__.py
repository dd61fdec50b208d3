"""Command-line interface. Each command is a function whose parameters after the SparkSession become options."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from cardsieve.cli import batch, streams
from cardsieve.plans.catalog import all_queries
from cardsieve.session import build_session

COMMANDS = [
    batch.detect,
    batch.train,
    batch.publish,
    streams.score,
    batch.export_feed,
    batch.dashboard,
    batch.edition,
    streams.follow,
    streams.live_dashboard,
    batch.ingest,
    batch.score_table,
    batch.backfill,
    batch.upsert,
    batch.rescore,
    batch.compact_log,
    batch.audit,
    batch.replay,
    batch.trial,
    batch.retrain,
    batch.export_models,
    streams.learn,
    streams.score_latest,
    streams.score_as_sent,
    streams.archive,
    streams.notify,
    streams.incidents,
    streams.watch_quality,
    streams.watch_rate,
    streams.watch_drift,
    streams.watch_lag,
    batch.locate,
    batch.query,
]

_OPTIONS = {
    "csv": {"help": "folder of CSV exports"},
    "model": {
        "help": "model folder; for reading also a Parquet node table or a saved Spark ML PipelineModel"
    },
    "registry": {"help": "folder with the tables forest_models and forest_nodes"},
    "topic": {"help": "kafka://host:port/name, or a folder"},
    "topic_folder": {"help": "folder that holds a topic's messages"},
    "alerts": {"help": "alert table: cassandra://host/keyspace/table, or a folder"},
    "alert_folder": {
        "help": "folder of the alert table, which is created if it is absent"
    },
    "txns": {"help": "Parquet table of typed transactions"},
    "writes": {"help": "Parquet table to which batches of alerts are appended"},
    "progress": {"help": "folder for the stream's checkpoint"},
    "data": {"help": "data folder with the Parquet tables"},
    "work": {"help": "folder for the model, the topic and the alert table"},
    "output": {"help": "folder to publish in"},
    "save": {
        "help": "write the whole result to this new Parquet folder instead of showing its start"
    },
    "by": {
        "help": "the column that must be 1 (default: %(default)s)",
        "choices": ["prediction", "clazz"],
    },
    "vary": {"help": "what to try", "choices": batch.EXPERIMENTS},
    "seconds": {
        "help": "pause between two looks at the table (default: %(default)s)",
        "type": float,
    },
    "batch_size": {"help": "most messages in one micro-batch", "type": int},
    "new_frauds": {
        "help": "labelled frauds to wait for between two fits (default: %(default)s)",
        "type": int,
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardsieve", description="Card-fraud detection on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    options.pop("job")(build_session(), **options)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if name == "every":
        group = subparser.add_mutually_exclusive_group()
        group.add_argument(
            "--every",
            default=default,
            help="time between micro-batches (default: %(default)s)",
        )
        group.add_argument(
            "--catch-up",
            dest="every",
            action="store_const",
            const=None,
            help="stop when all is read",
        )
    elif name == "query_name":
        queries = all_queries()
        subparser.add_argument(name, choices=queries, metavar="name")
        subparser.epilog = "queries:\n" + "\n".join(
            f"  {key}: {query.__doc__}" for key, query in queries.items()
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    else:
        kwargs = (
            {"required": True} if default is parameter.empty else {"default": default}
        )
        subparser.add_argument(
            f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS[name]
        )
