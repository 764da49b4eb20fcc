"""Find bots in advertising click streams and keep an expiring blocklist."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import MISSING, fields, replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from botsieve.analysis.feeds import preview_messages
from botsieve.functions.wire import TimeUnit
from botsieve.jobs.backfill import (
    backfill_archived_day,
    backfill_trailing,
    backfill_windowed,
)
from botsieve.jobs.load_test import write_synthetic_events
from botsieve.plans.catalogue import all_queries
from botsieve.session import build_session
from botsieve.settings import DEFAULT_TTL_S, Thresholds, Timing
from botsieve.sinks.blocklists import Blocklist, CassandraBlocklist, TableBlocklist
from botsieve.sinks.detections import ROW_LOGGER, DetectorSink
from botsieve.sinks.tables import BatchLog
from botsieve.sources.synthetic import Load
from botsieve.sources.text_files import stream_lines
from botsieve.sources.topics import (
    FOLDER_RATE_LIMIT,
    KAFKA_RATE_LIMIT,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from botsieve.streaming.chain import Chain
from botsieve.streaming.consumers import ConsumerGroup
from botsieve.streaming.ingest import start_archive
from botsieve.streaming.runner import AVAILABLE_NOW, processing_time_trigger
from botsieve.workspace import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("botsieve").setLevel(logging.INFO)
    with scratch_scope():
        args.command(spark or build_session("botsieve"), args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run event files through the topic and a detector into the blocklist, on the wall clock."""
    if args.group and args.detector != "trailing":
        raise SystemExit("only the trailing detector runs as a consumer group")
    ROW_LOGGER.setLevel(logging.WARNING if args.counts_only else logging.NOTSET)
    group = _group(spark, args) if args.group else None
    writer = group.folder_name if group else args.detector
    store = _open_blocklist(spark, args, args.block_ttl_s, writer)
    chain = replace(
        _build_chain(spark, args, args.detector, store), follow=args.follow, group=group
    )
    if args.once:
        chain.catch_up(args.detector)
    else:
        chain.start(args.detector).wait()


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run recorded event files through the topic and the trailing detector, on their own time."""
    history = TableBlocklist(spark, f"{args.home}/blocklist", args.block_ttl_s)
    _build_chain(spark, args, "replay", history).replay(args.until)


def reset_group(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let a stopped consumer group start afresh, from the earliest record or from its commits."""
    group = _group(spark, args)
    if args.to == "earliest":
        group.reset()
    else:
        group.rewind()


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land event files in a typed archive, by event date."""
    start_archive(
        stream_lines(spark, args.events),
        BatchLog(spark, f"{args.home}/archive"),
        BatchLog(spark, f"{args.home}/archive-quarantine"),
        f"{args.home}/checkpoint/archive",
        unit=_get_time_unit(args),
        trigger=AVAILABLE_NOW if args.once else processing_time_trigger(0),
    ).wait()


def windowed_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the event-time detector in batch over a folder of event files."""
    backfill_windowed(
        spark,
        args.events,
        args.output,
        args.quarantine,
        args.clock,
        *_get_rule_settings(args),
        _get_time_unit(args),
    )


def archive_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the event-time detector in batch over one day of the typed archive."""
    backfill_archived_day(
        spark, f"{args.home}/archive", args.day, args.output, *_get_rule_settings(args)
    )


def trailing_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay every tick of the trailing detector over a Parquet table of landed events."""
    backfill_trailing(spark, args.input, args.output, *_get_rule_settings(args))


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append user and bot traffic to a folder of event files; by default it ends now."""
    if args.start_s is None:
        args.start_s = int(time.time()) - args.duration_s
    write_synthetic_events(
        spark,
        _settings_from_args(Load, args),
        args.events,
        args.labelled,
        _get_time_unit(args),
    )


def show_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first messages of the topic."""
    preview_messages(_topic(spark, args).read(), args.rows).show(
        args.rows, truncate=False
    )


def show_blocklist(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print some of the addresses that are blocked now."""
    _open_blocklist(spark, args).live().orderBy("ip").show(args.rows, truncate=False)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables, and print or store its result."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    options = dict(args.topic_option)
    if args.rate_limit:
        options[KAFKA_RATE_LIMIT if args.kafka else FOLDER_RATE_LIMIT] = str(
            args.rate_limit
        )
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, options)
    return FolderTopic(spark, f"{args.home}/{args.topic}", options=options)


def _group(spark: SparkSession, args: argparse.Namespace) -> ConsumerGroup:
    return ConsumerGroup(spark, f"{args.home}/groups", args.group)


def _open_blocklist(
    spark: SparkSession,
    args: argparse.Namespace,
    ttl_s: int = DEFAULT_TTL_S,
    writer: str | None = None,
) -> Blocklist:
    if args.cassandra:
        return CassandraBlocklist(spark, args.cassandra, args.keyspace, ttl_s=ttl_s)
    return TableBlocklist(
        spark, f"{args.home}/blocklist", ttl_s, F.current_timestamp(), writer
    )


def _build_chain(
    spark: SparkSession, args: argparse.Namespace, stage: str, store: Blocklist
) -> Chain:
    # The detectors share the blocklist, but each numbers its batches and needs logs of its own.
    sink = DetectorSink(spark, f"{args.home}/{stage}", store, stage)
    topic = _topic(spark, args)
    checkpoint = f"{args.home}/checkpoint"
    return Chain(
        spark,
        args.events,
        topic,
        sink,
        checkpoint,
        *_get_rule_settings(args),
        _get_time_unit(args),
    )


def _get_rule_settings(args: argparse.Namespace) -> tuple[Thresholds, Timing]:
    return _settings_from_args(Thresholds, args), _settings_from_args(Timing, args)


def _get_time_unit(args: argparse.Namespace) -> TimeUnit:
    return TimeUnit[args.time_unit.upper()]


def _settings_from_args[T](settings: type[T], args: argparse.Namespace) -> T:
    return settings(
        **{field.name: getattr(args, field.name) for field in fields(settings)}
    )


def _build_settings_parser(
    settings: type, parse: Callable[[str], object]
) -> argparse.ArgumentParser:
    """One option for each field of a settings class."""
    options = argparse.ArgumentParser(add_help=False)
    for field in fields(settings):
        default = None if field.default is MISSING else field.default
        flag = f"--{field.name.replace('_', '-')}"
        options.add_argument(
            flag, type=parse, default=default, help="default: %(default)s"
        )
    return options


def _limit(text: str) -> float | None:
    if text == "off":
        return None
    return int(text) if text.isdigit() else float(text)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    unit, home, topic, store, once, rows = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    units = [choice.name.lower() for choice in TimeUnit]
    unit.add_argument(
        "--time-unit", choices=units, default="seconds", help="what unix_time counts"
    )
    home.add_argument(
        "--home", required=True, help="shared folder for checkpoints and outputs"
    )
    topic.add_argument(
        "--kafka", metavar="BROKERS", help="default: a topic folder below --home"
    )
    topic.add_argument("--topic", default="ad-events")
    topic.add_argument(
        "--rate-limit", type=int, help="records per batch; in a folder topic, files"
    )
    topic.add_argument(
        "--topic-option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="passed to the connector, such as kafka.group.id or kafka.security.protocol",
    )
    store.add_argument(
        "--cassandra", metavar="HOST", help="default: a Parquet table below --home"
    )
    store.add_argument("--keyspace", default="botsieve")
    once.add_argument(
        "--once", action="store_true", help="stop after the input that is there now"
    )
    rows.add_argument("--rows", type=int, default=10)
    detector = (
        _build_settings_parser(Thresholds, _limit),
        _build_settings_parser(Timing, int),
    )
    events_help = "folder of JSON-lines event files"

    parser = argparse.ArgumentParser(prog="botsieve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        options = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        options.set_defaults(command=command)
        return options

    options = add(run, home, topic, store, once, unit, *detector)
    options.add_argument("detector", choices=["trailing", "windowed"])
    options.add_argument(
        "--events", help=f"{events_help}; leave out if others feed the topic"
    )
    options.add_argument(
        "--follow", action="store_true", help="the files are still growing"
    )
    options.add_argument("--group", help="commit positions under this consumer group")
    options.add_argument(
        "--counts-only", action="store_true", help="log no single rows"
    )

    options = add(reset_group, home)
    options.add_argument("group")
    options.add_argument("--to", choices=["earliest", "commits"], default="earliest")

    options = add(replay, home, topic, unit, *detector)
    options.add_argument("events", help=events_help)
    options.add_argument(
        "--until", type=_moment, help="the files are complete up to this instant"
    )

    add(archive, home, once, unit).add_argument("events", help=events_help)

    options = add(windowed_backfill, unit, *detector)
    options.add_argument("events", help=events_help)
    options.add_argument("output")
    options.add_argument("quarantine")
    options.add_argument(
        "--clock", type=_moment, default=datetime.now(UTC), help="default: now"
    )

    options = add(archive_backfill, home, *detector)
    options.add_argument("day", type=date.fromisoformat)
    options.add_argument("output")

    options = add(trailing_backfill, *detector)
    options.add_argument("input")
    options.add_argument("output")

    options = add(generate, unit, _build_settings_parser(Load, int))
    options.add_argument("events", help=events_help)
    options.add_argument(
        "--labelled", help="also store the rows, with their labels, in this table"
    )

    add(show_topic, home, topic, rows)
    add(show_blocklist, home, store, rows)

    options = add(query, rows)
    options.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    options.add_argument("data_dir")
    options.add_argument("--output", help="store the result in this new Parquet folder")
    return parser
