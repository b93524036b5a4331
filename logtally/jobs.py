"""Command-line jobs: the batch reports and the long-running streams, with real sources.

    python -m logtally.jobs word-count INPUT OUTPUT [--stop-words WORD ...]
    python -m logtally.jobs log-reports INPUT GEO_FOLDER OUTPUT
    python -m logtally.jobs log-reports-stream SOURCE GEO_FOLDER STATE_FOLDER [--option k=v ...]
    python -m logtally.jobs word-count-stream HOST PORT STATE_FOLDER
    python -m logtally.jobs windowed-word-count HOST PORT STATE_FOLDER
    python -m logtally.jobs trending-words HOST PORT STATE_FOLDER [--top N]
    python -m logtally.jobs recoverable-token-count HOST PORT STATE_FOLDER
    python -m logtally.jobs topic-windowed-word-count SOURCE STATE_FOLDER [--option k=v ...]
    python -m logtally.jobs active-clients SOURCE STATE_FOLDER [--expiry SECONDS] [--keep SECONDS] [--option k=v ...]
    python -m logtally.jobs shard-token-count STATE_FOLDER [--option k=v ...]

``SOURCE`` is ``kafka`` (consumer group), ``kafka-direct`` (straight from the brokers) or
``kinesis`` (every shard of a sharded stream); options such as
``kafka.bootstrap.servers=host:9092`` and ``subscribe=web-access`` pass to the connector.
``STATE_FOLDER`` holds a job's checkpoint and tables on a shared file system; starting a
job again with the same folder resumes it. Every stream takes ``--batch SECONDS``, those with
windows ``--window`` and ``--slide``, and those that count words ``--stop-words``. Active clients
take late messages for ``--keep`` seconds.
"""

from __future__ import annotations

import argparse
import sys

from logtally.functions.text import DEFAULT_STOP_WORDS
from logtally.operators import geo
from logtally.plans.corpus import word_count_job
from logtally.plans.stored_logs import run_log_reports
from logtally.session import build_session
from logtally.sinks.handlers import print_batch
from logtally.sources.streams import clock, shard_records, socket_lines, topic_messages
from logtally.sources.tables import GEO_BLOCKS, GEO_PLACES, read_table
from logtally.streaming import log_reports as lr, words as sw
from logtally.streaming.active_clients import start_active_clients

#: Arguments of each job in order, and its default batch length in seconds (None: no stream).
JOBS = {
    "word-count": (("input", "output"), None),
    "log-reports": (("input", "geo", "output"), None),
    "log-reports-stream": (("source", "geo", "state"), 5),
    "word-count-stream": (("host", "port", "state"), 5),
    "windowed-word-count": (("host", "port", "state"), 5),
    "trending-words": (("host", "port", "state"), 5),
    "recoverable-token-count": (("host", "port", "state"), 1),
    "topic-windowed-word-count": (("source", "state"), 5),
    "active-clients": (("source", "state"), 5),
    "shard-token-count": (("state",), 2),
}


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for p in pairs:
        k, _, v = p.partition("=")
        out[k] = v
    return out


def _ranges(spark, folder: str):
    r = geo.geo_ranges(read_table(spark, folder, GEO_BLOCKS), read_table(spark, folder, GEO_PLACES))
    geo.check_no_overlap(r)
    return r


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    """The job to run and its settings."""
    parser = argparse.ArgumentParser(prog="logtally.jobs")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, (positional, batch) in JOBS.items():
        job = jobs.add_parser(name)
        for argument in positional:
            job.add_argument(argument, type=int if argument == "port" else str)
        if batch:
            job.add_argument("--batch", type=int, default=batch)
        if "word" in name:
            job.add_argument("--stop-words", nargs="*", default=list(DEFAULT_STOP_WORDS))
        if "windowed" in name or name == "trending-words":
            job.add_argument("--window", type=int, default=30)
            job.add_argument("--slide", type=int, default=10)
        if "source" in positional or name == "shard-token-count":
            job.add_argument("--option", action="append", default=[])
    jobs.choices["trending-words"].add_argument("--top", type=int, default=10)
    jobs.choices["active-clients"].add_argument("--expiry", type=int, default=60)
    jobs.choices["active-clients"].add_argument("--keep", type=int, default=2 * 24 * 3600)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    spark = build_session(app_name=f"logtally {args.job}")
    if args.job == "word-count":
        word_count_job(spark, args.input, args.output, args.stop_words)
        return
    if args.job == "log-reports":
        lines = spark.read.option("lineSep", "\n").text(args.input)
        run_log_reports(spark, lines, _ranges(spark, args.geo), args.output)
        return
    start_stream(spark, args).awaitTermination()


def start_stream(spark, args: argparse.Namespace):
    """Start the streaming job that ``args`` name; it prints each batch or window when it is complete."""
    tables, checkpoint = args.state + "/tables", args.state + "/checkpoint"
    common = {"handler": print_batch(), "trigger": {"processingTime": f"{args.batch} seconds"}}
    ticking = common | {"clock": clock(spark)}
    source = getattr(args, "source", None)
    messages = topic_messages(spark, source, _options(args.option)) if source else None
    if args.job == "log-reports-stream":
        query, _ = lr.start_log_reports(messages, lr.total_reports(_ranges(spark, args.geo)), tables, checkpoint,
                                        batch_seconds=args.batch, compact_every=1_000, **common)
    elif args.job == "topic-windowed-word-count":
        report = sw.window_word_report(args.window, args.slide, "msg_ts")
        query, _ = sw.start_message_word_counts(messages, report, tables, checkpoint, stop_words=args.stop_words, **ticking)
    elif args.job == "active-clients":
        query, _ = start_active_clients(messages, tables, checkpoint, args.batch, args.expiry,
                                        keep_seconds=args.keep, **common | {"handler": print_batch(10)})
    elif args.job == "shard-token-count":
        raw = spark.readStream.format("kinesis").options(**_options(args.option)).load()
        query, _ = sw.start_token_counts(sw.shard_lines(shard_records(raw)), sw.batch_token_report(args.batch), tables,
                                         checkpoint, "whitespace", **ticking | {"handler": print_batch(10)})
    elif args.job == "recoverable-token-count":
        query, _ = sw.start_token_counts(socket_lines(spark, args.host, args.port), sw.batch_token_report(args.batch),
                                         tables, checkpoint, "space", **ticking)
    else:
        report = {"word-count-stream": lambda: sw.batch_word_report(args.batch),
                  "windowed-word-count": lambda: sw.window_word_report(args.window, args.slide),
                  "trending-words": lambda: sw.trending_word_report(args.window, args.slide, args.top)}[args.job]()
        query, _ = sw.start_line_word_counts(socket_lines(spark, args.host, args.port), report, tables, checkpoint,
                                             stop_words=args.stop_words, **ticking)
    return query


if __name__ == "__main__":
    main(sys.argv[1:])
