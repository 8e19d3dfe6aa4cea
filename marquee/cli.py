"""Command-line interface: `python -m marquee <command> ...`. Folders can be any path or URI that Spark can access."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from marquee.ingest.feed import Feed
from marquee.operators.calendar import date_range
from marquee.plans import compaction, daily, publishing, repair, withdrawal
from marquee.registry import discover_queries
from marquee.reports.boards import format_for_display
from marquee.reports.published import REPORTS, build_published_report
from marquee.schemas import METRIC_TABLES, RAW_TABLES, SNAPSHOT
from marquee.session import build_session
from marquee.snapshot.jobs import restore_history
from marquee.snapshot.logs import read_stored_logs
from marquee.sources.landing import Landing
from marquee.sources.tables import TableFolder
from marquee.streaming.jobs import STREAM_JOBS
from marquee.streaming.runtime import run_available_now

Arguments = argparse.Namespace


def _open_tables(path: str) -> TableFolder:
    return TableFolder(build_session(), path)


def _print(result: object) -> None:
    print(
        json.dumps(
            result,
            default=lambda value: asdict(value) if is_dataclass(value) else str(value),
        )
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def refresh(args: Arguments) -> None:
    """Load, conform, score and publish one day of data."""
    folders = (
        Landing(build_session(), args.landing),
        _open_tables(args.working),
        _open_tables(args.published),
    )
    feed = Feed(args.media, args.window)
    _print(
        daily.run_daily_refresh(
            args.date, *folders, feed, args.stop_after, args.restore == "all"
        )
    )


def load(args: Arguments) -> None:
    """Append the landed files for a date range to the raw tables."""
    days = date_range(args.first, args.last or args.first)
    landing = Landing(build_session(), args.landing)
    _print(
        daily.load_landed(
            landing, _open_tables(args.working), days, Feed(args.media, args.window)
        )
    )


def restore(args: Arguments) -> None:
    """Restore dates missing from the working snapshot table from a Parquet archive."""
    _print(restore_history(_open_tables(args.working).dated(SNAPSHOT), args.archive))


def rebuild(args: Arguments) -> None:
    """Rebuild the snapshot and metrics for a date range from the raw tables."""
    working = _open_tables(args.working)
    days = date_range(args.first, args.last or args.first)
    _print(repair.rebuild_days(working, read_stored_logs(working, days), days))


def score(args: Arguments) -> None:
    """Recompute only the metrics for a date range from the snapshot table."""
    working = _open_tables(args.working)
    days = date_range(args.first, args.last or args.first)
    _print(
        repair.refresh_metrics(
            working, working.dated(SNAPSHOT).read(repair.with_adjacent_days(days)), days
        )
    )


def backfill(args: Arguments) -> None:
    """Backfill dates missing from the snapshot table and recompute their metrics."""
    working = _open_tables(args.working)
    _print(
        repair.backfill_gaps(
            working, read_stored_logs(working, repair.find_missing_days(working))
        )
    )


def publish(args: Arguments) -> None:
    """Publish all dates in the working snapshot and metric tables."""
    _print(
        publishing.publish(
            _open_tables(args.working),
            _open_tables(args.published),
            (SNAPSHOT, *METRIC_TABLES),
        )
    )


def withdraw(args: Arguments) -> None:
    """Delete the titles listed by `tmdb_id` in a Parquet table from the published snapshots and metrics."""
    published = _open_tables(args.published)
    _print(
        withdrawal.delete_titles(published, published.spark.read.parquet(args.titles))
    )


def compact(args: Arguments) -> None:
    """Compact small files in the raw tables, skipping the latest date partition."""
    working = _open_tables(args.working)
    _print({spec.name: compaction.compact(working.dated(spec)) for spec in RAW_TABLES})


def report(args: Arguments) -> None:
    """Build a report from the published tables."""
    report_df = build_published_report(
        _open_tables(args.published), args.report, args.day
    )
    _write_or_show(report_df if args.output else format_for_display(report_df), args)


def sql(args: Arguments) -> None:
    """Run Spark SQL against the working tables, each registered as a temporary view with the same name."""
    working = _open_tables(args.working)
    for spec in daily.WORKING_TABLES:
        working.dated(spec).read().createOrReplaceTempView(spec.name)
    _write_or_show(working.spark.sql(args.statement), args)


def query(args: Arguments) -> None:
    """Run one of the library's queries against a data directory."""
    _write_or_show(discover_queries()[args.query](build_session(), args.data), args)


def queries(_args: Arguments) -> None:
    """List the library's queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def stream(args: Arguments) -> None:
    """Run a streaming job on files arriving in the inbox directory."""
    writer = STREAM_JOBS[args.job].writer(args.inbox, _open_tables(args.working))
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    options = {
        "--landing": {"required": True, "help": "folder of landed files"},
        "--working": {"required": True, "help": "folder of the working tables"},
        "--published": {"required": True, "help": "folder of the published tables"},
        "--archive": {"required": True, "help": "Parquet file or folder of snapshots"},
        "--titles": {
            "required": True,
            "help": "Parquet file or folder with the column tmdb_id",
        },
        "--inbox": {
            "required": True,
            "help": "folder in which Parquet files arrive, per table",
        },
        "--data": {"required": True, "help": "folder of <table>.parquet inputs"},
        "--date": {
            **date_kwargs,
            "default": datetime.now(UTC).date(),
            "help": "run date (default: today in UTC)",
        },
        "--day": {**date_kwargs, "help": "a single date (default: all)"},
        "--first": {**date_kwargs, "required": True, "help": "first day"},
        "--last": {**date_kwargs, "help": "last day (default: the first)"},
        "--media": {"choices": ("all", "movie", "tv"), "default": Feed.media},
        "--window": {"choices": ("day", "week"), "default": Feed.window},
        "--stop-after": {
            "choices": [spec.name for spec in METRIC_TABLES],
            "help": "end after this table",
        },
        "--restore": {
            "choices": ("all", "nearby"),
            "default": "all",
            "help": "archived dates to restore",
        },
        "--every": {
            "help": "keep running at an interval such as '5 minutes' (default: catch up and stop)"
        },
        "--output": {"help": "write Parquet to this new folder instead of printing"},
        "--rows": {"type": int, "default": 50, "help": "rows to print"},
        "report": {"choices": REPORTS},
        "query": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "see the queries command",
        },
        "job": {"choices": STREAM_JOBS},
        "statement": {},
    }
    commands: dict[Callable[[Arguments], None], str] = {
        refresh: "--landing --working --published --date --media --window --stop-after --restore",
        load: "--landing --working --first --last --media --window",
        restore: "--archive --working",
        rebuild: "--working --first --last",
        score: "--working --first --last",
        backfill: "--working",
        publish: "--working --published",
        withdraw: "--titles --published",
        compact: "--working",
        report: "report --published --day --output --rows",
        sql: "statement --working --output --rows",
        query: "query --data --output --rows",
        queries: "",
        stream: "job --inbox --working --every",
    }
    parser = argparse.ArgumentParser(
        prog="marquee", description="Film and TV trend analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names.split():
            subparser.add_argument(name, **options[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Jobs print a summary of their writes as a single line of JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    args.command(args)
