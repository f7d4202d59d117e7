"""The command line: one subcommand for each job, and `query` for the reports."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from types import UnionType
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.catalogue import QUERIES, TABLES
from tillbook.errors import TillbookError
from tillbook.plans import (
    banking,
    close,
    corrections,
    fraud,
    housekeeping,
    loading,
    replay,
    runs,
    settlement,
)
from tillbook.session import build_session, build_stateful_session
from tillbook.settings import CLASSIC, CORRECTED, DEFAULT_SETTINGS, Rules, Settings
from tillbook.sources.books import Books
from tillbook.sources.scratch import scratch_scope
from tillbook.streaming import alerts, balances, faults, ingest, takings
from tillbook.streaming.feed import read_feed_stream
from tillbook.streaming.settlement import close_open_day, stream_settlement

Job = Callable[[Books, argparse.Namespace], DataFrame | None]

_STREAMS = {
    "ingest": ingest.stream_ingest,
    "settlement": stream_settlement,
    "merchant-day-totals": takings.stream_merchant_day_totals,
    "balance-breaks": alerts.stream_balance_breaks,
    "arithmetic-alerts": alerts.stream_arithmetic_alerts,
    "card-balances": balances.stream_card_balances,
    "terminal-errors": faults.stream_terminal_errors,
}

# How the text of a query option becomes a value of its parameter's type.
_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Rules: {"classic": CLASSIC, "corrected": CORRECTED}.__getitem__,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = parse_arguments(argv)
    spark = build_session()
    try:
        with scratch_scope(spark):
            run(spark, arguments)
    except TillbookError as error:
        sys.exit(f"tillbook: {error}")
    finally:
        spark.stop()


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one parsed command, and show or save its result."""
    result = arguments.job(Books.open(spark, arguments.books), arguments)
    if result is None:
        return
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=False)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _parser()
    arguments = parser.parse_args(argv)
    try:
        if arguments.job is _query:
            arguments.options = _query_options(arguments.name, arguments.options)
        elif "file_prefix" in arguments:
            arguments.settings = Settings(
                arguments.rules, file_prefix=arguments.file_prefix
            )
    except ValueError as error:
        parser.error(str(error))
    return arguments


def _init(books: Books, arguments: argparse.Namespace) -> None:
    """Start new books from a folder of Parquet tables, or from other books. Nothing is copied."""
    housekeeping.initialize_books(books, arguments.new_books)


def _validate(books: Books, _: argparse.Namespace) -> DataFrame:
    """Split the feed into clean rows and a quarantine."""
    return loading.validate_feed(books)


def _load(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Add the feed's new rows to the ledger."""
    return loading.load_feed(books, arguments.rules)


def _day_summary(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Load the feed and total each active merchant's takings on one day."""
    return loading.merchant_day_summary(books, arguments.day, arguments.rules)


def _settle(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Pay the merchants that are due, without loading."""
    return settlement.settle_transactions(
        books, arguments.at, arguments.rules, end_ts=arguments.end
    ).settlements


def _daily(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Load the feed and pay the merchants that are due."""
    return settlement.daily_settlement(books, arguments.at, arguments.rules).settlements


def _month_to_date(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Load the feed and settle the current month only."""
    return settlement.month_to_date_settlement(
        books, arguments.at, arguments.rules
    ).settlements


def _finish_pending(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Date and number the settlements that lack a reference."""
    return settlement.finish_pending_settlements(
        books, arguments.at.date()
    ).with_stamped_totals()


def _replay(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Catch up on missed daily runs, the first of them at --at."""
    return replay.replay_settlement(
        books, arguments.at, arguments.days, arguments.rules
    )


def _close_day(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Load, settle, write the documents and refresh the fraud findings."""
    return close.end_of_day_close(
        books, arguments.at, arguments.out_dir, arguments.settings
    )


def _documents(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Write one day's bank file and summary report."""
    return banking.daily_banking_summary(
        books, arguments.out_dir, arguments.at.date(), arguments.day, arguments.settings
    ).totals


def _backfill(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Write the documents of every settlement day."""
    run_day = arguments.at.date()
    return banking.backfill_documents(
        books, arguments.out_dir, run_day, arguments.settings
    )


def _verify(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Read written bank files back and compare them with the settlements."""
    return banking.verify_bank_files(books, arguments.out_dir, arguments.settings)


def _fraud(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Check all card histories and replace both anomaly tables."""
    return fraud.run_fraud_report(books, arguments.rules, arguments.keep_history)


def _load_and_check(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Load the feed and check only the new rows, against their neighbours."""
    return fraud.load_and_update_findings(books, arguments.rules)


def _block_cards(books: Books, _: argparse.Namespace) -> DataFrame:
    """Replace the list of cards that terminals must refuse."""
    return fraud.publish_block_list(books)


def _reverse(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Cancel one day's payouts and reopen their transactions."""
    return corrections.reverse_day(books, arguments.day).filter(
        "released_ref IS NOT NULL"
    )


def _true_up(books: Books, _: argparse.Namespace) -> DataFrame:
    """Record what each merchant must get or give back."""
    return corrections.true_up(books).filter("adjustment != 0")


def _archive(books: Books, _: argparse.Namespace) -> DataFrame:
    """Write the ledger out by settlement day."""
    return housekeeping.archive_ledger(books)


def _reset(books: Books, _: argparse.Namespace) -> DataFrame:
    """Empty the jobs' own tables, keeping their counters."""
    return housekeeping.reset_tables(books)


def _log(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Add a message to the audit log."""
    message = books.spark.range(1).select(F.lit(arguments.message).alias("message"))
    return runs.append_audit_log(books, message, arguments.at)


def _compact(books: Books, arguments: argparse.Namespace) -> None:
    """Rewrite a table that many small changes have scattered."""
    housekeeping.compact_table(books, TABLES[arguments.table])


def _read(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Show or save any table of the books."""
    return books.read(TABLES[arguments.table])


def _stream(books: Books, arguments: argparse.Namespace) -> None:
    """Run a stream until it has caught up, or with --every for good."""
    books = Books.open(
        build_stateful_session(books.spark, arguments.state_partitions), arguments.books
    )
    feed = read_feed_stream(books, arguments.files_per_batch)
    _STREAMS[arguments.name](books, feed, arguments.every).awaitTermination()


def _close_stream_day(books: Books, _: argparse.Namespace) -> None:
    """Pay the download day that the settlement stream left open."""
    close_open_day(books)


def _query(books: Books, arguments: argparse.Namespace) -> DataFrame:
    """Run a report, or a job as a dry run. The books stay as they are."""
    return QUERIES[arguments.name](books.spark, arguments.books, **arguments.options)


def _query_options(query_name: str, assignments: Sequence[str]) -> dict[str, Any]:
    parsers = {
        name: _OPTION_PARSERS[kind]
        for name, hint in get_type_hints(QUERIES[query_name]).items()
        for kind in (get_args(hint) if isinstance(hint, UnionType) else [hint])
        if kind in _OPTION_PARSERS and name != "data_dir"
    }
    options = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{query_name} takes {', '.join(parsers) or 'no options'}, not {name}"
            )
        try:
            options[name] = parsers[name](text)
        except (ValueError, LookupError, ArithmeticError):
            raise ValueError(f"{text!r} is no value for {name}") from None
    return options


def _parser() -> argparse.ArgumentParser:
    common, timed, ruled, filed = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument(
        "books", help="root of the books, or a folder of Parquet tables"
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )
    timed.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="time of the run (default: now)",
    )
    ruled.add_argument(
        "--corrected",
        dest="rules",
        action="store_const",
        const=CORRECTED,
        default=CLASSIC,
        help="apply the corrected rules instead of the classic ones",
    )
    filed.add_argument("out_dir", help="folder of the bank files and reports")
    filed.add_argument("--file-prefix", default=DEFAULT_SETTINGS.file_prefix)

    parser = argparse.ArgumentParser(prog="tillbook")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Job, *options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, parents=[common, *options], help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        return command

    add(_init).add_argument("new_books", help="where to keep the new books")
    add(_validate)
    add(_load, ruled)
    add(_day_summary, ruled).add_argument("day", help="such as 04-Apr-2018")
    settle = add(_settle, timed, ruled)
    settle.add_argument(
        "--end", type=datetime.fromisoformat, help="default: the time of the run"
    )
    add(_daily, timed, ruled)
    add(_month_to_date, timed, ruled)
    add(_finish_pending, timed)
    add(_replay, timed, ruled).add_argument("--days", type=int, required=True)
    add(_close_day, timed, ruled, filed)
    documents = add(_documents, timed, ruled, filed)
    documents.add_argument(
        "--day", type=date.fromisoformat, help="default: the day of the run"
    )
    add(_backfill, timed, ruled, filed)
    add(_verify, ruled, filed)
    add(_fraud, ruled).add_argument(
        "--keep-history",
        action="store_true",
        help="file the cards' rows by day, so that later checks read only the days they need",
    )
    add(_load_and_check, ruled)
    add(_block_cards)
    add(_reverse).add_argument("day", type=date.fromisoformat)
    add(_true_up)
    add(_archive)
    add(_reset)
    add(_log, timed).add_argument("message")
    add(_compact).add_argument("table", choices=TABLES, metavar="table")
    add(_read).add_argument("table", choices=TABLES, metavar="table")
    stream = add(_stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--every", metavar="INTERVAL", help="such as '1 minute'")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--state-partitions", type=int, help="fixed at a stream's first start"
    )
    add(_close_stream_day)
    query = add(_query)
    query.add_argument("name", choices=sorted(QUERIES), metavar="name")
    query.add_argument("options", nargs="*", metavar="PARAMETER=VALUE")
    return parser
