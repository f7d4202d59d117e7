"""Run tracking and audit logging."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.runs import (
    FAIL,
    REMARK_REFUSED,
    REMARK_SETTLED,
    REMARK_UNFINISHED,
    SUCCESS,
    log_entries,
    succeeded_on,
)
from tillbook.plans.counters import last_issued_given_max, last_issued
from tillbook.schemas import AUDIT_LOG, RUNS
from tillbook.sources.books import Books, Change


class Run(NamedTuple):
    """A row of the run table. Defaults to failed, so an interrupted job is recorded as such."""

    run_id: int
    run_start: datetime
    run_end: datetime | None = None
    outcome: str = FAIL
    remarks: str = REMARK_UNFINISHED

    def succeeded(self, end_ts: datetime) -> "Run":
        return self._replace(run_end=end_ts, outcome=SUCCESS, remarks=REMARK_SETTLED)

    def refused(self) -> "Run":
        return self._replace(run_end=self.run_start, remarks=REMARK_REFUSED)


def record_runs(change: Change, runs: Sequence[Run]) -> None:
    """Upsert `runs` into the run table by run ID."""
    records = pa.Table.from_pylist([run._asdict() for run in runs])
    change.upsert(RUNS, change.draft.spark.createDataFrame(records, RUNS.schema))


def begin_run(books: Books, run_ts: datetime) -> Run | None:
    """Record a settlement attempt and return it, or `None` if its day is already settled.

    A refused attempt is also recorded and does not raise.
    """
    agg_exprs = F.max("run_id"), F.count_if(succeeded_on(run_ts.date())) == 0
    # The table has only one row per attempt, so aggregate in a single task to avoid a shuffle.
    max_run_id, is_accepted = books.read(RUNS).coalesce(1).agg(*agg_exprs).head()
    run = Run(last_issued_given_max(books, RUNS, max_run_id) + 1, run_ts)
    with books.change() as change:
        record_runs(change, [run if is_accepted else run.refused()])
    return run if is_accepted else None


def mark_run_successful(change: Change, run: Run, end_ts: datetime) -> None:
    """Mark a run as successful in the same change that commits its output."""
    record_runs(change, [run.succeeded(end_ts)])


def append_audit_log(
    books: Books, messages: DataFrame, logged_at: datetime
) -> DataFrame:
    """Append each `message` to the audit log and return the new rows.

    Entries are written immediately, outside any change, so a job can log while it runs and its
    messages persist even if it later fails.
    """
    return books.log(log_entries(messages, last_issued(books, AUDIT_LOG), logged_at))
