"""Tests for reconciliation, inquiry and fraud queries, using small inputs and boundary cases."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests import may_2018
from tests.support import count_rows, write_tables
from tillbook.catalogue import QUERIES

_SHORT_NAMES = {
    "nr": "transaction_nr",
    "sent": "download_date",
    "till": "terminal_id",
    "card": "card_id",
    "at": "transaction_date",
    "old": "card_old_value",
    "amount": "transaction_amount",
    "new": "card_new_value",
    "status": "transaction_status",
    "ref": "lodge_ref",
}


def sales(columns, *rows):
    column_names = [_SHORT_NAMES[alias] for alias in columns.split()]
    return [dict(zip(column_names, row)) for row in rows]


def jan(day, *time):
    return datetime(2024, 1, day, *time) if time else date(2024, 1, day)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts its result.

    By default, merchant 1 owns T1 and T2, merchants 2 to 4 own T3 to T5, and the minimum
    settlement amount is 7.75.
    """

    def assert_query_result(query_name, expected, *args, **tables):
        data_dir = write_tables(tmp_path, **(may_2018.MASTER_DATA | tables))
        assert count_rows(QUERIES[query_name](spark, data_dir, *args)) == Counter(
            expected
        )

    return assert_query_result


def test_total_equal_to_minimum_is_carried_forward(expect):
    ledger = sales(
        "till amount ref", ("T9", 1, "r"), ("T1", 7, ""), ("T2", 0.76), ("T3", 7.75)
    )
    ledger += sales("till amount", ("T3", None), (None, 2), ("T9", 3))
    buckets = [("settled", 1, 1), ("no_terminal", 2, 5), ("no_merchant", 0, 0)]
    buckets += [("due", 2, Decimal("7.76")), ("carried", 2, 7.75)]
    expect("ledger_balance_proof", buckets, ledger=ledger)


def test_each_pending_settlement_reports_full_unsettled_total(expect):
    expect(
        "pending_settlements",
        [
            (1, "Alder", 10, 3, 12, 2),
            (1, "Alder", 10, 3, 12, 2),
            (2, None, 4, 0, 0, -4),
        ],
        settlements=[(None, 1, "Alder", None, 10)] * 2
        + [(jan(2), 2, "", "", 4), (None, 3, "", "r")],
        ledger=sales(
            "till amount ref", ("T1", 6), ("T1", 6), ("T2", None), ("T3", 9, "r")
        ),
    )


def test_unattributed_takings_suggests_likely_terminal(expect):
    expect(
        "unattributed_takings",
        [
            (None, "no_terminal_id", 1, 0, None),
            (" t1", "unknown_terminal", 2, 5, "T1"),
            ("T6", "unassigned_terminal", 1, 4, None),
            ("T7", "unknown_merchant", 1, 5, None),
        ],
        terminals=[("T1", 1), ("t1", 1), ("T6", None), ("T7", 99)],
        ledger=sales(
            "nr till amount ref",
            (1, ""),
            (2, " t1", 2),
            (3, "T6", 4),
            (4, "T6", 9, "r"),
        ),
        feed=sales(
            "nr till amount",
            (2, " t1", 50),
            (None, " t1", 3),
            (5, "T7", 5),
            (6, "T1", 6),
        ),
    )


def test_redownloaded_row_is_not_reported_as_drift(expect):
    expect(
        "feed_ledger_drift",
        [
            (2, "amended", 2, 1, 6, 5),
            (3, "not_in_feed", 0, 1, None, 7),
            (4, "not_loaded", 1, 0, 8, None),
        ],
        ledger=sales("nr amount sent", (1, None, jan(1)), (2, 5), (3, 7)),
        feed=sales(
            "nr amount sent", (1, None, jan(9)), (2, 5), (2, 6), (4, 8), (None, 9)
        ),
    )


def test_duplicates_after_first_download_count_as_overpaid(expect):
    duplicates = [
        (1, jan(2), 9, "a"),
        (1, jan(3), 4, "b"),
        (1, None, 1, "b"),
        (1, jan(1), 50),
    ]
    duplicates += [
        (None, None, None, "a"),
        (None, None, 3, "a"),
        (2, None, 7, "a"),
        (2, None, 7),
    ]
    expect(
        "duplicate_payments",
        [(1, None, None, None, 3, 2, 14, 5), (None, None, None, None, 2, 1, 3, 0)],
        ledger=sales("nr sent amount ref", *duplicates),
    )


def test_detects_transaction_number_gaps_of_any_length(expect):
    expect(
        "transaction_number_gaps",
        [(-1, 62, 64), (65, 65, 1), (67, 10**12 - 1, 10**12 - 67)],
        ledger=[(-2,), (63,), (66,), (None,)],
        feed=[(63,), (64,), (10**12,)],
    )


def test_lodge_ref_audit_reports_each_issue_type(expect):
    valid_ref = "010220240000001"
    dup_ref = "010220240000002"
    long_ref = "010220240000002999"
    payouts = [
        (jan(2), valid_ref, 1),
        (jan(2), dup_ref, 2),
        (None, dup_ref, 3),
        (jan(2), long_ref, 4),
    ]
    payouts += [(None, "x", 6), (None, "", 7)]
    issues = [(dup_ref, issue, 2, 5) for issue in ("repeated", "wrong_day", "clash")]
    expect(
        "lodge_ref_audit",
        [
            *issues,
            (long_ref, "cut", 1, 4),
            (long_ref, "clash", 1, 4),
            ("x", "malformed", 1, 6),
        ],
        settlements=[(day, 1, None, *rest) for day, *rest in payouts],
    )


def test_bank_details_check_reports_each_issue_type(expect):
    issues = [(2, "long_title", 2, 8), (2, "shared_account", 2, 8)]
    issues += [(3, issue, 0, 0) for issue in ("odd_title", "shared_account")]
    issues += [(4, issue, 0, 0) for issue in ("no_title", "bad_bsb", "bad_account")]
    expect(
        "merchant_bank_details_check",
        issues,
        merchants=[
            (1, None, "A" * 32, "123456", "000000001"),
            (2, None, "B" * 33, "123456", "000000002"),
            (3, None, "CAFÉ", "123456", "000000002"),
            (4, None, "", "123-45", None),
        ],
        settlements=[(None, 2, None, lodge_ref, 4) for lodge_ref in ("r", "r", None)],
    )


def test_download_is_late_from_second_day_and_terminal_inactive_after_a_week(expect):
    end_of_day = jan(28, 23, 59, 59)
    downloads = [("T1", jan(29), jan(27, 23, 59)), ("T1", jan(5), jan(5, 0, 0, 1))]
    downloads += [
        ("T2", end_of_day, jan(27)),
        ("T2", None, jan(1)),
        ("T9", jan(30), jan(1)),
    ]
    expect(
        "terminal_download_health",
        [
            ("T1", 1, 2, 1, 1, jan(29, 0), False),
            ("T2", None, 2, 0, 0, end_of_day, True),
            ("T3", 2, 0, 0, 0, None, True),
        ],
        terminals=[("T1", 1), ("T2", None), ("T3", 2)],
        feed=sales("till sent at", *downloads),
    )


def test_higher_minimum_defers_payout_until_month_end(expect):
    transactions = [
        ("T1", jan(28), 7.75),
        ("T2", jan(29), 20),
        ("T3", "2024-02-02", -3),
    ]
    scenarios = [
        (0, 2, 0),
        (7.75, 1, 7.75),
        (20, 1, 7.75),
        (50, 1, 63.25),
        (100, 1, 63.25),
    ]
    expect(
        "minimum_what_if",
        [
            (minimum, payout_count, 27.75, -3, held)
            for minimum, payout_count, held in scenarios
        ],
        ledger=sales("till sent amount", *transactions, ("T9", jan(1), 9)),
    )


def test_day_summary_loads_feed_first_and_includes_inactive_merchants(expect):
    ledger_rows = [(1, "T1", jan(22), 5), (2, "T4", jan(22), 9)]
    feed_rows = [
        (1, "T1", jan(22), 50),
        (3, "T2", jan(22, 23, 59, 59), 2),
        (4, "T3", jan(23), 7),
    ]
    expect(
        "merchant_day_summary",
        [(1, "ALDER KIOSK", 7), (2, "BIRCH CAFE", None)],
        ledger=sales("nr till at amount", *ledger_rows),
        feed=sales("nr till at amount", *feed_rows),
    )


def test_daily_total_is_null_when_all_amounts_are_null(expect):
    rows = [
        ("T1", jan(1, 9), 5),
        ("T2", jan(1, 23), -7),
        ("T1", jan(2)),
        ("T1", None, 1),
    ]
    expect(
        "daily_merchant_totals",
        [(1, jan(1), 2, -2), (1, jan(2), 1, None)],
        ledger=sales("till at amount", *rows, ("T9", jan(1), 1)),
    )


def test_multiple_pending_settlements_do_not_duplicate_transactions(expect):
    expect(
        "merchant_transactions",
        [(1, None, "T1", *[None] * 8)] * 2 + [(2, None, "T2", *[None] * 7, "r")],
        ledger=sales(
            "nr till ref", (1, "T1"), (1, "T1"), (2, "T2", "r"), (3, "T3"), (4, None)
        ),
        settlements=[(None, 1), (None, 1), (None, 2, None, "r")],
    )


def test_ageing_bucket_upper_bounds_are_inclusive(expect):
    amounts = {0: 1, 7: 2, 8: 4, 22: 8, 30: 16, 31: 32, -1: 64}
    rows = [
        ("T1", jan(23, 23) - timedelta(days=age), amount)
        for age, amount in amounts.items()
    ]
    expect(
        "unsettled_ageing",
        [(1, 3, 28, 32, 192, 255, 48)],
        ledger=sales(
            "till at amount ref", *rows, ("T2", None, 128), ("T3", jan(1), 9, "r")
        ),
    )


def test_statement_carries_balance_across_inactive_months(expect):
    expect(
        "merchant_monthly_statement",
        [(1, jan(1), 0, 10, 4, 6), (1, date(2024, 3, 1), 6, 0, 9, -3)],
        ledger=sales("till at amount", ("T1", jan(31, 23), 10), ("T1", None, 99)),
        settlements=[
            (day, 1, None, None, paid) for day, paid in [(jan(5), 4), ("2024-03-01", 9)]
        ]
        + [(None, 1, None, None, 99), (jan(5), 99, None, None, 1)],
    )


def test_duplicate_payout_does_not_duplicate_remittance_advice(expect):
    rows = [
        ("r", "T1", jan(1, 8), 5),
        ("r", "T1", jan(1, 9), -2),
        ("r", None, None),
        ("x", "T1"),
    ]
    expect(
        "remittance_advice",
        [("r", "T1", jan(1), 1, 2, 5, -2, 3), ("r", None, None, 1, 1, 0, 0, 0)],
        ledger=sales("ref till at amount", *rows),
        settlements=[(None, 2, None, "r"), (None, 1, None, "r")],
    )


def test_percentile_ranks_are_rounded_up(expect):
    delays = [("a", day) for day in range(1, 21)] + [("b", day) for day in range(1, 22)]
    rows = [
        (ref, jan(30) - timedelta(days=delay)) for ref, delay in [*delays, ("c", -1)]
    ]
    expect(
        "settlement_delay",
        [(1, 20, 10, 19, 20), (2, 21, 11, 20, 21), (99, 1, -1, -1, -1)],
        ledger=sales("ref at", *rows, ("a", None)),
        settlements=[
            (jan(30), merchant, None, ref)
            for merchant, ref in zip((1, 2, 99, 3), "abca")
        ]
        + [(jan(31), 0, None, "a")],
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [("distinct_cards", [("07",), ("7",), (None,)]), ("card_count", [(2,)])],
)
def test_card_ids_are_compared_as_strings(expect, query, rows):
    expect(
        query,
        rows,
        ledger=[{"card_id": card_id} for card_id in ("07", "7", "7", "", None)],
    )


def test_card_balance_is_forward_filled_until_next_reading(expect):
    readings = [("A", jan(1), None, 30), ("A", jan(1), 1, 20), ("B", jan(3), 2, 5)]
    readings += [("A", jan(4), 3, -1), ("A", jan(9), 4, 1), (None, jan(10), 5, 99)]
    expect(
        "stored_value_outstanding",
        [(jan(1), 1, 20), (jan(3), 2, 25), (jan(9), 2, 6)],
        ledger=sales("card at nr new", *readings),
    )


def test_double_charge_is_flagged_at_60_seconds_but_not_61(expect):
    times = [jan(1, 9), jan(1, 9), jan(1, 9, 1), jan(1, 9, 2, 1)]
    charges = [
        ("A", "T1", amount, ts, nr)
        for nr, ts in enumerate(times)
        for amount in (5, 5, 0)
    ]
    expect(
        "double_charges",
        [("A", "T1", 5, times[nr], nr, nr - 1, times[0]) for nr in (1, 2)],
        ledger=sales("card till amount at nr", *charges),
    )


def test_balance_jump_is_not_flagged_after_unreadable_balance(expect):
    history = [
        (jan(1), 20, 18),
        (jan(2), 30, -1),
        (jan(2), 30, -1),
        (jan(3), 9, 8),
        (None, 5, 4),
    ]
    expect(
        "card_break_summary",
        [("A", 4, 1, 12, 1, -3, jan(2, 0))],
        ledger=sales(
            "card at old new", *(("A", *row) for row in history), ("B", jan(1), 3, 2)
        ),
    )


def test_break_rates_exclude_rows_that_cannot_be_validated(expect):
    expect(
        "terminal_break_rates",
        [("T3", 2, 2, 2, 1.0, -0.25, 1), ("T9", None, 3, 2, 2 / 3, -6, 2)],
        ledger=may_2018.TRANSACTIONS + sales("till old amount new", ("T9", 5, 1, 4)),
    )


def test_row_with_both_break_types_is_flagged_once(expect):
    history = [(1, 20, 2, 17, "a"), (2, 30, 4, 20, "b", "E"), (3, 20, 8, 12, "b")]
    expect(
        "flagged_payout_exposure",
        [("b", 28, 1, 4, 2, 20)],
        ledger=sales(
            "card nr old amount new ref status", *(("A", *row) for row in history)
        )
        + sales("amount ref status", (16, "b", "E"), (32, None, "E"), (64, "c", "e")),
    )


RUNS = [
    (1, jan(1, 23), jan(2, 1), "SUCCESS"),
    (2, jan(3, 9), jan(3, 10), "FAIL"),
    (3, jan(3, 9), None, "FAIL"),
]


def test_latest_id_and_end_time_can_come_from_different_runs(expect):
    downloads = [(1, ts) for ts in (jan(3, 10), jan(3, 10, 0, 1), None)]
    expect("latest_run", [(3, jan(3, 10), 1)], runs=RUNS, feed=downloads)


def test_successful_run_is_counted_on_its_end_date(expect):
    expect(
        "run_calendar",
        [
            (jan(1), 1, 0, 0, 2, 10, 0),
            (jan(2), 0, 0, 1, 0, 0, 1),
            (jan(3), 2, 1, 0, 0, 0, 0),
        ],
        runs=RUNS,
        settlements=[(day, 1, None, None, 5) for day in (jan(1), jan(1), jan(4), None)],
        ledger=[(1, jan(2, 23)), (2, jan(4))],
    )


def test_audit_log_joins_to_runs_on_inclusive_time_range(expect):
    first_run, no_run = (1, "SUCCESS"), (None, None)
    cases = [
        (jan(1, 22), no_run),
        (jan(1, 23), first_run),
        (jan(2, 1), first_run),
        (None, no_run),
    ]
    cases += [(jan(2, 1, 0, 1), no_run), (jan(9, 0), (3, "FAIL"))]
    expected = [(log_id, ts, "", *run) for log_id, (ts, run) in enumerate(cases)]
    expect(
        "audit_log_by_run", expected, runs=RUNS, audit_log=[row[:3] for row in expected]
    )


def test_card_history_breaks_ties_numbers_duplicates_and_sorts_nulls_last(expect):
    nine_am, ten_am = jan(2, 9), jan(2, 10)
    ledger = sales(
        "nr card at amount",
        (1, "", nine_am, 1),
        (2, "a", nine_am, 1),
        (3, "B", None, 1),
        (None, "B", nine_am, 1),
        (5, "B", nine_am, None),
        (5, "B", nine_am, 2),
        (5, "B", nine_am, 2),
        (5, "B", nine_am, -2),
        (4, "B", ten_am, 1),
        (0, None, ten_am, 1),
        (9, " B", ten_am, 1),
    )
    numbered_rows = [
        (1, 1, 9, " B", ten_am, 1),
        (2, 1, 5, "B", nine_am, -2),
        (3, 2, 5, "B", nine_am, 2),
        (4, 3, 5, "B", nine_am, 2),
        (5, 4, 5, "B", nine_am, None),
        (6, 5, None, "B", nine_am, 1),
        (7, 6, 4, "B", ten_am, 1),
        (8, 7, 3, "B", None, 1),
        (9, 1, 2, "a", nine_am, 1),
        (10, 1, 1, None, nine_am, 1),
        (11, 2, 0, None, ten_am, 1),
    ]
    expected = [
        (
            row_no,
            card_row_no,
            nr,
            None,
            None,
            card_id,
            ts,
            None,
            amount,
            None,
            None,
            None,
            None,
        )
        for row_no, card_row_no, nr, card_id, ts, amount in numbered_rows
    ]
    expect("card_history", expected, ledger=ledger)


def test_card_lookup_uses_exact_string_match(expect):
    ledger = sales(
        "nr card ref",
        *[(1, "007", "paid")] * 2,
        *((2, "7", ""), (3, "7", None), (4, "007 ", None)),
        *[(5, "", None)] * 3,
    )

    def make_row(transaction_nr, card_id, lodge_ref):
        return (
            transaction_nr,
            None,
            None,
            card_id,
            None,
            None,
            None,
            None,
            None,
            None,
            lodge_ref,
        )

    expect("card_transactions", [make_row(1, "007", "paid")] * 2, ledger=ledger)
    expect(
        "card_transactions",
        [make_row(2, "7", None), make_row(3, "7", None)],
        "7",
        ledger=ledger,
    )
    expect("card_transactions", [], "07", ledger=ledger)


def test_payouts_use_current_details_and_exclude_removed_merchants_and_pending_rows(
    expect,
):
    tables = {
        "merchants": [*may_2018.MERCHANTS[:2], (3, "", None, "12", None)],
        "settlements": [
            *[(jan(2), 1, "Alder", "a", 10)] * 2,
            (jan(2), 2, "Beech", "b", 20),
            (jan(3), 2, None, "c", 30),
            (jan(3), 3, None, "", 40),
            (jan(3), 99, "Departed", "d", 50),
            (None, 1, "Alder", None, 60),
        ],
    }
    expected_jan_2 = [
        *[(jan(2), 1, "a", 10, "Alder", "ALDER KIOSK", "123-345000111222", False)] * 2,
        (jan(2), 2, "b", 20, "Birch", "BIRCH CAFE", "654-432000333444", True),
    ]
    expected_jan_3 = [
        (jan(3), 2, "c", 30, "Birch", "BIRCH CAFE", "654-432000333444", True),
        (jan(3), 3, None, 40, None, None, "12-", False),
    ]
    expect("payout_details", expected_jan_2 + expected_jan_3, **tables)
    expect("payout_details", expected_jan_3, jan(3), **tables)


def test_lodgement_totals_treat_leading_zero_as_significant(expect):
    padded_ref = "010220240000007"
    unpadded_ref = "10220240000007"
    ledger = sales(
        "ref amount",
        *(
            (padded_ref, "7.75"),
            (padded_ref, "7.75"),
            (padded_ref, "-0.50"),
            (padded_ref, None),
        ),
        *((unpadded_ref, 3), ("no amount", None), ("", 8), (None, 9)),
    )
    all_totals = [(padded_ref, 4, 15), (unpadded_ref, 1, 3), ("no amount", 1, None)]
    expect("lodgement_total", all_totals, ledger=ledger)
    expect("lodgement_total", all_totals[:1], padded_ref, ledger=ledger)
    expect("lodgement_total", all_totals[1:2], unpadded_ref, ledger=ledger)
    expect("lodgement_total", [], "unknown", ledger=ledger)


def test_merchant_day_total_includes_midnight_and_excludes_next_midnight(expect):
    ledger = sales(
        "till at amount ref",
        ("T1", jan(1, 23, 59, 59), 1000, None),
        ("T1", jan(2, 0), 1, "paid"),
        ("T2", jan(2, 12), "-0.50", None),
        ("T2", jan(2, 23, 59, 59, 999_999), 20, None),
        ("T1", jan(3, 0), 300, None),
        ("T3", jan(2, 12), 4000, None),
        ("T1", None, 5000, None),
    )
    expect("merchant_day_total", [(1, 20.5)], 1, "02-Jan-2024", ledger=ledger)
    expect("merchant_day_total", [(1, 300)], None, "3-JAN-2024", ledger=ledger)
    expect("merchant_day_total", [(1, None)], 1, "04-Jan-2024", ledger=ledger)
    expect("merchant_day_total", [(99, None)], 99, "02-Jan-2024", ledger=ledger)


def test_anomalies_are_enriched_from_all_ledger_rows_with_same_transaction_nr(expect):
    ledger = [
        (1, jan(3), "T1", "A", jan(2, 9), 10, 1, 9, "E", "TIMEOUT", "paid"),
        (1, jan(4), "T2", "B", jan(2, 10), 20, 2, 18, "A", None, None),
        (2, jan(3), "T1", "A", jan(2, 11), 9, 1, 8, "A", None, None),
        (None, jan(3), "T1", "A", jan(2, 12), 8, 1, 7, "E", None, None),
    ]
    feed = sales("nr status", (1, "E"), (1, "E"), (2, "A"), (404, "E"), (None, "E"))
    expected = [
        (1, None, None, "A", jan(2, 9), 10, 1, 9, None, None, None),
        (1, None, None, "B", jan(2, 10), 20, 2, 18, None, None, None),
    ]
    expect("enrich_anomalies", expected, ledger=ledger, feed=feed)


def test_audit_sample_selects_row_containing_each_sampling_point(expect):
    ledger = sales(
        "ref nr amount",
        ("B", 1, "499.99"),
        ("B", 2, "0.01"),
        ("B", None, "0.50"),
        *[("a", 1, 250)] * 2,
        ("a", 2, 1100),
        *(
            ("a", 3, -900),
            ("a", 4, None),
            (None, 5, 900),
            ("", 6, 900),
            ("a", 7, "399.49"),
        ),
    )
    expected = [
        (500, "B", 2, Decimal("0.01"), 1),
        (1000.5, "a", 1, 250, 1),
        (2100.5, "a", 2, 1100, 2),
    ]
    expect("audit_sample", expected, ledger=ledger)
