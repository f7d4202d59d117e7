"""Impute missing amounts and balances from the rest of a card's history.

Two rules fill the gaps: a row's closing balance is its opening balance minus its amount, and its
opening balance is the previous row's closing balance. Applied alternately until convergence, they
propagate a known balance one row per iteration through any run of *blank* rows (those with an
amount but neither balance). Each run is thus filled forward and backward, and each value comes
from the nearer end.

The result is computed directly from running totals, so a run of any length takes one pass and a
card's history never has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.attribution import attribute_to_merchant
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import RunningAggregate, with_running_totals
from tillbook.schemas import MONEY, UNREADABLE_BALANCE
from tillbook.sources.scratch import materialise

# The card ID, followed by the sort columns within a card's history.
_STORED_COLUMNS = [
    "card_id",
    "transaction_date",
    "transaction_nr",
    "terminal_id",
    "card_old_value",
    "transaction_amount",
    "card_new_value",
]
_FILLED_COLUMNS = ["filled_old", "filled_amount", "filled_new"]

_READABLE_NEW = f"nullif(card_new_value, {UNREADABLE_BALANCE})"
_WAS_INCOMPLETE = (
    "card_old_value IS NULL OR transaction_amount IS NULL OR card_new_value IS NULL"
    f" OR card_new_value = {UNREADABLE_BALANCE}"
)
_HAS_NEIGHBOURS = "card_id IS NOT NULL AND transaction_date IS NOT NULL"
_NEEDS_NEIGHBOURS = f"(filled_old IS NULL OR filled_new IS NULL) AND {_HAS_NEIGHBOURS}"
_IS_BLANK = "filled_old IS NULL AND filled_amount IS NOT NULL"


def recover_missing_values(
    ledger: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return distinct incomplete transactions, with amount and balances imputed where possible.

    Nulls and unreadable closing balances count as missing. Stored values are never changed, even
    if inconsistent. Rows without a card or a date cannot be filled from neighbouring rows.
    `settled` is true if any duplicate has a `lodge_ref`, so its payout omitted any missing amount.
    """
    incomplete = materialise(
        _transactions(ledger.filter(_WAS_INCOMPLETE)), "incomplete-rows"
    )
    # Only sort the histories of cards with a row that cannot be filled from its own values.
    affected_cards = incomplete.filter(_NEEDS_NEIGHBOURS).select("card_id").distinct()
    histories = ledger.filter(_HAS_NEIGHBOURS).select(*_STORED_COLUMNS, "lodge_ref")
    histories = lookup(
        histories, materialise(affected_cards, "cards-to-mend"), "card_id", "left_semi"
    )
    imputed = _fill_from_neighbours(
        materialise(_transactions(histories), "histories-to-mend")
    )
    recovered = incomplete.filter(f"NOT ({_NEEDS_NEIGHBOURS})").unionByName(imputed)
    attributed = attribute_to_merchant(
        materialise(recovered, "recovered-rows"),
        terminals,
        merchants.select("merchant_id"),
        "left",
    )
    return attributed.select(
        *_STORED_COLUMNS, *_FILLED_COLUMNS, "merchant_id", "settled"
    )


def _transactions(ledger: DataFrame) -> DataFrame:
    """Deduplicate transactions and fill any values that can be derived from the same row."""
    deduplicated = ledger.groupBy(*_STORED_COLUMNS).agg(
        F.expr("count(lodge_ref) > 0 AS settled")
    )
    known_values = map(F.expr, ["card_old_value", "transaction_amount", _READABLE_NEW])
    return _fill_by_arithmetic(
        deduplicated.withColumns(dict(zip(_FILLED_COLUMNS, known_values)))
    )


def _fill_by_arithmetic(df: DataFrame) -> DataFrame:
    opening, amount, closing = map(F.col, _FILLED_COLUMNS)
    derived = zip(
        _FILLED_COLUMNS, [closing + amount, opening - closing, opening - amount]
    )
    return df.withColumns(
        {name: F.coalesce(name, value).cast(MONEY) for name, value in derived}
    )


def _fill_from_neighbours(histories: DataFrame) -> DataFrame:
    """Return the rows missing a balance, filled from the nearest non-blank row on each side.

    Non-blank rows are numbered by `anchor`. A blank row inherits the preceding anchor's number.
    """
    card_key = ["card_id"]
    numbered = with_running_totals(
        histories,
        _STORED_COLUMNS,
        position=RunningAggregate(per=card_key),
        anchor=RunningAggregate(f"IF({_IS_BLANK}, 0, 1)", card_key),
        spent=RunningAggregate(f"IF({_IS_BLANK}, filled_amount, 0)", card_key),
    )
    numbered = materialise(numbered, "placed-rows")
    anchors = numbered.filter(f"NOT ({_IS_BLANK})")
    incomplete = numbered.filter(_NEEDS_NEIGHBOURS)
    df = incomplete = incomplete.withColumns(
        {
            "before": F.expr(f"anchor - IF({_IS_BLANK}, 0, 1)"),
            "after": F.col("anchor") + 1,
        }
    )
    for side, balance_col in (("before", "filled_new"), ("after", "filled_old")):
        # The baseline (balance plus cumulative spend of blank rows) is constant throughout a run.
        baselines = anchors.selectExpr(
            "card_id",
            f"anchor AS {side}",
            f"position AS position_{side}",
            f"{balance_col} + spent AS level_{side}",
        )
        df = lookup(df, baselines, ["card_id", side], sample_from=incomplete)

    def select_baseline(same_side_col: str, comparison: str) -> str:
        """Pick the nearer baseline, or `same_side_col` if a missing amount blocks propagation."""
        is_before_nearer = (
            f"position - position_before {comparison} position_after - position"
        )
        nearest_baseline = f"coalesce(IF({is_before_nearer}, level_before, level_after), level_before, level_after)"
        return f"IF({_IS_BLANK}, {nearest_baseline}, {same_side_col})"

    # For the middle row of a run, forward-fill the opening balance and back-fill the closing one.
    balance_exprs = {
        "filled_old": f"{select_baseline('level_before', '<=')} - spent + coalesce(filled_amount, 0)",
        "filled_new": f"{select_baseline('level_after', '<')} - spent",
    }
    filled_cols = {
        name: F.coalesce(name, F.expr(expr)) for name, expr in balance_exprs.items()
    }
    return _fill_by_arithmetic(df.withColumns(filled_cols)).select(*histories.columns)
