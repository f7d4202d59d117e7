"""Registries of all tables and queries, keyed by name."""

import inspect
from importlib import import_module

from tillbook import schemas
from tillbook.plans import banking, corrections, fraud, housekeeping, loading
from tillbook.queries import QUERY_MODULES
from tillbook.streaming import alerts, balances, faults, settlement, takings

TABLES = {
    table.name: table
    for table in (
        *schemas.INPUT_TABLES,
        *schemas.OWNED_TABLES,
        schemas.LOAD_QUARANTINE,
        loading.CAUGHT_UP,
        loading.CLEAN_FEED,
        loading.FEED_QUARANTINE,
        banking.REJECTED_PAYOUTS,
        banking.UNREADABLE_LINES,
        corrections.REVERSALS,
        corrections.ADJUSTMENTS,
        fraud.LEDGER_HISTORY.rows,
        fraud.LEDGER_HISTORY.directory,
        fraud.FINDING_REVISIONS,
        fraud.BLOCK_LIST,
        housekeeping.LEDGER_ARCHIVE,
        housekeeping.DAILY_CARD_SKETCHES,
        takings.MERCHANT_DAY_TOTALS,
        takings.COUNTED_SALES,
        alerts.ARITHMETIC_ALERTS,
        alerts.BALANCE_ALERTS,
        alerts.MOVEMENTS.rows,
        alerts.MOVEMENTS.directory,
        settlement.SETTLED_FILES,
        balances.CARD_BALANCES,
        faults.FAULT_EPISODES,
    )
}

QUERIES = {
    name: function
    for module in (import_module(f"tillbook.queries.{name}") for name in QUERY_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
