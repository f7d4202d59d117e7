"""Schema definitions for the source tables and the tables shared across jobs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)


def build_schema(
    base: Iterable[StructField] = (), /, **column_types: DataType
) -> StructType:
    """Build a schema from the fields in `base` followed by the columns in `column_types`."""
    extra_fields = [
        StructField(name, data_type) for name, data_type in column_types.items()
    ]
    return StructType([*base, *extra_fields])


@dataclass(frozen=True)
class Table:
    """Schema and storage options for a table.

    A `supplied` table is initially read from the data directory; other tables start empty. A table
    with a `key` is updated by upserts. Empty strings are read as null unless `verbatim` is set.
    Each file is sorted by `sort_by` to enable data skipping when filtering on those columns.
    """

    name: str
    schema: StructType
    supplied: bool = False
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    verbatim: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


FEED = Table(
    "feed",
    build_schema(
        transaction_nr=BIGINT,
        download_date=TIME,
        terminal_id=TEXT,
        card_id=TEXT,
        transaction_date=TIME,
        card_old_value=MONEY,
        transaction_amount=MONEY,
        card_new_value=MONEY,
        transaction_status=TEXT,
        error_code=TEXT,
    ),
    supplied=True,
)
TERMINALS = Table(
    "terminals", build_schema(terminal_id=TEXT, merchant_id=BIGINT), supplied=True
)
MERCHANTS = Table(
    "merchants",
    build_schema(
        merchant_id=BIGINT,
        last_name=TEXT,
        account_title=TEXT,
        bank_bsb=TEXT,
        bank_account=TEXT,
    ),
    supplied=True,
)
PARAMETERS = Table(
    "settle_parameters",
    build_schema(parameter_id=TEXT, parameter_value=MONEY),
    supplied=True,
)
ORGANISATION = Table(
    "organisation",
    build_schema(account_title=TEXT, bank_bsb=TEXT, bank_account=TEXT),
    supplied=True,
)
CARD_REVIEWS = Table(
    "card_reviews",
    build_schema(card_id=TEXT, reviewed_on=DATE, is_fraud=INT),
    supplied=True,
)

LEDGER = Table(
    "ledger",
    build_schema(FEED.schema, lodge_ref=TEXT),
    supplied=True,
    sort_by=("card_id",),
)
SETTLEMENTS = Table(
    "settlements",
    build_schema(
        settle_date=DATE,
        merchant_id=BIGINT,
        merchant_name=TEXT,
        lodge_ref=TEXT,
        total_amount=MONEY,
    ),
    supplied=True,
)
RUNS = Table(
    "runs",
    build_schema(
        run_id=BIGINT, run_start=TIME, run_end=TIME, outcome=TEXT, remarks=TEXT
    ),
    supplied=True,
    key=("run_id",),
    verbatim=True,
)
AUDIT_LOG = Table(
    "audit_log",
    build_schema(log_id=BIGINT, log_date=TIME, message=TEXT),
    supplied=True,
    verbatim=True,
)
ABNORMAL_ACCOUNTS = Table("abnormal_accounts", LEDGER.schema)
ABNORMAL_TRANSACTIONS = Table("abnormal_transactions", LEDGER.schema)
LOAD_QUARANTINE = Table("load_quarantine", build_schema(FEED.schema, reason=TEXT))

# Upstream systems maintain INPUT_TABLES; the settlement and fraud jobs maintain OWNED_TABLES.
INPUT_TABLES = (FEED, TERMINALS, MERCHANTS, PARAMETERS, ORGANISATION, CARD_REVIEWS)
OWNED_TABLES = (
    LEDGER,
    SETTLEMENTS,
    RUNS,
    AUDIT_LOG,
    ABNORMAL_ACCOUNTS,
    ABNORMAL_TRANSACTIONS,
)

# Sentinel for a balance the terminal could not read, and the status code for a failed transaction.
UNREADABLE_BALANCE = -1
FAILED_STATUS = "E"
