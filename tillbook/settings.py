"""Business settings: the active rule set and the payer details used in output documents."""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Feature flags for corrections to the classic behaviour (all flags off)."""

    # Waive the minimum for the entire last day of the month, not only at 00:00:00.
    waive_all_day: bool = False
    # Print digits 4-6 of a branch code after the hyphen, not digits 3-5.
    whole_branch_code: bool = False
    # Mark payouts in the bank file as credits, not as debits.
    credit_code: bool = False
    # Write the bank file's trailer totals in cents, not in dollars.
    trailer_in_cents: bool = False
    # Pad every field to its fixed width, and reject payouts that would be truncated.
    constant_width: bool = False
    # Show the bank file's name in the report footer instead of the report's own name.
    footer_names_bank_file: bool = False
    # Validate the arithmetic of every row, without special-casing a balance of -1.
    check_every_row: bool = False
    # Deduplicate by transaction number, and quarantine duplicates and rows with a null number.
    load_once: bool = False


CLASSIC = Rules()
CORRECTED = Rules(
    waive_all_day=True,
    whole_branch_code=True,
    credit_code=True,
    trailer_in_cents=True,
    constant_width=True,
    footer_names_bank_file=True,
    check_every_row=True,
    load_once=True,
)


@dataclass(frozen=True)
class Payer:
    """Details that identify the payer in a bank file."""

    bank: str = "WBC"
    name: str = "S/CARD BUS PAYMENTS"
    user_id: str = "038759"
    description: str = "INVOICES"
    trace_branch: str = "032-797"
    trace_account: str = "001005"
    remitter: str = "SMARTCARD TRANS"


@dataclass(frozen=True)
class Settings:
    """Configuration for the daily settlement documents."""

    rules: Rules = CLASSIC
    payer: Payer = Payer()
    file_prefix: str = "DEMO"
    report_title: str = "MERCHANT PAYOUTS REPORT"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.file_prefix):
            raise ValueError(f"{self.file_prefix!r} cannot start a file name")


DEFAULT_SETTINGS = Settings()
