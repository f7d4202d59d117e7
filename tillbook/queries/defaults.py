"""Default dates, run times and other query parameters."""

from datetime import date, datetime
from decimal import Decimal

# Run times, in order: after the latest download, after the latest load, on an already settled day,
# and at month end.
EVENING_RUN = datetime(2024, 2, 5, 18)
RUN_AFTER_LOAD = datetime(2024, 1, 23, 18)
REPEAT_RUN = datetime(2024, 1, 19, 23)
MONTH_END_RUN = datetime(2024, 2, 29)

TODAY = EVENING_RUN.date()
LOAD_DAY = RUN_AFTER_LOAD.date()
SETTLED_DAY = REPEAT_RUN.date()
REPORT_DAY = date(2023, 12, 31)
TRADE_DAY_TEXT = "22-Jan-2024"

FIRST_MISSED_RUN = datetime(2024, 1, 24)
MISSED_DAYS = 14
WHAT_IF_MINIMUMS = tuple(Decimal(amount) for amount in ("0", "7.75", "20", "50", "100"))

FORECAST_FROM = date(2024, 1, 29)
HOLDOUT_FROM = date(2024, 2, 20)
