"""DuckDB reference SQL for the settlement queries."""

from tillbook.queries.common_sql import (
    MINIMUM,
    is_settled,
    lodge_ref,
    payouts_cte,
    total,
    with_tables,
)


def _due_payouts_sql(minimum: str) -> str:
    return f"""
    SELECT merchant_id, last_name AS merchant_name, {total("transaction_amount")} AS total_amount
    FROM stored JOIN owners USING (terminal_id) WHERE lodge_ref IS NULL
    GROUP BY ALL HAVING sum(transaction_amount) > {minimum}
    """


def _funding_sql(minimum: str) -> str:
    return f"""
    SELECT {minimum}::DECIMAL(18,2) AS minimum, count(*) AS payouts,
           {total("total_amount")} AS total_amount
    FROM ({_due_payouts_sql(minimum)})
    """


def _run_record_sql(day: str, time: str) -> str:
    return with_tables(f"""
    , {payouts_cte(day, "loaded")}
    SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM runs) AS run_id,
           TIMESTAMP '{day} {time}' AS run_start, run_start AS run_end,
           IF(refused, 'FAIL', 'SUCCESS') AS outcome,
           IF(refused, 'Already settled earlier today', 'Successfully Settled') AS remarks,
           (SELECT count(*) FROM loaded) AS ledger_rows, (SELECT count(*) FROM paid) AS payouts
    FROM (SELECT {is_settled(f"DATE '{day}'")} AS refused)
    """)


DAILY_SETTLEMENT = with_tables(f"""
, {payouts_cte("2024-02-05", "loaded")}
SELECT * EXCLUDE (stamped_rows) FROM paid
""")

MONTH_END_SETTLEMENT = with_tables(f"""
, {payouts_cte("2024-02-29", "loaded", minimum="0")}
SELECT * EXCLUDE (stamped_rows) FROM paid
""")

RECORD_RUN = _run_record_sql("2024-02-05", "18:00:00")
REJECT_REPEAT_RUN = _run_record_sql("2024-01-19", "23:00:00")

SETTLE_TRANSACTIONS = with_tables(f"""
, {payouts_cte("2024-01-23", "stored")}
SELECT t.* REPLACE (coalesce(t.lodge_ref, paid.lodge_ref) AS lodge_ref)
FROM stored t LEFT JOIN owners USING (terminal_id) LEFT JOIN paid USING (merchant_id)
""")

STAMP_TRANSACTIONS = with_tables(f"""
, {payouts_cte("2024-01-23", "stored")}
SELECT t.* REPLACE (paid.lodge_ref AS lodge_ref)
FROM stored t JOIN owners USING (terminal_id) JOIN paid USING (merchant_id)
WHERE t.lodge_ref IS NULL
""")

MONTH_TO_DATE_SETTLEMENT = with_tables(f"""
SELECT DATE '2024-02-05' AS settle_date, merchant_id, last_name AS merchant_name,
       {lodge_ref("DATE '2024-02-05'", "merchant_id", 10)} AS lodge_ref,
       {total("transaction_amount")} AS total_amount, count(*) AS stamped_rows
FROM loaded t JOIN owners USING (terminal_id)
WHERE t.lodge_ref IS NULL AND transaction_date >= DATE '2024-02-01'
GROUP BY merchant_id, last_name
HAVING sum(transaction_amount) > 7.75
""")

ASSIGN_LODGE_REFS = with_tables(f"""
, numbered AS (
    SELECT DATE '2024-01-23' AS settle_date, merchant_id, merchant_name,
           {lodge_ref("DATE '2024-01-23'", "merchant_id, total_amount, merchant_name")} AS new_ref,
           total_amount
    FROM booked WHERE lodge_ref IS NULL
), stamps AS (
    SELECT new_ref, transaction_amount, true AS is_stamp
    FROM stored JOIN owners USING (terminal_id)
    JOIN (SELECT merchant_id, min(new_ref) AS new_ref FROM numbered GROUP BY 1) USING (merchant_id)
    WHERE lodge_ref IS NULL
)
SELECT settle_date, merchant_id, merchant_name, new_ref AS lodge_ref, total_amount,
       count(is_stamp) AS stamped_rows, {total("transaction_amount")} AS stamped_total
FROM numbered LEFT JOIN stamps USING (new_ref) GROUP BY ALL
""")

END_OF_DAY_CLOSE = with_tables(f"""
, {payouts_cte("2024-02-05", "loaded")}
SELECT DATE '2024-02-05' AS settle_date,
       (SELECT count(*) FROM unloaded) AS loaded_rows,
       (SELECT count(*) FROM paid) AS payouts,
       count(paid.lodge_ref) AS stamped_rows,
       {total("transaction_amount", "paid.lodge_ref IS NOT NULL")} AS paid_total,
       count(*) - count(paid.lodge_ref) AS open_rows,
       {total("transaction_amount", "paid.lodge_ref IS NULL")} AS open_total,
       (SELECT count(*) FROM paid) + (
           SELECT count(*) FROM booked JOIN payees USING (merchant_id)
           WHERE booked.settle_date = DATE '2024-02-05') AS bank_details
FROM loaded t LEFT JOIN owners USING (terminal_id) LEFT JOIN paid USING (merchant_id)
WHERE t.lodge_ref IS NULL
""")

SETTLEMENT_REPLAY = with_tables(f"""
, calendar AS (
    SELECT day, CASE WHEN {is_settled("day")} THEN NULL
                     WHEN day = last_day(day) THEN 0 ELSE {MINIMUM} END AS minimum
    FROM (SELECT DATE '2024-01-24' + n::INT AS day FROM range(14) t(n))
), loads AS (
    SELECT DATE '2024-01-24' AS day, terminal_id, transaction_amount
    FROM stored WHERE lodge_ref IS NULL
    UNION ALL
    SELECT day, terminal_id, transaction_amount
    FROM unloaded JOIN calendar ON download_date IS NULL OR download_date <= day
    QUALIFY transaction_nr IS NULL OR day = min(day) OVER (PARTITION BY transaction_nr)
), takings AS (
    SELECT merchant_id, day, sum(transaction_amount) AS amount
    FROM loads JOIN owners USING (terminal_id) GROUP BY ALL
), balances AS (
    SELECT DISTINCT merchant_id, DATE '2024-01-23' AS day, NULL::DECIMAL(18,2) AS balance,
           false AS is_paid
    FROM takings
    UNION ALL
    SELECT b.merchant_id, c.day, list_sum([IF(b.is_paid, NULL, b.balance), t.amount]) AS owed,
           coalesce(owed > c.minimum, false)
    FROM balances b JOIN calendar c ON c.day = b.day + 1
    LEFT JOIN takings t ON t.merchant_id = b.merchant_id AND t.day = c.day
)
SELECT day AS settle_date, merchant_id, last_name AS merchant_name,
       {lodge_ref("day", "day, merchant_id")} AS lodge_ref, balance AS total_amount
FROM balances JOIN payees USING (merchant_id) WHERE is_paid
""")

MINIMUM_WHAT_IF = with_tables(f"""
, takings AS (
    SELECT merchant_id, download_date::DATE AS day, {total("transaction_amount")} AS amount
    FROM stored JOIN owners USING (terminal_id) WHERE download_date IS NOT NULL GROUP BY ALL
), minimums AS (SELECT unnest([0, 7.75, 20, 50, 100])::DECIMAL(18,2) AS minimum),
balances AS (
    SELECT unnest((SELECT list(minimum) FROM minimums)) AS minimum, merchant_id,
           (SELECT min(day) FROM takings) - 1 AS day, 0::DECIMAL(18,2) AS balance, false AS is_paid
    FROM (SELECT DISTINCT merchant_id FROM takings)
    UNION ALL
    SELECT minimum, b.merchant_id, b.day + 1,
           IF(b.is_paid, 0, b.balance) + coalesce(t.amount, 0) AS owed,
           owed > IF(b.day + 1 = last_day(b.day + 1), 0, minimum)
    FROM balances b LEFT JOIN takings t ON t.merchant_id = b.merchant_id AND t.day = b.day + 1
    WHERE b.day < (SELECT max(day) FROM takings)
)
SELECT minimum, count(*) FILTER (is_paid) AS payouts, {total("balance", "is_paid")} AS paid_total,
       {total("balance", "NOT is_paid AND day = (SELECT max(day) FROM takings)")} AS left_total,
       {total("balance", "NOT is_paid AND balance > 0")} AS held_dollar_days
FROM minimums LEFT JOIN balances USING (minimum) GROUP BY minimum
""")

UNSETTLED_TRANSACTIONS = with_tables("SELECT * FROM stored WHERE lodge_ref IS NULL")

MONTH_TO_DATE = with_tables(
    "SELECT * FROM stored WHERE transaction_date >= DATE '2024-01-01'"
)

SETTLEMENT_TOTALS = with_tables(_due_payouts_sql(MINIMUM))
DAILY_MINIMUM = with_tables(_funding_sql(MINIMUM))
EFFECTIVE_MINIMUM = with_tables(_funding_sql("0"))

CARRIED_FORWARD = with_tables(f"""
SELECT merchant_id, last_name AS merchant_name, count(*) AS open_rows,
       {total("transaction_amount")} AS open_total, min(transaction_date) AS oldest_transaction
FROM stored JOIN owners USING (terminal_id) WHERE lodge_ref IS NULL
GROUP BY ALL HAVING open_total <= {MINIMUM} OR {MINIMUM} IS NULL
""")

PENDING_SETTLEMENTS = with_tables(f"""
, owed AS (
    SELECT merchant_id, count(*) AS n, {total("transaction_amount")} AS amount
    FROM stored JOIN registered USING (terminal_id) WHERE lodge_ref IS NULL GROUP BY merchant_id
)
SELECT merchant_id, merchant_name, total_amount, coalesce(n, 0) AS open_rows,
       coalesce(amount, 0) AS open_total, (open_total - total_amount)::DECIMAL(18,2) AS difference
FROM booked LEFT JOIN owed USING (merchant_id) WHERE lodge_ref IS NULL
""")
