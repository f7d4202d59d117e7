"""Shared SQL fragments for the DuckDB reference queries."""

_BASE_CTES = """
WITH RECURSIVE
incoming AS (
    SELECT * REPLACE (
        nullif(terminal_id, '') AS terminal_id, nullif(card_id, '') AS card_id,
        nullif(transaction_status, '') AS transaction_status, nullif(error_code, '') AS error_code)
    FROM feed
),
stored AS (
    SELECT * REPLACE (
        nullif(terminal_id, '') AS terminal_id, nullif(card_id, '') AS card_id,
        nullif(transaction_status, '') AS transaction_status, nullif(error_code, '') AS error_code,
        nullif(lodge_ref, '') AS lodge_ref)
    FROM ledger
),
unloaded AS (SELECT * FROM incoming ANTI JOIN stored USING (transaction_nr)),
loaded AS (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM unloaded),
booked AS (
    SELECT * REPLACE (
        nullif(merchant_name, '') AS merchant_name, nullif(lodge_ref, '') AS lodge_ref)
    FROM settlements
),
registered AS (SELECT nullif(terminal_id, '') AS terminal_id, merchant_id FROM terminals),
payees AS (
    SELECT merchant_id, nullif(last_name, '') AS last_name,
           nullif(account_title, '') AS account_title, nullif(bank_bsb, '') AS bank_bsb,
           nullif(bank_account, '') AS bank_account
    FROM merchants
),
owners AS (SELECT * FROM registered JOIN payees USING (merchant_id))
"""

MINIMUM = "(SELECT parameter_value FROM settle_parameters WHERE parameter_id = 'DMIN')"
LAST_COUNTER = """(
    SELECT coalesce(max(substr(lodge_ref, 9)::BIGINT), 0) FROM booked
    WHERE regexp_full_match(lodge_ref, '[0-9]{15}|[0-9]{18}'))"""


def with_tables(query: str) -> str:
    """Prepend base CTEs that map empty strings to null. `query` may start with `, x AS (...)`."""
    return _BASE_CTES + query


def total(amount: str, condition: str = "true") -> str:
    """Return SQL for a monetary sum that defaults to 0 instead of null."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(18,2)"


def lodge_ref(day: str, order_by: str, width: int = 7) -> str:
    """Return SQL that assigns the next lodgement reference to each row, sorted by `order_by`."""
    counter = f"({LAST_COUNTER} + row_number() OVER (ORDER BY {order_by}))::VARCHAR"
    return f"strftime({day}, '%m%d%Y') || lpad({counter}, {width}, '0')"


def is_settled(day: str) -> str:
    """Return a SQL predicate that checks whether a successful run ended on `day`."""
    return f"EXISTS (SELECT 1 FROM runs WHERE outcome = 'SUCCESS' AND run_end::DATE = {day})"


def payouts_cte(day: str, ledger: str, minimum: str = MINIMUM) -> str:
    """Return the `paid` CTE: the payouts of a run on `day`, empty if it is already settled."""
    return f"""paid AS (
    SELECT DATE '{day}' AS settle_date, merchant_id, last_name AS merchant_name,
           {lodge_ref(f"DATE '{day}'", "merchant_id")} AS lodge_ref,
           {total("transaction_amount")} AS total_amount, count(*) AS stamped_rows
    FROM {ledger} t JOIN owners USING (terminal_id)
    WHERE t.lodge_ref IS NULL AND NOT {is_settled(f"DATE '{day}'")}
    GROUP BY merchant_id, last_name
    HAVING sum(transaction_amount) > {minimum}
)"""
