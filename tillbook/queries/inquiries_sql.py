"""DuckDB reference SQL for the card and merchant lookup queries."""

from tillbook.queries.common_sql import total, with_tables

CARD_TRANSACTIONS = with_tables("""
SELECT * FROM stored WHERE card_id = (
    SELECT card_id FROM stored WHERE card_id IS NOT NULL
    GROUP BY card_id ORDER BY count(*) DESC, card_id LIMIT 1)
""")

CARD_HISTORY = with_tables("""
, numbered AS (
    SELECT row_number() OVER (
        ORDER BY card_id, transaction_date, transaction_nr, download_date, terminal_id,
                 card_old_value, transaction_amount, card_new_value, transaction_status,
                 error_code, lodge_ref) AS row_no, *
    FROM stored
)
SELECT row_no, row_number() OVER (PARTITION BY card_id ORDER BY row_no) AS card_row_no,
       * EXCLUDE (row_no)
FROM numbered
""")

DISTINCT_CARDS = with_tables("SELECT DISTINCT card_id FROM stored")

CARD_COUNT = with_tables("SELECT count(DISTINCT card_id) AS card_count FROM stored")

STORED_VALUE_OUTSTANDING = with_tables(f"""
, readings AS (
    SELECT card_new_value, transaction_date::DATE AS from_day,
           lead(transaction_date::DATE, 1, DATE 'infinity') OVER (
               PARTITION BY card_id
               ORDER BY transaction_date, transaction_nr NULLS FIRST, card_new_value) AS until_day
    FROM stored WHERE card_id IS NOT NULL AND transaction_date IS NOT NULL AND card_new_value != -1
)
SELECT trade_day, count(*) AS cards, {total("card_new_value")} AS outstanding
FROM (SELECT DISTINCT from_day AS trade_day FROM readings)
JOIN readings ON trade_day >= from_day AND trade_day < until_day
GROUP BY trade_day
""")

ATTRIBUTE_TO_MERCHANT = with_tables(
    "SELECT stored.*, merchant_id, last_name FROM stored JOIN owners USING (terminal_id)"
)

MERCHANT_TRANSACTIONS = with_tables("""
SELECT stored.* FROM stored JOIN owners USING (terminal_id)
WHERE merchant_id IN (SELECT merchant_id FROM booked WHERE booked.lodge_ref IS NULL)
""")

ACTIVE_MERCHANTS = with_tables(
    "SELECT DISTINCT merchant_id, account_title FROM incoming JOIN owners USING (terminal_id)"
)

MERCHANT_DAY_TOTAL = with_tables("""
, chosen AS (SELECT merchant_id FROM owners GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT (FROM chosen) AS merchant_id, sum(transaction_amount)::DECIMAL(18,2) AS day_total
FROM stored JOIN owners USING (terminal_id)
WHERE owners.merchant_id = (FROM chosen) AND transaction_date::DATE = DATE '2024-01-22'
""")

DAILY_MERCHANT_TOTALS = with_tables("""
SELECT merchant_id, transaction_date::DATE AS trade_day, count(*) AS row_count,
       sum(transaction_amount)::DECIMAL(18,2) AS day_total
FROM stored JOIN owners USING (terminal_id) WHERE transaction_date IS NOT NULL GROUP BY ALL
""")

UNSETTLED_AGEING = with_tables(f"""
SELECT merchant_id,
       {total("transaction_amount", "age BETWEEN 0 AND 7")} AS days_0_7,
       {total("transaction_amount", "age BETWEEN 8 AND 30")} AS days_8_30,
       {total("transaction_amount", "age > 30")} AS days_over_30,
       {total("transaction_amount", "age IS NULL OR age < 0")} AS undated,
       {total("transaction_amount")} AS open_total,
       {total("transaction_amount", "transaction_date < DATE '2024-01-01'")} AS earlier_months
FROM (SELECT *, DATE '2024-01-23' - transaction_date::DATE AS age FROM stored)
JOIN owners USING (terminal_id) WHERE lodge_ref IS NULL GROUP BY merchant_id
""")

MERCHANT_MONTHLY_STATEMENT = with_tables(f"""
, entries AS (
    SELECT merchant_id, transaction_date::DATE AS day, transaction_amount AS taken
    FROM stored JOIN owners USING (terminal_id)
    UNION ALL BY NAME
    SELECT merchant_id, settle_date AS day, total_amount FROM booked JOIN payees USING (merchant_id)
), months AS (
    SELECT merchant_id, date_trunc('month', day)::DATE AS month_start,
           {total("taken")} AS takings, {total("total_amount")} AS paid
    FROM entries WHERE day IS NOT NULL GROUP BY ALL
), closed AS (
    SELECT *, (sum(takings - paid) OVER (PARTITION BY merchant_id ORDER BY month_start)
              )::DECIMAL(18,2) AS closing_balance
    FROM months
)
SELECT merchant_id, month_start,
       lag(closing_balance, 1, 0) OVER (PARTITION BY merchant_id ORDER BY month_start)
           AS opening_balance,
       takings, paid, closing_balance
FROM closed
""")

REMITTANCE_ADVICE = with_tables(f"""
SELECT lodge_ref, terminal_id, transaction_date::DATE AS trade_day, merchant_id,
       count(*) AS row_count,
       {total("transaction_amount", "transaction_amount > 0")} AS purchases,
       {total("transaction_amount", "transaction_amount < 0")} AS refunds,
       {total("transaction_amount")} AS net_amount
FROM stored
JOIN (SELECT lodge_ref, min(merchant_id) AS merchant_id FROM booked GROUP BY 1) USING (lodge_ref)
GROUP BY ALL
""")

SETTLEMENT_DELAY = with_tables("""
, payouts AS (
    SELECT * FROM booked WHERE settle_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lodge_ref ORDER BY settle_date, merchant_id) = 1
), waits AS (
    SELECT merchant_id, count(*) AS row_count,
           list_sort(list((settle_date - transaction_date::DATE)::INT)) AS delays
    FROM stored JOIN payouts USING (lodge_ref) WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT merchant_id, row_count, delays[ceil(row_count * 0.50)::BIGINT] AS median_days,
       delays[ceil(row_count * 0.95)::BIGINT] AS p95_days, delays[row_count] AS max_days
FROM waits
""")
