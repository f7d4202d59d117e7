"""DuckDB reference SQL for each stream's output after all available data is processed."""

from tillbook.queries.common_sql import MINIMUM, lodge_ref, total, with_tables

STREAM_INGEST = with_tables("""
SELECT *, NULL::VARCHAR AS lodge_ref FROM unloaded WHERE transaction_nr IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_nr
    ORDER BY download_date, terminal_id, card_id, transaction_date, card_old_value,
             transaction_amount, card_new_value, transaction_status, error_code) = 1
""")

STREAM_DAILY_SETTLEMENT = with_tables(f"""
, counted AS (
    SELECT *, download_date::DATE AS day FROM unloaded
    WHERE transaction_nr IS NOT NULL AND download_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_nr ORDER BY download_date, terminal_id, transaction_amount) = 1
), calendar AS (
    SELECT day, row_number() OVER (ORDER BY day) AS step FROM counted GROUP BY day
), takings AS (
    SELECT merchant_id, day, sum(transaction_amount) AS amount
    FROM counted JOIN owners USING (terminal_id) GROUP BY ALL
), balances AS (
    SELECT merchant_id, 0::BIGINT AS step, NULL::DATE AS day,
           {total("transaction_amount", "lodge_ref IS NULL")} AS balance, false AS is_paid
    FROM owners LEFT JOIN stored USING (terminal_id) GROUP BY merchant_id
    UNION ALL
    SELECT b.merchant_id, c.step, c.day,
           IF(b.is_paid, 0, b.balance) + coalesce(t.amount, 0) AS owed,
           coalesce(owed > IF(c.day = last_day(c.day), 0, {MINIMUM}), false)
    FROM balances b JOIN calendar c ON c.step = b.step + 1
    LEFT JOIN takings t ON t.merchant_id = b.merchant_id AND t.day = c.day
)
SELECT day AS settle_date, merchant_id, {lodge_ref("day", "day, merchant_id")} AS lodge_ref,
       balance AS total_amount
FROM balances WHERE is_paid
""")

STREAM_MERCHANT_DAY_TOTALS = with_tables("""
SELECT merchant_id, transaction_date::DATE AS trade_day, count(*) AS row_count,
       sum(transaction_amount)::DECIMAL(18,2) AS day_total
FROM (SELECT DISTINCT transaction_nr, terminal_id, card_id, transaction_date, transaction_amount
      FROM incoming WHERE transaction_date IS NOT NULL)
JOIN owners USING (terminal_id) GROUP BY ALL
""")

STREAM_BALANCE_BREAKS = with_tables("""
SELECT *, lag(card_new_value) OVER (
    PARTITION BY card_id ORDER BY transaction_date, transaction_nr, card_old_value, card_new_value
) AS previous_value
FROM (SELECT DISTINCT card_id, transaction_date, transaction_nr, card_old_value, card_new_value
      FROM incoming
      WHERE card_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_nr IS NOT NULL)
QUALIFY previous_value != -1 AND card_old_value != previous_value
""")

STREAM_ARITHMETIC_ALERTS = with_tables("""
SELECT transaction_nr, card_id, terminal_id, transaction_date,
       (card_new_value - card_old_value + transaction_amount)::DECIMAL(18,2) AS difference,
       merchant_id, last_name AS merchant_name
FROM incoming LEFT JOIN owners USING (terminal_id)
WHERE card_old_value - transaction_amount != card_new_value
""")

STREAM_CARD_BALANCES = with_tables("""
SELECT card_id, card_new_value AS balance, transaction_date AS last_used, transaction_nr AS last_nr
FROM incoming
WHERE card_id IS NOT NULL AND card_new_value != -1
  AND transaction_date <= coalesce(download_date, transaction_date)
QUALIFY row_number() OVER (
    PARTITION BY card_id
    ORDER BY transaction_date DESC, transaction_nr DESC NULLS LAST, card_new_value DESC) = 1
""")

STREAM_TERMINAL_ERRORS = with_tables(f"""
, failures AS (
    SELECT *, transaction_date - lag(transaction_date) OVER (
        PARTITION BY terminal_id ORDER BY transaction_date) AS pause
    FROM incoming
    WHERE transaction_status = 'E' AND terminal_id IS NOT NULL AND transaction_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
        PARTITION BY terminal_id ORDER BY transaction_date) AS episode
    FROM failures
)
SELECT terminal_id, min(transaction_date) AS first_error, max(transaction_date) AS last_error,
       count(*) AS error_rows, {total("transaction_amount")} AS error_total
FROM numbered GROUP BY terminal_id, episode
""")
