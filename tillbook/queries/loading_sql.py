"""DuckDB reference SQL for the ingestion and validation queries."""

from tillbook.queries.common_sql import with_tables

NEW_TRANSACTIONS = with_tables("SELECT * FROM unloaded")

INGEST_TRANSACTIONS = with_tables("SELECT * FROM loaded")

INGEST_TRANSACTIONS_CORRECTED = with_tables("""
SELECT *, CASE
    WHEN transaction_nr IS NULL THEN 'no_number'
    WHEN transaction_nr IN (SELECT transaction_nr FROM stored) THEN 'already_loaded'
    WHEN row_number() OVER (
        PARTITION BY transaction_nr
        ORDER BY download_date, terminal_id, card_id, transaction_date, card_old_value,
                 transaction_amount, card_new_value, transaction_status, error_code) = 1
        THEN 'loaded'
    ELSE 'repeat' END AS disposition
FROM incoming
""")

VALIDATE_FEED = with_tables("""
, checked AS (
    SELECT list_filter([
        IF(transaction_nr IS NULL, 'no_number', NULL),
        IF(count(transaction_nr) OVER (PARTITION BY transaction_nr) > 1, 'repeated_number', NULL),
        IF(download_date IS NULL OR terminal_id IS NULL OR card_id IS NULL
           OR transaction_date IS NULL OR card_old_value IS NULL OR transaction_amount IS NULL
           OR card_new_value IS NULL, 'missing_value', NULL),
        IF(length(terminal_id) > 10 OR length(card_id) > 17 OR length(transaction_status) > 1
           OR length(error_code) > 25, 'too_long', NULL),
        IF(terminal_id IS NOT NULL AND terminal_id NOT IN (SELECT terminal_id FROM terminals),
           'unknown_terminal', NULL),
        IF(NOT regexp_full_match(card_id, '[0-9]{17}'), 'bad_card', NULL),
        IF(transaction_date > download_date, 'dated_after_download', NULL)
    ], lambda name: name IS NOT NULL) AS broken
    FROM incoming
)
SELECT rule_name,
       (SELECT count(*) FROM checked
        WHERE list_contains(broken, rule_name) OR rule_name = 'any' AND len(broken) > 0) AS bad_rows
FROM unnest(['no_number', 'repeated_number', 'missing_value', 'too_long', 'unknown_terminal',
             'bad_card', 'dated_after_download', 'any']) t(rule_name)
""")

MERCHANT_DAY_SUMMARY = with_tables("""
SELECT merchant_id, account_title, day_total
FROM (SELECT DISTINCT merchant_id, account_title FROM incoming JOIN owners USING (terminal_id))
LEFT JOIN (
    SELECT merchant_id, sum(transaction_amount)::DECIMAL(18,2) AS day_total
    FROM loaded JOIN owners USING (terminal_id)
    WHERE transaction_date::DATE = DATE '2024-01-22' GROUP BY merchant_id
) USING (merchant_id)
""")
