"""DuckDB SQL equivalents of the reconciliation and audit queries."""

from tillbook.queries.common_sql import MINIMUM, total, with_tables

LODGEMENT_TOTAL = with_tables("""
SELECT lodge_ref, count(*) AS ledger_rows, sum(transaction_amount)::DECIMAL(18,2) AS ledger_total
FROM stored WHERE lodge_ref IS NOT NULL GROUP BY lodge_ref
""")

LODGEMENT_RECONCILIATION = with_tables(f"""
SELECT lodge_ref,
       count(*) FILTER (is_payout) AS settlement_rows, {total("total_amount")} AS settled_total,
       count(*) FILTER (NOT is_payout) AS ledger_rows,
       {total("transaction_amount")} AS ledger_total,
       (settled_total - ledger_total)::DECIMAL(18,2) AS difference,
       CASE WHEN settlement_rows = 0 THEN 'no_settlement'
            WHEN ledger_rows = 0 THEN 'no_transactions'
            WHEN settlement_rows > 1 THEN 'repeated'
            WHEN difference != 0 THEN 'amount_differs' ELSE 'matched' END AS verdict
FROM (SELECT *, true AS is_payout FROM booked
      UNION ALL BY NAME SELECT *, false AS is_payout FROM stored)
WHERE lodge_ref IS NOT NULL GROUP BY lodge_ref
""")

LEDGER_BALANCE_PROOF = with_tables(f"""
, sorted AS (
    SELECT transaction_amount, true AS is_row, CASE
        WHEN lodge_ref IS NOT NULL THEN 'settled'
        WHEN registered.terminal_id IS NULL THEN 'no_terminal'
        WHEN payees.merchant_id IS NULL THEN 'no_merchant'
        WHEN sum(transaction_amount) FILTER (lodge_ref IS NULL) OVER (PARTITION BY merchant_id)
             > {MINIMUM} THEN 'due'
        ELSE 'carried' END AS bucket
    FROM stored LEFT JOIN registered USING (terminal_id) LEFT JOIN payees USING (merchant_id)
)
SELECT bucket, count(is_row) AS row_count, {total("transaction_amount")} AS total_amount
FROM unnest(['settled', 'no_terminal', 'no_merchant', 'due', 'carried']) t(bucket)
LEFT JOIN sorted USING (bucket) GROUP BY bucket
""")

_NORMALIZED_TERMINAL_ID = "translate(trim(terminal_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

UNATTRIBUTED_TAKINGS = with_tables(f"""
, lost AS (
    SELECT loaded.terminal_id, CASE
               WHEN loaded.terminal_id IS NULL THEN 'no_terminal_id'
               WHEN registered.terminal_id IS NULL THEN 'unknown_terminal'
               WHEN registered.merchant_id IS NULL THEN 'unassigned_terminal'
               ELSE 'unknown_merchant' END AS reason,
           count(*) AS row_count, {total("transaction_amount")} AS total_amount
    FROM loaded LEFT JOIN registered USING (terminal_id) LEFT JOIN payees USING (merchant_id)
    WHERE lodge_ref IS NULL AND payees.merchant_id IS NULL GROUP BY ALL
), spellings AS (
    SELECT {_NORMALIZED_TERMINAL_ID} AS tidy_id, min(terminal_id) AS likely_terminal FROM registered GROUP BY 1
)
SELECT lost.*, likely_terminal
FROM lost LEFT JOIN spellings ON reason = 'unknown_terminal' AND tidy_id = {_NORMALIZED_TERMINAL_ID}
""")

FEED_LEDGER_DRIFT = with_tables("""
, amended AS (
    SELECT * EXCLUDE (download_date) FROM incoming
    EXCEPT SELECT * EXCLUDE (download_date, lodge_ref) FROM stored
), in_feed AS (
    SELECT transaction_nr, count(*) AS n, max(transaction_amount) AS amount FROM incoming GROUP BY 1
), in_ledger AS (
    SELECT transaction_nr, count(*) AS n, max(transaction_amount) AS amount FROM stored GROUP BY 1
)
SELECT transaction_nr,
       CASE WHEN l.n IS NULL THEN 'not_loaded' WHEN f.n IS NULL THEN 'not_in_feed'
            ELSE 'amended' END AS drift,
       coalesce(f.n, 0) AS feed_rows, coalesce(l.n, 0) AS ledger_rows,
       f.amount AS feed_amount, l.amount AS ledger_amount
FROM in_feed f FULL JOIN in_ledger l USING (transaction_nr)
WHERE transaction_nr IS NOT NULL
  AND (f.n IS NULL OR l.n IS NULL OR transaction_nr IN (SELECT transaction_nr FROM amended))
""")

DUPLICATE_PAYMENTS = with_tables(f"""
SELECT transaction_nr, terminal_id, card_id, transaction_date, count(*) AS paid_rows,
       count(DISTINCT lodge_ref) AS lodgements, {total("transaction_amount")} AS paid_total,
       (paid_total - first(coalesce(transaction_amount, 0)
                           ORDER BY download_date, transaction_amount))::DECIMAL(18,2) AS overpaid
FROM stored WHERE lodge_ref IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING paid_rows > 1
""")

TRANSACTION_NUMBER_GAPS = with_tables("""
SELECT lag(transaction_nr) OVER (ORDER BY transaction_nr) + 1 AS gap_start,
       transaction_nr - 1 AS gap_end, gap_end - gap_start + 1 AS missing_count
FROM (SELECT transaction_nr FROM incoming UNION SELECT transaction_nr FROM stored)
QUALIFY missing_count > 0
""")

LODGE_REF_AUDIT = with_tables(f"""
, refs AS (
    SELECT lodge_ref, count(*) AS settlement_rows, {total("total_amount")} AS total_amount,
           regexp_full_match(lodge_ref, '[0-9]{{15}}|[0-9]{{18}}') AS well_formed,
           bool_or(strftime(settle_date, '%m%d%Y') IS DISTINCT FROM left(lodge_ref, 8)) AS misdated,
           count(*) OVER (PARTITION BY left(lodge_ref, 15)) AS alike
    FROM booked WHERE lodge_ref IS NOT NULL GROUP BY lodge_ref
), problems AS (
    SELECT lodge_ref, unnest([
               IF(NOT well_formed, 'malformed', NULL),
               IF(well_formed AND misdated, 'wrong_day', NULL),
               IF(settlement_rows > 1, 'repeated', NULL),
               IF(length(lodge_ref) > 15, 'cut', NULL),
               IF(alike > 1, 'clash', NULL)]) AS problem,
           settlement_rows, total_amount
    FROM refs
)
SELECT * FROM problems WHERE problem IS NOT NULL
""")

MERCHANT_BANK_DETAILS_CHECK = with_tables(f"""
, problems AS (
    SELECT merchant_id, unnest([
        IF(regexp_full_match(bank_bsb, '[0-9]{{6}}'), NULL, 'bad_bsb'),
        IF(regexp_full_match(bank_account, '[0-9]{{9}}'), NULL, 'bad_account'),
        IF(account_title IS NULL, 'no_title', NULL),
        IF(length(account_title) > 32, 'long_title', NULL),
        IF(NOT regexp_full_match(account_title, '[ -~]*'), 'odd_title', NULL),
        IF(count(bank_bsb || bank_account) OVER (PARTITION BY bank_bsb, bank_account) > 1,
           'shared_account', NULL)]) AS problem
    FROM payees
)
SELECT merchant_id, problem, count(lodge_ref) AS payouts,
       {total("total_amount", "lodge_ref IS NOT NULL")} AS paid_total
FROM problems LEFT JOIN booked USING (merchant_id) WHERE problem IS NOT NULL GROUP BY ALL
""")

TERMINAL_DOWNLOAD_HEALTH = with_tables("""
SELECT registered.terminal_id, merchant_id, count(incoming.terminal_id) AS row_count,
       count(*) FILTER (download_date::DATE - transaction_date::DATE >= 2) AS late_rows,
       count(*) FILTER (download_date < transaction_date) AS early_rows,
       max(download_date) AS last_download,
       last_download IS NULL OR last_download < DATE '2024-01-29' AS silent
FROM registered LEFT JOIN incoming USING (terminal_id) GROUP BY 1, 2
""")

AUDIT_SAMPLE = with_tables("""
SELECT (sum(transaction_amount) OVER (
           ORDER BY lodge_ref, transaction_nr, transaction_amount ROWS UNBOUNDED PRECEDING)
       )::DECIMAL(18,2) AS running_total,
       lodge_ref, transaction_nr, transaction_amount,
       floor(running_total)::BIGINT // 500
           - floor(running_total - transaction_amount)::BIGINT // 500 AS points
FROM stored WHERE lodge_ref IS NOT NULL AND transaction_amount > 0 QUALIFY points > 0
""")
