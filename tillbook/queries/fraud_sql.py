"""DuckDB SQL equivalents of the fraud queries."""

from tillbook.queries.common_sql import total, with_tables

_ORDER = "transaction_date, transaction_nr, card_old_value, transaction_amount, card_new_value"
_DETAILS = "transaction_nr, card_id, transaction_date, card_old_value, transaction_amount, card_new_value"
_BALANCE_GAP = "(card_old_value - previous)::DECIMAL(18,2)"
_ARITHMETIC_DIFFERENCE = (
    "(card_new_value - (card_old_value - transaction_amount))::DECIMAL(18,2)"
)


def _with_previous_balance(ledger: str, order_by: str = _ORDER) -> str:
    return f"""(
    SELECT *, lag(card_new_value) OVER (PARTITION BY card_id ORDER BY {order_by}) AS previous
    FROM {ledger} WHERE card_id IS NOT NULL)"""


def _findings_sql(ledger: str) -> str:
    return f"""
    SELECT 'account' AS finding, {_DETAILS} FROM {_with_previous_balance(ledger)}
    WHERE previous != -1 AND {_BALANCE_GAP} != 0
    UNION ALL
    SELECT 'transaction', {_DETAILS} FROM {_with_previous_balance(ledger)} WHERE previous != -1 AND {_ARITHMETIC_DIFFERENCE} != 0
    """


FRAUD_REPORT = with_tables(_findings_sql("stored"))

FRAUD_REPORT_CORRECTED = with_tables(f"""
SELECT 'account' AS finding, {_DETAILS}, {_BALANCE_GAP} AS difference
FROM {_with_previous_balance("stored")} WHERE difference != 0
UNION ALL
SELECT 'transaction', {_DETAILS}, {_ARITHMETIC_DIFFERENCE} AS difference FROM stored WHERE difference != 0
""")

FRAUD_REPORT_INCREMENTAL = with_tables(f"""
SELECT finding, card_id, transaction_nr,
       count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after
FROM (SELECT *, false AS is_after FROM ({_findings_sql("stored")})
      UNION ALL SELECT *, true FROM ({_findings_sql("loaded")}))
GROUP BY ALL HAVING count_before != count_after
""")

BALANCE_DISCONTINUITIES = with_tables(f"""
SELECT {_DETAILS}, {_BALANCE_GAP} AS difference FROM {_with_previous_balance("stored")}
WHERE previous != -1 AND difference != 0
""")

ARITHMETIC_MISMATCHES = with_tables(f"""
SELECT {_DETAILS}, {_ARITHMETIC_DIFFERENCE} AS difference FROM {_with_previous_balance("stored")}
WHERE previous != -1 AND difference != 0
""")

ENRICH_ANOMALIES = with_tables("""
SELECT * REPLACE (
    NULL::TIMESTAMP AS download_date, NULL::VARCHAR AS terminal_id,
    NULL::VARCHAR AS transaction_status, NULL::VARCHAR AS error_code, NULL::VARCHAR AS lodge_ref)
FROM stored
WHERE transaction_nr IN (SELECT transaction_nr FROM incoming WHERE transaction_status = 'E')
""")

FLAGGED_PAYOUT_EXPOSURE = with_tables(f"""
, judged AS (
    SELECT *, previous != -1 AND ({_BALANCE_GAP} != 0 OR {_ARITHMETIC_DIFFERENCE} != 0) AS flagged,
           transaction_status = 'E' AS failed
    FROM (FROM {_with_previous_balance("stored", f"{_ORDER}, lodge_ref")}
          UNION ALL BY NAME FROM stored WHERE card_id IS NULL)
)
SELECT lodge_ref, {total("transaction_amount")} AS paid_total,
       count(*) FILTER (flagged) AS flagged_rows,
       {total("transaction_amount", "flagged")} AS flagged_total,
       count(*) FILTER (failed) AS failed_rows,
       {total("transaction_amount", "failed")} AS failed_total
FROM judged WHERE lodge_ref IS NOT NULL GROUP BY lodge_ref HAVING flagged_rows + failed_rows > 0
""")

CARD_BREAK_SUMMARY = with_tables(f"""
, jumps AS (
    SELECT *, IF(previous != -1, {_BALANCE_GAP}, NULL) AS jump
    FROM {_with_previous_balance(f"(SELECT DISTINCT {_DETAILS} FROM stored)")}
)
SELECT card_id, count(*) AS row_count,
       count(*) FILTER (jump > 0) AS rises, {total("jump", "jump > 0")} AS rise_total,
       count(*) FILTER (jump < 0) AS drops, {total("jump", "jump < 0")} AS drop_total,
       min(transaction_date) FILTER (jump != 0) AS first_break
FROM jumps GROUP BY card_id HAVING bool_or(jump != 0)
""")

TERMINAL_BREAK_RATES = with_tables(f"""
, tested AS (
    SELECT terminal_id, card_id, {_ARITHMETIC_DIFFERENCE} AS excess FROM stored
    WHERE terminal_id IS NOT NULL AND excess IS NOT NULL AND card_new_value != -1
)
SELECT terminal_id, merchant_id, count(*) AS tested_rows,
       count(*) FILTER (excess != 0) AS mismatches, mismatches / tested_rows AS mismatch_rate,
       {total("excess")} AS excess_total,
       count(DISTINCT card_id) FILTER (excess != 0) AS cards_affected
FROM tested LEFT JOIN registered USING (terminal_id)
GROUP BY terminal_id, merchant_id HAVING mismatches > 0
""")

DOUBLE_CHARGES = with_tables("""
, charges AS (
    SELECT DISTINCT card_id, terminal_id, transaction_amount, transaction_date, transaction_nr
    FROM stored WHERE transaction_amount > 0
)
SELECT *, lag(transaction_nr) OVER w AS previous_nr, lag(transaction_date) OVER w AS previous_date
FROM charges WHERE COLUMNS(*) IS NOT NULL
WINDOW w AS (
    PARTITION BY card_id, terminal_id, transaction_amount ORDER BY transaction_date, transaction_nr)
QUALIFY previous_nr != transaction_nr AND transaction_date - previous_date <= INTERVAL 60 SECOND
""")

UNBACKED_REFUNDS = with_tables("""
, trade AS (
    SELECT DISTINCT card_id, merchant_id, transaction_date, transaction_nr, transaction_amount
    FROM stored JOIN owners USING (terminal_id)
), summed AS (
    SELECT *, sum(transaction_amount) OVER (
        PARTITION BY card_id, merchant_id
        ORDER BY transaction_date, transaction_nr, transaction_amount) AS net
    FROM trade WHERE COLUMNS(*) IS NOT NULL
), short AS (
    SELECT * EXCLUDE (net), least(0, min(net) OVER (
        PARTITION BY card_id, merchant_id
        ORDER BY transaction_date, transaction_nr, transaction_amount
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - net AS gap
    FROM summed
)
SELECT * EXCLUDE (gap), (-transaction_amount - gap)::DECIMAL(18,2) AS backed,
       gap::DECIMAL(18,2) AS unbacked
FROM short WHERE gap > 0
""")

CARD_BLOCK_LIST = with_tables("""
, seen AS (
    SELECT * FROM (FROM stored UNION ALL BY NAME FROM incoming) WHERE card_id IS NOT NULL
), evidence AS (
    SELECT DISTINCT card_id, terminal_id, download_date FROM seen
    WHERE card_new_value != -1 AND card_new_value > card_old_value - transaction_amount
), detected AS (
    SELECT a.card_id, min(a.download_date) AS detected_at
    FROM evidence a JOIN evidence b ON a.card_id = b.card_id
    WHERE a.terminal_id != b.terminal_id AND a.download_date >= b.download_date
    GROUP BY ALL
), listed AS (
    SELECT card_id, IF(is_fraud = 1, 'confirmed', 'suspected') AS reason,
           least(detected_at, IF(is_fraud = 1, reviewed_on::TIMESTAMP, NULL)) AS listed_at
    FROM detected FULL JOIN (FROM card_reviews WHERE card_id != '') USING (card_id)
    WHERE is_fraud = 1 OR (detected_at IS NOT NULL AND is_fraud IS DISTINCT FROM 0)
), sales AS (
    SELECT card_id, transaction_date, min(transaction_amount) AS amount
    FROM seen WHERE transaction_amount > 0
    GROUP BY card_id, transaction_nr, terminal_id, transaction_date
)
SELECT l.*, count(amount) AS later_sales, coalesce(sum(amount), 0)::DECIMAL(18,2) AS later_total
FROM listed l LEFT JOIN sales s ON l.card_id = s.card_id AND transaction_date > listed_at
GROUP BY ALL
""")
