"""DuckDB SQL equivalents of the queries in `corrections`."""

from tillbook.queries.common_sql import MINIMUM, total, with_tables

SETTLEMENT_HISTORY_AUDIT = with_tables(f"""
, starts AS (
    SELECT min(run_start) AS run_start FROM runs
    WHERE outcome = 'SUCCESS' AND run_start IS NOT NULL GROUP BY run_start::DATE
), turns AS (
    SELECT run_start, row_number() OVER (ORDER BY run_start) AS turn,
           IF(run_start = last_day(run_start), 0, {MINIMUM}) AS minimum
    FROM starts
), earned AS (
    SELECT turn, merchant_id, run_start, minimum,
           {total("transaction_amount", "download_date <= run_start")} AS so_far
    FROM turns, stored JOIN owners USING (terminal_id) GROUP BY ALL
), accounts(turn, merchant_id, paid_before, paid) AS (
    SELECT 0::BIGINT, merchant_id, 0::DECIMAL(18,2), NULL::DECIMAL(18,2) FROM payees
    UNION ALL
    SELECT e.turn, e.merchant_id, IF(so_far - paid_before > minimum, so_far, paid_before),
           IF(so_far - paid_before > minimum, so_far - paid_before, NULL)
    FROM accounts a JOIN earned e ON e.merchant_id = a.merchant_id AND e.turn = a.turn + 1
), expected AS (
    SELECT run_start::DATE AS settle_date, merchant_id, paid
    FROM accounts JOIN turns USING (turn) WHERE paid IS NOT NULL
), actual AS (
    SELECT settle_date, merchant_id, count(*) AS payouts, {total("total_amount")} AS amount
    FROM booked WHERE settle_date IS NOT NULL GROUP BY ALL
)
SELECT settle_date, merchant_id, coalesce(paid, 0) AS expected_total,
       coalesce(payouts, 0) AS booked_rows, coalesce(amount, 0) AS booked_total,
       CASE WHEN payouts IS NULL THEN 'missed' WHEN paid IS NULL THEN 'not_due'
            WHEN paid = amount THEN 'matched' ELSE 'amount_differs' END AS verdict
FROM expected FULL JOIN actual USING (settle_date, merchant_id)
""")

_DEDUPLICATE_CLAUSE = """QUALIFY row_number() OVER (
    PARTITION BY transaction_nr, terminal_id, card_id, transaction_date
    ORDER BY download_date, transaction_amount) = 1"""

MERCHANT_TRUE_UP = with_tables(f"""
, stamped AS (SELECT * FROM stored JOIN owners USING (terminal_id) WHERE lodge_ref IS NOT NULL),
parts AS (
    SELECT merchant_id, total_amount AS paid
    FROM booked SEMI JOIN payees USING (merchant_id) WHERE lodge_ref IS NOT NULL
    UNION ALL BY NAME
    SELECT merchant_id, transaction_amount AS counted FROM stamped
    UNION ALL BY NAME
    SELECT merchant_id, s.transaction_amount AS once,
           IF(f.terminal_id IS NULL, s.transaction_amount, f.transaction_amount) AS owed
    FROM (FROM stamped {_DEDUPLICATE_CLAUSE}) s LEFT JOIN (FROM incoming {_DEDUPLICATE_CLAUSE}) f
      ON s.terminal_id = f.terminal_id AND s.transaction_nr IS NOT DISTINCT FROM f.transaction_nr
     AND s.card_id IS NOT DISTINCT FROM f.card_id
     AND s.transaction_date IS NOT DISTINCT FROM f.transaction_date
)
SELECT merchant_id, {total("paid")} AS paid_total, {total("counted")} AS stamped_total,
       {total("once")} AS once_total, {total("owed")} AS owed_total,
       (owed_total - paid_total)::DECIMAL(18,2) AS adjustment
FROM parts GROUP BY merchant_id
""")

SETTLEMENT_REVERSAL = with_tables("""
, released AS (
    SELECT lodge_ref AS released_ref FROM booked WHERE settle_date = DATE '2024-01-19'
    EXCEPT
    SELECT lodge_ref FROM booked WHERE settle_date IS DISTINCT FROM DATE '2024-01-19'
)
SELECT * REPLACE (IF(released_ref IS NULL, lodge_ref, NULL) AS lodge_ref)
FROM stored LEFT JOIN released ON lodge_ref = released_ref
""")

# Alternate the balance arithmetic and continuity rules per card until no more nulls are filled.
MISSING_VALUE_RECOVERY = with_tables("""
, combinations AS (
    SELECT card_id, transaction_date, transaction_nr, terminal_id, card_old_value,
           transaction_amount, card_new_value, count(lodge_ref) > 0 AS settled
    FROM stored GROUP BY ALL
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        ORDER BY card_id, transaction_date, transaction_nr, terminal_id, card_old_value,
                 transaction_amount, card_new_value) AS place
    FROM combinations
), turns(turn, chain, place, opening, amount, closing) AS (
    SELECT 0, IF(card_id IS NULL OR transaction_date IS NULL, 'row ' || place, 'card ' || card_id),
           place, card_old_value, transaction_amount, nullif(card_new_value, -1)
    FROM numbered
    UNION ALL
    SELECT turn + 1, chain, place, o, a, c FROM (
        SELECT * REPLACE (coalesce(o, lag(c) OVER w) AS o, coalesce(c, lead(o) OVER w) AS c)
        FROM (
            SELECT *, coalesce(opening, closing + amount) AS o,
                   coalesce(amount, opening - closing) AS a,
                   coalesce(closing, opening - amount) AS c
            FROM turns)
        WINDOW w AS (PARTITION BY chain ORDER BY place))
    QUALIFY bool_or((o, a, c) IS DISTINCT FROM (opening, amount, closing)) OVER (PARTITION BY chain)
), filled AS (
    SELECT place, max(opening) AS filled_old, max(amount) AS filled_amount,
           max(closing) AS filled_new
    FROM turns GROUP BY place
)
SELECT n.* EXCLUDE (settled, place), filled_old, filled_amount, filled_new, merchant_id, settled
FROM numbered n JOIN filled USING (place) LEFT JOIN owners USING (terminal_id)
WHERE card_old_value + transaction_amount + nullif(card_new_value, -1) IS NULL
""")
