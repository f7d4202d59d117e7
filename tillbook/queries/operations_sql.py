"""DuckDB reference SQL for the job run, audit log and table maintenance queries."""

from tillbook.queries.common_sql import LAST_COUNTER, total, with_tables

SCAN_TABLE = with_tables("SELECT * FROM incoming")

RESET_TABLES = with_tables(f"""
SELECT table_name, rows_before, 0::BIGINT AS rows_after, column_count, next_counter
FROM (VALUES
    ('ledger', (SELECT count(*) FROM ledger), 11, NULL),
    ('settlements', (SELECT count(*) FROM settlements), 5, {LAST_COUNTER} + 1),
    ('runs', (SELECT count(*) FROM runs), 5, (SELECT coalesce(max(run_id), 0) + 1 FROM runs)),
    ('audit_log', (SELECT count(*) FROM audit_log), 3,
     (SELECT coalesce(max(log_id), 0) + 1 FROM audit_log)),
    ('abnormal_accounts', 0, 11, NULL),
    ('abnormal_transactions', 0, 11, NULL)
) t(table_name, rows_before, column_count, next_counter)
""")

LEDGER_ARCHIVE = with_tables(f"""
SELECT CASE WHEN lodge_ref IS NULL THEN 'open' WHEN settle_date IS NULL THEN 'orphan'
            ELSE 'settled' END AS area,
       settle_date, count(*) AS row_count, count(DISTINCT lodge_ref) AS lodgements,
       {total("transaction_amount")} AS total_amount
FROM stored
LEFT JOIN (SELECT lodge_ref, min(settle_date) AS settle_date FROM booked GROUP BY 1)
    USING (lodge_ref)
GROUP BY ALL
""")

SUCCESSFUL_RUNS_ON = f"""
SELECT DATE '2024-01-19' AS settle_date, count(*) AS payouts,
       {total("total_amount")} AS total_amount,
       (SELECT count(*) FROM runs WHERE outcome = 'SUCCESS' AND run_end::DATE = DATE '2024-01-19')
           AS successful_runs
FROM settlements WHERE settlements.settle_date = DATE '2024-01-19'
"""

LATEST_RUN = """
SELECT max(run_id) AS last_run_id, max(run_end) AS last_run_end,
       (SELECT count(*) FROM feed
        WHERE download_date > (SELECT coalesce(max(run_end), '-infinity') FROM runs)) AS rows_since
FROM runs
"""

RUN_CALENDAR = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(run_start)::DATE, max(run_start)::DATE, INTERVAL 1 DAY))::DATE
        AS run_day
    FROM runs
)
SELECT run_day,
       (SELECT count(*) FROM runs WHERE run_start::DATE = run_day) AS attempts,
       (SELECT count(*) FROM runs WHERE run_start::DATE = run_day AND run_end IS NULL)
           AS unfinished,
       (SELECT count(*) FROM runs WHERE run_end::DATE = run_day AND outcome = 'SUCCESS')
           AS successes,
       (SELECT count(*) FROM settlements WHERE settle_date = run_day) AS payouts,
       (SELECT {total("total_amount")} FROM settlements WHERE settle_date = run_day) AS paid_total,
       (SELECT count(*) FROM ledger WHERE download_date::DATE = run_day) AS downloaded_rows
FROM calendar
"""

AUDIT_LOG_BY_RUN = """
WITH candidates AS (
    SELECT * FROM audit_log LEFT JOIN runs ON run_start <= log_date
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY run_start DESC, run_id DESC) = 1
)
SELECT log_id, log_date, message, IF(run_end < log_date, NULL, run_id) AS run_id,
       IF(run_end < log_date, NULL, outcome) AS outcome
FROM candidates
"""
