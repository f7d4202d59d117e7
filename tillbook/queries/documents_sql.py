"""DuckDB SQL equivalents of the document queries."""

from tillbook.queries.common_sql import total, with_tables
from tillbook.queries.formats_sql import (
    BANK_FILE_NAME,
    CENTS,
    CLASSIC_ACCOUNT,
    CORRECTED_ACCOUNT,
    REPORT_FILE_NAME,
    centred,
    format_shortest_decimal,
)

_AMOUNT = format_shortest_decimal("total_amount")
_BANK_HEADER = """concat(
    '0', repeat(' ', 17), '01WBC', repeat(' ', 7), rpad('S/CARD BUS PAYMENTS', 26, ' '), '038759',
    rpad('INVOICES', 12, ' '), strftime(settle_date, '%d%m%y'))"""
_TRACE = "concat('032-797   001005', rpad('SMARTCARD TRANS', 18, ' '), '00000000')"

_EVERY_DAY = "SELECT DISTINCT settle_date FROM booked WHERE settle_date IS NOT NULL"
_REPORT_DAY = "SELECT DATE '2023-12-31' AS settle_date"


def _with_sections(days_sql: str, query: str, fits: str = "true") -> str:
    """Prepend CTEs for each bank file and report section to `query`.

    `days_sql` selects the settlement dates, and `fits` is a SQL predicate that filters the payouts.
    """
    return with_tables(f"""
, days AS ({days_sql}),
listed AS (
    SELECT *, row_number() OVER (
        PARTITION BY settle_date ORDER BY merchant_id, lodge_ref, total_amount) AS place
    FROM days JOIN booked USING (settle_date) JOIN payees USING (merchant_id) WHERE {fits}
), totals AS (
    SELECT settle_date, count(place) AS payouts, {total("total_amount")} AS total_amount
    FROM days LEFT JOIN listed USING (settle_date) GROUP BY settle_date
), bank_header AS (SELECT settle_date, 1::BIGINT AS line_no, {_BANK_HEADER} AS line FROM days),
bank_details AS (
    SELECT settle_date, place + 1 AS line_no,
           concat('1', {CLASSIC_ACCOUNT}, ' 13', {CENTS}, rpad(account_title, 32, ' '), 'F  ',
                  rpad(lodge_ref, 15, ' '), {_TRACE}) AS line
    FROM listed
), bank_trailer AS (
    SELECT settle_date, payouts + 2 AS line_no,
           concat('7999-999', repeat(' ', 12), '0000000000', repeat(lpad({_AMOUNT}, 10, '0'), 2),
                  repeat(' ', 24), lpad(payouts::VARCHAR, 6, '0')) AS line
    FROM totals
), bank_lines AS (FROM bank_header UNION ALL FROM bank_details UNION ALL FROM bank_trailer),
report_header AS (
    SELECT settle_date, unnest(range(1, 6)) AS line_no, unnest([
        {centred("'MERCHANT PAYOUTS REPORT'")},
        {centred("'DAILY DESKBANK SUMMARY'")},
        'Date ' || strftime(settle_date, '%d-%b-%Y'),
        printf('%-14s%-31s%-18s%11s%10s',
               'Merchant ID', 'Merchant Name', 'Account Number', 'Debit', 'Credit'),
        concat_ws(' ', repeat('-', 13), repeat('-', 30), repeat('-', 17), repeat('-', 10),
                  repeat('-', 10))]) AS line
    FROM days
), report_credits AS (
    SELECT settle_date, place + 5 AS line_no,
           concat(rpad(merchant_id::VARCHAR, 13, ' '), ' ', rpad(last_name, 31, ' '), ' ',
                  rpad({CLASSIC_ACCOUNT}, 16, ' '), repeat(' ', 11), lpad({_AMOUNT}, 10, ' ')
           ) AS line
    FROM listed
), report_totals AS (
    SELECT settle_date, unnest(range(payouts + 6, payouts + 9)) AS line_no, unnest([
        concat(repeat(' ', 14),
               (SELECT concat(rpad(nullif(account_title, ''), 31, ' '), ' ',
                              rpad({CLASSIC_ACCOUNT}, 16, ' ')) FROM organisation),
               lpad({_AMOUNT}, 11, ' '), repeat(' ', 10)),
        concat(repeat(' ', 62), '----------  ---------'),
        concat(rpad('BALANCE TOTAL', 62, ' '), lpad({_AMOUNT}, 11, ' '), lpad({_AMOUNT}, 10, ' '))
    ]) AS line
    FROM totals
), report_footer AS (
    SELECT settle_date, unnest(range(payouts + 9, payouts + 13)) AS line_no, unnest([
        'Deskbank file name : ' || {REPORT_FILE_NAME},
        rpad('Dispatch Date', 19, ' ') || ': 23 Jan 2024',
        '',
        {centred("'*****  End of Report  *****'")}]) AS line
    FROM totals
), report_body AS (FROM report_credits UNION ALL FROM report_totals),
report_frame AS (FROM report_header UNION ALL FROM report_footer)
{query}
""")


_SANITIZED_LINE = "translate(line, chr(13) || chr(10), '  ') AS line"

DESKBANK_FILE = _with_sections(_REPORT_DAY, "SELECT line_no, line FROM bank_lines")

DESKBANK_FILE_CORRECTED = _with_sections(
    _REPORT_DAY,
    f"""
    SELECT line_no, line FROM bank_header
    UNION ALL
    SELECT place + 1,
           concat('1', {CORRECTED_ACCOUNT}, ' 50', {CENTS},
                  rpad(coalesce(account_title, ''), 32, ' '), 'F  ',
                  rpad(coalesce(lodge_ref, ''), 15, ' '), {_TRACE})
    FROM listed
    UNION ALL
    SELECT payouts + 2,
           concat('7999-999', repeat(' ', 12), '0000000000', {CENTS}, {CENTS}, repeat(' ', 24),
                  lpad(payouts::VARCHAR, 6, '0'))
    FROM totals
    """,
    fits="""coalesce(length(lodge_ref), 0) <= 15 AND coalesce(length(bank_account), 0) <= 9
            AND total_amount BETWEEN 0 AND 99999999.99""",
)

DAILY_BANKING_SUMMARY = _with_sections(
    _REPORT_DAY, "SELECT line_no, line FROM report_body"
)

BANKING_FILES_BACKFILL = with_tables(f"""
SELECT settle_date, {BANK_FILE_NAME} AS bank_file, {REPORT_FILE_NAME} AS report_file,
       count(payees.merchant_id) AS payouts,
       {total("total_amount", "payees.merchant_id IS NOT NULL")} AS total_amount,
       count(*) - count(payees.merchant_id) AS dropped
FROM booked LEFT JOIN payees USING (merchant_id)
WHERE settle_date IS NOT NULL GROUP BY settle_date
""")

DESKBANK_FILE_VERIFY = _with_sections(
    _EVERY_DAY,
    f"""
    , amounts AS (
        SELECT settle_date,
               nullif(regexp_extract(substr(line, 18, 13), '^ 13([0-9]{{10}})', 1), '')::BIGINT
               * 0.01 AS amount
        FROM (SELECT settle_date, {_SANITIZED_LINE} FROM bank_details)
    )
    SELECT settle_date, count(*) AS detail_lines, count(amount) AS readable_lines,
           {total("amount")} AS read_total, total_amount AS booked_total,
           detail_lines = readable_lines AND read_total = booked_total AS balanced
    FROM amounts JOIN totals USING (settle_date) GROUP BY settle_date, total_amount
    """,
)

WRITE_DESKBANK_FILE = _with_sections(
    _EVERY_DAY,
    f"SELECT {BANK_FILE_NAME} AS file_name, {_SANITIZED_LINE} FROM bank_lines",
)

WRITE_SUMMARY_REPORT = _with_sections(
    _EVERY_DAY,
    f"""SELECT {REPORT_FILE_NAME} AS file_name, {_SANITIZED_LINE}
        FROM (FROM report_frame UNION ALL FROM report_body)""",
)

SETTLEMENTS_ON = with_tables(
    "SELECT * FROM booked WHERE settle_date = DATE '2023-12-31'"
)

PAYOUT_DETAILS = with_tables(f"""
SELECT settle_date, merchant_id, lodge_ref, total_amount, last_name, account_title,
       {CLASSIC_ACCOUNT} AS account, merchant_name IS DISTINCT FROM last_name AS name_changed
FROM booked JOIN payees USING (merchant_id) WHERE settle_date IS NOT NULL
""")

ORGANISATION_ACCOUNT = _with_sections(
    _EVERY_DAY,
    f"""SELECT settle_date, (SELECT nullif(account_title, '') FROM organisation) AS account_title,
               (SELECT {CLASSIC_ACCOUNT} FROM organisation) AS account, total_amount
        FROM totals""",
)

CONTROL_TOTALS = _with_sections(_EVERY_DAY, "SELECT * FROM totals")
DESKBANK_HEADER = _with_sections(_EVERY_DAY, "SELECT * FROM bank_header")
DESKBANK_DETAILS = _with_sections(_EVERY_DAY, "SELECT * FROM bank_details")
DESKBANK_TRAILER = _with_sections(_EVERY_DAY, "SELECT * FROM bank_trailer")
REPORT_HEADER = _with_sections(_EVERY_DAY, "SELECT * FROM report_header")
REPORT_MERCHANT_LINES = _with_sections(_EVERY_DAY, "SELECT * FROM report_credits")
REPORT_TOTALS = _with_sections(_EVERY_DAY, "SELECT * FROM report_totals")
REPORT_FOOTER = _with_sections(_EVERY_DAY, "SELECT * FROM report_footer")
REPORT_HEADER_FOOTER = _with_sections(_EVERY_DAY, "SELECT * FROM report_frame")
