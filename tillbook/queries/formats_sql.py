"""DuckDB SQL equivalents of the formatting queries."""

from tillbook.queries.common_sql import with_tables

CLASSIC_ACCOUNT = (
    "concat(substr(bank_bsb, 1, 3), '-', substr(bank_bsb, 3, 3), bank_account)"
)
CORRECTED_ACCOUNT = """concat(
    rpad(coalesce(substr(bank_bsb, 1, 3), ''), 3, ' '), '-',
    rpad(coalesce(substr(bank_bsb, 4, 3), ''), 3, ' '), lpad(coalesce(bank_account, ''), 9, ' '))"""
CENTS = "lpad((total_amount::DECIMAL(30,2) * 100)::BIGINT::VARCHAR, 10, '0')"
BANK_FILE_NAME = "'DEMO_DS_' || strftime(settle_date, '%d%m%Y') || '.dat'"
REPORT_FILE_NAME = "'DEMO_DSREP_' || strftime(settle_date, '%d%m%Y') || '.rpt'"


def format_shortest_decimal(amount: str) -> str:
    """Build a SQL expression that formats `amount` as its shortest decimal string."""
    digits = f"rtrim(trim(abs({amount})::VARCHAR, '0'), '.')"
    return f"IF({amount} = 0, '0', IF({amount} < 0, '-', '') || {digits})"


def centred(text: str) -> str:
    """Build a SQL expression that centres `text` on an 80-character line with equal margins."""
    margin = f"repeat(' ', (80 - length({text})) // 2)"
    return f"{margin} || {text} || {margin}"


FORMAT_LODGE_REF = with_tables("""
SELECT settle_date, lodge_ref,
       strftime(settle_date, '%m%d%Y') || substr(lodge_ref, 9) AS expected_ref
FROM booked WHERE settle_date IS NOT NULL AND regexp_full_match(lodge_ref, '[0-9]{15}|[0-9]{18}')
""")

FORMAT_ACCOUNT = with_tables(
    f"""SELECT merchant_id, {CLASSIC_ACCOUNT} AS classic, {CORRECTED_ACCOUNT} AS corrected
        FROM payees"""
)

FORMAT_CENTS = with_tables(
    f"SELECT lodge_ref, total_amount, {CENTS} AS cents_text FROM booked"
)

FORMAT_AMOUNT = with_tables(f"""
SELECT transaction_nr, transaction_amount, {format_shortest_decimal("transaction_amount")} AS amount_text
FROM stored
""")

CENTER_TEXT = with_tables(
    f"SELECT merchant_id, {centred('account_title')} AS heading FROM payees"
)

FORMAT_DATES = with_tables("""
SELECT trade_day, strftime(trade_day, '%m%d%Y') AS lodge_ref_text,
       strftime(trade_day, '%d%m%Y') AS file_name_text,
       strftime(trade_day, '%d%m%y') AS bank_header_text,
       strftime(trade_day, '%d-%b-%Y') AS report_text,
       strftime(trade_day, '%d %b %Y') AS dispatch_text
FROM (SELECT DISTINCT transaction_date::DATE AS trade_day FROM stored) WHERE trade_day IS NOT NULL
""")

OUTPUT_FILE_NAMES = with_tables(f"""
SELECT DISTINCT settle_date, {BANK_FILE_NAME} AS bank_file, {REPORT_FILE_NAME} AS report_file
FROM booked WHERE settle_date IS NOT NULL
""")
