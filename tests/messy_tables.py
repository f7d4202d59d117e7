"""Generate small random tables with far more data quality issues than production data.

Values are drawn from short lists so that ties, boundary values and nulls occur in every combination.
Transactions are skewed towards one card, one terminal and one duplicated row. All names
and account numbers are synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tillbook.schemas import FEED

_TERMINALS = [f"T{number:09d}" for number in range(14)]
_EDGE_CASE_TERMINALS = [
    None,
    "",
    "t000000001",
    " T000000002 ",
    "T999999999",
    "ß",
    "T0000000001234",
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_CARDS = [
    *(f"{number:017d}" for number in range(12)),
    None,
    "",
    "7",
    f"{3:017d}\n",
    "～",
    "🍵",
]
_BALANCES = [Decimal(text) for text in ("-1", "0", "2.50", "5", "7.50", "10", "40.10")]
_AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.50", "2.50", "2.50", "5", "-2.50", "-0.50", "7.75")
]
_SECONDS = [0, 0, 60, 61, 1800, 3601, 86399]
_NAMES = ["Alder", " padded ", "Café 茶屋 🍵", "X" * 40, "two\nlines", "", None]
_REFS = [
    "123120230000007",
    "010220240000009",
    "123120230000000011",
    "123120230000000012",
    "01022024000001",
    "M10220240000099",
    "010220249999999\n",
    *(f"01032024{number:07d}" for number in range(20, 26)),
]


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Return rows for every input table, keyed by table name."""
    rng = Random(seed)
    feed = _generate_transactions(rng)
    ledger = [
        {**row, "lodge_ref": rng.choice([*_REFS, "orphan", "", *[None] * 8])}
        for row in feed
        if (row["transaction_nr"] or 0) < 100 and rng.random() < 0.9
    ]
    ledger += [{**feed[0], "transaction_nr": -70, "lodge_ref": _REFS[0]}] * 120
    feed += [{**feed[0], "transaction_nr": 2**40, "transaction_status": "E"}] * 200
    rng.shuffle(feed)
    rng.shuffle(ledger)
    return {
        "feed": feed,
        "ledger": ledger,
        "terminals": list(
            zip([*_TERMINALS, "SS"], [1, 1, 1, *range(2, 11), None, 99, 1])
        ),
        "merchants": [
            _generate_merchant(rng, merchant_id) for merchant_id in range(1, 15)
        ],
        "settlements": [_generate_settlement(rng) for _ in range(70)] * 2,
        "runs": _make_runs(),
        "settle_parameters": [
            ("DMIN", "7.75"),
            ("dmin", 1),
            ("DMIN ", 2),
            ("FEE", None),
        ],
        "organisation": [
            (rng.choice(_NAMES), "987654", rng.choice(["000999888", None]))
        ],
        "audit_log": [
            (
                log_id * 3,
                _maybe_null(rng, _generate_log_time(rng)),
                rng.choice(["ok", "", None]),
            )
            for log_id in range(80)
        ],
        "card_reviews": [
            (card, date(2024, 2, 15 + index), index % 2)
            for index, card in enumerate(_CARDS[:9])
        ]
        + [("never used", date(2024, 2, 22), 1)],
    }


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.06 else value


def _generate_transactions(rng: Random) -> list[dict]:
    first_row = [
        1,
        "2024-01-25",
        _TERMINALS[0],
        _CARDS[0],
        "2024-01-24",
        10,
        "2.50",
        5,
        "A",
        None,
    ]
    rows = [dict(zip(FEED.columns, first_row))]
    for _ in range(500):
        day = datetime(2024, 1, 22) + timedelta(
            days=rng.choice([-31, -30, -7, -6, *range(16)])
        )
        transaction_time = day + timedelta(seconds=rng.choice(_SECONDS))
        opening_balance = rng.choice(_BALANCES)
        amount = rng.choice(_AMOUNTS * 5 + [Decimal(1200)])
        row = [
            rng.randrange(-5, 260),
            day
            + timedelta(
                days=rng.choice([0, 1, 1, 1, 2, 9]), hours=rng.choice([0, 0, 3])
            ),
            rng.choice([_TERMINALS[0]] * 10 + _TERMINALS + _EDGE_CASE_TERMINALS),
            rng.choice([_CARDS[0]] * 9 + _CARDS),
            rng.choice(
                [transaction_time] * 30
                + [datetime(2001, 1, 1), datetime(2024, 10, 6, 2, 30)]
            ),
            opening_balance,
            amount,
            rng.choice([opening_balance - amount] * 2 + [rng.choice(_BALANCES)]),
            rng.choice(["A", "A", "E", "E", "e", "", "EE"]),
            rng.choice([None, None, "", "TIMEOUT", "🍵" * 120]),
        ]
        rows.append(
            {
                column: _maybe_null(rng, value)
                for column, value in zip(FEED.columns, row)
            }
        )
        if rng.random() < 0.25:
            changed_column = rng.choice(FEED.columns)
            rows.append({**rows[-1], changed_column: rng.choice(rows)[changed_column]})
    return rows


def _generate_merchant(rng: Random, merchant_id: int) -> tuple:
    return (
        merchant_id,
        rng.choice(_NAMES),
        rng.choice(_NAMES),
        rng.choice(["123456"] * 5 + ["12", "123-456", "١٢٣٤٥٦", "", None]),
        rng.choice(["000111222"] * 4 + ["42", "0001112223", "00011122\r", "", None]),
    )


def _generate_settlement(rng: Random) -> tuple:
    return (
        rng.choice(
            ["2023-12-31", "2023-12-31", "2024-01-02", "2024-01-03", "2024-02-05", None]
        ),
        rng.choice([1, 1, 1, *range(1, 15), 99]),
        rng.choice(_NAMES),
        rng.choice([*_REFS, "unused", "", None, None]),
        rng.choice(["12.50", "100", "0.50", "-0.50", "0", "1234.56"]),
    )


def _make_runs() -> list[tuple]:
    return [
        (0, "2024-01-17 08:00", "2024-01-17 08:00", None, None),
        (2, "2024-01-18 23:00", "2024-01-19 01:00", "success", ""),
        (3, "2024-01-20 18:00", None, "FAIL", "No end recorded"),
        (7, "2024-01-26 23:00", "2024-01-27 01:00", "SUCCESS", "Paid"),
        (5, "2024-01-26 23:00", None, "", None),
        (6, "2024-01-28 01:00", None, "SUCCESS", None),
    ]


def _generate_log_time(rng: Random) -> datetime:
    day = rng.choice([1, 17, 18, 19, 20, 23, 26, 27, 28, 31])
    return datetime(2024, 1, day, rng.choice([0, 1, 8, 18, 23]))
