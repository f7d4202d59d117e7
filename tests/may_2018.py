"""Three days of transaction data, small enough to verify by hand. Names and accounts are synthetic."""

MERCHANTS = [
    (1, "Alder", "ALDER KIOSK", "123456", "000111222"),
    (2, "Birch", "BIRCH CAFE", "654321", "000333444"),
    (3, "Cedar", "CEDAR NEWS", "111222", "000555666"),
    (4, "Dunn", "DUNN BOOKS", "333444", "000777888"),
]

MASTER_DATA = {
    "merchants": MERCHANTS,
    "terminals": [("T1", 1), ("T2", 1), ("T3", 2), ("T4", 3), ("T5", 4)],
    "settle_parameters": [("DMIN", "7.75")],
    "organisation": [("CARD OPERATOR", "987654", "000999888")],
}

DOWNLOADED_29TH = [
    (1, "2018-05-29", "T1", "A", "2018-05-28 09:00", 50, 5, 45, "A"),
    (2, "2018-05-29", "T2", "A", "2018-05-28 10:00", 45, 7.5, 37.5, "A"),
    # Exactly the minimum settlement amount, with a balance arithmetic error on the card's first row.
    (3, "2018-05-29", "T3", "B", "2018-05-28 11:00", 20, 7.75, 13, "A"),
    # Breaks balance continuity, and the amount is too small to be settled before month end.
    (4, "2018-05-29", "T4", "A", "2018-05-28 12:00", 40, 0.5, 39.5, "A"),
]

DOWNLOADED_30TH = [
    # Settled despite its failed status and a balance arithmetic error.
    (5, "2018-05-30", "T3", "B", "2018-05-29 09:00", 13, 1, 11, "E"),
    # Unknown terminal: one row with continuity and arithmetic errors, then rows around invalid balances.
    (6, "2018-05-30", "T9", "B", "2018-05-29 10:00", 30, 9, 20, "A"),
    (7, "2018-05-30", "T9", "C", "2018-05-29 11:00", 10, 1, None, "A"),
    (8, "2018-05-30", "T9", "C", "2018-05-29 12:00", 5, 1, -1, "A"),
    (9, "2018-05-30", "T9", "C", "2018-05-29 13:00", 8, 1, 2, "A"),
]

TRANSACTIONS = DOWNLOADED_29TH + DOWNLOADED_30TH
