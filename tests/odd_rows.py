"""A small retail dataset of edge cases. All rows, including the malformed lines and names, are synthetic."""

import math

from tests.support import day, millis

MAX_VALID_MS = 9_223_372_036_854
MAX_ID = 2**63 - 1
HEADER = "timestamp,visitorid,event,itemid,transactionid"

INVALID_EVENTS = [
    (None, 4, "view", 10, None),
    (-1, 4, "view", 10, None),
    (-1, 4, "view", 10, None),
    (MAX_VALID_MS + 1, 4, None, None, None),
    (MAX_ID, 4, "view", 10, None),
    (millis(2), 4, "View", 10, None),
    (millis(2), 4, " view", 10, None),
    (millis(2), 4, "", 10, None),
    (millis(2), None, None, 10, None),
    (millis(2), None, "view", None, None),
    (millis(2), 4, "view", None, None),
    (None, None, None, None, None),
]

RAW_EVENTS = [
    # Gaps of exactly 30 minutes, 30 minutes plus 1 ms, 1 minute and 5 minutes.
    (millis(0, 10), 1, "view", 10, None),
    (millis(0, 10, 30), 1, "addtocart", 10, None),
    (millis(0, 11, 0, 1), 1, "view", 11, None),
    (millis(0, 11, 1, 1), 1, "view", 10, None),
    (millis(0, 11, 6, 1), 1, "view", 12, None),
    # A session spanning midnight, with tied timestamps, a duplicate, and purchases that differ only in transaction ID.
    (millis(0, 23, 59, 59_999), 2, "addtocart", 12, None),
    (millis(1), 2, "view", 11, None),
    (millis(1), 2, "view", 10, None),
    (millis(1), 2, "view", 10, None),
    (millis(1, 0, 5), 2, "transaction", 12, 900),
    (millis(1, 0, 5), 2, "transaction", 12, 901),
    (millis(1, 0, 5), 2, "transaction", 12, None),
    # An item-day with only a cart removal, extreme IDs, and the minimum valid timestamp.
    (millis(3), 3, "removefromcart", 13, None),
    (millis(3), MAX_ID, "view", MAX_ID, None),
    (millis(3, 1), MAX_ID, "view", -7, None),
    (millis(3, 1), -MAX_ID, "view", 0, 5),
    (0, 0, "view", 14, None),
    *INVALID_EVENTS,
    # A session that exceeds the maximum sequence length, with timestamps tied in groups of three.
    *[
        (millis(4, 8, step // 3), 5, "view", 10 + step * 5 % 27, None)
        for step in range(64)
    ],
    # Two items with sales on most days, to exercise sums, lags, targets and folds.
    *[
        (
            millis(day_offset, 12, sale_idx),
            100 + day_offset % 9,
            "transaction",
            item,
            day_offset,
        )
        for day_offset in range(30)
        for item in (10, 11)
        for sale_idx in range((day_offset * item) % 8)
    ],
]

RAW_PROPERTIES = [
    (millis(7), 10, "price", "n12.500"),
    (millis(0, 10), 10, "price", "4,90"),
    (millis(0, 10), 10, "price", "from 6."),
    (millis(14, 12, 1), 10, "price", "0"),
    (millis(14, 12, 3), 10, "price", "7e2"),
    (millis(21), 10, "price", "n/a"),
    (millis(0), 10, "categoryid", "4"),
    (millis(10), 10, "categoryid", "3.9"),
    (millis(0), 11, "categoryid", "3"),
    (millis(0), 11, "categoryid", "3"),
    (millis(0), 11, "price", "0"),
    (millis(12), 11, "price", "-8 x 2"),
    (millis(0), 12, "categoryid", "2"),
    (millis(1), 12, "categoryid", "9223372036854775808"),
    (millis(40), 13, "categoryid", "77"),
    (millis(0), 14, "categoryid", "21"),
    *[(millis(0), item, "categoryid", str(item % 2 + 3)) for item in range(15, 30)],
    (millis(0), 15, "Price", "5"),
    (millis(0), 15, " price", "5"),
    (millis(0), 15, "888", "x" * 3000 + " --1.2.3"),
    (millis(0), 15, "", ".5"),
    (millis(0), 16, "price", "١٢"),
    (MAX_VALID_MS, 99, "price", "1"),
    (MAX_VALID_MS + 1, 10, "price", "1"),
    (None, 10, "price", "1"),
    (millis(0), None, "price", "1"),
    (millis(0), 10, None, "1"),
    (millis(30), 10, "price", None),
]

PROPERTY_UPDATES = [
    (millis(0, 10), 10, "price", "5.10"),
    (millis(7), 10, "price", "12.5"),
    (millis(12), 11, "price", "unknown"),
    (millis(50), 11, "price", "9"),
    (millis(50), 11, "price", "8"),
    (millis(50), 500, "available", "1"),
    (None, None, None, None),
]

RAW_CATEGORIES = [
    (1, None),
    (2, 1),
    (2, 1),
    (3, 2),
    (4, 3),
    (4, None),
    (4, 2),
    (5, -1),
    (None, 1),
    # An orphaned branch, a category that is its own parent, and a cycle with a child.
    (8, 404),
    (9, 8),
    (19, 19),
    (20, 21),
    (21, 22),
    (22, 20),
    (23, 22),
    # A deep parent-child chain.
    *[(1000 + depth, 999 + depth if depth else 5) for depth in range(20)],
]

PRODUCT_MAPPING = [
    (3, "Tools", 10, "  hammer "),
    (3, " Garden", 10, 'Hammer, "large"'),
    (3, "", 11, "   "),
    (4, None, 12, "\U0001f528"),
    (None, "Lost", 12, "ｈammer"),
    (2, "\tTabbed", None, "No item"),
]

DAILY_LEDGER = [
    *[(10, day(i * 2), 3, 10.0 + i * i % 17, 11.5 + i) for i in range(25)],
    # A declining series whose projection goes negative, for an item that changes category.
    *[(11, day(40 + i), 3 if i < 3 else 4, 90.0 - 17 * i, 50.0) for i in range(6)],
    # Totals that tie only when rounded to cents, a duplicate row, and two categories on an item's last day.
    (12, day(1), 2, 0.1, 0.1),
    (12, day(1), 4, 0.2, 0.2004),
    (13, day(2), 2, 0.3, 0.0),
    (14, day(3), None, 5.0, 4.0),
    (14, day(3), None, 5.0, 4.0),
    # Refunds, zeros, and a category missing from the category tree.
    (15, day(5), 77, -20.0, 3.0),
    (15, day(6), 77, 20.0, 3.0),
    (MAX_ID, day(7), 5, 0.0, 2.0),
    *[(20 + i, day(8), 1, 7.0, 7.0) for i in range(7)],
    # Non-finite or null values, and null keys.
    (16, day(9), 2, math.nan, 1.0),
    (16, day(9), 2, 4.0, math.nan),
    (16, day(11), 9, math.inf, None),
    (16, day(13), 9, None, -math.inf),
    (None, day(9), 2, 1.0, 1.0),
    (16, None, 2, 1.0, 1.0),
]

DELIVERED_FILES = {
    ("first.csv", day(31)): [
        HEADER,
        f"{millis(30, 12)},1,view,10,",
        f"{millis(1)},2,view,10,",
        f"{millis(9, 3)},7,transaction,10,950",
        f"{millis(30, 1)},9,view,600,",
        "",
        HEADER,
        f"{millis(30)},1,view,10",
        f"{millis(30)},1,view,10,,",
        f"{millis(30)}, 1,view,10,",
        f"{millis(30)},+1,view,10,",
        f"{millis(30)},1,view,10.0,",
        f"{millis(30)},1,view,9223372036854775808,",
        f"{millis(30)},-0009223372036854775808,view,601,-0",
        f'{millis(30)},1,"view",10,',
        ",,,,",
        " ",
    ],
    ("second.csv", day(32)): [
        f"{millis(30, 12)},1,view,10,",
        f"{millis(30, 12)},1,view,10,",
        f"{millis(29, 12)},8,view,602,",
        f"{millis(29, 11, 59, 59_999)},8,view,600,",
        "-1,8,view,603,",
    ],
    ("third.csv", day(33)): [HEADER, "junk"],
    ("fourth.csv", day(35)): [
        f"{millis(34)},8,addtocart,11,",
        f"{millis(9, 3)},7,transaction,10,950",
    ],
}

EDGE_CASE_TABLES = {
    "raw_events": RAW_EVENTS,
    "raw_properties": RAW_PROPERTIES,
    "property_updates": PROPERTY_UPDATES,
    "raw_categories": RAW_CATEGORIES,
    "product_mapping": PRODUCT_MAPPING,
    "daily_ledger": DAILY_LEDGER,
    "event_lines": [
        (file_name, line_no, delivered_on, line)
        for (file_name, delivered_on), lines in DELIVERED_FILES.items()
        for line_no, line in enumerate(lines, 1)
    ],
}
