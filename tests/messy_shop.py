"""Generate a small retail dataset with frequent and varied data quality issues.

All names, contact details and deliberately corrupted values are synthetic. IDs and timestamps
are drawn from small sets so that duplicates, ties and boundary values are common.
"""

from datetime import date, timedelta
from random import Random

from tests.support import update
from tillworks.feeds import CUSTOMERS, FEEDS, ITEMS, ORDERS, PRODUCTS

MISSING_VALUES = (None, None, "", "  ", "N/A")
# The last two IDs sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_IDS = (None, None, "", " ", "0", "a,b", "Ａ", "\U0001f600")
BAD_DATES = (
    *(
        "2025-02-30",
        " 2025-03-04",
        "2025-3-4",
        "2025/03/04",
        "3/4/25",
        "27/3/2025",
        "2025-03-04 10:30:00",
    ),
    *(
        "4-March-2025",
        "4-MAR-2025",
        "0000-00-00",
        "2025-03-04\n",
        "1970-01-01",
        "2099-12-31",
        "2024-02-29",
    ),
)
BAD_NUMBERS = (
    "$5",
    " 7 ",
    "\t8\n",
    "-3",
    "0",
    "-0",
    "1,200",
    "1 2",
    "NaN",
    "Infinity",
    "1e2",
    "1e999",
    "5d",
    "3.0",
)

# Maps each column to (typical values, edge cases).
COLUMN_VALUES = {
    "customer_name": (
        ("ann lee", "ANN LEE", "bo o'neil", "émile roux", "Иван петров"),
        ('x "y", z\\', "a  b\tc\r\nd"),
    ),
    "email": (
        [f"user{n}@shop.example" for n in range(70)],
        (" USER1@Shop.example ", "none", "@"),
    ),
    "phone": (
        [f"555-010-00{n:02}" for n in range(70)],
        ("+1 (555) 010-0001", "UNKNOWN", " unknown", "0000000000"),
    ),
    "city": (
        ("oslo", " LIMA ", "bangalore", "Bengaluru"),
        ("n/a", " n/a ", "\xa0oslo", "são paulo"),
    ),
    "country": (
        ("usa", "U.S.A.", " United Kingdom", "IN", "peru"),
        ("US", "u.k.", "\tusa"),
    ),
    "age": ((0, 25, 40, 120), (None, -1, 121, -(2**31))),
    "product_name": (
        ("red kite", "Red Kites", " RED KITE", "rod kit", "usb-c hub", "tea"),
        ("é", "x" * 300, "k😀te"),
    ),
    "category": (
        ("toys", "Home Electronics", " notebooks", "garden tools"),
        ("KITCHEN", "\t", "transport"),
    ),
    "price": (("10", "$12.50", "$ 1 000", "0.335"), BAD_NUMBERS),
    "stock_quantity": (
        ("0", "0", "5", "+40", "2147483647"),
        ("in stock", "2147483648", *BAD_NUMBERS),
    ),
    "status": (
        ("pending", " Pending", "SHIPPED", "delivered", "Returned", "cancelled"),
        ("On Hold", "\tpending"),
    ),
    "payment_method": (
        ("cod", "Cash on Delivery", "PAYPAL", " credit card"),
        (" wire TRANSFER", "upi "),
    ),
    "shipping_city": (
        ("oslo", " LIMA ", "BANGALORE", "bengaluru"),
        ("n/a", "são paulo"),
    ),
    "quantity": ((1, 1, 1, 2, 3), (None, 0, -1, 2**31 - 1)),
    "unit_price": (
        ("10", "10.00", "9.99", "2.5", "40", "1.005", "0.125"),
        ("999", *BAD_NUMBERS),
    ),
}
ID_COUNTS = {CUSTOMERS.key: 60, PRODUCTS.key: 30, ORDERS.key: 500, ITEMS.key: 3000}
ROW_COUNTS = {CUSTOMERS: 150, PRODUCTS: 60, ORDERS: 1000, ITEMS: 3000}
SALE_DAY = date(2025, 12, 3)
DELAY_HOURS = (0, 0, 0, 0, 0.5, 5, 24, 24.0001, 90, -1, -200)

ITEM_FILES = {
    "plain.csv": [
        "order_item_id,order_id,product_id,quantity,unit_price",
        "I1,O1,P1,1,2.5",
        "I2,O1,P1,+2,1e3",
    ],
    "north/drift.csv": [
        "",
        None,
        '"UNIT_PRICE",note,Order_Id,order_id,',
        "  ",
        '"1,5", x ,"",O2,',
        "3000000000,,O1",
    ],
    "ragged.csv": [
        "order_id,quantity",
        "O1",
        "O1,2.0,extra",
        "order_id,quantity",
        "O2, 3",
        ",",
        "O2, 3",
    ],
    "wide_numbers.csv": [
        "quantity,unit_price",
        "2147483648,99999999999999999999",
        "-2147483648,1",
    ],
    "header_only.csv": ["order_item_id,order_id,product_id,quantity,unit_price"],
    "blank.csv": ["", " "],
}


def generate_dirty_tables(seed):
    rng = Random(seed)
    tables = {
        "item_csv_lines": [
            {"file_name": name, "line_no": 3 * index - 4, "line_text": text}
            for name, lines in ITEM_FILES.items()
            for index, text in enumerate(lines)
        ]
    }
    for feed in FEEDS:
        records = [_random_record(rng, feed) for _ in range(ROW_COUNTS[feed])]
        tables[feed.raw_table] = (
            records + records[:10] + records[:1] * (len(records) // 2)
        )
        tables[feed.updates_table] = list(_generate_updates(rng, feed))
    for records in tables.values():
        rng.shuffle(records)
    return tables


def _generate_updates(rng, feed):
    for _ in range(ROW_COUNTS[feed] // 3 + 60):
        record = _random_record(rng, feed, id_share=0.3)
        deleted = rng.random() < 0.1
        if deleted and rng.random() < 0.7:
            record = {feed.key: record[feed.key]}
        hour = rng.randrange(20) * 12 + rng.choice((0, 0, 1, 1.0001))
        changed_hour = None if rng.random() < 0.05 else hour
        for _ in range(rng.choice((1, 1, 1, 2))):
            yield update(record, changed_hour, hour + rng.choice(DELAY_HOURS), deleted)


def _random_record(rng, feed, id_share=1.0):
    return {
        column: _random_value(rng, column, column == feed.key, id_share)
        for column in feed.columns
    }


def _random_value(rng, column, is_key, id_share):
    is_edge_case = rng.random() < 0.15
    if column in ID_COUNTS:
        is_hot_key = not is_key and rng.random() < 0.3
        clean_id = f"{column[0].upper()}{0 if is_hot_key else rng.randrange(int(ID_COUNTS[column] * id_share))}"
        return (
            rng.choice((*EDGE_CASE_IDS, clean_id.lower(), f"{clean_id} "))
            if rng.random() < 0.05
            else clean_id
        )
    if column.endswith("_date"):
        return (
            rng.choice(MISSING_VALUES + BAD_DATES)
            if is_edge_case
            else _random_date_string(rng)
        )
    typical_values, edge_cases = COLUMN_VALUES[column]
    if is_edge_case:
        return rng.choice(
            MISSING_VALUES + edge_cases
            if isinstance(typical_values[0], str)
            else edge_cases
        )
    return rng.choice(typical_values)


def _random_date_string(rng):
    day = date(2026, 1, 7) - timedelta(
        days=7 * rng.randrange(20) + rng.choice((0, 0, 0, 0, 1, 364))
    )
    if rng.random() < 0.2:
        day = SALE_DAY
    formatted_dates = (
        [f"{day}"] * 5
        + [f"{day.month}/{day.day}/{day.year}"] * 3
        + [f"{day:%d.%m.%Y}", f"{day:%d-%b-%Y}"]
    )
    return rng.choice(formatted_dates)
