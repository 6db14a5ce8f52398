"""Input and expected-output cases for each cleaning rule. Names and contact details are synthetic."""

from datetime import date

import pytest

from tests.support import rows
from tillworks.feeds import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from tillworks.plans.rules import RULES, clean_value
from tillworks.previews.values import preview_rule

MARCH_4 = date(2021, 3, 4)
INVALID_DATES = (
    "2021-3-4",
    " 2021-03-04",
    "2021-03-04\n",
    "2021-02-30",
    "25/4/2021",
    "3/4/21",
    "2021-03-04 10:00",
    "",
)
INVALID_NUMBERS = (
    "N/A",
    "",
    " ",
    "1,299.00",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "5d",
    "0x10",
    "1e",
    ".",
    "\xa05",
    "٣",
)

CASES = {
    (CUSTOMERS, "customer_name"): {
        " ann LEE ": "Ann Lee",
        "o'neil": "O'neil",
        "ÉMILE  roux": "Émile  Roux",
        " ": "",
    },
    (CUSTOMERS, "email"): {
        " A@Shop.EXAMPLE ": "a@shop.example",
        "None": "none",
        "\tA": "\ta",
    },
    (CUSTOMERS, "phone"): {
        "UNKNOWN": None,
        " unknown": " unknown",
        "(555) 010-0000 ": "(555) 010-0000 ",
    },
    (CUSTOMERS, "city"): {
        " n/a ": None,
        "N/A": None,
        "bangalore": "Bangalore",
        " new york": "New York",
    },
    (CUSTOMERS, "country"): {
        **dict.fromkeys(("usa", "U.S.A.", " United States"), "USA"),
        **dict.fromkeys(("uk", "United Kingdom"), "UK"),
        **dict.fromkeys(("IN", "india"), "India"),
        **{"  canada  ": "Canada", "UAE": "Uae", "us": "Us", "u.k.": "U.k."},
    },
    (CUSTOMERS, "signup_date"): {
        **dict.fromkeys(
            ("2021-03-04", "3/4/2021", "03/04/2021", "4-Mar-2021", "04-MAR-2021"),
            MARCH_4,
        ),
        **dict.fromkeys(("4-March-2021", "4-Mrz-2021", "4.3.2021", *INVALID_DATES)),
    },
    (CUSTOMERS, "age"): {0: 0, 30: 30, 120: 120, -1: None, 121: None},
    (PRODUCTS, "product_name"): {
        "x-RAY kit": "X-ray Kit",
        " USB-C": "Usb-c",
        "rice 5KG": "Rice 5kg",
    },
    (PRODUCTS, "category"): {
        **dict.fromkeys(("Electronic ", "Home Electronics"), "Electronics"),
        **dict.fromkeys(
            ("Home and Kitchen", "KITCHEN", "kitchen toys"), "Home & Kitchen"
        ),
        **{
            "clothing": "Clothing",
            "notebooks": "Books",
            "toy": "Toys",
            "transport": "Sports",
            "BEAUTY": "Beauty",
        },
        **{"grocery": "Grocery", " groceries": "Groceries", "  ": ""},
    },
    (PRODUCTS, "price"): {
        **{
            "599.00": 599.0,
            "$16.5": 16.5,
            "$ 1 200\t": 1200.0,
            "1e3": 1000.0,
            "-20.0": -20.0,
            "0": 0.0,
            ".5": 0.5,
        },
        **dict.fromkeys(INVALID_NUMBERS),
    },
    (PRODUCTS, "stock_quantity"): {
        **{"7": 7, " +4\t": 4, "-3": 0, "2147483647": 2**31 - 1},
        **dict.fromkeys(
            ("IN STOCK", "3.0", "2147483648", "-3000000000", "1 2", *INVALID_NUMBERS)
        ),
    },
    (ORDERS, "order_date"): {
        **dict.fromkeys(("2021-03-04", "3/4/2021", "4.3.2021", "04.03.2021"), MARCH_4),
        **dict.fromkeys(("4-Mar-2021", "31.6.2021", "2021/13/45", *INVALID_DATES)),
    },
    (ORDERS, "status"): {
        "SHIPPED": "shipped",
        "  Returned  ": "returned",
        "On Hold": "on hold",
    },
    (ORDERS, "payment_method"): {
        **{
            "cod": "COD",
            "Cash on Delivery": "COD",
            "credit card": "Credit Card",
            "DEBIT CARD": "Debit Card",
        },
        **{" paypal": "PayPal", "upi": "UPI", " wire TRANSFER": "wire TRANSFER"},
    },
    (ORDERS, "shipping_city"): {
        " BANGALORE": "Bengaluru",
        "bengaluru": "Bengaluru",
        "N/A": "N/a",
        "lima ": "Lima",
    },
    (ITEMS, "quantity"): {4: 4, 0: 0, -1: -1},
    (ITEMS, "unit_price"): {
        **{"0": 0.0, " 2.5\t": 2.5, "+1E2": 100.0},
        **dict.fromkeys(("$3", "-0.01", "1 2", *INVALID_NUMBERS)),
    },
}


def test_every_rule_has_cases():
    assert set(CASES) == {
        (feed, column) for feed, rules in RULES.items() for column in rules
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("feed", "column"), CASES, ids=[column for _, column in CASES])
def test_rule_returns_expected_values(session_with, shop, feed, column, ansi):
    expected = {**CASES[feed, column], None: None}
    data_dir = shop(**{feed.raw_table: [{column: raw} for raw in expected]})
    cleaned = preview_rule(
        session_with({"spark.sql.ansi.enabled": ansi}), data_dir, feed, column
    )
    assert dict(rows(cleaned, "raw_value", "clean_value")) == expected


def test_string_and_double_quantities_are_cast_to_int(spark):
    for raw, expected in {
        "' 4', 'four'": [(4,), (None,)],
        "2.0D, 1e30D": [(2,), (None,)],
    }.items():
        cleaned = spark.sql(f"SELECT explode(array({raw})) AS quantity").select(
            clean_value(ITEMS, "quantity")
        )
        assert cleaned.dtypes[0][1] == "int" and rows(cleaned) == expected
