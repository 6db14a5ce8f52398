"""Tests for the matching jobs on cases with known results. All names and contact details are fictional."""

from datetime import date
from random import Random
from string import ascii_lowercase

import pytest

from tests.support import (
    assert_same_rows,
    make_customer,
    make_item,
    make_order,
    make_product,
    rows,
    update,
)
from tillworks.matching.customers import customer_fuzzy_match
from tillworks.matching.labels import label_alias_discovery
from tillworks.matching.orders import double_submitted_orders


def test_duplicate_orders_match_on_total_quantity_per_product(spark, shop):
    baskets = {
        "original": [("P1", 2), ("P2", 1)],
        "split": [("P2", 1), ("P1", 1), ("P1", 1)],
        "swapped": [("P1", 1), ("P2", 2)],
        "smaller": [("P1", 2)],
    }
    data_dir = shop(
        raw_customers=[make_customer("C1")],
        raw_products=[make_product("P1"), make_product("P2")],
        raw_orders=[make_order(order_id) for order_id in baskets],
        raw_order_items=[
            make_item(f"{order_id}{n}", order_id, *line)
            for order_id in baskets
            for n, line in enumerate(baskets[order_id])
        ],
    )
    assert rows(double_submitted_orders(spark, data_dir)) == [
        ("split", "original", "C1", date(2025, 3, 1), 30.0)
    ]


def test_accounts_merge_on_similar_name_and_secondary_match_key(spark, shop):
    def make_account(customer_id, name, **fields):
        return make_customer(customer_id, customer_name=name, **fields)

    data_dir = shop(
        raw_customers=[
            make_account(
                "A",
                "Marta Vellin",
                email="home@shop.example",
                phone="555-010-0001",
                signup_date="2021-01-01",
            ),
            make_account(
                "B typo", "marta velin", email=" HOME@shop.example", city="Oslo", age=41
            ),
            make_account("C moved", "Márta Vellin", phone="+1 (555) 010-0001"),
            make_account(
                "D neighbour", "Marta Vellin", city="oslo", age=41, email="none"
            ),
            make_account("E spouse", "Jonas Vellin", email="home@shop.example"),
            make_account("F namesake", "Marta Vellin", city="Lima", age=41),
            make_account("G deleted", "Marta Vellin", email="home@shop.example"),
            make_account("H nameless", None, email="home@shop.example"),
            make_account(None, "Marta Vellin", email="home@shop.example"),
        ],
        customer_updates=[
            update(make_account("C moved", "Marta Vellin", phone="555-010-0002")),
            update({"customer_id": "G deleted"}, deleted=True),
        ],
    )
    matches_df = customer_fuzzy_match(spark, data_dir)
    assert {
        customer_id[0]: person_id[0]
        for customer_id, person_id in rows(matches_df, "customer_id", "person_id")
    } == {
        **dict.fromkeys("ABCD", "A"),
        **{prefix: prefix for prefix in "EFH"},
    }
    assert set(
        rows(matches_df.filter("person_id = 'A'").drop("customer_id", "person_id"))
    ) == {
        (
            4,
            "Marta Vellin",
            "home@shop.example",
            "555-010-0002",
            "Oslo",
            None,
            date(2021, 1, 1),
            41,
        )
    }


def test_does_not_merge_on_common_name_in_large_city_or_placeholder_email(spark, shop):
    rng = Random(8)

    def make_accounts(id_prefix, count, **fields):
        names = ("".join(rng.choices(ascii_lowercase, k=12)) for _ in range(count))
        return [
            make_customer(f"{id_prefix}{n}", **{"customer_name": name, **fields})
            for n, name in enumerate(names)
        ]

    accounts = [
        *make_accounts(
            "neighbour", 600, city="Metropolis", age=40, email="none@shop.example"
        ),
        *make_accounts("namesake", 30, customer_name="John Smith"),
        *make_accounts(
            "common",
            2,
            customer_name="John Smith",
            city="Metropolis",
            age=40,
            email="none@shop.example",
        ),
        *make_accounts(
            "villager", 2, customer_name="John Smith", city="Hamlet", age=40
        ),
    ]
    merged_df = customer_fuzzy_match(spark, shop(raw_customers=accounts)).filter(
        "customer_id != person_id"
    )
    assert rows(merged_df, "customer_id", "person_id") == [("villager1", "villager0")]


def test_does_not_merge_relatives_with_shared_phone(spark, shop):
    households = [
        [("Tim Lee", None), ("Kim Lee", None), ("Tom Lee", None)],
        [("Li", 30), ("Wu", 30)],
        [("Mario Castellan", 44), ("Mario Castellan", None), ("Maria Castellan", 19)],
        [("John Smith Sr.", None), ("John Smith", None), ("John Smith Jr.", None)],
        [("Jean-Pierre Roux", 30), ("Jean Roux", 30), ("Jean-Claude Roux", 30)],
        [("Anna Berg", 30), ("Anna Berg-Holm", 32)],
    ]
    accounts = [
        make_customer(
            f"{household_id}{n}",
            customer_name=name,
            age=age,
            phone=f"555-010-010{household_id}",
        )
        for household_id, members in enumerate(households)
        for n, (name, age) in enumerate(members)
    ]
    merged_df = customer_fuzzy_match(spark, shop(raw_customers=accounts)).filter(
        "customer_id != person_id"
    )
    assert rows(merged_df, "customer_id", "person_id") == [("51", "50")]


@pytest.mark.parametrize("people", [1000, 15_000])
def test_finds_injected_duplicates_in_small_and_large_datasets(spark, shop, people):
    rng, accounts = Random(9), []

    def make_random_word():
        return "".join(rng.choices(ascii_lowercase, k=7))

    for n in range(people):
        surname = make_random_word()
        household_fields = {"email": f"{n}@shop.example", "city": f"Town {n % 50}"}
        original = make_customer(
            f"{n}a",
            customer_name=f"{make_random_word()} {surname}",
            age=20 + n % 60,
            **household_fields,
        )
        accounts.append(original)
        if n % 10 == 0:
            name = original["customer_name"]
            typo_index = rng.randrange(15)
            accounts.append(
                original
                | {
                    "customer_id": f"{n}b",
                    "customer_name": name[:typo_index] + name[typo_index + 1 :],
                }
            )
        if n % 7 == 0:
            accounts.append(
                original
                | {
                    "customer_id": f"{n}c",
                    "customer_name": f"{make_random_word()} {surname}",
                }
            )

    merged_df = customer_fuzzy_match(spark, shop(raw_customers=accounts)).filter(
        "customer_id != person_id"
    )
    detected = set(rows(merged_df, "customer_id", "person_id"))
    injected = {(f"{n}b", f"{n}a") for n in range(0, people, 10)}
    assert detected <= injected and len(detected) >= 0.88 * len(injected)


def test_proposes_aliases_from_spelling_and_shared_customers(spark, shop):
    countries = [
        "usa",
        "US",
        "uk",
        "U.K.",
        *["Germany", "germany"] * 5,
        "Germny",
        "Peru",
        "unknown",
        None,
    ]
    countries += [
        "Iraq",
        "Iran",
        "Iran",
        "Iceland",
        "Ireland",
        "Ireland",
        "Germany - ask at the door",
    ]
    accounts = [
        make_customer(f"C{n}", country=name) for n, name in enumerate(countries)
    ]
    residents = [
        make_customer(f"{city}{n}", city=city)
        for city in ("Oldtown", "Newtown", "Newton")
        for n in range(3)
    ]
    resident_orders = [
        make_order(
            f"O{n}",
            resident["customer_id"],
            shipping_city=resident["city"].replace("Oldtown", "Newtown"),
        )
        for n, resident in enumerate(residents)
    ]
    status_orders = [
        make_order("X", status=status)
        for status in ("canceled", "undelivered", *["cancelled", "delivered"] * 10)
    ]
    categories = ("grocery", "Groceries", "Garden", "Garden - Tools", "Garden - Seeds")
    products = [make_product("P", category=name) for name in categories]
    data_dir = shop(
        raw_customers=accounts + residents,
        raw_orders=resident_orders + status_orders,
        raw_products=products,
    )
    assert_same_rows(
        rows(
            label_alias_discovery(spark, data_dir),
            "column_name",
            "label",
            "proposed_label",
            "evidence",
        ),
        [
            ("country", "Us", "USA", "similar_spelling"),
            ("country", "U.k.", "UK", "same_letters"),
            ("country", "Germny", "Germany", "similar_spelling"),
            ("country", "Germany - Ask At The Door", "Germany", "pasted_note"),
            ("country", "Unknown", None, "placeholder"),
            ("category", "Groceries", "Grocery", "same_letters"),
            ("status", "canceled", "cancelled", "similar_spelling"),
            ("city", "Oldtown", "Newtown", "same_customers"),
        ],
    )
