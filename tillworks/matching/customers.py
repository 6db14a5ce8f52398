"""Customer identity resolution: cluster accounts by shared contact details, or resolve them to persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    nullif,
    nullifzero,
    size,
    sort_array,
    struct,
    when,
)

from tillworks.changes.upsert import get_current_records
from tillworks.feeds import CUSTOMERS
from tillworks.functions.match_keys import (
    email_key,
    extract_generation_suffix,
    label_key,
    person_name_key,
    phone_key,
    short_name_key,
)
from tillworks.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tillworks.operators.edit_distance import find_similar_texts
from tillworks.operators.joins import lookup, semi_join_parent
from tillworks.operators.tables import union_all
from tillworks.plans import rules
from tillworks.plans.silver import clean_customers
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize, materialize_with_count
from tillworks.sources.warehouse import Warehouse

ACCOUNT_PERSONS = "account_persons"
PERSONS = "persons"

# A name and a match key identify a person if the probability of a chance match on both is below this rate.
MAX_CHANCE_MATCH_RATE = 0.05
# Smoothing prior for frequencies: the number of pseudo-accounts, each with a unique name and match keys.
PRIOR_ACCOUNTS = 10_000
# Minimum name lengths at which one and two typos are tolerated, respectively.
TYPO_LENGTH_THRESHOLDS = (7, 12)
# Age is recorded at sign-up, so it can differ by a few years between one person's accounts.
MAX_AGE_GAP = 5


def contact_keys() -> list[Column]:
    """Return a cleaned customer's email and phone match keys. Only emails contain '@', so the two never collide."""
    return [email_key(col("email")), phone_key(col("phone"))]


def cluster_by_contact(customers: DataFrame) -> DataFrame:
    """Cluster cleaned customers by shared contacts, returning each with its cluster's minimum id and size."""
    accounts = materialize(
        customers.select("customer_id", array(*contact_keys()).alias("contacts"))
    )
    contacts = accounts.select("customer_id", explode("contacts").alias("contact"))
    edges = build_edges_by_shared_value(contacts, "customer_id", "contact")
    clusters = connected_components(
        accounts.select("customer_id"), "customer_id", edges
    )
    return clusters.withColumnsRenamed(
        {"component": "cluster_id", "component_size": "cluster_size"}
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by a shared email or phone number."""
    return cluster_by_contact(clean_customers(Dataset(spark, data_dir).feed(CUSTOMERS)))


def find_distinctive_names(evidence: DataFrame, total_accounts: int) -> DataFrame:
    """Return the (`clue`, `name`) pairs too rare to match by chance, each with its minimum id as `account`.

    This excludes uninformative pairs, such as a common name in a large city or a placeholder on many accounts.
    """
    pair_counts = evidence.groupBy("clue", "typos", "name").agg(
        F.min("customer_id").alias("account"), count("*").alias("with_both")
    )
    key_counts = evidence.groupBy("clue").agg(count("*").alias("with_clue"))
    name_counts = evidence.groupBy("name").agg(
        count_distinct("customer_id").alias("with_name")
    )
    others_with_key, others_with_name = (
        col(count_col) - col("with_both") + 1
        for count_col in ("with_clue", "with_name")
    )
    chance_match_rate = (
        others_with_key / (total_accounts + PRIOR_ACCOUNTS) * others_with_name
    )
    return (
        lookup(lookup(pair_counts, key_counts, "clue"), name_counts, "name")
        .filter(chance_match_rate < MAX_CHANCE_MATCH_RATE)
        .selectExpr(
            "clue", "name", "account", "typos", "with_clue > with_both AS disputed"
        )
    )


def build_match_edges(account_versions: DataFrame, total_accounts: int) -> DataFrame:
    """Build edges between accounts that match on name and on one other match key.

    With a shared email or phone, long names may differ by two edits if the first letter matches, or
    one may be an extended form of the other. A shared city and age is weaker evidence and allows only
    one edit. A shared contact alone is not enough, since it may belong to a family or a front desk.
    """
    name = col("customer_name")
    city_key = nullif(label_key(rules.shipping_city(col("city"))), lit(""))
    match_keys = [
        *((key, 2) for key in contact_keys()),
        (concat(city_key, lit(" "), col("age").cast("string")), 1),
    ]
    evidence = materialize(
        account_versions.select(
            "customer_id",
            person_name_key(name).alias("name"),
            coalesce(short_name_key(name), person_name_key(name)).alias("short_name"),
            inline(
                array(
                    *[
                        struct(key.alias("clue"), lit(max_typos).alias("typos"))
                        for key, max_typos in match_keys
                    ]
                )
            ),
        )
        .dropna()
        .distinct()
    )
    distinctive_names = materialize(find_distinctive_names(evidence, total_accounts))
    accounts = distinctive_names.select("clue", "name", "account")
    exact_matches = lookup(evidence, accounts, ["clue", "name"]).select(
        "customer_id", "account"
    )

    min_length = least(length("text_a"), length("text_b"))
    fuzzy_matches = find_similar_texts(
        distinctive_names.filter("disputed"), ["clue", "typos"], "name"
    ).filter(
        expr("distance <= typos AND left(text_a, 1) = left(text_b, 1)")
        & (min_length >= get(lit(list(TYPO_LENGTH_THRESHOLDS)), col("distance") - 1))
    )
    # Skip ambiguous short names, such as the one shared by Jean-Pierre and Jean-Claude.
    short_name_matches = (
        lookup(
            evidence.filter("typos > 1 AND name != short_name"),
            accounts,
            ["clue", "name"],
            "left_semi",
        )
        .groupBy("clue", col("short_name").alias("text_a"))
        .agg(F.min("name").alias("text_b"), F.max("name").alias("rival"))
        .filter("text_b = rival")
    )
    pairs = union_all([fuzzy_matches, short_name_matches])
    for side in ("a", "b"):
        pairs = lookup(
            pairs, accounts.toDF("clue", f"text_{side}", side), ["clue", f"text_{side}"]
        )
    return exact_matches.toDF("a", "b").unionByName(pairs.select("a", "b"))


def split_relatives(clustered_accounts: DataFrame) -> DataFrame:
    """Assign each account a `person_id`, splitting a `component` where ages or generation suffixes conflict.

    Splitting whole components keeps an account without an age or suffix from transitively linking two relatives.
    """
    account_attributes = materialize(
        clustered_accounts.select(
            "customer_id",
            "component",
            nullifzero("age").alias("age"),
            extract_generation_suffix(col("customer_name")).alias("generation"),
        )
    )
    ages = col("ages")
    band_starts = F.filter(
        ages, lambda age, index: age - get(ages, index - 1) > MAX_AGE_GAP
    )
    component_stats = (
        account_attributes.groupBy("component")
        .agg(
            sort_array(collect_set("age")).alias("ages"),
            expr("min(generation) != max(generation) AS has_both"),
        )
        .select("component", "has_both", band_starts.alias("gaps"))
    )
    age_band = when(
        isnotnull("age") | (size("gaps") == 0),
        size(F.filter("gaps", lambda start: start <= col("age"))),
    )
    suffix = when(col("has_both"), col("generation"))
    person_key = struct("component", age_band.alias("band"), suffix.alias("suffix"))
    keyed_accounts = lookup(account_attributes, component_stats, "component").select(
        "customer_id", person_key.alias("person")
    )
    person_ids = keyed_accounts.groupBy("person").agg(
        F.min("customer_id").alias("person_id")
    )
    return lookup(keyed_accounts, person_ids, "person").drop("person")


def build_golden_records(accounts: DataFrame) -> DataFrame:
    """Build one golden record per `person_id`, with the earliest sign-up date.

    Every other attribute takes the most frequent valid value across the person's accounts, with ties
    broken by the most recent sign-up.
    """
    valid_values = {
        "customer_name": nullif("customer_name", lit("")),
        "email": email_key(col("email")),
        "phone": when(phone_key(col("phone")).isNotNull(), col("phone")),
        "city": nullif("city", lit("")),
        "country": nullif("country", lit("")),
        "age": col("age").cast("string"),
    }
    ranking_key = struct("votes", "newest", "value")
    golden_values = (
        accounts.withColumns(valid_values)
        .unpivot(["person_id", "signup_date"], list(valid_values), "attribute", "value")
        .filter(isnotnull("value"))
        .groupBy("person_id", "attribute", "value")
        .agg(count("*").alias("votes"), F.max("signup_date").alias("newest"))
        .groupBy("person_id")
        .agg(
            *[
                F.max(when(col("attribute") == name, ranking_key))["value"].alias(name)
                for name in valid_values
            ]
        )
        .withColumn("age", col("age").cast("int"))
    )
    persons = accounts.groupBy("person_id").agg(
        count("*").alias("accounts"), F.min("signup_date").alias("signup_date")
    )
    return persons.join(golden_values, "person_id", "left").select(
        "person_id", "accounts", *CUSTOMERS.attributes
    )


def write_golden_records(warehouse: Warehouse) -> None:
    warehouse.replace(PERSONS, build_golden_records(warehouse.read(ACCOUNT_PERSONS)))


def resolve_persons(
    warehouse: Warehouse, raw_customers: DataFrame, updates: DataFrame
) -> None:
    """Write each current account with its resolved person, and one golden record per person.

    An account's historical values are also used for matching. Deleted accounts are excluded.
    """
    accounts, total_accounts = materialize_with_count(
        rules.standardize(
            get_current_records(raw_customers, updates, CUSTOMERS), CUSTOMERS
        )
    )
    account_versions = union_all(
        [
            clean_customers(raw_customers),
            rules.standardize(updates.filter("NOT is_deleted"), CUSTOMERS),
        ]
    )
    edges = build_match_edges(
        semi_join_parent(account_versions, accounts, "customer_id"), total_accounts
    )
    components = connected_components(
        accounts.select("customer_id"), "customer_id", edges
    )
    person_ids = split_relatives(components.join(accounts, "customer_id"))
    warehouse.replace(ACCOUNT_PERSONS, person_ids.join(accounts, "customer_id"))
    write_golden_records(warehouse)


def customer_fuzzy_match(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fuzzy-match current accounts to persons and return each account with its person's golden record."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    resolve_persons(warehouse, dataset.feed(CUSTOMERS), dataset.updates(CUSTOMERS))
    person_ids = warehouse.read(ACCOUNT_PERSONS).select("customer_id", "person_id")
    return lookup(person_ids, warehouse.read(PERSONS), "person_id")
