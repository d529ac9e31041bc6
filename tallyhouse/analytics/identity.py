"""Identity resolution: group accounts that belong to the same buyer and combine their revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.functions.money import to_amount
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import find_duplicate_keys, with_group_aggregates
from tallyhouse.runtime import map_concurrently, materialize
from tallyhouse.schema import SalesTables


def customer_identity_groups(tables: SalesTables) -> DataFrame:
    """Assign each customer to a group of transitively linked accounts, with its size and revenue.

    Two accounts are linked if they share an email address, or a name within the same region.
    Matching ignores case and surrounding spaces.
    """
    accounts = _get_min_matching_ids(tables.customers)
    # Only an account with matches on both email and name can connect two groups.
    edges = accounts.select("first_by_email", "first_by_name").dropna()
    representative_id = F.coalesce("first_by_email", "first_by_name", "customer_id")
    members = materialize(
        accounts.join(rollups.customer_totals(tables), "customer_id", "left")
        .join(connected_components(edges), F.col("node") == representative_id, "left")
        .select(
            "customer_id",
            F.coalesce("component", representative_id).alias("group_id"),
            "total_revenue",
        )
    )
    return with_group_aggregates(
        members,
        ["group_id"],
        spread_by="customer_id",
        values={
            "group_size": (F.sum, F.lit(1)),
            "group_revenue": (F.sum, to_amount("total_revenue")),
        },
    ).drop("total_revenue")


def _get_min_matching_ids(customers: DataFrame) -> DataFrame:
    """Return each account's lowest matching id by email and by name, or null if no other matches.

    Avoids pairwise comparison, so a key shared by a million accounts yields only a million rows.
    """
    email, name = (F.lower(F.trim(column)) for column in ("email", "customer_name"))
    match_keys = {
        "email": F.when(email.contains("@"), email),
        "name": F.when(
            name != "", F.concat(F.col("region_id").cast("string"), F.lit(":"), name)
        ),
    }
    accounts = customers.withColumns(match_keys).select("customer_id", *match_keys)

    def find_shared_keys(key_col: str) -> DataFrame:
        accounts_with_key = accounts.filter(F.isnotnull(key_col))
        return find_duplicate_keys(
            accounts_with_key, [key_col], "customer_id", f"first_by_{key_col}"
        )

    by_email, by_name = map_concurrently(
        customers.sparkSession, find_shared_keys, match_keys
    )
    return materialize(
        accounts.join(by_email, "email", "left")
        .join(by_name, "name", "left")
        .drop(*match_keys)
    )
