"""Identity resolution: group the customer IDs that belong to the same buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import total
from holdfast.operators.graphs import connected_components
from holdfast.operators.joins import look_up
from holdfast.sources.scratch import materialize


def customer_identity_groups(orders: DataFrame) -> DataFrame:
    """Assign each customer to a group linked directly or transitively by checkout profiles.

    The group ID is its smallest ``cust_uid`` in byte order.
    """
    customer_orders = orders.filter("cust_uid IS NOT NULL")
    components = connected_components(_build_profile_edges(customer_orders)).toDF(
        "cust_uid", "root"
    )
    members = materialize(
        customer_orders.groupBy("cust_uid")
        .agg(total("gmv").alias("monetary"))
        .join(components, "cust_uid", "left")
        .select(
            "cust_uid", F.coalesce("root", "cust_uid").alias("group_uid"), "monetary"
        )
    )
    groups = members.groupBy("group_uid").agg(
        F.count("*").alias("group_size"), total("monetary").alias("group_monetary")
    )
    return look_up(members, groups.filter("group_size > 1"), "group_uid").select(
        "cust_uid",
        "group_uid",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("group_monetary", "monetary").alias("group_monetary"),
    )


def _build_profile_edges(orders: DataFrame) -> DataFrame:
    """Link each user of a shared profile to its smallest ``cust_uid``, avoiding all-pairs edges."""
    profile_users = orders.filter("customer_id IS NOT NULL").select(
        "customer_id", "cust_uid"
    )
    shared_profiles = (
        profile_users.groupBy("customer_id")
        .agg(F.min("cust_uid").alias("low"), F.max("cust_uid").alias("last_user"))
        .filter("low < last_user")
        .drop("last_user")
    )
    return look_up(profile_users, shared_profiles, "customer_id", "inner").selectExpr(
        "cust_uid AS high", "low"
    )
