"""What people do across devices, visits and orders: identities, funnels, carts and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.components import connected_components

#: The id that trackers send for devices which hide theirs; many devices share it.
HIDDEN_DEVICE = "00000000-0000-0000-0000-000000000000"


def customer_identities(log: DataFrame, max_userids: int = 10) -> DataFrame:
    """The person behind every shop membership and device of the tracker log.

    A row that holds both links them, and whatever hangs together over links is one person,
    named by the smallest device id. A device with more than ``max_userids`` different user
    ids, such as a shop terminal or a crawler, links nothing; it has no person, and neither
    has a member seen on such devices only. Rows are reduced to distinct links before
    anything is joined.
    """
    known = lambda c: F.when(c != "", c)
    links = log.select(
        F.when(F.col("maid") != HIDDEN_DEVICE, known(F.col("maid"))).alias("maid"),
        F.col("info.siteseq").alias("siteseq"),
        F.when(F.col("info.siteseq").isNotNull(), known(F.col("userid"))).alias("userid"),
    )
    links = links.withColumn("siteseq", F.when(F.col("userid").isNotNull(), F.col("siteseq"))).distinct().checkpoint()
    devices = links.where("maid IS NOT NULL").groupBy("maid").agg((F.countDistinct("userid") > max_userids).alias("shared"))
    # devices sort before members, so that a component is named by its smallest device
    device = F.concat(F.lit("0"), "maid")
    member = F.concat(F.lit("1"), F.length("siteseq").cast("string"), F.lit(":"), "siteseq", "userid")
    own = links.where("userid IS NOT NULL").join(devices.where("NOT shared"), "maid")
    found = connected_components(own.select(device.alias("a"), member.alias("b")))
    found = found.select("node", F.expr("substring(component, 2)").alias("found"))

    members = links.where("userid IS NOT NULL").select("siteseq", "userid").distinct()
    members = members.select(F.lit("member").alias("kind"), "siteseq", F.col("userid").alias("id"), member.alias("node"), F.lit(None).cast("string").alias("alone"))
    devices = devices.select(
        F.lit("device").alias("kind"), F.lit(None).cast("string").alias("siteseq"), F.col("maid").alias("id"), device.alias("node"),
        F.when(~F.col("shared"), F.col("maid")).alias("alone"),
    )
    every = members.union(devices).join(found, "node", "left")
    return every.select("kind", "siteseq", "id", F.coalesce("found", "alone").alias("person"))


def _steps(activity: DataFrame) -> DataFrame:
    """Activity rows of known users, times and items, with the local time as text that sorts."""
    rows = activity.where("USER_ID IS NOT NULL AND TRANSACTION_DATE IS NOT NULL AND ITEM_CODE IS NOT NULL")
    return rows.withColumn("seen", F.concat_ws(" ", "TRANSACTION_DATE", "TRANSACTION_TIME"))


def _time_of(log_type: str):
    return F.when(F.col("LOG_TYPE") == log_type, F.col("seen"))


def conversion_funnel(activity: DataFrame) -> DataFrame:
    """Per shop and cross-shop category, how many viewed items are put in the cart and bought.

    Counts pairs of user and item: viewed; of these, put in the cart at or after the first
    view; of these, bought at or after the first such cart.
    """
    group = ["SHOPPING_ID", "INTG_CAT1"]
    pair = [*group, "USER_ID", "ITEM_CODE"]
    steps = _steps(activity).select(*pair, "LOG_TYPE", "seen").distinct()
    viewed = steps.withColumn("viewed", F.min(_time_of("view")).over(Window.partitionBy(*pair)))
    cart = F.when(F.col("seen") >= F.col("viewed"), _time_of("cart"))
    # the window has dealt the rows by pair, so this needs no further shuffle
    pairs = viewed.groupBy(*pair).agg(F.first("viewed").alias("viewed"), F.min(cart).alias("carted"), F.max(_time_of("purchase")).alias("bought"))
    return pairs.groupBy(*group).agg(
        F.count("viewed").alias("n_viewed"), F.count("carted").alias("n_carted"), F.count_if(F.col("bought") >= F.col("carted")).alias("n_bought")
    )


def abandoned_carts(activity: DataFrame) -> DataFrame:
    """Items that users put in the cart and did not buy at or after the last time they did so.

    ``activity`` may hold repeated rows; one aggregation keeps the last cart and purchase.
    """
    last = _steps(activity).where("LOG_TYPE IN ('cart', 'purchase')").groupBy("USER_ID", "SHOPPING_ID", "ITEM_CODE")
    last = last.agg(F.max(_time_of("cart")).alias("last_cart"), F.max(_time_of("purchase")).alias("last_purchase"))
    return last.where("last_cart IS NOT NULL AND (last_purchase IS NULL OR last_purchase < last_cart)").drop("last_purchase")


def items_bought_together(activity: DataFrame) -> DataFrame:
    """Pairs of items found in one order, and how much more often than chance.

    An order is what a user buys on a shop in one second. The pairs of an order come from a
    join, so that the parts of a very large order can be dealt to many tasks.
    """
    order = ["USER_ID", "SHOPPING_ID", "TRANSACTION_DATE", "TRANSACTION_TIME"]
    rows = activity.where("LOG_TYPE = 'purchase' AND USER_ID IS NOT NULL AND TRANSACTION_DATE IS NOT NULL AND ITEM_CODE IS NOT NULL")
    items = rows.select(*order, "ITEM_CODE").distinct().checkpoint()
    orders = items.select(*order).distinct().groupBy("SHOPPING_ID").agg(F.count("*").alias("n_shop"))
    each = items.groupBy("SHOPPING_ID", "ITEM_CODE").agg(F.count("*").alias("n"))
    with_item = lambda name: items.withColumnRenamed("ITEM_CODE", name)
    pairs = with_item("item_a").join(with_item("item_b"), order).where("item_a < item_b")
    pairs = pairs.groupBy("SHOPPING_ID", "item_a", "item_b").agg(F.count("*").alias("n_orders"))
    for name in "item_a", "item_b":
        pairs = pairs.join(each.withColumnsRenamed({"ITEM_CODE": name, "n": f"n_orders_{name[-1]}"}), ["SHOPPING_ID", name])
    lift = F.expr("CAST(n_orders AS DOUBLE) * n_shop / (CAST(n_orders_a AS DOUBLE) * n_orders_b)")
    return pairs.join(orders, "SHOPPING_ID").select("SHOPPING_ID", "item_a", "item_b", "n_orders", "n_orders_a", "n_orders_b", lift.alias("lift"))
