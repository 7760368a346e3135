"""Reports that help to run the shop: seller service, returning customers, baskets and address repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.text import blank_to_label


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: lines, dispatched and late lines, and the reviews of the orders it took part in.

    A line is late if its order reached the carrier after the line's shipping limit.  Repeated order and review rows
    change nothing.  Lines are first reduced per order and seller, so a large seller is added up in many tasks.
    """
    sent = orders.groupBy("order_id").agg(F.min("order_delivered_carrier_date").alias("sent"))
    scored = (reviews.where(F.col("review_score").between(1, 5)).select("review_id", "order_id", "review_score").distinct()
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("scores")))
    per_order = (items.select("order_id", "seller_id", "shipping_limit_date")
                 .join(sent, "order_id", "left").join(scored, "order_id", "left")
                 .groupBy("order_id", "seller_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.count("sent").alias("dispatched"),
                      F.count_if(F.col("sent") > F.col("shipping_limit_date")).alias("late"),
                      F.max("reviews").alias("reviews"), F.max("scores").alias("scores")))
    measures = ["lines", "dispatched", "late", "reviews", "scores"]
    per_seller = per_order.groupBy("seller_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures])
    return per_seller.select("seller_id", "lines", "dispatched", "late", F.try_divide("late", "dispatched").alias("late_share"),
                             "reviews", F.try_divide("scores", "reviews").alias("mean_score"))


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then: how many of those people bought.

    A person's purchases are kept only as a set of months, so frequent buyers stay small.
    """
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    bought = (orders.where(F.col("order_purchase_timestamp").isNotNull()).select("customer_id", month.alias("month"))
              .join(customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id"),
                    "customer_id"))
    people = bought.groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    active = people.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    buyers = active.groupBy("cohort_month", after.alias("months_after")).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return buyers.withColumn("cohort_size", size).withColumn("share", F.col("buyers") / F.col("cohort_size"))


def categories_bought_together(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories found in the same order, with their lift over chance; products without category are left out.

    Orders with the same set of categories are counted first, so pairs are formed per distinct set and not per order.
    """
    categories = (products.select("product_id", blank_to_label("product_category_name").alias("category"))
                  .where("category <> 'n/a'").distinct())
    baskets = (items.select("order_id", "product_id").join(categories, "product_id")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    later = lambda i: F.slice("basket", i + 2, F.size("basket"))
    pairs = F.flatten(F.transform("basket", lambda a, i: F.transform(
        later(i), lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))
    together = (baskets.select(F.inline(pairs), "n").groupBy("category_a", "category_b").agg(F.sum("n").alias("orders")))
    single = baskets.select(F.explode("basket").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    total = baskets.agg(F.sum("n")).scalar()
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (together.join(single.select(F.col("category").alias("category_a"), F.col("n").alias("orders_a")), "category_a")
            .join(single.select(F.col("category").alias("category_b"), F.col("n").alias("orders_b")), "category_b")
            .select("category_a", "category_b", "orders", "orders_a", "orders_b", lift.alias("lift")))


def suggest_state_fixes(customers: DataFrame, sellers: DataFrame, geo: DataFrame, states: DataFrame) -> DataFrame:
    """For customers and sellers whose state code fits no GPS sample of their ZIP, the state most of its samples carry.

    Samples with an unknown state code are ignored; ties go to the first code in binary order.
    """
    sampled = (geo.select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), F.col("geolocation_state").alias("state"))
               .join(states.select(F.col("state_code").alias("state")), "state", "left_semi")
               .groupBy("zip_code_prefix", "state").agg(F.count(F.lit(1)).alias("n")))
    per_zip = sampled.groupBy("zip_code_prefix").agg(
        F.collect_set("state").alias("known"), F.min(F.struct(-F.col("n"), "state")).alias("most"))

    def records(df: DataFrame, table: str, kind: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(f"{kind}_id").alias("record_id"),
                         F.col(f"{kind}_zip_code_prefix").alias("zip_code_prefix"), F.col(f"{kind}_state").alias("state_code"))
    rows = records(customers, "customers", "customer").union(records(sellers, "sellers", "seller"))
    fits = F.coalesce(F.array_contains("known", F.col("state_code")), F.lit(False))
    return (rows.join(per_zip, "zip_code_prefix").where(~fits)
            .select("table_name", "record_id", "zip_code_prefix", "state_code", F.col("most.state").alias("suggestion")).distinct())
