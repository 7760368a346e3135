"""The data-quality suite over bronze and silver, rule by rule and as one report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators import quality as q
from starhouse.plans.reports import union_all
from starhouse.sources.contract import contract_violations, problems
from starhouse import schemas

ORDER_TIMES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date"]
DELIVERY_TIMES = ORDER_TIMES + ["order_estimated_delivery_date"]

REQUIRED_FILLED = {
    "products": ["product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
                 "product_length_cm", "product_height_cm", "product_width_cm"],
    "shop_orders": ["order_id", "customer_id"],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    "category_translation": ["product_category_name", "product_category_name_english"],
}

RANGE_RULES = {
    "products": [("product_weight_g", "positive"), ("product_length_cm", "positive"),
                 ("product_height_cm", "positive"), ("product_width_cm", "positive"),
                 ("product_name_length", "positive"), ("product_description_length", "non_negative"),
                 ("product_photos_qty", "non_negative")],
    "order_items": [("price", "positive"), ("freight_value", "non_negative")],
    "order_payments": [("payment_value", "positive")],
    "order_reviews": [("review_score", "positive")],
}

ROW_COUNT_PAIRS = [
    ("products", "silver_products"), ("shop_orders", "silver_orders"), ("order_items", "silver_order_items"),
    ("order_payments", "silver_payments"), ("order_reviews", "silver_reviews"), ("sellers", "silver_sellers"),
    ("category_translation", "silver_category_translation"),
]

FANOUT_KEYS = [
    ("states", "state_code"), ("category_translation", "product_category_name"),
    ("city_aliases", None), ("customers", "customer_id"), ("sellers", "seller_id"),
    ("products", "product_id"), ("shop_orders", "order_id"),
]


def check_row_counts(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    return q.row_counts([(b, bronze[b], silver[s]) for b, s in ROW_COUNT_PAIRS])


def check_unique_keys(bronze: dict[str, DataFrame]) -> DataFrame:
    return q.repeated_keys(bronze["products"], "products", "product_id", report_null=True).unionByName(
        q.repeated_keys(bronze["shop_orders"], "shop_orders", "order_id"))


def check_not_null(bronze: dict[str, DataFrame]) -> DataFrame:
    return union_all([
        q.missing_values(bronze[t], t, [c for c in bronze[t].columns if c in cols])
        for t, cols in REQUIRED_FILLED.items()
    ])


def check_delivered_timestamps(orders: DataFrame) -> DataFrame:
    m = q.missing_values(orders, "shop_orders", DELIVERY_TIMES, where=F.col("order_status") == "delivered",
                         record=F.col("order_id"))
    return m.select(F.col("record_id").alias("order_id"), "missing_columns")


def null_profile(bronze: dict[str, DataFrame]) -> DataFrame:
    return union_all([q.null_profile(bronze[t], t) for t in schemas.BRONZE_FEEDS])


def check_value_ranges(bronze: dict[str, DataFrame]) -> DataFrame:
    return union_all([q.out_of_range(bronze[t], t, rules) for t, rules in RANGE_RULES.items()])


def check_payment_values(payments: DataFrame) -> DataFrame:
    return q.non_positive_except(payments, "payment_value", "payment_type", ["voucher", "not_defined"])


def check_chronology(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    o = q.broken_order(orders, "shop_orders", "order_id", ORDER_TIMES, where=F.col("order_status") == "delivered")
    r = q.broken_order(reviews, "order_reviews", "review_id", ["review_creation_date", "review_answer_timestamp"])
    return o.unionByName(r)


def check_trimmed_text(reviews: DataFrame, translation: DataFrame) -> DataFrame:
    return q.untrimmed(reviews, "order_reviews", "review_id", ["review_comment_title", "review_comment_message"]) \
        .unionByName(q.untrimmed(translation, "category_translation", "product_category_name",
                                 ["product_category_name", "product_category_name_english"]))


def check_orphan_seller_cities(silver_sellers: DataFrame, geo: DataFrame) -> DataFrame:
    return q.orphans(silver_sellers, "seller_city", geo, "geolocation_city").select("seller_id", "seller_city")


def check_orphan_customer_zips(customers: DataFrame, geo: DataFrame) -> DataFrame:
    per_zip = (customers.where(F.col("customer_zip_code_prefix").isNotNull())
               .groupBy("customer_zip_code_prefix").agg(F.count(F.lit(1)).alias("customers")))
    return q.orphans(per_zip, "customer_zip_code_prefix", geo, "geolocation_zip_code_prefix")


def find_repairable_zips(customers: DataFrame, geo: DataFrame) -> DataFrame:
    return q.repairable_keys(customers, "customer_zip_code_prefix", "customer_city",
                             geo, "geolocation_zip_code_prefix", "geolocation_city")


def check_lookup_key_fanout(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, key in FANOUT_KEYS:
        k = F.concat_ws(":", F.col("scope"), F.col("alias")) if key is None else F.col(key).cast("string")
        if key is None:
            k = F.when(F.col("scope").isNotNull() & F.col("alias").isNotNull(), k)
        parts.append(q.key_fanout(tables[t], t, k))
    return union_all(parts)


def enforce_bronze_contract(bronze: dict[str, DataFrame]) -> DataFrame:
    return union_all([contract_violations(bronze[t], t) for t in schemas.BRONZE_FEEDS])


# The whole suite as one report ------------------------------------------------

#: Accepted zero values, and sellers that the silver load leaves out because their state is unknown.
WARNING_RULES = {("products", "value_range"), ("order_payments", "value_range"), ("sellers", "row_count")}


def _row_rule_counts(df: DataFrame, table: str) -> list[tuple[str, F.Column]]:
    """(rule, violation count) for every rule that looks at one row of ``table`` at a time."""
    rules: list[tuple[str, F.Column]] = []
    cols = set(df.columns)
    if table in dict(ROW_COUNT_PAIRS):
        rules.append(("row_count", F.count(F.lit(1))))
    if table in REQUIRED_FILLED:
        req = [c for c in df.columns if c in REQUIRED_FILLED[table]]
        any_null = F.lit(False)
        for c in req:
            any_null = any_null | F.col(c).isNull()
        rules.append(("not_null", F.count_if(any_null)))
    if table in RANGE_RULES:
        hits = [F.count_if(F.col(c) <= 0 if r == "positive" else F.col(c) < 0) for c, r in RANGE_RULES[table]]
        rules.append(("value_range", sum(hits[1:], hits[0])))
    if table == "shop_orders":
        delivered = F.col("order_status") == "delivered"
        missing = F.lit(False)
        for c in DELIVERY_TIMES:
            missing = missing | F.col(c).isNull()
        rules.append(("delivered_timestamps", F.count_if(delivered & missing)))
        pairs = [(a, b) for i, a in enumerate(ORDER_TIMES) for b in ORDER_TIMES[i + 1:]]
        hits = [F.count_if(delivered & (F.col(a) > F.col(b))) for a, b in pairs]
        rules.append(("chronology", sum(hits[1:], hits[0])))
    if table == "products":
        # the repeated-key count itself comes from the key fan-out; a NULL id adds one reported key
        rules.append(("unique_key", F.max(F.col("product_id").isNull().cast("long"))))
    if table == "order_reviews":
        rules.append(("chronology", F.count_if(F.col("review_creation_date") > F.col("review_answer_timestamp"))))
    if table == "order_payments":
        rules.append(("payment_value", F.count_if((F.col("payment_value") <= 0) & F.col("payment_type").isNotNull()
                                                  & ~F.col("payment_type").isin("voucher", "not_defined"))))
    trimmed = {"order_reviews": ["review_comment_title", "review_comment_message"],
               "category_translation": ["product_category_name", "product_category_name_english"]}
    if table in trimmed:
        hits = [F.count_if(F.trim(F.col(c)) != F.col(c)) for c in trimmed[table]]
        rules.append(("trimmed_text", hits[0] + hits[1]))
    broken = [F.count_if(pred) for c, _, pred in problems(df, table) if c in cols]
    if broken:
        rules.append(("contract", sum(broken[1:], broken[0])))
    return rules


def quality_report(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """(layer, table_name, rule, severity, violations, passed) for every rule of the suite.

    Row-level rules of a table are counted together in one aggregation pass
    over that table; rules over sets of rows (row counts, repeated keys,
    orphans) add one aggregation each.  The rules in ``WARNING_RULES`` are
    expected to find rows and are warnings, the rest errors.
    """
    counted: list[DataFrame] = []
    for table in schemas.BRONZE_FEEDS:
        rules = _row_rule_counts(bronze[table], table)
        if not rules:
            continue
        agg = bronze[table].agg(*[expr.alias(f"r{i}") for i, (_, expr) in enumerate(rules)])
        cells = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"r{i}").cast("long").alias("violations"))
                          for i, (r, _) in enumerate(rules)])
        layer = F.when(F.col("rule") == "row_count", "silver").otherwise("bronze")
        counted.append(agg.select(F.lit(table).alias("table_name"), F.inline(cells))
                       .select(layer.alias("layer"), "table_name", "rule", "violations"))

    def add(layer: str, rule: str, df: DataFrame, table: str | None = None) -> None:
        grp = F.lit(table) if table else F.col("table_name")
        counted.append(df.groupBy(grp.alias("table_name")).agg(F.count(F.lit(1)).alias("violations"))
                       .select(F.lit(layer).alias("layer"), "table_name", F.lit(rule).alias("rule"), "violations"))

    # The rule's bronze rows were counted above; less the silver rows they give the difference.
    for table, stored in ROW_COUNT_PAIRS:
        counted.append(silver[stored].agg((-F.count(F.lit(1))).alias("violations"))
                       .select(F.lit("silver").alias("layer"), F.lit(table).alias("table_name"),
                               F.lit("row_count").alias("rule"), "violations"))
    fanout = check_lookup_key_fanout(bronze)
    add("bronze", "unique_key", fanout.where(F.col("table_name").isin("products", "shop_orders")))
    add("silver", "orphan_city", check_orphan_seller_cities(silver["silver_sellers"], bronze["geolocation"]),
        "sellers")
    add("bronze", "orphan_zip", check_orphan_customer_zips(bronze["customers"], bronze["geolocation"]), "customers")
    add("bronze", "repairable_zip", find_repairable_zips(bronze["customers"], bronze["geolocation"]), "customers")
    add("bronze", "key_fanout", fanout)
    spark = bronze["products"].sparkSession
    rules = spark.createDataFrame(_RULE_LIST, "layer string, table_name string, rule string")
    found = union_all(counted).groupBy("layer", "table_name", "rule").agg(F.abs(F.sum("violations")).alias("violations"))
    report = rules.join(found, ["layer", "table_name", "rule"], "full").fillna(0, ["violations"])
    warn = F.lit(False)
    for t, r in WARNING_RULES:
        warn = warn | ((F.col("table_name") == t) & (F.col("rule") == r))
    return report.select("layer", "table_name", "rule",
                         F.when(warn, "warning").otherwise("error").alias("severity"),
                         F.col("violations").cast("long").alias("violations"),
                         (F.col("violations") == 0).alias("passed"))


_RULE_LIST = (
    [("silver", b, "row_count") for b, _ in ROW_COUNT_PAIRS]
    + [("bronze", "products", "unique_key"), ("bronze", "shop_orders", "unique_key")]
    + [("bronze", t, "not_null") for t in REQUIRED_FILLED]
    + [("bronze", "shop_orders", "delivered_timestamps")]
    + [("bronze", t, "value_range") for t in RANGE_RULES]
    + [("bronze", "order_payments", "payment_value")]
    + [("bronze", "shop_orders", "chronology"), ("bronze", "order_reviews", "chronology")]
    + [("bronze", "order_reviews", "trimmed_text"), ("bronze", "category_translation", "trimmed_text")]
    + [("silver", "sellers", "orphan_city"), ("bronze", "customers", "orphan_zip"),
       ("bronze", "customers", "repairable_zip")]
    + [("bronze", t, "key_fanout") for t, _ in FANOUT_KEYS]
    + [("bronze", t, "contract") for t in schemas.BRONZE_FEEDS]
)
