"""The gold star schema: five dimensions and the sales fact, plus the keyless sales rows reports use.

Dimension keys number rows 1..N in natural-key order (``surrogate_key``), so
they shift when the data changes; the fact and its dimensions must therefore
be published together from one run.  Reports do not need the keys at all:
``sales_rows`` joins each fact row to its dimension rows on the natural keys,
which gives exactly the rows a key join would (a natural key present k times
in a dimension yields k rows) without numbering anything.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import calendar_columns
from starhouse.operators.enrich import attach_coordinates, resolve_keys
from starhouse.operators.keys import small_key, surrogate_key
from starhouse.plans.reports import union_all
from starhouse.session import scratch_path

# Status groups: exact status values per group; anything else falls to DEFAULT_STATUS_GROUP.
STATUS_GROUPS = {"final": ["delivered"], "in_progress": ["shipped", "approved", "invoiced", "processing"]}
DEFAULT_STATUS_GROUP = "canceled"


def _positions(silver_geo: DataFrame) -> DataFrame:
    return silver_geo.select(F.col("geolocation_zip_code_prefix").alias("zip"),
                             F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))


def customer_rows(silver_customers: DataFrame, silver_geo: DataFrame, with_position: bool = True) -> DataFrame:
    """Dimension attributes of each silver customer, without the key.

    The position join never changes the row count (one position per ZIP), so
    callers that need no position skip it.
    """
    cols = ["customer_id", "customer_unique_id", "customer_city", "customer_state"]
    if not with_position:
        return silver_customers.select(*cols)
    c = attach_coordinates(silver_customers, "customer_zip_code_prefix", _positions(silver_geo),
                           "customer_city_lat", "customer_city_lng")
    return c.select(*cols, "customer_city_lat", "customer_city_lng")


def seller_rows(silver_sellers: DataFrame, silver_geo: DataFrame, with_position: bool = True) -> DataFrame:
    cols = ["seller_id", "seller_city", "seller_state"]
    if not with_position:
        return silver_sellers.select(*cols)
    s = attach_coordinates(silver_sellers, "seller_zip_code_prefix", _positions(silver_geo),
                           "seller_city_lat", "seller_city_lng")
    return s.select(*cols, "seller_city_lat", "seller_city_lng")


def product_rows(silver_products: DataFrame) -> DataFrame:
    return silver_products.select("product_id", "product_weight_g", "product_length_cm", "product_height_cm",
                                  "product_width_cm", "product_category_name")


def dim_customers(silver_customers: DataFrame, silver_geo: DataFrame) -> DataFrame:
    return surrogate_key(customer_rows(silver_customers, silver_geo), ["customer_id"], "customer_key")


def dim_sellers(silver_sellers: DataFrame, silver_geo: DataFrame) -> DataFrame:
    return surrogate_key(seller_rows(silver_sellers, silver_geo), ["seller_id"], "seller_key")


def dim_products(silver_products: DataFrame) -> DataFrame:
    return surrogate_key(product_rows(silver_products), ["product_id"], "product_key")


def status_group(status: F.Column, groups: dict[str, list[str]] | None = None,
                 default: str = DEFAULT_STATUS_GROUP) -> F.Column:
    """The group of a status by exact match ('final' for delivered, 'in_progress' for the four open
    statuses); anything else, NULL and other spellings included, is ``default``."""
    expr = None
    for group, members in (groups or STATUS_GROUPS).items():
        cond = status.isin(members)
        expr = F.when(cond, group) if expr is None else expr.when(cond, group)
    return expr.otherwise(default)


def dim_status(silver_orders: DataFrame, groups: dict[str, list[str]] | None = None,
               default: str = DEFAULT_STATUS_GROUP) -> DataFrame:
    """One keyed row per observed status (NULL included), keyed in binary order with NULL last.

    The distinct statuses are aggregated first, so the single window numbers a handful of rows.
    """
    statuses = silver_orders.select(F.col("order_status").alias("status")).distinct()
    grouped = statuses.withColumn("status_group", status_group(F.col("status"), groups, default))
    return small_key(grouped, ["status"], "status_key")


def dim_calendar(silver_orders: DataFrame) -> DataFrame:
    """One keyed row per observed purchase date (a few thousand at most) with its date attributes."""
    dates = silver_orders.select(F.to_date("order_purchase_timestamp").alias("date_ymd")).distinct()
    keyed = small_key(dates, ["date_ymd"], "date_key")
    return keyed.select("date_key", "date_ymd", *calendar_columns(F.col("date_ymd")))


def _lines(silver_items: DataFrame, silver_orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Items joined to their orders; ``customers`` (keyed by customer_id) is first joined to the orders.

    Joining customers at order grain before the items are attached gives the
    same rows as joining them to the item lines, but the item lines — the
    largest table — are shuffled once (on order_id) instead of twice.
    """
    orders = silver_orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    if customers is not None:
        orders = orders.join(customers, "customer_id", "left")
    return silver_items.join(orders, "order_id", "inner").withColumn(
        "purchase_date", F.to_date("order_purchase_timestamp"))


def fact_sales(silver_items: DataFrame, silver_orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per item joined to its order, with the five dimension keys, price, freight and total.

    The key maps carry no broadcast hint: adaptive execution broadcasts the
    ones it measures as small (status, calendar, usually sellers) and keeps
    shuffle joins for the ones that grow with the orders.
    """
    cust = dims["dim_customers"].select("customer_id", "customer_key")
    lines = _lines(silver_items, silver_orders, cust)
    keyed = resolve_keys(lines, [
        (dims["dim_sellers"], "seller_id", "seller_id", "seller_key"),
        (dims["dim_products"], "product_id", "product_id", "product_key"),
        (dims["dim_status"], "status", "order_status", "status_key"),
        (dims["dim_calendar"], "date_ymd", "purchase_date", "date_key"),
    ])
    rows = keyed.select(
        "order_id", "order_item_id", "customer_key", "seller_key", "product_key", "status_key",
        F.col("date_key").alias("date_purchase_key"), "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total"),
    )
    return surrogate_key(rows, ["order_id", "order_item_id"], "order_key")


def build_dimensions(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dimensions; the three keyed by ``surrogate_key`` stage their rows concurrently.

    Staging runs Spark jobs, and the three are independent, so they are
    submitted from a few threads and share the cluster instead of queueing.
    """
    keyed = {
        "dim_customers": lambda: dim_customers(silver["silver_customers"], silver["silver_geolocation"]),
        "dim_sellers": lambda: dim_sellers(silver["silver_sellers"], silver["silver_geolocation"]),
        "dim_products": lambda: dim_products(silver["silver_products"]),
    }
    with ThreadPoolExecutor(max_workers=len(keyed)) as pool:
        futures = {name: pool.submit(build) for name, build in keyed.items()}
        dims = {name: f.result() for name, f in futures.items()}
    dims["dim_status"] = dim_status(silver["silver_orders"])
    dims["dim_calendar"] = dim_calendar(silver["silver_orders"])
    return dims


GOLD_TABLES = ["dim_customers", "dim_sellers", "dim_products", "dim_status", "dim_calendar", "fact_sales"]


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six star tables of one run, keys consistent between fact and dimensions."""
    dims = build_dimensions(silver)
    return {**dims, "fact_sales": fact_sales(silver["silver_order_items"], silver["silver_orders"], dims)}


def repeated_members(members: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each dimension, the natural keys that several of its rows share, each as often as it occurs.

    A left join with these repeats fact rows exactly as a join with the whole
    dimension would.  They are few, and they are stored first: Spark then knows
    their size and joins them without moving the fact rows, unless they are many.
    """
    if not members:
        return {}
    counted = union_all([
        rows.where(F.col(f"{name}_id").isNotNull()).groupBy(F.col(f"{name}_id").alias("id"))
        .agg(F.count(F.lit(1)).cast("int").alias("copies")).where("copies > 1")
        .select(F.lit(name).alias("dimension"), "id", "copies") for name, rows in members.items()])
    spark = counted.sparkSession
    path = scratch_path(spark, "repeated-keys")
    counted.write.parquet(path)
    stored = spark.read.schema(counted.schema).parquet(path)
    return {name: stored.where(F.col("dimension") == name)
            .select(F.explode(F.array_repeat("id", F.col("copies"))).alias(f"{name}_id")) for name in members}


def sales_rows(silver: dict[str, DataFrame], customer_attrs: list[str] = (), seller_attrs: list[str] = (),
               product_attrs: list[str] = (), with_status: bool = False, with_date: bool = False,
               match: list[str] = ()) -> DataFrame:
    """Fact rows joined to their dimension rows on natural keys, with the requested attributes.

    Every row of the fact appears exactly as often as in ``fact_sales``, where
    repeated natural keys of customers, sellers and products multiply facts.
    Columns: order_id, order_item_id, total, price, freight_value,
    purchase_date, the requested attributes, and ``matched_*`` (whether the key
    would be non-NULL) for each of 'customer', 'seller' and 'product' that has
    attributes here or is named in ``match``.  The other dimensions are not
    joined as a whole: only their repeated keys are.
    """
    def positioned(attrs) -> bool:
        return any(a.endswith(("_lat", "_lng")) for a in attrs)
    attrs = {"customer": customer_attrs, "seller": seller_attrs, "product": product_attrs}
    members = {
        "customer": customer_rows(silver["silver_customers"], silver["silver_geolocation"], positioned(customer_attrs)),
        "seller": seller_rows(silver["silver_sellers"], silver["silver_geolocation"], positioned(seller_attrs)),
        "product": silver["silver_products"],
    }
    whole = [name for name in attrs if attrs[name] or name in match]
    dims = {name: members[name].select(f"{name}_id", *attrs[name], F.lit(True).alias(f"matched_{name}")) for name in whole}
    dims |= repeated_members({name: rows for name, rows in members.items() if name not in whole})
    rows = (_lines(silver["silver_order_items"], silver["silver_orders"], dims["customer"])
            .withColumn("total", F.col("price") + F.col("freight_value"))
            .join(dims["seller"], "seller_id", "left")
            .join(dims["product"], "product_id", "left"))
    rows = rows.withColumns({f"matched_{name}": F.coalesce(F.col(f"matched_{name}"), F.lit(False)) for name in whole})
    rows = rows.select("order_id", "order_item_id", "customer_id", "seller_id", "product_id", "order_status", "purchase_date",
                       "price", "freight_value", "total", *[a for name in attrs for a in attrs[name]],
                       *[f"matched_{name}" for name in whole])
    if with_status:
        rows = rows.withColumn("status_group", F.when(F.col("order_status").isNotNull(),
                                                      status_group(F.col("order_status"))))
    return rows if with_date else rows.drop("purchase_date")


def star_sales_rows(gold: Mapping[str, DataFrame], customer_attrs: list[str] = (), seller_attrs: list[str] = (),
                    product_attrs: list[str] = (), with_status: bool = False,
                    with_date: bool = False) -> DataFrame:
    """The rows of ``sales_rows``, read from a published star (fact joined to dimensions on surrogate keys).

    Reports accept either form; this one reads the stored gold tables instead
    of recomputing silver, so dashboards query what was published.
    Unmatched keys give NULL natural keys and attributes and ``matched_*`` false.
    """
    f = gold["fact_sales"].select("order_id", "order_item_id", "customer_key", "seller_key", "product_key",
                                  "status_key", "date_purchase_key", "price", "freight_value", "total")
    cust = gold["dim_customers"].select("customer_key", "customer_id", *customer_attrs)
    sell = gold["dim_sellers"].select("seller_key", "seller_id", *seller_attrs)
    prod = gold["dim_products"].select("product_key", "product_id", *product_attrs)
    stat = gold["dim_status"].select("status_key", F.col("status").alias("order_status"))
    cal = gold["dim_calendar"].select(F.col("date_key").alias("date_purchase_key"),
                                      F.col("date_ymd").alias("purchase_date"))
    rows = (f.join(cust, "customer_key", "left").join(sell, "seller_key", "left")
            .join(prod, "product_key", "left").join(stat, "status_key", "left")
            .join(cal, "date_purchase_key", "left"))
    rows = rows.withColumns({f"matched_{n}": F.col(f"{n}_key").isNotNull()
                             for n in ("customer", "seller", "product")})
    if with_status:
        rows = rows.withColumn("status_group", F.when(F.col("order_status").isNotNull(),
                                                      status_group(F.col("order_status"))))
    if not with_date:
        rows = rows.drop("purchase_date")
    return rows.drop("customer_key", "seller_key", "product_key", "status_key", "date_purchase_key")
