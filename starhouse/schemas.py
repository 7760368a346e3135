"""Declared schemas, column comments and load contracts of the raw feeds.

Schemas are declared, never inferred: every feed binds by position to the
types below.  ``MAX_LENGTH`` and ``REQUIRED`` are the bronze load contract
(string limits in characters, columns that may not be NULL) and ``DECIMALS``
the fixed-point types money and coordinates must fit.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(20, 16)

# (column, type, comment) per feed, in file order.
_FEEDS: dict[str, list[tuple[str, T.DataType, str]]] = {
    "customers": [
        ("customer_id", S, "Customer key issued per order"),
        ("customer_unique_id", S, "The person behind one or more customer ids"),
        ("customer_zip_code_prefix", S, "First five digits of the ZIP code; leading zeros matter"),
        ("customer_city", S, "City as typed by the customer"),
        ("customer_state", S, "Two-letter state code"),
    ],
    "geolocation": [
        ("geolocation_zip_code_prefix", S, "First five digits of the ZIP code"),
        ("geolocation_lat", COORD, "Latitude of one GPS sample, degrees"),
        ("geolocation_lng", COORD, "Longitude of one GPS sample, degrees"),
        ("geolocation_city", S, "City name recorded with the sample"),
        ("geolocation_state", S, "Two-letter state code recorded with the sample"),
    ],
    "order_items": [
        ("order_id", S, "Order the line belongs to"),
        ("order_item_id", I, "Line number 1..n within the order"),
        ("product_id", S, "Product sold on the line"),
        ("seller_id", S, "Seller shipping the line"),
        ("shipping_limit_date", TS, "Latest time the seller may hand the line to the carrier"),
        ("price", MONEY, "Price of the line"),
        ("freight_value", MONEY, "Freight charged for the line"),
    ],
    "order_payments": [
        ("order_id", S, "Order paid"),
        ("payment_sequential", I, "Sequence number of the payment within the order"),
        ("payment_type", S, "Means of payment"),
        ("payment_installments", I, "Number of instalments"),
        ("payment_value", MONEY, "Amount paid"),
    ],
    "order_reviews": [
        ("review_id", S, "Review key; one review may cover several orders"),
        ("order_id", S, "Order reviewed"),
        ("review_score", I, "Score from 1 to 5"),
        ("review_comment_title", S, "Free-text title"),
        ("review_comment_message", S, "Free-text message"),
        ("review_creation_date", TS, "Day the review survey was sent"),
        ("review_answer_timestamp", TS, "Time the survey was answered"),
    ],
    "shop_orders": [
        ("order_id", S, "Order key"),
        ("customer_id", S, "Customer key of the order"),
        ("order_status", S, "Status of the order as sent by the shop"),
        ("order_purchase_timestamp", TS, "Purchase time"),
        ("order_approved_at", TS, "Payment approval time"),
        ("order_delivered_carrier_date", TS, "Hand-over to the carrier"),
        ("order_delivered_customer_date", TS, "Delivery to the customer"),
        ("order_estimated_delivery_date", TS, "Delivery date promised at purchase"),
    ],
    "products": [
        ("product_id", S, "Product key"),
        ("product_category_name", S, "Category in Portuguese snake case"),
        ("product_name_length", I, "Characters in the product name"),
        ("product_description_length", I, "Characters in the product description"),
        ("product_photos_qty", I, "Number of published photos"),
        ("product_weight_g", I, "Weight in grams"),
        ("product_length_cm", I, "Length in centimetres"),
        ("product_height_cm", I, "Height in centimetres"),
        ("product_width_cm", I, "Width in centimetres"),
    ],
    "sellers": [
        ("seller_id", S, "Seller key"),
        ("seller_zip_code_prefix", S, "First five digits of the seller's ZIP code"),
        ("seller_city", S, "Seller city as registered"),
        ("seller_state", S, "Two-letter state code"),
    ],
    "category_translation": [
        ("product_category_name", S, "Category in Portuguese"),
        ("product_category_name_english", S, "Category in English"),
    ],
    "states": [
        ("id", L, "State number"),
        ("state_code", S, "Two-letter state code"),
        ("state_name", S, "Full state name"),
    ],
    "city_aliases": [
        ("scope", S, "Feed the alias applies to: seller or customer"),
        ("alias", S, "Lower-case wrong spelling"),
        ("city", S, "Right spelling"),
    ],
    "monthly_indicators": [
        ("yyyymm", S, "Month as yyyyMM"),
        ("indicator", S, "Indicator name"),
        ("value", T.DoubleType(), "Indicator value"),
    ],
}

# The ten feeds the bronze layer loads, in load order.
BRONZE_FEEDS = [
    "customers", "geolocation", "order_items", "order_payments", "order_reviews",
    "shop_orders", "products", "sellers", "category_translation", "states",
]

# Caller-supplied lookups that are read as they are.
LOOKUPS = ["city_aliases", "monthly_indicators"]

TABLE_COMMENTS = {
    "customers": "Customers, one row per customer id, as delivered by the shop",
    "geolocation": "GPS samples of ZIP code prefixes",
    "order_items": "Item lines of orders",
    "order_payments": "Payments of orders",
    "order_reviews": "Customer reviews of orders",
    "shop_orders": "Orders with their milestone timestamps",
    "products": "Product catalogue with sizes and weight",
    "sellers": "Sellers with their location",
    "category_translation": "Portuguese to English category names",
    "states": "State codes and names",
    "city_aliases": "Known wrong city spellings and their corrections",
    "monthly_indicators": "Monthly economic indicators",
}

# Maximum string length in characters, per feed and column (the bronze contract).
MAX_LENGTH: dict[str, dict[str, int]] = {
    "customers": {"customer_id": 50, "customer_unique_id": 50, "customer_zip_code_prefix": 30,
                  "customer_city": 100, "customer_state": 2},
    "geolocation": {"geolocation_zip_code_prefix": 30, "geolocation_city": 50, "geolocation_state": 2},
    "order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_payments": {"order_id": 50, "payment_type": 50},
    "order_reviews": {"review_id": 50, "order_id": 50},
    "shop_orders": {"order_id": 50, "customer_id": 50, "order_status": 50},
    "products": {"product_id": 50, "product_category_name": 100},
    "sellers": {"seller_id": 50, "seller_zip_code_prefix": 10, "seller_city": 100, "seller_state": 2},
    "category_translation": {"product_category_name": 100, "product_category_name_english": 100},
    "states": {"state_code": 2, "state_name": 50},
}

# Columns that may never be NULL.
REQUIRED: dict[str, list[str]] = {
    "order_items": [name for name, _, _ in _FEEDS["order_items"]],
    "states": ["id"],
}


def schema(feed: str) -> T.StructType:
    """Declared schema of a feed, with each column's comment in its metadata."""
    return T.StructType([
        T.StructField(name, dtype, True, {"comment": comment})
        for name, dtype, comment in _FEEDS[feed]
    ])


def columns(feed: str) -> list[str]:
    return [name for name, _, _ in _FEEDS[feed]]


def column_comments(feed: str) -> dict[str, str]:
    return {name: comment for name, _, comment in _FEEDS[feed]}


def decimal_columns(feed: str) -> dict[str, T.DecimalType]:
    return {name: dtype for name, dtype, _ in _FEEDS[feed] if isinstance(dtype, T.DecimalType)}
