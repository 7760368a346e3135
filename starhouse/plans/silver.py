"""The nine silver tables: cleaned copies of the bronze feeds at the same grain (geolocation per ZIP).

Each table reads only bronze and returns one lazy plan in which statistics
(medians, slopes, gaps) are fitted and joined back.  Seven tables carry the
load date ``as_of`` at midnight; items and the translation list do not.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.text import blank_to_label
from starhouse.operators.aggregate import collapse_points
from starhouse.operators.clean import canonicalize, complete_cases, fill_defaults, label_null
from starhouse.operators.enrich import expand_code
from starhouse.operators.impute import (
    impute_by_slope,
    impute_global_median,
    impute_group_median,
    median_gaps_micros,
    repair_timeline,
)

SIZES = ["product_length_cm", "product_height_cm", "product_width_cm"]
WEIGHT = "product_weight_g"
MEASURES = [WEIGHT, *SIZES]
COUNTS = ["product_name_length", "product_description_length", "product_photos_qty"]
CATEGORY = "product_category_name"
LOAD_DATE_SUFFIX = "_created_date"  # ends the name of every load date column


def load_date(as_of: dt.date | str | None = None) -> Column:
    """Midnight of the load day as timestamp_ntz; the current date when ``as_of`` is not given."""
    if as_of is None:
        day = F.current_date()
    else:
        day = F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")
    return day.cast("timestamp_ntz")


def stamp_load_date(df: DataFrame, col: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Add the load day at 00:00:00 as column ``col``."""
    return df.withColumn(col, load_date(as_of))


# products ------------------------------------------------------------------

def clean_category(products: DataFrame) -> DataFrame:
    """Category trimmed; NULL or blank becomes 'n/a', which then acts as a normal category."""
    return products.withColumn(CATEGORY, blank_to_label(CATEGORY))


def product_statistics(products: DataFrame) -> DataFrame:
    """Per cleaned category, in one aggregation pass: the medians and the weight slope.

    Each statistic only sees its own rows: medians the rows with weight and
    sizes all present (``median_rows``), the slope the rows with all four above
    0 (``training_rows``).  A category may have one kind of row and not the
    other; its other statistic is then NULL.
    """
    cleaned = clean_category(products)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in MEASURES])
    positive = reduce(lambda a, b: a & b, [F.col(c) > 0 for c in MEASURES])
    v = reduce(lambda a, b: a * b, [F.col(c).cast(T.DecimalType(38, 0)) for c in SIZES]).cast("double")
    w = F.col(WEIGHT).cast("double")
    return cleaned.groupBy(CATEGORY).agg(
        *[F.median(F.when(complete, F.col(c))).cast("double").alias(f"median_{c}") for c in MEASURES],
        F.count_if(complete).alias("median_rows"),
        (F.sum(F.when(positive, v * w)) / F.sum(F.when(positive, v * v))).alias("slope"),
        F.count_if(positive).alias("training_rows"),
    )


def size_medians(products: DataFrame) -> DataFrame:
    """Per cleaned category, medians of weight and sizes over rows with all four present."""
    stats = product_statistics(products)
    return stats.where(F.col("median_rows") > 0).select(CATEGORY, *[f"median_{c}" for c in MEASURES])


def weight_slopes(products: DataFrame) -> DataFrame:
    """Per cleaned category, the origin slope of weight on volume over rows with all four above 0."""
    stats = product_statistics(products)
    return stats.where(F.col("training_rows") > 0).select(CATEGORY, "slope", "training_rows")


def training_products(products: DataFrame) -> DataFrame:
    """Rows fit to learn medians ('medians') and the weight slope ('slope') from."""
    p = clean_category(products).select("product_id", CATEGORY, *MEASURES)
    return (complete_cases(p, MEASURES).select(F.lit("medians").alias("rows_for"), *p.columns)
            .unionByName(complete_cases(p, MEASURES, positive=True).select(F.lit("slope").alias("rows_for"),
                                                                           *p.columns)))


def impute_sizes(products: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Sizes with NULL or 0 filled by the category median (half to even), plus raw_* unrounded doubles."""
    cleaned = clean_category(products)
    stats = product_statistics(products) if stats is None else stats
    return impute_group_median(cleaned, CATEGORY, SIZES, stats, raw_prefix="raw_")


def impute_weights(products: DataFrame) -> DataFrame:
    """Weights NULL or at most 0 filled by slope times the unrounded imputed volume.

    Sizes and weight read the same per-category statistics, fitted in one
    aggregation and joined once.
    """
    stats = product_statistics(products)
    sized = impute_group_median(clean_category(products), CATEGORY, SIZES, stats, raw_prefix="raw_",
                                keep=["slope"])
    raw = ["raw_" + c for c in SIZES]
    return impute_by_slope(sized, CATEGORY, raw, WEIGHT, None)


def silver_products(products: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    out = fill_defaults(impute_weights(products), {c: 0 for c in COUNTS})
    cols = ["product_id", CATEGORY, *COUNTS, WEIGHT, *SIZES]
    return stamp_load_date(out.select(*cols), "product_created_date", as_of)


# orders --------------------------------------------------------------------

def silver_orders(orders: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every order with its approval, carrier and delivery times repaired by the median gaps."""
    return stamp_load_date(repair_timeline(orders, median_gaps_micros(orders)), "order_created_date", as_of)


def silver_order_items(items: DataFrame) -> DataFrame:
    """Item lines unchanged; a NULL in any of the seven columns fails the job."""
    guarded = [
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"order_items.{c} is NULL"))).otherwise(F.col(c)).alias(c)
        for c in items.columns
    ]
    return items.select(*guarded)


def silver_payments(payments: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return stamp_load_date(payments, "payments_created_date", as_of)


def silver_reviews(reviews: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Missing scores take the overall median; missing title and message become 'n/a', the rest trimmed."""
    scored = impute_global_median(reviews, "review_score")
    labelled = label_null(scored, ["review_comment_title", "review_comment_message"])
    return stamp_load_date(labelled, "review_created_date", as_of)


def silver_sellers(sellers: DataFrame, states: DataFrame, aliases: DataFrame,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """State code swapped for its name (code kept, untrimmed); city corrected on its trimmed lower-case key."""
    expanded = expand_code(sellers, "seller_state", states, "seller_state_abbr", trim=False)
    fixed = canonicalize(expanded, "seller_city", aliases, scope="seller", trim_key=True)
    return stamp_load_date(fixed, "seller_created_date", as_of)


def silver_customers(customers: DataFrame, states: DataFrame, aliases: DataFrame,
                     as_of: dt.date | str | None = None) -> DataFrame:
    """State code swapped for its trimmed name (trimmed code kept); city corrected on its untrimmed key."""
    expanded = expand_code(customers, "customer_state", states, "customer_state_abbr", trim=True)
    fixed = canonicalize(expanded, "customer_city", aliases, scope="customer", trim_key=False)
    return stamp_load_date(fixed, "customer_created_date", as_of)


def silver_geolocation(geo: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per ZIP prefix: mean position, smallest city and smallest state."""
    collapsed = collapse_points(geo, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                                "geolocation_city", "geolocation_state").drop("samples")
    return stamp_load_date(collapsed, "geolocation_created_date", as_of)


def silver_category_translation(translation: DataFrame) -> DataFrame:
    return translation.select("product_category_name", "product_category_name_english")


SILVER_TABLES = [
    "silver_products", "silver_orders", "silver_order_items", "silver_payments", "silver_reviews",
    "silver_sellers", "silver_customers", "silver_geolocation", "silver_category_translation",
]


class LazyTables(Mapping):
    """A read-only mapping that builds each table's plan on first access."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def build_silver(bronze: Mapping[str, DataFrame], as_of: dt.date | str | None = None) -> Mapping[str, DataFrame]:
    """All nine silver tables from the bronze feeds (keyed by feed name), each planned when first used."""
    b = bronze
    return LazyTables({
        "silver_products": lambda: silver_products(b["products"], as_of),
        "silver_orders": lambda: silver_orders(b["shop_orders"], as_of),
        "silver_order_items": lambda: silver_order_items(b["order_items"]),
        "silver_payments": lambda: silver_payments(b["order_payments"], as_of),
        "silver_reviews": lambda: silver_reviews(b["order_reviews"], as_of),
        "silver_sellers": lambda: silver_sellers(b["sellers"], b["states"], b["city_aliases"], as_of),
        "silver_customers": lambda: silver_customers(b["customers"], b["states"], b["city_aliases"], as_of),
        "silver_geolocation": lambda: silver_geolocation(b["geolocation"], as_of),
        "silver_category_translation": lambda: silver_category_translation(b["category_translation"]),
    })
