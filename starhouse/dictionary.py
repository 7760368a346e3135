"""The data dictionary: what every table of the warehouse and each of its columns holds.

Bronze tables are described by their feeds.  Silver tables keep the meaning of the feed's columns but for those named
here, and gold tables are described in full.
"""

from __future__ import annotations

from starhouse import schemas

LOAD_DATE = "Day on which the row was loaded, at midnight"

# Silver table: its feed, what it holds, and the columns whose meaning differs from the feed's.
SILVER: dict[str, tuple[str, str, dict[str, str]]] = {
    "silver_products": ("products", "Products with labelled categories and completed sizes and weights", {
        "product_category_name": "Category in Portuguese, 'n/a' if missing",
        "product_created_date": LOAD_DATE}),
    "silver_orders": ("shop_orders", "Orders whose missing or misplaced milestones were repaired", {
        "order_approved_at": "Payment approval time, estimated where it was missing or out of order",
        "order_delivered_carrier_date": "Hand-over to the carrier, estimated where it was missing or out of order",
        "order_delivered_customer_date": "Delivery to the customer, estimated where it was missing or out of order",
        "order_created_date": LOAD_DATE}),
    "silver_order_items": ("order_items", "Item lines of orders, complete in every column", {}),
    "silver_payments": ("order_payments", "Payments of orders with their load date", {
        "payments_created_date": LOAD_DATE}),
    "silver_reviews": ("order_reviews", "Customer reviews with completed scores and labelled comments", {
        "review_score": "Score from 1 to 5, the median of all scores where it was missing",
        "review_comment_title": "Free-text title, 'n/a' if missing",
        "review_comment_message": "Free-text message, 'n/a' if missing",
        "review_created_date": LOAD_DATE}),
    "silver_sellers": ("sellers", "Sellers with corrected cities and full state names", {
        "seller_city": "Seller city, known misspellings corrected",
        "seller_state": "Full state name",
        "seller_state_abbr": "Two-letter state code",
        "seller_created_date": LOAD_DATE}),
    "silver_customers": ("customers", "Customers with corrected cities and full state names", {
        "customer_city": "Customer city, known misspellings corrected",
        "customer_state": "Full state name",
        "customer_state_abbr": "Two-letter state code",
        "customer_created_date": LOAD_DATE}),
    "silver_geolocation": ("geolocation", "One position, city and state per ZIP code prefix", {
        "geolocation_lat": "Mean latitude of the ZIP's samples, degrees",
        "geolocation_lng": "Mean longitude of the ZIP's samples, degrees",
        "geolocation_city": "First of the ZIP's city names in binary order",
        "geolocation_state": "First of the ZIP's state codes in binary order",
        "geolocation_created_date": LOAD_DATE}),
    "silver_category_translation": ("category_translation", "Portuguese to English category names", {}),
}

# Gold table: what it holds, and its columns.
GOLD: dict[str, tuple[str, dict[str, str]]] = {
    "dim_customers": ("Customers as a dimension of sales", {
        "customer_key": "Key of the customer within this publish",
        "customer_id": "Customer key issued per order",
        "customer_unique_id": "The person behind one or more customer ids",
        "customer_city": "Customer city, known misspellings corrected",
        "customer_state": "Full state name",
        "customer_city_lat": "Latitude of the customer's ZIP, 0 if unknown",
        "customer_city_lng": "Longitude of the customer's ZIP, 0 if unknown"}),
    "dim_sellers": ("Sellers as a dimension of sales", {
        "seller_key": "Key of the seller within this publish",
        "seller_id": "Seller id of the shop",
        "seller_city": "Seller city, known misspellings corrected",
        "seller_state": "Full state name",
        "seller_city_lat": "Latitude of the seller's ZIP, 0 if unknown",
        "seller_city_lng": "Longitude of the seller's ZIP, 0 if unknown"}),
    "dim_products": ("Products as a dimension of sales", {
        "product_key": "Key of the product within this publish",
        "product_id": "Product id of the shop",
        "product_weight_g": "Weight in grams, estimated where it was missing",
        "product_length_cm": "Length in centimetres, the category's median where it was missing",
        "product_height_cm": "Height in centimetres, the category's median where it was missing",
        "product_width_cm": "Width in centimetres, the category's median where it was missing",
        "product_category_name": "Category in Portuguese, 'n/a' if missing"}),
    "dim_status": ("Order statuses and their groups", {
        "status_key": "Key of the status within this publish",
        "status": "Status of the order as sent by the shop",
        "status_group": "final, in_progress or canceled"}),
    "dim_calendar": ("Dates on which orders were placed", {
        "date_key": "Key of the date within this publish",
        "date_ymd": "The date",
        "date_year": "Year",
        "date_month": "Month, 1 to 12",
        "date_day": "Day of the month",
        "month_name": "English month name, padded to nine characters",
        "date_weekday": "English weekday name, padded to nine characters",
        "weekday_iso_number": "Weekday from Monday 1 to Sunday 7",
        "week_of_year": "ISO week",
        "day_of_year": "Day of the year",
        "quarter": "Quarter, 1 to 4",
        "is_weekend": "Whether the date is a Saturday or Sunday",
        "is_holiday": "Whether the date is a holiday; none are known yet",
        "yyyymmdd": "The date as yyyyMMdd",
        "yyyymm": "The month as yyyyMM",
        "iso_date": "The date as yyyy-MM-dd"}),
    "fact_sales": ("Sales, one row per item line of an order", {
        "order_key": "Number of the line among all sales of this publish",
        "order_id": "Order the line belongs to",
        "order_item_id": "Line number within the order",
        "customer_key": "The buyer in dim_customers",
        "seller_key": "The seller in dim_sellers",
        "product_key": "The product in dim_products",
        "status_key": "The order's status in dim_status",
        "date_purchase_key": "The purchase date in dim_calendar",
        "price": "Price of the line",
        "freight_value": "Freight charged for the line",
        "total": "Price plus freight"}),
}


def describe(layer: str, table: str) -> tuple[str, dict[str, str]]:
    """What a table holds, and what each of its columns holds."""
    if layer == "bronze":
        return schemas.TABLE_COMMENTS[table], schemas.column_comments(table)
    if layer == "silver":
        feed, comment, changed = SILVER[table]
        return comment, {**schemas.column_comments(feed), **changed}
    return GOLD[table]
