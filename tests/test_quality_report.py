"""The one-pass quality report agrees with the rule-by-rule checks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starhouse import jobs
from starhouse.operators.quality import key_fanout


def test_report_counts_match_individual_checks(spark, odd):
    report = {(r["layer"], r["table_name"], r["rule"]): r for r in jobs.quality_report(spark, odd).collect()}

    def per_table(df, col="table_name"):
        return Counter(r[col] for r in df.collect())

    expect = {}
    for rule, df in [("not_null", jobs.check_not_null(spark, odd)),
                     ("value_range", jobs.check_value_ranges(spark, odd)),
                     ("chronology", jobs.check_chronology(spark, odd)),
                     ("trimmed_text", jobs.check_trimmed_text(spark, odd)),
                     ("unique_key", jobs.check_unique_keys(spark, odd)),
                     ("key_fanout", jobs.check_lookup_key_fanout(spark, odd))]:
        for table, n in per_table(df).items():
            expect[("bronze", table, rule)] = n
    expect[("bronze", "shop_orders", "delivered_timestamps")] = jobs.check_delivered_timestamps(spark, odd).count()
    expect[("bronze", "order_payments", "payment_value")] = jobs.check_payment_values(spark, odd).count()
    contract = Counter()
    for r in jobs.enforce_bronze_contract(spark, odd).collect():
        contract[r["table_name"]] += r["rows"]
    for table, n in contract.items():
        expect[("bronze", table, "contract")] = n
    expect[("bronze", "customers", "orphan_zip")] = jobs.check_orphan_customer_zips(spark, odd).count()
    expect[("bronze", "customers", "repairable_zip")] = jobs.find_repairable_zips(spark, odd).count()
    expect[("silver", "sellers", "orphan_city")] = jobs.check_orphan_seller_cities(spark, odd).count()
    for key, n in expect.items():
        assert report[key]["violations"] == n, key
    for key, row in report.items():
        if key not in expect and key[2] != "row_count":
            assert row["violations"] == 0, key
        assert row["passed"] == (row["violations"] == 0)
    assert report[("bronze", "products", "value_range")]["severity"] == "warning"
    assert report[("bronze", "shop_orders", "not_null")]["severity"] == "error"
    assert report[("silver", "sellers", "row_count")]["severity"] == "warning"


def test_rows_differing_only_in_where_a_null_is_are_variants(spark):
    rows = spark.createDataFrame([("k", None, "a"), ("k", "a", None), ("k", "a", None), ("one", "a", "b"), (None, "a", "b")],
                                 "id string, x string, y string")
    found = key_fanout(rows, "t", F.col("id")).collect()
    assert [tuple(r) for r in found] == [("t", "k", 3, 2)]
