"""Data-quality report semantics."""

from __future__ import annotations

from silverline.operators.quality import expect_not_null, expect_regex, quality_report
from silverline.plans.suppliers import EMAIL_PATTERN, supplier_report, supplier_rules


def test_report_rows_and_percentages(spark):
    # Made-up supplier contacts for the test.
    rows = [(1, "A", "a@x.io", "1 Main"), (2, None, "b@x.io\n", "2 Main"), (3, "C", None, None),
            (4, "D", "not an email", "4 Main"), (5, "E", "é@x.io", "5 Main")]
    df = spark.createDataFrame(rows, "id long, supplier_name string, contact_email string, address string")
    out = {r.column: r for r in supplier_report(df).collect()}
    name, email, addr = out["supplier_name"], out["contact_email"], out["address"]
    assert (name.status, name.unexpected_count, name.element_count, name.unexpected_percent, name.percent) == \
        ("FAILED", 1, 5, 20.0, 80.0)
    # A final line break is allowed by $; accented letters and the plain text fail; NULL is ignored.
    assert (email.unexpected_count, email.element_count, email.unexpected_percent) == (2, 5, 50.0)
    assert email.expectation_type == "expect_column_values_to_match_regex"
    assert addr.unexpected_count == 1 and len(supplier_rules()) == 3


def test_all_null_column_under_regex_passes(spark):
    df = spark.createDataFrame([(None,), (None,)], "e string")
    row = quality_report(df, [expect_regex("e", EMAIL_PATTERN)]).first()
    assert (row.status, row.unexpected_count, row.unexpected_percent, row.percent) == ("PASSED", 0, 0.0, 100.0)


def test_report_is_one_aggregate(spark):
    df = spark.createDataFrame([(1,), (None,)], "x int")
    plan = quality_report(df, [expect_not_null("x"), expect_not_null("x")])._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("Scan") == 1
