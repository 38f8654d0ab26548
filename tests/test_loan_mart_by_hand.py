"""The loan-holiday mart and its diagnostics on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.jobs import loans

JAN, FEB, MAR, END = dt.date(2018, 1, 1), dt.date(2018, 2, 1), dt.date(2018, 3, 1), dt.date(2999, 12, 31)
DEALS = (
    "deal_rk long, deal_num string, deal_name string, deal_sum double, client_rk long, agreement_rk long, deal_start_date date, "
    "department_rk long, product_rk long, deal_type_cd string, effective_from_date date, effective_to_date date, feed_row long"
)
HOLIDAYS = (
    "deal_rk long, loan_holiday_type_cd string, loan_holiday_start_date date, loan_holiday_finish_date date, loan_holiday_fact_finish_date date, "
    "loan_holiday_finish_flg boolean, loan_holiday_last_possible_date date, effective_from_date date, effective_to_date date"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("loans")
    deal = lambda rk, product, start, row, name="d": (rk, f"n{rk}", name, 5.0, 7, 8, JAN, 9, product, "c", start, END, row)
    deals = [deal(1, 10, JAN, 1, "first"), deal(1, 10, JAN, 2, "again"), deal(1, 10, FEB, 3), deal(2, 99, JAN, 4), deal(3, None, MAR, 5)]
    holidays = [(1, "h", JAN, FEB, None, False, MAR, JAN, JAN), (1, "h", JAN, FEB, None, False, MAR, dt.date(2018, 1, 15), END), (5, "h", JAN, FEB, None, None, MAR, JAN, END)]
    products = [(10, "Car", JAN, END, 1), (10, "Car loan", FEB, END, 2)]
    for name, rows, schema in (
        ("deal_info", deals, DEALS), ("loan_holiday", holidays, HOLIDAYS),
        ("product", products, "product_rk long, product_name string, effective_from_date date, effective_to_date date, feed_row long"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_deal_version_has_its_holiday_and_product(spark, folder):
    """A holiday or product version joins only where it starts on the same day; the mart's dates are the holiday's."""
    rows = loans.loan_holiday_mart(spark, folder).collect()
    got = {(r.deal_rk, r.deal_name, r.product_rk, r.product_name, r.effective_from_date, r.effective_to_date, r.loan_holiday_type_cd) for r in rows}
    assert len(rows) == 4 and got == {
        (1, "first", 10, "Car", JAN, JAN, "h"), (1, "d", 10, "Car loan", None, None, None),
        (2, "d", 99, None, None, None, None), (3, "d", None, None, None, None, None),
    }
    assert {(r.deal_number, r.deal_sum, r.client_rk, r.agreement_rk, r.department_rk, r.deal_start_date) for r in rows if r.deal_rk == 1} == {("n1", 5.0, 7, 8, 9, JAN)}


def test_periods_are_counted_per_table(spark, folder):
    rows = loans.loan_mart_period_profile(spark, folder).collect()
    counts = {tuple(r)[:-1]: r[-1] for r in rows}
    of = lambda part: {k[1:]: n for k, n in counts.items() if part in k[0]}
    start, end = "effective_from_date", "effective_to_date"
    assert of("deal_info") == {(start, JAN): 3, (start, FEB): 1, (start, MAR): 1, (end, END): 5}
    assert of("holiday_info") == {(start, JAN): 1, (start, None): 3, (end, JAN): 1, (end, None): 3}
    assert of("product") == {(start, JAN): 1, (start, FEB): 1, (end, END): 2}


def test_products_that_the_product_table_lacks(spark, folder):
    """A null product is never found to be missing."""
    assert [tuple(r) for r in loans.loan_mart_orphan_products(spark, folder).collect()] == [(99, None)]
