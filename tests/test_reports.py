"""Test the five standard reports against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.errors import ConstraintViolation
from tallyhouse.expenses import publish, reports, table_functions
from tallyhouse.sources import Store
from tests.company import COMPANY_TABLES, TODAY, days_ago, employee, expense, report
from tests.support import assert_rows, make_tables, values


def test_spend_depends_on_approver_not_approval_date(spark, company):
    spend_df = reports.spend_by_cost_center(spark, company, days_ago(5), TODAY)
    assert_rows(spend_df, [(10, Decimal("51.86")), (20, Decimal(7)), (30, None)])


def test_spend_bounds_are_inclusive_timestamps(spark, company):
    def get_cost_centers(start, end):
        return values(
            reports.spend_by_cost_center(spark, company, start, end), "cost_center"
        )

    assert get_cost_centers(days_ago(3), days_ago(3)) == [10, 20]
    assert get_cost_centers(days_ago(5), days_ago(3).date()) == []
    assert get_cost_centers(TODAY, days_ago(5)) == []


@pytest.mark.parametrize("bounds", [(None, TODAY), (TODAY, None)])
def test_spend_rejects_null_bound_before_reading(spark, bounds):
    with pytest.raises(ValueError, match="required"):
        reports.spend_by_cost_center(spark, "no/such/folder", *bounds)


def test_usd_conversion_is_exact_and_leaves_unknown_currencies_unconverted(
    spark, company
):
    expected_amounts = ["40.25", "11.6116", "60", "300", "-80", "5"]
    converted_df = reports.expenses_in_usd(spark, company).select(
        "expense_id", "expense_amount"
    )
    assert_rows(converted_df, enumerate(map(Decimal, expected_amounts), start=1))
    assert converted_df.dtypes[1][1] == "decimal(24,4)"


def test_usd_conversion_accepts_custom_exchange_rates(spark, company):
    converted_df = reports.expenses_in_usd(spark, company, {"SYP": Decimal("0.0001")})
    assert values(converted_df.where("expense_id = 4"), "expense_amount") == [
        Decimal("0.03")
    ]


def test_rejected_expenses_depend_on_approval_date(spark, company):
    expected = [("Hotel", Decimal(-80), "Report 3", "Visit", "Kim No3")]
    assert_rows(reports.rejected_expenses(spark, company), expected)


def test_frequent_expense_types_ignore_case_but_keep_plurals_distinct(spark, company):
    assert_rows(
        reports.frequent_expense_types(spark, company), [("Meal", 2), ("Hotel", 2)]
    )
    assert reports.frequent_expense_types(spark, company, min_count=1).count() == 4


def test_reimbursements_filter_by_employee(spark, company):
    result_df = reports.employee_reimbursements(
        spark, company, 2, days_ago(3), days_ago(2)
    )
    assert_rows(result_df, [(2, "Visit", Decimal("40.25")), (2, "Visit", Decimal(300))])


@pytest.mark.parametrize(
    "arguments",
    [
        (None, days_ago(5), TODAY),
        (2, None, TODAY),
        (2, TODAY, days_ago(5)),
        (99, days_ago(5), TODAY),
    ],
)
def test_reimbursements_are_empty_for_invalid_arguments(spark, company, arguments):
    assert reports.employee_reimbursements(spark, company, *arguments).isEmpty()


def test_table_functions_match_dataframe_reports(spark, company):
    table_functions.register_table_functions(spark, company)
    bounds = f"TIMESTAMP_NTZ '{days_ago(3)}', TIMESTAMP_NTZ '{days_ago(2)}'"
    for employee_id in (2, 99):
        assert_rows(
            spark.sql(
                f"SELECT * FROM employee_reimbursements({bounds}, {employee_id})"
            ),
            reports.employee_reimbursements(
                spark, company, employee_id, days_ago(3), days_ago(2)
            ),
        )
    assert_rows(
        spark.sql("SELECT * FROM frequent_expense_types(1)"),
        reports.frequent_expense_types(spark, company, 1),
    )


def test_strict_mode_rejects_values_that_violate_declared_schema(spark, company):
    narrow = table_functions.reimbursements_declared_shape
    valid_df = narrow(spark, company, days_ago(3), days_ago(3), strict=True)
    assert values(valid_df, "employee_code") == ["2    ", "3    "]
    with pytest.raises(ConstraintViolation, match="report_id=2"):
        narrow(spark, company, days_ago(5), TODAY, strict=True)


def test_smallint_count_overflow_returns_null_or_raises_in_strict_mode(spark):
    tables = {"expenses": spark.range(32768).selectExpr("'Taxi' AS expense_category")}
    result_df = table_functions.expense_types_declared_shape(spark, tables)
    assert_rows(result_df, [("Taxi", "Taxi".ljust(20), None, False)])
    with pytest.raises(ConstraintViolation):
        table_functions.expense_types_declared_shape(spark, tables, strict=True)


def test_rebuilding_one_month_of_claim_facts_preserves_other_partitions(
    spark, company, target
):
    april_report = report(8, 2, 1, 30, "1")
    may_reports = COMPANY_TABLES["expense_reports"]
    initial_tables = company | make_tables(
        spark, expense_reports=[april_report, *may_reports]
    )
    publish.build_claim_facts(spark, initial_tables, target)
    updated_tables = company | make_tables(
        spark, expense_reports=[*may_reports[:2], report(9, 2, 1, 31, "1")]
    )
    publish.build_claim_facts(spark, updated_tables, target, months=[date(2024, 5, 15)])
    assert values(Store(spark, target)["claim_facts"], "report_id") == [1, 2, 8]


def test_claim_facts_keep_reports_with_nulls_unmatched_keys_and_duplicates(spark):
    paid_report = report(1, 1, 1, 1, "5", paid_date=TODAY, approve_date=None)
    tables = make_tables(
        spark,
        employees=[employee(1), employee(2, last_name=None), employee(None)],
        expenses=[expense(1, "Taxi", "4"), expense(None, "Meals", "9")],
        expense_exceptions=[
            {"expense_id": expense_id, "exception_code": code}
            for expense_id, code in [
                (9, "B "),
                (9, "b"),
                (9, "a"),
                (9, None),
                (None, "c"),
            ]
        ],
        expense_reports=[
            paid_report,
            paid_report,
            report(2, 2, 9, 30, None),
            report(3, None, None, 1, "1", creation_date=None, approve_date=None),
        ],
    )
    assert_rows(
        publish.build_claim_facts(spark, tables),
        [
            *[(1, date(2024, 5, 1), "Kim No1", 10, "Taxi", 4, 5, "paid", 0, [])] * 2,
            (
                2,
                date(2024, 4, 1),
                None,
                10,
                None,
                None,
                None,
                "approved",
                4,
                ["a", "b"],
            ),
            (3, None, None, None, None, None, 1, "open", 0, []),
        ],
    )
