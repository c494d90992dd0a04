"""Evaluate fitted models on held-out data."""

from datetime import datetime

import numpy
import pandas
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, lit

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.learning.approval import predict_report_approval
from tallyhouse.learning.categories import suggest_missing_category
from tallyhouse.learning.forecast import forecast_cost_center_spend
from tallyhouse.learning.saving import CUTOFF
from tallyhouse.learning.segments import segment_employees
from tallyhouse.learning.unusual import score_unusual_claims
from tallyhouse.operators.mutations import update
from tallyhouse.sources import Store, open_tables
from tests.company import days_ago, employee, expense, report
from tests.support import assert_rows, run_duckdb_sql, make_tables, values

JOBS = [
    predict_report_approval,
    suggest_missing_category,
    forecast_cost_center_spend,
    segment_employees,
    score_unusual_claims,
]


def update_after_cutoff(tables, name, time_column, **assignments):
    """Return the tables with `assignments` applied to rows of `name` at or after the cutoff."""
    changes = {column: lit(value) for column, value in assignments.items()}
    return {
        **tables,
        name: update(
            tables[name], col(time_column) >= timestamp_literal(CUTOFF), changes
        ),
    }


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).isEmpty()


@pytest.mark.parametrize("job", JOBS)
def test_edge_case_input_returns_finite_values(spark, odd_folder, job):
    result = job(spark, odd_folder)
    double_columns = [name for name, dtype in result.dtypes if dtype == "double"]
    pdf = result.toPandas()
    assert len(pdf) and numpy.isfinite(pdf[double_columns].to_numpy()).all()


def test_approval_model_meets_auc_and_calibration_without_leakage(
    spark, sample_folder, target
):
    scores = predict_report_approval(spark, sample_folder, target)
    sql = f"""SELECT report_id, approve_date IS NOT NULL AS approved
              FROM expense_reports WHERE creation_date >= '{CUTOFF}'"""
    pdf = (
        run_duckdb_sql(sql, sample_folder)
        .to_pandas()
        .merge(scores.toPandas(), how="outer")
    )
    num_positive = pdf.approved.sum()
    num_negative = (~pdf.approved).sum()
    auc = (
        pdf.probability.rank()[pdf.approved].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert pdf.probability.between(0, 1).all()
    assert auc >= 0.70
    assert pdf.probability.mean() == pytest.approx(pdf.approved.mean(), abs=0.05)

    store = Store(spark, target)
    assert store["approval_model_quality"].first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )
    LogisticRegressionModel.load(f"{target}/{store.marks['model.approval']}")

    outcomes = (
        "approve_date",
        "approve_by",
        "paid_date",
        "employee_amount_reimbursement",
    )
    tables = open_tables(spark, sample_folder)
    masked = update_after_cutoff(
        tables, "expense_reports", "creation_date", **dict.fromkeys(outcomes)
    )
    assert_rows(predict_report_approval(spark, masked), scores)


def test_single_class_training_data_predicts_constant_probability(spark, company):
    reports = [
        report(1, 1, 1, 9, "1"),
        report(2, 2, 2, 1, "1"),
        report(3, None, None, 0, None),
    ]
    tables = company | make_tables(spark, expense_reports=reports)
    first, second = values(
        predict_report_approval(spark, tables, cutoff=days_ago(5)), "probability"
    )
    assert first == second


def test_suggests_sole_known_category_or_null_without_training_data(spark, company):
    purchases = [expense(1, "Taxi ", "1"), expense(2, " ", "900")]
    tables = company | make_tables(spark, expenses=purchases)
    assert_rows(suggest_missing_category(spark, tables), [(2, True, "taxi")])
    untrained = suggest_missing_category(spark, tables, cutoff=days_ago(99))
    assert_rows(untrained, [(1, False, None), (2, True, None)])


def test_identical_profiles_share_a_segment(spark, company):
    reports = [report(n, 1 + n % 2, 1, 0, "1") for n in range(11)]
    members = segment_employees(
        spark, company | make_tables(spark, expense_reports=reports)
    )
    assert_rows(members, [(1, 6, 0), (2, 5, 0)])


def test_forecast_preserves_constant_spend_and_clamps_negative_spend_to_zero(
    spark, company
):
    months = [datetime(2023 + n // 12, n % 12 + 1, 15) for n in range(18)]
    reports = [
        report(n, 1, 1, 0, "60", creation_date=month) for n, month in enumerate(months)
    ]
    tables = company | make_tables(
        spark, expense_reports=[*reports, report(99, 3, 1, 0, "-24")]
    )
    forecast = forecast_cost_center_spend(spark, tables, months=1).drop("month")
    assert_rows(forecast, [(10, 60.0, 60.0), (20, -2.0, 0.0)])


def test_suggested_categories_match_held_out_labels(spark, sample_folder):
    suggestions = suggest_missing_category(spark, sample_folder)
    sql = f"""SELECT expense_id, lower(rtrim(expense_category, ' ')) AS category
              FROM expenses WHERE transaction_date >= '{CUTOFF}' OR category = ''"""
    pdf = (
        run_duckdb_sql(sql, sample_folder)
        .to_pandas()
        .merge(suggestions.toPandas(), how="outer")
    )
    assert pdf.notna().all(axis=None)
    assert (pdf.was_empty == (pdf.category == "")).all()
    assert (pdf.suggested == pdf.category)[~pdf.was_empty].mean() >= 0.65

    tables = open_tables(spark, sample_folder)
    masked = update_after_cutoff(
        tables, "expenses", "transaction_date", expense_category=""
    )
    masked_suggestions = suggest_missing_category(spark, masked)
    assert_rows(masked_suggestions.drop("was_empty"), suggestions.drop("was_empty"))


def test_forecast_error_does_not_exceed_baseline_error(spark, large_folder):
    forecast = forecast_cost_center_spend(spark, large_folder)
    sql = """SELECT cost_center, date_trunc('month', creation_date)::DATE AS month,
                    sum(employee_amount_reimbursement)::DOUBLE AS actual
             FROM expense_reports JOIN employees USING (employee_id)
             WHERE approve_by IS NOT NULL GROUP BY ALL"""
    spend = run_duckdb_sql(sql, large_folder).to_pandas()
    pdf = forecast.toPandas().merge(spend, how="left").fillna(0)
    assert (pdf.forecast - pdf.actual).abs().sum() <= (
        pdf.baseline - pdf.actual
    ).abs().sum()

    last_year = spend[
        pandas.to_datetime(spend.month).between("2023-07-01", "2024-06-01")
    ]
    means = last_year.groupby("cost_center").actual.sum() / 12
    assert list(pdf.baseline) == pytest.approx(
        list(pdf.cost_center.map(means).fillna(0))
    )

    tables = open_tables(spark, large_folder)
    masked = update_after_cutoff(
        tables, "expense_reports", "creation_date", approve_by=None
    )
    assert_rows(forecast_cost_center_spend(spark, masked), forecast)


def test_forecast_follows_trend(spark, company):
    months = [datetime(2022 + (6 + n) // 12, (6 + n) % 12 + 1, 15) for n in range(24)]
    reports = [
        report(n, 1, 1, 0, str(100 + 10 * n), creation_date=m)
        for n, m in enumerate(months)
    ]
    forecast = forecast_cost_center_spend(
        spark, company | make_tables(spark, expense_reports=reports)
    )
    assert [row.forecast > 1.1 * row.baseline for row in forecast.collect()] == [
        True
    ] * 3


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_folder, target):
    members = (
        segment_employees(spark, sample_folder, target)
        .toPandas()
        .set_index("employee_id")
    )
    sql = """SELECT employee_id, lower(rtrim(expense_category, ' ')) AS category
             FROM expense_reports
             JOIN expenses USING (expense_id) JOIN employees USING (employee_id)"""
    claims = run_duckdb_sql(sql, sample_folder).to_pandas()
    counts = pandas.crosstab(claims.employee_id, claims.category)
    report_counts = counts.sum(axis=1)
    top_categories = counts.sum().sort_values(ascending=False, kind="stable").index[:20]
    profiles = counts[top_categories].div(report_counts, axis=0)[report_counts >= 5]
    assert members.reports.to_dict() == report_counts[report_counts >= 5].to_dict()

    centroids = profiles.groupby(members.segment).mean()
    distances = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1), axis=1
    )
    assert (distances.idxmin() == members.segment.sort_index()).mean() >= 0.98
    assert (
        distances.min().sum()
        <= 0.70 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    for row in Store(spark, target)["segment_profiles"].collect():
        assert row.employees == (members.segment == row.segment).sum()
        assert row.mean_profile == pytest.approx(centroids.loc[row.segment].to_dict())


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    normal_claims = [
        (n, 1 + n % 2, ["Taxi", "Hotel"][n % 2], str(20 + n % 7), 0) for n in range(400)
    ]
    anomalies = [
        (500, 1, "Taxi", "9000", 0),
        (501, 1, "Hotel", "22", 0),
        (502, 2, "Hotel", "22", -300),
    ]
    claims = normal_claims + anomalies
    tables = make_tables(
        spark,
        employees=[employee(1), employee(2)],
        expenses=[expense(n, category, amount) for n, _, category, amount, _ in claims],
        expense_reports=[
            report(n, employee_id, n, age, amount)
            for n, employee_id, _, amount, age in claims
        ],
    )
    ranked = score_unusual_claims(spark, tables)
    assert values(ranked, "rank") == list(range(1, 404))
    top_anomalies = ranked.where("rank <= 3").select("report_id", "main_reason")
    assert_rows(top_anomalies, [(500, "amount"), (501, "claimant"), (502, "timing")])


def test_claims_without_matching_expense_are_ranked(spark, company):
    reports = [report(n, 1, 1, 0, "1") for n in range(20)]
    reports += [report(20, 1, None, 0, "1"), report(21, None, 99, 0, "1")]
    ranked = score_unusual_claims(
        spark, company | make_tables(spark, expense_reports=reports)
    )
    assert values(ranked, "report_id") == list(range(22))
    top_anomalies = ranked.where("rank <= 2").select("report_id", "main_reason")
    assert_rows(top_anomalies, [(20, "no_expense"), (21, "no_expense")])


@pytest.mark.parametrize(
    "spend, lowest, highest",
    [
        pytest.param(range(100, 1200, 100), 1100, 1300, id="eleven months of trend"),
        pytest.param([1200] * 3, 1199, 1201, id="a young center"),
        pytest.param([100, -100, 100], 25, 50, id="a refund"),
        pytest.param([400] + [100] * 39, 60, 95, id="a month long ago"),
    ],
)
def test_forecast_uses_full_monthly_history(spark, company, spend, lowest, highest):
    months = pandas.date_range(
        end="2024-06-01", periods=len(spend), freq="MS"
    ).to_pydatetime()
    reports = [
        report(n, 1, 1, 0, str(spend[n]), creation_date=m) for n, m in enumerate(months)
    ]
    tables = company | make_tables(spark, expense_reports=reports)
    assert (
        lowest
        < forecast_cost_center_spend(spark, tables, months=1).first().forecast
        < highest
    )
