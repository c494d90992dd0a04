"""Tests that approximate aggregates match exact results within their documented error bounds."""

from math import ceil, floor

import pytest

from tallyhouse.expenses import estimates
from tallyhouse.expenses.reports import expenses_in_usd
from tallyhouse.plain_sql import plain_sql
from tallyhouse.quality.profile import approx_column_profile
from tests.support import row_multiset, run_duckdb_sql


@pytest.fixture(params=["large_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_claimants(spark, folder):
    sql = """
        SELECT lower(rtrim(expense_category, ' ')), period, count(*), count(DISTINCT employee_id)
        FROM (SELECT *, unnest([strftime(creation_date, '%Y-%m'), 'all']) AS period
              FROM expense_reports)
        JOIN expenses USING (expense_id) WHERE employee_id IS NOT NULL GROUP BY ALL"""
    exact_counts = {
        row[:3]: row[3] for row in row_multiset(run_duckdb_sql(sql, folder))
    }
    approx_counts = {
        row[:3]: row[3]
        for row in row_multiset(estimates.approx_distinct_claimants(spark, folder))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_amount_quantiles(spark, folder):
    sql = f"""
        SELECT lower(rtrim(expense_category, ' ')), list_sort(list(expense_amount))
        FROM ({plain_sql(expenses_in_usd)}) GROUP BY ALL"""
    amounts = dict(iter(row_multiset(run_duckdb_sql(sql, folder))))
    rows = estimates.approx_amount_quantiles(spark, folder).collect()
    assert {row.category: row.expenses for row in rows} == {
        k: len(v) for k, v in amounts.items()
    }
    for category, n, *quantiles in rows:
        sorted_amounts = amounts[category]
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(floor((q - 0.005) * n), 1)
            max_rank = min(ceil((q + 0.005) * n) + 1, n)
            assert (
                float(sorted_amounts[min_rank - 1])
                <= estimate
                <= float(sorted_amounts[max_rank - 1])
            )


def test_frequent_purposes(spark, folder):
    sql = "SELECT lower(rtrim(report_purpose, ' ')), count(*) FROM expense_reports GROUP BY ALL"
    exact_counts = dict(iter(row_multiset(run_duckdb_sql(sql, folder))))
    n = sum(exact_counts.values())
    approx_counts = dict(estimates.approx_frequent_purposes(spark, folder).collect())
    assert {
        purpose for purpose, count in exact_counts.items() if count >= 0.005 * n
    } <= set(approx_counts)
    for purpose, estimate in approx_counts.items():
        assert exact_counts[purpose] >= 0.004 * n
        assert abs(estimate - exact_counts[purpose]) <= 0.001 * n


def test_frequent_purposes_when_cardinality_exceeds_sketch_capacity(spark):
    purpose = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 260 = 1 THEN 'near' ELSE string(id) END"
    reports_df = spark.range(400_000, numPartitions=8).selectExpr(
        f"{purpose} AS report_purpose"
    )
    frequent_df = estimates.approx_frequent_purposes(
        spark, {"expense_reports": reports_df}
    )
    assert dict(frequent_df.collect()) == pytest.approx({"": 2000}, abs=400)


def test_column_profile(spark, folder):
    rows = approx_column_profile(spark, folder).collect()
    assert len(rows) == 33
    for row in rows:
        values = run_duckdb_sql(
            f"SELECT {row.column_name} FROM {row.table_name}", folder
        )[0].to_pylist()
        non_null_values = [value for value in values if value is not None]
        texts = [
            value.rstrip(" ") for value in non_null_values if isinstance(value, str)
        ]
        assert (row.row_count, row.null_count) == (
            len(values),
            len(values) - len(non_null_values),
        )
        assert row.max_length == max(map(len, texts), default=None)
        distinct_count = len({text.lower() for text in texts} or set(non_null_values))
        assert row.distinct_values == pytest.approx(distinct_count, rel=0.06, abs=2)
