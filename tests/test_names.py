"""Tests for qualified model table names and collation in user-supplied SQL."""

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr, regexp_replace

from tallyhouse.changes import edits
from tallyhouse.changes.guarded import get_matching_rows, update_rows
from tallyhouse.changes.previews import preview_matching_rows
from tallyhouse.changes.script import Statement
from tallyhouse.cli import main
from tallyhouse.errors import ChangeRefused
from tallyhouse.functions.patterns import rewrite_sql_for_collation
from tallyhouse.model import EXPENSE_MODEL
from tallyhouse.operators.constraints import Check, audit
from tallyhouse.plans.load import refresh_expense_model
from tallyhouse.plans.names import query_model, query_model_by_name
from tallyhouse.plans.typed_load import store_expense_tables
from tallyhouse.sources import Store
from tests.lines import line, with_line_ids
from tests.support import assert_rows, pushed_filters, make_tables, values


@pytest.fixture(scope="module")
def stored(spark, company, tmp_path_factory):
    store_path = str(tmp_path_factory.mktemp("model") / "store")
    store_expense_tables(spark, company, store_path)
    return store_path


@pytest.fixture
def store(spark, stored, tmp_path):
    return Store(spark, shutil.copytree(stored, tmp_path / "the caller's store"))


@pytest.mark.parametrize(
    "where, expected",
    [
        ("expense_currency = 'EUR'", [2]),
        ("expense_currency <> 'usd  '", [2, 3, 4, 5]),
        ("expense_category IN ('MEAL', ' ')", [1, 2, 6]),
        ("expense_category BETWEEN 'hotel' AND 'MEAL'", [1, 2, 4, 5]),
        ("expense_category LIKE 'MEAL%' AND expense_category NOT RLIKE 'S$'", [1, 2]),
        ("expense_category = 'Méal' OR expense_category = 'meal\t'", []),
        (
            "expense_id IN (SELECT expense_id FROM expense.report WHERE approve_by = ' ')",
            [5],
        ),
        ("expense.expense_id = 1 AND length('expense.report') = 14", [1]),
    ],
)
def test_predicates_ignore_only_case_and_trailing_spaces(
    spark, company, where, expected
):
    matched_df = preview_matching_rows(spark, company, "expense.expense", where)
    assert matched_df.dtypes == company["expenses"].dtypes
    assert_rows(matched_df, company["expenses"].where(col("expense_id").isin(expected)))


def test_collation_applies_to_column_predicates_and_audit_checks(store):
    matched_df = get_matching_rows(
        store, EXPENSE_MODEL, "expense", col("expense_currency") == "EUR"
    )
    assert values(matched_df, "expense_currency") == ["eur "]
    no_meals_check = Check("expense", "no_meals", "expense_category = 'MEAL'")
    assert values(audit(store, [no_meals_check]), "violations") == [2]


def test_collation_rewrite_changes_only_pattern_operands():
    for unchanged_sql in (
        "a = 'not like this' -- or like 'that\n OR unlike = \"a like b\"",
        "`a like b` = t.like /* split(a, b) */ OR own.split(a, b) = r'\\' OR c = 'split(a, b)'",
        "a), ((b, c",
    ):
        assert rewrite_sql_for_collation(unchanged_sql) == unchanged_sql
    assert (
        rewrite_sql_for_collation("a not  like 'x'")
        == "a COLLATE UTF8_LCASE not  like 'x'"
    )
    expected_sql = "NOT `like`((a) COLLATE UTF8_LCASE,(b) COLLATE UTF8_LCASE)"
    assert rewrite_sql_for_collation("NOT like(a,b)") == expected_sql


@pytest.mark.parametrize(
    "where, expected",
    [
        ("regexp_like(expense_currency, '^EUR')", [2]),
        ("NOT like (expense_currency, '%U%')", [3, 4]),
        (
            "(expense_currency)LIKE('E%') OR expense_currency ILIKE ANY ('i%', 'x%')",
            [2, 3],
        ),
        ("regexp_count(expense_currency, '[ER]') = 2 AND expense_id < 4", [2]),
        ("regexp_instr(concat(expense_currency, ',', ')'), 'E') = 1", [2]),
        ("regexp_replace(expense_currency, '^E', 'o') = 'OUR'", [2]),
        (
            "regexp_replace(regexp_replace(expense_currency, 'E', ''), 'U', '') LIKE 'R%'",
            [2],
        ),
        ("regexp_extract(expense_currency, '^E(.*)', 1) = 'UR'", [2]),
        ("regexp_substr(expense_currency, '^E.*') = expense_currency", [2]),
        ("array_contains(regexp_extract_all(expense_currency, '^E(.*)'), 'UR')", [2]),
        ("array_contains(split(expense_currency, '^E'), 'UR')", [2]),
        ("str_to_map('k:' || expense_currency)['K'] = 'EUR'", [2]),
        ("'EUR or so' LIKE expense_currency || '%'", [2]),
        ("'in EUR !' LIKE '%' || expense_currency || '!'", [2]),
        (
            "regexp_replace('EUR !', expense_currency, expense_category) LIKE 'MEAL%!'",
            [2],
        ),
        ("expense_currency COLLATE UTF8_BINARY LIKE 'E%'", []),
        (
            "(expense_currency COLLATE UTF8_BINARY) RLIKE '^[Ei]|^U.D$' AND expense_id < 4",
            [1],
        ),
        ("regexp_like(collate(expense_currency, 'UTF8_BINARY'), '^E')", []),
    ],
)
def test_patterns_ignore_case_and_return_collated_results(
    spark, company, where, expected
):
    matched_df = preview_matching_rows(spark, company, "expense.expense", where)
    assert values(matched_df, "expense_id") == expected


def test_update_rows_supports_patterns_in_column_expressions(store):
    currency = col("expense_currency")
    predicate = (
        currency.like("E%") & (currency == "EUR") & currency.between("EUR", "EUR")
    )
    new_currency = regexp_replace(currency, r"^E(\w)", "it's $1")
    with store.change() as txn:
        update_rows(
            txn, EXPENSE_MODEL, "expense", predicate, {"expense_currency": new_currency}
        )
    stored_df = store["expense"].where("expense_id < 4").select("expense_id", currency)
    assert_rows(stored_df, [(1, "USD"), (2, "it's ur "), (3, "INR")])
    with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
        get_matching_rows(store, EXPENSE_MODEL, "expense", col("nothing").like("E%"))


def test_queries_can_group_by_regex_results(store):
    stem_expr = "regexp_replace(expense_category, 'S$', '')"
    sql = f"SELECT {stem_expr} = 'MEAL', count(*) FROM expense.expense GROUP BY {stem_expr}"
    assert_rows(query_model(store, sql), [(True, 3), (False, 2), (False, 1)])


def test_dml_matches_with_collation_and_stores_strings_verbatim(store):
    original_dtypes = store["expense"].dtypes
    new_category = expr(
        "nvl2(nullif(expense_currency, 'EUR'), expense_category, 'Abroad  ')"
    )
    edits.update_where(
        store, "expense", "expense_category = 'MEAL'", expense_category=new_category
    )
    deleted_df = edits.delete_where(store, "expense.expense", "expense_category = ' '")
    assert values(deleted_df, "expense_id") == [6]
    assert store["expense"].dtypes == original_dtypes
    assert_rows(
        store["expense"]
        .select("expense_category", "expense_currency")
        .where("expense_id < 4"),
        [("Meal", "USD"), ("Abroad  ", "eur "), ("Meals", "INR")],
    )


@pytest.mark.usefixtures("spread_out")
def test_collation_applies_to_join_and_grouping_keys(store):
    aggs = "count(*), array(min(expense_currency))"
    grouped_df = query_model(
        store, f"SELECT {aggs} FROM expense.expense GROUP BY expense_category;"
    )
    assert [dtype for _, dtype in grouped_df.dtypes] == ["bigint", "array<string>"]
    assert_rows(grouped_df, [(2, ["eur "]), (1, ["INR"]), (2, [" EUR"]), (1, ["USD"])])
    self_join = (
        "expense.expense AS a JOIN expense.expense AS b USING (expense_category)"
    )
    joined_df = store.spark.sql(
        f"SELECT a.expense_id FROM {self_join} WHERE b.expense_id = 2"
    )
    assert_rows(joined_df, [(1,), (2,)])
    assert any("EqualTo(expense_id,2)" in scan for scan in pushed_filters(joined_df))


def test_table_functions_join_model_tables_with_collation(store):
    sql = """SELECT expense_id, total FROM frequent_expense_types()
             JOIN expense.expense ON expense_category = expense_type WHERE expense_type = 'MEAL'"""
    assert_rows(query_model(store, sql), [(1, 2), (2, 2)])


def test_catalog_views_reflect_changes_and_refreshes_across_sessions(spark, store):
    store.attach()
    other_session = spark.newSession()
    snapshot_df = other_session.table("expense.report")
    edits.delete_where(Store(spark, store.root), "expense.report", "report_id > 2")
    assert (other_session.table("expense.report").count(), snapshot_df.count()) == (
        2,
        6,
    )

    refresh_expense_model(
        spark, make_tables(spark, load_rows=with_line_ids(line("report"))), store.root
    )
    row_counts = {
        name: other_session.table(f"expense.{name}").count()
        for name in EXPENSE_MODEL.names
    }
    assert row_counts == {"employee": 0, "expense": 0, "exception": 0, "report": 1}


def test_load_registers_catalog_views_only_if_names_are_unused(
    spark, company, tmp_path
):
    spark.sql("DROP DATABASE IF EXISTS expense CASCADE")
    source_tables = make_tables(spark, load_rows=with_line_ids(line("report")))
    refresh_expense_model(spark, source_tables, str(tmp_path / "first"))
    assert spark.table("expense.report").count() == 1
    store_expense_tables(spark, company, str(tmp_path / "second"))
    assert spark.table("expense.report").count() == 1


def test_change_to_unattached_store_does_not_affect_catalog_views(spark, stored, store):
    Store(spark, stored).attach()
    edits.delete_where(store, "expense.report", "true")
    assert spark.table("expense.report").count() == 6


def test_drop_database_keeps_data_and_unrelated_database_is_not_reused(
    spark, store, capsys
):
    store.attach()
    for statement in (
        "DROP DATABASE expense CASCADE",
        "DROP DATABASE tallyhouse_files CASCADE",
    ):
        spark.sql(statement)
    spark.sql("CREATE DATABASE expense")
    with pytest.raises(ValueError, match="another database named expense"):
        store.attach()
    store.offer_names()
    assert spark.sql("SHOW TABLES IN expense").where("NOT isTemporary").isEmpty()
    spark.sql("DROP DATABASE expense")
    main(["query_model", "--store", store.root, "--sql", "TABLE expense.employee"])
    assert "kim4@corp.example" in capsys.readouterr().out


def test_rejects_unknown_names_and_non_query_statements(spark, store):
    for sql in ("TABLE expense.nothing", "TABLE camp.user", "DROP VIEW expense.report"):
        with pytest.raises(
            ValueError, match="TABLE_OR_VIEW_NOT_FOUND|PARSE_SYNTAX_ERROR"
        ):
            query_model(store, sql)
    for table in ("payroll.report", "expense.nothing", "camp.report", "camp.user"):
        with pytest.raises(ValueError, match="No model|Load the camp model"):
            query_model_by_name(
                spark, {}, store.root, changes=[Statement(1, table, "true")]
            )
    with pytest.raises(ValueError, match="No model is named payroll"):
        query_model_by_name(spark, {}, store.root, model="payroll")


def test_statements_see_earlier_changes_and_commit_atomically(spark, store):
    is_unclaimed = "expense_id NOT IN (SELECT expense_id FROM expense.report)"
    changes = [
        Statement(1, "expense.report", "approve_by = 'KIM NO1'"),
        Statement(2, "expense.expense", is_unclaimed),
        Statement(3, "expense.employee", "false", {"employee_given_budget": "0"}),
    ]
    sql = "SELECT expense_id FROM expense.expense"
    with pytest.raises(ChangeRefused):
        query_model_by_name(spark, {}, store.root, changes=changes, sql=sql)
    assert Store(spark, store.root).version == store.version
    remaining_df = query_model_by_name(
        spark, {}, store.root, changes=changes[:2], sql=sql
    )
    assert_rows(remaining_df, [(4,), (5,)])
