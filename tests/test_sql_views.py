"""Test ad hoc SQL execution and parity between the SQL views and DataFrame reports."""

from __future__ import annotations

import sqlite3
from contextlib import closing
from datetime import date, timedelta

import pytest

from tallyhouse import load_tables
from tallyhouse.analytics.reports import REPORTS
from tallyhouse.analytics.views import StatementError, register_views, run_statements
from tallyhouse.plans import adhoc
from tests.support import collect_as_text, rows_of


@pytest.fixture(scope="class", params=["awkward_dir", "sample_dir"])
def registered(spark, request):
    tables = load_tables(spark, request.getfixturevalue(request.param))
    register_views(tables)
    return tables


class TestScript:
    @pytest.mark.parametrize("name", REPORTS)
    def test_view_equals_report(self, spark, registered, name):
        view = spark.table(name)
        report = REPORTS[name](registered)
        assert view.dtypes == report.dtypes
        assert rows_of(view) == rows_of(report)


def test_report_script_registers_views_for_later_queries(spark, tiny_dir):
    adhoc.sql_report_script(spark, tiny_dir)
    joined_df = spark.sql("""SELECT region_id, total_revenue, avg_days_to_ship
           FROM regional_sales JOIN shipping_days_by_region USING (region_name)
           JOIN regions USING (region_name) ORDER BY 1""")
    assert collect_as_text(joined_df) == ["1, 2000.00, 4.00", "2, 744.40, 2.33"]


def test_parameter_binding_prevents_sql_injection(spark, tiny_dir):
    statement = "SELECT total_orders FROM regional_sales WHERE region_name = :region"

    def run_query(region):
        return rows_of(
            adhoc.user_sql_over_views(spark, tiny_dir, statement, {"region": region})
        )

    assert run_query("South") == [(3,)]
    # Simulate a SQL injection attempt.
    assert run_query("' OR '' = '") == []


def test_supports_sqlite_date_functions(spark, tiny_dir):
    statement = """
        SELECT strftime('%d.%m.%Y', order_date), julianday(ship_date) - julianday(order_date),
               julianday('2000-01-01'), strftime('%m', '2024-02-30')
        FROM sales_orders WHERE order_id = 3"""
    result = adhoc.user_sql_over_views(spark, tiny_dir, statement)
    assert rows_of(result) == [("28.02.2024", 2.0, 2451544.5, None)]


def test_replacing_views_does_not_affect_earlier_result(spark, tiny_dir, empty_dir):
    first_df = adhoc.user_sql_over_views(
        spark, tiny_dir, "SELECT count(*) FROM monthly_revenue"
    )
    second_df = adhoc.user_sql_over_views(
        spark, empty_dir, "SELECT count(*) FROM monthly_revenue"
    )
    assert (rows_of(first_df), rows_of(second_df)) == ([(6,)], [(0,)])


def test_strftime_matches_sqlite_and_rejects_unsupported_specifiers(spark, tiny_dir):
    pattern = "%Y-%W, %w %j %F %H:%M:%S 100%%Y"
    days = [str(date(2022, 12, 20) + timedelta(offset)) for offset in range(400)]
    with closing(sqlite3.connect(":memory:")) as conn:
        sqlite_pattern = pattern.replace("%F", "%Y-%m-%d")
        expected = [
            conn.execute("SELECT strftime(?, ?)", (sqlite_pattern, day)).fetchone()
            for day in days
        ]

    def format_dates(pattern):
        statement = "SELECT strftime(:pattern, col) FROM explode(split(:days, ' '))"
        params = {"pattern": pattern, "days": " ".join(days)}
        return adhoc.user_sql_over_views(spark, tiny_dir, statement, params)

    assert rows_of(format_dates(pattern)) == expected
    with pytest.raises(Exception, match="strftime does not support %Q"):
        format_dates("%Y-%Q").collect()


def test_orders_alias_is_registered_only_on_request(spark, tiny_dir):
    session = spark.newSession()
    statement = "SELECT count(*) FROM orders"
    register_views(load_tables(session, tiny_dir))
    assert not session.catalog.tableExists("orders")
    result = adhoc.user_sql_over_views(session, tiny_dir, statement, orders_as="orders")
    assert rows_of(result) == [(load_tables(spark, tiny_dir).orders.count(),)]


def test_script_is_split_on_semicolons_outside_quotes_and_comments(spark):
    script = """
        -- The first; it's short.
        SELECT 'a;\\'' AS `b;`;;
        /* The second;
           on two lines. */ SELECT :number
        ; -- The end;"""
    results = run_statements(spark, script, {"number": 2})
    assert list(map(rows_of, results)) == [[("a;'",)], [(2,)]]


def test_rerun_clears_stale_results(spark, tmp_path):
    def read_outputs():
        return {
            path.parent.stem: path.read_text() for path in tmp_path.glob("*/part-*")
        }

    adhoc.write_query_results(
        spark, "SELECT 1 AS a; SELECT 2 AS b, 3 AS B", str(tmp_path)
    )
    assert read_outputs() == {"statement_1": "a\n1\n", "statement_2": "b,B_2\n2,3\n"}
    adhoc.write_query_results(spark, "SELECT 4 AS c", str(tmp_path))
    assert read_outputs() == {"statement_1": "c\n4\n", "statement_2": "no_result\n"}


@pytest.mark.parametrize(
    "fault", ["SELECT nothing", "SELECT strftime('%Q', ship_date)"]
)
def test_failing_statement_is_reported_and_aborts_script(
    spark, tiny_dir, tmp_path, fault
):
    register_views(load_tables(spark, tiny_dir))
    script = f"SELECT 1; {fault} FROM sales_orders; SELECT 3"
    with pytest.raises(StatementError, match="Statement 2 failed") as exc_info:
        adhoc.write_query_results(spark, script, str(tmp_path))
    assert fault in str(exc_info.value)
    assert not list(tmp_path.glob("statement_3*"))


def test_date_functions_work_in_group_by_queries(spark, tiny_dir):
    statement = """
        SELECT strftime('%Y', o.order_date) AS year,
               CASE WHEN CAST(strftime('%m', o.order_date) AS INTEGER) <= 6
                    THEN 1 ELSE 2 END AS half,
               ROUND(AVG(julianday(o.ship_date) - julianday(o.order_date)), 1)
        FROM sales_orders o GROUP BY year, half ORDER BY year, half"""
    result = adhoc.user_sql_over_views(spark, tiny_dir, statement)
    assert collect_as_text(result) == ["2024, 1, 3.5", "2024, 2, 1.0", "2025, 1, 3.3"]
