"""Tests for the command-line interface, including ad hoc SQL queries."""

import pytest

from cartlake import cli
from cartlake.plans.sales_reports import WEEKLY_REVENUE_SQL
from tests.support import assert_matches_sql

STATEMENTS = {
    "derived_table": """
        SELECT user_id, sum(amount) AS total
        FROM (SELECT * FROM daily_transactions WHERE amount BETWEEN 100 AND 500)
        GROUP BY user_id HAVING count(*) > 1""",
    "comma_join": """
        WITH known AS (SELECT DISTINCT user_id, country FROM shop_users),
        located AS (
            SELECT country, amount FROM daily_transactions AS paid, known
            WHERE paid.user_id = known.user_id AND country IS NOT NULL
        )
        SELECT 'in ' || country AS place, count(*) AS rows_cnt, avg(amount) AS mean
        FROM located GROUP BY country ORDER BY 2 DESC, 1 LIMIT 2""",
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("name", STATEMENTS)
def test_sql_command_resolves_tables_by_name(spark, awkward_dir, tmp_path, name):
    assert (
        cli.main(["sql", STATEMENTS[name], awkward_dir, "--out-dir", str(tmp_path)])
        == 0
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path)), STATEMENTS[name], awkward_dir)


def test_report_command_writes_output_or_prints_plan(
    spark, awkward_dir, tmp_path, capsys
):
    command = ["report", "plans.sales_reports.weekly_revenue", awkward_dir]
    assert cli.main([*command, "--out-dir", str(tmp_path)]) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), WEEKLY_REVENUE_SQL, awkward_dir
    )
    assert cli.main([*command, "--explain"]) == 0
    assert "Physical Plan" in capsys.readouterr().out


def test_exit_code_reports_job_success_or_failure(empty_dir, tmp_path):
    raw_dir = str(tmp_path)
    out_dir = str(tmp_path / "out")
    (tmp_path / "transactions_2024-01-02.csv").touch()
    assert cli.main(["daily-transactions", raw_dir, out_dir, "2024-01-01"]) == 0
    assert (
        cli.main(
            [
                "daily-transactions",
                raw_dir,
                out_dir,
                "2024-01-01",
                "--until",
                "2024-01-02",
            ]
        )
        == 1
    )
    assert cli.main(["batch-marts", raw_dir, out_dir]) == 1
    assert cli.main(["lakehouse", empty_dir, out_dir]) == 1
