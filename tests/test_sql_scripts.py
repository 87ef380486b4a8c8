from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest

from crashmart.sources.sql_scripts import translate_to_spark_sql, split_statements

TOLLS_CTE = "WITH tolls AS (SELECT * FROM (VALUES ('a', 'x', 1), ('a', 'y', 2), (NULL, 'y', 4)) v(k, j, n))"


def test_split_ignores_semicolons_in_quotes_and_comments():
    script = "SELECT ';', `a;b` -- it's; fine\n;;/* ; */ SELECT 'it''s;'; -- the end"
    assert split_statements(script) == [
        "SELECT ';', `a;b` -- it's; fine",
        "/* ; */ SELECT 'it''s;'",
    ]


@pytest.mark.parametrize(
    "ending",
    [
        "GROUP BY CUBE (t.k, t.j) -- having (no) total\nHAVING GROUPING(t.k) + GROUPING(t.j) < 2 ORDER BY 3, k, j",
        "group by rollup (t.k, t.j) having grouping(t.j) = 1 and sum(n) > 4 -- grand total",
        "GROUP BY CUBE (t.k, t.j) HAVING GROUPING(t.k) = 0 ORDER BY total DESC, k, j LIMIT 3",
    ],
)
def test_labelled_subtotals_can_be_filtered_by_grouping(spark, ending):
    select_list = "coalesce(t.k, 'From (all') k, coalesce(t.j, '') j, sum(n) total"
    statement = f"{TOLLS_CTE} SELECT {select_list} -- labelled\nFROM tolls t {ending}"
    assert (
        spark.sql(translate_to_spark_sql(statement)).collect()
        == duckdb.connect().sql(statement).fetchall()
    )


def test_numeric_cast_without_precision_preserves_decimals(spark):
    statement = "SELECT round((1.0 / 8)::NUMERIC, 2), 1.26::numeric(3, 1), '::numeric'"
    assert spark.sql(translate_to_spark_sql(statement)).first() == (
        Decimal("0.13"),
        Decimal("1.3"),
        "::numeric",
    )


def test_spark_compatible_statements_are_unchanged():
    for statement in (
        "SELECT k FROM t GROUP BY k HAVING count(*) > 1",
        "SELECT 'HAVING GROUPING(k)' FROM t",
    ):
        assert translate_to_spark_sql(statement) == statement
