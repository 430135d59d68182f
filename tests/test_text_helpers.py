"""Pure-Python helpers: date-shape patterns and the rounding rewrite of the
reference SQL."""

import re

from carelake.functions.columns import pattern_regex
from carelake.functions.sqltext import decimal_rounding, smallest_per_key_sql, with_views


def test_pattern_regex_shapes():
    mdy = re.compile(pattern_regex("M/d/yyyy"))
    assert mdy.match("3/7/2019") and mdy.match("12/31/2019")
    assert not mdy.match("3/7/19") and not mdy.match(" 3/7/2019") and not mdy.match("2019-03-07")
    iso = re.compile(pattern_regex("yyyy-MM-dd"))
    assert iso.match("2019-04-00") and not iso.match("2019-4-1")
    dmy = re.compile(pattern_regex("dd/MM/yyyy"))
    assert dmy.match("31/02/2019") and not dmy.match("1/2/2019") and not dmy.match("01/02/2019 ")


def test_decimal_rounding_rewrites_each_round():
    sql = "SELECT round(avg(x), 2) AS a, round(count(*) * 100.0 / sum(n) OVER (), 1) AS b FROM t"
    out = decimal_rounding(sql)
    assert out.count("CAST(round(CAST(") == 2
    assert "CAST(avg(x) AS DECIMAL(38, 9)), 2)" in out
    assert "CAST(count(*) * 100.0 / sum(n) OVER () AS DECIMAL(38, 9)), 1)" in out
    assert decimal_rounding("SELECT 1") == "SELECT 1"


def test_sql_composition():
    sql = smallest_per_key_sql("SELECT * FROM t", ["k"], ["k", "v"])
    assert "PARTITION BY k ORDER BY k ASC NULLS FIRST, v ASC NULLS FIRST" in sql
    assert with_views("SELECT 1", a="SELECT 2").startswith("WITH a AS (SELECT 2)")
