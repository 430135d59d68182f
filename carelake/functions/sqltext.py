"""Small text helpers for the reference SQL kept beside each job.

The reference SQL states, in plain DuckDB SQL over the raw source tables,
what a job returns; tests run it and compare it with the Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence

MDY = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DMY = "[0-9]{2}/[0-9]{2}/[0-9]{4}"
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
INTEGER = "[+-]?[0-9]+"


def date_sql(expr: str, shape: str, fmt: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{shape}') "
            f"THEN CAST(try_strptime({expr}, '{fmt}') AS DATE) END")


def mdy_sql(expr: str) -> str:
    return date_sql(expr, MDY, "%m/%d/%Y")


def iso_sql(expr: str) -> str:
    return date_sql(expr, ISO, "%Y-%m-%d")


def dmy_sql(expr: str) -> str:
    return date_sql(expr, DMY, "%d/%m/%Y")


def decimal_sql(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '{DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END"


def integer_sql(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '{INTEGER}') THEN TRY_CAST({t} AS INTEGER) END"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ')"


def upper_trim_sql(expr: str) -> str:
    return f"trim(upper({expr}), ' ')"


def smallest_per_key_sql(inner: str, keys: Sequence[str], cols: Sequence[str]) -> str:
    """Keeps per key the smallest row by ``cols`` left to right, NULL first."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    return (f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _rn FROM ({inner}) AS _t) "
            f"AS _d WHERE _rn = 1")


def with_views(body: str, **views: str) -> str:
    """Prefixes ``body`` with named subqueries (in the given order)."""
    if not views:
        return body
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in views.items())
    return f"WITH {parts}\n{body}"


def decimal_rounding(sql: str) -> str:
    """Rewrites every ``round(x, n)`` to round the decimal value of ``x``.

    DuckDB rounds the binary double (75.69499... gives 75.69) while the
    reports round half-up on the decimal value (75.695 gives 75.70).
    """
    out, i = [], 0
    while True:
        j = sql.find("round(", i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        out.append(sql[i:j])
        depth, k, comma = 0, j + len("round("), -1
        start = k
        while True:
            ch = sql[k]
            if ch == "(":
                depth += 1
            elif ch == ")":
                if depth == 0:
                    break
                depth -= 1
            elif ch == "," and depth == 0:
                comma = k
            k += 1
        expr, places = sql[start:comma], sql[comma + 1:k].strip()
        out.append(f"CAST(round(CAST({expr} AS DECIMAL(38, 9)), {places}) AS DOUBLE)")
        i = k + 1
