"""SQL text shared by the DuckDB statements used to test the jobs.

The statements restate each job in plain SQL over the same Parquet
tables (registered as views under their table names).  They use integer
arithmetic for every rounded mean so that a midpoint is decided exactly,
the same way the decimal arithmetic of the Spark jobs decides it.
"""


def sql_micro(expr: str) -> str:
    """A money/distance double as an integer count of millionths."""
    return f"CAST(ROUND(({expr}) * 1000000) AS HUGEINT)"


def sql_round_div(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (den > 0)."""
    return (
        f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
        f"ELSE -((-2 * ({num}) + ({den})) // (2 * ({den}))) END)"
    )


def sql_exact_mean(expr: str, digits: int = 2) -> str:
    """Aggregate: exact mean of ``expr`` rounded half away from zero, as a double."""
    total = f"SUM({sql_micro(expr)})"
    count = f"COUNT({expr})"
    scaled = f"{total} * {10 ** digits}"
    den = f"{count} * 1000000"
    return (
        f"(CASE WHEN {count} = 0 THEN NULL ELSE "
        f"CAST({sql_round_div(scaled, den)} AS DOUBLE) / {10 ** digits} END)"
    )


def sql_ratio(num: str, den: str, digits: int) -> str:
    """``num / den`` of whole numbers rounded half away from zero; 0 when den is 0."""
    scaled = f"CAST({num} AS HUGEINT) * {10 ** digits}"
    return (
        f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE "
        f"CAST({sql_round_div(scaled, f'CAST({den} AS HUGEINT)')} AS DOUBLE) / {10 ** digits} END)"
    )


def sql_minutes(start: str, end: str) -> str:
    """Minute boundaries crossed between two timestamps."""
    return f"date_diff('minute', {start}, {end})"
