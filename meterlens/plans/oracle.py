"""Building blocks for the reference SQL that states what a query returns.

The SQL runs in DuckDB over views named after the tables; the tests compare
each Spark query with it. The fragments keep the repeated cleaning and
most-frequent-value rules in one place.
"""

from __future__ import annotations

TIER_COLS = [f"consommation_level_{i}" for i in range(1, 5)]

# Exact repeats once, date parsed, rows with an unparsable date left out.
DATED_INVOICES = """
SELECT * REPLACE (CAST(try_strptime(invoice_date, '%Y-%m-%d') AS DATE) AS invoice_date)
FROM (SELECT DISTINCT * FROM {table})
WHERE regexp_full_match(invoice_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(invoice_date, '%Y-%m-%d') IS NOT NULL
"""

# Kept invoices: valid date on or after 2005-01-01, digit status at most 5, months at most 12.
CLEAN_INVOICES = """
SELECT * REPLACE (CASE WHEN regexp_full_match(counter_statue, '[0-9]+')
                       THEN TRY_CAST(counter_statue AS INTEGER) END AS counter_statue)
FROM ({dated})
WHERE invoice_date >= DATE '2005-01-01'
  AND regexp_full_match(counter_statue, '[0-9]+')
  AND TRY_CAST(counter_statue AS INTEGER) <= 5
  AND months_number <= 12
"""


def dated(table: str) -> str:
    return DATED_INVOICES.format(table=table)


def cleaned(table: str) -> str:
    return CLEAN_INVOICES.format(dated=dated(table))


def mode_cte(name: str, source: str, column: str, key: str = "client_id") -> str:
    """CTE ``name(key, column)``: most frequent non-NULL value per key, ties to the smallest."""
    return f"""{name} AS (
  SELECT {key}, {column} FROM (
    SELECT {key}, {column},
           row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column} ASC) AS rn
    FROM {source} WHERE {column} IS NOT NULL GROUP BY {key}, {column}
  ) WHERE rn = 1
)"""


def creation_serial(column: str = "creation_date") -> str:
    """Day count since 1899-12-30 of a ``dd/MM/yyyy`` text date, NULL when invalid."""
    return (
        f"CAST(CASE WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN date_diff('day', DATE '1899-12-30', CAST(try_strptime({column}, '%d/%m/%Y') AS DATE)) "
        f"END AS INTEGER)"
    )


def tier_total(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return " + ".join(f"{p}{t}" for t in TIER_COLS)


def meter_mismatch() -> str:
    return f"coalesce(({tier_total()}) <> (new_index - old_index), TRUE)"
