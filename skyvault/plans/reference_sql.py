"""DuckDB reference SQL for some queries, kept beside their operators as ``.sql`` files.

Each statement reads the raw extracts registered as views under their table
names and states independently what the query returns; tests compare the
Spark result with it.
"""

from __future__ import annotations

import os

_OPERATORS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "operators")
REFERENCE_QUERIES = ("clean_amount_text", "dim_routes", "fact_flights", "fact_flight_costs", "most_frequent_value",
                     "question_intents")


def reference_sql(name: str) -> str:
    with open(os.path.join(_OPERATORS, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in REFERENCE_QUERIES}
