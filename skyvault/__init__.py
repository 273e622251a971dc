"""skyvault: an airline analytics warehouse built on Spark DataFrames.

Raw airline extracts (flights, bookings, costs, customers, loyalty events and
customer feedback) are typed and cleaned, historised as SCD2 snapshots and a
Data Vault, modelled as a star schema, and published as KPI views, rule-based
labels, wide tables, analyses, BI measures and vector search over feedback.
Every step is a function from DataFrames to a DataFrame, planned by Catalyst.
"""

from skyvault.session import DEFAULT_RUN_TS, get_session, work_root

__all__ = ["DEFAULT_RUN_TS", "get_session", "work_root"]
