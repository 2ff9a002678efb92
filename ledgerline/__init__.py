"""ledgerline: trading-data ELT on Apache Spark.

Raw trading tables (users, instruments, trades, cash transactions, risk events)
are cleaned into staging DataFrames, aggregated into daily volume and per-user
activity models, and published as customer and risk marts. A declarative
quality suite gates publication, and an insight job turns ranked extracts into
language-model prompts and parses the replies.

Every transformation is a plain ``DataFrame -> DataFrame`` function; nothing
runs until an action is called, so Catalyst sees each job as one plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
