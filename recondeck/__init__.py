"""recondeck: table reconciliation on Spark.

Compares a keyed source table with a copy that should match it, turns the
differences into dated findings, keeps those findings in a partitioned ledger
with one cycle per day, resolves failures that stop recurring, routes open
failures to an issue tracker as deduplicated requests and repairs the copy.
Every step is a DataFrame plan; nothing runs row by row on the driver.
"""

__version__ = "0.1.0"
