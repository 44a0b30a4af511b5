"""podrisk: portfolio risk aggregation on Spark.

Reads daily hierarchical risk exports and an archive of valuation workbooks,
rolls Delta, Gamma and Vega up by pod, asset and strategy, builds ticker-group
time series and combines both into daily and week-over-week exposure tables.
"""

from podrisk.config import DEFAULT, RiskConfig

__all__ = ["DEFAULT", "RiskConfig"]
