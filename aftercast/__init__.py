"""Score competing forecasts against actuals with Apache Spark."""

from aftercast.periods import Period
from aftercast.rules import DEFAULT_RULES, Rules, SplitRule

__all__ = ["DEFAULT_RULES", "Period", "Rules", "SplitRule"]
