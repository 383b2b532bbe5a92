"""Alert request arguments. Out-of-range values fall back to the default and are not clamped."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from tallyhouse.plans.movements import LOOKBACK_DAYS


@dataclass(frozen=True)
class PositiveIntArgument:
    """An integer argument from 1 to ``highest``, inclusive."""

    default: int
    highest: int = 2**63 - 1

    def value(self, requested: int) -> int:
        return requested if 1 <= requested <= self.highest else self.default

    def column(self, requested: Column) -> Column:
        return when(requested.between(1, self.highest), requested).otherwise(
            self.default
        )


# The service's defaults and limits.
DAYS_ARG = PositiveIntArgument(default=LOOKBACK_DAYS)
PAGE_ARG = PositiveIntArgument(default=1)
PER_PAGE_ARG = PositiveIntArgument(default=50, highest=100)
