"""Column expressions for energy amounts, costs and forecast error."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

KWH_DECIMALS = 6


@dataclass(frozen=True)
class Price:
    """A flat ``rate`` per kWh and a ``scale`` factor applied to costs in reports."""

    rate: float = 0.11
    scale: float = 1.0

    def of(self, kwh: Column) -> Column:
        """Return the scaled cost of ``kwh``."""
        return kwh * self.rate * self.scale


# Bills and weather reports show unscaled cost; the anomaly and forecast charts scale it by 10.
DEFAULT_PRICE = Price()
CHART_PRICE = Price(scale=10.0)


def round_kwh(kwh: Column) -> Column:
    """Round away order-dependent floating-point error so that sums can be compared or deduplicated."""
    return F.round(kwh, KWH_DECIMALS)


def quantile_loss(actual: Column, forecast: Column, quantile: float) -> Column:
    """Return the pinball loss: ``quantile`` per kWh of under-forecast, ``1 - quantile`` per kWh of over-forecast."""
    return greatest(
        (actual - forecast) * quantile, (forecast - actual) * (1 - quantile)
    )
