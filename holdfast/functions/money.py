"""Retention offer costs and benefits, from the confusion counts `tp`, `fp`, `tn` and `fn`."""

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


@dataclass(frozen=True)
class Offer:
    """A discount on the next month, offered to every user predicted to churn.

    All recipients are assumed to be retained. Amounts are dollars; fields are numbers or columns.
    """

    monthly_price: int | Column = 15
    retention_cost: int | Column = 10
    lifetime_months: int | Column = 12
    annual_rate: float | Column = 0.05

    @classmethod
    def from_columns(cls) -> "Offer":
        """Create an offer whose fields reference the columns of the same names."""
        return cls(**{field.name: col(field.name) for field in fields(cls)})

    def offers(self) -> Column:
        return col("tp") + col("fp")

    def spend(self) -> Column:
        return self.offers() * self.retention_cost

    def revenue(self) -> Column:
        """Return next month's revenue with the campaign, net of its cost."""
        return (self.offers() + col("tn")) * self.monthly_price - self.spend()

    def no_action_revenue(self) -> Column:
        """Return next month's revenue without the campaign."""
        return (col("tn") + col("fp")) * self.monthly_price

    def short_term_benefit(self) -> Column:
        """Return next month's incremental revenue from the campaign."""
        return col("tp") * self.monthly_price - self.spend()

    def lifetime_value(self) -> Column:
        """Return a retained user's lifetime revenue, discounted as a lump sum due in one month."""
        growth_factor = lit(1.0) + self.annual_rate
        payments = lit(self.monthly_price).cast("double") * self.lifetime_months
        return when(growth_factor > 0, payments / F.pow(growth_factor, 1 / 12))

    def ltv_benefit(self) -> Column:
        """Return the lifetime value of true positives minus the offer cost for false positives."""
        return col("tp") * self.lifetime_value() - col("fp") * self.retention_cost
