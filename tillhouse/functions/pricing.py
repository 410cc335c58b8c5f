"""Order line pricing. Monetary values are exact decimals here; reports cast to double as their last step."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive range of valid coupon ids. Other coupons give no discount, even if they are in the coupons table.
VALID_COUPON_RANGE = (1, 10)

# An amount in cents times an integer percentage needs at most four decimal places.
MONEY_TYPE = "decimal(38,4)"


def is_valid_coupon(
    coupon_id: Column, valid_range: tuple[int, int] = VALID_COUPON_RANGE
) -> Column:
    """Check that the coupon id is non-null and within ``valid_range``. The result is never null."""
    return coupon_id.isNotNull() & coupon_id.between(*valid_range)


def coupon_discount(
    total: Column,
    coupon_id: Column,
    percent: Column,
    valid_range: tuple[int, int] = VALID_COUPON_RANGE,
) -> Column:
    """Return ``total * percent / 100`` for a valid coupon (null if either value is null), otherwise 0."""
    return (
        F.when(
            is_valid_coupon(coupon_id, valid_range),
            total * percent * F.lit(Decimal("0.01")),
        )
        .otherwise(0)
        .cast(MONEY_TYPE)
    )
