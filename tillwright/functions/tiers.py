"""Customer tiers from lifetime purchased quantity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.settings import TIER_CONSTANT_FROM, TIER_CONSTANT_TO, TIER_NEW_BELOW


def customer_tier(lifetime_quantity: Column, contiguous: bool = False) -> Column:
    """'new', 'constant' or 'gold'.

    The default keeps the warehouse's historical rule, where exactly 50 and
    customers without purchases fall through to 'gold'.  `contiguous=True`
    closes that gap: 50 to 100 is 'constant' and no purchases is 'new'.
    """
    q = lifetime_quantity
    if contiguous:
        return (F.when(q.isNull() | (q < TIER_NEW_BELOW), "new")
                .when(q <= TIER_CONSTANT_TO, "constant")
                .otherwise("gold"))
    return (F.when(q < TIER_NEW_BELOW, "new")
            .when(q.between(TIER_CONSTANT_FROM, TIER_CONSTANT_TO), "constant")
            .otherwise("gold"))
