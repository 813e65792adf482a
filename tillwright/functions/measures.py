"""Exact sale measures.

cogs = quantity x unit_price, tax = cogs x rate, total = cogs + tax and
gross_income = total x margin / 100, in fixed decimal types wide enough that
nothing is rounded.  The margin is multiplied by 0.01 rather than divided by
100 so the result stays a decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.schemas import COGS, INCOME, MONEY
from tillwright.settings import TAX_RATE


def cogs(quantity: Column, unit_price: Column) -> Column:
    return (quantity.cast("decimal(10,0)") * unit_price).cast(COGS)


def sale_measures(quantity: Column, unit_price: Column, margin: Column,
                  tax_rate: Decimal = TAX_RATE) -> dict[str, Column]:
    c = cogs(quantity, unit_price)
    tax = (c * F.lit(tax_rate)).cast(MONEY)
    total = (c + tax).cast(MONEY)
    income = (total * margin * F.lit(Decimal("0.01"))).cast(INCOME)
    return {"cogs": c, "tax": tax, "total": total, "gross_income": income}


def sale_total(quantity: Column, unit_price: Column, tax_rate: Decimal = TAX_RATE) -> Column:
    c = cogs(quantity, unit_price)
    return (c + (c * F.lit(tax_rate)).cast(MONEY)).cast(MONEY)
