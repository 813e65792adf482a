"""Business constants of the warehouse, used as default arguments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Value-added tax applied to the cost of goods of every sale.
TAX_RATE = Decimal("0.05")

# Customer tiers by lifetime purchased quantity: below 50 is 'new', 51 to 100
# is 'constant'; anything else (exactly 50, above 100, no purchases) is 'gold'.
TIER_NEW_BELOW = 50
TIER_CONSTANT_FROM = 51
TIER_CONSTANT_TO = 100

# Calendar dimension bounds, both included.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 1, 1)

# Open end of a validity interval.
OPEN_END = dt.date(5999, 12, 31)

# Validity start stamped on generated customers and newly added products.
CUSTOMER_VALID_FROM = dt.date(2018, 1, 1)
PRODUCT_VALID_FROM = dt.date(2019, 1, 1)

# Size of a freshly generated surrogate customer register.
DEFAULT_CUSTOMERS = 50

# Seed of the repeatable hash behind every random-looking choice.
SEED = 42

# Allowed values, compared exactly (case and spaces matter).
PAYMENTS = ("Cash", "Credit card", "Ewallet")
CUSTOMER_TYPES = ("Member", "Normal")
GENDERS = ("Male", "Female")

# Invoice ids are three, two and four digits joined by hyphens, nothing after.
INVOICE_ID_PATTERN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"

# Audit status of a successful load.
STATUS_OK = "ok"

# Prefix of error-log messages.
ERROR_PREFIX = "-1. error. "
