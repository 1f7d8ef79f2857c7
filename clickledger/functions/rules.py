"""Promotion and pricing rules, as ordered ``when`` chains over a product id.

In every rule the first matching branch wins, so the order of the branches is
part of the rule.  Note that the price cap tests ``id % k > 0`` while the
discount and margin rules test ``id % k = 0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price cap tiers: (modulus, cap when id % modulus > 0); the last cap applies otherwise.
PRICE_CAP_TIERS = [(5, 100), (3, 50), (2, 20)]
PRICE_CAP_DEFAULT = 10
# Product discount tiers: (modulus, percent when id % modulus = 0); else 0.
PRODUCT_DISCOUNT_TIERS = [(7, 25), (5, 20), (3, 10)]
PRODUCT_DISCOUNT_DEFAULT = 0
# Margin tiers: (modulus, percent when id % modulus = 0); else 10.
MARGIN_TIERS = [(2, 30), (5, 25), (3, 15)]
MARGIN_DEFAULT = 10
# Cart discount: 10 when id % 5 = 0, else 5 with a coupon, else 0.
CART_DISCOUNT_PRODUCT_MODULUS = 5
CART_DISCOUNT_PRODUCT_PCT = 10
CART_DISCOUNT_COUPON_PCT = 5
# Combined discounts above this force action code 2 (exactly this does not).
FORCED_ACTION_THRESHOLD = 25
FORCED_ACTION_CODE = 2
# Share of promoted actions is (factor - 1) / factor.
DEFAULT_PROMO_FACTOR = 2
NON_PROMO_REFERRER = "site"


def _tiers(pid: Column, tiers, default: int, remainder_zero: bool) -> Column:
    expr = None
    for modulus, value in tiers:
        cond = (pid % modulus == 0) if remainder_zero else (pid % modulus > 0)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def price_cap(pid: Column) -> Column:
    """Upper bound of the retail price of product ``pid``."""
    return _tiers(pid, PRICE_CAP_TIERS, PRICE_CAP_DEFAULT, remainder_zero=False)


def retail_price(pid: Column, price_seed: Column) -> Column:
    """1 + (seed mod cap), so 1 <= price <= cap."""
    return (F.lit(1) + F.pmod(price_seed, price_cap(pid))).cast("int")


def product_discount(pid: Column) -> Column:
    """Promotional product discount percent of product ``pid``."""
    return _tiers(pid, PRODUCT_DISCOUNT_TIERS, PRODUCT_DISCOUNT_DEFAULT, remainder_zero=True)


def product_margin(pid: Column) -> Column:
    """Margin percent of product ``pid``."""
    return _tiers(pid, MARGIN_TIERS, MARGIN_DEFAULT, remainder_zero=True)


def cart_discount(pid: Column, has_coupon: Column) -> Column:
    """A null coupon flag counts as no coupon."""
    return (
        F.when(pid % CART_DISCOUNT_PRODUCT_MODULUS == 0, F.lit(CART_DISCOUNT_PRODUCT_PCT))
        .when(F.coalesce(has_coupon, F.lit(False)), F.lit(CART_DISCOUNT_COUPON_PCT))
        .otherwise(F.lit(0))
    )


def is_forced(product_pct: Column, cart_pct: Column) -> Column:
    """True when the two discounts sum above the threshold."""
    return (product_pct + cart_pct) > FORCED_ACTION_THRESHOLD


def action_override(product_pct: Column, cart_pct: Column, seen_action: Column) -> Column:
    """Action 2 when the discounts sum above the threshold, else the observed action."""
    return F.when(is_forced(product_pct, cart_pct), F.lit(FORCED_ACTION_CODE)).otherwise(seen_action)


def is_promo(seq: Column, factor: int = DEFAULT_PROMO_FACTOR) -> Column:
    """Action number ``seq`` (from 1) is promoted when ``seq % factor > 0``."""
    if factor < 1:
        raise ValueError("promotion factor must be at least 1")
    return (seq % factor) > 0
