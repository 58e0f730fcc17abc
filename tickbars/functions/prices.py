"""Exact price arithmetic on ``decimal(18,8)``.

Raw quotes carry doubles. They are rounded half away from zero to eight places
once, on the way in, and every later figure is decimal arithmetic, so sums and
means do not pick up binary noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.schemas import PRICE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_price(c) -> Column:
    """A raw double as an 8-place price; NULL when null, not finite or too large.

    The cast rounds half away from zero on the double's shortest decimal form.
    """
    c = _col(c)
    return F.when(~F.isnan(c), c).try_cast(PRICE)


# Smallest double that rounds to a positive 8-place price: its shortest decimal
# form is 5e-9, which rounds half away from zero to 0.00000001.
SMALLEST_POSITIVE = 5e-9
# Doubles below this magnitude always fit decimal(18,8) after rounding.
SAFE_MAGNITUDE = 9.0e9


def price_present(c) -> Column:
    """``to_price(c) IS NOT NULL``, without the cast for ordinary values.

    The cast is the costly part of conforming a quote; when a predicate is pushed
    below the projection that rounds, Catalyst copies the cast into every
    comparison. These raw-double forms are equivalent because rounding is
    monotone, and they fall back to the cast only near the edges.
    """
    c = _col(c)
    return c.isNotNull() & ((F.abs(c) < F.lit(SAFE_MAGNITUDE)) | to_price(c).isNotNull())


def price_positive(c) -> Column:
    """``to_price(c) > 0`` for a present price."""
    return _col(c) >= F.lit(SMALLEST_POSITIVE)


def prices_not_crossed(bid, ask) -> Column:
    """``to_price(ask) >= to_price(bid)`` for present prices; rounds only crossed quotes."""
    return (_col(ask) >= _col(bid)) | (to_price(ask) >= to_price(bid))


def mid_price(bid="bid", ask="ask") -> Column:
    """Half the sum of bid and ask, rounded half away from zero to 8 places.

    The divisor is the integer 2, which keeps the quotient exact before the cast.
    """
    return ((_col(bid) + _col(ask)) / F.lit(2)).cast(PRICE)


def quote_spread(bid="bid", ask="ask") -> Column:
    """Ask minus bid, exact."""
    return (_col(ask) - _col(bid)).cast(PRICE)


def mean8(total: Column, n: Column) -> Column:
    """An exact mean rounded once to 8 places; NULL when ``n`` is 0.

    ``avg`` on decimals would round to an intermediate scale first, so the sum
    and the count are divided here and rounded a single time.
    """
    return F.when(n > 0, (total / n).cast(PRICE))


def exact_mean_double(total: Column, n: Column) -> Column:
    """An unrounded mean reported as a double; NULL when ``n`` is 0."""
    return F.when(n > 0, (total / n).cast("double"))
