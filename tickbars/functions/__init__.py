"""Column expressions: exact prices, time bins and rule lists."""

from tickbars.functions.prices import mean8, mid_price, quote_spread, to_price
from tickbars.functions.rules import broken_rules
from tickbars.functions.timebins import elapsed_seconds, floor_time, micros, order_key, utc_date

__all__ = [
    "broken_rules", "elapsed_seconds", "floor_time", "mean8", "micros", "mid_price",
    "order_key", "quote_spread", "to_price", "utc_date",
]
