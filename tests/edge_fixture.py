"""A small hand-worked quote feed covering the edge cases of bars, gaps and ingest.

All rows are on 2026-01-01 (UTC) and are made up for the tests.
"""

from datetime import datetime, timezone
from decimal import Decimal

from tickbars.schemas import QUOTES


def t(hh, mm, ss, us=0):
    return datetime(2026, 1, 1, hh, mm, ss, us, tzinfo=timezone.utc)


# seq, run_id, symbol, ts, bid, ask
EDGE_ROWS = [
    (1, 1, "A", t(0, 0, 0), 10.0, 10.2),          # opens the bar
    (2, 1, "A", t(0, 0, 0), 9.0, 9.2),            # same time, later arrival
    (3, 1, "A", t(0, 0, 30), 11.0, 11.2),         # closes the bar
    (4, 1, "A", t(0, 0, 30), 11.0, 11.2),         # duplicate identity, skipped
    (5, 1, "A", t(0, 1, 30), 12.0, 12.6),         # exactly 60 s later: not a gap
    (6, 2, "A", t(0, 2, 30, 1), 8.0, 8.1),        # smallest gap, across loads
    (7, 2, "A", t(0, 15, 0), 10.0, 10.0),         # quarter-hour edge; zero spread is valid
    (8, 3, "B", t(0, 0, 10), 1.00000002, 1.00000003),  # mid rounds up
    (9, 3, "B", t(0, 0, 20), 0.0, 1.0),           # invalid: not positive
    (10, 3, "B", t(0, 0, 30), 2.0, 1.0),          # invalid: crossed
    (11, 3, "B", t(0, 0, 40), None, 1.0),         # invalid, but not a bad tick
]

LATE_ROW = (12, 4, "A", t(0, 0, 45), 13.0, 13.2)


def quotes_df(spark, rows=EDGE_ROWS):
    return spark.createDataFrame([r + (r[3],) for r in rows], QUOTES)


def d(x):
    return Decimal(x)


EXPECTED_BARS_1M = {
    ("A", t(0, 0, 0)): (d("10.1"), d("11.1"), d("9.1"), d("11.1"), 3, d("0.2"), 1),
    ("A", t(0, 1, 0)): (d("12.3"), d("12.3"), d("12.3"), d("12.3"), 1, d("0.6"), 1),
    ("A", t(0, 2, 0)): (d("8.05"), d("8.05"), d("8.05"), d("8.05"), 1, d("0.1"), 2),
    ("A", t(0, 15, 0)): (d("10"), d("10"), d("10"), d("10"), 1, d("0"), 2),
    ("B", t(0, 0, 0)): (d("1.00000003"), d("1.00000003"), d("1.00000003"), d("1.00000003"), 1,
                        d("0.00000001"), 3),
}

EXPECTED_BARS_15M = {
    ("A", t(0, 0, 0)): (d("10.1"), d("12.3"), d("8.05"), d("8.05"), 3, 5, d("0.3"), 2),
    ("A", t(0, 15, 0)): (d("10"), d("10"), d("10"), d("10"), 1, 1, d("0"), 2),
    ("B", t(0, 0, 0)): (d("1.00000003"), d("1.00000003"), d("1.00000003"), d("1.00000003"), 1, 1,
                        d("0.00000001"), 3),
}

EXPECTED_GAPS = {
    ("A", t(0, 1, 30), t(0, 2, 30, 1), d("60.000001")),
    ("A", t(0, 2, 30, 1), t(0, 15, 0), d("749.999999")),
}
