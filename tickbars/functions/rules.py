"""Rule lists: which named rules a row breaks, in a fixed order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """An array of the names whose condition is true, in the given order.

    A condition that evaluates to NULL does not fire, so a rule over a missing
    value stays silent, as a SQL ``CHECK`` does. The list is a ``concat`` of
    one- or zero-element arrays, which whole-stage code generation compiles,
    unlike a lambda filter over the array.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(cond, F.array(F.lit(name))).otherwise(empty) for name, cond in rules])
