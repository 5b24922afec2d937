"""General-purpose column expression helpers."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once per row, however often downstream filters and projections reference it.

    Catalyst inlines a regular column into every filter that references it, which would parse a line several times.
    It does not inline generator output. A ``select`` can contain only one such column.
    """
    return F.explode(F.array(expression))


def first_matching_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first matching rule, or null. Chain ``otherwise`` to set a default."""
    (name, condition), *other_rules = rules.items()
    return reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]),
        other_rules,
        F.when(condition, name),
    )
