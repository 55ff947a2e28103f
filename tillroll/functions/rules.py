"""Rule comparison for data-quality checks: ``observed OPERATOR value``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPERATORS: tuple[str, ...] = (">", ">=", "<", "<=", "==", "!=")


def rule_holds(observed: Column, operator: Column, value: Column) -> Column:
    """True when the comparison holds; False for NULL observations and unknown
    operators (a rule that cannot be evaluated fails)."""
    result = (
        F.when(operator == ">", observed > value)
        .when(operator == ">=", observed >= value)
        .when(operator == "<", observed < value)
        .when(operator == "<=", observed <= value)
        .when(operator == "==", observed == value)
        .when(operator == "!=", observed != value)
    )
    return F.coalesce(result, F.lit(False))


def rule_holds_py(observed: float | None, operator: str, value: float) -> bool:
    """The same comparison for a value already on the driver."""
    if observed is None:
        return False
    table = {
        ">": observed > value, ">=": observed >= value, "<": observed < value,
        "<=": observed <= value, "==": observed == value, "!=": observed != value,
    }
    return bool(table.get(operator, False))
