"""Ratios and products that are rounded once, from their exact value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"
QUANTITY_TYPE = "decimal(38,6)"
# Wide enough for a quantity times a price: 25 whole digits and 12 decimals.
HIGH_PRECISION_TYPE = "decimal(37,12)"


def rounded_ratio(
    numerator: str, denominator: str, result_type: str = "decimal(12,2)"
) -> str:
    """SQL for the ratio of two whole numbers, rounded half away from zero; null for a zero denominator.

    The division is decimal, because a double can land on the wrong side of a half.
    """
    return f"CAST(try_divide(CAST({numerator} AS decimal(20,0)), {denominator}) AS {result_type})"


def percentage(part: str, whole: str, decimals: int = 2) -> str:
    """SQL for one count as a percentage of another."""
    return rounded_ratio(
        f"100 * ({part})", whole, f"decimal({3 + decimals},{decimals})"
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """A floating-point ratio that is 0 where there is nothing to divide by."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def precise_product(left: str, right: str) -> Column:
    """Multiply two wide decimal columns and keep twelve decimals, where a plain product is cut to six.

    Factors below a million fit a type that is narrow enough to multiply without loss. Larger ones are split
    into a whole and a fractional part, which are.
    """

    def halves(value: str) -> list[str]:
        whole = f"CAST({value} AS decimal(25,0))"
        return [
            whole,
            f"CAST(CAST({value} AS {HIGH_PRECISION_TYPE}) - {whole} AS decimal(12,12))",
        ]

    terms = [
        f"CAST({a} * {b} AS {HIGH_PRECISION_TYPE})"
        for a in halves(left)
        for b in halves(right)
    ]
    in_parts = reduce(
        lambda total, term: f"CAST({total} + {term} AS {HIGH_PRECISION_TYPE})", terms
    )
    at_once = f"CAST(try_cast({left} AS decimal(18,12)) * try_cast({right} AS decimal(18,12)) AS {HIGH_PRECISION_TYPE})"
    return F.expr(f"coalesce({at_once}, {in_parts})")


def extended_cost(quantity: str) -> Column:
    """A quantity times the row's ``unit_cost``, in whole cents; null without a unit cost."""
    return precise_product(quantity, "unit_cost").cast(MONEY_TYPE)


def sum_money(amount: Column) -> Column:
    """Aggregate: the sum of the amounts that are known, 0 if none is."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def sum_where(condition: Column, amount: Column) -> Column:
    """Aggregate: the sum of the amounts in rows that meet the condition, 0 if none does."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))
