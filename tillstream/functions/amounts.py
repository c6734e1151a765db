"""Column expressions for parsing, aggregating and dividing amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    raise_error,
    substring_index,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Validate before casting: Spark also accepts tabs, non-ASCII digits and "12.0" as an integer.
_MANTISSA_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_DECIMAL_PATTERN = _MANTISSA_PATTERN + r" *+\z"
_SCIENTIFIC_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?+\d++ *+\z"
_INTEGER_PATTERN = r"^[+-]?+\d++\z"


def _parse_scientific(text: Column, decimal_type: str) -> Column:
    # Casting to decimal expands the exponent, so a value like "1e-999999999" would fail the task.
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(magnitude < 0.001, lit("0"))
        .when(magnitude < 1e17, text)
        .try_cast(decimal_type)
    )


def to_money(text: Column) -> Column:
    """Parse a string as ``MONEY_TYPE``, returning null if it is invalid or out of range.

    Rounds to the nearest cent, with ties away from zero. Accepts a sign, fraction, exponent and
    surrounding spaces: ``.5``, ``5.`` and ``1e2`` are valid; ``NaN`` and ``1,5`` are not.
    """
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(MONEY_TYPE)).when(
        text.rlike(_SCIENTIFIC_PATTERN), _parse_scientific(text, MONEY_TYPE)
    )


def whole_units(text: Column) -> Column:
    """Truncate a numeric string toward zero without rounding first, so ``10.999`` becomes 10."""
    integer_part = coalesce(substring_index(text, ".", 1).try_cast("long"), lit(0))
    return when(text.rlike(_DECIMAL_PATTERN), integer_part).when(
        text.rlike(_SCIENTIFIC_PATTERN),
        _parse_scientific(text, "decimal(38,21)").cast("long"),
    )


def is_nonzero(text: Column) -> Column:
    """Check whether a numeric string is nonzero before any rounding."""
    return text.rlike(r"^[ +\-0.]*+[1-9]")


def to_whole_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts or subtotals as ``MONEY_TOTAL_TYPE``, defaulting to 0."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_counts(count: Column | str) -> Column:
    """Sum counts, defaulting to 0."""
    return coalesce(F.sum(count), lit(0))


def partial_sum_int64(amount: Column | str) -> Column:
    """Sum 64-bit amounts as a wide decimal so that partial aggregates do not overflow."""
    column = col(amount) if isinstance(amount, str) else amount
    return F.sum(column.cast("decimal(38,0)"))


def to_int64(total: Column) -> Column:
    """Cast a total to a 64-bit integer, raising on overflow regardless of ANSI mode."""
    overflow = raise_error(concat(lit("total beyond 64 bits: "), total.cast("string")))
    return when(total.isNotNull(), coalesce(total.try_cast("long"), overflow))


def sum_int64(amount: Column | str) -> Column:
    """Sum 64-bit amounts, defaulting to 0.

    Only the final sum must fit in 64 bits, so overflow does not depend on the order in which
    large sales and their refunds are aggregated.
    """
    return coalesce(to_int64(partial_sum_int64(amount)), lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers without converting to floating point."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def success_percent(successes: Column, orders: Column) -> Column:
    """Return the success percentage to one decimal place. Uses doubles, so 23 of 80 is 28.7."""
    return F.round(try_divide(successes, orders) * 100, 1)
