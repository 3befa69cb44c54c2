"""Numeric SQL helpers that keep floating-point monetary amounts stable regardless of Spark's summation order."""

from arrcast.functions.expressions import literal

# Amounts below this tolerance are floating-point cancellation error and are treated as zero.
FLOAT_TOLERANCE = 1e-6
NOISE = literal(FLOAT_TOLERANCE)


def snap(expr: str) -> str:
    """Replace values within `FLOAT_TOLERANCE` of zero with zero, preserving nulls."""
    return f"if(abs({expr}) < {NOISE}, 0D, {expr})"


def rounded(expr: str, decimals: int) -> str:
    """Round to `decimals` decimal places, avoiding the per-row BigDecimal allocation of Spark's `round`."""
    return f"(rint(({expr}) * 1e{decimals}) / 1e{decimals} + 0D)"


def clamp(expr: str, lower: float, upper: float) -> str:
    """Clamp `expr` to the range [lower, upper]. Null becomes `lower`."""
    return f"least({literal(upper)}, greatest({literal(lower)}, {expr}))"


def finite(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning zero when either operand is null or the denominator is zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
