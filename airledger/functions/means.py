"""Exact means of decimal values stored as doubles, computed from partial sums that can be persisted and merged.

A floating-point mean depends on summation order and may round 1.005 down. Decimal sums are exact
but about four times slower than integer sums, so each field is split into partial sums:

- `count`: the number of non-null values.
- `trillions`, `thousands` and `millionths`: nine-digit groups, so the sum of nine billion values fits in a bigint.
- `fine`: the residual beyond six decimal places, in units of 1e-18.
- `vast`: values of magnitude 1e20 or more, summed as doubles and scaled down to avoid overflow. Only these values
  are summed in floating-point precision, and they do not affect the precision of the other sums.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PARTIAL_SUM_TYPES = {
    "count": "bigint",
    "trillions": "bigint",
    "thousands": "bigint",
    "millionths": "bigint",
    "fine": "double",
    "vast": "double",
}
_DOWNSCALE = 2.0**-64


def partial_sums_schema(field: str) -> str:
    """Return the DDL schema of a field's partial sum columns."""
    return ", ".join(
        f"{field}_{part} {data_type}" for part, data_type in _PARTIAL_SUM_TYPES.items()
    )


def to_partial_sums(field: str) -> list[Column]:
    """Split a value into partial sum columns. Only large or high-precision values take the slow decimal path."""
    value = f"nvl(double({field}), 0)"
    use_fast_path = f"abs({value}) < 1e3 AND rint({value} * 1e6) / 1e6 = {value}"
    decimal_value = f"CAST(if(abs({value}) < 1e20, {value}, 0) AS decimal(38,18))"
    millionths = f"({decimal_value} % 1000BD * 1000000BD)"
    parts = {
        "count": f"bigint({field} IS NOT NULL)",
        "trillions": f"if(abs({value}) < 1e12, 0, {decimal_value} div {10**12}BD)",
        "thousands": f"if(abs({value}) < 1e3, 0, ({decimal_value} div 1000BD) % {10**9})",
        "millionths": f"if({use_fast_path}, bigint(rint({value} * 1e6)), bigint(round({millionths})))",
        "fine": f"if({use_fast_path}, 0, rint(double({millionths} - round({millionths})) * 1e12))",
        "vast": f"if(abs({value}) < 1e20, 0, {value} * {_DOWNSCALE}D)",
    }
    return [expr(part).alias(f"{field}_{name}") for name, part in parts.items()]


def merge_partial_sums(field: str) -> list[Column]:
    """Return aggregate expressions that merge per-row or pre-aggregated partial sums, keeping the column names."""
    return [
        expr(f"sum({field}_{part}) AS {field}_{part}") for part in _PARTIAL_SUM_TYPES
    ]


def rounded_mean(field: str, scale: int) -> Column:
    """Compute the mean from partial sums, rounded half away from zero to `scale` places (at most 6); null if empty."""
    count = f"nullif({field}_count, 0)"
    total = f"({field}_trillions * {10**18}BD + {field}_thousands * {10**9}BD + {field}_millionths)"
    divisor = f"({count} * {10 ** (6 - scale)})"
    sign = f"if(double({total}) * 1e12 + {field}_fine < 0, -1BD, 1BD)"
    # Use integer division to avoid double rounding, since Spark's decimal division rounds its result.
    quotient = f"({total} - {total} % {divisor}) / {divisor}"
    remainder = (
        f"({total} % {divisor} * {10**12}BD + CAST({field}_fine AS decimal(30,0)))"
    )
    rounded_fraction = f"{sign} * ((2 * {sign} * {remainder} + {divisor} * {10**12}BD) div ({divisor} * {2 * 10**12}BD))"
    large_value_term = f"round({field}_vast / {count} / {_DOWNSCALE}D, {scale})"
    return expr(
        f"double({quotient} + {rounded_fraction}) / {10**scale} + if({field}_vast = 0, 0, {large_value_term})"
    )
