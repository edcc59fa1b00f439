"""Integer parsing for untrusted text, and safe arithmetic that never fails a job."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
PADDED_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"

# Partition id and zero-based row index within the partition. Nondeterministic until materialised.
PARTITION_AND_ROW = (
    "spark_partition_id() AS part",
    f"monotonically_increasing_id() % {1 << 33} AS row",
)


def cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    """Cast values that match ``pattern`` and return null otherwise; a plain cast is too lenient."""
    return expr(
        f"if({column} RLIKE r'{pattern}', try_cast({column} AS {data_type}), NULL)"
    )


def parse_strict_int(column: str) -> Column:
    """Parse an optional sign and digits as a 32-bit integer. Any other text becomes null."""
    return cast_if_matches(column, STRICT_INTEGER_PATTERN, "int")


def parse_padded_bigint(column: str) -> Column:
    """Parse a 64-bit integer, allowing surrounding whitespace. Any other text becomes null."""
    return cast_if_matches(column, PADDED_INTEGER_PATTERN, "bigint")


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient, or null if the divisor is 0. Adding zero normalises -0.0 to 0.0."""
    return try_divide(dividend, divisor) + 0.0


def rounded_sort_key(column: str, decimals: int) -> Column:
    """Build a sort key that treats values equal to ``decimals`` places as ties.

    Floating-point sums vary slightly with summation order. Ranking on this key keeps results
    independent of partitioning.
    """
    return expr(f"rint({column} * 1e{decimals})")


def hash_bucket(column: str, num_buckets: int) -> Column:
    """Hash a column uniformly and deterministically to a bucket id in ``[0, num_buckets)``."""
    return expr(f"int(pmod(xxhash64({column}), {num_buckets}))")


def min_ratio_sql(count: str, min_ratio: Fraction, total: str) -> str:
    """Build a SQL predicate for ``count >= min_ratio * total`` using exact integer arithmetic."""
    return f"({count}) * {min_ratio.denominator} >= ({total}) * {min_ratio.numerator}"
