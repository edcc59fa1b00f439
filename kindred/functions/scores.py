"""The 1 to 10 rating scale and score statistics."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit

MIN_SCORE = 1
MAX_SCORE = 10

# Matches actual ratings: 0 means unrated, and any other out-of-range value is invalid.
VALID_SCORE_SQL = f"score BETWEEN {MIN_SCORE} AND {MAX_SCORE}"


def clamp_to_scale(prediction: Column) -> Column:
    """Clamp a prediction to the range 1 to 10."""
    return greatest(lit(float(MIN_SCORE)), least(lit(float(MAX_SCORE)), prediction))


def population_stddev_sql(count: str, total: str, sum_of_squares: str) -> str:
    """Build SQL for the population stddev from integer sums, so equal scores give exactly 0."""
    mean = f"try_divide({total}, {count})"
    return f"sqrt(abs(try_divide({sum_of_squares}, {count}) - pow({mean}, 2)))"
