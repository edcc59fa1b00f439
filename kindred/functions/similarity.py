"""Similarity measures between a user and a profile.

Each uses three sums over co-rated titles, where r is the user's score and m is the profile's:
``dot_sum`` = sum(r * m), ``user_squares`` = sum(r^2) and ``profile_squares`` = sum(m^2).
"""

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity measure defined by SQL expressions.

    ``closeness`` is the sort key for ranking users. It is a single division of two integers, so
    mathematically equal similarities produce identical doubles and ties are broken by name;
    logarithms and roots would add rounding error. ``similarity`` derives the weight from it.
    ``divisor`` names the total that normalises a title's summed weights into its rating.
    """

    closeness: str
    similarity: str
    divisor: Literal["total_weight", "total_similarity"]


_SQUARED_COSINE = "least(pow(dot_sum, 2) / (double(user_squares) * profile_squares), 1)"

# ln(sum(r * m) / sqrt(sum(r^2) + sum(m^2))). The sums of squares are added, so the similarity grows
# with the number of co-rated titles.
LOG_OVERLAP = SimilarityMeasure(
    closeness="if(dot_sum > 0, pow(dot_sum, 2) / (double(user_squares) + profile_squares), null)",
    similarity="ln(closeness) / 2",
    divisor="total_weight",
)

# ln(cosine). It is never positive, and a perfect match has weight 0.
LOG_COSINE = SimilarityMeasure(
    closeness=f"if(dot_sum > 0, {_SQUARED_COSINE}, 1)",
    similarity="ln(closeness) / 2",
    divisor="total_similarity",
)

COSINE = SimilarityMeasure(
    closeness=f"if(dot_sum > 0, {_SQUARED_COSINE}, 0)",
    similarity="sqrt(closeness)",
    divisor="total_similarity",
)

MEASURES = {"overlap": LOG_OVERLAP, "log_cosine": LOG_COSINE, "cosine": COSINE}
