"""Predict the probability that a user completes a title on their list."""

from pyspark.sql import DataFrame

from kindred.operators.cleaning import current_entries
from kindred.operators.propagation import Biases, fit_biases
from kindred.operators.relational import filter_not_null
from kindred.runtime import broadcast_if_small
from kindred.schemas import COMPLETED, RATING_KEY


def extract_completion_labels(entries: DataFrame) -> DataFrame:
    """Return ``(user_name, anime_id, completed, updated_at)`` for a dump's current dated entries."""
    current_df = current_entries(
        entries, completed=f"my_status = {COMPLETED}", updated_at="my_last_updated"
    )
    return filter_not_null(current_df, "completed", "updated_at")


def fit_completion(labels: DataFrame) -> Biases:
    """Fit user and title biases around the global rate from :func:`extract_completion_labels`."""
    return fit_biases(
        labels.selectExpr(*RATING_KEY, "int(completed) AS score"), 2, damping=10
    )


def predict_completion(model: Biases, pairs: DataFrame) -> DataFrame:
    """Add the completion probability as ``chance``. Unknown users and titles have zero bias."""
    probability_sql = f"{model.mean!r}D + nvl(user_bias, 0) + nvl(title_bias, 0)"
    title_biases = broadcast_if_small(
        model.titles.selectExpr("anime_id", "bias AS title_bias")
    )
    return (
        pairs.join(
            model.users.selectExpr("user_name", "bias AS user_bias"),
            "user_name",
            "left",
        )
        .join(title_biases, "anime_id", "left")
        .selectExpr(
            *pairs.columns, f"least(greatest({probability_sql}, 0), 1) AS chance"
        )
    )
