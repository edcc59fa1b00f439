"""Train models and persist them in the warehouse by name."""

from pyspark.sql import DataFrame

from kindred.learning.affinity import AffinityModel, fit_affinity
from kindred.learning.taste import TasteModel, fit_taste, tune_taste
from kindred.operators.shards import Shards
from kindred.sources.warehouse import Warehouse

TASTE_MODEL = "taste"
AFFINITY_MODEL = "affinity"


def train_taste(
    warehouse: Warehouse, ratings: DataFrame, name: str = TASTE_MODEL
) -> TasteModel:
    """Fit and save a taste model, then return it reloaded from storage."""
    warehouse.store_model(name, fit_taste(ratings).save)
    return load_taste(warehouse, name)


def train_best_taste(
    warehouse: Warehouse, ratings: DataFrame, name: str = TASTE_MODEL
) -> DataFrame:
    """Tune and save the best taste model, and return each candidate's validation error."""
    report, best_model = tune_taste(ratings)
    warehouse.store_model(name, best_model.save)
    return report


def load_taste(warehouse: Warehouse, name: str = TASTE_MODEL) -> TasteModel:
    """Load the latest version of the named taste model."""
    return TasteModel.load(warehouse.spark, warehouse.model_path(name))


def train_affinity(
    warehouse: Warehouse, shards: Shards, name: str = AFFINITY_MODEL
) -> AffinityModel:
    """Fit and save an affinity model, then return it reloaded from storage."""
    warehouse.store_model(name, fit_affinity(shards).save)
    return load_affinity(warehouse, name)


def load_affinity(warehouse: Warehouse, name: str = AFFINITY_MODEL) -> AffinityModel:
    """Load the latest version of the named affinity model."""
    return AffinityModel.load(warehouse.spark, warehouse.model_path(name))
