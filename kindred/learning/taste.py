"""Matrix factorisation model: score ~ mean + user bias + title bias + dot(user, title factors).

It is fitted by alternating least squares (Koren, Bell and Volinsky, 2009). MLlib's ALS has no bias
terms, supports only 32-bit IDs and gathers all ratings of a title in one task. This implementation
solves each user shard locally and shuffles only the partial sums per title.

A ``vector`` holds a bias followed by the latent factors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit

from kindred.functions.numbers import hash_bucket
from kindred.functions.scores import (
    MAX_SCORE,
    MIN_SCORE,
    VALID_SCORE_SQL,
    clamp_to_scale,
)
from kindred.functions.sparse import matrix_to_lists, lists_to_matrix
from kindred.operators.shards import TITLE_SUMS_SCHEMA, Shard, Shards, sum_arrays
from kindred.runtime import (
    broadcast_if_small,
    cached,
    checkpoint,
    run_concurrently,
    materialise_to_parquet,
)

VECTOR_FIELD = "vector array<double>"
HYPERPARAMETER_SCHEMA = "factors int, regularisation double"


@dataclass(frozen=True)
class LeastSquaresSolver:
    """Solver for one ALS half-step: fit user or title vectors while the other side is fixed."""

    factors: int = 4
    regularisation: float = 5.0

    def sums(
        self, group_ids: np.ndarray, fixed: np.ndarray, residuals: np.ndarray
    ) -> np.ndarray:
        """Return each group's normal equations as one row of sums, additive across shards."""
        sizes = np.bincount(group_ids)
        offsets = (sizes.cumsum() - sizes)[sizes > 0]
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(len(sizes))), kind="stable"
        )
        columns = (
            column.take(order) for column in (*fixed[:, 1:].T, residuals - fixed[:, 0])
        )
        terms = [np.ones(len(fixed)), *columns]
        products = np.empty(len(fixed))
        index_pairs = list(zip(*self.cells(), strict=True))
        sums = np.zeros((len(index_pairs), len(sizes)))
        for totals, (i, j) in zip(sums, index_pairs, strict=True):
            totals[sizes > 0] = np.add.reduceat(
                np.multiply(terms[i], terms[j], products), offsets
            )
        return sums.T

    def solve(self, sums: np.ndarray) -> np.ndarray:
        """Solve the regularised normal equations, returning one vector per row of :meth:`sums`."""
        width = self.factors + 1
        rows, columns = self.cells()
        systems = np.zeros((len(sums), width + 1, width + 1))
        systems[:, rows, columns] = systems[:, columns, rows] = sums
        regularised = systems[:, :width, :width] + self.regularisation * np.eye(width)
        return np.linalg.solve(regularised, systems[:, :width, width:])[:, :, 0]

    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the Gram matrix's upper triangle and the right-hand side."""
        return np.triu_indices(self.factors + 1, m=self.factors + 2)


@dataclass(frozen=True)
class TasteModel:
    """``titles`` is ``(anime_id, vector)`` and ``users`` is ``(user_name, vector)``."""

    mean: float
    solver: LeastSquaresSolver
    titles: DataFrame
    users: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory. Settings are written last as a completion marker."""
        self.titles.write.parquet(f"{path}/titles")
        self.users.write.parquet(f"{path}/users")
        values = map(lit, (self.mean, *astuple(self.solver)))
        settings = self.titles.sparkSession.range(1, numPartitions=1).select(*values)
        settings.toDF("mean", "factors", "regularisation").write.json(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        mean, *params = spark.read.json(
            f"{path}/settings", f"mean double, {HYPERPARAMETER_SCHEMA}"
        ).first()
        titles = spark.read.schema(f"anime_id bigint, {VECTOR_FIELD}").parquet(
            f"{path}/titles"
        )
        users = spark.read.schema(f"user_name string, {VECTOR_FIELD}").parquet(
            f"{path}/users"
        )
        return cls(mean, LeastSquaresSolver(*params), titles, users)

    def fold_in(self, ratings: DataFrame, user_col: str) -> DataFrame:
        """Return ``(user_col, vector)`` for unseen users without modifying the model."""
        shards = Shards.of(
            ratings.filter(VALID_SCORE_SQL).join(self.titles, "anime_id", "left_semi"),
            user_col,
        )
        id_type = dict(ratings.dtypes)[user_col]
        vectors = _compute_user_vectors(
            shards, self.titles, self.mean, self.solver, id_type
        )
        return vectors.toDF(user_col, "vector")

    def predict(
        self, pairs: DataFrame, user_vectors: DataFrame | None = None
    ) -> DataFrame:
        """Add the ``predicted`` score, using the model's users or folded-in ``user_vectors``.

        Unknown users and titles are treated as average, with zero bias and factors.
        """
        user_vectors = self.users if user_vectors is None else user_vectors
        terms = ["own[0]", "vector[0]"]
        terms += [
            f"own[{index}] * vector[{index}]"
            for index in range(1, self.solver.factors + 1)
        ]
        predicted = self.mean + expr(" + ".join(f"nvl({term}, 0)" for term in terms))
        return (
            pairs.join(
                user_vectors.withColumnRenamed("vector", "own"),
                user_vectors.columns[0],
                "left",
            )
            .join(broadcast_if_small(self.titles), "anime_id", "left")
            .select(*pairs.columns, clamp_to_scale(predicted).alias("predicted"))
        )


def fit_taste(
    ratings: DataFrame,
    solver: LeastSquaresSolver = LeastSquaresSolver(),
    iterations: int = 5,
) -> TasteModel:
    """Fit a taste model on ratings with valid scores (1 to 10)."""
    shards = Shards.of(ratings.filter(VALID_SCORE_SQL))
    with cached(shards.placed()):
        return _fit_models(shards, [solver], iterations)[0]


def tune_taste(
    ratings: DataFrame,
    factors: Sequence[int] = (2, 6),
    regularisations: Sequence[float] = (3.0, 10.0),
    iterations: int = 5,
) -> tuple[DataFrame, TasteModel]:
    """Grid-search the hyperparameters, validating on a 20% holdout of the ratings.

    Returns each combination's RMSE and a model refitted on all ratings with the best combination.
    """
    spark = ratings.sparkSession
    valid_ratings = materialise_to_parquet(ratings.filter(VALID_SCORE_SQL))
    is_holdout = hash_bucket("user_name, anime_id", 5) == 0
    solvers = [
        LeastSquaresSolver(*params) for params in product(factors, regularisations)
    ]
    shards = Shards.of(valid_ratings.filter(~is_holdout))

    def evaluate(model: TasteModel) -> tuple[int, float | None]:
        predictions = model.predict(valid_ratings.filter(is_holdout))
        return predictions.selectExpr(
            "count(*)", "sqrt(avg(pow(predicted - score, 2)))"
        ).first()

    with cached(shards.placed()):
        models = _fit_models(shards, solvers, iterations)
        results = dict(
            zip(solvers, run_concurrently(spark, evaluate, models), strict=True)
        )
    best_solver = min(solvers, key=lambda solver: results[solver][1] or 0)
    report = spark.createDataFrame(
        [
            (*astuple(solver), *metrics, solver == best_solver)
            for solver, metrics in results.items()
        ],
        f"{HYPERPARAMETER_SCHEMA}, withheld_ratings bigint, rmse double, is_best boolean",
    )
    return report, fit_taste(valid_ratings, best_solver, iterations)


def _fit_models(
    shards: Shards, solvers: Sequence[LeastSquaresSolver], iterations: int
) -> list[TasteModel]:
    """Fit one model per solver, concatenating their vectors to share each pass over the shards."""
    midpoint = (MIN_SCORE + MAX_SCORE) / 2
    mean = shards.contents.selectExpr(
        f"nvl(sum(total) / sum(raters), {midpoint})"
    ).first()[0]
    vector_ends = np.cumsum([solver.factors + 1 for solver in solvers])
    sum_ends = np.cumsum([len(solver.cells()[0]) for solver in solvers])

    def split_by_solver(matrix: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
        return zip(solvers, np.hsplit(matrix, ends[:-1]), strict=True)

    def compute_title_sums(shard: Shard, shard_titles: pa.Table) -> pa.Table:
        sums = []
        for solver, vectors in split_by_solver(
            shard.vectors_of(shard_titles), vector_ends
        ):
            user_vectors = _gather_vectors(
                _solve_user_vectors(shard, vectors, mean, solver), shard.owners
            )
            sums.append(solver.sums(shard.titles, user_vectors, shard.scores - mean))
        return pa.table(
            {"anime_id": shard.title_ids, "sums": matrix_to_lists(np.hstack(sums))}
        )

    @arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        vectors = [
            solver.solve(block)
            for solver, block in split_by_solver(lists_to_matrix(sums), sum_ends)
        ]
        return matrix_to_lists(np.hstack(vectors))

    initial_vectors = ", ".join(map(_initial_vector_sql, solvers))
    titles = shards.titles().selectExpr(
        "anime_id", f"concat({initial_vectors}) AS vector"
    )
    for _ in range(iterations):
        partial_sums = shards.apply(titles, compute_title_sums, TITLE_SUMS_SCHEMA)
        equations = sum_arrays(partial_sums, ["anime_id"], sum_ends[-1])
        titles = checkpoint(equations.select("anime_id", solve("sums").alias("vector")))

    def build_model(solver: LeastSquaresSolver, end: int) -> TasteModel:
        vector_sql = (
            f"slice(vector, {end - solver.factors}, {solver.factors + 1}) AS vector"
        )
        title_vectors = titles.selectExpr("anime_id", vector_sql)
        user_vectors = _compute_user_vectors(
            shards, title_vectors, mean, solver, "string"
        ).toDF("user_name", "vector")
        return TasteModel(mean, solver, title_vectors, user_vectors)

    return list(map(build_model, solvers, vector_ends))


def _initial_vector_sql(solver: LeastSquaresSolver) -> str:
    """Build SQL for an initial title vector: zero bias and deterministic noise in [-0.5, 0.5]."""
    noise = (
        f"xxhash64(anime_id, {index}) / pow(2, 64)" for index in range(solver.factors)
    )
    return f"array({', '.join(['0D', *noise])})"


def _compute_user_vectors(
    shards: Shards,
    titles: DataFrame,
    mean: float,
    solver: LeastSquaresSolver,
    id_type: str,
) -> DataFrame:
    def solve_shard(shard: Shard, shard_titles: pa.Table) -> pa.Table:
        vectors = _solve_user_vectors(
            shard, shard.vectors_of(shard_titles), mean, solver
        )
        return pa.table({"owner": shard.owner_ids, "vector": matrix_to_lists(vectors)})

    return shards.apply(titles, solve_shard, f"owner {id_type}, {VECTOR_FIELD}")


def _solve_user_vectors(
    shard: Shard, title_vectors: np.ndarray, mean: float, solver: LeastSquaresSolver
) -> np.ndarray:
    fixed = _gather_vectors(title_vectors, shard.titles)
    return solver.solve(solver.sums(shard.owners, fixed, shard.scores - mean))


def _gather_vectors(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``vectors[indices]`` in column-major order to match the solver's access pattern."""
    return vectors.T.take(indices, axis=1).T
