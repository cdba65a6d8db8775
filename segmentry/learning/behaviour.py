"""Lookalike search and k-means clustering on customer behaviour features."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.learning.scorecards import StoredModel
from segmentry.operators.nearest import PointTree
from segmentry.operators.order_statistics import flag_smallest
from segmentry.operators.skew import salted_join
from segmentry.schemas import OPEN_RATE
from segmentry.session import materialize

# A customer's feature vector is log1p of these metrics, standardised across the mart.
BEHAVIOUR_FEATURES = (
    "logins_last_30_days",
    "support_tickets_last_90_days",
    "active_days_last_14_days",
    "active_days_prior_14_days",
    OPEN_RATE,
)

Point = Sequence[float]


@dataclass(frozen=True)
class Scaling:
    """Mean and population standard deviation (0 if constant) of each log-transformed feature."""

    means: Point
    deviations: Point

    @classmethod
    def fit(cls, customers: DataFrame) -> "Scaling":
        means_sql = ", ".join(
            f"nvl(avg(log1p({feature})), 0)" for feature in BEHAVIOUR_FEATURES
        )
        stddevs_sql = ", ".join(
            f"IF(min({c}) < max({c}), stddev_pop(log1p({c})), 0)"
            for c in BEHAVIOUR_FEATURES
        )
        return cls(
            *customers.selectExpr(
                f"array({means_sql})", f"array({stddevs_sql})"
            ).first()
        )

    def point(self) -> Column:
        scaled_exprs = [
            f"(log1p({feature}) - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for feature, mean, stddev in zip(
                BEHAVIOUR_FEATURES, self.means, self.deviations, strict=True
            )
        ]
        return F.expr(f"array({', '.join(scaled_exprs)})")


@dataclass(frozen=True)
class Clustering:
    """Feature scaling and cluster centres used to assign customers to clusters.

    ``means`` are the exact means of the assigned clusters. They differ from
    ``centres`` only by the final k-means update step, which the fit does not apply.
    """

    scaling: Scaling
    centres: Sequence[Point]
    means: Sequence[Point]

    @classmethod
    def fit(cls, customers: DataFrame, num_clusters: int, seed: int) -> "Clustering":
        """Fit k-means on the distinct feature vectors, weighted by customer count."""
        scaling = Scaling.fit(customers)
        points = materialize(customers.groupBy(scaling.point().alias("point")).count())
        centres = [row.point for row in points.limit(num_clusters + 1).collect()]
        if len(centres) > num_clusters:
            kmeans = KMeans(
                k=num_clusters, seed=seed, weightCol="count", maxIter=40, tol=1e-3
            )
            kmeans_model = kmeans.fit(
                points.withColumn("features", array_to_vector("point"))
            )
            centres = [centre.tolist() for centre in kmeans_model.clusterCenters()]
        centres = sorted(centres) or [[0.0] * len(BEHAVIOUR_FEATURES)]

        means_sql = ", ".join(
            f"sum(point[{i}] * `count`) / sum(`count`)"
            for i in range(len(BEHAVIOUR_FEATURES))
        )
        cluster_means = dict(
            points.groupBy(_nearest_index(centres))
            .agg(F.expr(f"array({means_sql})"))
            .collect()
        )
        return cls(
            scaling,
            centres,
            [cluster_means.get(i, centre) for i, centre in enumerate(centres)],
        )

    @classmethod
    def load(cls, model: StoredModel) -> "Clustering":
        params = model.parameters()
        return cls(Scaling(**params["scaling"]), params["centres"], params["means"])

    def assign(self, customers: DataFrame) -> DataFrame:
        """Return each customer's ``cluster_number`` and ``distance`` to that cluster's mean."""
        return (
            customers.select("customer_id", self.scaling.point().alias("point"))
            .withColumn("cluster_number", _nearest_index(self.centres))
            .withColumn("distance", _distances_to(self.means)[F.col("cluster_number")])
            .drop("point")
        )


def cluster_customers(
    mart: DataFrame, model: StoredModel, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Fit and save a clustering model, then assign the mart's customers using the saved model."""
    customers = materialize(mart.select("customer_id", *BEHAVIOUR_FEATURES))
    model.save(Clustering.fit(customers, num_clusters, seed))
    return Clustering.load(model).assign(customers)


def find_lookalikes(
    mart: DataFrame,
    seed_flag: str = "is_high_value_engaged",
    fraction: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Return the nearest seed and its distance for each customer outside the seed segment.

    ``is_lookalike`` flags the closest ``fraction`` of them, breaking ties by lowest id.
    """
    features = materialize(
        mart.select(
            "customer_id", F.col(seed_flag).alias("is_seed"), *BEHAVIOUR_FEATURES
        )
    )
    scaled = features.withColumn("point", Scaling.fit(features).point())
    seeds = scaled.filter("is_seed").selectExpr("customer_id AS target_id", "point")
    candidates = scaled.filter("NOT is_seed").select("customer_id", "point")
    nearest_seeds = PointTree(seeds, len(BEHAVIOUR_FEATURES)).nearest(candidates)
    matched = salted_join(candidates, nearest_seeds, ["point"]).selectExpr(
        "customer_id", "target_id AS seed_id", "distance"
    )
    return flag_smallest(matched, ["distance", "customer_id"], fraction, "is_lookalike")


def _distances_to(centres: Sequence[Point]) -> Column:
    """Return an array of Euclidean distances from the ``point`` column to each centre."""

    def distance_sql(centre: Point) -> str:
        squared_diffs = (
            f"pow(point[{dim}] - ({value!r}D), 2)" for dim, value in enumerate(centre)
        )
        return f"sqrt({' + '.join(squared_diffs)})"

    return F.expr(f"array({', '.join(map(distance_sql, centres))})")


def _nearest_index(centres: Sequence[Point]) -> Column:
    distances = _distances_to(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
