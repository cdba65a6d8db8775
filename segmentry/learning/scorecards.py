"""Logistic regression models, stored as readable weights and applied as column expressions."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.sources.warehouse import MODELS, Warehouse

log = logging.getLogger(__name__)

# Number of score bins used to approximate the ROC curve. Bins are narrowest near 0 and 1.
_SCORE_BANDS = 500

# L2 penalty expressed as a number of examples, so regularisation weakens as the data grows.
_PRIOR_EXAMPLES = 5.0


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression on named feature columns."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str
    ) -> "Scorecard":
        """Fit with Spark ML, falling back to the smoothed base rate if either class is missing."""
        class_counts = dict(examples.groupBy(label).count().collect())
        positives = class_counts.get(True, 0)
        negatives = class_counts.get(False, 0)
        if not (positives and negatives):
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        train_df = examples.select(
            array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
            F.col(label).cast("double").alias("label"),
        )
        reg_param = _PRIOR_EXAMPLES / (positives + negatives)
        model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-4).fit(
            train_df
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def probability(self) -> Column:
        terms = [f"({weight!r}D * {name})" for name, weight in self.weights.items()]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
        )


@dataclass(frozen=True)
class Quality:
    """Binary classification metrics. A metric is ``None`` when it is undefined for the data."""

    rows: int
    positives: int
    area_under_roc: float | None
    brier_score: float | None

    @classmethod
    def of(cls, scored: DataFrame, score: str, label: str) -> "Quality":
        """Compute the metrics in a single pass from a histogram of the scores."""
        bins = (
            scored.groupBy(
                F.expr(f"floor(acos(1 - 2 * {score}) / pi() * {_SCORE_BANDS})")
            )
            .agg(
                F.expr(f"count_if({label})"),
                F.expr(f"count_if(NOT {label})"),
                F.expr(f"sum(pow({score} - int({label}), 2))"),
            )
            .collect()
        )
        positives = negatives = 0
        concordant_pairs = squared_error = 0.0
        for _, bin_positives, bin_negatives, bin_squared_error in sorted(bins):
            concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
            positives = positives + bin_positives
            negatives = negatives + bin_negatives
            squared_error += bin_squared_error
        num_rows = positives + negatives
        num_pairs = positives * negatives
        auc = concordant_pairs / num_pairs if num_pairs else None
        return cls(
            num_rows, positives, auc, squared_error / num_rows if num_rows else None
        )


class StoredModel:
    """A model's latest saved parameters and evaluation metrics. Earlier versions are retained."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self._record = warehouse.table(MODELS, name)

    def save(self, parameters: object) -> None:
        self._record.note(parameters=asdict(parameters), quality=None)

    def parameters(self) -> dict:
        metadata = self._record.current().notes
        if "parameters" not in metadata:
            raise FileNotFoundError(f"the model {self.name} has not been trained")
        return metadata["parameters"]

    def scorecard(self) -> Scorecard:
        return Scorecard(**self.parameters())

    def report(self, metrics: object) -> None:
        """Log and persist the model's evaluation metrics on held-out data."""
        log.info("%s on unseen rows: %s", self.name, metrics)
        self._record.note(quality=asdict(metrics))

    def quality(self) -> dict | None:
        return self._record.current().notes.get("quality")
