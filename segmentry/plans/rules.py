"""Team-specific overrides for a mart's default segmentation rules."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike
from segmentry.operators.frames import create_literal_df
from segmentry.operators.profiles import MetricsProfile
from segmentry.operators.segments import Thresholds, segment_rules
from segmentry.schemas import MART_COLUMNS, MART_CUSTOMER_COLUMNS


@dataclass(frozen=True)
class Rules:
    """Segmentation rule overrides. With no arguments, the default rules apply.

    Attributes:
        thresholds: overrides for ``Thresholds`` fields.
        purpose_codes: purpose codes that count as consent. Defaults to all in the lookup table.
        added_segments: custom segment names mapped to SQL predicates on a mart's customer
            profile and metric columns.
    """

    thresholds: Mapping[str, float] = field(default_factory=dict)
    purpose_codes: Sequence[str] | None = None
    added_segments: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        defaults = asdict(Thresholds())
        if unknown := sorted(self.thresholds.keys() - defaults.keys()):
            raise ValueError(
                f"unknown thresholds {unknown}; choose from {list(defaults)}"
            )
        if not all(
            isinstance(value, int | float) for value in self.thresholds.values()
        ):
            raise ValueError("thresholds must be numbers")
        for name in self.added_segments:
            if not re.fullmatch("[a-z0-9_]+", name) or f"is_{name}" in MART_COLUMNS:
                raise ValueError(f"{name!r} cannot name a new segment")

    def as_note(self) -> dict:
        """Serialize to a JSON-compatible dict that ``Rules(**data)`` can restore."""
        codes = None if self.purpose_codes is None else sorted(set(self.purpose_codes))
        return asdict(self) | {"purpose_codes": codes}

    def conditions(
        self, anchor: TimestampLike, profile: MetricsProfile
    ) -> dict[str, Column]:
        custom_rules = {
            name: F.expr(condition) for name, condition in self.added_segments.items()
        }
        return (
            segment_rules(anchor, profile, Thresholds(**self.thresholds)) | custom_rules
        )

    def validate(self, spark: SparkSession, profile: MetricsProfile) -> None:
        """Raise ``ValueError`` if a custom segment's predicate is invalid for the profile's mart."""
        columns = (*MART_CUSTOMER_COLUMNS, *profile.metric_columns)
        empty_df = create_literal_df(
            spark, [], {name: MART_COLUMNS[name] for name in columns}
        )
        for name, condition in self.added_segments.items():
            try:
                empty_df.select(F.expr(condition).alias("holds")).filter("holds")
            except AnalysisException as exc:
                raise ValueError(f"segment {name}: {exc.getMessage()}") from exc
