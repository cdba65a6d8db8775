"""Markov attribution of plan upgrades to channels.

See Anderl et al., "Mapping the customer journey" (2016), for the removal effect.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.frames import create_literal_df
from segmentry.operators.messages import steps
from segmentry.operators.timeline import count_transitions
from segmentry.schemas import CHANNELS

START = "start"
UPGRADED = "upgraded"
LOST = "lost"
STATES = (START, *CHANNELS, UPGRADED, LOST)


def count_journey_transitions(
    outcomes: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Count transitions (``moves``) per ``from_state`` and ``to_state`` for the given customers.

    ``outcomes`` has ``customer_id`` and ``upgraded``. Each journey runs from start
    through the channels of the customer's opens, if any, to upgraded or lost.
    """
    opens = (
        steps(interactions, "opened", required=["customer_id"])
        .filter(F.col("channel").isin(*CHANNELS))
        .withColumnRenamed("channel", "state")
    )
    return (
        outcomes.join(count_transitions(opens, ["customer_id"]), "customer_id", "left")
        .groupBy(
            F.expr(f"nvl(from_state, '{START}') AS from_state"),
            F.expr(f"nvl(to_state, IF(upgraded, '{UPGRADED}', '{LOST}')) AS to_state"),
        )
        .agg(F.expr("sum(nvl(moves, 1)) AS moves"))
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute the relative drop in upgrade probability when each channel is removed.

    The Markov chain has seven states regardless of the number of journeys and is solved exactly.
    """
    counts = np.zeros((len(STATES), len(STATES)))
    for from_state, to_state, count in transitions.collect():
        counts[STATES.index(from_state), STATES.index(to_state)] = count
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    base_prob = _compute_upgrade_probability(transition_matrix, without=None)
    removal_probs = {
        channel: _compute_upgrade_probability(transition_matrix, without=channel)
        for channel in CHANNELS
    }
    rows = [
        (
            channel,
            base_prob,
            removal_prob,
            1 - removal_prob / base_prob if base_prob else 0.0,
        )
        for channel, removal_prob in removal_probs.items()
    ]
    schema = {
        "channel": "string",
        "base_probability": "double",
        "removed_probability": "double",
        "removal_effect": "double",
    }
    return create_literal_df(transitions.sparkSession, rows, schema)


def _compute_upgrade_probability(
    transition_matrix: np.ndarray, without: str | None
) -> float:
    """Return the probability of reaching upgraded from start, avoiding the ``without`` channel."""
    transient_indices = [
        STATES.index(state) for state in (START, *CHANNELS) if state != without
    ]
    transient_matrix = transition_matrix[np.ix_(transient_indices, transient_indices)]
    direct_upgrade_probs = transition_matrix[transient_indices, STATES.index(UPGRADED)]
    return max(
        0.0,
        float(
            np.linalg.solve(
                np.eye(len(transient_indices)) - transient_matrix, direct_upgrade_probs
            )[0]
        ),
    )
