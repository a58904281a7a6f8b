"""Train a label model and a span classifier from noisy labeler votes.

Candidates with the same kind, votes and context features (``traits``) are interchangeable, so Spark
aggregates the corpus into one count per distinct pattern. The number of patterns is bounded by the
number of kinds, labelers and features rather than by corpus size, and both models are fitted
exactly on those counts.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, concat, exp, lit, zip_with

# Prior labeler accuracy, and its strength as a pseudo-count of votes.
_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.85, 10
# Labelers are assumed to be better than random but imperfect. Prevalence stays below 0.5 so that a
# span with no positive votes is never labelled as PII.
_ACCURACY_RANGE = 0.55, 0.99
_PREVALENCE_RANGE = 0.05, 0.4
_L2_PENALTY = 1.0
_MAX_STEPS, _TOLERANCE = 500, 1e-8


@dataclass(frozen=True)
class Patterns:
    """Training data with one row per pattern: one-hot kind, votes, context features and count."""

    kinds: np.ndarray
    votes: np.ndarray
    traits: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(
        cls, candidates: DataFrame, n_kinds: int, n_labelers: int, n_features: int
    ) -> "Patterns":
        """Count candidates by ``kind_index``, ``votes`` and ``traits``, and collect them as arrays."""
        rows = sorted(
            candidates.groupBy("kind_index", "votes", "traits").count().collect()
        )
        return cls(
            np.eye(n_kinds)[[row.kind_index for row in rows]],
            np.array([row.votes for row in rows], float).reshape(len(rows), n_labelers),
            np.array([row.traits for row in rows], float).reshape(
                len(rows), n_features
            ),
            np.array([row["count"] for row in rows], float),
        )


@dataclass(frozen=True)
class LabelModel:
    """Model of PII prevalence per kind and of each labeler's accuracy when it does not abstain."""

    prevalence: np.ndarray
    accuracy: np.ndarray

    @classmethod
    def fit(cls, patterns: Patterns) -> "LabelModel":
        """Fit by expectation-maximisation, assuming independent labeler errors (Dawid-Skene)."""
        model = cls(
            np.full(patterns.kinds.shape[1], _PREVALENCE_RANGE[1]),
            np.full(patterns.votes.shape[1], _ASSUMED_ACCURACY),
        )
        for _ in range(_MAX_STEPS):
            previous = model
            model = cls._maximise(patterns, model.posterior(patterns))
            if np.abs(model.log_odds() - previous.log_odds()).max() < _TOLERANCE:
                break
        return model

    @classmethod
    def _maximise(cls, patterns: Patterns, posterior: np.ndarray) -> "LabelModel":
        positives = patterns.counts * posterior
        negatives = patterns.counts * (1 - posterior)
        correct_votes = positives @ (patterns.votes > 0) + negatives @ (
            patterns.votes < 0
        )
        total_votes = patterns.counts @ (patterns.votes != 0)
        accuracy = (correct_votes + _ASSUMED_ACCURACY * _ASSUMED_VOTES) / (
            total_votes + _ASSUMED_VOTES
        )
        prevalence = (positives @ patterns.kinds + 1) / (
            patterns.counts @ patterns.kinds + 2
        )
        return cls(prevalence.clip(*_PREVALENCE_RANGE), accuracy.clip(*_ACCURACY_RANGE))

    def log_odds(self) -> np.ndarray:
        """Return the log-odds contribution of each kind, followed by that of each labeler's vote."""
        probabilities = np.concatenate([self.prevalence, self.accuracy])
        return np.log(probabilities / (1 - probabilities))

    def posterior(self, patterns: Patterns) -> np.ndarray:
        return _sigmoid(np.hstack([patterns.kinds, patterns.votes]) @ self.log_odds())


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression with an intercept per kind and a weight per vote and context feature."""

    intercepts: list[float]
    weights: list[float]

    @classmethod
    def fit(cls, patterns: Patterns, label_model: LabelModel) -> "SpanClassifier":
        """Fit to the label model's confidence-weighted hard labels using Newton's method.

        The L2 penalty shrinks the weights towards the label model's, which dominate where data is
        scarce.
        """
        posterior = label_model.posterior(patterns)
        has_votes = patterns.votes.any(axis=1)
        labels = posterior > 0.5
        sample_weights = patterns.counts * has_votes * abs(2 * posterior - 1)
        features = np.hstack([patterns.kinds, patterns.votes, patterns.traits])
        prior_weights = np.concatenate(
            [label_model.log_odds(), np.zeros(patterns.traits.shape[1])]
        )

        weights = prior_weights
        for _ in range(_MAX_STEPS):
            predicted = _sigmoid(features @ weights)
            gradient = features.T @ (sample_weights * (predicted - labels))
            hessian = (
                features.T * (sample_weights * predicted * (1 - predicted))
            ) @ features
            step = np.linalg.solve(
                hessian + _L2_PENALTY * np.eye(len(weights)),
                gradient + _L2_PENALTY * (weights - prior_weights),
            )
            # Damp the update, since a full Newton step can overshoot far from the optimum.
            weights = weights - step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < _TOLERANCE:
                break
        intercepts, coefficients = np.split(weights, [patterns.kinds.shape[1]])
        return cls(intercepts.tolist(), coefficients.tolist())

    def probability(self, candidate: Column) -> Column:
        features = concat(candidate["votes"], candidate["traits"])
        terms = zip_with(
            features, lit(self.weights), lambda value, weight: value * weight
        )
        intercept = lit(self.intercepts)[candidate["kind_index"]]
        return 1 / (1 + exp(-aggregate(terms, intercept, lambda acc, term: acc + term)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
