"""A text quality classifier: an additive model over structural text features.

Executors extract features and score every text in a single pass with no shuffle. The model is
fitted on a bounded sample and consists of human-readable lookup tables.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskloom.llm.additive_model import AdditiveModel
from riskloom.llm.batches import apply_text_kernel, list_array
from riskloom.llm.documents import collect_examples
from riskloom.llm.text_features import FEATURES, text_features


@dataclass(frozen=True)
class QualityModel:
    """Lookup tables over ``text_features.FEATURES``, totalling tens of kilobytes."""

    tables: AdditiveModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = 100_000,
        num_rounds: int = 60,
        num_interactions: int = 8,
    ) -> "QualityModel":
        """Fit on at most ``max_examples`` (doc_id, text, label) rows, where label 1 means good.

        Each table is boosted for ``num_rounds`` rounds, and ``num_interactions`` of the tables
        model pairwise feature interactions. Duplicate rows count once. With no training examples,
        every text scores 0.5.
        """
        features = apply_text_kernel(_feature_lists, "array<double>", "text")
        sample = collect_examples(examples, features, max_examples)
        feature_matrix = (
            sample["value"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls(
            AdditiveModel.fit(
                feature_matrix, sample["label"].to_numpy(), num_rounds, num_interactions
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is good quality. Null is scored as empty."""
        model = self.tables
        return apply_text_kernel(
            lambda texts: pa.array(model.probabilities(text_features(texts))),
            "double",
            text,
        )

    def influences(self) -> dict[tuple[str, ...], float]:
        """Return the importance of each feature and interaction, as its table's log-odds range."""
        return {
            tuple(FEATURES[feature] for feature in term.features): float(
                np.ptp(term.table)
            )
            for term in self.tables.terms
        }


def _feature_lists(texts: pa.Array) -> pa.Array:
    return list_array(text_features(texts).ravel(), np.full(len(texts), len(FEATURES)))
