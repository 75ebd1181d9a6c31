"""Hyperparameters and configuration for a training run."""

from dataclasses import dataclass
from fractions import Fraction

from riskloom.policy import SEED


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for both forests, the test fraction and the global random seed.

    By default the classifier uses every training row. When billions of legitimate rows make that
    too expensive, ``legitimate_share`` downsamples the legitimate class while keeping all fraud
    rows. The classes are still weighted equally, and scoring and evaluation are not downsampled.
    """

    classifier_trees: int = 200
    classifier_depth: int = 12
    isolation_trees: int = 200
    isolation_sample: int = 256
    test_share: Fraction = Fraction(1, 4)
    legitimate_share: float = 1.0
    seed: int = SEED


DEFAULT_SETTINGS = ModelSettings()
