"""Base classes, exceptions and warnings shared by all models."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame


class NotEnoughData(ValueError):
    """Raised when a model cannot be fitted: the data is empty, has a single class, or has too few distinct points."""


class NotConverged(UserWarning):
    """Issued when a fit reaches its iteration limit without converging. The last iterate is returned."""


class Model(ABC):
    """A fitted model. Like MLlib's models, it is applied with ``transform``."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column and any underlying score columns."""


class Regressor(Model):
    """A model that predicts a continuous value."""
