"""Base classes for the package's custom ML pipeline stages."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tillmark.errors import NotFittedError


class BaseEstimator(Estimator):
    """Base estimator. It learns only from the rows passed to ``fit``, which should all be training data."""

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise NotFittedError(
            f"fit {type(self).__name__} first, and transform with the model that it returns"
        )


class BaseModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted stage with JSON-serialisable state, so it can be saved and loaded in any ``PipelineModel``."""

    state = Param(
        Params._dummy(), "state", "everything that was learned from the train rows"
    )

    def __init__(self, **state: Any):
        super().__init__()
        self._set(state=state)

    def __getitem__(self, name: str) -> Any:
        state = self.getOrDefault(self.state)
        if not state:
            raise NotFittedError(f"this {type(self).__name__} did not come from a fit")
        return state[name]
