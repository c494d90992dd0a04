"""Persist fitted models alongside their output tables."""

from datetime import datetime
from typing import TypeVar
from uuid import uuid4

from pyspark.ml import Model

from tallyhouse.sources import Draft

# Default training cutoff: models are trained on data before this timestamp.
CUTOFF = datetime(2024, 7, 1)

FittedModel = TypeVar("FittedModel", bound=Model)


def save_model(draft: Draft, name: str, model: FittedModel) -> FittedModel:
    """Save a model to the store and return a reloaded copy, so scoring uses the persisted model.

    The model's relative path is published with the draft, in ``marks`` under ``model.<name>``.
    """
    model_dir = f"_models/{name}-{uuid4().hex}"
    model.save(f"{draft.root}/{model_dir}")
    draft.marks[f"model.{name}"] = model_dir
    return type(model).load(f"{draft.root}/{model_dir}")
