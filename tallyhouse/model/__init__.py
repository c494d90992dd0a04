"""Table definitions for the expense and camp data models."""

from tallyhouse.model.camp import CAMP_MODEL
from tallyhouse.model.expense import EXPENSE_MODEL
from tallyhouse.model.spec import Field, Kind, Model, Table

MODELS = (EXPENSE_MODEL, CAMP_MODEL)


def model_named(name: str) -> Model:
    for model in MODELS:
        if model.name == name.lower():
            return model
    raise ValueError(f"No model is named {name}")


def resolve(name: str) -> tuple[Model, Table]:
    """The table that a name such as ``expense.report``, or ``report`` alone, stands for."""
    database, _, table_name = name.lower().rpartition(".")
    for model in [model_named(database)] if database else MODELS:
        if table_name in model.names:
            return model, model[table_name]
    raise ValueError(f"No model has a table named {name}")


__all__ = [
    "CAMP_MODEL",
    "EXPENSE_MODEL",
    "MODELS",
    "Field",
    "Kind",
    "Model",
    "Table",
    "model_named",
    "resolve",
]
