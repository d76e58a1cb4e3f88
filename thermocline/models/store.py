"""Save and load fleet models in the lake. Each has a few dozen parameters; all versions are kept."""

import logging
from dataclasses import asdict
from typing import Any, TypeVar

import numpy as np

from thermocline.sources.journal import Journal
from thermocline.sources.lake import Lake

log = logging.getLogger(__name__)

Model = TypeVar("Model")


def save_model(lake: Lake, name: str, model: Any, metrics: Any = None) -> None:
    """Save a new version of a model with optional held-out metrics. Both must be dataclasses."""
    parameters = {
        field: np.asarray(value).tolist() for field, value in asdict(model).items()
    }
    journal = _version_journal(lake, name)
    journal.add({"parameters": parameters, "quality": metrics and asdict(metrics)})
    log.info(
        "Stored a model in %s; on held-out data: %s",
        journal.folder,
        metrics or "not tested",
    )


def load_model(lake: Lake, name: str, model_class: type[Model]) -> Model:
    """Load the latest version of a saved model."""
    entry = _version_journal(lake, name).latest()
    if entry is None:
        raise FileNotFoundError(f"There is no model named {name} in {lake.location}")
    return model_class(**entry["parameters"])


def _version_journal(lake: Lake, name: str) -> Journal:
    return Journal(lake.spark, lake.folder(f"models/{name}"))
