"""Persistence of fitted models and their evaluation metrics in the lake."""

from __future__ import annotations

import logging
import uuid
from typing import TypeVar

from pyspark.ml import Model

from snapstrata.contract import Contract
from snapstrata.names import AUDIT
from snapstrata.plans.lake import Lake
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.table import Table

logger = logging.getLogger(__name__)

Fitted = TypeVar("Fitted", bound=Model)
QUALITY_CONTRACT = Contract({"metric": "string", "value": "double"})


def save_model(lake: Lake, model_name: str, model: Fitted) -> tuple[Fitted, str]:
    """Save a new version of a model, and return the reloaded model and its path."""
    path = lake.path("models", f"{model_name}/{uuid.uuid4().hex}")
    model.save(path)
    return type(model).load(path), path


def quality_table(lake: Lake, model_name: str) -> Table:
    """Return the table of a model's latest metrics. Its ``model`` metadata entry identifies the evaluated version."""
    return lake.table(AUDIT, f"{model_name}_quality", QUALITY_CONTRACT)


def report_quality(
    lake: Lake,
    model_name: str,
    metrics: dict[str, float | None],
    model_path: str | None = None,
) -> None:
    """Log and persist evaluation metrics. A metric is None if there was not enough data to compute it."""
    logger.info("%s: %s", model_name, metrics)
    rows = [
        (metric, None if value is None else float(value))
        for metric, value in metrics.items()
    ]
    quality_table(lake, model_name).overwrite(
        literal_rows(lake.spark, rows, QUALITY_CONTRACT.ddl), model=model_path
    )
