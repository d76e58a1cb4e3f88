"""Process a delivery through all three layers, with support for resuming failed runs."""

import logging
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from thermocline.plans.bronze import (
    DEFAULT_SOURCE,
    ingest,
    get_ingest_time,
    next_ingest_time,
)
from thermocline.plans.gold import rebuild_gold
from thermocline.plans.incremental import merge_into_silver, update_gold
from thermocline.plans.publishing import is_published, publish_layers
from thermocline.plans.silver import rebuild_silver
from thermocline.sources import files
from thermocline.sources.journal import Journal
from thermocline.sources.lake import Lake

log = logging.getLogger(__name__)


class StepResult(NamedTuple):
    """The outcome for one layer in one attempt: succeeded, failed, skipped or not_run."""

    attempt: int
    layer: str
    outcome: str
    rows_written: int | None = None


def refresh(
    lake: Lake,
    delivery: str,
    *,
    run_id: str | None = None,
    source: str = DEFAULT_SOURCE,
    multiline: bool = False,
    incremental: bool = False,
    publish: bool = False,
) -> list[StepResult]:
    """Append a CSV delivery to bronze, then rebuild silver, then gold.

    The first failure is raised, leaving that layer and downstream layers unchanged. Step results
    are persisted in the lake, so retrying with the same ``run_id``, from any process, resumes at
    the failed step. The delivery is ingested exactly once per ``run_id``, even if the run crashed
    between appending the rows and recording the result.

    An ``incremental`` refresh merges the delivery instead of rebuilding, so its cost does not grow
    with the history. The result is the same, provided the layers were already up to date.

    With ``publish``, this and every later refresh ends by publishing the layers for external tools.
    """
    delivery = files.require_location(delivery, "delivery")
    run_id = run_id or uuid.uuid4().hex

    def ingest_once() -> int:
        at = next_ingest_time(lake)
        return ingest(
            lake,
            delivery,
            source=source,
            at=at,
            multiline=multiline,
            delivery_id=run_id,
        )

    def read_new_rows() -> DataFrame:
        return lake.bronze.read_since(get_ingest_time(lake, run_id))

    jobs = {
        "bronze": ingest_once,
        "silver": lambda: rebuild_silver(lake),
        "gold": lambda: rebuild_gold(lake),
    }
    if incremental and lake.gold.exists():
        jobs["silver"] = lambda: sum(merge_into_silver(lake, read_new_rows()))
        jobs["gold"] = lambda: update_gold(lake, read_new_rows())
    steps = _run_attempt(jobs, _run_journal(lake, run_id))
    if publish or is_published(lake):
        publish_layers(lake)
    return steps


def get_step_results(lake: Lake, run_id: str) -> list[StepResult]:
    """Return the step results from every attempt of a run, oldest first."""
    return [StepResult(**entry) for entry in _run_journal(lake, run_id).entries()]


def _run_attempt(
    jobs: dict[str, Callable[[], int]], journal: Journal
) -> list[StepResult]:
    previous_steps = [StepResult(**entry) for entry in journal.entries()]
    completed_layers = {
        step.layer for step in previous_steps if step.outcome == "succeeded"
    }
    attempt = previous_steps[-1].attempt + 1 if previous_steps else 1
    steps = []

    def record_step(layer: str, outcome: str, rows_written: int | None = None) -> None:
        steps.append(StepResult(attempt, layer, outcome, rows_written))
        journal.add(steps[-1]._asdict())
        log.info("%s, recorded in %s", steps[-1], journal.folder)

    for layer, job in jobs.items():
        if layer in completed_layers:
            record_step(layer, "skipped")
            continue
        try:
            rows_written = job()
        except Exception:
            record_step(layer, "failed")
            for downstream_layer in list(jobs)[len(steps) :]:
                record_step(downstream_layer, "not_run")
            raise
        record_step(layer, "succeeded", rows_written)
    return steps


def _run_journal(lake: Lake, run_id: str) -> Journal:
    return Journal(lake.spark, lake.folder(f"runs/{files.safe_name(run_id)}"))
