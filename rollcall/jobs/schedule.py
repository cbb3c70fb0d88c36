"""An end-to-end pipeline run, from API responses to the stores, that any scheduler can retry."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcall.files import Folder
from rollcall.jobs.loading import Stores, fan_out
from rollcall.jobs.publishing import publish_responses
from rollcall.sinks.store import Step
from rollcall.sources.topic import Topic

log = logging.getLogger(__name__)


def run_step(run_id: str) -> Step:
    """Return the step under which a run's writes are recorded."""
    return Step("scheduled_run", run_id)


def run_once(
    responses: DataFrame, topic: Topic, stores: Stores, marker_dir: str, run_id: str
) -> dict[str, int]:
    """Publish the responses, then archive the whole topic and append it to the tables and the collection.

    Returns the row count written per stage. A failed stage raises, so later stages do not run. Each completed stage
    writes a marker file to `marker_dir`, so a retry with the same `run_id` resumes from the failed stage.

    Every run appends all messages the topic still retains. To load each message once, use `streaming.ingest` instead.
    """
    step = run_step(run_id)
    markers = Folder(responses.sparkSession, marker_dir)

    def run_stage(name: str, stage_fn: Callable[[], int]) -> int:
        marker = f"{step.digest()}/{name}"
        if markers.exists(marker):
            log.info("run %s: %s had finished before", run_id, name)
            return int(markers.read_text(marker))
        n_rows = stage_fn()
        markers.create_text(marker, str(n_rows))
        log.info("run %s: %s wrote %d rows", run_id, name, n_rows)
        return n_rows

    n_published = run_stage(
        "publish", lambda: publish_responses(responses, topic, stores.rejects, step)
    )
    return {"publish": n_published, **fan_out(topic.read(), stores, step, run_stage)}
