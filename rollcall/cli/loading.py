"""Commands for batch ingestion from the API into the stores."""

from rollcall.jobs import loading, publishing, schedule
from rollcall.jobs.suppression import apply_suppression
from rollcall.sinks.store import Step


def _make_step(command: str, run_id: str | None) -> Step | None:
    return Step(command, run_id) if run_id else None


def fetch(endpoint, responses, requests=1):
    """Fetch person records from the API and land the responses."""
    return {"landed": responses.fetch_new(endpoint, requests).count()}


def publish(responses, topic, rejects=None, run_id=None):
    """Publish all landed responses that pass validation."""
    return {
        "published": publishing.publish_responses(
            responses.read(), topic, rejects, _make_step("publish", run_id)
        )
    }


def fetch_and_publish(
    endpoint, responses, topic, requests=1, rejects=None, run_id=None
):
    """Fetch person records from the API, land the responses, and publish those that pass validation."""
    step = _make_step("fetch_and_publish", run_id)
    landed = responses.fetch_new(endpoint, requests, step)
    return {"published": publishing.publish_responses(landed, topic, rejects, step)}


def archive_topic(topic, archive, suppressed=None):
    """Overwrite the raw archive with all messages from the topic."""
    with apply_suppression(topic.read(), suppressed) as messages:
        return {"lines": loading.archive_messages(messages, archive)}


def archive_by_day(topic, dated_archive, suppressed=None, run_id=None):
    """Append all messages from the topic to a date-partitioned archive."""
    with apply_suppression(topic.read(), suppressed) as messages:
        return {
            "lines": dated_archive.append_messages(
                messages, _make_step("archive_by_day", run_id)
            )
        }


def create_tables(tables):
    """Create the four relational tables if they do not exist."""
    tables.create()


def load_relational(
    topic, tables, rejects=None, suppressed=None, strict=False, run_id=None
):
    """Append the topic's person records to the four relational tables."""
    step = _make_step("load_relational", run_id)
    with apply_suppression(topic.read(), suppressed) as messages:
        return {
            "persons": loading.load_relational(
                messages, tables, strict=strict, rejects=rejects, step=step
            )
        }


def load_by_day(topic, tables, suppressed=None, run_id=None):
    """Append each day of the topic as a separate strict load. Fail at the end if any day was rolled back."""
    with apply_suppression(topic.read(), suppressed) as messages:
        loads = list(loading.load_by_day(messages, tables, run_id))
    if failed_dates := [
        str(load.load_date) for load in loads if load.outcome == "rolled_back"
    ]:
        raise loading.OverlongValueError(
            f"these days were rolled back: {', '.join(failed_dates)}"
        )
    return [load._asdict() for load in loads]


def load_documents(topic, collection, suppressed=None, run_id=None):
    """Append the topic's person records to the document collection."""
    with apply_suppression(topic.read(), suppressed) as messages:
        return {
            "documents": loading.load_documents(
                messages, collection, _make_step("load_documents", run_id)
            )
        }


def fan_out(
    topic, archive, tables, collection, rejects=None, suppressed=None, run_id=None
):
    """Write to the archive, tables and collection from a single read of the topic."""
    stores = loading.Stores(archive, tables, collection, rejects, suppressed)
    write_counts = loading.fan_out(topic.read(), stores, _make_step("fan_out", run_id))
    return {**write_counts, **suppressed.last_report()} if suppressed else write_counts


def run(
    endpoint,
    responses,
    topic,
    archive,
    tables,
    collection,
    journal,
    run_id,
    requests=1,
    rejects=None,
    suppressed=None,
):
    """Run the scheduled pipeline once: fetch, publish, archive and load both stores. A retry resumes the run."""
    landed = responses.fetch_new(endpoint, requests, schedule.run_step(run_id))
    stores = loading.Stores(archive, tables, collection, rejects, suppressed)
    return schedule.run_once(landed, topic, stores, journal, run_id)
