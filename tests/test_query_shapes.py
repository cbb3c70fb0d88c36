"""Tests for physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest

from rollcall.analytics.profiling import schema_drift
from rollcall.functions.clock import on_utc_day
from rollcall.operators import json_paths
from rollcall.operators.documents import as_documents
from rollcall.operators.persons import nested_persons, topic_persons
from rollcall.operators.relational import checked_persons
from rollcall.plans.catalog import PLANS
from rollcall.sources.export import Export
from tests.support import settings

UNTRUNCATED_PLAN_CONF = {
    "spark.sql.maxMetadataStringLength": "10000",
    "spark.sql.debug.maxToStringFields": "1000",
}


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df) -> str:
        with settings(spark, UNTRUNCATED_PLAN_CONF):
            df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def messages(spark, sample_export):
    return Export(spark, sample_export).read("topic_records")


@pytest.mark.parametrize(
    "read",
    [topic_persons, checked_persons, lambda df: as_documents(nested_persons(df))],
)
def test_persons_are_parsed_once_without_shuffle_or_python_udfs(
    explain, messages, read
):
    plan = explain(read(messages))
    assert plan.count("from_json(StructField(results") == 1
    assert not re.search("Exchange|Python", plan)


def test_only_requested_fields_are_parsed(explain, messages):
    plan = explain(topic_persons(messages, ["email"]))
    assert "email" in plan and "postcode" not in plan


def test_date_filter_is_pushed_down_to_scan(explain, messages):
    plan = explain(
        topic_persons(messages.where(on_utc_day("msg_time", date(2025, 4, 18))))
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(msg_time.*LessThan\(msg_time", plan
    )


def test_reports_prune_unused_nested_columns(spark, explain, sample_export):
    read_schema = "document_id:string,location:struct<city:string,state:string,country:string>,login:struct<uuid:string>"
    assert f"ReadSchema: struct<{read_schema}>" in explain(
        PLANS["people_by_place"](spark, sample_export)
    )


def test_json_path_traversal_avoids_python_udfs(spark, explain, messages, monkeypatch):
    plans = []
    original_checkpoint = json_paths.checkpoint
    monkeypatch.setattr(
        json_paths,
        "checkpoint",
        lambda df: plans.append(explain(df)) or original_checkpoint(df),
    )
    plans.append(explain(schema_drift(messages)))
    assert "variant_explode" in plans[0] and not re.search(
        "Python|Arrow|NestedLoop|Cartesian", "".join(plans)
    )
