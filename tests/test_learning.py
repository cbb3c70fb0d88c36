"""Tests for model quality on held-out data and scoring with saved models. Inline person records are synthetic."""

import random
from unittest.mock import Mock

import pytest

from rollcall.learning import country, person_match, regions
from rollcall.learning.unusual_batches import EnvelopeModel
from rollcall.operators.persons import stored_accounts
from rollcall.sources.export import Export
from tests.support import (
    row_multiset,
    make_documents_df,
    envelope,
    read_exported_rows,
    make_df,
    make_messages_df,
    parse_results_array,
    records,
    values,
)


@pytest.fixture
def large(spark, data_dir) -> Export:
    return Export(spark, data_dir / "sf0.1")


def test_matcher_is_accurate_and_saved_model_is_symmetric(large, store):
    pairs_df = large.read("match_reviews")
    documents_df = large.documents()
    scored_df = person_match.train_person_matcher(pairs_df, documents_df, store)
    held_out = records(scored_df.where("split = 'test'").join(pairs_df, "review_id"))
    accuracy = sum(row["predicted"] == row["same_person"] for row in held_out) / len(
        held_out
    )
    metrics = store.snapshot().notes["match_quality"]
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert min(accuracy, metrics["precision"], metrics["recall"]) >= 0.9

    swapped_df = pairs_df.selectExpr(
        "review_id",
        "right_document AS left_document",
        "left_document AS right_document",
    )
    rescored_df = person_match.MatchModel.load(store).score(
        person_match.with_features(swapped_df, documents_df)
    )
    assert row_multiset(rescored_df.select("review_id", "score")) == row_multiset(
        scored_df.select("review_id", "score")
    )


@pytest.mark.parametrize(("verdict", "score"), [(True, 1), (False, 0), (None, 0)])
def test_matcher_falls_back_to_base_rate_without_both_classes(
    spark, store, verdict, score
):
    pair = {"left_document": f"{0:024x}", "right_document": f"{1:024x}"}
    pairs_df = make_df(
        spark,
        "match_reviews",
        [{"review_id": 1, "same_person": verdict, **pair}, {"review_id": 2, **pair}],
    )
    assert (
        values(
            person_match.train_person_matcher(
                pairs_df, make_documents_df(spark, {}, {}), store
            ),
            "score",
        )
        == [score] * 2
    )


def test_country_classifier_is_accurate_and_saved_model_reproduces_predictions(
    large, store
):
    predictions_df = country.train_country_classifier(large.documents(), store)
    held_out = records(predictions_df.where("split = 'test'"))
    accuracy = sum(
        row["predicted_country"] == row["country"] for row in held_out
    ) / len(held_out)
    assert store.snapshot().notes["country_quality"]["accuracy"] == pytest.approx(
        accuracy
    )
    assert accuracy >= 0.85

    accounts_df = country.with_features(
        stored_accounts(large.documents(), country.INPUT_COLUMNS)
    )
    rescored_df = country.CountryModel.load(store).predict(accounts_df)
    assert row_multiset(
        rescored_df.select("uuid", "predicted_country", "confidence")
    ) == row_multiset(predictions_df.drop("split", "country"))


@pytest.mark.parametrize(
    ("uuid", "guess"), [("held-out-0", None), ("trained", "Nowhere")]
)
def test_country_labels_come_only_from_training_split(spark, store, uuid, guess):
    documents_df = make_documents_df(
        spark,
        {"uuid": uuid, "country": "Nowhere"},
        {"uuid": "unplaced", "first_name": "名"},
    )
    assert (
        values(
            country.train_country_classifier(documents_df, store), "predicted_country"
        )
        == [guess] * 2
    )


@pytest.mark.parametrize("n_points", [3, 20])
def test_clustering_nearby_points_uses_as_many_regions_as_possible(spark, n_points):
    accounts = [
        {"uuid": str(n), "latitude": f"10.{n % n_points:04}", "longitude": "20"}
        for n in range(40)
    ]
    assigned_df = regions.assign_regions(make_documents_df(spark, *accounts))
    assert set(values(assigned_df, "region_id")) == set(range(min(n_points, 12)))


def test_anomalous_envelopes_are_flagged_with_expected_reason(
    spark, large, data_dir, store
):
    EnvelopeModel.fit(large.archive_lines()).save(store)
    model = EnvelopeModel.load(store)
    full_batch_flags = values(
        model.score(large.messages()).where("n_persons = 30"), "unusual"
    )
    assert sum(full_batch_flags) < 0.15 * len(full_batch_flags)

    lines = read_exported_rows(data_dir / "sf0.1", "archive_lines")
    baseline = next(
        persons
        for line in lines
        if len(persons := parse_results_array(line["json_value"])) == 30
        and all(persons)
    )
    cases = {
        None: envelope(*baseline),
        "unreadable": envelope(*baseline)[:-9],
        "low_person_count": envelope(*baseline[:3]),
        "low_distinct_account_share": envelope(*baseline[:1] * 30),
        "low_filled_share": envelope(
            *(
                {**record, "location": None, "moved": record.get("location")}
                for record in baseline
            )
        ),
        "high_bytes_per_person": envelope(
            *({**record, "notes": "x" * 5000} for record in baseline)
        ),
        "high_longest_value": envelope(
            {**baseline[0], "email": "x" * 5000}, *baseline[1:]
        ),
    }
    scored_df = model.score(make_messages_df(spark, *cases.values())).orderBy(
        "msg_offset"
    )
    assert [row["reason"] for row in records(scored_df)] == list(cases)


def test_clustering_uniform_points_converges_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(
        regions, "_with_nearest", nearest_spy := Mock(wraps=regions._with_nearest)
    )
    rng = random.Random(0)
    accounts = [
        {
            "uuid": str(n),
            "latitude": f"{rng.uniform(-90, 90):.4f}",
            "longitude": f"{rng.uniform(-180, 180):.4f}",
        }
        for n in range(100_000)
    ]
    assert (
        len(
            set(
                values(
                    regions.assign_regions(make_documents_df(spark, *accounts)),
                    "region_id",
                )
            )
        )
        == 12
    )
    assert nearest_spy.call_count < 20


def test_country_classifier_learns_hundreds_of_classes(spark, store):
    countries = [
        {"country": f"Land {n}", "phone": f"+{n:03} 555", "cell": f"0{n:03}-555"}
        for n in range(400)
    ]
    accounts = [
        {"uuid": f"{n}-{suffix}", **fields}
        for n, fields in enumerate(countries)
        for suffix in "07"
    ]
    predictions = records(
        country.train_country_classifier(make_documents_df(spark, *accounts), store)
    )
    assert len(predictions) == 800
    assert all(row["predicted_country"] == row["country"] for row in predictions)
