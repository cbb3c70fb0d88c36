"""Tests for envelope parsing. All payloads are synthetic, and many are deliberately malformed."""

import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rollcall.analytics.profiling import schema_drift
from rollcall.functions import envelopes, raw_json
from rollcall.jobs.quality import salvage_persons
from rollcall.model import INT_LEAVES, LEAVES
from rollcall.operators.documents import encode_envelopes
from rollcall.operators.persons import decode_messages, read_persons, topic_persons
from tests.support import (
    row_multiset,
    make_documents_df,
    envelope,
    leaves_of,
    make_lines_df,
    make_messages_df,
    person,
    values,
)

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)
json_objects = st.dictionaries(
    st.text('ab{}[]",\\', max_size=3), json_values, max_size=3
)
flat_persons = st.fixed_dictionaries(
    {},
    optional={
        leaf: st.integers(-(2**31), 2**31 - 1) if leaf in INT_LEAVES else st.text()
        for leaf in LEAVES
    },
)


def evaluate(spark, column_fn, texts) -> dict:
    return dict(
        row_multiset(
            make_lines_df(spark, *texts).select(
                "json_value", column_fn(col("json_value"))
            )
        ).keys()
    )


def test_person_count_requires_parseable_results_array(spark):
    expected = {
        '{"results":[]}': 0,
        '{"results":[{}]}': 1,
        '{"results":[null]}': 1,
        '{"results":[{"name":"flat"},{"location":{"postcode":"AB1"}}]}': 2,
        '{"results":[{}]} junk': 1,
        '{"RESULTS":[{}]}': 0,
        '{"results":[{},5,{}]}': 0,
        '{"results":{"cell":"1"}}': 0,
        '[{"results":[{}]}]': 0,
        '{"results":[{"cell":"1"},{"cell":': 0,
        '{"results":[{}],"info":{"batch":tru}}': 0,
        None: 0,
    }
    assert evaluate(spark, envelopes.person_count, expected) == expected


def test_body_must_be_single_json_value(spark):
    valid = ["{}", " [1]\r\n", "null", "-1.5e3", '"text"']
    invalid = [
        None,
        "",
        " ",
        "{} {}",
        "1, 2",
        "{}]",
        "[1",
        "{} junk",
        "<html>",
        '"open',
    ]
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert evaluate(spark, envelopes.is_single_json_value, expected) == expected


def test_unreadable_reason_returns_first_match(spark):
    expected = {
        None: "null_value",
        " \t\r\n": "blank",
        '{"results": [': "broken_json",
        "not json": "broken_json",
        "404 not found": "not_object",
        "[] junk": "not_object",
        '{"Results": []}': "no_results",
        '{"results": null}': "no_results",
        '{"results": [[]]}': "bad_results",
    }
    assert evaluate(spark, envelopes.unreadable_reason, expected) == expected


def test_type_mismatch_does_not_affect_other_fields(spark):
    edge_values = ["12", 12, 12.5, 2**31, True, [1], {"a": 1}, "", None]
    persons = [
        person(**{**dict.fromkeys(LEAVES, 7), leaf: value})
        for leaf in LEAVES
        for value in edge_values
    ]
    parsed_df = topic_persons(make_messages_df(spark, envelope(*persons))).select(
        *LEAVES
    )
    assert row_multiset(parsed_df) == Counter(map(leaves_of, persons))


def test_invalid_utf8_is_tolerated(spark):
    messages_df = make_messages_df(
        spark,
        b"\xff\xfe",
        b'{"results": [{"cell": "\xc3"}, {"cel',
        b'{"\xff": "\\ud800"}',
    )
    assert len(values(decode_messages(messages_df), "json_value")) == 3
    assert values(salvage_persons(messages_df), "cell") == ["\ufffd"]
    assert values(schema_drift(messages_df), "path") == ["\ufffd"]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(flat_persons, min_size=1, max_size=7))
def test_documents_round_trip_through_envelopes(spark, people):
    encoded_df = encode_envelopes(make_documents_df(spark, *people), size=3)
    parsed_df = read_persons(encoded_df, col("json_value"), keep=["envelope_no"])
    assert sorted(row_multiset(parsed_df)) == [
        (*divmod(n, 3), *map(record.get, LEAVES)) for n, record in enumerate(people)
    ]


@settings(deadline=None, derandomize=True)
@given(st.lists(json_objects | json_values, max_size=4), st.booleans())
def test_salvage_recovers_complete_objects_at_any_truncation_point(
    elements, ascii_only
):
    texts = [json.dumps(element, ensure_ascii=ascii_only) for element in elements]
    prefix = '{"info": {"results": 30}, "Results": ['
    payload = prefix + ", ".join(texts) + "]}"
    end_offsets = [len(prefix + ", ".join(texts[: n + 1])) for n in range(len(texts))]
    for length in range(len(payload) + 1):
        expected = [
            text
            for text, end in zip(texts, end_offsets, strict=True)
            if end <= length and text.startswith("{")
        ]
        assert raw_json.find_intact_persons(payload[:length]) == expected


@pytest.mark.parametrize(
    "text",
    [
        '{"results": [{} {}',
        '{"results": [{}, nope',
        '{"results": [{}, "\\q',
        '[1, {"results": [{}]}]',
        "[" * 100_000,
    ],
    ids=["missing comma", "bad word", "bad escape", "not first", "too deep"],
)
def test_salvage_rejects_corruption_other_than_truncation(text):
    assert raw_json.find_intact_persons(text) == []


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(json_objects | st.none(), st.booleans()), min_size=1, max_size=5
    ),
    st.sampled_from([None, 1]),
)
def test_removing_persons_preserves_rest_of_envelope(flagged_elements, indent):
    root = {
        "info": {"results": [1]},
        "results": [element for element, _ in flagged_elements],
        "after": "]",
    }
    positions = [
        position
        for position, (_, is_erased) in enumerate(flagged_elements)
        if is_erased
    ]
    edited = raw_json.cut_out_persons(json.dumps(root, indent=indent), positions)
    assert json.loads(edited) == {
        **root,
        "results": [
            element for element, is_erased in flagged_elements if not is_erased
        ],
    }


@settings(
    deadline=None,
    derandomize=True,
    max_examples=3,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(json_objects, min_size=40, max_size=40))
def test_path_counts_match_reference_traversal(spark, roots):
    roots = [*roots, json.loads('{"deep": [' * 8 + '1.5, {}, [], "end"' + "]}" * 8)]
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk(path: str, value):
        yield path[1:], type_names.get(type(value), "number")
        for key, member in value.items() if isinstance(value, dict) else []:
            yield from walk(f"{path}.{key}", member)
        for element in value if isinstance(value, list) else []:
            yield from walk(f"{path}[]", element)

    per_message = [Counter(list(walk("", root))[1:]) for root in roots]
    value_counts = sum(per_message, Counter())
    message_counts = Counter(key for counts in per_message for key in counts)
    drift_df = schema_drift(make_messages_df(spark, *map(json.dumps, roots))).select(
        "path", "json_type", "n_values", "n_messages"
    )
    assert row_multiset(drift_df) == Counter(
        (*key, n_values, message_counts[key]) for key, n_values in value_counts.items()
    )


def test_float_in_string_field_preserves_value_but_not_formatting(spark):
    text = '{"results": [{"cell": 0.0001}, {"cell": -12.3400}]}'
    assert values(topic_persons(make_messages_df(spark, text)), "cell") == [
        "-12.34",
        "1.0E-4",
    ]


def test_person_removal_matches_spark_on_duplicate_results_keys(spark):
    text = '{"results": [], "results": [{"cell": "1"}, {"cell": "2"}]}'
    assert values(topic_persons(make_messages_df(spark, text)), "cell") == ["1", "2"]
    assert values(
        topic_persons(make_messages_df(spark, raw_json.cut_out_persons(text, [0]))),
        "cell",
    ) == ["2"]


def test_salvage_udf_limits_results_held_in_memory(spark, monkeypatch):
    class TrackedResult(list):
        n_alive = 0

        def __init__(self, text: str):
            TrackedResult.n_alive += 1
            self.append(str(TrackedResult.n_alive))

        def __del__(self):
            TrackedResult.n_alive -= 1

    monkeypatch.setattr(raw_json, "find_intact_persons", TrackedResult)
    n_alive = raw_json.extract_intact_persons(col("id").cast("string"))[0].cast("int")
    counts = values(
        spark.range(0, 1000, 1, 1).withColumn("n_alive", n_alive), "n_alive"
    )
    assert len(counts) == 1000 and max(counts) <= 100
