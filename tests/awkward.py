"""A small export in which nearly every row is an edge case. All personal data and malformed payloads are synthetic."""

import json

from tests.support import at, document, envelope, message, person, response

ADA = {
    "gender": "female",
    "title": "Ms",
    "first_name": "Zoë",
    "last_name": 'O\'Test "Q" \\ 😀',
    "street_number": 12,
    "street_name": "Sample\nRoad",
    "city": "Testville",
    "state": "North",
    "country": "Nowhere",
    "postcode": 40213,
    "latitude": "-12.5000",
    "longitude": "45.2500",
    "tz_offset": "+1:00",
    "tz_description": "Zone\t1",
    "email": "zoe@mail.example",
    "uuid": "u-ada",
    "username": "zoe1",
    "dob_date": "1990-01-15T00:00:00.000Z",
    "dob_age": 35,
    "registered_date": "2015-03-01T23:59:59.999Z",
    "registered_age": 10,
    "phone": "555-0100",
    "cell": "555-0101",
}


def _ada(**overrides) -> dict:
    return person(**{**ADA, **overrides})


UNREADABLE = [
    "",
    " \t\r\n",
    "not json",
    "404 not found",
    "null",
    '"just text"',
    "﻿" + envelope(_ada(), batch="marked"),
    '{"error": "busy"}',
    '{"results": null, "info": {"batch": "no-results"}}',
    '{"results": "", "info": {"batch": 5}}',
    json.dumps({"RESULTS": [_ada()], "info": {"batch": "shouted"}}),
    json.dumps({"results": _ada(uuid="u-single")}),
    json.dumps([{"results": [_ada(uuid="u-wrapped")], "info": {"batch": "wrapped"}}]),
    envelope(_ada(), 7, _ada(uuid="u-after-number"), batch="mixed"),
    envelope(_ada(), [_ada()]),
    envelope(_ada(), _ada(uuid="u-cut"))[:-90],
    envelope(_ada(), batch="cut-late")[:-1],
    '{"results": [{"cell": "1"}], "info": {"batch": tru}}',
    '{"info": {"batch": "bad-escape"}, "results": [{"cell": "a\\q}]}',
]

_MALFORMED_PERSON = {
    "name": "flat",
    "location": [1],
    "dob": None,
    "Email": "x",
    "tags": [[1], {"a.b": 2}],
}

READABLE = [
    envelope(_ada(), _ada(), None, {}, batch="b1"),
    envelope(batch="empty"),
    envelope(
        _ada(city="Elsewhere", postcode="AB1 2CD"),
        _ada(postcode="01234"),
        _ada(),
        batch="b2",
    )
    + " ok}",
    json.dumps(
        {"results": [_ada(email=" ZOE@mail.example ", username="ZOE1 ", uuid="U-ADA")]},
        indent=1,
    )
    + "\r\n",
    envelope(
        _ada(
            uuid="u-types",
            street_number=12.0,
            postcode=3_000_000_000,
            dob_age="35",
            phone=5550100,
            cell=True,
        ),
        {**_ada(uuid="u-shapes"), **_MALFORMED_PERSON},
        _ada(
            uuid="u-types",
            street_number={"number": 1},
            postcode=-7,
            registered_age=1.5,
            title="",
        ),
        batch="b2",
    ),
    envelope(
        _ada(
            uuid="u-edge",
            gender="é" * 10,
            username="u" * 100 + "   ",
            email="edge@mail.example",
            cell=" ",
        )
    ),
    envelope(
        _ada(uuid="", email="", first_name="  ", dob_date="1990-02-30T00:00:00.000Z"),
        _ada(
            uuid=None,
            email="a@b@c",
            dob_age=-2_147_483_648,
            registered_date="1980-01-01",
        ),
        _ada(uuid="u-rules", email="a b@c", dob_date="1990-1-15", cell="(555) 0101"),
        _ada(
            uuid="u-rules",
            email=" new@mail.example\n",
            dob_date="0000-01-01",
            username="İ",
        ),
        person(uuid="u-rules"),
    ),
    envelope(
        *(
            _ada(
                uuid="u-hot", street_number=n // 3 % 2, email=f"hot{n % 4}@mail.example"
            )
            for n in range(31)
        )
    ),
]

OVERLONG = envelope(
    _ada(uuid="u-fits", email="fits@mail.example"),
    _ada(gender=" " + "x" * 10, username="y" * 101),
)


def _topic() -> list[dict]:
    payloads = [None, *READABLE, *UNREADABLE]
    base_messages = [
        message(95 + n, payload, at(7 * n - 40), partition=n % 3)
        for n, payload in enumerate(payloads)
    ]
    return [
        *base_messages,
        message(2**40, READABLE[0], at(-40), partition=7),
        message(2**40 + 5, READABLE[-1], at(days=-3), partition=7),
        message(2**40 + 6, READABLE[0], at(-25), partition=7),
        message(2**40 + 7, READABLE[0], at(-25, microseconds=1), partition=7),
        message(3, OVERLONG, at(days=1, microseconds=0), partition=9),
        message(4, READABLE[2], at(days=1, microseconds=-1), partition=9),
        message(5, None, at(days=2), partition=11),
        message(6, READABLE[5], at(days=3), partition=9),
        message(
            7,
            json.dumps({"Results": [_ada(uuid="u-shadowed")], "results": []}),
            at(days=3),
            partition=9,
        ),
        message(-101, READABLE[3], at(days=3), partition=-1),
        message(-101, READABLE[3], at(days=3), partition=-2),
    ]


def _responses() -> list[dict]:
    bodies = [*READABLE, *UNREADABLE, OVERLONG, "{}]", "1, 2", None]
    responses = [
        response(n, body, time=at(4 * n - 40), elapsed_ms=n * 37 % 11 or None)
        for n, body in enumerate(bodies)
    ]
    return [
        *responses,
        *responses[::5],
        response(100, READABLE[0], time=at(-33), error="slow"),
        response(101, READABLE[0], status=201, time=at(300)),
        response(102, None, status=None, time=at(310), error="timeout"),
        response(103, None, status=None, time=at(310), error="timeout"),
        response(104, "{}", status=500, time=at(320, microseconds=1)),
        response(105, None, status=429, time=at(-600), elapsed_ms=3),
    ]


def _documents() -> list[dict]:
    transitive_matches = [
        {
            "uuid": f"chain-{n * 7 % 30:02}",
            "email": f"link{n // 2}@mail.example",
            "cell": f"+9 {(n + 1) // 2}",
        }
        for n in range(30)
    ]
    shared_email_rows = [
        {"uuid": f"{name}-{n}", "email": f"{name}@mail.example", "username": "guest"}
        for name, size in (("twenty", 20), ("noreply", 21))
        for n in range(size)
    ]
    names = ["Zoë", "zoë ", "Zoe", "Zo", "oZë", "Zoëëë", "Zoë", "😀oë", "Maria", " "]
    name_variants = [
        {**ADA, "uuid": f"name-{n}", "first_name": name, "email": None, "cell": ""}
        for n, name in enumerate(names)
    ]
    max_length_fields = {"gender": "é" * 10, "username": "u" * 100 + "   "}
    other_cases = [
        ADA,
        ADA,
        {**ADA, "postcode": None, "email": "older@mail.example"},
        {
            **ADA,
            "postcode": None,
            "city": "Elsewhere",
            "phone": " ",
            "gender": " FEMALE ",
        },
        {**ADA, "uuid": None, "postcode": None, "email": " Zoe@Mail.Example"},
        {
            **ADA,
            **max_length_fields,
            "uuid": "u-edge",
            "email": "edge@mail.example",
            "cell": " ",
        },
        {"uuid": "u-rules", "username": "i̇", "email": "5550101"},
        {},
        {"first_name": None, "street_name": None},
        {
            "uuid": "t1",
            "latitude": "90",
            "longitude": "-180",
            "tz_offset": "-3:30",
            "dob_age": 120,
            "country": "no",
        },
        {
            "uuid": "t2",
            "latitude": "90.1",
            "longitude": "1e1",
            "tz_offset": "14:01",
            "dob_age": 121,
            "city": " ",
        },
        {
            "uuid": "t3",
            "latitude": "1.",
            "longitude": "+5",
            "tz_offset": "-0:05",
            "dob_age": -1,
            "gender": " ",
        },
        {
            "uuid": "t4",
            "latitude": "1\n",
            "tz_offset": "1:60",
            "dob_date": "2024-02-29T23:59:59.000Z",
            "dob_age": 0,
        },
        {
            "uuid": "t5",
            "dob_date": "2023-02-29T00:00:00.000Z",
            "registered_date": "1500-01-31T24:00:00.000Z",
        },
        {
            "uuid": "t6",
            "dob_date": "1500-03-01T00:00:00.000Z",
            "registered_date": "9999-12-31T23:59:60.000Z",
        },
    ]
    return [
        document(n, **fields)
        for n, fields in enumerate(
            [*transitive_matches, *shared_email_rows, *name_variants, *other_cases]
        )
    ]


def _stored_tables() -> dict[str, list[dict]]:
    user = {
        name: ADA[name]
        for name in ("gender", "first_name", "last_name", "title", "email", "username")
    }
    users = [
        user,
        {**user, "title": "Ms  "},
        {},
        {"email": " EDGE@mail.example"},
        {"gender": "x" * 11},
    ]
    users += [user, user, {"email": ""}]
    address = {
        "street_name": "Sample Road",
        "city": "Testville",
        "state": "",
        "country": "Nowhere",
    }
    numbers = [
        ("12.0", "NaN"),
        ("12", "nan"),
        ("-3.0", "007.0"),
        ("12.5", " 1.0"),
        ("1.0\n", ""),
        ("12", None),
    ]
    addresses = [
        {**address, "street_number": number, "postcode": postcode}
        for number, postcode in numbers
    ]
    addresses += [
        {**addresses[0], "street_name": " SAMPLE ROAD ", "state": None},
        *[{"city": "Testville"}] * 2,
    ]
    ids = {
        "users": [-70, -64, 0, 1, 63, 64, 66, 2**40],
        "addresses": [-70, 2, 3, 4, 5, 200, 201, 202, 2**41],
        "logins": [-70, -69, 5, 6, 7, 8],
        "contacts": [-70],
    }
    rows = {
        "users": users,
        "addresses": addresses,
        "logins": [{"username": "zoe1"}] * 6,
        "contacts": [{}],
    }
    return {
        f"stored_{table}": [
            {"id": row_id, **row}
            for row_id, row in zip(ids[table], rows[table], strict=True)
        ][::-1]
        for table in ids
    }


def tables() -> dict[str, list[dict]]:
    lines = [
        *READABLE,
        *UNREADABLE,
        OVERLONG,
        READABLE[1],
        READABLE[1],
        "only archived",
    ]
    offsets = [
        ("archive", 0, 101),
        ("archive", 7, 5),
        ("archive", 9, 7),
        ("archive", 30, 1),
    ]
    offsets += [("Archive/2 ", 0, 104), ("", 0, 98)]
    emails = [
        "ZOE@mail.example ",
        "zoe@mail.example",
        "edge@mail.example",
        "hot1@mail.example",
        "",
        " ",
        None,
        "?",
    ]
    requests = [
        {"erasure_id": n, "email": email, "received_at": at()}
        for n, email in enumerate(emails)
    ]
    pairs = [(n, n + 1, [True, False, None][n % 3]) for n in range(60, 94)] + [
        (1, 999, True),
        (81, 81, True),
    ]
    return {
        "topic_records": _topic(),
        "api_responses": _responses(),
        "archive_lines": [
            {"line_no": 3 * n, "json_value": text} for n, text in enumerate(lines)
        ],
        "stored_documents": _documents(),
        **_stored_tables(),
        "sink_offsets": [
            {"sink": sink, "msg_partition": partition, "next_offset": n}
            for sink, partition, n in offsets
        ],
        "erasure_requests": requests * 2,
        "match_reviews": [
            {
                "review_id": n,
                "left_document": f"{left:024x}",
                "right_document": f"{right:024x}",
                "same_person": is_match,
            }
            for n, (left, right, is_match) in enumerate(pairs)
        ],
    }
