"""Generate a random low-cardinality export with frequent key collisions. People and malformed payloads are synthetic."""

import json
from datetime import datetime
from random import Random

from rollcall.model import INT_LEAVES, LEAF_LIMITS, LEAVES, TABLE_LIMITS, TABLES
from tests.support import at, document, message, person, response

_EDGE_CASE_TEXTS = [
    "",
    " ",
    " a ",
    "A",
    "É",
    "e\u0301",
    "😀",
    "𐐀",
    "\t",
    "a\nb",
    "a\0b",
    '"',
    "\\",
    "NaN",
    "\xa0a",
    "\u2028",
]
_EDGE_CASE_NUMBERS = [
    "12",
    "AB",
    "",
    1.5,
    12.0,
    2**31,
    -(2**31),
    2**70,
    True,
    [1],
    {"a": None},
]
_DATES = [
    "1990-01-15T00:00:00.000Z",
    "1990-01-15T08:30:59.123Z",
    "2000-02-29T23:59:59.999Z",
    "1900-02-29T00:00:00.000Z",
    "1582-10-10T00:00:00.000Z",
    "2015-03-01",
    "2025-13-01",
    " 1990-01-15",
    "١٩٩٠-01-15",
]
_TYPICAL_VALUES = {
    "uuid": [*(f"u{n}" for n in range(70)), "U1"],
    "email": [*(f"e{n}@x" for n in range(60)), " E1@X ", "@x", "a@", "a@@b"],
    "cell": [*(f"{n}-5" for n in range(70)), "(1)5", "٣"],
    "first_name": ["ann", "Anne", "anna ", "jo", "😀n", "nna"],
    "last_name": ["lee", "le", "Lea", "élee"],
    "country": ["X", "Y", "x"],
    "latitude": ["0", "90", "90.0001", "-45.5", "12.25", ".5", "1e1", "007"],
    "longitude": ["180", "-180", "181", "3", "77.7", "-20"],
    "tz_offset": ["+1:00", "-3:30", "0:00", "14:00", "-14:01", "+001:00", "5:60"],
    "dob_date": _DATES,
    "registered_date": _DATES,
    **dict.fromkeys(INT_LEAVES, [0, 1, 35, 120, -1, 2**31 - 1]),
}


class _RandomDataGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.people = [{leaf: self.value(leaf) for leaf in LEAVES} for _ in range(100)]

    def value(self, leaf: str):
        rand = self.random()
        if rand < 0.1:
            return None
        if leaf in INT_LEAVES or rand > 0.2:
            return self.choice(_TYPICAL_VALUES.get(leaf, ["p", "q"]))
        if rand < 0.11:
            return "x" * LEAF_LIMITS.get(leaf, 9) + self.choice(["", "  ", "😀"])
        return self.choice(_EDGE_CASE_TEXTS)

    def someone(self) -> dict:
        """Sample a person from the pool, regenerating one leaf field about half the time."""
        changed_fields = self.sample(LEAVES, self.randrange(2))
        return {
            **self.choice(self.people),
            **{leaf: self.value(leaf) for leaf in changed_fields},
        }

    def element(self) -> dict | None:
        flat_record, rand = self.someone(), self.random()
        if rand < 0.3:
            flat_record[self.choice(INT_LEAVES)] = self.choice(_EDGE_CASE_NUMBERS)
        elif rand < 0.4:
            flat_record[self.choice(LEAVES)] = self.choice(
                [5, True, 1.5, [1, "a"], {"k": 1}]
            )
        elif rand < 0.5:
            key = self.choice(
                ["name", "location", "login", "dob", "x.y", "Email", "", "n[]"]
            )
            return {
                **person(**flat_record),
                key: self.choice(["s", "", 3, None, [], [[None]], {}, {"z": [{}]}]),
            }
        return person(**flat_record) if rand < 0.96 else None

    def text(self) -> str:
        results = [self.element() for _ in range(self.choice([0, 1, 2, 3, 5, 30]))]
        info = self.choice(
            [
                None,
                "x",
                *(
                    {"batch": token}
                    for token in ("a", "b", "A", "", None, str(self.random()))
                ),
            ]
        )
        json_options = {
            "ensure_ascii": self.random() < 0.5,
            "indent": self.choice([None, None, 1]),
        }
        payload = json.dumps({"results": results, "info": info}, **json_options)
        malformed = [
            payload[: self.randrange(len(payload))],
            payload + self.choice([" x", ",", "}", "\n", "{}"]),
            f"[{payload}]",
        ]
        return self.choice(
            [
                *[payload] * 10,
                *malformed,
                self.choice(["", "\n", "[]", "{}", "1", '"s"', '{"results":7}']),
            ]
        )

    def time(self) -> datetime:
        minutes = self.choice(
            [0, 5, 10, 15, 20, self.randrange(-200, 200), self.randrange(-4000, 4000)]
        )
        return at(minutes, microseconds=self.choice([0, 0, 1, -1]))

    def table_rows(self, table: str) -> list[dict]:
        def make_row(row_id: int) -> dict:
            numeric_fields = {
                leaf: self.choice(["1", "1.0", "-1.0", " 1.0", "NaN", "nan", None])
                for leaf in INT_LEAVES
            }
            flat_record = {
                **self.choice(self.people[: self.choice([2, 100])]),
                **numeric_fields,
            }
            return {
                "id": row_id,
                **{column: flat_record[column] for column in TABLE_LIMITS[table]},
            }

        return [
            make_row(row_id)
            for row_id in self.sample(range(-20, 260), self.randrange(150, 200))
        ]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    payloads = [rng.text() for _ in range(70)]
    nullable_payloads = [*payloads, None, None]
    offsets = rng.sample([*range(300), *range(2**33, 2**33 + 99)], 130)
    responses = [
        response(
            n,
            rng.choice(nullable_payloads),
            status,
            rng.time(),
            elapsed_ms=rng.choice([None, 0, 5, 5, 90]),
        )
        for n, status in enumerate(
            rng.choices([*[200] * 6, None, 500, 201], k=80), start=-3
        )
    ]
    documents = [document(7 * n, **rng.someone()) for n in range(250)]
    document_ids = [doc["document_id"] for doc in documents]
    erasures = [
        {"erasure_id": n, "email": rng.value("email"), "received_at": at()}
        for n in range(12)
    ]
    return {
        "topic_records": [
            message(
                n,
                rng.choice(nullable_payloads),
                rng.time(),
                rng.choice([0, 0, 1, 2, 31]),
            )
            for n in offsets
        ],
        "api_responses": responses + rng.choices(responses, k=20),
        "archive_lines": [
            {"line_no": n, "json_value": rng.choice(payloads)} for n in range(-5, 55)
        ],
        "stored_documents": documents,
        **{f"stored_{table}": rng.table_rows(table) for table in TABLES},
        "sink_offsets": [
            {
                "sink": sink,
                "msg_partition": partition,
                "next_offset": rng.choice([-1, 0, 100, 299, 2**34]),
            }
            for sink in ("a", "it's", "*?[", "..", "é ")
            for partition in rng.sample([0, 1, 2, 5, 31], 3)
        ],
        "erasure_requests": erasures * 2,
        "match_reviews": [
            {
                "review_id": n,
                "left_document": rng.choice(document_ids),
                "right_document": rng.choice(document_ids),
                "same_person": is_match,
            }
            for n, is_match in enumerate(
                rng.choices([True, False, None], k=60), start=-9
            )
        ],
    }
