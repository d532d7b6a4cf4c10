"""A small edge-case dataset with many ties, nulls, boundary values and malformed records.

All data is synthetic, including the deliberately corrupted values and documents. Values are
sampled from small pools to produce tied versions, equal timestamps and exact threshold matches.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from sirenlake.schema import (
    ACCEPTED_BOROUGHS,
    DISTRICT_COLUMNS,
    DURATION_COLUMNS,
    EVENT_FLAGS,
    SOURCE_FIELDS,
    TIME_COLUMNS,
    VALIDITY_FLAGS,
    source_field,
)
from tests.support import write_tables

LOADS = [
    datetime(2025, 9, 2, 4) + timedelta(days=days) for days in (0, 30, 45, 46, 91, 100)
]

# Shortly before DST transitions, month and year ends, and both boundaries of the extract window.
_BASE_TIMESTAMPS = [
    datetime(2024, 11, 3, 0, 30),
    datetime(2024, 12, 31, 23),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 4, 30, 23),
    datetime(2025, 5, 1, 23),
    datetime(2025, 10, 31, 23),
    datetime(2025, 12, 31, 23),
    datetime(2026, 1, 31, 23),
]
_OFFSET_SECONDS = [0, 0, 0.25, 1, 60, 299, 300, 600, 600, 3600, -300, 86400 * 3]
_CALL_TYPES = ["FALL"] * 5 + [
    "BURN",
    "BURN",
    " FALL",
    "fall",
    "CUT",
    "GASH",
    "NOPE",
    "",
    None,
]
_SEVERITIES = ["1", "2", "3", "3", "7", "0", " 2", "12", "\u0663", "", None]
_SECONDS = [
    "0",
    "299",
    "300",
    "301",
    "599",
    "600",
    "600",
    "601",
    "900",
    "1200",
    "86400",
    "-5",
]
_EDGE_CASE_NUMBERS = [
    " 12 ",
    "+7",
    "12.5",
    "-12.5",
    "1e2",
    "12 sec",
    "2147483648",
    "",
    None,
]
_EDGE_CASE_BOROUGHS = [" bronx\u00a0", "QUEENS\t", " ", "unknown", None]
_VALUE_POOLS = {
    "initial_call_type": _CALL_TYPES,
    "final_call_type": _CALL_TYPES,
    "initial_severity_level_code": _SEVERITIES,
    "final_severity_level_code": _SEVERITIES,
    "incident_disposition_code": [
        "11",
        "11",
        "05",
        " 11",
        "void",
        "VOID",
        "99",
        "",
        None,
    ],
    "borough": [*ACCEPTED_BOROUGHS, *["BRONX"] * 5, *_EDGE_CASE_BOROUGHS],
    "incident_dispatch_area": ["B1", "B1", "B1", " B1", "b1", "Q2", "", None],
    "zipcode": ["00101"] * 4
    + ["00102", "00103", "00104", "00101 ", "101", "", None, None],
    **dict.fromkeys(VALIDITY_FLAGS, ["Y"] * 16 + ["N", "y", "Y ", None]),
    **dict.fromkeys(EVENT_FLAGS, ["N", "N", "N", "Y", "y", None]),
    **dict.fromkeys(DURATION_COLUMNS, _SECONDS * 3 + _EDGE_CASE_NUMBERS),
    **dict.fromkeys(DISTRICT_COLUMNS, [*map(str, range(1, 13)), *_EDGE_CASE_NUMBERS]),
}

CALL_TYPES = [
    ("FALL", "fell"),
    ("BURN", "fell "),
    ("CUT", "wound"),
    ("GASH", "wound"),
    ("", None),
]
DISPOSITIONS = [
    (None, None),
    ("11", "driven"),
    ("VOID", "called off"),
    ("05", "called off"),
]
CODE_FILES = [
    (
        "call_types.csv",
        'CODE,TEXT\r\nFALL,"fell, ""hard"""\r\nCUT,wound\r\nNOPE,home\\work \u2013 x \r\n'
        'NA,NA\r\n007, drill\r\nBURN,\r\n#1,"ends in \\"',
    ),
    ("dispositions.csv", "CODE,TEXT\r\n,\r\n11,driven\r\n05,drill\r\n,\r\n99,new"),
]


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str | None:
    iso = timestamp.isoformat(timespec="milliseconds")
    edge_cases = [
        f" {iso} ",
        str(timestamp),
        str(timestamp.date()),
        "n/a",
        "",
        "2025-02-30T00:00:00.000",
    ]
    return rng.choices([iso, None, rng.choice(edge_cases)], [84, 10, 6])[0]


def _random_record(rng: random.Random, incident_id: str | None) -> dict:
    fields = {name: rng.choice(pool) for name, pool in _VALUE_POOLS.items()}
    timestamp = rng.choice(_BASE_TIMESTAMPS) + timedelta(
        seconds=300 * rng.randrange(24) + rng.choice([0, 0, 0, 0, 0.001, -0.001])
    )
    for column in TIME_COLUMNS:
        fields[source_field(column)] = _random_timestamp_string(rng, timestamp)
        timestamp += timedelta(seconds=rng.choice(_OFFSET_SECONDS))
    return {"cad_incident_id": incident_id, **fields}


def _mutate_record(rng: random.Random, record: dict) -> dict:
    """Return a copy of ``record`` with up to 12 fields changed and possibly a whitespace-padded id."""
    new_values = _random_record(rng, None)
    incident_id = record["cad_incident_id"]
    changed_fields = rng.sample(SOURCE_FIELDS[1:], rng.choice([0, 1, 2, 12]))
    if incident_id:
        incident_id = rng.choice(["{}"] * 6 + [" {} ", "\u00a0{}", "{}\t"]).format(
            incident_id
        )
    return {
        **record,
        **{name: new_values[name] for name in changed_fields},
        "cad_incident_id": incident_id,
    }


def records(
    rng: random.Random, ids: range, existing_records: list[dict] = ()
) -> list[dict]:
    """Generate one incident per id, a few with missing ids, and ``len(ids)`` additional versions."""
    new_records = [_random_record(rng, str(incident_id)) for incident_id in ids]
    new_records += [
        _random_record(rng, missing_id) for missing_id in (None, None, " ", "")
    ]
    return new_records + [
        _mutate_record(rng, rng.choice([*new_records, *existing_records])) for _ in ids
    ]


def with_load_metadata(
    rows: list[dict], rng: random.Random, loads: list[datetime]
) -> list[dict]:
    load_times = rng.choices(loads, k=len(rows))
    return [
        {**row, "run_id": f"run-{t:%j}", "ingestion_time": t}
        for row, t in zip(rows, load_times)
    ]


def _random_page(rng: random.Random, pool: list[dict]) -> str:
    page = []
    for record in rng.sample(pool, rng.randint(1, 5)):
        item = {
            key: value for key, value in record.items() if value or rng.random() < 0.3
        }
        extras = [
            {"policeprecinct": 7},
            {"Borough": "x"},
            {"note": {"zipcode": [1]}},
            {"ok": True},
        ]
        page.append({**item, **rng.choice([{}] * 6 + extras)})
    return json.dumps(page, indent=1, ensure_ascii=rng.random() < 0.5)


def responses(rng: random.Random, pulls: int) -> list[tuple]:
    pool, rows = records(rng, range(5000, 5100)), []
    for pull in range(pulls):
        num_pages = rng.randint(1, 6)
        for page in range(num_pages):
            for attempt in sorted(rng.sample(range(1, 6), rng.randint(1, 5))):
                body = (
                    "[ ]"
                    if rng.random() < (0.7 if page == num_pages - 1 else 0.03)
                    else None
                )
                body = body or _random_page(rng, pool)
                malformed = [
                    body[:-2],
                    body + " x",
                    '{"error": true}',
                    "[1]",
                    "[null]",
                    "",
                    None,
                ]
                failures = [
                    (None, None),
                    (503, "[]"),
                    (429, body),
                    (200, rng.choice(malformed)),
                ]
                status, body = (
                    (200, body) if rng.random() < 0.6 else rng.choice(failures)
                )
                sent_at = LOADS[0] + timedelta(seconds=len(rows))
                rows.append(
                    (len(rows), pull, page * 5, 5, attempt, sent_at, status, body)
                )
    return rows


def write_awkward_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    raw = records(rng, range(500))
    repulled = records(rng, range(480, 680), raw)
    return write_tables(
        folder,
        raw_incidents=with_load_metadata(raw, rng, LOADS[:-1]),
        repulled_incidents=with_load_metadata(repulled, rng, LOADS[-1:]),
        api_pages=responses(rng, pulls=40),
        call_types=CALL_TYPES,
        dispositions=DISPOSITIONS,
        code_files=CODE_FILES,
    )
