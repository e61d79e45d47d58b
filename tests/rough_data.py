"""Generate a small data folder of edge cases. All names and malformed lines are synthetic test data.

Columns have low cardinality, so ties, duplicates and conflicts are common. Timestamps fall on both sides of the
Unix epoch and on second, half-hour and day boundaries. One skewed session holds a third of the events.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

from tests.builders import write_data_folder

ARTISTS = [
    "Ada",
    "Ada",
    "Ada",
    "ada",
    " Ada ",
    "The  Kites",
    "The Kites",
    "Zoë",
    "Zoë",
    "ＺＯ",
    "😀",
    "",
]
TITLES = ["Echo", "Echo", "Echo", "ECHO", "Echo ", "Blue Hour", "Night Bus", "ß", ""]
PAGES = [
    "Like",
    "Dislike",
    "Advert",
    "Advert",
    "Upgrade",
    "Plans",
    "Checkout",
    "Home",
    "like",
    "",
]
USER_AGENTS = [
    "App/1 (Phone; OS 2)",
    '"App/2 ( Tablet)"',
    "App/3",
    "App/4 (; OS)",
    "App/5 (Car",
    "",
]
MALFORMED_LINES = [
    "",
    " \t",
    None,
    "{broken",
    '{"a":1}{"a":2}',
    '[{"a":1}]',
    '{"a":{"b":1,"b":2}}',
    '{"a":1,}',
    "null",
]


def write_dirty_data_folder(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    events = _inject_duplicates(rng, [_generate_event(rng) for _ in range(1500)])
    events += [
        {**row, "ts": row["ts"] + 5} for row in events[:40] if row["ts"] is not None
    ]
    events += [
        {"user_id": user_id, "page": "Close Account"} for user_id in (3, 99, None)
    ]
    catalog = _inject_duplicates(rng, [_generate_song_record(rng) for _ in range(40)])
    incoming_events = (
        _inject_duplicates(
            rng, [_generate_event(rng, days=(-1, 2, 40)) for _ in range(150)]
        )
        + events[:30]
    )
    song_bodies = _build_json_bodies(
        rng,
        [_generate_song_record(rng) for _ in range(30)] + catalog[:3],
        {"year": 1.5, "title": "x" * 257},
    )
    log_bodies = _build_json_bodies(
        rng, incoming_events, {"user_id": "n/a", "gender": "é"}
    )
    mobile_bodies = [
        json.dumps({"app.events": [row]}) for row in incoming_events[:40]
    ] + ['{"app.events":{"ts":1}}', *MALFORMED_LINES]
    return write_data_folder(
        folder,
        app_logs=events,
        song_catalog=catalog,
        log_lines=_build_line_rows(log_bodies)
        + [{"file_path": "blank.json", "line_no": 1, "body": " "}],
        mobile_log_lines=_build_line_rows(mobile_bodies),
        song_files=[
            {"file_path": f"songs/{n}.json", "body": body}
            for n, body in enumerate(song_bodies)
        ],
    )


def _generate_event(
    rng: random.Random, days: tuple[int, ...] = (-9, -1, 0, 0, 1, 4, 5, 14, 35)
) -> dict:
    choice = rng.choice
    is_play = rng.random() < 0.6
    is_hot_session = rng.random() < 1 / 3
    user_id = 1 if is_hot_session else choice([1, 2, 3, 4, 5, 6, -7, 2**40])
    offset_ms = choice([0, 1, 2, 3, 24, 47]) * 1_800_000 + choice(
        [0, 0, -1, 1, 999, 29_999, 30_000, 900_000]
    )
    row = {
        "artist": choice(ARTISTS) if is_play else None,
        "song": choice(TITLES) if is_play else None,
        "length": choice([100.0, 115.0, 130.5, 0.0, -3.0]),
        "page": choice(["Play", "Play", "Like"]) if is_play else choice(PAGES),
        "ts": choice(days) * 86_400_000 + offset_ms,
        "user_id": user_id,
        "session_id": 1 if is_hot_session else choice([*range(25), 2**35]),
        "item_in_session": choice([0, 1, 2, 5, 65_535, 65_536, 2**31 - 1, -(2**31)]),
        "level": choice(["free", "free", "paid", "Paid", ""]),
        "first_name": choice(["Kim", "Kim", "kim"]),
        "last_name": choice(["Roe", "Poe"]),
        "gender": choice("FX"),
        "location": choice(["Oslo", "Oslo ", "Åre", "Bergen", "Turku", ""]),
        "registration": (user_id % 4 - 2) * 500_000_000,
        "status": choice([200, 200, 399, 400, 503]),
        "user_agent": choice(USER_AGENTS),
    }
    return _inject_nulls(rng, row)


def _generate_song_record(rng: random.Random) -> dict:
    choice = rng.choice
    row = {
        "num_songs": 1,
        "artist_id": choice(["", *(f"AR{n}" for n in range(12))]),
        "artist_name": choice(ARTISTS[:-2] + [" ", ""]),
        "artist_location": choice(["Oslo", "Åre", ""]),
        "artist_latitude": choice([59.9, -0.1, 90.0, -90.0, 120.0]),
        "artist_longitude": choice([10.0, -5.0, 180.0, -181.0]),
        "song_id": choice(["", *(f"SO{n}" for n in range(25))]),
        "title": choice(TITLES),
        "duration": choice([100.0, 130.0, 130.5]),
        "year": choice([0, -1, 1999, 2000, 2009]),
    }
    return _inject_nulls(rng, row)


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _build_json_bodies(
    rng: random.Random, rows: list[dict], invalid_fields: dict
) -> list[str | None]:
    """Serialize rows as JSON, some with quoted numbers, and append one record per type of invalid input."""
    stringified_rows = [
        {name: None if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]
    valid_bodies = [
        json.dumps(rng.choice(variants), ensure_ascii=rng.random() < 0.5)
        for variants in zip(rows, stringified_rows)
    ]
    return (
        valid_bodies
        + [json.dumps(dict([field])) for field in invalid_fields.items()]
        + [json.dumps(invalid_fields), *MALFORMED_LINES]
    )


def _build_line_rows(bodies: list[str | None]) -> list[dict]:
    return [
        {
            "file_path": f"logs/1970/01/{n // 60 + 1:02}/node{n // 20}.json",
            "line_no": n % 20 + 1,
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
