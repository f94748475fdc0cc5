"""Generate small test tables covering edge cases. All data, including the malformed lines, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID_FIELDS = [("user_id", pa.string()), ("business_id", pa.string())]
_RATING_FIELDS = [*_ID_FIELDS, ("stars", pa.float64())]
_LINE_NO_FIELD = ("line_no", pa.int64())
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
TABLE_FIELDS = {
    "ratings": [_LINE_NO_FIELD, *_RATING_FIELDS],
    "validation_ratings": _RATING_FIELDS,
    "rating_requests": [_LINE_NO_FIELD, *_ID_FIELDS],
    "rating_feed": [
        ("event_id", pa.int64()),
        *_RATING_FIELDS,
        ("rated_at", _TIMESTAMP_TYPE),
        ("received_at", _TIMESTAMP_TYPE),
    ],
    **{
        f"{name}_lines": [_LINE_NO_FIELD, ("line", pa.string())]
        for name in ("rating", "request", "user", "business")
    },
}

HOT_USER = "rates-everything"
HOT_BUSINESS = "rated-by-all"
USERS = [f"u{n}" for n in range(50)] + ["U1", " u1", "u1 ", "ü", "", 'say "hi", twice']
POPULAR_BUSINESSES = [f"b{n}" for n in range(30)] + [
    "B1",
    "b1 ",
    "\U0001f37d",
    "ｂ",
    "",
]
LONG_TAIL_BUSINESSES = [f"corner{n}" for n in range(220)]


def make_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    ratings = _make_ratings(rng)
    held_out = [(*_random_id_pair(rng), _random_stars(rng)) for _ in range(400)]
    requests = [row[:2] for row in held_out + ratings[:20] + held_out[:10]] + [
        (None, None)
    ]
    return {
        "ratings": _number_and_shuffle(ratings, rng, first=-40),
        "validation_ratings": held_out + held_out[:15],
        "rating_requests": _number_and_shuffle(requests, rng, first=2**33),
        "rating_feed": _make_rating_events(rng, ratings),
        "rating_lines": _number_and_shuffle(
            _make_csv_lines(rng, ratings[:60] + held_out[:150], 3), rng, first=5
        ),
        "request_lines": _number_and_shuffle(
            _make_csv_lines(rng, held_out[100:250], 2), rng, first=5
        ),
        "user_lines": _number_and_shuffle(
            _make_json_lines(rng, "user_id", "average_stars", USERS), rng, first=3
        ),
        "business_lines": _number_and_shuffle(
            _make_json_lines(
                rng, "business_id", "stars", POPULAR_BUSINESSES + LONG_TAIL_BUSINESSES
            ),
            rng,
            first=3,
        ),
    }


def write_tables(data_dir, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    for name, rows in tables.items():
        write_rows(Path(data_dir, f"{name}.parquet"), name, rows)
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(TABLE_FIELDS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def _random_stars(rng: random.Random) -> float | None:
    if rng.random() < 0.08:
        return rng.choice([None, math.nan, math.inf, -math.inf, -1.0, 0.0, 2.5, 10.0])
    return float(rng.randint(1, 5))


def _random_id_pair(rng: random.Random) -> tuple[str | None, str | None]:
    user = (
        HOT_USER
        if rng.random() < 0.4
        else rng.choice([*USERS, "newcomer", "stranger", None])
    )
    return user, rng.choice(
        rng.choice(
            [
                POPULAR_BUSINESSES,
                LONG_TAIL_BUSINESSES,
                LONG_TAIL_BUSINESSES,
                [HOT_BUSINESS, "twin0", "unheard-of", None],
            ]
        )
    )


def _make_ratings(rng: random.Random) -> list[tuple]:
    pairs = [(rng.choice(USERS), rng.choice(POPULAR_BUSINESSES)) for _ in range(330)]
    pairs += [
        (rng.choice(USERS), business)
        for business in LONG_TAIL_BUSINESSES
        for _ in range(rng.randint(0, 2))
    ]
    pairs += [
        (HOT_USER, business)
        for business in [*POPULAR_BUSINESSES, *LONG_TAIL_BUSINESSES, HOT_BUSINESS]
    ]
    pairs += [(user, HOT_BUSINESS) for user in USERS]
    pairs += [(user, f"twin{n}") for n in range(14) for user in USERS[:4]]
    pairs += [
        (f"walker{n + step}", f"link{n * 7 % 25}")
        for n in range(25)
        for step in range(3)
    ]
    pairs += [
        (f"regular{n}", business)
        for n in range(4)
        for business in POPULAR_BUSINESSES[n // 2 : n // 2 + 6]
    ]
    pairs += [(None, "b1"), ("u1", None), (None, None), *rng.sample(pairs, 40)]
    rows = [(*pair, _random_stars(rng)) for pair in pairs] + [
        (user, "always-five", 5.0) for user in USERS[:20]
    ]
    rng.shuffle(rows)
    return rows


def _make_rating_events(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    pairs = [_random_id_pair(rng) for _ in range(120)] + [
        row[:2] for row in ratings[:15]
    ] * 2
    pairs += [(user, "relisted") for user in USERS[:4]] + [
        ("loner", "just-opened"),
        ("u9", "twin3"),
    ]
    pairs += [(user, "link7") for user in USERS[10:14]]
    events = []
    for event_id, pair in enumerate(pairs):
        rated_at = datetime(2024, 2, 28, tzinfo=timezone.utc) + timedelta(
            hours=6 * rng.randrange(12)
        )
        received_at = rated_at + timedelta(
            seconds=rng.choice([-5, 1, 86_400, 86_401, 900_000])
        )
        events.append(
            (
                event_id,
                *pair,
                _random_stars(rng),
                None if rng.random() < 0.05 else rated_at,
                received_at,
            )
        )
    events += rng.sample(events, 30)
    rng.shuffle(events)
    return events


def _make_csv_lines(rng: random.Random, rows: list[tuple], n_fields: int) -> list[str]:
    header = ",".join(["user_id", "business_id", "stars"][:n_fields])
    templates = ["{}"] * 8 + [" {}\t", "{}\r", '{},"extra, quoted"', "{},"]
    records = (
        ",".join("" if value is None else str(value) for value in row[:n_fields])
        for row in rows
    )
    lines = [rng.choice(templates).format(record) for record in records]
    lines += [
        header,
        f"{header}\r",
        "",
        "  ",
        "u1",
        "u1;b1;4",
        "u1, b1, 4.",
        "u2,b2,4/5",
        "u3,b3,1e999",
        ",",
    ]
    rng.shuffle(lines)
    return [header, *lines]


def _make_json_lines(
    rng: random.Random, id_key: str, stars_key: str, ids: list[str]
) -> list[str]:
    cities = cycle(["Zürich", "Zürich", "Zu\u0308rich", "Zürich", "", None, 7])
    categories = cycle(
        [
            ["Café", "Bar", "Café"],
            ["Bar", 1, None, ["Inn"], ""],
            '["Bar"]',
            [],
            None,
            ["Bar", "bar"],
        ]
    )

    def make_line(record_id) -> str:
        stars = rng.choice([rng.randint(2, 10) / 2] * 6 + [4, None, "4.5"])
        review_count = rng.choice([rng.randint(0, 40)] * 6 + [None, "7", 7.5])
        record = {
            id_key: record_id,
            "nested": {stars_key: 1, "review_count": 1},
            stars_key: stars,
            "review_count": review_count,
        }
        record |= {"city": next(cities), "categories": next(categories)}
        return json.dumps(record, ensure_ascii=rng.random() < 0.5)

    lines = [
        make_line(record_id)
        for record_id in [*rng.choices(ids, k=2 * len(ids)), "profile-only", None, 17]
    ]
    lines += [
        "",
        "null",
        "[]",
        "{}",
        "export interrupted",
        make_line(ids[0])[:-9],
        f"{make_line(ids[1])} tail",
    ]
    rng.shuffle(lines)
    return lines


def _number_and_shuffle(rows: list, rng: random.Random, first: int) -> list[tuple]:
    """Assign increasing, non-contiguous line numbers to the rows, then shuffle them."""
    line_numbers = sorted(rng.sample(range(first, first + 3 * len(rows)), len(rows)))
    numbered_rows = [
        (n, *row) if isinstance(row, tuple) else (n, row)
        for n, row in zip(line_numbers, rows, strict=True)
    ]
    rng.shuffle(numbered_rows)
    return numbered_rows
