"""Small synthetic test tables with as much dirty data, duplication and skew as their schemas allow."""

import json
import random
from datetime import datetime, timezone

from starloom.schema import (
    DIM_BANNER,
    DIM_CONTENT,
    DIM_LOCATION,
    DIM_USER,
    FACTS,
    FEED_RESPONSES,
    RAW_EVENTS,
    STAGING,
)
from tests.support import at

LEAST, GREATEST = -(2**63), 2**63 - 1
NAN, INFINITY = float("nan"), float("inf")

EVENT_TYPES = (
    ["impression"] * 4
    + ["click"] * 4
    + ["hover", "scroll", "dwell", "close", "CLICK", "", None]
)
TIMESTAMPS = [
    *(f"2025-07-0{day} {hour}:00:00" for day in (1, 2) for hour in (0, 10, 23)),
    *(f"2025-07-01 10:{minute}:00" for minute in (10, 20, 30, 40)),
    " 2025-7-1 1:2:3.123456789 ",
    "2019-12-31 23:59:59",
    "1969-12-31 23:59:59.5",
    "2031-01-01 00:00:00",
    None,
]
MALFORMED_TIMESTAMPS = [
    "",
    "2025-02-30 0:0:0",
    "2025-07-01T10:00:00",
    "2025-07-01 24:00:00",
    "2025-07-01 01:00:00+02:00",
]
URLS = [None, "", "/a", "/A", "/a/", "/b", "/c", "/d", "/ü", "/" + "long" * 40]
USERS = [None, "", "u1", "U1", "u2", "u3", "u4", "u5"]
IP_ADDRESSES = [None, "", *(f"192.0.2.{host}" for host in range(6))]
COUNTRIES = [
    None,
    "",
    " USA ",
    "\tuk\n",
    "ESPAÑA",
    "Espana",
    "guinea-bissau",
    "Guinea Bissau",
    "-",
]
CITIES = [
    None,
    "",
    "N Y C",
    "New-York",
    "New York",
    "são paulo",
    "Sao Paulo",
    "st. john's",
    "서울",
    ".",
]
ENTITIES = [None, "", ",", "Ada", "ada, Bo ,,ADA", '"Cy,Di"', "Éva,\tBo"]
LEVELS = [None, "", "News", "news", "Sport"]
SENTIMENTS = [None, -0.5, 0.0, -0.0, 0.25, INFINITY, NAN]
BANNERS = [
    ("a", "1x1"),
    ("a", "2x2"),
    ("a", None),
    ("a", ""),
    ("", "1x1"),
    ("ad1", "20x6"),
    ("ad", "120x6"),
]
BANNERS += [("b", None)]


def _skewed_choice(rng, values):
    """Return the last value with probability 1/3, otherwise sample uniformly from all values."""
    return values[-1] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_common_fields(rng):
    return {
        "url": _skewed_choice(rng, URLS),
        "element_id": rng.choice([None, "", "cta"]),
        "event": rng.choice(EVENT_TYPES),
        "user_guid": _skewed_choice(rng, USERS),
        "entities": rng.choice(ENTITIES[-2:]),
        "ip": _skewed_choice(rng, IP_ADDRESSES),
        "country": _skewed_choice(rng, COUNTRIES[:3]),
        "city": rng.choice([None, "N Y C"]),
        "issue_date": rng.choice(
            MALFORMED_TIMESTAMPS if rng.random() < 0.08 else TIMESTAMPS
        ),
    }


def generate_feed_record(rng):
    event_id = _skewed_choice(rng, range(380, 440))
    return _generate_common_fields(rng) | {
        "id": rng.choice(
            [str(event_id)] * 6 + [f" {event_id}.0 ", f"{event_id}.5", "n/a", None]
        ),
        "amount": rng.choice([None, "1", "2.5", "NaN", "-inf", "2d"]),
        "sentiment": rng.choice(["0.5", "5e-1", "x"]),
        "banner_id": rng.choice(
            [None, "", "a", "a_1x1", "c_3x3", "c_1x1_2x2", "d", "_1x1", "ad_120x6"]
        ),
        "category": rng.choice(["/News//Local/More", "News//Local"]),
    }


def _generate_staging_row(rng):
    name, size = rng.choice(
        [*BANNERS, (None, "1x1"), ("new", None), ("new", ""), ("b", "")]
    )
    return _generate_common_fields(rng) | {
        "id": _skewed_choice(rng, [None, LEAST + 2, GREATEST - 1, *range(380, 440)]),
        "sentiment": rng.choice([None, 0.0, -0.0, NAN]),
        "banner_name": name,
        "banner_size": size,
        "unit_name": rng.choice(["seconds", "count"]),
        "unit_value": rng.choice([None, 1.0, INFINITY]),
        "category_l1": "News",
    }


def generate_fact_row(rng):
    """Generate a fact row. Timestamps cluster on or near half-hour marks to exercise gap and window boundaries."""
    day_offsets = [0, 0, 0, 6, 7, 13, 27, 28]
    boundary_ts = at(
        30 * rng.randrange(6),
        days=rng.choice(day_offsets),
        microseconds=rng.choice([0, 0, 1, -1]),
    )
    outlier_ts = rng.choice(
        [None, datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc), at(days=30_000)]
    )
    return {
        "event_id": rng.choice(
            [LEAST, GREATEST, -1, 0, 65_535, 65_536, 1 << 40, *range(1, 400)]
        ),
        "event_timestamp": rng.choices(
            [boundary_ts, at(seconds=rng.randrange(-60, 61, 20)), outlier_ts], [6, 3, 1]
        )[0],
        "time_sk": rng.choice([None, 20250701, 20250706, 20240229, 20250230]),
        "user_sk": _skewed_choice(rng, [None, LEAST, GREATEST, *range(-3, 9)]),
        "content_sk": _skewed_choice(rng, [None, 99, *range(-7, 8)]),
        "banner_sk": _skewed_choice(rng, [None, 99, 4, 3, 2, 1, 0]),
        "location_sk": _skewed_choice(rng, [None, 99, -1, 0, 1]),
        "event_name": rng.choice(EVENT_TYPES),
        "element_id": rng.choice([None, "", "cta", "CTA"]),
        "unit_name": rng.choice([None, "seconds", "pixels", "count"]),
        "unit_value": rng.choice([None, -3.0, 0.0, 1.5, 40.0, INFINITY, NAN]),
    }


def _add_duplicates(rng, rows):
    return rng.sample(
        rows + rng.choices(rows, k=len(rows) // 4), len(rows) + len(rows) // 4
    )


def _deduplicate(rows):
    return list({repr(row).replace("-0.0", "0.0"): row for row in rows}.values())


def _generate_feed_responses(rng):
    def generate_json_batch():
        records = [
            {k: v for k, v in generate_feed_record(rng).items() if rng.random() < 0.9}
            for _ in range(rng.randint(1, 6))
        ]
        return json.dumps(
            [
                record | rng.choice([{}, {"slot": {"id": 1}, "seen": True, "n": 2}])
                for record in records
            ]
        )

    bodies = [generate_json_batch() for _ in range(14)]
    bodies += [
        bodies[0],
        "[]",
        " { } ",
        "null",
        "",
        None,
        "<html>",
        bodies[1][:-3],
        bodies[2] + "x",
        "[{}, 1]",
        "[{}]",
    ]
    responses = [(200, body) for body in bodies] + [
        (status, generate_json_batch()) for status in (None, 399, 400, 599, 600)
    ]
    return [
        {
            "response_id": index - 3,
            "fetched_at": at(600 * rng.randrange(5)),
            "http_status": status,
            "body": body,
        }
        for index, (status, body) in enumerate(responses)
    ]


def generate_tables(seed=1):
    rng = random.Random(seed)
    batch_ids = [-1] * 40 + [2] * 40 + [10] * 40
    raw_events = [
        {
            "batch_id": batch_id,
            "fetched_at": at(days=batch_id),
            **generate_feed_record(rng),
        }
        for batch_id in batch_ids
    ]
    content_rows = [
        {
            "content_sk": rng.randrange(-7, 10),
            "url": rng.choice(URLS[1:4] + [f"/page{number}" for number in range(12)]),
            "sentiment": rng.choice(SENTIMENTS),
            "entities": rng.choice(ENTITIES),
            **{
                f"category_l{depth}": _skewed_choice(rng, LEVELS) for depth in (1, 2, 3)
            },
        }
        for _ in range(30)
    ]
    location_rows = [
        {
            "location_sk": rng.randrange(-1, 12),
            "ip_address": rng.choice(
                IP_ADDRESSES[1:4] + [f"198.51.100.{host}" for host in range(12)]
            ),
            "country": rng.choice(COUNTRIES),
            "city": rng.choice(CITIES),
        }
        for _ in range(30)
    ]
    banner_keys = [0, 1, 2, 2, 3, 4, 4, 5]
    return {
        RAW_EVENTS: _add_duplicates(rng, raw_events),
        FEED_RESPONSES: _generate_feed_responses(rng),
        STAGING: _add_duplicates(rng, [_generate_staging_row(rng) for _ in range(100)]),
        DIM_USER: [
            {"user_sk": key, "user_id": user}
            for key, user in enumerate(["", "u1", "u2", "u2", "gone"])
        ],
        DIM_LOCATION: _deduplicate(location_rows),
        DIM_BANNER: [
            dict(zip(DIM_BANNER.columns, (key, *banner)))
            for key, banner in zip(banner_keys, BANNERS)
        ],
        DIM_CONTENT: _deduplicate(content_rows),
        FACTS: _add_duplicates(rng, [generate_fact_row(rng) for _ in range(600)]),
    }
