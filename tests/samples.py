"""Synthetic test data, including deliberately malformed lines."""

import json
import random
from datetime import datetime, timedelta

RAW_FILES = {
    "user.json": [
        '{"user_id":"u1","average_stars":4.5,"review_count":10,"fans":2,"useful":7,"funny":3,'
        '"cool":5}',
        '{"user_id":"u2"}',
        '{"user_id":"u3","average_stars":1.0,"review_count":99,"fans":9}',
        '{"user_id":"u3","average_stars":"2.5","review_count":4,"name":"ignored"}',
    ],
    "business.json": [
        '{"business_id":"b1","stars":4.0,"review_count":120,"GoodForKids":false,"city":"Ayr"}',
        '{"business_id":"b2","attributes":{"GoodForKids":"False"},"city":"AYR "}',
        '{"business_id":"b3","stars":2.0,"review_count":8}',
    ],
    "tip.json": [
        '{"user_id":"u1","business_id":"b1","date":"2024-01-31T23:59:59"}',
        '{"user_id":"u1","business_id":"b1"}',
        '{"user_id":"u2","business_id":"b1"}',
        '{"user_id":"u9","business_id":"b1"}',
    ],
    "checkin.json": [
        '{"business_id":"b1","time":{"Mon-9":2,"Fri-20":"3"}}',
        '{"business_id":"b2"}',
        '{"business_id":"b3","time":{"Sat-1":50}}',
        '{"business_id":"b3","time":{"Sun-2":4.9}}',
        '{"business_id":"b4","time":{}}',
    ],
    "photo.json": [*['{"business_id":"b1"}'] * 3, '{"business_id":"b3"}'],
    "train.csv": [
        "user_id,business_id,stars",
        *["u1,b1,5", "u2,b2,3", "u3,b3,1", "u9,b9,4"] * 5,
    ],
    "pairs.csv": [
        "user_id,business_id,stars",
        "u1,b1,5.0",
        "u2,b2,3.0",
        "user_id,business_id,stars",
        "u3,b3,1.0",
        "u9,b1,4.0",
        "u1,b9,2.0",
        "u1,b1,4.0",
    ],
}

# Expected features for the rows of pairs.csv, computed by hand.
RAW_PAIR_FEATURES = [
    (2, "u1", "b1", 5, 7, 3, 5, 4.5, 10, 2, 4, 120, 2, 3, 5),
    (3, "u2", "b2", 3, 0, 0, 0, 3, 1, 0, 3, 1, 0, 0, 0),
    (5, "u3", "b3", 1, 0, 0, 0, 2.5, 4, 0, 2, 8, 0, 1, 4),
    (6, "u9", "b1", 4, None, None, None, None, None, None, 4, 120, 1, 3, 5),
    (7, "u1", "b9", 2, 7, 3, 5, 4.5, 10, 2, None, None, 0, 0, 0),
    (8, "u1", "b1", 4, 7, 3, 5, 4.5, 10, 2, 4, 120, 2, 3, 5),
]

BROKEN_JSON = [
    "",
    " \t",
    "null",
    '{"user_id":"u1","business_id":"b1"',
    '[{"user_id":"u1","business_id":"b1"}]',
    '{"user_id":"u1","business_id":"b1"}{"user_id":"u2","business_id":"b2"}',
    '{"user_id":7,"business_id":7}',
    '{"user_id":"","business_id":null}',
    '{"user_id":"u5","business_id":"b5","fans":"many","stars":[4],"time":"closed"}',
]
BROKEN_CSV = [
    "",
    "\t",
    "u1",
    "u1,,4",
    "u1,b1",
    "u1,b1,NaN",
    "u1;b1;4",
    ' "u1", b1, 4.5e0 ,x\t',
]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build small tables with nulls, duplicates, IDs differing only in case, and two hot keys."""
    rng = random.Random(7)
    user_ids = [f"u{i}" for i in range(40)] + ["U1", "-", "007", "7"]
    business_ids = [f"b{i}" for i in range(30)] + ["B1", "_"]

    def sample_user_id() -> str:
        return "u0" if rng.random() < 1 / 3 else rng.choice(user_ids)

    def sample_business_id() -> str:
        return "b0" if rng.random() < 1 / 3 else rng.choice(business_ids)

    def sample_nullable(*values: object) -> object:
        return rng.choice([None, *values])

    def sample_stars() -> float:
        return rng.choice([1.0, 2.0, 3.0, 3.7, 4.0, 4.0, 5.0, 5.0, -1.0, 9.5])

    def add_line_numbers(rows: list[tuple]) -> list[tuple]:
        line_numbers = rng.sample(range(-5, 3 * len(rows)), len(rows))
        return [
            (line_no, *row) for line_no, row in zip(line_numbers, rows, strict=True)
        ]

    def sample_checkins() -> list[tuple]:
        return [
            (f"Mon-{hour}", sample_nullable("3", "4.9", "-1.5", "1e1", " 2 "))
            for hour in range(4)
        ]

    def sample_timestamp() -> datetime | None:
        return sample_nullable(
            *(datetime(2024, 3, 1) + timedelta(hours=h) for h in (-9000, -1, 0, 1, 900))
        )

    def sample_counts() -> list[float | None]:
        return [sample_nullable(0.0, 1.0, 12.0, -3.0, 1e12) for _ in range(5)]

    def sample_business_profile() -> tuple:
        city = sample_nullable("Ayr", "AYR ", " ayr", "ayr", "Ely", "Ely", " ")
        return (
            sample_nullable(1.5, 3.0, 4.5, 5.0),
            sample_nullable(0.0, 8.0, 250.0),
            sample_nullable(True, False),
            city,
        )

    lines = [
        (filename, line)
        for filename, file_lines in RAW_FILES.items()
        for line in file_lines
    ]
    for filename in RAW_FILES:
        lines += [
            (filename, line)
            for line in (BROKEN_CSV if "csv" in filename else BROKEN_JSON)
        ]
    lines += [
        ("user.json", json.dumps({"user_id": user_id}))
        for user_id in ("plain", "u39", " u1")
    ]
    lines += [("review.json", "{"), ("User.json", '{"user_id":"u8"}')]
    profiles = [
        (
            rng.choice(user_ids[:36]),
            sample_nullable(1.25, 3.0, 4.5, 7.0),
            *sample_counts(),
        )
        for _ in range(70)
    ]
    return {
        "ratings": add_line_numbers(
            [
                (sample_user_id(), sample_business_id(), sample_stars())
                for _ in range(1200)
            ]
        ),
        "score_requests": add_line_numbers(
            [
                (
                    sample_user_id(),
                    sample_business_id(),
                    sample_nullable(sample_stars(), sample_stars(), sample_stars()),
                )
                for _ in range(300)
            ]
            + [
                ("stranger", "b1", 2.0),
                ("u1", "nowhere", 5.0),
                ("stranger", "nowhere", 4.0),
            ]
        ),
        "user_profiles": add_line_numbers([*profiles, ("plain", *[None] * 6)]),
        "business_profiles": add_line_numbers(
            [
                (business_id, *sample_business_profile())
                for business_id in business_ids[:27] * 2
            ]
        ),
        "tips": [
            (sample_user_id(), sample_business_id(), sample_timestamp())
            for _ in range(200)
        ],
        "checkins": add_line_numbers(
            [
                (
                    sample_business_id(),
                    sample_nullable([], sample_checkins(), sample_checkins()),
                )
                for _ in range(50)
            ]
        ),
        "photos": [(sample_business_id(),) for _ in range(40)] + [("only-photos",)],
        "delivery_lines": [(2 * i, *line) for i, line in enumerate(lines)][::-1],
        "dated_ratings": add_line_numbers(
            [
                (
                    sample_user_id(),
                    sample_business_id(),
                    sample_stars(),
                    sample_timestamp(),
                )
                for _ in range(600)
            ]
        ),
        "user_snapshots": add_line_numbers(
            [
                (
                    sample_user_id(),
                    sample_timestamp(),
                    sample_nullable(1.25, 4.5),
                    *sample_counts(),
                )
                for _ in range(150)
            ]
        ),
        "business_snapshots": add_line_numbers(
            [
                (
                    sample_business_id(),
                    sample_timestamp(),
                    *sample_business_profile()[:2],
                )
                for _ in range(150)
            ]
        ),
    }
