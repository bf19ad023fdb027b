"""Small synthetic tables with many nulls, ties, duplicates, hot keys and extreme values."""

import random
from datetime import datetime, timedelta

HOT_MOVIE_ID = 1
HOT_USER_ID = 1
LARGEST_ID = 2**63 - 1
HUGE_RATING = 10**18 - 1

MOVIE_IDS = [*range(1, 31), -4, 0, LARGEST_ID]
USER_IDS = [*range(1, 91), -7, 0, LARGEST_ID]

# The second and third values fall in a DST gap and a DST overlap in the test session's time zone.
TIMESTAMPS = [
    datetime(2023, 11, 30, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 2, 15, 11, 59, 59),
    datetime(2024, 2, 15, 12),
    datetime(2024, 3, 14, 23, 59, 59),
    datetime(2024, 3, 15),
    *[
        datetime(2024, 2, 27) + timedelta(days=days)
        for days in (0, 1, 2, 3, 28, 29, 30, 31, 150)
    ],
]

YEARS = [
    1994.0,
    1994.0,
    1999.0,
    2001.0,
    2024.0,
    -15.0,
    0.0,
    9999.0,
    None,
    float("nan"),
    3e9,
]
TITLES = [
    "Quiet Harbor",
    "quiet  HARBOR ",
    "Quiet Harbour",
    "The Long Night: Season 1",
    "The Long Night: Season 2",
    " The Long Night : Season 12",
    "Café Orchard",
    "Café Orchard",
    "Lantern \U0001f3ac Parade",
    "Lantern ～ Parade",
    'Bridge, "The"',
    ": Untitled",
    "NULL",
    "",
    " ",
    None,
]

# Synthetic lines, deliberately corrupted for the tests.
MALFORMED_RATING_LINES = [
    "",
    " \t\r",
    "7,3",
    "7,3,2024-01-01,9",
    ",3,2024-01-01",
    "+7,3,2024-01-01",
    "7 ,3,2024-01-01",
    "٧,3,2024-01-01",
    "1234567890123456789,3,2024-01-01",
    "7,,2024-01-01",
    "7,3.5,2024-01-01",
    "7,3,2023-02-29",
    "7,3,0000-01-01",
    "7,3,2024-1-1",
    "7,3,2024-01-01T00",
    "7,3,2024-01-01\u0085",
    "7,3,2024-01-01\r8,4,2024-01-02",
    '"7",3,2024-01-01',
    "7,3,2024-01-01" * 400,
]
HEADERS = ["1:", "1:", "2::", "003:", " -4: \r", "5:\r", ":6:", ":", "x9:", "8 :"]
MALFORMED_TITLE_LINES = [
    b"",
    b"\r",
    b"9",
    b"9,1999",
    b",1999,No id",
    b"movie_id,year,title",
]


def make_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    return {
        "ratings": _make_ratings(rng),
        "titles": _make_titles(rng),
        "rating_feed": _make_rating_feed(rng),
        "title_changes": _make_title_changes(rng),
        "rating_lines": _make_rating_lines(rng),
        "title_lines": _make_title_lines(),
        "flat_lines": _make_flat_lines(),
        "erasure_requests": [
            (user_id, TIMESTAMPS[0]) for user_id in (5, 5, None, 999, LARGEST_ID, 203)
        ],
        "feed_redeliveries": [
            (10**10 + n * 9, datetime(2025, n % 2 + 1, 1)) for n in range(120)
        ],
    }


def _inject_nulls(rng, values):
    return tuple(None if rng.random() < 0.04 else value for value in values)


def _number_lines(files):
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_ratings(rng):
    rows = []
    for _ in range(2200):
        movie_id = rng.choice(
            [HOT_MOVIE_ID, rng.choice(MOVIE_IDS[:5]), rng.choice(MOVIE_IDS)]
        )
        user_id = rng.choice([HOT_USER_ID, rng.choice(USER_IDS), rng.choice(USER_IDS)])
        rating = rng.choice([-1, 0, 1, 2, 3, 4, 4, 4, 5, 5, 5, 10])
        vote = _inject_nulls(rng, (movie_id, user_id, rating, rng.choice(TIMESTAMPS)))
        rows.append((*vote, rng.randint(1, 3)))
    duplicate_account_rows = [
        (movie_id, user_id, 3, TIMESTAMPS[0], 4)
        for user_id in (201, 202, 203)
        for movie_id in range(10, 22)
    ]
    null_rating_rows = [(40, 5, None, TIMESTAMPS[0], 4), (None, None, None, None, 7)]
    return (
        rows
        + rows[:60]
        + duplicate_account_rows
        + [(22, 203, 3, None, 4)]
        + null_rating_rows
    )


def _make_titles(rng):
    rows = [
        (rng.choice([*MOVIE_IDS[:24], LARGEST_ID, 77, None]), rng.choice(YEARS), title)
        for title in TITLES * 2
    ]
    same_year_rows = [(i + 2, 1994.0, title) for i, title in enumerate(TITLES)]
    edge_case_rows = [
        (40, 1980.0, "Unrated"),
        (2, -(2.0**31), "Oldest"),
        (3, float("inf"), "Never"),
    ]
    return rows + same_year_rows + edge_case_rows + [(HOT_MOVIE_ID, 1999.5, "Hot")] * 3


def _make_rating_feed(rng):
    rows = []
    for event_id in rng.sample(range(10**10, 10**10 + 900), 900):
        movie_id = rng.choice([HOT_MOVIE_ID, rng.choice(MOVIE_IDS)])
        user_id = rng.choice([HOT_USER_ID, rng.choice(USER_IDS[:12])])
        rating = rng.choice([None, 0, 1, 2, 3, 4, 5, 5, 6])
        event_time = rng.choice(TIMESTAMPS[1:9]) + timedelta(
            minutes=15 * rng.randint(0, 16)
        )
        delay = rng.choice([0, 0, -300, 3600, 86400, 86401, 40 * 86400])
        arrival_time = event_time + timedelta(seconds=delay)
        rows.append(
            (
                event_id,
                *_inject_nulls(rng, (movie_id, user_id, rating, event_time)),
                arrival_time,
            )
        )
    return rows + rows[:50] + rows[:1] * 40


def _make_title_changes(rng):
    return [
        (
            change_id,
            rng.choice([HOT_MOVIE_ID, rng.choice([*MOVIE_IDS[:8], 28, 29, 500])]),
            rng.choice([1994.0, 1994.0, None, float("nan")]),
            rng.choice(["Quiet Harbor", "Quiet Harbor", None]),
            rng.random() < 0.25,
            rng.choice(TIMESTAMPS) + timedelta(minutes=15 * rng.randint(0, 5)),
        )
        for change_id in rng.sample(range(1, 500), 120)
    ]


def _make_rating_lines(rng):
    def make_data_lines(count):
        dates = ["2024-02-29", "2024-03-10", "1969-12-31", ""]
        return [
            (
                rng.choice(MALFORMED_RATING_LINES[:-1])
                if rng.random() < 0.2
                else f"{rng.randint(-2, 40):03},{rng.randint(-1, 6)},{rng.choice(dates)}"
                + rng.choice(["", "\r", " \t"])
            )
            for _ in range(count)
        ]

    def make_sections(count):
        headers = rng.choices(HEADERS, k=count)
        return [
            line
            for header in headers
            for line in [header, *make_data_lines(rng.choice([0, 1, 9, 60]))]
        ]

    return _number_lines(
        {
            "ratings_0001.txt": make_sections(20) + ["1:", *MALFORMED_RATING_LINES],
            "ratings_0002.txt": make_data_lines(5)
            + make_sections(12)
            + ["5:"]
            + [f"1,{HUGE_RATING},"] * 12,
            "ratings 3+é%[x].txt": make_sections(6) + ["2:"],
            "0004": make_data_lines(4),
            "ratings_headers_only.txt": ["1:", "2:"],
        }
    )


def _make_title_lines():
    first_file_lines = [
        b'1,1999,Caf\xe9, the \\ "Sequel\r',
        b'1,1999,Caf\xe9, the \\ "Sequel',
        b"2,NULL,NA",
        b"002,-15, padded \x85\xff ",
        b"3,2001,",
        b"-4,0,Two returns\r\r",
        b"5,2010,Inner\rreturn",
        b"6,19??,NULL",
        b"6,12345,Far",
        *MALFORMED_TITLE_LINES,
    ]
    return _number_lines(
        {"titles_0001.csv": first_file_lines, "titles_0002.csv": [b"6,2001,\r"]}
    )


def _make_flat_lines():
    valid_lines = ["1,2,3,2024-02-29", "1,2,3,2024-02-29", "", "-1,007,10,"]
    # Each of these synthetic lines invalidates one file.
    malformed_lines = [
        "1,2,,2024-01-01",
        "1,2,3,2023-02-29",
        "1,2,3,2024-01-01\r",
        " ",
        "1,2,3,,",
    ]
    invalid_files = {
        f"flat_bad_{i}.csv": [*valid_lines, line]
        for i, line in enumerate(malformed_lines)
    }
    return _number_lines(
        {
            "flat_0001.csv": valid_lines,
            "flat 2%.csv": valid_lines[:1],
            "blank.csv": [""],
            **invalid_files,
        }
    )
