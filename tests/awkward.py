"""Small input tables in which nearly every row is an edge case.

All names, notes, pages and malformed values here are synthetic test data.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from heliovine.functions.places import SEARCH_REPLACEMENTS
from heliovine.schemas import (
    EXTENDED_COLUMNS,
    REGION_LEVELS,
    MONTH_COLUMNS,
    REVIEW_COLUMNS,
)
from tests.helpers import make_geocoder_html, make_station

NAN, INFINITY = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2018, 1, 1, tzinfo=UTC)

COUNTRIES = (
    ["Aria"] * 8 + ["Bel Été"] * 5 + ["aria", "Aria ", "🍷" * 29, "x" * 30, "", None]
)
REGION_NAMES = [
    *[
        "b",
        "c",
        "b-c",
        "Côte Brûlée",
        "COTE BRULEE ",
        "Co\N{COMBINING CIRCUMFLEX ACCENT}te Brûlée",
    ],
    *["L’Île", "L'Ile", "Ｚed", "𝒵ed", "", None, None, None],
]
NOTES = [
    'He said "no", twice',
    "back\\slash\\",
    "two\nlines\r\n",
    " padded ",
    "\r",
    '"',
    "",
    None,
]
POINTS = [
    *map(str, range(80, 101)),
    *[
        "87.5",
        " 87 ",
        "+87",
        "87.99999999999999999",
        "0.9",
        "-1",
        "88-90",
        "87\n",
        "87.",
        "٨٧",
    ],
    *["99999999999", "n/a", "", None],
]
PRICES = [
    *[
        "25",
        "25.0",
        "4.5",
        "19.99",
        " 19.99",
        "31",
        "60",
        "120",
        "1.005",
        "3500",
        "0",
        "-0",
        "-3",
    ],
    *["$25", "12,50", "NaN", "Infinity", "1e3", "5d", ".5", "9" * 400, "", None],
]
VARIETIES = ["Red", "Red", "Red", "red", "Rosé, Blend", "Ｚin", "𝒵in", "", None]
WINERIES = ["1912 Cellars", "Château", "Château", "", None]
TITLES = [
    "{} 2010 Red",
    "{} NV",
    "Not {} 2011",
    "{} 12010 1899 2100 2011",
    "{}2012",
    "",
    None,
]

# Covers both sides of the antimeridian, both poles, and points a few kilometres apart.
POSITIONS = [
    *[
        (0.0, 0.0),
        (0.0, 0.04),
        (0.0, 0.08),
        (0.0, 0.2),
        (45.0, 7.0),
        (45.02, 7.0),
        (44.0, 8.0),
    ],
    *[(-40.0, 179.99), (-40.0, -179.99), (-41.0, 180.0)],
    *[(90.0, 10.0), (90.0, -170.0), (-89.9, 3.0)],
]
MALFORMED_PAGES = [
    None,
    "<h1>Error 503</h1>",
    '{"lat": "5", "lon": "5"} nominatim_results = []',
    'NOMINATIM_RESULTS "lat": "5", "lon": "5"',
    'nominatim_results "lat": "5", "lon": "5',
    make_geocoder_html("4x.1", 7),
    make_geocoder_html(90.01, 7),
    make_geocoder_html("1e1", 7),
]


def tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every input table, keyed by table name."""
    rng = random.Random(7)
    regions = [
        (rng.choice(COUNTRIES), *rng.choices(REGION_NAMES, k=3)) for _ in range(90)
    ]
    regions += [
        ("Aria", "b", None, "c"),
        ("Aria", "b", "c", None),
        ("Aria", "b-c", None, None),
    ]
    reviews = [_generate_review(rng, regions) for _ in range(1500)]
    reviews += [{**review, "price": "77"} for review in reviews[:60]]
    reviews += [
        {**reviews[0], "country": "Dear", "points": "90", "price": "123456789012"}
    ] * 9
    stations = _generate_station_lines(rng)
    return {
        "reviews_base": rng.choices(reviews, k=1500),
        "reviews_extended": rng.choices(reviews, k=900),
        "review_feed": _generate_feed_messages(rng, reviews),
        "review_files": _generate_csv_files(rng, reviews),
        "geocoder_pages": _generate_geocoder_pages(rng, regions),
        "stations": stations,
        "station_years": _generate_yearly_observations(rng, stations),
        "countries": [
            {"country": "Aria", "country_code": "AA"},
            {"country": "aria", "country_code": "AA"},
            {"country": "Bel Été", "country_code": None},
            {"country": "Dear", "country_code": "ZZ"},
        ],
    }


def _generate_review(rng: random.Random, regions: list[tuple]) -> dict:
    winery = rng.choice(WINERIES)
    title = rng.choice(TITLES)
    note = rng.choice(NOTES)
    return {
        **dict(zip(REGION_LEVELS, rng.choice(regions))),
        "description": note and note * rng.randint(1, 40),
        "designation": rng.choice(NOTES),
        "points": rng.choice(POINTS),
        "price": rng.choice(PRICES),
        "variety": rng.choice(VARIETIES),
        "winery": winery,
        "taster_name": rng.choice(["Ann", "ann", "Bo", "", None]),
        "title": title and title.format(winery),
    }


def _generate_feed_messages(rng: random.Random, reviews: list[dict]) -> list[dict]:
    new_region_reviews = [
        _generate_review(rng, [("New", *REGION_NAMES[:3])]) for _ in range(20)
    ]
    messages = []
    for message_id, review in enumerate(
        rng.choices(reviews, k=600) + new_region_reviews
    ):
        received_at = BASE_TIMESTAMP + timedelta(
            days=rng.choice([0, 31, 90, 90, 200, 364])
        )
        delay = rng.choice([0, 1, 86_400, 86_400.000001, 5_000_000, None])
        published_at = None if delay is None else received_at - timedelta(seconds=delay)
        messages.append(
            {
                **review,
                "message_id": message_id,
                "published_at": published_at,
                "received_at": received_at,
            }
        )
    return messages + messages[:80]


def _generate_csv_files(rng: random.Random, reviews: list[dict]) -> list[dict]:
    csv_texts = [
        "",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\n\n",
        "country,points",
        '"country",\r\n"",""',
    ]
    for _ in range(30):
        columns = rng.choice(
            [REVIEW_COLUMNS, EXTENDED_COLUMNS, ("points", "note", "country")]
        )
        header = ["", *rng.sample(columns, len(columns))][rng.randint(0, 1) :]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(header)
        for index, review in enumerate(rng.choices(reviews, k=rng.randint(0, 8))):
            fields = [review.get(name, index) for name in header]
            writer.writerow(rng.choice([fields] * 6 + [fields[1:], [*fields, ""], []]))
        bom = rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        suffix_to_strip = rng.choice(["", writer.dialect.lineterminator])
        csv_texts.append(bom + buffer.getvalue().removesuffix(suffix_to_strip))
    return [
        {"file_name": f"{index}.csv", "received_at": BASE_TIMESTAMP, "csv_text": text}
        for index, text in enumerate([*csv_texts, csv_texts[-1]])
    ]


def _generate_geocoder_pages(rng: random.Random, regions: list[tuple]) -> list[dict]:
    translation_table = {
        ord(char): replacement
        for chars, replacement in SEARCH_REPLACEMENTS.items()
        for char in chars
    }
    search_texts = {
        f"{name},{region[0]}" for region in regions for name in region[1:] if name
    }
    pages = []
    for text in sorted(search_texts | {"Aria", "unreviewed"}):
        for _ in range(rng.randint(0, 3)):
            valid_html = make_geocoder_html(*rng.choice(POSITIONS))
            pages.append(
                {
                    "search_text": text.translate(translation_table),
                    "fetched_at": BASE_TIMESTAMP + timedelta(days=rng.randint(0, 1)),
                    "html": rng.choice(
                        [valid_html, valid_html, rng.choice(MALFORMED_PAGES)]
                    ),
                }
            )
    return pages + [
        {"search_text": "", "fetched_at": BASE_TIMESTAMP, "html": html}
        for html in MALFORMED_PAGES
    ]


def _generate_station_lines(rng: random.Random) -> list[dict]:
    symmetric_positions = [
        (1.0, 0.0),
        (-1.0, 0.0),
        (45.0, 6.5),
        (45.0, 7.5),
        (45.0, 7.5),
        (-40.0, -180.0),
    ]
    invalid_positions = [
        (None, 5.0),
        (NAN, 5.0),
        (90.01, 5.0),
        (5.0, INFINITY),
        (5.0, None),
        (5.0, None),
    ]
    stations = [
        make_station(
            *position,
            source_file=rng.choice(["a.csv", "B.csv", "c d=%.csv", "", "é.csv"]),
            country_code=rng.choice(["AA", "AA", "BB", "", None]),
            place=rng.choice([f"Mast, {index}"] * 4 + ["", None]),
            **{month: round(rng.uniform(0, 25), 2) for month in MONTH_COLUMNS},
        )
        for index, position in enumerate(
            symmetric_positions + POSITIONS[6:] + invalid_positions
        )
    ]
    stations += [
        make_station(0.0, 0.0, m07=invalid_value)
        for invalid_value in (None, -999.0, NAN, INFINITY)
    ]
    stations += [
        make_station(-0.0, 170.0, 0.0, place=""),
        make_station(0.0, 170.0, 0.0, place=None),
    ]
    return stations + [
        {**station, "source_file": "copy.csv"} for station in stations[::3]
    ]


def _generate_yearly_observations(
    rng: random.Random, stations: list[dict]
) -> list[dict]:
    return [
        {
            **rng.choice(stations),
            "obs_year": rng.randint(2010, 2012),
            "reported_at": BASE_TIMESTAMP + timedelta(days=rng.randint(0, 2)),
            "m01": rng.choice([1.0, 5.0, 9.0, 0.0, -999.0, None]),
        }
        for _ in range(150)
    ]
