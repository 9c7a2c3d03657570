"""Test input rows. All data, including the malformed CSV lines, is synthetic."""

import random
from datetime import datetime, timedelta

from dimflow.tables import (
    CONTINENTS,
    COUNTRIES,
    DELETE_REQUESTS,
    DIRECT_FACTS,
    FACTS,
    FEED,
    FEED_LINES,
    REGIONS,
    YEAR_MOVES,
    YEARS,
)

INT_MAX = 2**31 - 1

SMALL_FEED = [
    ("Chile", 3, 2, 1, "South", "America", 2000),
    ("Peru", 2, 2, 0, "South", "America", 2000),
    ("Italy", 11, 6, 5, "South", "Europe", 2000),
    ("Malta", 0, 0, 0, "South", "Europe", 2000),
    ("Chile", 99, 10, 4, "South", "America", 2001),
    ("Georgia", None, 1, 0, "East", "Europe", 2001),
    ("Georgia", 5, 4, 1, "West", "Asia", 2001),
    ("Chile", 14, 7, 7, "South", "America", 2004),
]

# Expected result of loading `SMALL_FEED` into an empty store.
SMALL_STORE = {
    CONTINENTS: [(1, "America"), (2, "Europe"), (3, "Asia")],
    REGIONS: [(1, 1, "South"), (2, 2, "South"), (3, 2, "East"), (4, 3, "West")],
    COUNTRIES: [
        (1, 1, "Chile"),
        (2, 1, "Peru"),
        (3, 2, "Italy"),
        (4, 2, "Malta"),
        (5, 3, "Georgia"),
        (6, 4, "Georgia"),
    ],
    YEARS: [(2000, True), (2001, False), (2004, True)],
    FACTS: [
        (1, 2000, 2, 1),
        (1, 2001, 10, 4),
        (1, 2004, 7, 7),
        (2, 2000, 2, 0),
        (3, 2000, 6, 5),
        (4, 2000, 0, 0),
        (5, 2001, 1, 0),
        (6, 2001, 4, 1),
    ],
}

EDGE_CASE_NAMES = [
    "Arn",
    "",
    "arn",
    "Arn ",
    "Arn\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Arne\N{COMBINING ACUTE ACCENT}",
    'Bel, "the Old"',
    "Cor \\ 100%s",
    "\tDun  Eal",
    "dun\N{NO-BREAK SPACE}eal",
    "Fal\r\nGor\n",
    "Берег\N{EARTH GLOBE EUROPE-AFRICA}",
    "Hul" * 400,
]

EDGE_CASE_LINES = [
    "",
    " ",
    "country,total,air,sea,region,continent,year",
    "# provisional",
    "Arn;3;1;2;Arn;Arn;2000",
    "Arn,3,1,2,Arn,Arn",
    "Arn,3,1,2,Arn,Arn,2000,",
    'Ar"n,3,1,2,Arn,Arn,2000',
    '"Arn,3,1,2,Arn,Arn,2000',
    '"Arn" ,3,1,2,Arn,Arn,2000',
    'Arn,"",1,2,Arn,Arn,2000',
    "Arn,3,1.0,2,Arn,Arn,2000",
    "Arn,3,1,2,Arn,Arn,2147483648",
    "Arn,3,\t1,2,Arn,Arn,2000",
    "Arn,3,\N{ARABIC-INDIC DIGIT ONE},2,Arn,Arn,2000",
    "Arn,3,1,2,Arn,Arn,2000\N{LINE SEPARATOR}",
    ",,,,,,",
    '"", +003 ,"1",-0,"""","a,""b""",0000000000002000',
    "a\\,-2147483648,1,2, ,\\,1999",
]


def generate_edge_case_tables(seed, n_rows=240):
    """Generate a valid store and dirty inputs, using low-cardinality names and years to force key collisions."""
    rng = random.Random(seed)
    stored_years = [1900, 1996, 1997, 1999, 2000, 2001, 2003, 2004]

    continents = list(zip([1, 2, 4, 7], EDGE_CASE_NAMES))
    regions = [
        (10 * c + i, c, name)
        for c in (1, 2, 4)
        for i, name in enumerate(EDGE_CASE_NAMES[:2])
    ]
    countries = [
        (100 * region_id + i, region_id, name)
        for region_id, _, _ in regions[:-1]
        for i, name in enumerate(
            EDGE_CASE_NAMES if region_id == 10 else EDGE_CASE_NAMES[:2]
        )
    ]
    country_ids = [country[0] for country in countries]

    def maybe_replace(replacements, default, probability=0.04):
        return rng.choice(replacements) if rng.random() < probability else default

    def random_measure():
        return maybe_replace([0, INT_MAX, 5000], rng.randrange(6), 0.08)

    def random_dirty_measure():
        return maybe_replace([None, -1], random_measure())

    def random_year():
        return maybe_replace(
            [None, 0, -4, 1902, 1903, 2100, 2**40], rng.randrange(1996, 2008), 0.12
        )

    def random_name(n_common_names):
        return maybe_replace(
            [None, *EDGE_CASE_NAMES], rng.choice(EDGE_CASE_NAMES[:n_common_names]), 0.08
        )

    def random_country_id():
        return maybe_replace(
            [None, 9], maybe_replace(country_ids, country_ids[0], 0.66), 0.08
        )

    def random_timestamp():
        return maybe_replace(
            [None], datetime(2025, 1, 1) + timedelta(hours=6 * rng.randrange(40))
        )

    def random_flat_row():
        air = random_dirty_measure()
        sea = random_dirty_measure()
        total = maybe_replace([None, 1], min((air or 0) + (sea or 0), INT_MAX), 0.2)
        return (
            random_name(3),
            total,
            air,
            sea,
            random_name(2),
            random_name(3),
            random_year(),
        )

    def format_csv_field(value):
        quote = '"'
        return (
            quote + value.replace(quote, quote * 2) + quote
            if isinstance(value, str)
            else str(value)
        )

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    facts = [
        (c, y, random_measure(), random_measure())
        for c in country_ids[:-1]
        for y in stored_years[1:]
        if rng.random() < 0.7
    ]
    batch_timestamps = [random_timestamp() for _ in range(n_rows // 2)]
    batch_ids = [rng.randrange(len(batch_timestamps)) for _ in range(n_rows)]
    lines = [
        ",".join(
            "" if value is None else format_csv_field(value)
            for value in random_flat_row()
        )
        for _ in range(n_rows)
    ]
    lines = [line for line in lines if "\n" not in line] + EDGE_CASE_LINES
    delete_targets = [
        (2, None, None, None),
        (3, None, None, 1998),
        (None, 20, None, None),
        (None, 11, 1001, None),
        (None, None, 1001, None),
        (None, None, 2100, None),
        (None, None, None, 1900),
        (None, None, None, 2000),
        (None, None, None, 2000),
        (None, None, None, None),
    ]
    return {
        CONTINENTS: continents,
        REGIONS: regions,
        COUNTRIES: countries,
        # The first year has no facts, and its incorrect leap-year flag must be preserved as stored.
        YEARS: [(y, y % 4 == 0) for y in stored_years],
        FACTS: facts,
        FEED: [
            (7 * i - 50, batch_id, *random_flat_row(), batch_timestamps[batch_id])
            for i, batch_id in enumerate(batch_ids)
        ],
        FEED_LINES: [
            (3 * i, f"delivery-{i // 50}.csv", line) for i, line in enumerate(lines)
        ],
        DIRECT_FACTS: [
            (
                5 * i,
                random_country_id(),
                random_year(),
                random_dirty_measure(),
                random_dirty_measure(),
                random_timestamp(),
            )
            for i in range(n_rows // 2)
        ],
        YEAR_MOVES: with_duplicates(
            [
                (
                    2 * i,
                    random_country_id(),
                    random_year(),
                    random_year(),
                    random_timestamp(),
                )
                for i in range(n_rows)
            ]
        ),
        DELETE_REQUESTS: with_duplicates(
            [
                (i, *target, random_timestamp())
                for i, target in enumerate(delete_targets)
            ]
        ),
    }
