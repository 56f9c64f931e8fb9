"""Synthetic input tables for the tests, with deliberately corrupted values.

The tables are small but cover many edge cases: hot keys, heavy duplication, ties, boundary values,
half-cent rounding, chains of relisted cars, and coordinates at the poles and on the antimeridian.
"""

import csv
import io
import random

from forecourt.schema import RAW_COLUMNS
from tests.support import make_listing, make_sighting

_DIRTY_VALUES = {
    "datecrawled": [
        "2016-03-27 02:30:00",
        "2016-03-27T01:59:59.5",
        "2016",
        "17.03.2016",
    ],
    "datecreated": ["2016-03-01", "2016-02-30", "2016-06-30", "2015-12-31 23:59:59.7"],
    "lastseen": [
        "2016-05-30 23:59:59.5",
        "2016-05-31",
        "2016-04-01 24:00:00",
        "gestern",
    ],
    "name": ["Zebra", "zebra", "Äpfel", "🚗", "￮", "a\nb", "golf_" * 500],
    "price": [
        "99.995",
        "99.99",
        "100000",
        "100000.01",
        "1e3",
        "1.500",
        "1500,00",
        "9" * 20,
    ],
    "abtest": ["Test", " control "],
    "yearofregistration": ["1900", "1899", "2016", "2017", "2008.0", "+2003"],
    "gearbox": ["AUTOMATIK", "Manual", "manuell\t"],
    "powerps": ["29", "30", "700", "701", "85.5", "+90", "90\t"],
    "model": ["Golf", "b | c", "c", "a/b=c"],
    "brand": ["VW", "a", "a | b", "vw ", "null"],
    "kilometer": ["-1", "2147483647", "-2147483648", "2147483648", "150.000"],
    "fueltype": ["Petrol", "Elektro", "ethanol"],
    "notrepaireddamage": ["Nein", "No Damage", "-"],
    "postalcode": ["1067", "-1", "123456", "D-4071"],
    "lattitude": ["NaN", "inf", "90.5", "-0.25", "51,05", "1e999"],
}
_COORDINATES = [(51.0, 13.7)] * 6 + [
    (89.8, 0.0),
    (89.8, 170.0),
    (0.0, 179.8),
    (0.0, -179.8),
    (0.0, 0.0),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_used_car_listings": _make_snapshot(rng),
        "listing_recrawls": _make_feed(rng),
        "listing_csv_lines": _make_csv_lines(rng),
        "postal_areas": _make_postal_areas(),
    }


def _make_car(rng: random.Random) -> dict:
    latitude, longitude = rng.choice(_COORDINATES)
    coord_stddev = rng.choice([0, 0.02, 0.4])
    is_hot_key = rng.random() < 0.6
    return {
        "brand": "vw" if is_hot_key else rng.choice(["vw", "étravo", "bmw"]),
        "model": "golf" if is_hot_key else rng.choice(["golf", "andere", "500"]),
        "yearofregistration": (
            2010 if is_hot_key else rng.choice([1999, 2000, 2002, 2003, 2008, 2015])
        ),
        "price": rng.choice(
            [1000, 1024.09, 1024.1, round(100 + rng.lognormvariate(7, 1.2), 2)]
        ),
        "kilometer": rng.choice(
            [49999, 50000, 100000, 150000, rng.randrange(200) * 1000]
        ),
        "powerps": rng.choice([74, 75, 150, 250]),
        "gearbox": rng.choice(["manuell", "automatik"]),
        "fueltype": rng.choice(["benzin", "diesel"]),
        "notrepaireddamage": rng.choice(["nein", "nein", "nein", "ja"]),
        "abtest": rng.choice(["test", "control"]),
        "postalcode": rng.choice(["01067", "10115", "20095", "30159", "99999"]),
        "lattitude": round(rng.gauss(latitude, coord_stddev), 4),
        "longitude": round(rng.gauss(longitude, coord_stddev), 4),
    }


def _inject_dirty_values(rng: random.Random, row: dict) -> dict:
    for column in RAW_COLUMNS:
        if rng.random() < 0.04:
            row[column] = rng.choice(
                [None, "", "  ", f" {row[column]} ", *_DIRTY_VALUES.get(column, [])]
            )
    return row


def _make_snapshot(rng: random.Random) -> list[dict]:
    durations = [0, 1, 6, 7, 30, 31]
    rows = [
        make_listing(rng.randrange(70), rng.choice(durations), **_make_car(rng))
        for _ in range(1500)
    ]
    rows = [_inject_dirty_values(rng, row) for row in rows]
    near_duplicates = [
        make_listing(
            rng.randrange(90),
            rng.randrange(4),
            price=round(1000 * 1.02 ** rng.randrange(70)),
        )
        for _ in range(120)
    ]
    rows += near_duplicates + [make_listing(datecrawled=None, price=700)] * 300
    rng.shuffle(rows)
    return rows


def _make_feed(rng: random.Random) -> list[dict]:
    rows = []
    for sighting_id in rng.sample(range(10_000), 600):
        ad_id = rng.choice([7, rng.randrange(80), rng.randrange(80), None])
        hour = rng.choice([rng.randrange(9) * 168, rng.randrange(1400)])
        delay = rng.choice([0, 0, 1, 48, 49, 900])
        car = _make_car(rng) | (
            {"model": f"rare{sighting_id}"} if rng.random() < 0.1 else {}
        )
        rows.append(
            _inject_dirty_values(
                rng, make_sighting(sighting_id, ad_id, hour, delay, **car)
            )
        )
    extreme_date_rows = [
        make_sighting(-1, 7, hour=0, datecreated="0001-01-01", lastseen="0001-01-08"),
        make_sighting(-2, -2, hour=0, lastseen="9999-12-31 23:59:59"),
    ]
    return rows + rng.sample(rows, 60) + rows[:1] * 100 + extreme_date_rows


def _make_csv_lines(rng: random.Random) -> list[dict]:
    def format_csv_line(fields: list, quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    malformed_lines = [None, "", "timeout", '"open,', '"a"b,c', "a,b"]
    files = [
        [None, "a,b"],
        ["", "a"],
        ['"name', "x", '"name'],
        ["name"],
        ["name,NAME", 'a"b,c'],
    ]
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL, csv.QUOTE_MINIMAL):
        columns = rng.sample([*RAW_COLUMNS[:-2], "photocount"], 20)
        header = format_csv_line([f" {column.title()}" for column in columns], quoting)
        rows = (
            _inject_dirty_values(
                rng, make_listing(**_make_car(rng), name='17" Alu, neu\\')
            )
            for _ in range(40)
        )
        lines = [
            format_csv_line([row.get(column) for column in columns], quoting)
            for row in rows
        ]
        files.append(
            [header, *lines, header, *malformed_lines, lines[0], lines[0] + ","]
        )
    return [
        {"file_id": file_id, "line_no": 3 + 2 * index, "line_text": text}
        for file_id, lines in enumerate(files)
        for index, text in enumerate(lines)
    ]


def _make_postal_areas() -> list[dict]:
    columns = (
        "postal_code",
        "town",
        "region_name",
        "centre_latitude",
        "centre_longitude",
    )
    areas = [
        ("01067", "Altstadt", "East", 51.05, 13.74),
        ("10115", "Mitte", "east", 52.53, None),
        ("20095", None, None, 0.0, 180.0),
        ("30159", "Nord", "East", 95.0, 9.7),
    ]
    return [dict(zip(columns, area, strict=True)) for area in areas]
