"""A small test dataset made up almost entirely of edge cases.

All data is synthetic, including the deliberately malformed response bodies and labels.
"""

import json
from datetime import date, datetime, timedelta
from itertools import count, product
from random import Random

from tests.tables import DAY, HOUR, as_dicts, utc_timestamp

ZONES = ["N1", "N2", "N3", "n1", "Ö1", "X9"]
TYPES = ["Wind", "Wind ", "ånga", "Ånga", "Store", "Wind - Net - Output"]
SECTORS = ["28", "29", "29-30", " 28", "007", "Ö", None]

# Ranges covering the first reporting day, both DST transitions, a leap day and a batch cutoff.
TIME_RANGES = {
    "2018-12-31T12:00": 48,
    "2023-12-30T20:00": 40,
    "2024-02-29T10:00": 30,
    "2024-03-30T20:00": 60,
    "2024-10-25T20:00": 60,
}


def _make_timestamps(random: Random) -> list[datetime]:
    hours = [
        utc_timestamp(start) + n * HOUR
        for start, length in TIME_RANGES.items()
        for n in range(length)
    ]
    quarter_hours = [hour + HOUR / 4 for hour in random.sample(hours, 20)]
    subsecond_times = [
        hour + timedelta(microseconds=500) for hour in random.sample(hours, 5)
    ]
    return [
        *hours,
        *quarter_hours,
        *subsecond_times,
        utc_timestamp("1969-12-31T23:30:00.5"),
    ]


def _make_load_times(random: Random, timestamp: datetime) -> list[datetime]:
    """Generate zero or more ingestion timestamps, which may be duplicated, early or weeks late."""
    midnight = timestamp.replace(hour=0, minute=0, second=0, microsecond=0)
    load_count = random.choices([0, 1, 2, 4], [1, 14, 3, 1])[0]
    return [
        midnight + random.choice([0, 1, 1, 1, 2, 3, 30]) * DAY
        for _ in range(load_count)
    ]


def _make_number(random: Random, low: float, high: float) -> float | None:
    return random.choices([None, 0.0, round(random.uniform(low, high), 1)], [1, 1, 14])[
        0
    ]


def _make_raw_market(random: Random) -> dict[str, list[tuple]]:
    readings, prices = [], []
    for timestamp in _make_timestamps(random):
        common_price = _make_number(random, -40, 90)
        for zone in ZONES:
            for ingested_at in _make_load_times(random, timestamp):
                is_coupled = zone != "N3" and random.random() < 0.9
                price = common_price if is_coupled else _make_number(random, -40, 90)
                prices.append(
                    (timestamp, 7.1 if zone == "n1" else price, zone, ingested_at)
                )
            for production_type in TYPES:
                load_times = _make_load_times(random, timestamp)
                readings += [
                    (timestamp, production_type, _make_number(random, -5, 9), zone, t)
                    for t in load_times
                ]
    return {
        "generation_raw": readings + random.sample(readings, 200),
        "prices_raw": prices + random.sample(prices, 50),
    }


def _make_raw_rates(random: Random) -> list[tuple]:
    days = [
        (utc_timestamp(start) + n * DAY).date()
        for start in list(TIME_RANGES)[1:]
        for n in range(-1, 3)
    ]
    pairs = [("EUR", "SEK"), ("EUR", "QQQ"), ("SEK", "EUR")]
    load_times = [
        utc_timestamp("2023-12-31"),
        utc_timestamp("2024-01-01"),
        utc_timestamp("2024-10-01"),
        utc_timestamp("2024-10-28"),
    ]
    return [
        (day, *pair, _make_number(random, 10, 12), random.choice(load_times))
        for day, pair in product(days[:-1], pairs)
        for _ in range(random.choice([0, 1, 1, 2]))
    ]


def _make_raw_index(random: Random) -> list[tuple]:
    valid_periods = [
        f"{year}M{month:02d}"
        for year in (2018, 2019, 2023, 2024)
        for month in range(1, 13)
    ]
    invalid_periods = [
        None,
        "",
        "2024M13",
        "2024M00",
        "2024m03",
        "2024M03 ",
        "2024M03\n",
        "２０２４M03",
    ]
    ingested_at = utc_timestamp("2024-10-20")
    rows = [
        (
            code,
            period,
            *(_make_number(random, 90, 110) for _ in range(6)),
            ingested_at + n % 2 * DAY,
        )
        for code, period in product(SECTORS, valid_periods + invalid_periods)
        for n in range(random.choice([0, 1, 1, 1, 1, 3]))
    ]
    constant_rows = [
        ("flat", period, *[100.1] * 4, 0.0, 0.5, utc_timestamp("2024-10-21"))
        for period in valid_periods
    ]
    return rows + constant_rows + random.sample(rows, 10)


def _make_market_feeds(random: Random) -> dict[str, list[tuple]]:
    runs = [
        (utc_timestamp("2024-10-27T13:30"), None, None, "2024-10-24T21:00"),
        (utc_timestamp("2024-10-28T13:30"), None, None, "2024-10-25T21:00"),
        (
            utc_timestamp("2024-10-28T13:30"),
            date(2024, 10, 26),
            None,
            "2024-10-25T21:00",
        ),
        (
            utc_timestamp("2024-10-28T13:30"),
            date(2024, 10, 27),
            date(2024, 10, 28),
            "2024-10-26T10:00",
        ),
        (utc_timestamp("2024-10-28T23:30"), None, date(2020, 1, 1), "2024-10-26T21:00"),
        (
            utc_timestamp("2024-10-29T15:00"),
            date(2024, 3, 31),
            date(2024, 4, 2),
            "2024-03-30T21:00",
        ),
        (
            utc_timestamp("2024-10-29T16:00"),
            date(2024, 1, 1),
            date(2023, 12, 30),
            "2023-12-30T21:00",
        ),
        (
            utc_timestamp("2024-10-29T17:00"),
            date(2024, 2, 28),
            date(2024, 3, 2),
            "2025-01-01T00:00",
        ),
        (utc_timestamp("2024-10-29T18:00"), date(2018, 12, 1), date(2019, 2, 1), None),
    ]
    headers = [
        ("Wind", None),
        ("Wind", ""),
        (" Wind", "Net "),
        (None, "Net"),
        ("", None),
        None,
    ]
    ids = count()
    generation_responses = []
    price_responses = []
    for (*run, start_time), zone in product(runs, [*ZONES[:3], ZONES[0]]):
        metadata = (
            next(ids),
            *run,
            zone,
            run[0] + random.randrange(600) * timedelta(seconds=1),
        )
        columns = random.choice(
            [None, [], *[random.sample(headers, 4) for _ in range(8)]]
        )
        if start_time is None or random.random() < 0.2:
            generation_responses.append(
                (*metadata, columns, random.choice([None, [], [None]]))
            )
            price_responses.append(
                (*metadata, random.choice([None, [], [(None, 1.0)]]))
            )
            continue
        timestamps = random.choices(
            [None, *(utc_timestamp(start_time) + n * HOUR for n in range(53))], k=60
        )
        values = [
            [_make_number(random, -5, 9) for _ in range(random.randrange(6))]
            for _ in timestamps
        ]
        generation_responses.append(
            (
                *metadata,
                columns,
                [*zip(timestamps, values), None, (utc_timestamp(start_time), None)],
            )
        )
        price_responses.append(
            (
                *metadata,
                [*((t, _make_number(random, -40, 90)) for t in timestamps), None],
            )
        )
    return {
        "generation_feed": generation_responses
        + random.sample(generation_responses, 6),
        "price_feed": price_responses + random.sample(price_responses, 6),
    }


def _make_response_body(random: Random, document: object) -> str | None:
    """Serialize the document to JSON, returning an invalid body about 30% of the time."""
    text = json.dumps(document, ensure_ascii=random.random() < 0.5)
    invalid_bodies = [
        None,
        "",
        "<html>Busy</html>",
        "null",
        "7",
        text[:-1],
        f"{text} x",
        f"{text}{text}",
    ]
    invalid_bodies += [
        f"{text},{text}",
        f"{text}]",
        text.replace('"', "'"),
        json.dumps(text),
    ]
    return (
        random.choice(invalid_bodies)
        if random.random() < 0.3
        else random.choice([text, f" {text}\n"])
    )


def _make_rate_record(random: Random, day: date, quote: str) -> object:
    fields = {"rate": round(random.uniform(10, 12), 4), "date": str(day), "base": "EUR"}
    overrides = [
        {"rate": value} for value in ("11.2", None, True, 11, -1, 0, 1.5e-7, [1])
    ]
    overrides += [
        {"date": value}
        for value in ("2024-02-30", "2024-1-5", f"{day}T00:00", 20240105)
    ]
    overrides += [
        {"base": 978},
        {"base": "eur"},
        {"quote": None},
        {"note": {"rate": 1}},
    ]
    if random.random() < 0.05:
        return random.choice([None, 5, "text", [], {}])
    return {
        **fields,
        "quote": quote,
        **(random.choice(overrides) if random.random() < 0.4 else {}),
    }


def _make_rate_feed(random: Random) -> list[tuple]:
    ids, responses = count(), []
    for quote, n in product(["SEK", "QQQ", "NEW"], range(12)):
        day = date(2024, 10, 22) + n * DAY
        for fetch_time in random.choices(["16:00", "16:00", "22:30", "23:30"], k=3):
            document = _make_rate_record(
                random, day - random.choice([1, 1, 1, 0]) * DAY, quote
            )
            body = _make_response_body(
                random, [document] if random.random() < 0.1 else document
            )
            responses.append(
                (
                    next(ids),
                    "latest",
                    "EUR",
                    quote,
                    utc_timestamp(f"{day}T{fetch_time}"),
                    body,
                )
            )
        start_date = (
            date(2024, 1, 1)
            if n < 3
            else random.choice([date(2019, 12, 29), date(2024, 1, 1)])
        )
        history = [
            _make_rate_record(random, start_date + k * DAY, quote)
            for k in range(n % 6 * 3)
        ]
        body = _make_response_body(random, history[0] if n == 4 else history)
        responses.append(
            (
                next(ids),
                "series",
                "EUR",
                quote,
                utc_timestamp("2024-09-01") + n // 2 * DAY,
                body,
            )
        )
    return responses + random.sample(responses, 15)


def _make_index_feed(random: Random) -> list[tuple]:
    periods_by_release = {
        "2024-11-10": ["2023M12", "2024M03", "2024M10", "2024M13", None],
        "2024-12-10": ["2024M03", "2024M10", "2025M01", ""],
        "2024-12-20": [],
        "2025-01-10": ["2024M10", "2025M01", "2025M02", None],
        "2025-01-17": ["2024M10"],
    }
    raw_values = [
        "100.5",
        "100.5",
        "99",
        "101.25",
        " +1.02e2 ",
        "-.5",
        "7.",
        98.5,
        None,
    ]
    raw_values += [
        "..",
        " ..",
        "",
        "NaN",
        "Infinity",
        "101,4",
        "1d",
        "0x1p3",
        "1\n",
        "1_0",
    ]
    ids, responses = count(), []
    for (day, periods), sector in product(
        periods_by_release.items(), [*SECTORS, "new", "28"]
    ):
        data = [
            {
                "key": [sector, period],
                "values": random.choices(raw_values, k=random.choice([2, 6, 7])),
            }
            for period in periods
        ]
        malformed_records = [
            {"key": [sector]},
            {"key": "28", "values": {}},
            {},
            None,
            5,
        ]
        document = (
            {"data": data + random.sample(malformed_records, 1)}
            if data
            else {"comments": []}
        )
        responses.append(
            (
                next(ids),
                utc_timestamp(day),
                utc_timestamp(day) + HOUR,
                _make_response_body(random, document),
            )
        )
    return responses + random.sample(responses, 5)


def _make_polls(random: Random) -> list[tuple]:
    periods = ["2024M09", "2024M10", "2025M01", "2025M02"]
    polls = []
    for poll_id in random.sample(range(500), 120):
        day_offset = random.randrange(100)
        available_periods = periods[: day_offset // 26 + random.choice([1, 1, 1, 0])][
            :: random.choice([1, -1])
        ]
        variables = [
            random.choice(
                [None, {"code": "Sector", "values": ["9999"]}, {"code": "tid"}]
            ),
            {"code": "Tid", "values": [*available_periods, None]},
            {"code": "Tid", "values": ["2099M01"]},
        ]
        document = {"variables": variables[: random.choice([1, 2, 2, 3, 3])]}
        polls.append(
            (
                poll_id,
                utc_timestamp("2024-10-25") + day_offset * DAY,
                _make_response_body(random, document),
            )
        )
    return polls + random.sample(polls, 10)


def _make_lookups() -> dict[str, list[tuple]]:
    edge_case_strings = [
        'say "hi", twice',
        "two\nlines",
        "dos\r\nline",
        "cr\ronly",
        " padded ",
        "back\\",
    ]
    edge_case_strings += [
        '\\"',
        '"',
        "#hash",
        "tab\t",
        "NULL",
        "",
        " ",
        "\n",
        None,
        "long " * 2_000,
    ]
    labels = [
        "28 Machines",
        "28 Machines",
        "28 Engines",
        "29\tCars and vans",
        "29-30",
        "007  Two",
    ]
    labels += [" 28 Padded", "Ö no break", "a\x0bb c", "nace_label"]
    return {
        "bidding_zones": [
            *((zone, "Norr", "Nordia", None) for zone in ZONES[:4]),
            ("Ö1", "Öst", "Östia", "east"),
            *(
                (f"{n:02d}", text or "", "Idle", text)
                for n, text in enumerate(edge_case_strings)
            ),
            ("", "Nameless", "", None),
        ],
        "production_types": [
            ("Wind", "Wind", True),
            ("WIND", "Wind", True),
            ("Ånga", "Wind ", False),
            ("Store", "Storage", None),
        ],
        "nace_descriptions": [(label,) for label in labels + edge_case_strings],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all twelve input tables, each with its rows in random order."""
    random = Random(seed)
    tables = {
        **_make_raw_market(random),
        **_make_market_feeds(random),
        **_make_lookups(),
        "fx_rates_raw": _make_raw_rates(random),
        "ipi_raw": _make_raw_index(random),
        "fx_feed": _make_rate_feed(random),
        "ipi_feed": _make_index_feed(random),
        "ipi_metadata": _make_polls(random),
    }
    return {
        name: as_dicts(name, random.sample(rows, len(rows)))
        for name, rows in tables.items()
    }
