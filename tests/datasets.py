"""Synthetic source data for tests: a small hand-crafted flight network and an edge-case dataset."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

MAX_ID = 2**63 - 1


def make_flight(
    flight_id,
    origin,
    destination,
    departure,
    arrival,
    airline=1,
    airplane=10,
    received_at=None,
):
    received_at = received_at or departure
    return (
        flight_id,
        f"F{flight_id}",
        origin,
        destination,
        departure,
        arrival,
        airline,
        airplane,
        received_at,
    )


def make_reading(
    day, time="00:00:00", station=1, temperature="20.5", weather=None, received_at=None
):
    return (
        day,
        time,
        station,
        temperature,
        "55.0",
        "1013.25",
        "4.50",
        weather,
        180,
        received_at or f"{day} 23:00",
    )


def make_five_flight_dataset():
    return {
        "airport": [
            (1, "AAA", "KAAA", "Alpha"),
            (2, None, "KBBB", "Bravo"),
            (3, "CCC", "KCCC", "Charlie"),
        ],
        "airport_geo": [
            (1, "Avon", "Freedonia", "10.5", "20.25"),
            (2, "Brill", "Freedonia", "-5", "30"),
        ],
        "airline": [(1, "N1", "North", 1), (2, "S2", "South", 99)],
        "airplane_type": [(1, "Jet", "twin engine")],
        "airplane": [(10, 160, 1, 1), (20, 0, 9, 2)],
        "flight": [
            # The average fare of 24.995 rounds to 25.00, which falls in the next price band.
            make_flight(100, 1, 2, "2015-06-02 08:00", "2015-06-02 09:30"),
            # Overnight flight that arrives after the first month and uses a zero-capacity airplane.
            make_flight(
                101,
                2,
                3,
                "2015-07-01 23:00",
                "2015-07-02 01:00",
                airline=2,
                airplane=20,
            ),
            # Has no bookings and lasts one second less than an hour.
            make_flight(102, 3, 1, "2015-07-02 10:00:59", "2015-07-02 11:00"),
            make_flight(103, 1, 2, "2015-07-03 06:00", "2015-07-03 07:00"),
            # Dropped because its airline is unknown, but its route is still created.
            make_flight(104, 1, 3, "2015-07-03 09:00", "2015-07-03 10:00", airline=7),
        ],
        "booking": [
            (1, 100, "1A", 1, "24.99"),
            (2, 100, None, 2, "25.00"),
            (3, 101, "2B", 3, "24.99"),
            (4, 103, "1A", None, "100.00"),
            (5, 104, "3C", 1, "70.00"),
        ],
        "weatherdata": [
            make_reading("2015-06-02"),
            make_reading("2015-06-15"),
            make_reading("2015-07-02"),
        ],
    }


def make_edge_case_dataset(seed=7):
    """Build a dataset with extreme ids, ties, boundary timestamps, near-duplicate names, orphan rows and skewed keys.

    It starts on the 31st of a month, spans New York's spring DST transition, and includes flights that
    arrive days before they depart.
    """
    rng = random.Random(seed)
    tables = _random_master_data(rng)
    airport_ids = [row[0] for row in tables["airport"]]
    tables["flight"] = [
        _random_flight(rng, flight_id, airport_ids)
        for flight_id in (*range(-5, 900), MAX_ID)
    ]
    tables["flight"] += [
        make_flight(2000, 1, 2, "2024-01-31 00:00", "2024-01-27 23:00"),
        make_flight(2001, 1, 2, "2024-03-10 01:30", "2024-03-10 02:30"),
        make_flight(2002, 2, 3, "2024-05-02 03:00", "2024-05-05 03:00"),
        *(
            make_flight(
                3000 + leg,
                100 + leg,
                101 + leg,
                f"2024-02-29 {leg:02}:00",
                f"2024-02-29 {leg:02}:15",
                airline=6,
            )
            for leg in range(12)
        ),
    ]
    flight_ids = [row[0] for row in tables["flight"]]
    tables["booking"] = [
        _random_booking(rng, booking_id, flight_ids) for booking_id in range(-10, 2500)
    ]
    tables["weatherdata"] = [_random_reading(rng) for _ in range(900)]
    tables.update(_random_change_feeds(rng, tables))
    tables["dump_line"] = list(_random_dump_lines(rng))
    return tables


_DAYS = "01-31 02-01 02-27 02-28 02-29 03-01 03-09 03-10 03-30 04-03 04-28 04-29 04-30 05-01".split()
_TIME_OFFSETS = [timedelta()] * 6 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(seconds=59),
]
_COUNTRIES = ["Élan", "ELAN", "élan", "Élan ", "Ωmega", "ωmega", "Zed", "", None]
_PRICES = [
    "0.00",
    "-0.01",
    "-25.00",
    "24.99",
    "25.00",
    "99.99",
    "100.00",
    "100.01",
    "199.50",
    "99999999.99",
]


def _random_master_data(rng):
    airport_ids = [*range(1, 25), -1, MAX_ID, -MAX_ID, 2**32 + 1, *range(100, 115)]
    codes = ["ABC", "", None, "TOOLONG", "😀😀😀"]
    airports = [(1, "HUB", "KHUB", "Hüb"), (2, "hub", "KHUB", "HUB")]
    airports += [
        (
            airport_id,
            rng.choice(codes),
            "KXYZ",
            f" Port {airport_id} " * rng.choice([1, 1, 14]),
        )
        for airport_id in airport_ids[2:]
    ]
    geography = [
        (1, "Avon", "Élan", "1.5", "2.5"),
        (2, "AVON", "ELAN", "1.5", "2.5"),
        (999, None, "ZED", None, None),
    ]
    geography += [
        (
            airport_id,
            rng.choice(["Brill", None]),
            rng.choice(_COUNTRIES),
            rng.choice([None, -90, *range(9)]),
            179 - i,
        )
        for i, airport_id in enumerate(airport_ids[3:])
    ]
    airlines = [
        (1, "NA", "Nörth", 1),
        (2, "na", "NORTH", 2),
        (3, "X", None, 404),
        (4, "X", None, 3),
    ]
    airlines += [
        (6, "CH", "Chain", 100),
        *((i, "ABC", f"Line {i}" * 5, i) for i in range(7, 18)),
    ]
    return {
        "airport": airports,
        "airport_geo": geography,
        "airline": airlines,
        "airplane_type": [
            (1, "Jet", "tabs\tand\nbreaks " * 500),
            (2, None, None),
            (3, "x" * 51, ""),
        ],
        "airplane": [
            (i, rng.choice([-1, 0, 2, 160]), i % 5, i % 9) for i in range(10, 40)
        ],
    }


def _random_timestamp(rng):
    return datetime.fromisoformat(f"2024-{rng.choice(_DAYS)}") + timedelta(
        minutes=15 * rng.randrange(1, 96)
    )


def _random_time_near_day_close(rng, event_time):
    day_close = datetime.combine(event_time.date(), datetime.min.time()) + timedelta(
        hours=27
    )
    return (
        day_close
        + rng.choice(_TIME_OFFSETS)
        + timedelta(hours=rng.choice([-20, -9, -5, -5, -3, -1, 0, 21, 150]))
    )


def _random_flight(rng, flight_id, airport_ids):
    departure = _random_timestamp(rng) + rng.choice(_TIME_OFFSETS)
    duration_minutes = rng.choice(
        [-4000, -31, 0, 15, 30, 45, 60, 60, 90, 120, 600, 3000]
    )
    origin, destination = (
        rng.choice([1] * 25 + [404] + airport_ids[:28]) for _ in range(2)
    )
    return make_flight(
        flight_id,
        origin,
        destination,
        departure,
        departure + timedelta(minutes=duration_minutes) + rng.choice(_TIME_OFFSETS),
        airline=rng.choice([1] * 20 + [2, 3, 4, 5, *range(7, 17)]),
        airplane=rng.choice([10] * 12 + [404, *range(11, 36)]),
        received_at=_random_time_near_day_close(rng, departure),
    )


def _random_booking(rng, booking_id, flight_ids):
    flight_id = rng.choices(
        [2001, 5000 + rng.randrange(9), rng.choice(flight_ids)], [33, 2, 65]
    )[0]
    seat = rng.choice(
        [None, "", " ", "1A", "1a", " 1A ", "\t1A", f"{rng.randrange(40)}C"]
    )
    price = rng.choice([rng.choice(_PRICES[:-1]), Decimal(rng.randrange(30000)) / 100])
    return (
        booking_id,
        flight_id,
        seat,
        rng.choice([None, rng.randrange(500)]),
        _PRICES[-1] if booking_id == 5 else price,
    )


def _random_reading(rng):
    event_time = _random_timestamp(rng) + timedelta(days=rng.choice([0, 0, 0, -2, 3]))
    times = [
        "00:00:00",
        "02:30:00",
        "03:00:00",
        "06:00:01",
        "21:00:00",
        "24:00:00",
        "3:00:00",
        "09:00:00\n",
        "noon",
    ]
    return make_reading(
        event_time.date(),
        rng.choice(times),
        station=rng.choice([1, 1, 2, -3]),
        temperature=rng.choice(["-99.9", "-0.1", "7.0", "7.0"]),
        weather=rng.choice(
            [
                None,
                None,
                "",
                " ",
                "rain",
                "RAIN",
                "Fog ",
                "fog, " + "thick " * 9,
                "😀",
                "￿",
            ]
        ),
        received_at=_random_time_near_day_close(rng, event_time),
    )


def _random_change_feeds(rng, tables):
    airport_ids = [row[0] for row in tables["airport"]]
    flight_ids = [row[0] for row in tables["flight"]]
    timestamps = ["2024-03-10 02:30", "2024-03-10 03:00", "2024-03-10 03:00"]
    airport_revisions = [
        (0, *tables["airport"][0], *tables["airport_geo"][0][1:], timestamps[0])
    ] + [
        (
            revision_id,
            rng.choice([404, 405, *airport_ids[1:9]]),
            rng.choice([None, "NEW"]),
            "KNEW",
            f"Renamed {revision_id}",
        )
        + (
            None,
            rng.choice(_COUNTRIES),
            rng.choice([None, "3"]),
            "4",
            rng.choice(timestamps),
        )
        for revision_id in range(1, 30)
    ]
    flight_revisions = [(0, *tables["flight"][-1])]
    for revision_id in range(1, 200):
        revised_flight = _random_flight(
            rng, rng.choice([*range(90), *range(5000, 5009)]), airport_ids
        )
        flight_revisions.append(
            (revision_id, *revised_flight[:-1], rng.choice(timestamps))
        )
    corrections = []
    for revision_id in range(1200):
        booking_id, *values = _random_booking(
            rng, rng.randrange(1700, 2600), flight_ids
        )
        operation = rng.choice(["INSERT", "UPDATE", "DELETE", "DELETE", "delete"])
        corrections.append(
            (revision_id, booking_id, operation, *values, rng.choice(timestamps))
        )
    feeds = {
        "airport_revision": airport_revisions,
        "flight_revision": flight_revisions,
        "booking_correction": corrections,
    }
    return {
        name: rng.sample(rows + rows[::7], len(rows + rows[::7]))
        for name, rows in feeds.items()
    }


def _random_dump_lines(rng):
    # Deliberately corrupt valid export lines, one field at a time.
    valid_lines = {
        "flight": "1\tF1\t2\t3\t2024-03-10 02:30:00\t2024-02-29 23:59:59\t4\t5\t2024-03-01 00:00:00",
        "booking": '-7\t8\t"1A\t\\N\t12.5',
        "weatherdata": "2024-02-29\t24:00:00\t9\t-99.9\t100\t1013.25\t0\train\t360\t2024-03-01 00:00:00",
    }
    edge_values = [
        *[
            "\\N",
            "",
            " 1",
            "1 ",
            "1\n",
            "+1",
            "-0",
            "007",
            "1.",
            ".5",
            "1,5",
            "1e2",
            "1.234",
            "100.0",
            "٣",
            "NaN",
        ],
        *[
            "2147483648",
            "9223372036854775807",
            "9223372036854775808",
            "-9223372036854775808",
            "0" * 45 + "1",
        ],
        *[
            "99999999.99",
            "100000000",
            "2023-02-29",
            "2024-2-9",
            "0000-01-01",
            "2024-02-29",
            "2024-02-29T10:00:00",
        ],
        *[
            "2024-02-29 24:00:00",
            "2024-02-29 23:59:60",
            "2024-02-30 10:00:00",
            "2024-02-29 10:00:00.5",
        ],
    ]
    lines = [("Flight", valid_lines["flight"]), ("booking_old", None), ("", "")]
    for table, line in valid_lines.items():
        fields = line.split("\t")
        lines += [
            (table, text)
            for text in (line, line, None, "", line + "\t", line.rpartition("\t")[0])
        ]
        lines.append((table, "\t".join("x" for _ in fields)))
        for position in range(len(fields)):
            lines += [
                (table, "\t".join([*fields[:position], value, *fields[position + 1 :]]))
                for value in edge_values
            ]
    rng.shuffle(lines)
    return ((line_number, *line) for line_number, line in enumerate(lines))
