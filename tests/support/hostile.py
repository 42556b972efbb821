"""Generate adversarial logs for a small synthetic network, covering the feeds' edge cases.

Timestamps advance by a fixed set of intervals, so gaps often equal a threshold exactly. The data is
skewed: one subscriber has a third of the rows. It includes cell coordinates that are negative or at
the 32-bit limits and timestamps that are centuries off. About a tenth of the lines are deliberately
corrupted.
"""

import random
from datetime import date, datetime, timedelta

FIRST_DAY = date(2014, 10, 20)
DAYS = [
    FIRST_DAY + timedelta(days=n) for n in (0, 1, 2, 5, 6, 7, 13, 14, 20, 21, 22, 27)
]
SUBSCRIBERS = [f"1{1 + n % 4}00000{n:04d}" for n in range(24)]
MACHINE_SUBSCRIBER = "19999990000"

CELLS = {
    f"{10 + x}_{10 + y}": (x, y)
    for x in (-9, -8, -1, 0, 1, 2, 7, 8)
    for y in (-1, 0, 2, 16)
}
CELLS |= {
    "900_1": (2**31 - 1, -(2**31)),
    "900_2": (-(2**31), 2**31 - 1),
    "010_10": (0, 0),
    "站_😀": (1, 1),
}
STATIONS = [*CELLS, "77_1", "77_2", "_3", "7,7_\t4"]
LABELS = ["1", "01", "", " ", "a,b", "a-b_c", "～", "😀", "chat", "Chat"]

_GAP_SECONDS = [
    0,
    0,
    1,
    59,
    60,
    60,
    120,
    121,
    600,
    600,
    601,
    1200,
    1800,
    1801,
    3600,
    3601,
    7200,
    14_400,
    14_401,
]
_EDGE_CASE_TIMESTAMPS = [
    datetime(2014, 3, 9, 2, 30),
    datetime(2014, 11, 2, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1582, 10, 10, 3, 0),
    datetime(9999, 12, 1, 23, 45),
]
_EDGE_CASE_LONGITUDES = ["100.10", "-179.9", "181", ""]
_EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "NULL",
        "+",
        "-",
        "7 ",
        " 7",
        "+7",
        "-7",
        "007",
        "7.0",
        "1e3",
        "٧",
        '"',
        "\\",
        "<&>",
    ),
    *("2147483648", "-2147483649", "9223372036854775808", "x" * 3000),
    *(
        "01100000001",
        "+1100000001",
        "-1100000001",
        "1100000000😀",
        "1100000000\u2028",
        "110000",
    ),
    *(
        "e2014-10-21 25:10:00",
        "e2014-10-21 -1:-45",
        "e2014-02-30 10:00:00",
        "e2014-10-21  10:00:00",
    ),
    *(
        "2014-10-21 10:00:00",
        "é2014-10-21 10:00:00",
        "e2014-10-21 10:00:60",
        "e0000-01-01 10:00:00",
    ),
    *(
        "e 2147483647:0",
        "e +3:+31:x y",
        "e2014-10-21 10:00:00\u2028",
        "2014-10-21",
        "20140231",
        "00000101",
    ),
]


def _make_fuzzed_line(rng, fields, separator):
    """Join the fields into a delimited line, occasionally corrupting it."""
    fields = [str(value) for value in fields]
    if rng.random() < 0.08:
        fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_FIELDS)
    text = separator.join(fields)
    malformed = [
        None,
        "",
        separator * 3,
        text + separator * 2,
        text + separator + "x",
        text + text,
        text[:20],
    ]
    return rng.choice(malformed) if rng.random() < 0.04 else text


def _generate_sightings(rng, n_trajectories):
    """Yield (subscriber, timestamp, station) along short trajectories.

    The first six subscribers often travel together.
    """
    for _ in range(n_trajectories):
        index = rng.randrange(len(SUBSCRIBERS))
        group = [MACHINE_SUBSCRIBER] if rng.random() < 0.4 else [SUBSCRIBERS[index]]
        if rng.random() < 0.08:
            group = SUBSCRIBERS[rng.randrange(3) : rng.randrange(4, 7)]
        frequent_stations = [
            STATIONS[(index * 2 + n) % len(STATIONS)] for n in range(14)
        ]
        ts = datetime.combine(rng.choice(DAYS), datetime.min.time()) + timedelta(
            hours=rng.randrange(24)
        )
        ts = rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.03 else ts
        station = frequent_stations[0]
        for _ in range(rng.randrange(1, 10)):
            for subscriber in group:
                yield subscriber, ts, station
            ts += timedelta(seconds=rng.choice(_GAP_SECONDS))
            station = rng.choice(frequent_stations) if rng.random() < 0.4 else station


def _simulate_delivery(rng, ts, line):
    """Add a folder date, collector and landing time to a line; some rows are late or duplicated."""
    on_time = ts.date() in DAYS and rng.random() < 0.9
    delay = timedelta(seconds=rng.choice([-1, 0, 300, 300, 300, 7200, 7200.5, 90_000]))
    row = {
        "folder_day": ts.date() if on_time else rng.choice(DAYS),
        "collector": rng.choice(["north", "north", "North", "", None]),
        "landed_at": ts + delay if rng.random() < 0.95 else None,
        "line": line,
    }
    return [row] * rng.choice([1, 1, 1, 1, 2])


def _generate_signalling_rows(rng, n_trajectories, trailing_fields):
    for subscriber, ts, station in _generate_sightings(rng, n_trajectories):
        fields = [
            "log",
            f"e{ts.isoformat(' ')}",
            subscriber,
            *station.split("_"),
            *trailing_fields,
        ]
        yield from _simulate_delivery(rng, ts, _make_fuzzed_line(rng, fields, "|"))


def _generate_traffic_rows(rng):
    for subscriber, ts, _ in _generate_sightings(rng, 250):
        flows = rng.choice(
            [-5, 0, 2**53 + 1, rng.randrange(10**6), rng.randrange(10**6)]
        )
        fields = [
            subscriber,
            ts.isoformat(" "),
            "4G",
            rng.choice(LABELS),
            "",
            rng.choice(LABELS),
            1,
            flows,
        ]
        yield from _simulate_delivery(
            rng, ts, _make_fuzzed_line(rng, [*fields, " m1", "app"], "\t")
        )


def _generate_usage_line(rng, day):
    subscriber = MACHINE_SUBSCRIBER if rng.random() < 0.3 else rng.choice(SUBSCRIBERS)
    measures = [rng.randrange(-1, 4), rng.choice([-9, 0, 5, 2**40])]
    attrs = rng.choices(LABELS, k=rng.randrange(4))
    return _make_fuzzed_line(
        rng, [subscriber, f"{day:%Y%m%d}", rng.choice(LABELS), *measures, *attrs], "\t"
    )


def _generate_dwell_line(rng):
    subscriber, (x, y) = rng.choice(SUBSCRIBERS), rng.choice(list(CELLS.values()))
    key = rng.choice([[subscriber, x, y], [f"{subscriber}_{x}_{y}"]])
    return _make_fuzzed_line(rng, [*key, rng.randrange(-3, 7)], "\t")


def _generate_presence_line(rng):
    x, y = rng.choice(list(CELLS.values()))
    return _make_fuzzed_line(
        rng,
        [rng.choice(SUBSCRIBERS), x, y, rng.choice([-1, 0, 13, 14, 41, 42, 47, 48])],
        "\t",
    )


def _make_numbered_lines(rng, records):
    line_numbers = rng.sample(range(-50, 10_000), len(records))
    return [
        {"line_no": n, "line": _make_fuzzed_line(rng, fields, "\t")}
        for n, fields in zip(line_numbers, records)
    ]


def generate_adversarial_tables(seed=1):
    """Return the rows of every line table as dictionaries, keyed by table name."""
    rng = random.Random(seed)
    grid = [[station, f"{x}_{y}"] for station, (x, y) in CELLS.items()] * 2
    grid += [
        ["9_9", "+05_-0"],
        ["77_1", "1_2_3"],
        ["_3", "1_1"],
        ["7_7_7", "1_1"],
        ["10_10", "3_"],
    ]
    station_records = [
        ["area", "site", *station.split("_"), "4G", lon, lat, 0, "macro"]
        for n, station in enumerate([*STATIONS, '8_"<\\é>'])
        for lon, lat in [
            (f"100.{n % 7 * 2:02d}", "30"),
            (rng.choice(_EDGE_CASE_LONGITUDES), "30.0"),
        ]
    ]
    prefixes = [
        ["P", region, "net", prefix]
        for prefix, region in zip(["1100000", "1200000"] * 3, LABELS)
    ]
    prefixes += [
        ["P", "北", "net", "1300000"],
        ["P", "short", "net", "110000"],
        ["P", "none", "net", "", "x"],
    ]
    usage_days = rng.choices([*DAYS, date(1970, 1, 1), date(2015, 1, 1)], k=500)
    return {
        "signal_lines": list(
            _generate_signalling_rows(rng, 900, ["LU", "4G", "0", "ok"])
        ),
        "periodic_lines": list(_generate_signalling_rows(rng, 250, [])),
        "traffic_lines": list(_generate_traffic_rows(rng)),
        "presence_lines": [
            {"folder_day": day, "line": _generate_presence_line(rng)}
            for day in DAYS[:4] * 150
        ],
        "dwell_lines": [
            {"folder_day": day, "line": _generate_dwell_line(rng)}
            for day in DAYS[:4] * 150
        ],
        "usage_lines": [
            {"folder_day": rng.choice(DAYS), "line": _generate_usage_line(rng, d)}
            for d in usage_days
        ],
        "usage_history_lines": [
            {
                "line": _generate_usage_line(
                    rng, FIRST_DAY - timedelta(days=rng.randrange(1, 5))
                )
            }
            for _ in range(150)
        ],
        "grid_lines": _make_numbered_lines(rng, grid),
        "prefix_lines": _make_numbered_lines(rng, prefixes),
        "station_geo_lines": _make_numbered_lines(rng, station_records),
        "station_wide_lines": _make_numbered_lines(
            rng, [rng.choices(LABELS, k=23) for _ in range(60)]
        ),
    }
