"""Small input tables that cover edge cases. All rows, including the malformed text, are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from shelfcast.sources.csv_files import ORDER_HEADER
from tests.support import write_tables

NAN, INF = float("nan"), float("inf")
LAST_DAY = date(2016, 8, 31)

WAREHOUSES = ("Whse_A", "Whse_J", "whse_j", "Whse_J ", "", "NA", None)
CATEGORIES = (
    "Valves",
    "Seals, gaskets",
    'Pipe 1/2"',
    "Câbles",
    "Câbles",
    "Ｐumps",
    "\U0001f4e6",
    "",
    None,
)
EDGE_CASE_DATES = (
    None,
    "",
    "NA",
    "2015/2/29",
    "2012-07-04",
    "2014/6",
    " 2014/6/1",
    "2011/12/31",
    "2017/1/1",
    "2099/12/31",
)
EDGE_CASE_QUANTITIES = (
    None,
    "",
    "NA",
    "NaN",
    "(40)",
    "0",
    "-0",
    "1,000",
    "12f",
    "1e999",
    "()",
    "(-5)",
    " 8 ",
    ".5",
    "0.25",
    "1e3",
)
REMARKS = (
    None,
    None,
    "",
    "NA",
    ' say "when",\nthen \\ stop ',
    "a\r\nb\rc",
    "\\",
    '"',
    "x" * 6000,
)


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    orders = _generate_orders(rng)
    return write_tables(
        folder,
        demand_orders=orders,
        order_csv_lines=_generate_csv_lines(orders[:300]),
        sku_demand=_generate_sku_demand(rng),
        demand_plans=_generate_demand_plans(rng),
        order_feed=_generate_order_feed(rng),
        holidays=[
            (date(2014, 12, 25), "Winter Rest"),
            (date(2014, 12, 25), "Ember Night"),
            (date(2014, 12, 25), "Ember Night"),
            (date(2014, 12, 26), None),
            (date(2015, 5, 1), ""),
            (date(2016, 1, 1), "First Day"),
        ],
    )


def _generate_orders(rng: random.Random) -> list[tuple]:
    def make_order(warehouse, day, quantity, date_text=...):
        date_variants = f"{day.year}/{day.month}/{day.day}", f"{day:%Y/%m/%d}"
        raw_date = rng.choice(date_variants) if date_text is ... else date_text
        received_date = day + timedelta(days=rng.choice((0, 0, 1, 45, 400)))
        product = rng.choice(("P1", "P2", None))
        return (
            warehouse,
            product,
            rng.choice(CATEGORIES),
            raw_date,
            quantity,
            received_date,
            rng.choice(REMARKS),
        )

    def random_date():
        return LAST_DAY - timedelta(days=rng.randrange(1000))

    orders = [
        make_order(
            rng.choice(WAREHOUSES), random_date(), str(rng.randrange(1, 400) / 4)
        )
        for _ in range(900)
    ]
    orders += [
        make_order(rng.choice(WAREHOUSES), random_date(), quantity)
        for quantity in EDGE_CASE_QUANTITIES * 3
    ]
    orders += [
        make_order(rng.choice(WAREHOUSES), random_date(), "5", text)
        for text in EDGE_CASE_DATES * 2
    ]
    orders += [make_order("Whse_J", LAST_DAY, "9000")]
    orders += [
        make_order("Whse_J", date(2012, 1, 1), "2.5"),
        make_order("Whse_J", date(2016, 2, 29), "3.5"),
    ]
    orders += [
        make_order("only early", date(2013, 3, 4), "7"),
        make_order("only late", date(2016, 8, 1), "7"),
    ]
    orders += [make_order("never kept", LAST_DAY, "0")]
    orders += [
        make_order("rounds to zero", day, "0.25")
        for day in (date(2014, 6, 2), date(2016, 6, 6), date(2016, 6, 7))
    ]
    orders += orders[:40] + [orders[0]] * 400
    rng.shuffle(orders)
    return orders


def _generate_csv_lines(orders: list[tuple]) -> list[tuple]:
    csv_lines = []
    for i, order in enumerate(orders):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if i % 5 == 0 else csv.QUOTE_MINIMAL
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(order[:5])
        csv_lines.append(buffer.getvalue())
    csv_lines += [
        "",
        "  ",
        ORDER_HEADER,
        "a,b,c",
        "a,b,c,2014/1/1,5,",
        "a,b,c,2014/1/1,1,000",
        "=" * 5000,
        ",,,,",
    ]
    csv_lines += ["#a,b\\,c,2014/1/1,5", '"a\\",b,"""",2014/1/1,5', " lone "]
    files = (csv_lines[0::3], csv_lines[1::3], csv_lines[2::3])
    return [
        (file_no, line_no, text)
        for file_no, lines in enumerate(files)
        for line_no, text in enumerate([ORDER_HEADER, *lines], start=1)
    ]


def _generate_sku_demand(rng: random.Random) -> list[tuple]:
    def noisy_units(age):
        return (
            rng.choice((None, NAN, INF, -INF, 0.0, -3.0))
            if rng.random() < 0.1
            else rng.randrange(200) / 4
        )

    patterns_by_sku = {
        1: (
            [age for age in range(900) if age == 0 or rng.random() < 0.9],
            lambda age: noisy_units(age) if age else 5.0,
        ),
        2: (range(0, 800, 7), noisy_units),
        3: (range(500), lambda age: 12.25),
        4: (range(2, 600), lambda age: 2000 - 3.0 * age),
        5: ([400], lambda age: 4.0),
        6: ([3], lambda age: 4.0),
        7: (range(20), lambda age: None if age % 2 else NAN),
        8: (range(450), lambda age: 0.0),
        9: (range(700), lambda age: 9.0 if age % 53 == 0 else 0.0),
        10: ([0, 400, 800], lambda age: age / 8),
        11: (range(13), lambda age: float(age % 5)),
        12: (range(14), lambda age: float(age % 5)),
        13: ([1, 2, 5, 10, 17], float),
        -14: (range(350, 396), lambda age: float(age % 2)),
        2**62: (range(360, 420), lambda age: -float(age % 7)),
    }
    records = [
        (sku, LAST_DAY - timedelta(days=age), units_fn(age))
        for sku, (ages, units_fn) in patterns_by_sku.items()
        for age in ages
    ]
    records += (
        records[::9] + [records[1]] * 500 + [(1, LAST_DAY + timedelta(days=30), None)]
    )
    rng.shuffle(records)
    return records


def _generate_demand_plans(rng: random.Random) -> list[tuple]:
    all_sources = ("planner", "sales_desk", "buying_desk", "legacy_system")
    sources_by_sku = {
        1: all_sources,
        2: ("planner", "Planner", ""),
        3: all_sources,
        6: ("planner",),
        8: ("planner",),
        99: all_sources,
    }
    days = [LAST_DAY - timedelta(days=age) for age in range(25)] + [
        date(2016, 11, 30),
        date(2016, 12, 1),
    ]
    records = [
        (
            sku,
            source,
            day,
            rng.choice((None, NAN, INF, 0.0, *(rng.randrange(1, 200) / 4,) * 12)),
            issued_at,
        )
        for sku, sources in sources_by_sku.items()
        for source in sources
        for day in days
        for issued_at in rng.choices(
            (datetime(2016, 7, 1, 8), datetime(2016, 7, 2, 8)),
            k=rng.choice((0, 1, 2, 2, 3, 3)),
        )
    ]
    records += [
        (4, "planner", day, 2000 - 3.0 * (LAST_DAY - day).days, datetime(2016, 7, 1))
        for day in days
    ]
    return records + records[::10]


def _generate_order_feed(rng: random.Random) -> list[tuple]:
    raw_due_times = (
        *(
            "2016-10-16 00:30:00",
            "2016-12-05T08:30:00Z",
            "2017-01-01T01:30:00+07:00",
            "2016-12-31T23:00:00-03:30",
        ),
        *("05.12.2016 08:30", "2016/10/16", "2017/1/1"),
        *("2017-02-30 10:00:00", "2016-12-05 24:00:00", "31.11.2016 08:30"),
        *(
            "2016-12-05T08:30:00",
            "2016-12-05T08:30:00+25:00",
            "5.12.2016 08:30",
            " 2016/12/5",
            "2016/12/5\n",
            "",
            None,
        ),
    )
    # The time range includes a one-hour DST gap in the test time zone.
    start, events = datetime(2016, 9, 10), []
    for event_id in range(600):
        ordered_at = start + timedelta(
            minutes=15 * rng.randrange(3500),
            microseconds=rng.choice((0, 0, -1, 1, 400_000_000)),
        )
        if event_id % 4 == 0:
            ordered_at = datetime(2016, 10, 17, 0, 10) - timedelta(
                days=rng.randrange(31), minutes=15 * rng.randrange(-4, 2)
            )
        delay = timedelta(
            seconds=rng.choice(
                (0, 5, 5, 5, 5, 86_400, 86_400.000001, 500_000, -300_000)
            )
        )
        event_time = None if event_id % 50 == 1 else ordered_at
        quantity = rng.choice((None, 0, -2, 2**31 - 1, *range(1, 20)))
        events.append(
            (
                event_id,
                rng.choice(WAREHOUSES),
                event_time,
                quantity,
                rng.choice(raw_due_times),
                ordered_at + delay,
            )
        )
    return sorted(events + events[::7] + [events[4]] * 300, key=lambda event: event[-1])
