"""Small edge-case datasets that still satisfy the tables' key constraints. All names and numbers are synthetic.

Every nullable column contains nulls. The data includes numeric boundary values, strings that need escaping,
duplicate feed rows, and a hot key that accounts for about a third of each table.
"""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from rowfold.sources.datasets import FEED_KEYS, SCHEMAS

ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
NAMES = [
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    " Ann",
    "Ánn",
    "A\u0301nn",
    "Ａｎｎ",
    "あん",
    "アン",
    "NULL",
    "𠮷田",
    "￮",
    "x" * 70,
]
TEXTS = [
    *NAMES,
    None,
    "it's",
    "a\\b",
    "two\nlines\r\n",
    "'); -- no",
    "\u2028",
    "佐世保",
    "北佐世保\n店",
    "100%_",
]
AREAS = [
    "東京都",
    "東京都",
    "東京都 ",
    "千葉県",
    "福島県",
    "三重県",
    "和歌山県",
    "",
    None,
    "町" * 70,
]
SUBJECTS = ["英語", "国語", "数学", "英語 ", "理科", ""]
INTS = [0, 0, 1, 5, 5, 90, 91, -7, INT_MAX, -INT_MAX - 1]
FLOATS = [
    None,
    0.0,
    -0.0,
    55.0,
    74.0,
    100.0,
    160.0,
    160.5,
    200.0,
    -170.0,
    1e-200,
    math.nan,
    math.inf,
    -math.inf,
]
MALFORMED_CODES = ["００１", "9", "A1 2B", "𠮷12", "+12"]
CODES = [
    "",
    "4",
    "41",
    "413",
    "4130031",
    "4130039",
    "41300331",
    "4139999",
    "0010001",
    *MALFORMED_CODES,
]
BAD_DATES = [
    None,
    "",
    "2013-02-30",
    "2013-2-3",
    "2013/02-03",
    " 2013-02-03",
    "2013-02-03\n",
    "0000-01-01",
    "２０１３/1/1",
]
NEW_YEAR = date(2014, 1, 1)
LAUNCH_DATE = date(2013, 11, 1)


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path, table_name, rows):
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    generators = {
        "shops": _generate_shops,
        "reservations": _generate_reservations,
        "addresses": _generate_addresses,
        "order_heads": _generate_order_heads,
        "order_receipts": _generate_order_receipts,
        "receipts": _generate_receipts,
        "stocks": _generate_stocks,
        "postal_codes": _generate_postal_codes,
        "postal_history": _generate_postal_history,
        "score_rows": _generate_score_rows,
        "score_cols": _generate_score_cols,
        "price_by_age": _generate_price_by_age,
        "events": _generate_events,
    }
    tables = {name: list(generate(rng)) for name, generate in generators.items()}
    for name in [*FEED_KEYS, "addresses", "price_by_age", "events"]:
        rows = tables[name]
        rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
            len(rows) // 2
        )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _skewed_key(rng, num_keys):
    """Return a random key in ``range(num_keys)``, with 0 as the hot key."""
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def _maybe_null(rng, value):
    return None if rng.random() < 0.1 else value


def _random_date(rng, max_offset_days):
    return NEW_YEAR + timedelta(days=rng.randint(-max_offset_days, max_offset_days))


def _random_timestamp(rng):
    return datetime(2014, 1, 1) + timedelta(
        microseconds=rng.choice([-1, 0, 1]) * rng.choice([1, 10**13])
    )


def _shop_id(index):
    return f"{index + 40:05d}"


def _generate_shops(rng):
    for i in range(24):
        company = f"K{_skewed_key(rng, 8)}"
        flag = rng.choice("YYNy")
        postal_code = rng.choice([*CODES, None])
        rating = _maybe_null(rng, rng.randint(0, 5))
        yield _shop_id(i), TEXTS[i], rating, rng.choice(AREAS), company, rng.choice(
            INTS
        ), flag, postal_code


def _generate_reservations(rng):
    for i in range(200):
        start = _random_date(rng, 60)
        end = start + timedelta(
            days=rng.choice([-2, 0, 1, 1, 2, 3, 4, 8, 17]) if i else 3000
        )
        shop_id = _maybe_null(rng, _shop_id(_skewed_key(rng, 28)))
        room = _maybe_null(rng, _skewed_key(rng, 2))
        yield i - 5, shop_id, rng.choice(TEXTS), room, _maybe_null(
            rng, start
        ), _maybe_null(rng, end)


def _generate_addresses(rng):
    for i in range(120):
        name = _maybe_null(
            rng, rng.choice(NAMES) if i % 3 == 0 else f"person {_skewed_key(rng, 60)}"
        )
        age = rng.choice([None, -1, 19, 20, 29, 30, 30, 69, 70, INT_MAX])
        phone = rng.choice([None, "", "000-0000", "0" * 33])
        sex = rng.choice(["1", "1", "2", "2", "1 ", "other", None])
        area = rng.choice(AREAS) if i % 20 else f"street {i}"
        yield name, phone, area, sex, age, rng.choice(FLOATS), rng.choice(
            FLOATS
        ), rng.choice([1, 1, 2, 2, 3])
        if i % 7 == 0:
            yield name, phone, area, sex, age, 1.0, 1.0, rng.choice([1, 2])


def _order_id(index):
    return [-LONG_MAX + 1000, LONG_MAX - 1000, 0][index % 3] + index // 3


def _generate_order_heads(rng):
    for i in [0, *rng.sample(range(1, 180), 150)]:
        day = _random_date(rng, 500)
        valid_dates = [
            day.isoformat(),
            f"{day.year}/{day.month}/{day.day}",
            f"{day:%Y/%m/%d}",
        ] * 8
        order_date = (
            rng.choice([*valid_dates, *BAD_DATES, "0001-01-01", "2012/2/29"])
            if i
            else valid_dates[0]
        )
        slots = [
            rng.choice(values)
            for values in (
                [LAUNCH_DATE, LAUNCH_DATE, NEW_YEAR, None],
                ["T", "F", "t", None],
            )
            * 3
        ]
        shop_id = _shop_id(_skewed_key(rng, 28))
        shop_name = rng.choice(TEXTS) or ""
        stage = rng.choice(["5", "5", "1", "05", "5 ", "", "a/b=c"])
        yield _order_id(i), shop_id, shop_name, rng.choice(
            NAMES
        ), order_date, day, stage, *slots, _random_timestamp(rng)


def _generate_order_receipts(rng):
    for i in range(400):
        item_group = (
            rng.choice(["tea", "Tea", "tea ", ""]) if i else "only without an order"
        )
        yield _order_id(
            _skewed_key(rng, 190) if i else 500
        ), i - 9, item_group, _random_date(rng, 500), _random_timestamp(rng)


def _generate_receipts(rng):
    for customer, num_rows in zip(
        NAMES, [150, 1, 1, 2, 3, 4, 40, 40, 25, 25, 25, 25, 10, 10, 10], strict=True
    ):
        seq = rng.choice([-LONG_MAX + 5, -3, 1, LONG_MAX - 10_000])
        for i in range(num_rows):
            seq += rng.choice([1, 1, 1, 2, 50])
            is_null = i < 9 and num_rows > 9 or 60 < i < 120 or rng.random() < 0.4
            yield customer, seq, rng.choice(INTS), None if is_null else rng.choice(INTS)


def _generate_stocks(rng):
    for brand, num_rows in [
        ("K0", 120),
        ("K1", 1),
        ("K2", 2),
        ("K3", 40),
        ("k3", 30),
        ("", 20),
    ]:
        for offset in rng.sample(range(-400, 400), num_rows):
            total = _maybe_null(rng, rng.randint(-(2**61), 2**61))
            yield brand, NEW_YEAR + timedelta(days=offset), rng.choice(
                INTS
            ), total, _random_timestamp(rng)


def _generate_postal_codes(rng):
    return [(code, rng.choice(TEXTS)) for code in rng.sample(CODES, 8)]


def _generate_postal_history(rng):
    chain = [f"{code:07d}" for code in rng.sample(range(10**7), 130)]
    yield from (
        ("person 0", code, next_code)
        for code, next_code in zip(chain, [*chain[1:], None])
    )
    for name in NAMES:
        codes = rng.sample([*CODES, "4130033"], rng.randint(1, 12))
        yield from (
            (name, code, rng.choice([*codes, None, None, "missing"])) for code in codes
        )


def _generate_score_rows(rng):
    for student in [*NAMES, *map(str, range(10, 50))]:
        for subject in rng.sample(SUBJECTS, rng.randint(1, 5)):
            yield student, subject, _maybe_null(rng, rng.choice(INTS))


def _generate_score_cols(rng):
    for student in [*NAMES, *map(str, range(40))]:
        yield student, *[
            _maybe_null(rng, rng.choice(INTS)) for _ in range(3)
        ], _skewed_key(rng, 4), _maybe_null(rng, 9)


def _generate_price_by_age(rng):
    bounds = [None, -INT_MAX - 1, -5, 0, 0, 1, 49, 50, 51, 99, 100, 100, 101, INT_MAX]
    for i in range(40):
        split_age = rng.randint(0, 99)
        age_ranges = [(0, split_age), (split_age + 1, 100)] if i % 3 else []
        age_ranges += [
            (rng.choice(bounds), rng.choice(bounds))
            for _ in range(rng.choice([0, 1, 2]) if i else 50)
        ]
        for low, high in age_ranges:
            yield f"p{i // 4}", 2000 + i % 4, low, high, rng.choice(TEXTS), _maybe_null(
                rng, 1
            ), _maybe_null(rng, 2)


def _generate_events(rng):
    for i in range(80):
        event_type = rng.choice(["click", "purchase", "error", "Click", None])
        yield i, _maybe_null(rng, _random_timestamp(rng)), _maybe_null(
            rng, _skewed_key(rng, 20)
        ), event_type, rng.choice(FLOATS), None
