"""Small retail tables dominated by edge-case values.

All data is synthetic, including the malformed fields and lines. The data is skewed: a third of the
rows belong to one client, product or file, and low cardinality produces many ties.
"""

import csv
import io
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, parse_utc
from tillwise.schema import CORE_COLUMNS, EXTENDED_COLUMNS
from tillwise.sources.tables import TABLE_SCHEMAS

# The full-width letter sorts before the emoji by code point, but after it in UTF-16.
PRODUCT_VALUES = ["Lamp"] * 8 + [
    *(
        "lamp",
        " Lamp ",
        "Lamp\t",
        "Lamp\xa0",
        "La\tmp",
        "",
        None,
        "UNKNOWN",
        "Pen, Set",
        'Pan 12"',
        "back\\slash",
    ),
    *("Ｚebra", "🌿 Herb", "Electronics Guide", "x" * 400, "null"),
]
CATEGORY_VALUES = [
    "Electronics",
    "Electronics",
    "Décor",
    "décor",
    "Toys, Games",
    "",
    None,
]
SEGMENT_VALUES = ["standard", "standard", "premium", "business", " premium ", "", None]
CITY_VALUES = [
    "Lyon",
    "Lyon",
    "Sfax, Upper",
    "",
    None,
    *(f"Town {i}" for i in range(10)),
]
COUNTRY_VALUES = ["France", "France", "France", "Tunisia", "", None]

RAW_NUMBER_VALUES = [" 12.5\t", "1250E-2", "+3", ".5", "5.", "-0", "2.675"]
RAW_NUMBER_VALUES += ["12,50", "NaN", "Infinity", "1e999", "1d", "0x10"]
RAW_INTEGER_VALUES = [
    " 2 ",
    "+3",
    "-1",
    "007",
    "2147483647",
    "2.0",
    "2147483648",
    "two",
    "٣",
    "1_0",
]
RAW_DATE_VALUES = [
    "2025-02-30 10:00:00",
    "2025-01-01 24:00:00",
    "2025-1-1 1:1:1",
    "2025-01-01",
    "2025-01-01T10:00:00",
]
HEADER_VARIANTS = [
    EXTENDED_COLUMNS,
    CORE_COLUMNS,
    (*CORE_COLUMNS, "country", "note", "discount_pct"),
    (*CORE_COLUMNS, *reversed(EXTENDED_COLUMNS[7:])),
    CORE_COLUMNS[:6],
]


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every retail table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    texts = [
        "",
        "  ",
        "a A a, a\x0bb",
        "café caf\xe9\fa\tb\xa0c",
        "a " * 3000 + "end",
        " a b",
    ]
    return {
        "tx_history": _generate_history_rows(rng),
        "tx_export_lines": _generate_export_lines(rng),
        "tx_staging": [
            {"row_no": 3 * i} | _generate_raw_fields(rng)
            for i in rng.sample(range(1000), 400)
        ],
        "tx_live": _generate_live_rows(rng),
        "client_profiles": [
            (i, *map(rng.choice, (SEGMENT_VALUES, CITY_VALUES, COUNTRY_VALUES)))
            for i in range(-2, 25)
        ],
        "product_catalog": [
            (
                product,
                rng.choice(CATEGORY_VALUES),
                rng.choice([10.0, 10.1, 0.3, None]),
                rng.choice([1, 5, 0, None]),
            )
            for product in dict.fromkeys(
                [*PRODUCT_VALUES[:12], "Pen, Set", "", "Never sold"]
            )
        ]
        + [("Always listed", "Décor", 4.0, 2)],
        "text_lines": [(f"notes {i % 2}.txt", i, rng.choice(texts)) for i in range(30)],
        "documents": [(text,) for text in [*texts, *texts, None]],
    }


def _generate_sale(rng: random.Random) -> dict:
    return {
        "product": rng.choice(PRODUCT_VALUES),
        "category": rng.choice(CATEGORY_VALUES),
        "price": rng.choice([10.0, 9.5, 10.61, 0.07, 5.35, 0.0, -1.1, 99999.99, None]),
        "quantity": rng.choice([1, 1, 1, 2, 3, 4, 8, 25, 0, -1, -2, None]),
        "client_id": rng.choice(
            [1, rng.randint(-2, 30), rng.choice([2, 3, 2**62, None])]
        ),
    }


def _generate_history_rows(rng: random.Random) -> list[dict]:
    days = [
        parse_utc("2024-12-30") + timedelta(days=rng.randrange(500)) for _ in range(45)
    ]
    time_offsets = [
        timedelta(0),
        timedelta(hours=12),
        timedelta(days=1, microseconds=-1),
    ]
    rows = [
        _generate_sale(rng)
        | {
            "transaction_id": transaction_id,
            "date": (
                rng.choice(days) + rng.choice(time_offsets)
                if rng.random() > 0.05
                else None
            ),
            "client_segment": rng.choice(SEGMENT_VALUES),
            "discount_pct": rng.choice(
                [0.0, 0.0, 5.0, 10.0, 50.0, 7.9, 0.5, -5.0, 100.0, 120.0, None]
            ),
            "total_amount": rng.choice(
                [10.0, 10.0, 0.0, 2.68, -10.0, 0.1, 1234.56, None]
            ),
            "city": rng.choice(CITY_VALUES) if rng.random() < 0.3 else "Lyon",
            "country": rng.choice(COUNTRY_VALUES),
        }
        for transaction_id in [*range(-5, 1200), 2**62, -(2**62)]
    ]
    rows[0] |= {"quantity": 2**31 - 1, "price": 0.07}
    rows[1] |= {"quantity": -(2**31), "price": 0.07}
    rows += [rows[2]] * 100 + rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _generate_raw_fields(rng: random.Random) -> dict:
    def sample_field(valid_value: object, edge_cases: list[str]) -> str | None:
        return (
            rng.choice([*edge_cases, "", " ", None])
            if rng.random() < 0.15
            else str(valid_value)
        )

    return {
        "transaction_id": sample_field(
            rng.randint(1100, 1300), ["void", "01150", " 1151 ", "+1152", "9" * 20]
        ),
        "date": sample_field(
            f"2025-0{rng.randint(1, 4)}-01 00:00:00",
            [*RAW_DATE_VALUES, " 2025-05-31 23:59:59\t"],
        ),
        "product": rng.choice(PRODUCT_VALUES),
        "category": rng.choice(CATEGORY_VALUES),
        "price": sample_field(rng.choice(["10.00", "0.07"]), RAW_NUMBER_VALUES),
        "quantity": sample_field(rng.randint(1, 3), RAW_INTEGER_VALUES),
        "client_id": sample_field(rng.randint(1, 20), ["guest", "007"]),
        "client_segment": rng.choice(SEGMENT_VALUES),
        "discount_pct": sample_field(
            rng.choice([0, 5, 10, 100]), [*RAW_NUMBER_VALUES, "10%"]
        ),
        "total_amount": sample_field(rng.choice(["10.00", "-3.33"]), RAW_NUMBER_VALUES),
        "city": rng.choice(CITY_VALUES),
        "country": rng.choice(COUNTRY_VALUES),
    }


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    rows = []
    file_names = ["a+b 100%.csv", "007", "B=1.csv", "été [2]/星.csv", "z.csv"]
    for file_name, columns, n_rows in zip(
        file_names, HEADER_VARIANTS, [60, 200, 80, 80, 20]
    ):
        header = ",".join(columns)
        lines = [header]
        for _ in range(n_rows):
            fields, buffer = _generate_raw_fields(rng), io.StringIO()
            csv.writer(buffer, lineterminator="").writerow(
                fields.get(column) for column in columns
            )
            line = buffer.getvalue()
            bad_lines = [
                "",
                "   ",
                header,
                ",,,,,,",
                "1,2,Lamp,x,5,2",
                f"{line},extra,{'y' * 12_000}",
                lines[-1],
            ]
            lines.append(rng.choice(bad_lines) if rng.random() < 0.2 else line)
        lines.append('9,2025-01-01 00:00:00,"Pen, Set",Décor,3,1,7' + ",5" * 30_000)
        rows += [(file_name, 5 + 2 * i, line) for i, line in enumerate(lines)]
    rng.shuffle(rows)
    return rows


def _generate_live_rows(rng: random.Random) -> list[dict]:
    rows, now = [], parse_utc("2027-01-01 22:50:00")
    for file_no in [-3, *range(0, 280, 7), 300]:
        now += timedelta(seconds=rng.choice([0, 30, 30, 60, 120, 600, 1800]))
        file_metadata = {
            "file_no": file_no,
            "arrived_at": now + timedelta(milliseconds=rng.choice([0, 999])),
        }
        for _ in range(250 if file_no == 140 else rng.choice([1, 5, 30])):
            event_time = now - timedelta(
                seconds=rng.choice(
                    [0, 0, 1, 30, -30, 120, 121, 150, 180, 1800, 1801, 5400]
                )
            )
            date = (
                rng.choice([*RAW_DATE_VALUES, "", None])
                if rng.random() < 0.1
                else f"{event_time:%Y-%m-%d %H:%M:%S}"
            )
            sale = _generate_sale(rng) | {
                "transaction_id": rng.choice([rng.randrange(50), None]),
                "date": date,
            }
            rows.append(
                (rng.choice(rows) if rows and rng.random() < 0.15 else sale)
                | file_metadata
            )
    rng.shuffle(rows)
    return rows
