"""Small source tables dominated by edge cases. All data is synthetic.

Only first-column keys and the required columns are guaranteed valid. Other values are sampled from
pools of nulls, empty and oversized strings, non-finite numbers and orphaned foreign keys. The data
is skewed: a third of the rows share one customer, one product and one order.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta

from fornada.sources.schemas import EXPORT_FIELDS

NIFS = [999999999, 0, -7, 2**40, *range(100, 140)]
SKUS = [
    "AAA111",
    "aaa111",
    "AAA111 ",
    "",
    "😀",
    "Ａ",
    *(f"P{n:02d}" for n in range(30)),
]
NAMES = [
    "Pão d'Água",
    "Pão d'Água",
    "Pastel de Nata",
    " PASTEL DE NATA ",
    "Pastel de Natas",
    "Pastel e Nata",
    "Pastel de N😀ta",
    'Bolo "Rei", 1,5 kg',
    "two\nlines",
    "back\\slash",
    "a.b`c",
    "",
    "x",
    "😀" * 64,
    "é" * 65,
]
EMAILS = [
    "ana@shop.example",
    "ANA@shop.example",
    " ana@shop.example",
    "ana+101@shop.example",
    "É@shop.example",
    "é@shop.example",
    "no-at-sign",
    "two@at@signs",
    "@",
    "",
    *(f"user{n}@shop.example" for n in range(150)),
]
STREETS = ["Rua A 1", "Rua A 1 ", "Rua B 2", "", "r" * 129]
CITIES = ["Viseu", "viseu", "", "Não Especificado", "c" * 41]
CODES = ["1000-000", "1000-0000", ""]
MATERIALS = ["Trigo", "trigo", "Ovo", "", "Não Especificado", "m" * 65]
PRICES = [1.1, 2.35, 0.0, -1.5, 1 / 3, 15.0, 7.07, 99.99, math.nan, math.inf]
TYPE_IDS = [3, 1, 2, 1, 2**32 + 1]
QUANTITIES = [1, 2, 3, 5, 0, -1, 32767, -32768, 32768, 2**31 - 1]
DATE_STRINGS = [
    "2024-05-31",
    "2025-05-31",
    "2024-05-30",
    "2025-06-01",
    "2024-02-29",
    "2024-12-31",
    "2025-01-01",
    "2023-06-01",
    "2023-05-31",
    "2021-12-31",
    "2030-06-01",
]
INVALID_DATE_STRINGS = [
    "2023-02-29",
    "2024-05-31\n",
    " 2024-05-31",
    "2024-5-31",
    "1/5/24",
    "0000-01-01",
    "",
]
QUANTITY_STRINGS = [
    "1",
    "2",
    "3.7",
    "2 un",
    "\t+4",
    "-2",
    "0",
    "dois",
    "40000",
    "9" * 24,
    "٣",
    "",
]
PRICE_STRINGS = [
    "1.10",
    "2.35",
    "2,50",
    ".5 EUR",
    "5.",
    "1e1",
    "2e",
    "-3",
    "1e999",
    "NaN",
    "€1",
    "",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_skewed(pool):
        return pool[0] if rng.random() < 1 / 3 else rng.choice(pool)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def sample_nullable(pool):
        return maybe_null(sample_skewed(pool))

    def make_keys(count, range_factor=3):
        return [1, *rng.sample(range(2, count * range_factor), count - 1)]

    def make_timestamp():
        return datetime.fromisoformat(sample_skewed(DATE_STRINGS)) + timedelta(
            minutes=rng.choice([0, 1439])
        )

    def make_item():
        product = (
            sample_nullable(SKUS[:28]),
            sample_nullable(NAMES),
            sample_nullable(PRICES),
            sample_nullable(MATERIALS),
        )
        return maybe_null((maybe_null(product), sample_nullable(QUANTITIES)))

    def make_document(key):
        pools = (NIFS[:36], NAMES, EMAILS, STREETS, CITIES, CODES)
        customer = (
            tuple(map(sample_nullable, pools)) if rng.random() < 0.97 else (None,) * 6
        )
        items = [make_item() for _ in range(rng.choice([0, 1, 1, 2, 4, 9]))]
        document_type = sample_nullable(
            ["fatura", "recibo", "fatura_simplificada", "recibo", "Fatura"]
        )
        sale_date = sample_nullable(DATE_STRINGS * 3 + INVALID_DATE_STRINGS)
        return (
            key,
            maybe_null(customer),
            maybe_null(items),
            sample_nullable(PRICES),
            sale_date,
            document_type,
        )

    def make_till_fields():
        nif = sample_skewed(["{}", " {}", "{}.0", "+{}", "PT{}"]).format(
            sample_skewed(NIFS)
        )
        pools = (
            ["1", ""],
            NAMES,
            QUANTITY_STRINGS,
            PRICE_STRINGS,
            DATE_STRINGS * 3 + INVALID_DATE_STRINGS,
            NAMES,
            EMAILS,
        )
        return (*map(sample_nullable, pools), sample_nullable(SKUS), maybe_null(nif))

    def make_name():
        return sample_skewed(["Inês", "Ana", ""]), sample_skewed(
            ["D'Orvalim", "Silva", "s" * 70]
        )

    product_ids = make_keys(30)
    order_ids = make_keys(60)
    products = [(1, SKUS[0], NAMES[0], "", PRICES[0], make_timestamp())] + [
        (
            key,
            rng.choice(SKUS[:20]),
            sample_skewed(NAMES),
            sample_skewed(NAMES),
            sample_skewed(PRICES),
            make_timestamp(),
        )
        for key in product_ids[1:]
    ]
    till_sales = [make_till_fields() for _ in range(200)]
    incoming_items = [
        (
            key,
            sample_nullable([*order_ids, -1]),
            sample_nullable([*product_ids, -1]),
            sample_nullable(QUANTITIES),
        )
        for key in make_keys(80)
    ]
    phones = ["+351 000 000 001", "", "9" * 33]
    contact_pools = (EMAILS[9:30], STREETS, CITIES, CODES, phones)
    product_pools = (
        NAMES[::2],
        SKUS + ["N1", "N2", "N3"] * 4,
        PRICES,
        NAMES,
        MATERIALS,
    )
    return {
        "shop_customers": [
            (
                nif,
                *make_name(),
                sample_skewed(EMAILS[:20]),
                sample_skewed(phones),
                make_timestamp(),
            )
            for nif in NIFS[:24]
        ],
        "shop_addresses": [
            (
                key,
                sample_skewed(STREETS),
                sample_skewed(CITIES),
                sample_skewed(CODES),
                make_timestamp(),
                sample_skewed([*NIFS, 1, 2, 3]),
            )
            for key in make_keys(90)
        ],
        "shop_products": products,
        "shop_document_types": [
            (1, "Fatura"),
            (2, "Recibo"),
            (3, "Fatura Simplificada"),
        ],
        "shop_orders": [(1, make_timestamp(), NIFS[0], 1)]
        + [
            (key, make_timestamp(), sample_skewed(NIFS[:27]), sample_skewed(TYPE_IDS))
            for key in order_ids[1:]
        ],
        "shop_order_items": [
            (
                key,
                sample_skewed(QUANTITIES),
                sample_skewed([*product_ids, -1]),
                sample_skewed([*order_ids, -1]),
            )
            for key in make_keys(500)
        ],
        "incoming_order_items": incoming_items + incoming_items[:10],
        "order_documents": [make_document(key) for key in make_keys(200)],
        "till_rows": [(key, *rng.choice(till_sales)) for key in make_keys(300)],
        "till_export_lines": _build_till_rows(till_sales),
        "master_customers": [
            (nif, *map(maybe_null, make_name()), *map(sample_nullable, contact_pools))
            for nif in NIFS[10:]
        ],
        "master_products": [
            (key, *map(sample_nullable, product_pools))
            for key in make_keys(50, range_factor=2)
        ],
    }


def _build_till_rows(sales: list[tuple]) -> list[tuple]:
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue().replace("\n", " ")

    # Deliberately corrupted lines.
    malformed_lines = [
        None,
        "",
        " ",
        "1,2",
        '1,"open,3,4,5,6,7',
        '1,a"b,3,4,5,6,7',
        '1,"a"b,3,4,5,6,7',
    ]
    files = {
        "plain.csv": [
            "",
            None,
            to_csv_line(EXPORT_FIELDS),
            *(to_csv_line(s[:7]) for s in sales[:80]),
        ],
        "broken.csv": [
            to_csv_line(EXPORT_FIELDS),
            *malformed_lines,
            ",,,,,,",
            '"","""",",",,,,',
            "," * 7,
        ],
        "reversed.csv": [
            to_csv_line(EXPORT_FIELDS[::-1]),
            *(to_csv_line(s[6::-1]) for s in sales[80:120]),
        ],
        "partial.csv": ['sale_id,extra,"product_name",sale_id', "1,2,pastel de nata,4"],
        "bad_header.csv": ['sale_id,"product_name', "1,2"],
        "header_only.csv": [to_csv_line(EXPORT_FIELDS)],
    }
    lines = [
        (file_name, text)
        for file_name, file_lines in files.items()
        for text in file_lines
    ]
    return [(2 * index, *line) for index, line in enumerate(lines)][::-1]
