"""Generate a small order book with a wide range of data quality issues.

All data is synthetic, including the deliberately malformed CSV lines.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

from orderlens.operators.baskets import SMALL_BASKET_LINES
from tests.samples import make_csv_source_lines, header, removal, update

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Alder",
    "alder",
    "Alder ",
    "Al  der",
    "al\tder",
    "Caf\u00e9",
    "Cafe\u0301",
    "CAF\u00c9",
    "NA",
    'Say "when", please',
    "Pipe | Works",
    "Back\\slash\\",
    "Two\nLines",
    # Code point order and UTF-16 order disagree for these two values.
    "\uff5e Wave",
    "\U0001f95d Kiwi",
    "Long " * 30,
]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    " padded ",
    "a\r\nb",
    "a\rb",
    '"',
    '""',
    '\\"',
    "#1",
    "x" * 40_000,
]
COUNTRIES = ["Aland", "Aland", "Aland", "Aland ", "ALAND", "NA", "Borea", "", None]
START = datetime(2023, 1, 1)


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all tables, with nulls, duplicates, orphan records, ties and hot keys."""
    generator = _MessyDataGenerator(seed)
    tables = {
        "customers": generator.customers(),
        "products": generator.products(),
        "order_headers": generator.order_headers(),
        "order_details": generator.order_details(),
    }
    return tables | {
        "order_updates": generator.order_updates(),
        "source_lines": generator.source_lines(tables),
        "load_manifest": [
            (name, f"inbox/{name}")
            for name in [
                "customers",
                "products",
                "orders",
                "order_details",
                "odd",
                "bare",
                "headless",
            ]
        ],
    }


class _MessyDataGenerator(random.Random):
    def or_null(self, value, null_rate=0.04):
        return None if self.random() < null_rate else value

    def skewed(self, upper_bound):
        """Return a nullable ID below `upper_bound`; about a third are the hot key 1."""
        return self.or_null(1 if self.random() < 1 / 3 else self.randrange(upper_bound))

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def later(self, timestamp, min_days, max_days):
        hours = self.choice([0, 0, 0, 9])
        return timestamp.replace(hour=0) + timedelta(
            days=self.randint(min_days, max_days), hours=hours
        )

    def customers(self):
        names = EDGE_CASE_NAMES + [f"Firm {i}" for i in range(25)]
        ids = [*range(len(names)), *self.choices([None, *range(50)], k=10)]
        self.shuffle(names)
        phones = [None, "", *(f"555-{i}" for i in range(40))]
        rows = [
            (
                customer_id,
                name,
                self.choice(EDGE_CASE_ADDRESSES),
                None,
                "NA",
                self.choice(phones),
            )
            for customer_id, name in zip(ids, names + self.choices(names, k=10))
        ]
        return self.with_repeats(
            [*rows, (90, "Undated"), (91, "Unpriced"), (92, "Refunded"), ()]
        )

    def products(self):
        names = EDGE_CASE_NAMES + self.choices(EDGE_CASE_NAMES, k=6)
        ids = [*range(20), *self.choices([None, *range(20)], k=5)]
        self.shuffle(names)
        rows = [
            (*id_and_name, self.choice([1, 2, 3, None]), "1 box", 10, 0)
            for id_and_name in zip(ids, names)
        ]
        return self.with_repeats([*rows, (30, "Never priced", 4)])

    def order(self, order_id):
        order_date = self.later(START, 0, 450)
        return header(
            self.or_null(order_id, 0.02),
            self.skewed(52),
            self.or_null(order_date),
            self.or_null(self.later(order_date, -1, 14)),
            self.or_null(self.later(order_date, -2, 8), 0.15),
            self.choice(COUNTRIES),
            self.choice([1, 1, 2, None]),
            self.choice(["4.5", "12.3456", None]),
        )

    def order_headers(self):
        rows = [
            self.order(order_id)
            for order_id in [*range(220), *self.choices(range(40), k=40)]
        ]
        edge_cases = [
            header(300, 90),
            header(301, 91, START),
            header(302, 92, START, country="Zero"),
        ]
        return self.with_repeats(
            [*rows, *edge_cases, header(None, shipped=START, country="No ids")]
        )

    def line(self, order_id):
        return (
            order_id,
            self.skewed(self.choice([4, 22])),
            self.or_null(
                self.choice(["10", "10", "0", "-3.5", "2.01", "1234.5678", "0.0001"])
            ),
            self.or_null(self.choice([1, 1, 2, 7, 0, -1])),
            self.or_null(
                self.choice(["0", "0", "0", "0.5", "0.0333", "1", "1.25", "-0.1"])
            ),
        )

    def order_details(self):
        basket_sizes = {
            order_id: self.choice([0, 1, 3, 5, 8]) for order_id in range(240)
        } | {7: SMALL_BASKET_LINES + 50, None: 9}
        rows = [
            self.line(order_id)
            for order_id, size in basket_sizes.items()
            for _ in range(size)
        ]
        edge_cases = [
            (300, 2, 5, 1, 0),
            (301, 30, None, 1, 0),
            (302, 2, 5, 1, 0),
            (302, 3, 5, -1, 0),
        ]
        return self.with_repeats(rows) + edge_cases

    def order_updates(self):
        rows = []
        for update_id in range(160):
            changed_at = self.later(START, 400, 412)
            order_id = self.skewed(250)
            is_delete = self.random() < 0.2
            make_change, payload = (
                (removal, order_id) if is_delete else (update, self.order(order_id))
            )
            rows.append(make_change(update_id, changed_at, payload))
        return self.with_repeats(
            [*rows, removal(200, START, 301), removal(201, "2024-03-01", None)]
        )

    def csv_line(self, values):
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        fields = [
            self.choice(["", "NULL", "n/a"]) if value is None else value
            for value in values
        ]
        csv.writer(buffer, quoting=quoting).writerow(fields)
        line = " ".join(buffer.getvalue().splitlines())
        return self.choices(
            [line, line + ",", line[: len(line) // 2], ""], [30, 1, 1, 1]
        )[0]

    def source_lines(self, tables):
        exports = {
            "customers": (
                "customerID,companyName",
                [row[:2] for row in tables["customers"]],
            ),
            "products": (
                'productID,"productName"',
                [row[:2] for row in tables["products"]],
            ),
            "orders": (
                "orderID,customerID,orderDate,requiredDate,shippedDate,shipVia,freight,shipCountry",
                [
                    *tables["order_headers"],
                    (
                        "12.0",
                        "01",
                        "2023-02-30",
                        "2023-02-03 24:00:00",
                        "2023-02-03 07:00:00.25",
                    ),
                    (" 13", "1", "2023-2-3", "soon", "2023-02-03T07:00:00"),
                    ("+14", "01", "2023-02-03"),
                ],
            ),
            "order_details": (
                "orderID,productID,unitPrice,quantity,discount",
                tables["order_details"],
            ),
        }
        rows = []
        for name, (header_line, records) in exports.items():
            for part in range(2):
                lines = [header_line, *map(self.csv_line, records[part::2])]
                rows += make_csv_source_lines(
                    f"inbox/{name}", f"{name}-{part}.csv", lines
                )
        edge_case_lines = [
            'a,"b,""c""",A,,file_name',
            '1,1e3,x"y,"z',
            '9223372036854775808,.5,"a"b,,',
            ",,,,,",
        ]
        return [
            *rows,
            *make_csv_source_lines("inbox/odd", "odd-0.csv", edge_case_lines),
            *make_csv_source_lines(
                "inbox/odd", "odd-1.csv", ["another,header", '2,"3","",NA', " "]
            ),
            *make_csv_source_lines("inbox/bare", "bare-0.csv", ["only,a,header"]),
            ("headless-0.csv", 2, "inbox/headless", "1,2"),
        ]
