"""Small source tables in which nearly every value is an edge case and a third of the rows share one skewed key.

All people, addresses, documents and corrupt files here are synthetic test data.
"""

import csv
import gzip
import io
import json
import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from granary.sources.tables import SCHEMAS
from tests.support import write_table

BIG_ID = 2**62
NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

EMAILS = [
    *(
        "ann@shop.test",
        "ANN@shop.test",
        f"{NBSP}ann@shop.test\t",
        "ёж@почта.тест",
        "ann@shop.test\n",
    ),
    *(
        "bob@",
        "bob",
        "a@b@c.test",
        "",
        " ",
        *(f"user{n}@mail{n % 7}.test" for n in range(25)),
    ),
]
PHONES = [
    *(
        "+70001112233",
        "8 (000) 111-22-33",
        "0001112233",
        "+70001112233\n",
        "80001112",
        "800011122334",
    ),
    *("+70009998877", "٣٣", "none", "", None),
]
CITIES = [
    "Moscow",
    " moscow",
    f"ROSTOV-ON-DON{EM_SPACE}",
    "о'ржев 2ой",
    "SPB",
    "Kazan",
    "",
    NBSP,
    None,
]
COUNTRIES = ["Velmaria", "velmaria\t", "Ольмерия", "", None]
NAMES = [
    "Ann",
    " ANN ",
    "Ёжик",
    "de  la\tRue",
    'Quo"te, Jr.',
    "two\r\nlines",
    "😀",
    "ｚ",
    "",
    NBSP,
]
STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]
INVALID_STATUSES = ["Delivered", " shipped", "", "completed"]
AMOUNTS = [
    Decimal(text)
    for text in "0 0.01 -0.01 5.55 99.99 100 100.01 500 1000 10000 1000000 1000000.01".split()
]
CATEGORIES = [
    "electronics",
    "Electronics",
    "электроника",
    "HOME",
    "Toys",
    "ｚ",
    "😀",
    " ",
    "",
    None,
]
DATE_TEXTS = [
    *(
        "2024-02-29",
        "2024-12-31",
        "2025-01-01",
        "2025-01-02",
        "2025-06-30",
        "2025-07-01",
        "2025-07-02",
    ),
    *(
        "2035-01-01",
        "1500-03-01",
        "2025-02-29",
        "0000-01-01",
        "2025-1-2",
        " 2025-01-01",
        "2025-01-01\n",
    ),
    *("2025-01-01 10:00:00", "soon", "", None),
]
NUMBER_TEXTS = [
    *(
        "0",
        "4",
        "4.0",
        "007",
        "12",
        "2.5",
        "-3",
        "10.005",
        "99999999.995",
        "2147483648",
        "9" * 45,
    ),
    *("1e3", "1d", "1,5", "5.", ".5", "NaN", " 7 ", "four", "", None),
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"data": [1, 2',
    '{"data": [1]} tail',
    "[1]]",
    "1, 2",
]


class RowGenerator(random.Random):
    """Generates random rows for each source table."""

    def key(self, cardinality: int) -> int:
        return 1 if self.random() < 1 / 3 else BIG_ID + self.randrange(cardinality)

    def maybe(self, value: Any) -> Any:
        return None if self.random() < 0.12 else value

    def moment(self) -> datetime:
        base_date = self.choice(
            [(2024, 12, 29), (2025, 2, 27), (2025, 3, 29), (2025, 6, 27)]
        )
        offset_micros = self.choice(
            [0, 1, 60e6, 3599e6, 3600e6, 86399999999, self.randrange(86400) * 1e6]
        )
        return datetime(*base_date) + timedelta(
            days=self.randrange(5), microseconds=offset_micros
        )

    def far_moment(self) -> datetime | None:
        boundaries = [
            datetime(1970, 1, 1),
            datetime(2019, 12, 31, 23, 59),
            datetime(2030, 12, 31, 23, 59),
        ]
        return (
            self.choice([*boundaries, datetime(2031, 1, 1), None])
            if self.random() < 0.15
            else self.moment()
        )

    def row_ids(self, count: int) -> list[int]:
        return self.sample(range(-50, 10**12), count - 1) + [-51]

    def with_copies(self, rows: list[dict], *key_columns: str) -> list[dict]:
        distinct = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        rows = distinct + self.choices(distinct, k=20) + distinct[:1] * 30
        return self.sample(rows, len(rows))

    def shop_customers(self) -> list[dict]:
        def generate_snapshot() -> dict:
            max_choices = 1 if self.random() < 0.5 else None
            return {
                "customer_id": self.key(40),
                "first_name": self.choice(NAMES[:max_choices]),
                "last_name": self.choice(NAMES[:max_choices]),
                "email": self.choice(EMAILS[:max_choices]),
                "phone": self.choice(PHONES[: max_choices and 2]),
                "address": self.choice([None, "", "1 Long Road"][:max_choices]),
                "city": self.choice(CITIES[: max_choices and 2]),
                "country": self.choice(COUNTRIES[:max_choices]),
                "customer_segment": self.choice(
                    ["New", "Regular", "VIP", "vip", "", None]
                ),
                "extracted_at": self.moment(),
            }

        return self.with_copies(
            [generate_snapshot() for _ in range(400)], "customer_id", "extracted_at"
        )

    def shop_orders(self) -> list[dict]:
        rows = [
            {
                "order_id": self.key(150),
                "customer_id": self.key(45),
                "order_date": self.far_moment(),
                "total_amount": self.choice(AMOUNTS),
                "status": self.choice(STATUSES * 4 + INVALID_STATUSES),
                "payment_method": self.choice(["card", "", "😀" * 60, None]),
                "shipping_address": self.maybe(self.choice(NAMES)),
                "created_at": self.maybe(
                    extracted_at - timedelta(days=self.choice([0, 0, 70]))
                ),
                "extracted_at": extracted_at,
            }
            for extracted_at in (self.moment() for _ in range(450))
        ]
        return self.with_copies(rows, "order_id", "extracted_at")

    def order_items(self) -> list[dict]:
        return [
            {
                "item_id": item_id,
                "order_id": self.key(160),
                "product_id": self.key(24),
                "quantity": self.choice([1, 2, 3, 0, -1, 2**31 - 1]),
                "unit_price": self.choice(AMOUNTS),
                "total_price": self.choice(AMOUNTS[:6]),
                "created_at": self.maybe(self.moment()),
            }
            for item_id in self.row_ids(600)
        ]

    def product_feed(self) -> list[dict]:
        return [
            {
                "row_id": row_id,
                "file_date": self.moment().date(),
                "product_id": self.maybe(self.key(20)),
                "product_name": self.choice([*NAMES, None][:max_choices]),
                "category": self.choice(CATEGORIES[:max_choices]),
                "price": self.choice([None, *AMOUNTS][:max_choices]),
                "stock_quantity": self.choice([-1, 0, 9, 10, None]),
            }
            for row_id in self.row_ids(300)
            for max_choices in [self.choice([1, None])]
        ]

    def feedback_docs(self) -> list[dict]:
        comments = [
            "solid",
            "КОРОБКА\nмятая",
            "NA",
            "null",
            '"',
            "\\",
            '\\"',
            "a\rb",
            " box ",
            '"\0"',
            *NAMES,
            None,
        ]
        return [
            {
                "feedback_id": f"{self.choice(NAMES)}{index}",
                "customer_id": self.maybe(self.key(45)),
                "order_id": self.maybe(self.key(150)),
                "rating": self.maybe(
                    Decimal(self.choice("0 1 1.49 1.5 2 2.5 3.99 4 5 5.01 9".split()))
                ),
                "comment_text": self.choice(comments),
                "feedback_date": self.far_moment(),
                "category": self.choice([*CATEGORIES, "😀" * 51]),
                "verified_purchase": self.choice([True, False, None]),
                "status": self.choice(["new", "in_progress", "new", "New", None]),
                "tags": self.maybe(
                    self.choices(
                        ["photo", "courier", "refund", None], k=self.randrange(6)
                    )
                ),
            }
            for index in range(300)
        ]

    def web_events(self) -> list[dict]:
        def generate_metadata() -> dict:
            return {
                "browser": self.maybe("b"),
                "device": self.choice(["phone", "Phone", "", None]),
                "country": "X",
            }

        rows = [
            {
                "event_id": f"e{index}" if index else "",
                "user_id": self.maybe(self.key(20)),
                "event_type": self.choice(
                    ["page_view", "purchase", "PURCHASE", "search", "", None]
                ),
                "event_timestamp": self.far_moment(),
                "page": self.maybe(self.choice(NAMES)),
                "session_id": self.choice(["", None, f"s{self.randrange(50)}"]),
                "metadata": self.maybe(generate_metadata()),
            }
            for index in range(250)
        ]
        return self.with_copies(rows, "event_id")

    def customers_raw(self) -> list[dict]:
        customers = [
            {
                "customer_id": self.maybe(self.key(150)),
                "email": self.maybe(self.choice(EMAILS)),
                "full_name": self.maybe(
                    " ".join(self.choices(NAMES, k=self.randint(1, 3)))
                ),
                "age": self.choice(
                    [-1, 0, 17, 18, 33, 120, 121, 2**31 - 1, None, None]
                ),
                "city": self.choice(CITIES),
                "gender": self.choice(["M", "М", "м", "m", "Female", "ж", "", None]),
                "phone": self.choice(PHONES),
                "registration_date": self.choice(
                    [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31), None]
                ),
            }
            for _ in range(250)
        ]
        return [
            {"row_id": row_id, **self.choice(customers)} for row_id in self.row_ids(300)
        ]

    def orders_raw(self) -> list[dict]:
        orders = [
            {
                "order_id": self.maybe(self.key(150)),
                "customer_id": self.maybe(self.key(170)),
                "product_id": self.maybe(self.key(24)),
                "quantity": self.choice([-1, 0, 1, 3, 10, 100, 101, None]),
                "price": self.maybe(self.choice(AMOUNTS[:8])),
                "amount": self.choice([*AMOUNTS, None, None, None, None]),
                "status": self.maybe(self.choice(STATUSES + INVALID_STATUSES)),
                "order_date": self.choice(DATE_TEXTS),
                "delivery_date": self.choice(DATE_TEXTS),
            }
            for _ in range(300)
        ]
        return [
            {"row_id": row_id, **self.choice(orders)} for row_id in self.row_ids(350)
        ]

    def customers_text(self) -> list[dict]:
        dates = [
            *DATE_TEXTS,
            "01/02/2025",
            "13.12.2024",
            "2025/03/04",
            "12/13/2024",
            "01/02.2025",
            "1/2/2025",
        ]
        return [
            {
                "row_id": row_id,
                "customer_id": self.choice(
                    [f"K{self.randrange(400)}"] * 5 + [" K1", "K1", "", None]
                ),
                "first_name": self.maybe(self.choice(NAMES)),
                "last_name": self.maybe(self.choice(NAMES)),
                "email": self.choice(
                    [self.choice(EMAILS), f"p{self.randrange(200)}@mail.test", None]
                ),
                "phone": self.choice(PHONES),
                "registration_date": self.choice(dates),
                "last_purchase_date": self.choice(dates),
                "total_purchases": self.choice(NUMBER_TEXTS[:5] * 4 + NUMBER_TEXTS),
                "total_amount_spent": self.choice(NUMBER_TEXTS[:9] * 2 + NUMBER_TEXTS),
                "age": self.choice(NUMBER_TEXTS),
                "city": self.choice(CITIES),
                "country": self.choice(COUNTRIES),
            }
            for row_id in self.row_ids(400)
        ]

    def damaged(self, document: dict) -> dict:
        """Return a copy of the document with random fields dropped, set to null or changed to another type."""
        replacements = [
            None,
            "7",
            7,
            7.0,
            2.5,
            True,
            [],
            [1],
            {},
            {"a.b": {"$oid": 5}},
            "",
        ]
        retained_fields = (item for item in document.items() if self.random() < 0.93)
        return {
            name: self.choice(replacements) if self.random() < 0.1 else value
            for name, value in retained_fields
        }

    def user(self) -> Any:
        fields = {
            "id": self.key(50),
            "name": self.choice(NAMES),
            "email": self.choice(EMAILS),
        }
        details = {
            "phone": self.choice(PHONES),
            "address": self.damaged({"city": self.choice(CITIES)}),
        }
        return (
            self.damaged({**fields, **details})
            if self.random() < 0.95
            else self.choice([None, 3, "x", [1]])
        )

    def payment(self, extracted_at: datetime) -> dict:
        updated_at = extracted_at - timedelta(days=self.choice([0, 70]))
        timestamp = {
            "$date": updated_at.isoformat(
                timespec=self.choice(["seconds", "milliseconds"])
            )
            + "Z"
        }
        return {
            "_id": self.damaged({"$oid": "abc"}),
            "payment_id": self.choice(NAMES),
            "order_id": self.key(9),
            "amount": self.damaged(
                {"$numberDecimal": self.choice(["1.005", "-2", "1.5E+3", "NaN", "x"])}
            ),
            "payment_date": self.choice(
                [
                    timestamp,
                    {"$date": "2025-02-30T00:00:00Z"},
                    {"$date": "x", "zone": 3},
                ]
            ),
            "status": "paid",
            "updated_at": self.damaged(timestamp),
            "refunds": [
                [],
                [{"at": timestamp, "manual": False}, None],
                {"": {"": 1e300}},
            ][: self.randrange(4)],
            "receipt": {"$binary": self.damaged({"base64": "AAE=", "subType": "00"})},
        }

    def response(self, source: str, extracted_at: datetime) -> dict:
        def generate_weather_reading() -> dict:
            return self.damaged(
                {
                    "temp": self.choice([-0.5, 0, 21.5]),
                    "humidity": self.choice([80, 81, 33.3]),
                }
            )

        if source == "users":
            users = [
                self.user()
                for _ in range(self.choice([0, 3, 99, 100, 100, 100, 100, 101]))
            ]
            page = {
                "request_id": self.maybe(self.key(8)),
                "page_no": self.maybe(self.choice([0, 1, 1, 2, 2, 3, 4])),
            }
            return {**page, "body": self.choice([users, {"data": users}])}
        if source == "posts":
            post = {
                "id": self.key(9),
                "userId": self.key(9),
                "title": self.choice(NAMES),
                "body": "text",
            }
            posts = [
                self.choice([self.damaged(post), "text", None])
                for _ in range(self.choice([0, 1, 2, 3, 4]))
            ]
            page = self.damaged(
                {
                    "data": posts,
                    "next_cursor": self.choice("abcA"),
                    "next": self.choice("ab"),
                }
            )
            request = {
                "request_id": self.maybe(self.key(12)),
                "page_cursor": self.choice([None, *"abc", ""]),
            }
            return {**request, "body": self.choice([page] * 9 + [posts, post])}
        if source == "weather_current":
            weather = {
                "wind": {"speed": self.choice([10, 10.1])},
                "weather": [self.damaged({"description": "fog"})],
            }
            return {
                "body": self.damaged(
                    {
                        "name": self.choice(CITIES[-4:]),
                        "main": generate_weather_reading(),
                        **weather,
                    }
                )
            }
        if source == "weather_forecast":
            entries = [
                self.damaged({"main": generate_weather_reading()})
                for _ in range(self.randrange(4))
            ]
            return {
                "body": self.damaged(
                    {"city": {"name": self.choice(CITIES[-4:])}, "list": entries}
                )
            }
        return {"body": self.damaged(self.payment(extracted_at))}

    def raw_payloads(self) -> list[dict]:
        rows = []
        for payload_id in self.row_ids(600):
            source = self.choice(
                [
                    "payments",
                    "users",
                    "posts",
                    "posts",
                    "weather_current",
                    "weather_forecast",
                ]
            )
            extracted_at = self.moment()
            row = self.response(source, extracted_at)
            body = json.dumps(
                row["body"],
                ensure_ascii=self.random() < 0.5,
                indent=self.choice([None, 1]),
            )
            edge_case_bodies = [
                *MALFORMED_BODIES,
                "null",
                '"text"',
                "5",
                "{}",
                '{"$oid": "x"}',
                '{"data": null}',
            ]
            rows.append(
                {
                    **row,
                    "payload_id": payload_id,
                    "source_name": source,
                    "source_type": "mongodb" if source == "payments" else "api",
                    "extraction_date": extracted_at,
                    "body": (
                        self.choice(edge_case_bodies) if self.random() < 0.12 else body
                    ),
                }
            )
        return rows

    def field(self, name: str) -> str | None:
        if name.endswith("_time"):
            return self.choice(
                [f"{self.moment():%F %T}"] * 4
                + ["2025-01-01 24:00:00", "2025-01-01", ""]
            )
        values_by_column = {
            "email": EMAILS,
            "status": STATUSES + INVALID_STATUSES,
            "available": ["true", "FALSE", "1", "0", "yes", ""],
            "transaction_id": [f"T{self.key(300)}"] * 9 + [""],
            **dict.fromkeys(
                ["sale_date", "date", "timestamp", "updated_at"], DATE_TEXTS
            ),
            **dict.fromkeys(
                ["full_name", "customer_name", "product_name", "city", "phone", "a.b"],
                NAMES,
            ),
        }
        return self.choice(
            values_by_column.get(name, NUMBER_TEXTS[:6] * 3 + NUMBER_TEXTS)
        )

    def delimited(
        self, columns: str, delimiter: str = ",", has_header: bool = True
    ) -> str:
        names = columns.split()
        if has_header:
            names = self.sample(names, len(names) - self.randrange(2)) + self.choice(
                [[]] * 6 + [["a.b"], names[:1]]
            )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, delimiter=delimiter, lineterminator=self.choice(["\n", "\r\n"])
        )
        writer.writerows([[]] * self.randrange(2) + [names] * has_header)
        for _ in range(self.choice([0, 5, 20, 20, 20, 20, 20, 20, 20, 600])):
            record = [self.field(name) for name in names]
            writer.writerow(
                self.choice([record] * 12 + [record[:-1], [*record, ""], [], [""]])
            )
        return buffer.getvalue().removesuffix(self.choice(["", "\r\n"]))

    def encoded(self, text: str) -> bytes:
        return self.choice(
            [text.encode()] * 7
            + [text.encode("utf-8-sig")] * 2
            + [text.encode() + b"\xff", b""]
        )

    def users_csv(self) -> bytes:
        return self.encoded(self.delimited("user_id email full_name phone city"))

    def users_json(self) -> bytes:
        value = self.choice(
            [[self.user() for _ in range(self.randrange(6))]] * 2 + [self.user()]
        )
        return self.encoded(
            json.dumps(value, ensure_ascii=False, indent=1)
            + self.choice(["", "", "\n", "]"])
        )

    def archive(self) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name in self.sample(
                ["users.csv", "old/users.csv", "a.json", "b.json", "notes"],
                self.randrange(4),
            ):
                archive.writestr(
                    name,
                    self.users_json() if name.endswith("json") else self.users_csv(),
                )
        return buffer.getvalue()[: self.choice([None] * 5 + [-30])]

    def file(self, folder: str) -> tuple[str, bytes]:
        if folder == "deliveries":
            extension = self.choice(["csv", "csv", "tsv", "csv.gz"])
            delimiter = self.choice(
                ["\t" if extension == "tsv" else ","] * 6 + [";", "|"]
            )
            columns = "delivery_id order_id courier_id pickup_time delivery_time status delivery_duration_minutes"
            content = self.encoded(self.delimited(columns, delimiter))
            return extension, (
                gzip.compress(content)[: self.choice([None, None, -3])]
                if "gz" in extension
                else content
            )
        if folder == "sales":
            date_columns = self.choice(
                ["sale_date"] * 4 + ["date timestamp", "updated_at sale_date", ""]
            )
            columns = f"transaction_id customer_name product_name quantity price email {date_columns}"
            return "csv", self.encoded(self.delimited(columns))
        if folder == "legacy":
            lines = self.delimited(
                "product_id product_name category price stock available",
                ";",
                has_header=False,
            )
            content = f'Склад "1\r\n\r\n{lines}'.encode("windows-1251", "replace")
            return "txt", content + self.choice([b""] * 5 + [b"\x98"])
        generators = {
            "users": ("csv", self.users_csv),
            "exports": ("json", self.users_json),
        }
        extension, generate_content = generators.get(folder, ("zip", self.archive))
        return extension, generate_content()

    def landing_files(self) -> list[dict]:
        files = {
            "loose.csv": b"\n",
            "users2/a_120250101.tsv": b"a\n\nb",
            "/rooted.CSV": b"a\n",
        }
        for index in range(130):
            folder = self.choice(
                [
                    "deliveries",
                    "deliveries",
                    "sales",
                    "users",
                    "exports",
                    "archives",
                    "legacy",
                ]
            )
            extension, content = self.file(folder)
            date_suffix = self.choice(
                [f"{self.moment():%Y%m%d}"] * 5 + ["20250230", "new"]
            )
            files[
                f"{folder}/{self.choice('aZｚ😀')}{20240101 + index}/log_{date_suffix}.{extension}"
            ] = content
        return [
            {"file_path": path, "modified_at": self.moment(), "content": data}
            for path, data in files.items()
        ]

    def task_runs(self) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "dag_id": self.choice(["load", "Load"]),
                "task_id": self.choice(["a", ""]),
                "execution_date": self.moment(),
                "status": self.choice(
                    ["success", "success", "SUCCESS", "failed", "running"]
                ),
                "duration_seconds": self.choice([0, -1, 3, 2**31 - 1, None]),
                "records_processed": self.choice([0, 7, 2**31 - 1, None]),
                "target_table": self.choice(["facts", "", None]),
            }
            for run_id in range(200)
        ]

    def api_replies(self) -> list[dict]:
        def generate_body() -> str | None:
            product = {
                "id": self.key(50),
                "name": self.choice(NAMES),
                "price": self.choice([0, 7.9, -1e3]),
            }
            products = [
                self.damaged(product)
                for _ in range(self.choice([0, 99, 101, *[100] * 9]))
            ]
            body = json.dumps(self.choice([products, {"page": 1, "data": products}]))
            return (
                body
                if self.random() < 0.85
                else self.choice([*MALFORMED_BODIES, body[:-1], json.dumps(product)])
            )

        return [
            {
                "reply_id": reply_id,
                "request_id": self.key(25),
                "page_no": self.choice([0, 1, 1, 1, 2, 2, 3, 3, 4, 2**31 - 1]),
                "status_code": self.choice(
                    [200] * 12 + [203, 204, 301, 403, 404, 408, 429, 500, 503, None]
                ),
                "body": generate_body(),
            }
            for reply_id in self.row_ids(350)
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all source tables to ``output_dir`` and return its path."""
    generator = RowGenerator(seed)
    for name in SCHEMAS:
        write_table(output_dir, name, getattr(generator, name)())
    return str(output_dir)
