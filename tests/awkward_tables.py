"""Small tables that satisfy the raw data's constraints but are otherwise full of edge cases.

All values, including the deliberately corrupted text, are synthetic. Keys have low cardinality,
so ties, duplicates and key skew are common.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.sources.tables import SCHEMAS

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "007",
        "null",
        "unknown",
        "Web",
        "web ",
        "a,b",
        'say "hi"',
        "back\\slash",
        "#1",
    ),
    *("two\nlines", "cr\r\nlf", "50%/a=b+c", "Größe", "Ёлка🌿"),
]
AMOUNTS = [
    0.0,
    0.01,
    0.07,
    1.15,
    99.99,
    100.0,
    200.0,
    500.0,
    500.01,
    1000.0,
    2000.0,
    2000.01,
]
INSTANTS = [
    *(
        "2026-05-04T23:59:59.999999Z",
        "2026-05-05T00:00:00Z",
        "2026-05-05T03:00:00+03:00",
    ),
    *("2026-05-05T00:14:59Z", "2026-05-05T00:15:00+00:00", "2026-05-05T19:10:00-05:00"),
    *("2026-05-06T12:00:00.5Z", "2026-05-07T00:05:00Z", "2026-02-01T01:00:00+03:00"),
    *("2026-02-25T10:00:00Z", "", "n/a", "2026-05-05", "2026-05-05T10:00:00"),
    "2026-02-30T00:00:00Z",
]
LOCAL_TIMES = [
    *(
        "2026-03-08 02:30:00",
        "2026-01-01 00:00:00",
        "2026-02-30 10:00:00",
        "2026-01-01T00:00:00",
    ),
    *("2026-01-01", " 2026-01-01 00:00:00", "2026-1-1 1:1:1", "soon", ""),
]
SAMPLE_LINES = [
    *(
        "",
        "# note",
        "0",
        "3 1:1",
        "1 2:1 1:1",
        "1 1:1 1:2",
        "1 0:1",
        "1 21:1",
        "1 1:",
        "1  1:1",
    ),
    *("1 1:1 ", "1 1:1e3", "2 1:0 20:-0.0", "1 99999999999:1", "10 1:1"),
]


class EdgeCaseTables:
    """Seeded generator of edge-case rows, with one method per table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *values: object) -> object:
        return self.random.choice(values)

    def key(self, cardinality: int) -> int:
        return self.pick(
            1, self.random.randint(1, cardinality), self.random.randint(1, cardinality)
        )

    def user(self) -> int | None:
        return self.pick(None, 10, *(self.key(16) for _ in range(7)))

    def product(self) -> int | None:
        return self.pick(None, *(self.key(12) for _ in range(7)))

    def label(self, *common_values: str | None) -> str | None:
        return self.pick(*common_values, *common_values, self.pick(*EDGE_CASE_STRINGS))

    def moment(self) -> datetime:
        day = self.pick(
            (2025, 12, 31), (2026, 1, 15), (2026, 1, 20), (2026, 3, 8), (2026, 4, 19)
        )
        return datetime(*day) + timedelta(
            seconds=self.pick(0, 0, 9000, 43200, 86399.999999)
        )

    def with_copies(
        self, rows: list[tuple], alike: tuple[int, ...] = ()
    ) -> list[tuple]:
        """Deduplicate on the `alike` column indices, if any, then add duplicates and shuffle."""
        if alike:
            rows = list(
                {tuple(row[index] for index in alike): row for row in rows}.values()
            )
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 4)
            + rows[:1] * (len(rows) // 3)
        )
        return self.random.sample(rows, len(rows))

    def shop_users(self) -> list[tuple]:
        def make_row(user_id: int) -> tuple:
            name = self.pick(None, *EDGE_CASE_STRINGS)
            country = self.label(None, "XA", "XB", "XN")
            attributes = (
                self.pick(*EDGE_CASE_STRINGS),
                self.label("retail"),
                self.label(None, "ads"),
            )
            return (
                user_id,
                name,
                country,
                *attributes,
                self.pick(None, date(2021, 1, 2)),
            )

        return self.with_copies(
            [make_row(user_id) for user_id in (*range(1, 15), 2**40)]
        )

    def shop_products(self) -> list[tuple]:
        def make_row(product_id: int) -> tuple:
            attributes = (
                self.pick(*EDGE_CASE_STRINGS),
                self.label(None, "unknown", "audio"),
                self.label("A", "a"),
            )
            return (
                product_id,
                *attributes,
                self.pick(*AMOUNTS),
                self.pick(True, True, False),
            )

        return self.with_copies(
            [make_row(product_id) for product_id in (*range(1, 11), 98, 99)]
        )

    def shop_orders(self) -> list[tuple]:
        def make_row() -> tuple:
            status = self.label("paid", "shipped", "Cancelled", "cancelled", "returned")
            return (
                f"o{self.key(90)}",
                self.user(),
                self.moment(),
                status,
                self.label("card"),
            )

        return self.with_copies([make_row() for _ in range(150)], alike=(0, 2))

    def shop_order_items(self) -> list[tuple]:
        quantities = (-1, 0, 1, 1, 1, 2, 3, 2**31 - 1)
        rows = [
            (f"o{self.key(110)}", self.product(), self.pick(*quantities))
            for _ in range(300)
        ]
        return self.with_copies(rows)

    def order_envelopes(self) -> list[tuple]:
        def make_row_image() -> dict | None:
            status = self.label(None, "created", "paid", "delivered", "cancelled")
            image = {
                "user_id": self.user(),
                "status": status,
                "payment_method": self.label(None),
            }
            return self.pick(None, {}, image, image, image)

        def make_row(index: int) -> tuple:
            op = self.pick("create", "update", "update", "delete", "Delete", "d")
            timestamps = (self.pick(*INSTANTS), self.pick(*INSTANTS))
            return (
                f"e{index}",
                "orders",
                f"o{2 * self.key(55)}",
                op,
                *timestamps,
                make_row_image(),
                make_row_image(),
            )

        return self.with_copies([make_row(index) for index in range(160)])

    def order_events(self) -> list[tuple]:
        def make_row(index: int) -> tuple:
            header = (
                f"e{index}",
                self.key(40),
                self.key(9),
                self.pick("c", "u", "u", "d", "D"),
            )
            payload = (
                self.label(None, "paid"),
                self.pick(None, 5000.0, *AMOUNTS),
                self.label(None),
            )
            event_ts = self.pick(*INSTANTS)
            late_arrival_ts = self.pick(
                "2026-05-06T10:00:00Z", "2026-05-07T10:00:00Z", "n/a"
            )
            return (
                *header,
                *payload,
                event_ts,
                self.pick(event_ts, event_ts, late_arrival_ts),
            )

        return self.with_copies([make_row(index) for index in range(200)])

    def lake_orders(self) -> list[tuple]:
        def make_row() -> tuple:
            order_id = self.pick(
                self.key(60), self.key(60), self.pick(0, -41, 164, 101, 103)
            )
            order_times = (self.moment(), self.moment().date())
            attributes = (
                self.label("paid", "paid", "cancelled", "refunded"),
                self.label("web"),
            )
            return (
                order_id,
                self.user(),
                *order_times,
                *attributes,
                self.moment(),
                self.pick(0, 0, 1, 2),
            )

        return self.with_copies([make_row() for _ in range(250)], alike=(0, 6, 7))

    def lake_order_items(self) -> list[tuple]:
        def make_row() -> tuple:
            line_item = (
                self.product(),
                self.pick(-1, 0, 1, 1, 3),
                self.pick(0.0, 0.15, 0.5, 1.0),
            )
            return (self.key(200), self.key(70), *line_item)

        return self.with_copies([make_row() for _ in range(300)])

    def daily_transactions(self) -> list[tuple]:
        def make_row() -> tuple:
            day = date(2024, 1, self.pick(1, 9, 10, 14, 15, 21, 22, 23, 29))
            txn_id = self.pick(
                None,
                f"t{self.key(30)}",
                f"t{self.key(30)}",
                self.pick(*EDGE_CASE_STRINGS),
            )
            payment = (self.pick(None, -1.15, *AMOUNTS), self.label("XCR"))
            txn_ts = datetime(2024, 1, 5) + timedelta(
                seconds=self.pick(-1, 0, 0, 1e-6, 43200)
            )
            return (
                None if day.day == 21 else txn_id,
                self.user(),
                *payment,
                txn_ts,
                day,
            )

        return self.with_copies([make_row() for _ in range(300)])

    def flat_orders(self) -> list[tuple]:
        def make_row(order_id: int) -> tuple:
            attributes = (
                self.pick(
                    "Ost Merrowick",
                    self.label(None, "ost merrowick"),
                    self.pick(*EDGE_CASE_STRINGS),
                ),
                self.label(None, "web", "mobile", "partner"),
                self.label(None, "paid", "new", "cancelled"),
            )
            amounts = (
                self.pick(None, -0.01, *AMOUNTS),
                self.pick(None, 0.0, 0.0, 0.01, 1000.0),
            )
            order_times = (self.pick(None, *LOCAL_TIMES), self.moment().date())
            return (
                order_id,
                self.user(),
                self.product(),
                *attributes,
                *amounts,
                *order_times,
            )

        return [make_row(order_id) for order_id in range(300)]

    def order_csv_lines(self) -> list[tuple]:
        def make_line() -> str:
            user_id = self.pick(
                "7", "7.0", '"007.00"', "7.5", "-7", " 7", "9" * 18, "9" * 19, ""
            )
            payment_method = self.pick(
                "card", "", '""', '"a,""b"""', 'a"b', '"open', "a,b", " é ", "a\rb"
            )
            return ",".join(
                [
                    self.pick("o1", ""),
                    user_id,
                    self.pick(*LOCAL_TIMES),
                    "paid",
                    payment_method,
                ]
            )

        long_line = 'o1,7,,paid,"' + 'x,""' * 20_000 + '"'
        header = "order_id,user_id,order_ts,status,payment_method"
        lines = [
            header,
            "",
            "cut off",
            ",,,,",
            header,
            long_line,
            *(make_line() for _ in range(150)),
        ]
        file_names = ("orders 1+2.csv", "0007", "_заказы=%41.csv")
        return [
            (self.pick(*file_names), line_no, text)
            for line_no, text in enumerate(lines, 1)
        ]

    def feature_lines(self) -> list[tuple]:
        def make_line() -> str:
            label = self.pick(0, 1, 2)
            features = {
                1: f"{self.random.gauss(3 * label, 1):.2f}",
                2: f"{1e9 + self.random.randint(0, 9):.1f}",
                3: f"{self.random.random() / 1e9:.15f}",
                4: "0.1",
                15: self.pick(label, 0),
                16: self.pick(0, 1, 2.5),
                17: 3,
            }
            return " ".join(
                [
                    str(label),
                    *(f"{i}:{value}" for i, value in features.items() if value),
                ]
            )

        return list(enumerate([*SAMPLE_LINES, *(make_line() for _ in range(120))]))

    def documents(self) -> list[tuple]:
        def make_text(doc_id: int) -> str | None:
            words = [self.pick(*EDGE_CASE_STRINGS, "ΟΔΟΣ", "a b") for _ in range(6)]
            signal_words = ["Good" if doc_id % 2 else "BAD"] * 3
            return self.pick(None, " \t", *["\t".join(words + signal_words)] * 10)

        return [(doc_id, make_text(doc_id)) for doc_id in range(80)]

    def labels(self) -> list[tuple]:
        return [
            (doc_id, self.pick(None, 7, *[doc_id % 2] * 10)) for doc_id in range(10, 90)
        ]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every source table as Parquet; those missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Generate all `EdgeCaseTables` and write them to `output_dir`."""
    tables = EdgeCaseTables(seed)
    return write_tables(output_dir, {name: getattr(tables, name)() for name in SCHEMAS})
