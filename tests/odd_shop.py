"""Generate a small shop dataset from short lists of edge cases, so ties, nulls and boundary values are common.

All data is synthetic, including the personal details and malformed strings.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import loaded

BIG_ID = 2**40
IDS = [None, 1, 1, 1, 1, 2, 3, 9, 10, 11, -4, BIG_ID]
TEXT_IDS = [
    None,
    "",
    "None",
    "007",
    "1",
    "1",
    "2",
    "3",
    "3 ",
    "9",
    "10",
    "11",
    "12",
    "13",
    "14",
    str(BIG_ID),
]
VENDORS = ["north", "south", "North", "a/b, ü"]
PRICES = [
    None,
    "",
    "x",
    "12,50",
    "NaN",
    "1e30",
    "0",
    "-3",
    "0.004",
    " 45 ",
    "1.2345E2",
    "10.005",
    "9999999999999999.99",
]
TYPICAL_PRICES = ["10", "12.5", "12.50", "45", "50", "62.5", "500"]
QUANTITIES = [None, 0, -1, 1, 1, 2, 2, 3, 5, 5, 2**31 - 1, 2**31]
BAD_TIMES = [
    None,
    "",
    "bad",
    "2025",
    "2025-02-30T08:15:00",
    "31/12/2024 10:00",
    "0000-00-00T00:00:00",
]
DAYS = [
    "1970-01-01",
    "2023-12-31",
    "2024-01-01",
    "2024-12-01",
    "2024-12-30",
    "2024-12-31",
    "2025-01-01",
    "2025-12-31",
]
TIME_SUFFIXES = [
    "",
    "T00:00:00",
    " 00:30:00",
    "T01:00:00.000001",
    "T07:00:00+07:00",
    "T02:00:00+07:00",
    "T23:59:59.5Z",
]
NUMBERS = [
    None,
    0.0,
    -0.0,
    1.005,
    4.5,
    5.0,
    45.0,
    50.0,
    62.5,
    1e20,
    float("nan"),
    float("inf"),
]
EMAILS = [
    None,
    "",
    "n/a",
    "A@x.example",
    " a@x.example",
    "B@x.example",
    "É@x.example",
    "c@@x.example",
    "d@x.example",
]
PHONES = [
    None,
    "",
    "0",
    "123456",
    "555-0100",
    "(555) 0100",
    "555 0101",
    "555 0102",
    "555 0103",
    "555 0104",
]
TITLES = [
    None,
    "",
    "!?",
    "Red pot big lid",
    "LID, big; red pot",
    "red pot big lid new",
    "red pot big",
    "bền pot",
    "ben pot",
]
BAD_JSON = [
    None,
    "",
    " ",
    "null",
    "[1, 2]",
    "{oops",
    '{"order_id": "a"',
    '{"order_id": "a"} {}',
    "<html></html>",
]
INGEST_TIMES = [
    datetime(2024, 12, 1, 1),
    datetime(2024, 12, 31, 1),
    datetime(2025, 1, 1, 1),
    datetime(2025, 12, 31, 1),
]


class EdgeCaseShop:
    """Seeded generator that builds each input table as a list of records."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list]:
        pick = self.pick
        keys = sorted({key for key in IDS if key is not None} - {9})
        return {
            "order_events": self._with_repeats(
                [self._loaded(self.order()) for _ in range(900)]
            ),
            "user_snapshots": self._with_repeats(
                [self._loaded(self.user()) for _ in range(90)]
            ),
            "product_crawls": self._with_repeats(
                [self._loaded(self.product(NUMBERS)) for _ in range(120)]
            ),
            "price_history": self._with_repeats([self.price_row() for _ in range(400)]),
            "order_messages": self._with_repeats(self.messages()),
            "landing_files": self.landing_files(),
            "search_responses": [
                (
                    n,
                    pick(INGEST_TIMES),
                    pick(VENDORS),
                    "pot",
                    1,
                    self._status(),
                    self._search_body(),
                )
                for n in range(40)
            ],
            "price_responses": [
                (
                    n,
                    pick(INGEST_TIMES),
                    pick(VENDORS),
                    pick(TEXT_IDS[1:]),
                    self._status(),
                    self._price_body(),
                )
                for n in range(80)
            ],
            "shop_users": [
                (key, pick(TITLES), pick(EMAILS), pick([None, *INGEST_TIMES]))
                for key in keys
            ],
            "shop_products": [self._shop_product(key) for key in keys],
            "shop_carts": [
                (n, pick(IDS), pick(IDS), pick(QUANTITIES[:-2]), self._cart_time())
                for n in range(300)
            ],
        }

    def time(self) -> str | None:
        return (
            self.pick(BAD_TIMES)
            if self.random.random() < 0.1
            else self.pick(DAYS) + self.pick(TIME_SUFFIXES)
        )

    def price(self) -> str | None:
        return self.pick(PRICES if self.random.random() < 0.3 else TYPICAL_PRICES)

    def order(self) -> dict:
        pick = self.pick
        order_id = (
            pick([None, "", "a", "A", "a "])
            if self.random.random() < 0.1
            else f"o{self.random.randrange(500)}"
        )
        values = {
            "user_id": pick(IDS),
            "product_id": pick(IDS),
            "price": self.price(),
            "quantity": pick(QUANTITIES),
        }
        return {"order_id": order_id, **values, "created_at": self.time()}

    def user(self) -> dict:
        pick = self.pick
        return {
            "user_id": pick(TEXT_IDS),
            "name": pick([None, "Ann", "ann", "Ánh"]),
            "username": pick([None, "u"]),
            "email": pick(EMAILS),
            "phone": pick(PHONES),
            "gender": pick([None, "", "M", "m", "F"]),
            "address": pick([None, '1 "Elm" Lane, Ward 2\nTown']),
            "job": pick([None, "Unknown", "Clerk"]),
            "created_at": self.time(),
        }

    def product(self, numeric_values: list) -> dict:
        pick = self.pick
        return {
            "vendor": pick([None, *VENDORS]),
            "vendor_product_id": pick(TEXT_IDS),
            "title": pick(TITLES),
            **{
                name: pick(numeric_values)
                for name in ("price", "original_price", "rating_average")
            },
            "review_count": pick([None, 0, 7]),
            "image_url": pick([None, "a.jpg"]),
        }

    def price_row(self) -> tuple:
        return (
            self.time(),
            self.pick([None, *VENDORS[:3]]),
            self.pick([None, "1", "1", "1", "2", "3 "]),
            self.price(),
        )

    def payload(self) -> str | None:
        if self.random.random() < 0.1:
            return self.pick([*BAD_JSON, "{}"])
        schema_drift = self.pick(
            [
                {},
                {},
                {},
                {"quantity": "2"},
                {"quantity": 2.5},
                {"price": 12.5},
                {"gift": {"price": 1}},
            ]
        )
        return json.dumps(self.order() | schema_drift)

    def messages(self) -> list[tuple]:
        times = [datetime.fromisoformat(day) for day in DAYS[4:7]] + [
            datetime(2025, 1, 1, 1),
            datetime(2025, 1, 2),
        ]
        positions = [(offset, 0) for offset in range(-25, 500)] + [
            (BIG_ID + offset, 1) for offset in range(200)
        ]
        return [
            (*position, self.pick(times), self.payload())
            for position in positions
            if self.random.random() < 0.9
        ]

    def landing_files(self) -> list[tuple]:
        pick, files = self.pick, {}
        mixed_type_values = [None, 3, 4.5, "4.5", "NaN", "ask", True]
        for n in range(6):
            files[f"raw/order_raw/d/{n}.jsonl"] = pick(["\n", "\r\n"]).join(
                self.payload() or "" for _ in range(12)
            )
            files[f"raw/users/d/{n}.json"] = json.dumps(
                [self.user() for _ in range(n)], indent=pick([None, 2])
            )
            files[f"raw/products/v/s/{n}.json"] = json.dumps(
                [self.product(mixed_type_values) for _ in range(n)]
            )
        edge_case_texts = [
            "",
            " \n",
            "[{}]\n[{}]",
            '[{"user_id": 1}, 2]',
            '{"user_id": 5}',
            '[{"user_id": "1"',
        ]
        for n, text in enumerate(edge_case_texts):
            files[f"raw/users/odd/{n}.json"] = files[f"raw/products/v/odd/{n}.json"] = (
                text
            )
        files["raw/price_history/v/s/run.csv"] = (
            'timestamp,vendor,vendor_product_id,price\r\nt,v,1,"1,5"\r\n\r\nt, v ,,""\nt,v,1\nt,v,1,2,3\n'
            'timestamp,vendor,vendor_product_id,price\n#t,"say ""hi""",a\\b,5"\n,,,\n"open,v,1,2\nt,v,1,2'
        )
        unmatched_paths = [
            "raw/order_raw/d/0.jsonl.tmp",
            "raw/order_raw/d/e/0.jsonl",
            "raw/users/0.json",
            "x/raw/users/d/.json",
        ]
        files |= dict.fromkeys(unmatched_paths, "{}")
        return [
            (path, datetime(2026, 1, pick([1, 7, 8, 9])), text)
            for path, text in files.items()
        ]

    def _status(self) -> int | None:
        return self.pick([200, 200, 200, 200, 399, 400, None])

    def _search_body(self) -> str | None:
        pick = self.pick
        if self.random.random() < 0.25:
            return pick(
                [
                    *BAD_JSON,
                    '{"data": null}',
                    '{"data": {"id": 1}}',
                    '{"data": "[{}]"}',
                    '{"x": {"data": [{}]}}',
                ]
            )
        values = [None, 3, 4.5, "7", "ask", [1]]
        items = [
            {
                "id": pick([*IDS, "x", 77]),
                "name": pick(TITLES),
                "price": pick(values),
                "review_count": pick(values),
            }
            for _ in range(self.random.randrange(4))
        ]
        return json.dumps(
            {"paging": {"data": []}, "data": [*items, pick([1, None, "{}", [{}], {}])]}
        )

    def _price_body(self) -> str | None:
        if self.random.random() < 0.25:
            return self.pick([*BAD_JSON, '{"offers": [{"price": 1}]}'])
        return json.dumps(
            {
                "id": 5,
                "price": self.pick(
                    [None, 0, 12.5, "", ' a,"b"\\ ', "two\nlines", True]
                ),
            }
        )

    def _shop_product(self, key: int) -> tuple:
        pick = self.pick
        price = pick([None, Decimal("0.10"), Decimal("19.99")])
        currency = pick([None, "VND", "vnd"])
        return (
            key,
            pick(VENDORS),
            str(key),
            pick(TITLES),
            pick([None, "pots", "Pots"]),
            price,
            currency,
            pick(INGEST_TIMES),
        )

    def _cart_time(self) -> datetime | None:
        offset = timedelta(
            hours=self.pick([0, 1, 24, 168]), microseconds=self.pick([0, 0, 1])
        )
        return (
            None
            if self.random.random() < 0.05
            else datetime.fromisoformat(self.pick(DAYS[4:])) - offset
        )

    def _loaded(self, record: dict) -> dict:
        return loaded(
            record, self.pick(INGEST_TIMES), self.pick(["raw/a", "raw/A", "raw/b"])
        )

    def _with_repeats(self, records: list) -> list:
        with_duplicates = records + self.random.choices(records, k=len(records) // 4)
        self.random.shuffle(with_duplicates)
        return with_duplicates
