"""Generate small edge-case tables that satisfy only the constraints the schemas guarantee.

All data is synthetic, including the deliberately corrupted files. Values are drawn from small pools, so
ties, duplicate keys and incidental join matches between tables are frequent.
"""

import gzip
import itertools
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256
from random import Random

from tests.support.formats import (
    LISTING_TEXT_COLUMNS,
    FEED_PREFIXES,
    INVENTORY_QUANTITY_COLUMNS,
    INVENTORY_TEXT_COLUMNS,
)
from tillhouse import schemas

NOW = datetime(2026, 3, 16, 12)
LAST_WEEK = date(2026, 3, 8)

MARKETPLACE_NAMES = ["US", "US", "US", "CA", "CA", "us ", "É'=%20_x", "unlisted"]
# The last two sort differently by code point than in UTF-16.
ASINS = [
    "A1",
    "A2",
    "A3",
    "A4",
    "A5",
    "A6",
    "a1",
    " A1",
    "",
    "S1",
    "\uff21",
    "\U0001f381",
]
SKUS = [
    "S1",
    "S2",
    "S3",
    "S4",
    "S5",
    "S6",
    "S7",
    "s1",
    "S1 x",
    "A1",
    "\uff33",
    "\U0001f4e6",
]
REPORT_IDS = [f"R{n}" for n in range(8)]
WEEKS = [LAST_WEEK - timedelta(weeks=n) for n in (*range(14), 53, 54, 61)] + [
    date(2026, 2, 25),
    date(2024, 12, 29),
]
DAYS = [
    NOW.date() - timedelta(n)
    for n in (-1, 0, 1, 2, 5, 6, 9, 10, 11, 17, 18, 19, 24, 25)
]
TIMESTAMPS = [
    NOW - timedelta(minutes=n)
    for n in (-7, 0, 15, 16, 30.5, 720, 721, 1440, 1440.001, 12000, 200000)
]
COUNTS = [0, 0, 0, 1, 2, 3, 3, 4, 4, 5, 8, 40, -3, 2**31 - 1, -(2**31)]
TITLES = [
    "Steel pan, red",
    "steel PAN red 30 cm",
    "pan steel blue",
    "Wool rug",
    "wool rug \u212a",
    "",
    "—",
    "é" * 300,
]
VALUE_POOLS = {
    "marketplace": MARKETPLACE_NAMES,
    "sku": SKUS,
    **dict.fromkeys(["asin", "child_asin", "parent_asin"], ASINS),
    **dict.fromkeys(["title", "item_name", "error_message"], TITLES),
    "report_id": REPORT_IDS,
    "document_id": ["D1", "D1", "D2"],
    "product_id": range(1, 60),
    "start_date": WEEKS,
    "snapshot_date": DAYS,
    "valid_from": DAYS[::3],
    "status": ["Active", "Active", "active"],
    "raw_response": ['{"a": 1}'],
    "source_system": ["amazon_sp_api"] * 9 + ["other"],
    "report_type": [
        FEED_PREFIXES[feed].split("/")[1]
        for feed in ("sales", "sales", "inventory", "listings")
    ],
    "request_status": ["requested", "downloaded", "completed", "failed", "FAILED"],
    "string": ["x", "X", "x ", ""],
    "int": COUNTS,
    "timestamp": TIMESTAMPS,
    "decimal(6,2)": [
        Decimal(text)
        for text in ("0", "10.50", "30.50", "30.49", "100", "9999.99", "-9999.99")
    ],
    "decimal(10,2)": [
        Decimal(text) for text in ("0", "0.01", "4.35", "-2", "99999999.99")
    ],
    "decimal(14,2)": [
        Decimal(text)
        for text in ("0", "20", "21", "21", "59.97", "42", "-5", "999999999999.99")
    ],
}

# Serialized JSON values.
VALID_METRICS = [
    "0",
    "7",
    '"7"',
    "3.0",
    "2.5",
    "-2.5",
    "1.005",
    "1.00499999999999999999",
    "1e2",
    '"15E-1"',
    "null",
]
INVALID_METRICS = [
    '"n/a"',
    '""',
    '" 7"',
    '"+7"',
    '"07"',
    "true",
    "[1]",
    "{}",
    "1e400",
    "999999999999.995",
]
INVALID_DOCUMENTS = [
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    "{",
    "{}{}",
    "{},{}",
    "{}]",
    "{} x",
    "{'a': 1}",
    '{"a": NaN}',
]
INVALID_DOCUMENTS += ["\ufeff{}", '{"a": [1,]}', '{"a": 01}', '{"a": "\t"}']
INVALID_SALES_ELEMENTS = [
    "1",
    "[]",
    '"x"',
    '{"childAsin": 5}',
    '{"sku": {}}',
    '{"salesByAsin": [4]}',
    '{"trafficByAsin": ""}',
]
INVALID_CATALOG_ITEMS = [
    '{"summaries": "withheld"}',
    '{"summaries": [{}, {"brand": 5}]}',
    '{"attributes": []}',
]
INVALID_CATALOG_ITEMS += [
    '{"relationships": [{"childAsins": [1]}]}',
    '{"attributes": {"size": [{"value": true}]}}',
]
QUANTITY_CELLS = [
    "0",
    "3",
    "12",
    "+8",
    "-3",
    "007",
    " 5\u00a0",
    "",
    "N/A",
    "1.0",
    "1,000",
    "1_000",
    "\u0663",
    "\x015",
]
QUANTITY_CELLS += ["2147483647", "2147483648"]
NAME_CELLS = [
    "pan",
    ' 12" pan ',
    '"Big" pan',
    '"two\tparts"',
    '"two\r\nlines ""quoted"""',
    '""',
    "a\rb",
    "\x1cx\u3000",
]


class _TestDataGenerator(Random):
    def sometimes(self, probability: float = 0.15) -> bool:
        return self.random() < probability

    def row(self, spec, required: str, **overrides) -> dict:
        """Generate a random row for the table. Columns not listed in `required` are occasionally null."""
        row = {}
        for name, data_type in spec.columns.items():
            pool = VALUE_POOLS.get(name) or VALUE_POOLS.get(data_type)
            if (
                pool
                and name not in schemas.ARRIVAL_COLUMNS
                and (name in required.split() or not self.sometimes())
            ):
                row[name] = self.choice(pool)
        if "start_date" in row:
            row["end_date"] = row["start_date"] + timedelta(
                self.choice([6] * 10 + [0, 13])
            )
        return row | overrides

    def keyed_rows(
        self, spec, required: str, fraction: float, id_column: str = "id"
    ) -> list[dict]:
        keys = itertools.product(
            *(dict.fromkeys(VALUE_POOLS[name]) for name in spec.key)
        )
        sampled_keys = [
            dict(zip(spec.key, key)) for key in keys if self.sometimes(fraction)
        ]
        self.shuffle(sampled_keys)
        return [
            self.row(spec, required, **key, **{id_column: n})
            for n, key in enumerate(sampled_keys, 1)
        ]

    def delivered(self, content: bytes, gzip_probability: float = 0.5) -> bytes:
        if self.sometimes(0.06):
            content = content.replace(b"A", b"\xff\xed\xa0", 1)
        if not self.sometimes(gzip_probability):
            return content
        gzipped = gzip.compress(content[:9], mtime=0) + gzip.compress(
            content[9:], mtime=0
        )
        return (
            self.choice([gzipped[:-3], gzipped[:2], gzipped[:-8] + bytes(8)])
            if self.sometimes(0.1)
            else gzipped
        )

    def members(self, **fields: str) -> str:
        json_members = (
            f'"{name}": {"null" if self.sometimes(0.05) else text}'
            for name, text in fields.items()
        )
        return (
            "{"
            + ",\n".join(member for member in json_members if not self.sometimes(0.05))
            + "}"
        )

    def sales_element(self) -> str:
        def random_metric() -> str:
            return self.choice(
                INVALID_METRICS if self.sometimes(0.006) else VALID_METRICS
            )

        traffic_fields = (
            "sessions",
            "pageViews",
            "buyBoxPercentage",
            "unitSessionPercentage",
            "unknown",
        )
        return self.members(
            childAsin=json.dumps(self.choice(ASINS)),
            parentAsin=json.dumps(self.choice(ASINS)),
            sku=json.dumps(self.choice(SKUS), ensure_ascii=False),
            salesByAsin=self.members(
                unitsOrdered=random_metric(),
                orderedProductSales=self.members(
                    amount=random_metric(), currencyCode='"USD"'
                ),
            ),
            trafficByAsin=self.members(
                **{name: random_metric() for name in traffic_fields}
            ),
        )

    def sales(self, gzip_probability: float = 0.5) -> bytes:
        elements = [self.sales_element() for _ in range(self.randrange(8))]
        elements += (
            [self.choice([*INVALID_SALES_ELEMENTS, "null", "null", "{}"])]
            if self.sometimes()
            else []
        )
        report = self.members(
            salesAndTrafficByAsin=f"[{', '.join(elements)}]", error='"none"'
        )
        return self.delivered(
            (
                self.choice(INVALID_DOCUMENTS) if self.sometimes(0.1) else report
            ).encode(),
            gzip_probability,
        )

    def tsv(self, column_pools: dict[str, list[str]]) -> bytes:
        header = [
            name for name in column_pools if not self.sometimes(0.05)
        ] + self.sample([*column_pools, "SKU", "", "extra"], 1)
        if self.sometimes(0.3):
            self.shuffle(header)
        lines = [header]
        for _ in range(self.randrange(9)):
            record = [
                self.choice(column_pools.get(name, NAME_CELLS)) for name in header
            ] + ["surplus"]
            lines.append(
                record[: self.randrange(len(record) + 1)]
                if self.sometimes()
                else record[:-1]
            )
        text = self.choice(["\n", "\r\n"]).join(map("\t".join, lines))
        text = (
            self.choice(["", "", "\ufeff", "\n"])
            + text
            + self.choice(["", "\n", "\r\n\r\n", '\n"open\tend'])
        )
        return self.delivered(b"" if self.sometimes(0.05) else text.encode())

    def inventory(self) -> bytes:
        column_pools = dict.fromkeys(
            INVENTORY_TEXT_COLUMNS.values(), NAME_CELLS
        ) | dict.fromkeys(INVENTORY_QUANTITY_COLUMNS.values(), QUANTITY_CELLS)
        return self.tsv(
            column_pools | {"sku": [*SKUS, "", "\u00a0S1 ", "new"], "asin": ASINS}
        )

    def listings(self) -> bytes:
        column_pools = dict.fromkeys(LISTING_TEXT_COLUMNS.values(), NAME_CELLS) | {
            "asin1": ASINS[:4],
            "status": VALUE_POOLS["status"],
        }
        return self.tsv(column_pools | {"seller-sku": [*SKUS, " ", "\u2003S2", "new"]})

    def catalog(self) -> str:
        def random_array(make_element) -> str:
            return f"[{', '.join('null' if self.sometimes(0.05) else make_element() for _ in range(self.randrange(3)))}]"

        def random_string(pool) -> str:
            return json.dumps(self.choice(pool))

        def random_relationship() -> str:
            return self.members(
                type=random_string(["VARIATION_PARENT", "VARIATION"]),
                identifiers=self.members(asin=random_string(ASINS)),
                parentAsin=random_string([*ASINS, "elsewhere"]),
                childAsins=self.choice(["null", "null", "[]", '["A1", null]']),
            )

        if self.sometimes(0.25):
            return self.choice(
                INVALID_DOCUMENTS + INVALID_CATALOG_ITEMS * 3 + ["{}"] * 30
            )
        attributes = {
            name: random_array(lambda: self.members(value=random_string(TITLES)))
            for name in ("color", "size", "variationTheme")
        }
        return self.members(
            summaries=random_array(
                lambda: self.members(
                    itemName=random_string(TITLES), brand='" x"', productType='"PAN"'
                )
            ),
            relationships=random_array(random_relationship),
            attributes=self.members(**attributes),
        )

    def report_file(self, file_id: int) -> dict:
        feed = self.choice(["sales"] * 6 + ["inventory"] * 3 + ["listings", "Sales"])
        weeks = (
            [LAST_WEEK] * 30
            + WEEKS
            + [LAST_WEEK - timedelta(weeks=n) for n in range(20, 40)]
        )
        return self.row(
            schemas.REPORT_FILES,
            "marketplace report_id document_id",
            file_id=file_id,
            feed=feed,
            report_date=self.choice(
                weeks if feed == "sales" else [NOW.date()] * 10 + DAYS
            ),
            landed_at=self.choice(TIMESTAMPS[:4]),
            payload=getattr(self, feed.lower())(),
        )

    def archive_object(self) -> dict:
        feed = self.choice(["sales", "sales", *FEED_PREFIXES])
        marketplace = self.choice(MARKETPLACE_NAMES)
        day = self.choice(WEEKS if feed == "sales" else DAYS[:4])
        if feed == "catalog":
            key = f"{marketplace}/{self.choice(ASINS)}.json"
            payload = self.delivered(self.catalog().encode(), 0.03)
        elif feed == "sales":
            filename = f"amazon_sales_traffic_{self.choice([marketplace, 'AA', ''])}_{day}_{day + timedelta(6)}.json.gz"
            key = f"{marketplace}/{day:%Y/%m/%d}/{filename}"
            payload = self.sales(0.95)
        else:
            key = f"{marketplace}/{day:%Y/%m/%d}/{feed}_{marketplace}_{self.choice(REPORT_IDS)}.tsv"
            payload = getattr(self, feed)()
        key = FEED_PREFIXES[feed] + key
        if self.sometimes(0.35):
            mutations = [
                ("-0", "-"),
                ("/0", "/"),
                ("/2026", ""),
                ("/2026", "/old/2026"),
                ("-02-22", "-02-30"),
                (".gz", ""),
            ]
            mutations += [
                (f"/{marketplace}/", "//"),
                ("amazon/", "Amazon/"),
                ("2026", "0000"),
                (".", "\n."),
                ("_R", "_R_"),
            ]
            key = key.replace(*self.choice(mutations))
        return {
            "s3_key": key,
            "modified_at": self.choice(TIMESTAMPS[:5]),
            "payload": payload,
        }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _TestDataGenerator(seed)
    archive_objects = list(
        {
            obj["s3_key"]: obj
            for obj in (generator.archive_object() for _ in range(240))
        }.values()
    )
    events = []
    for seq in generator.sample(range(-5, 1000), 400):
        event = generator.row(
            schemas.JOB_EVENTS,
            "event_ts source_system report_type marketplace request_status",
            seq=seq,
        )
        obj = generator.choice(archive_objects)
        checksum = generator.choice([sha256(obj["payload"]).hexdigest(), "0", None])
        events.append(
            event
            | (
                {"s3_key": obj["s3_key"], "file_checksum": checksum}
                if generator.sometimes(0.4)
                else {}
            )
        )
    facts = [
        generator.row(schemas.FCT_SALES, "marketplace start_date") for _ in range(250)
    ]
    return {
        "marketplaces": [
            {"marketplace": marketplace, "seller_id": seller_id, "country": country}
            for marketplace, seller_id, country in [
                ("US", "one", "US"),
                ("CA", "one", "CA"),
                ("us ", "one", "US"),
                ("É'=%20_x", "two", "CA"),
                ("idle", "two", "MX"),
            ]
        ],
        "report_files": [
            generator.report_file(file_id)
            for file_id in generator.sample(range(-5, 1000), 220)
        ],
        "catalog_responses": [
            generator.row(
                schemas.CATALOG_RESPONSES,
                "marketplace asin fetched_at",
                response_id=n,
                payload=generator.catalog(),
            )
            for n in range(170)
        ],
        "archive_objects": archive_objects,
        "job_events": events,
        "stg_sales": [
            generator.row(
                schemas.STG_SALES,
                "loaded_at marketplace start_date",
                id=n,
                report_id=generator.choice(REPORT_IDS[:3]),
            )
            for n in range(1500)
        ],
        "stg_inventory": generator.keyed_rows(schemas.STG_INVENTORY, "loaded_at", 0.6),
        "stg_listings": generator.keyed_rows(
            schemas.STG_LISTINGS, "loaded_at updated_at", 0.8
        ),
        "dim_product": generator.keyed_rows(
            schemas.DIM_PRODUCT, "", 0.7, id_column="product_id"
        ),
        "identity_map": generator.keyed_rows(schemas.IDENTITY_MAP, "", 0.7),
        "fct_sales": facts + facts[:20],
        "fct_inventory": generator.keyed_rows(schemas.FCT_INVENTORY, "loaded_at", 0.3),
        "supply_terms": [
            generator.row(schemas.SUPPLY_TERMS, "marketplace sku valid_from", id=n)
            for n in range(300)
        ],
    }
