"""Small synthetic versions of the standard tables, filled with edge cases for the tests.

Codes differ only by case, padding or leading zeros, or contain non-BMP characters. Quantities are null,
infinite or on a rounding boundary. Scores often tie, and a third of the rows are skewed to one store.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MARKETS = ["IL"] * 6 + ["AL"] * 3 + ["AK", "WY", "il", "IL ", "", None]
STORES = [f"{number:07d}" for number in range(1, 15)] + [
    "",
    " 0000001",
    "0000001\n",
    "～",
    "\U0001f37a",
    "99",
]
PRODUCTS = [
    "1234",
    "001234",
    "1234 ",
    "100",
    "99",
    "a",
    "A",
    "",
    "x.y`z",
    "it's ${x}\\",
    "é",
    "\U0001f37a",
    "7",
    "8",
]
QUANTITIES = [
    1.0,
    2.0,
    2.0,
    3.5,
    8.0,
    12.25,
    9000.0,
    0.0,
    -0.0,
    -0.5,
    -1.0,
    -2.0,
    1 / 256,
    None,
    math.nan,
    math.inf,
]
DESCRIPTIONS = [
    "Añejo",
    "añejo",
    'Old "Cask", 12',
    "two\r\nlines",
    "two\nlines",
    "back\\slash\\",
    " padded ",
    None,
]
EXTRACT_HEADER = "mkt_cd|tdlinx_store_cd|master_pkg_sku_cd|l90_ty_qty"
CATALOG_HEADER = ["MASTER_SKU_CD", "MASTER_SKU_DSC", "MASTER_PKG_CD", "STOCK_TYPE_CD"]

_START = datetime(2025, 1, 1)
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us")
_VECTOR = pa.list_(pa.float32())
_MARKET = ("mkt_cd", _TEXT)
_STORE = ("tdlinx_store_cd", _TEXT)
_PRODUCT = ("master_pkg_sku_cd", _TEXT)
_TOTALS = [_STORE, _PRODUCT, ("l90_ty_qty", _NUMBER), ("l90_ly_qty", _NUMBER)]
_FIT = [("param_id", pa.int64()), ("repeat_no", pa.int64()), ("features", _VECTOR)]

SCHEMAS = {
    "depletions": [_MARKET, *_TOTALS],
    "home_depletions": _TOTALS,
    "depletion_lines": [
        ("line_id", pa.int64()),
        _MARKET,
        _STORE,
        _PRODUCT,
        ("qty", _NUMBER),
        ("delivered_at", _TIME),
        ("reported_at", _TIME),
    ],
    "store_requests": [
        ("request_id", pa.int64()),
        _MARKET,
        _STORE,
        ("top_n", pa.int32()),
        ("requested_at", _TIME),
    ],
    "extract_files": [("object_key", _TEXT), ("uploaded_at", _TIME), ("body", _TEXT)],
    "catalog_files": [("object_key", _TEXT), ("body", pa.binary())],
    "product_info": [(name.lower(), _TEXT) for name in CATALOG_HEADER],
    "store_factors": [_STORE, _MARKET, ("features", _VECTOR)],
    "product_factors": [_PRODUCT, _MARKET, ("features", _VECTOR)],
    "trial_store_factors": [_STORE, *_FIT],
    "trial_product_factors": [_PRODUCT, *_FIT],
}


def write_tables(folder: Path, rows_by_table: dict[str, list]) -> None:
    """Write every standard table; those without rows are written empty."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = _RandomDataGenerator(seed)
    model_dims = {("IL",): 3, ("AL",): 5, ("WY",): 2, ("GONE",): 2}
    fit_dims = {(0, 0): 2, (0, 1): 2, (0, 5): 3, (3, 2): 4, (7, 0): 2, (7, 1): 2}
    tables = {
        "depletions": [(rng.choice(MARKETS), *rng.totals()) for _ in range(500)]
        + [("VT", "0000001", "7", -3.0, 0.0), ("VT", "0000002", "8", 0.0, None)],
        "home_depletions": [rng.totals() for _ in range(200)]
        + [("idle", "unsold", -math.inf, 0.0)],
        "depletion_lines": rng.with_copies(
            [rng.line(line_id) for line_id in range(300)]
        ),
        "store_requests": rng.with_copies(
            [rng.request(request_id) for request_id in range(60)]
        ),
        "extract_files": rng.extract_files(),
        "catalog_files": [
            (key, rng.catalog_file()) for key in ("list 1.csv", "new/_list%202[a]+.csv")
        ],
        "product_info": rng.with_copies([rng.catalog_record() for _ in range(25)]),
        "store_factors": rng.vectors(
            STORES + ["9999999", "closed"], {**model_dims, ("AK",): 2}
        ),
        "product_factors": rng.vectors(
            PRODUCTS + ["delisted"], {**model_dims, ("il",): 2}
        ),
        "trial_store_factors": rng.vectors(
            STORES + ["9999999", "closed"], {**fit_dims, (0, 9): 2, (8, 0): 2}
        ),
        "trial_product_factors": rng.vectors(
            PRODUCTS + ["delisted"], {**fit_dims, (9, 0): 2}
        ),
    }
    write_tables(folder, tables)


class _RandomDataGenerator(random.Random):
    def store(self):
        return "9999999" if self.random() < 1 / 3 else self.choice([*STORES, None])

    def product(self):
        return self.choice([*PRODUCTS, None])

    def moment(self):
        return _START + timedelta(
            hours=12 * self.randrange(240), microseconds=self.choice([0, 0, -1])
        )

    def totals(self):
        return (
            self.store(),
            self.product(),
            self.choice(QUANTITIES),
            self.choice(QUANTITIES),
        )

    def line(self, line_id):
        delivered_at = self.choice(
            [None, _START, self.moment(), self.moment(), self.moment()]
        )
        return (
            line_id,
            self.choice(MARKETS),
            *self.totals()[:3],
            delivered_at,
            self.moment(),
        )

    def request(self, request_id):
        return (
            request_id,
            self.choice(MARKETS),
            self.store(),
            self.choice([None, -1, 0, 1, 3, 5, 2**31 - 1]),
            self.moment(),
        )

    def with_copies(self, rows):
        return rows + self.sample(rows, len(rows) // 5)

    def vectors(self, codes, dims_by_key):
        return [
            (code, *key, [scale * self.randint(-4, 4) / 8 for _ in range(dim)])
            for key, dim in dims_by_key.items()
            for code in codes
            if (scale := self.choice([1] * 8 + [0, None])) is not None
        ]

    def catalog_record(self):
        product = self.choice([*PRODUCTS[:10], "unsold", None])
        return (
            product,
            self.choice(DESCRIPTIONS),
            self.choice(["01", "1", None]),
            self.choice([*"SSDDsX", "S ", None]),
        )

    def catalog_file(self):
        buffer = io.StringIO()
        records = [
            (self.catalog_record() * 2)[: self.choice([4, 4, 4, 4, 3, 5])]
            for _ in range(14)
        ]
        for record in [CATALOG_HEADER, *records[:5], [], [], *records[5:]]:
            quoting = self.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            csv.writer(
                buffer, quoting=quoting, lineterminator=self.choice(["\n", "\r\n"])
            ).writerow(record)
        return buffer.getvalue().encode("latin-1")

    def extract_record(self):
        quantity = self.choice(
            [
                "1",
                "2.5",
                "-3",
                "0",
                "007",
                "NA",
                "",
                "12 cs",
                "1e3",
                " 5",
                "5.",
                "NaN",
                "٣",
            ]
        )
        fields = [
            self.choice(["IL", "IL", "AL", "NA", ""]),
            self.choice(STORES[:3]),
            self.choice(['"7', "7", "é"]),
        ]
        return "|".join([*fields, quantity, ""][: self.choice([4] * 8 + [1, 3, 5])])

    def extract_files(self):
        bodies = [
            newline.join(
                [
                    EXTRACT_HEADER,
                    *(self.extract_record() for _ in range(40)),
                    "",
                    EXTRACT_HEADER,
                    last_line,
                ]
            )
            for newline, last_line in [
                ("\n", ""),
                ("\r\n", ""),
                ("\n", "IL|1|2|3"),
                ("\r\n", "IL|1|2|4"),
            ]
        ]
        keys = [
            "in/a b.txt",
            "in/_a%20b+.txt",
            "in/.é:{c}*.txt",
            "/in//../d.txt",
            "copy.txt",
            "bare.txt",
            "empty.txt",
        ]
        day_offsets = [30, 30, 90, 0, 30, 5, 5]
        bodies += [bodies[0], EXTRACT_HEADER, ""]
        return [
            (key, _START + timedelta(offset), body)
            for key, offset, body in zip(keys, day_offsets, bodies)
        ]
