"""Generator for a small synthetic dataset full of edge cases.

Values are sampled from short lists to produce duplicate keys, ties and join matches across tables. The data is skewed:
one fund, instrument, file and job each account for a large share of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fundloom.sources.tables import CASH_AMOUNT_COLUMNS, SCHEMAS

TEXT_VALUES = [
    None,
    "",
    " ",
    "NA",
    "null",
    "Acme",
    "acme",
    " edge ",
    'say "hi"',
    "a,b|c;d",
    "<b>&amp;</b>",
    "#1",
    "${0}",
]
TEXT_VALUES += [
    "back\\slash\\",
    "two\nlines",
    "cr\rinside",
    "crlf\r\n",
    "\n",
    '"',
    "Zürich",
    "￮",
    "😀",
    "tab\t",
]
FUND_CODES = [
    "F0",
    "F0",
    "F0",
    "F0",
    "F1",
    "F2",
    "F3",
    "F4",
    "F5",
    "F6",
    "F7",
    "f1",
    "",
    'F "8", ü',
]
INSTRUMENT_IDS = [1, 1, 1, 1, *range(2, 22), -5, 0, 2**62]
ISINS = [f"X{number}" for number in range(24)] + ["", "NA", "x1", " X1"]
DATES = [date(2024, 2, 29), date(2024, 3, 10), date(2024, 6, 28), date(2024, 7, 1)]
END_DATES = [
    None,
    date(2024, 6, 29),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2099, 12, 31),
    date(2099, 12, 31),
]
TIMES = ["17:00"] * 12 + ["12:00", "", None]
JOB_NAMES = ["a_prices", "a_prices", "a_regions", "b_fx.spot", ""]
MAX_DECIMAL = Decimal("9999999999999999.99")

# Raw field values as they appear in the feed files.
RAW_TEXTS = [
    "",
    '""',
    " ",
    "NA",
    "N/A",
    "-",
    '"-"',
    "nan",
    "R1",
    "R2",
    "r1",
    " R1",
    '"a,b"',
    '"say ""hi"""',
]
RAW_TEXTS += [
    '""""',
    "back\\",
    "<&>",
    "${1}",
    "😀",
    '" , "',
    '"' + 'long, ""text"" ' * 900 + '"',
]
RAW_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-02-29",
    "2023-02-29",
    "05-jAn-2024",
    "31-APR-2024",
    "2024-6-1",
    "N/A",
]
RAW_TIMESTAMPS += [
    "2024-06-01 25:00:00",
    " 2024-06-01",
    "2024-06-01T10:00:00",
    "05-January-2024",
    "1500-03-01",
    "",
]
VALID_NUMBERS = [
    "1",
    "-7",
    "007",
    "-0",
    "",
    "NaN",
    '"12"',
    "9223372036854775807",
    "-9223372036854775808",
]
INVALID_NUMBERS = [
    "1,5",
    "+1",
    " 1",
    "1e3",
    "1.",
    ".5",
    "NA",
    "١٢",
    "9223372036854775808",
    "Infinity",
]
AMOUNTS = [
    "1",
    "-2.5",
    "3.25",
    "0",
    "100",
    "999999999",
    "-999999999.99",
    "1.234",
    "+1",
    "",
    "NA",
    "1234567890123",
]


def write_books(folder: Path, *, empty: bool = False, seed: int = 7) -> str:
    """Write all tables as Parquet files. Requires an active Spark session."""
    generator = _TestDataGenerator(seed)
    for name, ddl in SCHEMAS.items():
        schema = DataType.fromDDL(ddl)
        rows = (
            []
            if empty
            else [
                dict(zip(schema.names, row, strict=True))
                for row in getattr(generator, name)()
            ]
        )
        generator.random.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


class _TestDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, *edge_cases):
        return (
            default if self.random.random() < 0.85 else self.pick(edge_cases or [None])
        )

    def money(self, *edge_cases):
        return self.mostly(
            Decimal(self.random.randint(-2000, 20000)) / 100,
            None,
            Decimal(0),
            *edge_cases,
        )

    def moment(self):
        day = self.pick(
            [
                datetime(2024, 3, 10),
                datetime(2024, 5, 31),
                datetime(2024, 6, 1),
                datetime(2024, 6, 28),
            ]
        )
        return day + timedelta(
            hours=self.pick([0, 2, 2.5, 15]), microseconds=self.pick([0, 0, 1, 999_999])
        )

    def day(self):
        edge_cases = [
            None,
            date(2022, 7, 12),
            date(2022, 7, 13),
            date(2024, 1, 1),
            date(2024, 7, 1),
            date(2024, 7, 2),
        ]
        return self.mostly(
            date(2022, 1, 1) + timedelta(days=self.random.randrange(920)),
            *edge_cases,
            *DATES,
        )

    def repeated(self, rows):
        return rows + self.random.sample(rows, len(rows) // 8)

    def positions(self):
        def make_position():
            return (
                self.mostly(
                    self.pick(FUND_CODES), "unknown", f"rare{self.random.randrange(30)}"
                ),
                self.pick(DATES),
                self.pick(TIMES),
                self.mostly("Y", "N", None, ""),
                self.mostly(self.pick(INSTRUMENT_IDS), None, 999),
                self.mostly(
                    "Acme", None, "", "CASH USD", "FINE CASHMERE", "cash", "😀", "￮"
                ),
                self.mostly("S", "CASH", None, "cash"),
                self.money(MAX_DECIMAL, -MAX_DECIMAL),
                self.money(),
                self.money(),
                self.mostly(Decimal(self.pick([5, 10, -5])), None, Decimal(0)),
                self.mostly(
                    Decimal(self.pick(["10", "10", "12", "12.01", "8", "7.99"])),
                    None,
                    Decimal(0),
                    MAX_DECIMAL,
                ),
                self.mostly(Decimal(1), None, Decimal("1.2345")),
                self.pick(["EXCL", "MKT", None]),
                self.money(),
                self.mostly(
                    "020100000", None, "005100000", "040", "000000000", "002", "01", ""
                ),
                self.mostly("030000000", None, "001000000", "010", ""),
                self.moment(),
            )

        return self.repeated([make_position() for _ in range(1500)])

    def cash_components(self):
        def make_amounts():
            values = [
                Decimal(self.random.randint(-9999, 9999)) / 100
                for _ in CASH_AMOUNT_COLUMNS
            ]
            values[self.random.randrange(len(values))] = self.mostly(
                Decimal(1), None, MAX_DECIMAL
            )
            return values

        keys = [
            (fund, day, self.pick(TIMES))
            for fund in sorted(set(FUND_CODES))
            for day in DATES
        ]
        return self.repeated([(*key, *make_amounts()) for key in self.repeated(keys)])

    def fund_transactions(self):
        def make_transaction(transaction_id):
            chain_id = self.mostly(self.random.randrange(500), None, 1)
            return (
                transaction_id,
                self.mostly(chain_id),
                chain_id,
                self.mostly(self.pick(FUND_CODES), None, "unknown"),
                self.mostly(self.pick(INSTRUMENT_IDS), None, 998),
                self.pick(["DV", "DV", "FD", "IN", "BUY", "SELL", "FEE", "dv", None]),
                self.mostly("OK", "VOID", "PEND", "void", None),
                *(self.day() for _ in range(4)),
                None,
                self.pick(TEXT_VALUES),
                self.pick(TEXT_VALUES),
                self.money(),
                self.money(),
                self.money(MAX_DECIMAL),
                self.money(),
                self.pick(["USD", "USD", "", None]),
                self.pick(TEXT_VALUES),
            )

        return [
            make_transaction(transaction_id)
            for transaction_id in [-(2**63), *range(-30, 2100, 3), 2**63 - 1]
        ]

    def funds(self):
        def make_array(make_element):
            return self.mostly(
                [self.mostly(make_element()) for _ in range(self.random.randrange(4))]
            )

        return [
            (
                code,
                self.pick(TEXT_VALUES),
                self.pick(["USD", 'q"', None]),
                self.mostly("ACTIVE", "active", None),
                self.mostly("F", "S", None),
                make_array(lambda: self.pick(["G1", "G2", ""])),
                make_array(lambda: (self.mostly("MAIN"), self.pick(TEXT_VALUES))),
                make_array(
                    lambda: (
                        self.mostly("A"),
                        self.mostly(self.pick(ISINS)),
                        self.pick(END_DATES),
                    )
                ),
            )
            for code in sorted(set(FUND_CODES))
        ]

    def investment_vehicles(self):
        iv_ids = sorted({*INSTRUMENT_IDS, *range(100, 160)} - {3})
        return [
            (
                iv_id,
                *(self.pick(TEXT_VALUES) for _ in range(3)),
                self.mostly("GBR", *TEXT_VALUES[:2], "\r"),
            )
            for iv_id in iv_ids
        ]

    def iv_synonym_lookups(self):
        def make_row(iv_id):
            sedol = self.pick(
                [
                    "0" * self.random.randrange(3) + str(self.random.randrange(60)),
                    "0000000",
                    None,
                ]
            )
            return (
                iv_id,
                sedol,
                self.mostly(self.pick(ISINS), *TEXT_VALUES),
                self.mostly(f"R{iv_id}", "X1", *TEXT_VALUES),
            )

        shuffled_ids = self.random.sample(range(200, 270), 70)
        chained_rows = [
            (iv_id, None, f"C{index // 2}", f"C{(index + 1) // 2}")
            for index, iv_id in enumerate(shuffled_ids)
        ]
        return self.repeated(
            [make_row(iv_id) for iv_id in INSTRUMENT_IDS[2:] if iv_id != 4]
            + chained_rows
        )

    def iv_class_members(self):
        def make_date_range():
            days = [
                day + timedelta(days=offset) for day in DATES for offset in (-1, 0, 1)
            ]
            return self.mostly(self.pick(days)), self.mostly(
                self.pick(days), None, date(9999, 12, 31)
            )

        sectors = ["Banks", "Oil", "Food", "", None]
        full_range_rows = [
            (iv_id, "SECTOR", self.pick(sectors), DATES[0], DATES[-1])
            for iv_id in INSTRUMENT_IDS[3:-6]
        ]
        random_range_rows = [
            (
                self.pick(INSTRUMENT_IDS),
                self.pick(["SECTOR", "OTHER"]),
                self.pick(sectors),
                *make_date_range(),
            )
            for _ in range(150)
        ]
        return self.repeated(full_range_rows + random_range_rows)

    def iv_synonyms(self):
        synonym_types = ["TICKER", "TICKER", "OTHER"]
        column_choices = ([*INSTRUMENT_IDS, 77], synonym_types, TEXT_VALUES, END_DATES)
        return self.repeated([tuple(map(self.pick, column_choices)) for _ in range(60)])

    def feed_paths(self, feed):
        timestamped_paths = [
            f"exchange/{app}/input/{app}_{feed}_2024-03-10-02-3{minute}-00-00000{minute}.csv"
            for app in "ab"
            for minute in range(3)
        ]
        nonstandard_templates = [
            "exchange/ü+ %41/input/c_{}_[x]*.txt",
            "x_{}_1",
            "d_{}_//a:b=c",
            "e/f/_{}_.csv",
        ]
        return timestamped_paths + [
            template.format(feed) for template in nonstandard_templates
        ]

    def feed_lines(self):
        def make_price_line(allow_invalid):
            numbers = VALID_NUMBERS + INVALID_NUMBERS * allow_invalid
            fields = [
                self.pick(ISINS),
                self.pick(RAW_TIMESTAMPS),
                self.pick([*numbers, "1.50"]),
                self.pick(numbers),
            ]
            return "|".join(
                [*fields, self.pick(["USD", '"a|b"', "NA"]), ""][
                    : self.mostly(5, 1, 3, 5 + allow_invalid)
                ]
            )

        def make_text_fields(num_fields):
            return ",".join(
                self.pick(RAW_TEXTS)
                for _ in range(self.mostly(num_fields, 1, num_fields + 1))
            )

        def make_dated_line(separator, *values):
            day = self.mostly(
                self.pick(DATES).isoformat(),
                "2024-6-28",
                "2024-02-30",
                "",
                "2024-06-28 ",
            )
            fields = [
                self.pick(FUND_CODES[:-1]),
                *(day if value is None else value for value in values),
            ]
            return separator.join(
                [*fields, self.pick([*AMOUNTS, "5", "10", "n/a"]), "x"][
                    : self.mostly(4, 3, 5)
                ]
            )

        custody_headers = ["FUND;ISIN;POSITION_DATE;QUANTITY", "ISIN;FUND"]
        fee_headers = [
            "FUND,FEE,CCY,BROKER",
            'CCY,"FEE",FEE,fund,FUND',
            "QUANTITY,,NOTE,TRADE_DATE,",
            "FUND",
        ]
        feed_factories = {
            "prices": (lambda: ["ISIN|PRICE_TIME|PRICE|VOLUME|CCY"], make_price_line),
            "regions": (
                lambda: ["RGN_CD,RGN_NAME,DESCRIPTION"],
                lambda _: make_text_fields(3),
            ),
            "idfix": (
                lambda: ["ISIN,SEDOL,RIC_CODE"],
                lambda _: f"{self.pick(ISINS[12:])},{make_text_fields(2)}",
            ),
            "custody": (
                lambda: ["Title", self.mostly("Date", ""), self.pick(custody_headers)],
                lambda _: make_dated_line(";", self.pick(ISINS), None),
            ),
            "cashmoves": (
                list,
                lambda _: make_dated_line(
                    ",", None, self.mostly("17:00", '"17:00"', "")
                ),
            ),
            "fees": (
                lambda: [self.pick(fee_headers)],
                lambda allow_invalid: f"{self.pick(FUND_CODES[:-1])},{self.pick(VALID_NUMBERS + ['1.5'] * allow_invalid)},{make_text_fields(2)}",
            ),
            "trades": (
                lambda: ["qty price "],
                lambda _: f"{self.pick(AMOUNTS)} {self.pick(AMOUNTS)} ",
            ),
        }
        rows = []
        for feed, (make_header, make_record) in feed_factories.items():
            for file_index, path in enumerate(self.feed_paths(feed)):
                num_records = 250 if file_index == 0 else self.pick([0, 1, 3, 20, 20])
                lines = make_header() + [
                    self.mostly(make_record(file_index % 2), "", " ")
                    for _ in range(num_records)
                ]
                line_no = 0 if file_index < 4 else self.pick([0, 0, 0, 1])
                for line in lines:
                    rows.append((path, line_no, line))
                    line_no += 1 if line_no < 3 else self.mostly(1, 2, 50_000)
        return rows

    def stored_files(self):
        feeds = ["prices", "regions", "idfix", "custody", "cashmoves"]
        paths = {
            path
            for feed in feeds
            for path in self.feed_paths(feed)
            if self.random.random() < 0.9
        }
        paths |= {
            f"exchange/a/archive/a_prices/input/a_prices_2024-{number}.csv"
            for number in range(200)
        }
        names = [
            "",
            "readme",
            ".csv",
            "_.csv",
            "a.b_c",
            "x_2024-1_2025-2.csv",
            "😀_2024-.csv",
            "￮_2024-.csv",
            "end.",
        ]
        names += ["a_2024-02-30-00-00-00-000000.csv", "a_2024-01-01-00-00-00-1.csv"]
        names += ["b_fx.spot_1.CSV", "a_regions_1.txt"]
        folders = [
            "exchange/a/input/",
            "exchange/b/archive/",
            "exchange/input/",
            "other/a_2024-/input/",
            "",
        ]
        paths |= {folder + name for folder in folders for name in names}
        contents = [
            None,
            b"",
            b"plain\r\n",
            "\ufeffü".encode(),
            "ü😀".encode("utf-16"),
            "ü😀".encode("utf-16-le"),
        ]
        contents += [
            b"\xfe\xff" + "ü".encode("utf-16-be"),
            b"\xff",
            b"\x00\xd8\xff\x00",
        ]
        contents += [b"\xff\xfe", b"\xff\xfe\xff\xfe"]
        return [(path, self.moment(), self.pick(contents)) for path in sorted(paths)]

    def api_responses(self):
        def make_record():
            fields = {
                "orderId": self.mostly(f"O{self.random.randrange(80)}", None, ""),
                "fund": self.mostly(self.pick(FUND_CODES)),
                "state": self.pick(["NEW", "FILLED", "FILLED"]),
                "quantity": self.mostly(
                    self.random.randrange(99),
                    "12",
                    1.5,
                    2.0,
                    True,
                    None,
                    [1],
                    -(2**63),
                    2**63,
                ),
                "note": self.pick(TEXT_VALUES),
                "security": self.mostly(
                    {"isin": self.pick(ISINS), "more": {"isin": "no"}},
                    None,
                    "text",
                    [],
                    {},
                ),
                "execution": self.mostly(
                    {
                        "price": self.pick([1, 0.1, 1e-7, 1e22, "1.5", "NaN", False]),
                        "broker": 1,
                    }
                ),
                "ORDERID": "other",
            }
            sampled_fields = [
                field for field in fields.items() if self.random.random() < 0.95
            ]
            return self.mostly(
                dict(self.random.sample(sampled_fields, len(sampled_fields))),
                None,
                3,
                "{}",
                [],
                {},
            )

        def make_body():
            data = [make_record() for _ in range(self.random.randrange(20))]
            json_options = {
                "ensure_ascii": self.pick([True, False]),
                "indent": self.pick([None, 1]),
            }
            return json.dumps({"data": data, "status": 1}, **json_options)

        valid_body = json.dumps({"data": [{"orderId": "lost", "fund": "F0"}]})
        bodies = self.repeated([make_body() for _ in range(40)])
        bodies += [
            None,
            "",
            "null",
            "<html>",
            "{}",
            '{"data":null}',
            '{"data":{}}',
            '{"data":"x"}',
            f"[{valid_body}]",
        ]
        bodies += [
            valid_body[:-1],
            valid_body + "}",
            valid_body + valid_body,
            valid_body + " x",
            valid_body.replace('"', "'"),
            valid_body.upper(),
        ]
        return [
            (response_id, self.moment(), body)
            for response_id, body in enumerate(bodies)
        ]

    def run_log(self):
        statuses = [
            "SUCCESS",
            "SUCCESS",
            "FAILURE",
            "FAILURE",
            "FAILURE",
            "PROCESSING",
            "failure",
        ]
        return [
            (
                run_id,
                self.pick(JOB_NAMES),
                self.pick(["load", "load", "extract", "<l&>"]),
                self.pick(["queue", "file"]),
                self.pick(statuses),
                self.pick(TEXT_VALUES),
                self.moment(),
            )
            for run_id in range(-5, 400)
        ]
