"""Small test tables with nulls, duplicates, ties, boundary dates and malformed files.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from itertools import count

from fundloom.operators.market import DIVIDEND_AMOUNTS, DIVIDEND_DATES
from fundloom.operators.valuation import FEES
from tests.support import day, parse_utc_timestamp, make_landed_file

FUNDS = [f"F{i}" for i in range(10)]
PORTFOLIOS = ["P0", "P1", "P2", "P3"]
TRANCHES = [f"T{i}" for i in range(12)]
STOCKS = [f"S{i:02d}" for i in range(12)]
CONTRACTS = ["IF2412", "IC2501", "IH2412", "CU2501", "IFX1"]
INDUSTRIES = ["IND01", "IND02", "IND03", "IND04"]
STRATEGIES = ["alpha", "fixed_income", "cta", "Alpha", "other"]
FIRMS = ["Acme", "ACME", "Acme ", "A*me", "Émile GROWTH", "泰和", None]

UNKNOWN_DATES = [None, day("1900-01-01"), day("1899-12-30")]
BAD_NUMBERS = [
    "",
    "--",
    "NaN",
    "1.02d",
    "Infinity",
    "１.5",
    "1e",
    "1e999",
    "\t1",
    "0x10",
    ".",
]
UNUSUAL_NUMBERS = [" 1.5 ", "+.5", "2.", "-1E-2", "0"]
BAD_DATES = [
    "",
    "n/a",
    "2024-02-30",
    "1900-01-01",
    "202412011",
    "2024-12-011",
    "24-12-01",
    "2024--1-2",
]
DATE_FORMATS = [
    "{:%Y-%m-%d}",
    "{:%Y%m%d}",
    " {0.year}/{0.month}/{0.day} ",
    "{:%Y年%m月%d日}",
    "{:%Y-%m-%dT00:00}",
]
BAD_BODIES = [
    "",
    "<h1>Bad gateway</h1>",
    '{"error": "quota"}',
    '{"a": null}',
    '{"a": {"b": 1}}',
    "[]",
    "null",
    "{}",
]


def days_between(start: str, end: str) -> list[date]:
    return [
        day(start) + timedelta(offset)
        for offset in range((day(end) - day(start)).days + 1)
    ]


class EdgeCaseTableBuilder(random.Random):
    """Generate all input tables from a single random seed."""

    def build(self) -> dict[str, list]:
        table_names = (
            "funds fund_navs nav_feed tranches holdings strategy_mix schemes positions securities "
            "security_daily index_daily landed_files valuation_requests"
        )
        weekdays = [
            dt for dt in days_between("2024-10-01", "2024-12-31") if dt.weekday() < 5
        ]
        self.trading_days = self.some(weekdays, 0.92)
        return {name: list(getattr(self, name)()) for name in table_names.split()}

    def some(self, values, share: float) -> list:
        return [value for value in values if self.random() < share]

    def mostly(self, default, *edge_cases, share: float = 0.85):
        return default if self.random() < share else self.choice(edge_cases or [None])

    def recent_day(self) -> date:
        return self.choice(days_between("2024-10-25", "2025-01-03"))

    def funds(self):
        maturities = [*UNKNOWN_DATES, day("2025-01-01"), day("2025-01-02")]
        for code in FUNDS[1:] + PORTFOLIOS[:3] + ["T3", "growth-1"]:
            yield (
                code,
                self.choice([f"GrOwTh {code}", "100% value", None]),
                self.choice([f"alias {code}", None]),
                self.mostly(self.choice(STRATEGIES)),
                self.choice(FIRMS),
                self.choice([None, None, 3, 7]),
                self.choice([None, 0, 1, 4]),
                self.choice([None, 1]),
                self.choice([None, True, False]),
                self.mostly(self.recent_day(), *UNKNOWN_DATES, share=0.6),
                self.choice(maturities),
                self.mostly(self.choices(["ann", "Ann", "bo"], k=self.randrange(4))),
            )

    def fund_navs(self):
        year_end_dates = days_between("2022-12-29", "2023-01-03") + days_between(
            "2023-12-28", "2024-01-04"
        )
        dates = year_end_dates + days_between("2024-09-15", "2025-01-05")
        for code in FUNDS[:-1] + PORTFOLIOS[1:] + ["T1", "growth-1"]:
            nav = self.choice([1, 1, 100, 10_000])
            volatility = self.mostly(0.02, 0)
            for nav_date in self.some(dates, self.choice([0.01, 0.3, 0.8, 0.9, 1])):
                nav *= 1 + self.choice([0, volatility, volatility]) * self.gauss()
                nav /= 100 if nav > 50 and self.random() < 0.1 else 1
                rounded_nav = round(nav, 4)
                yield (
                    code,
                    nav_date,
                    *(
                        self.mostly(rounded_nav, None, 0.0, -1.0, share=0.94)
                        for _ in "ab"
                    ),
                    self.mostly(2),
                )

    def nav_feed(self):
        for _ in range(200):
            request_date = self.choice(days_between("2024-12-27", "2025-01-02"))
            yield (
                self.choice([*FUNDS[::2], "F9", "NEW1"]),
                request_date,
                self.mostly(
                    request_date - timedelta(self.randrange(2)), *UNKNOWN_DATES
                ),
                self.choice([None, 1.0, 1.1]),
                self.choice([None, 1.0, 1.2]),
                parse_utc_timestamp(f"2025-01-01 0{self.randrange(2)}:00"),
            )
        for i, nav_date in enumerate(days_between("2024-10-01", "2024-12-10")):
            for code in FUNDS[i % 2 :: 2]:
                nav = None if i % 7 == 0 else 1 + i / 100
                yield code, nav_date, nav_date, nav, 1.1, parse_utc_timestamp(
                    "2025-01-01"
                )

    def tranches(self):
        for code in TRANCHES + PORTFOLIOS[1:] + ["F2"] + self.some(["CASH"], 0.5):
            entries = [
                {
                    "entry_date": entry_date,
                    "shares": self.choice([None, 0.0, 800.0]),
                    "cash": self.choice([None, 50.0]),
                    "other_fee": self.choice([None, 2.0]),
                }
                for entry_date in self.sample(
                    days_between("2024-10-20", "2025-01-02"), self.randrange(5)
                )
            ]
            yield (
                code,
                self.mostly(
                    self.choice(FUNDS) if code in (*TRANCHES, "CASH") else code,
                    share=0.9,
                ),
                self.mostly(f"name {code}"),
                self.mostly(
                    self.choice(days_between("2024-10-01", "2024-11-30")),
                    None,
                    day("2025-01-02"),
                ),
                self.mostly(None, self.recent_day(), share=0.7),
                self.choice([None, 0, 360, 365]),
                self.mostly(1000.0),
                self.mostly(1000.0, None, 0.0),
                *(
                    term
                    for _ in FEES
                    for term in (self.mostly(0.01), self.choice([None, 0, 1, 2]))
                ),
                self.mostly(entries),
            )

    def holdings(self):
        row_ids = count()
        for portfolio in [*PORTFOLIOS, None]:
            for holding_date in [
                None,
                *(self.recent_day() for _ in range(self.randint(1, 6))),
            ]:
                for code in self.choices(
                    [*TRANCHES, "CASH", "F2", "P1", "lost", None], k=self.randint(1, 9)
                ):
                    yield (
                        next(row_ids),
                        portfolio,
                        holding_date,
                        code,
                        self.choice([None, 0.0, 100.0, 250.0]),
                    )

    def strategy_mix(self):
        for code in self.some(FUNDS + PORTFOLIOS, 0.7):
            for as_of_date in sorted({self.recent_day() for _ in range(4)}):
                for strategy in self.some(STRATEGIES, 0.4):
                    yield code, as_of_date, strategy, self.choice(
                        [None, 0.0, 30.0, 55.0]
                    )

    def schemes(self):
        for scheme_id in range(30):
            members = [
                {
                    "fund_id": code,
                    "amount": self.mostly(self.uniform(1, 9), None, 0.0, -1.0),
                }
                for code in self.sample(FUNDS, self.randrange(5))
            ]
            yield (
                scheme_id,
                f"scheme {scheme_id}",
                parse_utc_timestamp("2024-12-01"),
                None,
                self.choice([None, day("2023-06-01"), self.recent_day()]),
                self.choice([None, day("2024-12-27"), self.recent_day()]),
                self.mostly(members) if scheme_id < 8 else None,
                self.request_text(self.fund_request()),
                self.request_text(
                    {
                        "strategies": self.choices(
                            [*STRATEGIES, "unheard"], k=self.randrange(5)
                        )
                    }
                ),
            )

    def fund_request(self) -> dict:
        funds = [
            {
                "fund": code,
                "strategies": [
                    {"strategy": name, "percent": 50}
                    for name in self.choices(STRATEGIES[:3], k=2)
                ],
            }
            for code in self.mostly(self.sample(FUNDS, 3), [], ["F1", "F1"], ["F3"])
        ]
        strategies = sorted(
            {
                allocation["strategy"]
                for fund in funds
                for allocation in fund["strategies"]
            }
        )
        operators = ["largerorequal", "smallerorequal"]
        constraints = [
            {
                "strategy": name,
                "percent": self.choice([10, 33.5, 50]),
                "operator": self.mostly(self.choice(operators), "equal", share=0.96),
            }
            for name in self.mostly(
                strategies, strategies[1:], strategies + strategies[:1]
            )
        ]
        return {"funds": funds, "strategies": constraints}

    def request_text(self, request: dict) -> str | None:
        text = json.dumps(
            {
                "expectations": {"volatility": 0, "cvar": self.mostly(0.1, 0.0)},
                **request,
                "note": [1],
            }
        )
        malformed_texts = [
            text[:-1],
            text + "x",
            text.replace("50", '"50"', 1),
            text.replace('"cta"', "7", 1),
            text.replace('"alpha"', "null", 1),
            text.replace('"cvar"', '"CVAR"'),
            text.replace('"', "'"),
            f"[{text}]",
        ]
        return self.mostly(text, None, *malformed_texts, share=0.7)

    def positions(self):
        row_ids = count()
        for code in FUNDS[:6]:
            for position_date in self.some(
                days_between("2024-11-20", "2024-12-20"), 0.8
            ):
                for sec_id in self.choices(
                    [*STOCKS, *CONTRACTS, "unlisted"], k=self.randint(1, 7)
                ):
                    sec_type = self.mostly(int(sec_id in CONTRACTS), None, 0, 1, 2)
                    weight = round(self.uniform(0.05, 0.4), 3) * (
                        -1 if sec_type == 1 else 1
                    )
                    values = [
                        self.mostly(
                            round(abs(weight) * self.uniform(900, 1100), 2), None, 0.0
                        )
                        for _ in "ab"
                    ]
                    yield (
                        next(row_ids),
                        code,
                        position_date,
                        sec_id,
                        sec_type,
                        *values,
                        self.mostly(weight, None, 0.0, 0.002, 0.001),
                    )

    def securities(self):
        security_types = dict.fromkeys([*STOCKS[1:], "S98"], "stock") | dict.fromkeys(
            [*CONTRACTS, "AG1", "AG2"], "future"
        )
        for code, security_type in security_types.items():
            list_date = self.choice(
                [
                    *UNKNOWN_DATES,
                    day("2001-01-01"),
                    self.recent_day(),
                    *days_between("2024-09-28", "2024-10-01"),
                ]
            )
            yield (
                code,
                security_type,
                self.mostly(f"name {code}"),
                list_date,
                self.choice([*UNKNOWN_DATES, self.recent_day(), day("2024-12-28")]),
            )

    def security_daily(self):
        security_types = (
            dict.fromkeys(STOCKS, "stock")
            | dict.fromkeys(CONTRACTS[1:], "future")
            | {"Z1": "structured"}
        )
        for code, security_type in security_types.items():
            price = 10.0
            populated_from = self.choice(
                [day("2024-01-01"), self.recent_day(), day("2026-01-01")]
            )
            for trade_date in self.some(self.trading_days[: -self.randint(1, 9)], 0.97):
                price = round(price * (1 + self.mostly(0.02, 0) * self.gauss()), 2)
                scores = {
                    name: self.mostly(self.uniform(0, 100))
                    for name in ("momentum", "reversal", "size")
                }
                yield (
                    code,
                    trade_date,
                    security_type,
                    self.mostly(price, None, 0.0, share=0.995),
                    100.0,
                    self.mostly(self.uniform(0, 3), share=0.995),
                    (
                        12.0
                        if trade_date.day % 5 == 0
                        else self.mostly(self.uniform(-5, 40))
                    ),
                    self.mostly(self.uniform(1e6, 1e9), None, 0.0, share=0.95),
                    self.mostly(7.0) if trade_date >= populated_from else None,
                    self.mostly(self.choice(INDUSTRIES), None, "IND99", "LARGE"),
                    self.mostly(scores),
                    None,
                    None,
                    self.mostly(
                        self.recent_day(), None, day("2030-01-01"), day("1899-12-30")
                    ),
                )

    def index_daily(self):
        for code in ["LARGE", "MID", "MEGA", "BOND", *INDUSTRIES]:
            for trade_date in self.some(
                self.trading_days[: self.choice([None, -1, -4])], 0.9
            ):
                weights = [
                    {"industry": self.mostly(name), "weight": self.mostly(0.25)}
                    for name in self.choices(INDUSTRIES, k=4)
                ]
                close = self.mostly(self.uniform(99, 101), None, 0.0, share=0.95)
                yield code, trade_date, close, self.mostly(
                    0.01 * self.gauss()
                ), 1.0, self.mostly(weights)

    def number_text(self) -> str:
        return self.mostly(
            f"{self.uniform(1, 2):.3f}", *BAD_NUMBERS, *UNUSUAL_NUMBERS, share=0.7
        )

    def date_text(self, dt: date | None = None) -> str:
        dt = dt or self.choice(days_between("2024-11-25", "2024-12-08"))
        return self.mostly(self.choice(DATE_FORMATS).format(dt), *BAD_DATES)

    def nav_cells(self, width: int = 3) -> list[str]:
        return [self.date_text(), *(self.number_text() for _ in range(width))][
            : self.mostly(self.randint(2, width + 1), 1)
        ]

    def csv_text(self, header: list[str]) -> str:
        def format_line(cells: list[str]) -> str:
            return ",".join(
                self.mostly(
                    cell, f'"{cell}"', f'"{cell}"', f'"{cell}', f'"a ""b"", {cell}"'
                )
                for cell in cells
            )

        lines = [
            self.mostly(format_line(self.nav_cells(len(header))), "", "  ", ",,")
            for _ in range(self.randrange(9))
        ]
        line_ending = self.choice(["\n", "\r\n"])
        return (
            self.mostly("", "\ufeff")
            + line_ending.join([format_line(header), *lines])
            + self.choice(["", line_ending])
        )

    def json_text(self, value) -> str:
        text = json.dumps(
            value, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return self.mostly(
            text,
            text[:-1],
            text + "}",
            text.replace("null", "0"),
            self.choice(BAD_BODIES),
        )

    def reply(self, labels, **generators) -> str:
        convert_case = self.choice([str.upper, str.lower])
        return self.json_text(
            {
                label: {
                    convert_case(name): self.mostly(generators[name]())
                    for name in self.some(generators, 0.9)
                }
                for label in labels
            }
        )

    def score_line(self) -> str:
        midnight_ms = 1_734_883_200_000
        document = {
            "CODE": self.mostly(self.choice(STOCKS[:3]), None, 5),
            "DATETIME": self.mostly(
                midnight_ms + self.choice([-1, 0, 1_999, 86_400_000]),
                None,
                str(midnight_ms),
                float(midnight_ms),
            ),
            "INDUSTRY": self.mostly("IND01", None, 1, {"a": 1}),
            **{
                name: self.mostly(round(self.uniform(0, 99), 1), 7, "7", "NaN", [1])
                for name in ("MOMENTUM", "REVERSAL", "SIZE")
            },
        }
        text = json.dumps(document)
        return self.mostly(text, text[:-1], text + " x", f"[{text}]", "")

    def file_contents(self):
        fund_codes = [*FUNDS[:4], "NEW1", "NEW2", '新"3']
        stocks = [*STOCKS, "S98", "S99"]
        contracts = [*CONTRACTS, "AG1", "AG2", "IH2506", "GOLD", "9X"]
        info_fields = {
            "name": lambda: self.choice([" a ", "名"]),
            "list_date": self.date_text,
            "end_date": lambda: self.date_text(self.recent_day()),
        }

        def make_numeric_fields(field_names: str) -> dict:
            return dict.fromkeys(field_names.split(), self.number_text)

        def make_bars_response(field_names: str) -> str:
            dates = self.some(
                days_between("2024-09-26", "2024-10-05")
                + days_between("2024-12-18", "2025-01-02"),
                0.6,
            )
            return self.reply(
                [self.date_text(dt) for dt in dates], **make_numeric_fields(field_names)
            )

        def make_list_response(universe: list[str]) -> str:
            return self.reply(range(8), code=lambda: self.choice(universe))

        for _ in range(6):
            yield "statement", self.choice(fund_codes), self.csv_text(
                ["date", "nav", "nav_acc"]
            )
            yield "retraction", self.choice(FUNDS), "withdrawn"
            yield (
                "stock_bars",
                self.choice(stocks),
                make_bars_response(
                    "close volume turnover pe_ttm float_cap ev_to_ebitda"
                ),
            )
            yield "stock_ratios", self.choice(stocks), make_bars_response(
                "ev_to_ebitda"
            )
            yield "contract_bars", self.choice(contracts), make_bars_response(
                "close settle volume oi"
            )
            yield "sector_list", self.choice(["A", "B"]), make_list_response(stocks)
        for _ in range(2):
            yield (
                "wide",
                None,
                self.csv_text(
                    [
                        "date",
                        *self.choices([*fund_codes, " F1 ", ""], k=self.randrange(5)),
                    ]
                ),
            )
            yield "index_bars", self.choice(
                ["LARGE", "MID", "FRESH"]
            ), make_bars_response("close turnover")
        sheets = {
            name: [self.mostly(self.nav_cells(), [], [None]) for _ in range(6)]
            for name in self.some([*TRANCHES, "Notes"], 0.5)
        }
        yield "workbook", "P1", self.json_text(sheets)
        yield "score_documents", None, "\n".join(self.score_line() for _ in range(15))
        yield "fund_list", self.choice(STRATEGIES), make_list_response(fund_codes)
        yield "stock_list", None, make_list_response(stocks)
        yield (
            "fund_info",
            None,
            self.reply(
                self.some(fund_codes, 0.6),
                name=info_fields["name"],
                manager=lambda: self.choice(FIRMS),
                inception_date=self.date_text,
                maturity_date=self.date_text,
            ),
        )
        yield "stock_info", None, self.reply(self.some(stocks, 0.2), **info_fields)
        yield (
            "contract_info",
            None,
            self.reply(
                self.some(contracts, 0.6),
                tick=lambda: self.choice([" 0.2 points", ".5元", "about 2", "-1", "5"]),
                **info_fields,
            ),
        )
        yield (
            "calendar",
            None,
            self.reply(
                range(6),
                date=lambda: self.date_text(
                    self.choice(
                        [self.recent_day(), day("2025-11-07"), day("2025-11-08")]
                    )
                ),
            ),
        )
        yield (
            "dividends",
            None,
            self.reply(
                stocks,
                **make_numeric_fields(" ".join(DIVIDEND_AMOUNTS)),
                **dict.fromkeys(
                    DIVIDEND_DATES, lambda: self.mostly(None, self.date_text())
                ),
            ),
        )
        yield (
            "quotes",
            None,
            self.reply(
                self.some(stocks, 0.2),
                **make_numeric_fields("pre_close price volume amount"),
            ),
        )
        yield (
            "fallback_quotes",
            None,
            self.reply(
                self.some(stocks, 0.2),
                **make_numeric_fields("pre_close price volume amount"),
            ),
        )

    def landed_files(self):
        contents = [content for _ in range(4) for content in self.file_contents()]
        self.shuffle(contents)
        write_modes = [
            None,
            "replace_insert",
            "replace_insert",
            "delete_insert",
            "remove_insert",
            "append",
        ]
        for file_id, (kind, subject, body) in enumerate(contents):
            yield make_landed_file(
                file_id,
                kind,
                body,
                self.mostly(subject),
                write_mode=self.choice(write_modes),
                business_date=self.mostly(self.recent_day()),
                landed_at=parse_utc_timestamp("2024-12-31 23:00")
                + timedelta(hours=file_id * 7 % 4),
            )

    def valuation_requests(self):
        for request_id in range(60):
            yield (
                request_id,
                parse_utc_timestamp("2024-12-01"),
                self.mostly(self.choice([*PORTFOLIOS, "P1", "P1"]), "p1", "T1", None),
                self.mostly(self.recent_day(), day("2024-01-01"), None),
                self.choice([None, None, 0.0, 900.0]),
                self.choice([None, None, -5.0]),
                self.choice([None, 3.0]),
            )
