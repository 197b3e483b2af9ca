"""Generate a small export of edge-case rows for the tests. All data, including the corrupted text, is synthetic."""

import json
import math
import random
import unicodedata
from datetime import date, datetime, timedelta

from tests.rows import (
    Record,
    parse_datetime,
    make_bar,
    make_listing_row,
    make_fault,
    make_lineage_fields,
    manifest,
    make_feed_row,
    make_price_fields,
    make_run,
    parse_utc_datetime,
    weekdays,
)

# Covers symbols that differ only by case or leading zeros, symbols that need path escaping, and the empty string.
RANDOM_WALK_SYMBOLS = (
    "AAA",
    "aaa",
    "BBB",
    "CCC",
    "0007",
    "7",
    "A B",
    "A/B=%41",
    "ZIDX0",
    "",
)
INGEST_DATES = (
    "2025-06-10",
    "2025-06-16",
    "2025-06-17",
    "2025-06-23",
    "2025-06-27",
    "2025-06-30",
)
BAD_PRICES = (None, math.nan, math.inf, -math.inf, 0.0, -5.0)


def generate_edge_case_tables() -> dict[str, list[Record]]:
    rng = random.Random(1)
    history = _generate_price_history(rng)
    bronze_bars = _generate_bronze_bars(rng, history)
    timestamps_ns = (
        None,
        0,
        1999,
        -1,
        -1000,
        -1001,
        1704067200123456789,
        1741487400000000999,
        2**63 - 1,
        -(2**63),
    )
    basket_members = {
        "wide": [*RANDOM_WALK_SYMBOLS, "FLAT", "AAA", "NEVER"],
        "pair": ["BBB", "AAA"],
        "lone": ["RISE", "RISE", "VOID"],
    }
    return {
        "bronze_ohlcv": bronze_bars,
        "bronze_symbols": _generate_symbol_snapshots(rng),
        "legacy_ohlcv": [
            make_bar(symbol, None, "2025-05-02", time_ns=time_ns)
            for time_ns in timestamps_ns
            for symbol in ("0007", "7")
        ],
        "manifest_files": _generate_manifests(rng),
        "feed_bars": _generate_provider_feed(rng, history),
        "feed_listing": [
            {"symbol": symbol, "organ_name": name, "board": board}
            for symbol, name, board in [
                ("AAA", "New", "X"),
                ("AAA", None, None),
                (None, " ", ""),
                ("0007", "Bảy", "Y"),
            ]
        ],
        "ingest_runs": _runs(),
        "feed_faults": [
            make_fault(1, "AAA", True),
            make_fault(1, "NEVER", message=""),
            make_fault(2, "BBB", True, 'Rate limit\n"hết" hạn mức'),
            make_fault(2, "7"),
            make_fault(3, "CCC", True),
            make_fault(3, "RISE", True),
            make_fault(7, "ZIDX0", True),
            make_fault(99, "AAA"),
        ],
        "basket_members": [
            {"basket": basket, "pos": pos, "symbol": symbol}
            for basket, symbols in basket_members.items()
            for pos, symbol in enumerate(symbols, 1)
        ],
        "trade_ticks": _generate_ticks(rng),
        "metric_requests": [
            {"request_id": request_id, "json_text": text}
            for request_id, text in enumerate(_generate_metric_requests())
        ],
    }


def _generate_price_history(rng: random.Random) -> list[Record]:
    """Generate ground-truth bars: random walks with gaps, a flat series, a non-decreasing series and intraday bars."""
    days = weekdays("2023-12-01", "2024-03-15") + weekdays("2024-11-15", "2025-06-30")
    bars = []
    for symbol in (*RANDOM_WALK_SYMBOLS, "FLAT", "RISE"):
        close = 20.0
        times = [f"{day}T00:00" for day in days if rng.random() < 0.9]
        if symbol == "ZIDX0":
            # 2025-03-09T02:30 falls in a daylight saving gap in the test session's time zone.
            times = sorted(
                [
                    "2025-03-09T02:30",
                    *times,
                    *(f"{day}T23:59:59.999999" for day in days[::3]),
                ]
            )
        for time in times:
            close = round(
                close * {"FLAT": 1, "RISE": 1.002}.get(symbol, rng.uniform(0.95, 1.05)),
                1,
            )
            volume = rng.choice((0, 100, 100, 200, 300, 5000))
            bars.append(
                {
                    "symbol": symbol,
                    "time": parse_datetime(time),
                    **make_price_fields(close, high=close + 1, volume=volume),
                }
            )
    return bars


def _inject_errors_and_duplicates(rng: random.Random, row: Record) -> list[Record]:
    """Return the row in a list, occasionally with an invalid value or an exact or conflicting duplicate."""
    column = rng.choice(("time", "open", "high", "low", "close", "volume"))
    invalid_row = row | {
        column: rng.choice(
            {"time": (None,), "volume": (None, -100)}.get(column, BAD_PRICES)
        )
    }
    if row["symbol"] in ("BBB", "CCC"):
        invalid_row = row | {column: None}
    return rng.choices(
        (
            [row],
            [invalid_row],
            [row, row],
            [row, invalid_row],
            [invalid_row, invalid_row],
        ),
        (85, 5, 4, 4, 2),
    )[0]


def _generate_bronze_bars(rng: random.Random, history: list[Record]) -> list[Record]:
    rows = [
        make_bar("VOID", None),
        make_bar("VOID", None, "2025-06-24", None, volume=None),
        make_bar("ONE", "2025-06-24", "2025-06-25"),
    ]
    for symbol in dict.fromkeys(row["symbol"] for row in history):
        batches = [(make_lineage_fields("2025-06-07"), 600)]
        for day in (day for day in INGEST_DATES if rng.random() < 0.75):
            # Two batches in a partition may have the same ingest timestamp or differ by only a microsecond.
            for suffix in rng.sample(("0000000a", "0000000b"), rng.choice((1, 1, 2))):
                ingest_time = rng.choice(("08:00:00", "08:00:00.000001"))
                source = rng.choice(("FEEDA", "FEEDB", "feedc"))
                batches.append(
                    (
                        make_lineage_fields(day, ingest_time, source, suffix),
                        rng.choice((5, 5, 5, 40, 600)),
                    )
                )
        for lineage, lookback_days in batches:
            end = parse_datetime(lineage["ingest_date"])
            for row in history:
                if (
                    row["symbol"] == symbol
                    and end - timedelta(lookback_days) <= row["time"] <= end
                ):
                    rows += _inject_errors_and_duplicates(
                        rng, row | lineage | {"_symbol": symbol}
                    )
    rng.shuffle(rows)
    return rows


def _generate_provider_feed(rng: random.Random, history: list[Record]) -> list[Record]:
    rows = [
        make_feed_row("ZIDX0", f"2025-06-27T{hour:02d}:00", bar_interval="1H")
        for hour in range(24)
    ]
    for row in (row for row in history if rng.random() < 0.97):
        split_factor = 0.5 if row["symbol"] == "CCC" and row["time"].year < 2025 else 1
        rows += _inject_errors_and_duplicates(
            rng,
            make_feed_row(row["symbol"], None)
            | row
            | {"close": row["close"] * split_factor},
        )
    return rows


def _generate_symbol_snapshots(rng: random.Random) -> list[Record]:
    name = "Công ty Đất Việt"
    name_variants = (
        name,
        name.upper(),
        unicodedata.normalize("NFD", name),
        f" {name.replace(' ', chr(0xA0) * 2)}\t",
    )
    names_by_symbol = {
        "AAA": (*name_variants, None),
        " aaa": name_variants,
        "BBB": ("B", "B", None, ""),
        "0007": ("", " "),
        None: ("B",),
    }
    rows = [make_listing_row(None, "Nobody", "2025-06-11")]
    for day in INGEST_DATES:
        for symbol, names in names_by_symbol.items():
            rows += [
                make_listing_row(symbol, rng.choice(names), day)
                for _ in range(rng.choice((0, 1, 1, 1, 2)))
            ]
    # Build a chain of symbols in which each shares a company name with the previous one.
    for position, symbol_id in enumerate(rng.sample(range(12), 12)):
        rows += [
            make_listing_row(
                f"L{symbol_id}", f"Chain {position + offset}", INGEST_DATES[offset]
            )
            for offset in (0, 1)
        ]
    return rows


def _generate_manifests(rng: random.Random) -> list[Record]:
    def generate_item() -> Record:
        outcomes = (
            {"status": "ok", "rows": rng.choice((0, 4, 100))},
            {"status": "ok"},
            {"status": "skipped"},
            {
                "status": "error",
                "error": rng.choice(("RATE Limit hit", 'lỗi "mạng"\nline two', "")),
            },
            {"status": "error"},
            {},
        )
        return {
            "symbol": rng.choice((*RANDOM_WALK_SYMBOLS[:6], "NEVER", None))
        } | rng.choice(outcomes)

    files = []
    for day in INGEST_DATES:
        for file_index, suffix in enumerate(("0000000a", "0000000a", "0000000b")):
            lineage = make_lineage_fields(day, "08:00:00", suffix=suffix)
            items = [generate_item() for _ in range(rng.randrange(8))]
            files.append(
                manifest(
                    f"{day}-{file_index}",
                    items,
                    lineage["_ingested_at"],
                    batch_id=lineage["_batch_id"],
                )
            )
    row_limit_items = [
        {"symbol": "AAA", "status": "ok", "rows": 100},
        {"symbol": "LOST", "status": "error", "error": "gone"},
    ]
    valid_json = manifest("undated", row_limit_items)["json_text"]
    invalid_payloads = (
        "",
        " ",
        valid_json[:-2],
        valid_json + "x",
        valid_json + valid_json,
        f"[{valid_json}]",
        "null",
        "{}",
        '{"BATCH_ID": "x"}',
    )
    return [
        *files,
        manifest("undated", row_limit_items),
        manifest("no-items", None, "soon"),
        manifest(
            "no-params", row_limit_items, "2025-06-01T00:00:00+00:00", params=None
        ),
        manifest(
            "listing",
            [{"symbol": "__all__", "status": "ok", "rows": 100}],
            "2025-06-10",
            dataset="symbols",
        ),
        *(
            {"file_path": f"broken-{index}.json", "json_text": text}
            for index, text in enumerate(invalid_payloads)
        ),
    ]


def _runs() -> list[Record]:
    return [
        make_run(1, " aaa,\tBbb ,,AAA, 0007 ,never,a/b=%41,7,ccc,flat"),
        make_run(2, "CCC,AAA,BBB,7,A B", force_reload=True, sleep_seconds=1.5),
        make_run(
            3,
            "AAA,CCC,RISE,NEVER,BBB",
            "2025-07-01T00:00",
            start_date=date(2024, 1, 1),
            symbol_limit=4,
        ),
        make_run(4, " , ,", symbol_limit=0),
        make_run(
            5,
            "AAA,0007,RISE",
            force_reload=True,
            start_date=date(2025, 7, 5),
            symbol_limit=-1,
            source="FEEDB",
        ),
        make_run(
            6,
            "FLAT,ZIDX0",
            "2025-06-30T23:59:59.999999",
            force_reload=True,
            bar_interval="1H",
        ),
        make_run(7, "BBB,ZIDX0", "2025-07-01T03:00", bar_interval=" 15m\t"),
        *(
            make_run(run_id, "ONE", bar_interval=interval)
            for run_id, interval in enumerate(("", "0m", "7m", "1w", "3M", "m"), 8)
        ),
    ]


def _generate_ticks(rng: random.Random) -> list[Record]:
    start_times = (
        datetime(2025, 3, 9, 1, 45),
        datetime(2025, 6, 27, 23, 30),
        datetime(1969, 12, 31, 23, 30),
    )
    trades = [
        {
            "trade_id": trade_id,
            "symbol": rng.choice(("AAA", "aaa", "ZIDX0")),
            "time": rng.choice(start_times)
            + timedelta(minutes=5 * rng.randrange(12), microseconds=-rng.randrange(2)),
            "price": (
                rng.choice(BAD_PRICES)
                if rng.random() < 0.1
                else round(rng.uniform(9, 11), 2)
            ),
            "volume": rng.choice((None, 0, -1, *range(100, 1500, 100))),
            "received_at": parse_utc_datetime("2025-06-28T00:00"),
        }
        for trade_id in rng.sample(range(-300, 300), 400)
    ]
    return trades + rng.choices(trades, k=200)


def _generate_metric_requests() -> list[str | None]:
    payloads = [
        {"measures": ["Ohlcv.count", "Ohlcv.avgClose", "Ohlcv.count"]},
        {
            "measures": ["Ohlcv.maxClose", "Ohlcv.minClose", "Ohlcv.avgClose"],
            "dimensions": ["Ohlcv.symbol"],
        },
        {
            "measures": ["Ohlcv.totalVolume"],
            "dimensions": ["Ohlcv.time", "Ohlcv.close", "Ohlcv.time"],
        },
        {"dimensions": ["Ohlcv.close"]},
        {"measures": ["Symbols.count"], "dimensions": ["Symbols.organName"]},
        {"measures": ["Symbols.count"], "dimensions": None},
        {"measures": [], "dimensions": ["Symbols.symbol"]},
        {"measures": ["Symbols.count", "Ohlcv.count"]},
        {"measures": ["Ohlcv.close"]},
        {"dimensions": ["ohlcv.symbol"]},
        {},
        ["Ohlcv.count"],
    ]
    return [*map(json.dumps, payloads), '{"measures": ["Ohlcv.count"', "", None]
