"""A fake market data client and a fake clock. Both persist their state to files so that tests can inspect it."""

import json
import os
import sys
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pandas as pd

from candlelake.sources.live import Clock, QuotaExceeded


@dataclass(frozen=True)
class FileClock(Clock):
    """A fake clock that advances instantly on ``sleep`` and keeps its state across task retries."""

    path: Path

    def now(self) -> float:
        return (
            sum(map(float, self.path.read_text().split()))
            if self.path.exists()
            else 0.0
        )

    def sleep(self, seconds: float) -> None:
        with self.path.open("a") as sleep_log:
            sleep_log.write(f"{seconds}\n")


@dataclass(frozen=True)
class ScriptedClient:
    """A fake client that returns two bars. Special symbols trigger failures or empty or malformed responses."""

    path: Path

    def calls(self) -> list[dict]:
        return (
            [json.loads(line) for line in self.path.read_text().splitlines()]
            if self.path.exists()
            else []
        )

    def bars(
        self, symbol: str, start: date, end: date, interval: str, count: int
    ) -> pd.DataFrame | list[dict]:
        with self.path.open("a") as call_log:
            call_log.write(
                json.dumps({"symbol": symbol, "interval": interval, "count": count})
                + "\n"
            )
        match symbol:
            case "UNKNOWN":
                raise KeyError("no such symbol")
            case "QUOTA":
                raise QuotaExceeded("rate limit")
            case "EXIT":
                sys.exit("rate limit")
            case "CRASH":
                os._exit(1)
            case "EMPTY":
                return []
            case "GARBLED":
                return [{"time": start, "close": "n/a"}]
        times = [pd.Timestamp(start) + pd.Timedelta(1999, "ns"), pd.Timestamp(end)]
        return pd.DataFrame(
            {
                "time": times,
                "open": 9,
                "high": 12,
                "low": 8,
                "close": 10,
                "volume": 100,
                "venue": "X",
            }
        )

    def listing(self) -> list[dict]:
        return [{"symbol": "A", "organ_name": "Công ty A", "board": 1}, {"symbol": "B"}]
