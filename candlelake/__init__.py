"""Candlelake: a stock-market lakehouse that runs as one Spark application."""

from candlelake.datasets import OHLCV, SYMBOLS, Dataset
from candlelake.errors import UsageError
from candlelake.lake import Lake

__all__ = ["OHLCV", "SYMBOLS", "Dataset", "Lake", "UsageError"]
