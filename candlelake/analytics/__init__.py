"""Price and volume analytics over Silver bars.

All analyses start from ``daily.aggregate_daily_closes``, which returns one row per symbol and day. Per-symbol window
partitions in this package are therefore bounded by the number of days, regardless of the number of bars.
"""
