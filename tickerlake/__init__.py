"""tickerlake: a Spark-native market-data and stock-screening engine.

The library turns landed inputs (constituent pages, listed-issue and
sector-weight sheets, bar deliveries, JSON oil series, index histories and
RSS polls) into clean keyed tables, then derives technical indicators,
oil-shock sector sensitivity, headline sentiment and BUY / SELL / HOLD
scores.  Every operator takes and returns Spark DataFrames; I/O lives in
``sources`` (reading landed tables) and ``operators.tables`` (keyed stored
tables).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
