"""One registry of table layouts: landed inputs and stored tables.

Inputs are always read with these explicit schemas, and stored tables keep
their column order and key columns here.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Landed inputs.
LANDED = {
    "price_bars": "load_id bigint, ticker string, bar_time string, open double, "
                  "high double, low double, close double, volume double, fetched_at timestamp",
    "index_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "issue_sheet": "row_id bigint, sheet_id bigint, as_of date, row_pos bigint, cells array<string>",
    "weight_sheet": "row_id bigint, sheet_id bigint, as_of date, row_pos bigint, cells array<string>",
    "series_payloads": "payload_id bigint, series_id string, fetched_at timestamp, body string",
    "index_bars": "series string, bar_date string, open double, high double, low double, "
                  "close double, volume double",
    "feed_polls": "poll_id bigint, source string, feed_url string, polled_at timestamp, xml string",
    "company_polls": "poll_id bigint, source string, feed_url string, polled_at timestamp, xml string",
    "company_names": "ticker string, name string",
    "lexicon": "token string, kind string, valence double",
    "shock_events": "event string, start_date date, end_date date",
    "sector_map": "market string, sector string, index_sector string",
    "index_catalog": "series string, market string, sector string, source string",
}

# Stored tables: (columns, key columns).
STORED = {
    "universe": ("ticker string, market string, name string, sector string, index_name string",
                 ["ticker"]),
    "raw_prices": ("ticker string, market string, date date, open double, high double, "
                   "low double, close double, volume bigint", ["ticker", "date"]),
    "raw_oil_prices": ("date date, wti double, brent double", ["date"]),
    "sector_indices": ("date date, market string, sector string, index_value double, "
                       "source string", ["market", "sector", "date"]),
    "indicators": ("ticker string, date date, ma5 double, ma20 double, ma50 double, "
                   "ma200 double, rsi14 double, macd double, macd_signal double, "
                   "bb_upper double, bb_lower double, volume_ratio double", ["ticker", "date"]),
    "indicator_states": ("ticker string, date date, bars bigint, history bigint, window_start date, first_close double, "
                         "gain double, loss double, fast double, slow double, signal double", ["ticker"]),
    "sector_sensitivity": ("market string, sector string, event string, correlation double, "
                           "beta double", ["market", "sector", "event"]),
    "scores": ("ticker string, date date, technical_score double, sentiment_score double, "
               "final_score double, signal string", ["ticker", "date"]),
    "news_events": ("id string, published timestamp, source string, title string, "
                    "sentiment double, keywords array<string>", ["id"]),
}

# How tables of daily rows are cut into parts, from their keys alone: a market
# and a year, like JP-2024.
PARTS = dict.fromkeys(["raw_prices", "indicators", "scores"],
                      "concat_ws('-', if(endswith(ticker, '.T'), 'JP', 'US'), year(date))")

# Further columns of stored tables, not shown to readers: of several copies of a
# row the one with the smallest values came first.
COPY_ORDER = {"news_events": "polled_at timestamp, poll_id bigint, item_pos int"}


def landed_schema(name: str) -> StructType:
    return StructType.fromDDL(LANDED[name])


def stored_schema(name: str) -> StructType:
    return StructType.fromDDL(STORED[name][0])


def stored_keys(name: str) -> list[str]:
    return list(STORED[name][1])


def stored_columns(name: str) -> list[str]:
    return [f.name for f in stored_schema(name).fields]
