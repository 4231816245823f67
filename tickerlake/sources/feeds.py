"""RSS polls to item rows.

Each landed poll is one XML document.  It is parsed in a Python worker with
the standard library's strict XML parser: a poll that is not well-formed
contributes no items (it is reported with ``readable = false``).  Entities
are decoded and CDATA unwrapped by the parser; text is stripped of white
space and empty text becomes NULL.  Everything after this step (ids, dates,
de-duplication) is Spark expressions; see ``operators.news``.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

FEED_ROW_SCHEMA = StructType([
    StructField("poll_id", LongType()),
    StructField("source", StringType()),
    StructField("polled_at", TimestampType()),
    StructField("readable", BooleanType()),
    StructField("item_pos", IntegerType()),
    StructField("title", StringType()),
    StructField("link", StringType()),
    StructField("guid", StringType()),
    StructField("pub_date", StringType()),
])


def _text(item: ET.Element, tag: str) -> str | None:
    el = item.find(tag)
    if el is None:
        return None
    s = "".join(el.itertext()).strip()
    return s or None


def poll_items(xml: str | None) -> list[tuple] | None:
    """(position, title, link, guid, pubDate) per item under channel, or
    None when the document is not well-formed XML.  The text is already
    decoded, so an encoding that the document declares does not matter."""
    try:
        root = ET.fromstring(xml or "")
    except (ET.ParseError, LookupError, ValueError):
        return None
    channels = [root] if root.tag == "channel" else root.findall("channel")
    items = []
    for ch in channels:
        for it in ch.findall("item"):
            items.append((len(items) + 1, _text(it, "title"), _text(it, "link"),
                          _text(it, "guid"), _text(it, "pubDate")))
    return items


def _rows_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in FEED_ROW_SCHEMA.fields]
    for pdf in batches:
        rows = []
        for poll_id, source, polled_at, xml in zip(pdf["poll_id"], pdf["source"],
                                                   pdf["polled_at"], pdf["xml"]):
            items = poll_items(xml)
            if items is None:
                rows.append((poll_id, source, polled_at, False, None, None, None, None, None))
            elif not items:
                rows.append((poll_id, source, polled_at, True, None, None, None, None, None))
            else:
                rows.extend((poll_id, source, polled_at, True, *it) for it in items)
        out = pd.DataFrame(rows, columns=cols)
        out["item_pos"] = out["item_pos"].astype("Int32")
        yield out


def feed_rows(polls: DataFrame) -> DataFrame:
    """One row per item of every poll, plus one marker row (item_pos NULL)
    for each unreadable or empty poll.  Works on batch and streaming frames."""
    return (polls.select("poll_id", "source", "polled_at", "xml")
            .mapInPandas(_rows_of_batches, FEED_ROW_SCHEMA))
