"""Index histories downloaded as CSV, one file (or folder) per series.

Each file has a header row with a date and a close column (``Date`` and
``Close`` by default, in any case).  Files without them, empty ones too, hold
no rows.  A date is the first ten characters read as yyyy-MM-dd; rows without
a date or a numeric close are dropped.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import ascii_number, date_prefix, ustrip
from tickerlake.schemas import stored_columns

# One field with the comma before it; quoted fields may hold commas.
_FIELD = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'


def _location(path: str) -> str:
    """A path or URI without doubled or trailing slashes."""
    scheme, authority, rest = re.fullmatch(r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?)?(.*)", path, re.S).groups()
    if not rest.startswith("/"):
        raise ValueError(f"not an absolute path or URI: {path}")
    return (f"{scheme}://{authority or ''}" if scheme else "") + posixpath.normpath(rest)


def _places(file: str) -> Iterator[str]:
    """A file's location and those of its folders, with and without the file system."""
    location = _location(file)
    rest = re.sub(r"^[^/:]+://[^/]*", "", location)
    system = location.removesuffix(rest)
    while rest != "/":
        yield system + rest
        yield rest
        rest = posixpath.dirname(rest)


def read_index_history_csv(spark: SparkSession, path: str, market: str, sector: str, source: str,
                           date_col: str = "Date", close_col: str = "Close") -> DataFrame:
    """One file as ``sector_indices`` rows with the given tags."""
    return read_index_histories_csv(spark, {sector: path}, {sector: (market, sector, source)}, date_col, close_col)


def read_index_histories_csv(spark: SparkSession, paths: dict[str, str], tags: dict[str, tuple[str, str, str]],
                             date_col: str = "Date", close_col: str = "Close") -> DataFrame:
    """Several files as ``sector_indices`` rows.

    ``paths`` names the file or folder of each series, as an absolute path or a
    URI, and ``tags`` its market, sector and source; series without tags are
    ignored.  Where a market and sector have several closes for one date, that
    of the greatest series, then of the greatest date text, is kept.

    All files are read in one scan, however many there are.  A row is its fields
    in order; each file's own header tells which are the date and the close.
    """
    wanted: dict[str, list[str]] = {}
    for series in paths.keys() & tags.keys():
        wanted.setdefault(_location(paths[series]), []).append(series)
    if not wanted:
        return spark.createDataFrame([], "date date, market string, sector string, index_value double, source string")
    lines = spark.read.option("recursiveFileLookup", True).text(list(wanted))
    fields = F.regexp_extract_all(F.ltrim(F.col("value"), F.lit("\ufeff")), F.lit(_FIELD), F.lit(1))
    rows = lines.select(F.col("_metadata.file_path").alias("file"), F.transform(fields, lambda x: F.btrim(x, F.lit('"'))).alias("cells"))
    names = F.transform("cells", F.lower)
    headers = rows.select("file", *[F.array_position(names, c.lower()).cast("int").alias(a)
                                    for a, c in (("date_at", date_col), ("close_at", close_col))])
    # One row to a file; rows of data do not hold both names.
    found = headers.where("date_at > 0 AND close_at > 0").distinct().collect()
    columns = [(h["file"], h["date_at"] - 1, h["close_at"] - 1, series, *tags[series])
               for h in found for place in _places(unquote(h["file"])) for series in wanted.get(place, [])]
    files = spark.createDataFrame(
        columns, "file string, date_at int, close_at int, series string, market string, sector string, source string")
    text = F.get("cells", F.col("date_at"))
    return (rows.join(F.broadcast(files), "file")
            .select("market", "sector", "source", "series", date_prefix(ustrip(text)).alias("date"), text.alias("date_text"),
                    ascii_number(ustrip(F.get("cells", F.col("close_at")))).alias("close"))
            .where("date IS NOT NULL AND close IS NOT NULL")
            .groupBy("date", "market", "sector")
            .agg(F.max(F.struct("series", "date_text", "close", "source")).alias("kept"))
            .select("date", "market", "sector", F.col("kept.close").alias("index_value"),
                    F.col("kept.source").alias("source")).select(*stored_columns("sector_indices")))
