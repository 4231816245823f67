"""News items, oil-market keywords and headline sentiment.

* ``feed_items``: one row per item id (SHA-256 of source and the first present
  of guid, link, title); the earliest copy by (polled_at, poll_id, position)
  wins whole.  The choice is a ``min`` aggregation keyed by id, so an item
  repeated in thousands of polls collapses map-side.
* ``news_keywords``: whole-word, case-insensitive keyword matches.
* ``headline_sentiment``: a lexicon score with five rule-based adjustments
  (capitals, boosters, negation, "but", exclamation marks), normalised to
  (-1, 1) as s / sqrt(s^2 + 15).  Tokens are exploded and joined once to the
  lexicon (broadcast behind a size check), regrouped per headline, and the
  neighbour rules are evaluated with higher-order array functions, all in
  the JVM.
* ``daily_sentiment`` / ``sentiment_asof``: market-wide daily means and their
  as-of attachment to bars without look-ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.joins import sized_broadcast
from tickerlake.session import materialize
from tickerlake.sources.feeds import feed_rows

DEFAULT_KEYWORDS = ("iran", "hormuz", "sanctions", "oil", "opec", "trump")
NEWS_EVENT_COLUMNS = ["id", "published", "source", "title", "sentiment", "keywords"]
# Where a copy of an item stands among all polls; the earliest copy counts.
COPY_ORDER = ["polled_at", "poll_id", "item_pos"]
FEED_ITEM_COLUMNS = ["id", "published", "source", "title", "link", "guid", "first_polled_at"]

# Rule constants of the sentiment score: capitals boost, negation factor,
# weights before and after "but", exclamation boost and its cap, and the
# normalisation constant.
CAPS_BOOST = 0.733
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST, EXCLAMATION_CAP = 0.292, 4
NORMALISER = 15.0

# Time-zone names accepted in RFC 822 dates, as offsets in minutes.
ZONE_MINUTES = {"GMT": 0, "UT": 0, "UTC": 0, "Z": 0, "EST": -300, "EDT": -240, "CST": -360,
                "CDT": -300, "MST": -420, "MDT": -360, "PST": -480, "PDT": -420}
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_RFC822 = (r"^(?:[A-Za-z]{3},\s*)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4}|[0-9]{2})\s+"
           r"([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}(?:\.[0-9]+)?))?\s*([A-Za-z]+|[+-][0-9]{4})$")
_ISO8601 = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})"
            r"(?::([0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:?[0-9]{2})$")


def _offset_minutes(zone: Column) -> Column:
    named = F.lit(None).cast("int")
    for name, minutes in ZONE_MINUTES.items():
        named = F.when(F.upper(zone) == name, F.lit(minutes)).otherwise(named)
    digits = F.regexp_replace(zone, ":", "")
    numeric = (F.when(digits.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
               * (F.substring(digits, 2, 2).cast("int") * 60 + F.substring(digits, 4, 2).cast("int")))
    return F.when(zone.rlike(r"^[+-][0-9]{2}:?[0-9]{2}$"), numeric).otherwise(named)


def _utc(y, mo, d, h, mi, s, zone) -> Column:
    # Two-digit years are those of 1950 to 2049.
    y = y.cast("int") + F.when(F.length(y) > 2, 0).when(y.cast("int") < 50, 2000).otherwise(1900)
    seconds = F.coalesce(s, F.lit("0"))
    fraction = F.coalesce(F.nullif(F.regexp_extract(seconds, r"(\.[0-9]+)$", 1), F.lit("")), F.lit("0")).cast("decimal(7,6)")
    local = F.try_to_timestamp(
        F.format_string("%04d-%02d-%02d %02d:%02d:%02d", y, mo.cast("int"), d.cast("int"),
                        h.cast("int"), mi.cast("int"), F.regexp_extract(seconds, "^[0-9]+", 0).cast("int")),
        F.lit("yyyy-MM-dd HH:mm:ss"))
    off = _offset_minutes(zone)
    return F.when(local.isNotNull() & off.isNotNull(),
                  F.timestamp_seconds(F.unix_seconds(local) - off.cast("long") * 60 + fraction))


def parse_pub_date(text: Column) -> Column:
    """RFC 822 (weekday optional; GMT, UT, Z, +hhmm, US zones) or ISO 8601
    with Z or an offset, as a UTC timestamp; anything else gives NULL."""
    # As an array function the long expression stays out of generated code.
    return F.get(F.transform(F.array(F.trim(text)), _parsed_date), F.lit(0))


def _parsed_date(t: Column) -> Column:
    def r(i):
        return F.regexp_extract(t, _RFC822, i)

    def iso(i):
        return F.regexp_extract(t, _ISO8601, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(r(2)))
    rfc = F.when(t.rlike(_RFC822) & (month > 0),
                 _utc(r(3), month, r(1), r(4), r(5), F.nullif(r(6), F.lit("")), r(7)))
    isots = F.when(t.rlike(_ISO8601),
                   _utc(iso(1), iso(2), iso(3), iso(4), iso(5), F.nullif(iso(6), F.lit("")), iso(7)))
    return F.coalesce(rfc, isots)


def item_copies(rows: DataFrame) -> DataFrame:
    """Item rows of readable polls with their key and id (copies kept)."""
    items = rows.where(F.col("item_pos").isNotNull())
    key = F.coalesce("guid", "link", "title")
    return items.select("*", key.alias("key"),
                        F.when(key.isNotNull(),
                               F.sha2(F.concat(F.col("source"), F.lit("|"), key), 256)).alias("id"))


def earliest_copies(copies: DataFrame) -> DataFrame:
    """One row per id: the earliest copy wins whole."""
    first = (copies.where(F.col("id").isNotNull())
             .groupBy("id")
             .agg(F.min(F.struct("polled_at", "poll_id", "item_pos", "source", "title", "link",
                                 "guid", "pub_date")).alias("c")))
    return first.select("id", parse_pub_date(F.col("c.pub_date")).alias("published"),
                        F.col("c.source").alias("source"), F.col("c.title").alias("title"),
                        F.col("c.link").alias("link"), F.col("c.guid").alias("guid"),
                        F.col("c.polled_at").alias("first_polled_at"), *[F.col(f"c.{c}").alias(c) for c in COPY_ORDER])


def placed_items(polls: DataFrame) -> DataFrame:
    """Feed items with the place of their copy among all polls."""
    return earliest_copies(item_copies(feed_rows(polls)))


def feed_items(polls: DataFrame) -> DataFrame:
    return placed_items(polls).select(*FEED_ITEM_COLUMNS)


def keyword_matches(title: Column, keywords=DEFAULT_KEYWORDS) -> Column:
    """Sorted distinct lower-case keywords that equal a word of the title
    (words are maximal runs of Unicode letters and digits)."""
    words = F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{N}]+"), 0)
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    return F.array_sort(F.array_distinct(F.array_intersect(words, wanted)))


def news_keywords(items: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Items whose title has a keyword; the place of their copy is kept if they have one."""
    placed = [c for c in COPY_ORDER if c in items.columns]
    kw = items.select("id", "published", "source", "title", *placed,
                      F.coalesce(keyword_matches(F.col("title"), keywords),
                                 F.array().cast("array<string>")).alias("keywords"))
    return kw.where(F.size("keywords") > 0)


def token_rows(news: DataFrame) -> DataFrame:
    tokens = F.filter(F.split(F.col("title"), r"(?U)\s+"), lambda t: t != "")
    return news.select("*", F.posexplode_outer(tokens).alias("pos", "tok")).select(
        "*", F.regexp_replace(F.lower("tok"), r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$", "").alias("lk"))


def score_tokens(arr: Column, title: Column) -> Column:
    has_lower = title != F.upper(title)
    n_excl = F.least(F.length(title) - F.length(F.regexp_replace(title, "!", "")),
                     F.lit(EXCLAMATION_CAP))
    but_at = F.array_position(F.transform(arr, lambda x: x["lk"]), "but") - 1  # 0-based, -1 if none

    def value(x, i):
        v0 = x["valence"]
        caps = (x["tok"] == F.upper(x["tok"])) & (x["tok"] != F.lower(x["tok"])) & has_lower
        v1 = F.when(caps, v0 + F.signum(v0) * CAPS_BOOST).otherwise(v0)
        prev = F.get(arr, i - 1)
        boosted = (i >= 1) & (prev["kind"] == "booster")
        v2 = F.when(boosted, v1 + F.signum(v1) * prev["valence"]).otherwise(v1)
        start = F.greatest(i - 2, F.lit(1))
        negated = F.exists(F.slice(arr, start, i + 1 - start), lambda y: y["kind"] == "negation")
        v3 = F.when(negated, v2 * NEGATION_FACTOR).otherwise(v2)
        v4 = (F.when((but_at >= 0) & (i < but_at), v3 * BEFORE_BUT)
              .when((but_at >= 0) & (i > but_at), v3 * AFTER_BUT).otherwise(v3))
        return F.when(x["kind"] == "word", v4).otherwise(F.lit(0.0))

    s = F.aggregate(F.transform(arr, value), F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    s2 = F.when(s != 0, s + F.signum(s) * EXCLAMATION_BOOST * n_excl).otherwise(s)
    return s2 / F.sqrt(s2 * s2 + F.lit(NORMALISER))


def headline_sentiment(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``sentiment`` in [-1, 1] to keyword-matched items (one per id)."""
    lex = sized_broadcast(lexicon.select(F.col("token").alias("lk"), "kind", "valence"))
    toks = token_rows(news).join(lex, "lk", "left")
    placed = [c for c in COPY_ORDER if c in news.columns]
    per_item = (toks.groupBy("id", "published", "source", "title", "keywords", *placed)
                .agg(F.array_sort(F.collect_list(F.struct("pos", "tok", "lk", "kind", "valence")))
                     .alias("arr")))
    return per_item.select("id", "published", "source", "title",
                           score_tokens(F.col("arr"), F.col("title")).alias("sentiment"), "keywords", *placed)


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Mean sentiment per UTC day of publication (a one-day tumbling window)."""
    return (scored.where(F.col("published").isNotNull())
            .groupBy(F.to_date("published").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("items"),
                 F.avg("sentiment").alias("mean_sentiment")))


def keyword_daily_counts(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("published").isNotNull())
            .select(F.to_date("published").alias("day"), F.explode("keywords").alias("keyword"),
                    "id", "sentiment")
            .groupBy("day", "keyword")
            .agg(F.count_distinct("id").cast("bigint").alias("items"),
                 F.avg("sentiment").alias("mean_sentiment")))


def sentiment_by_bar_date(daily: DataFrame, max_age: int = 3) -> DataFrame:
    """For every calendar date a bar could have: the latest news day strictly
    before it and at most ``max_age`` days old, with that day's mean.

    One row per served date, so its size is bounded by the calendar span
    times ``max_age``, independent of the number of tickers.
    """
    served = daily.select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", max_age))).alias("date"),
        F.struct(F.col("day").alias("news_day"), "mean_sentiment").alias("s"))
    best = served.groupBy("date").agg(F.max("s").alias("s"))
    return best.select("date", F.col("s.news_day").alias("news_day"),
                       F.col("s.mean_sentiment").alias("sentiment_score"))


def sentiment_asof(bars: DataFrame, daily: DataFrame, max_age: int = 3) -> DataFrame:
    """Each bar with the market sentiment of its latest earlier news day."""
    by_date = sized_broadcast(sentiment_by_bar_date(daily, max_age), derived=True)
    return bars.select("ticker", "date").join(by_date, "date", "left").select(
        "ticker", "date", "news_day", "sentiment_score")


def feed_quality_report(polls: DataFrame) -> DataFrame:
    """Per source: polls, unreadable polls, item copies, keyless items, ids,
    repeated copies, ids without a readable date and ids whose copies carry
    more than one title."""
    # The XML parse is the expensive step; it runs once and feeds all counts.
    rows = materialize(feed_rows(polls))
    copies = item_copies(rows)
    per_poll = (rows.groupBy("source", "poll_id")
                .agg(F.bool_or(~F.col("readable")).alias("bad")))
    poll_stats = per_poll.groupBy("source").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if("bad").alias("bad_polls"))
    copy_stats = copies.groupBy("source").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(F.col("key").isNull()).alias("no_key"))
    per_id = (copies.where(F.col("id").isNotNull())
              .groupBy("source", "id")
              .agg(F.count_distinct("title").alias("titles"),
                   F.min(F.struct("polled_at", "poll_id", "item_pos", "pub_date")).alias("c")))
    id_stats = per_id.groupBy("source").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(parse_pub_date(F.col("c.pub_date")).isNull()).alias("null_published"),
        F.count_if(F.col("titles") >= 2).alias("corrected"))
    out = poll_stats.join(copy_stats, "source", "left").join(id_stats, "source", "left")
    z = F.lit(0)

    def n(c):
        return F.coalesce(F.col(c), z).cast("bigint")

    return out.select("source", n("polls").alias("polls"), n("bad_polls").alias("bad_polls"),
                      n("copies").alias("copies"), n("no_key").alias("no_key"), n("ids").alias("ids"),
                      (n("copies") - n("no_key") - n("ids")).alias("repeated_copies"),
                      n("null_published").alias("null_published"), n("corrected").alias("corrected"))


def name_words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def ticker_mentions(items: DataFrame, names: DataFrame, tickers: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Items whose title names a company, with the title's sentiment.

    A name counts where all its words stand side by side in the title.  Names
    meet titles on their first word, so the work grows with the matches and
    not with names times titles.  One row per item and ticker.
    """
    padded = lambda words: F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    known = (names.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
             .select("ticker", name_words(F.col("name")).alias("words")).where(F.size("words") > 0)
             .select("ticker", F.get("words", F.lit(0)).alias("word"), padded(F.col("words")).alias("name_text")).distinct())
    titles = items.where(F.col("title").isNotNull()).select("id", name_words(F.col("title")).alias("words"))
    mentions = (titles.select("id", padded(F.col("words")).alias("title_text"),
                              F.explode(F.array_distinct("words")).alias("word"))
                .join(known, "word").where(F.contains("title_text", "name_text"))
                .select("id", "ticker").distinct())
    named = items.join(mentions, "id", "left_semi").select(
        "id", "published", "source", "title", F.array().cast("array<string>").alias("keywords"))
    return (headline_sentiment(named, lexicon).join(mentions, "id")
            .select("id", "ticker", "published", "source", "title", "sentiment"))
