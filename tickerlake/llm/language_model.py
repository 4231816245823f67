"""Scoring texts with an interpolated bigram model of the whole corpus.

A word's probability mixes its share after the word before it, its share of
all words, and a uniform share for the unknown.  How much each counts depends
on how often the word before was seen: contexts are bucketed by frequency, and
expectation-maximisation finds each bucket's weights on documents whose counts
were held out (deleted interpolation).

Counts stay distributed.  Tasks send every token to where its word pair is
counted, packed into sorted and compressed integers; there the token's
probability is worked out, and only sums per document travel on.  The most
frequent words are numbered in a broadcast table of bounded size, and their
tokens are spread by word pair, so that no word overloads a task.  Pairs with a
large share of all tokens are spread too; their counts are summed up apart and
given to every task.  The counts of all rarer words are joined to the tasks that
meet them, so every word is a context with bigrams of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import stored
from tickerlake.session import ensure_checkpoint_dir

# Words in the broadcast table; a few more than 20 bits number them.
FREQUENT_WORDS = 1 << 20
_BITS = 21
_RARE = (1 << _BITS) - 1
# Tokens that a task packs together (about 100 MB of working arrays).
PACKED_TOKENS = 1_000_000
# Tokens that a task counts together (about 30 MB of working arrays).
COUNTED_TOKENS = 1 << 18
# Bytes of text whose tokens one task counts, and the fewest tasks.  A document has
# partial sums in every task, so their number must not follow other settings.
TASK_BYTES, LEAST_TASKS = 64 << 20, 24
# Occurrences of a word pair in such a portion below which it is never spread.
SPREAD_FROM = 16
# The part of a text, besides the held-out one, that weights are learned on.
FOLDS, HELD_OUT, WEIGHT_FOLD, UNKNOWN_FOLD = 7, 2, 3, 7
EM_ROUNDS = 60
# Stands for the end of a text; no word holds a space.
_END = xxhash.xxh64_intdigest(b" ")


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of some texts, and how many each text has."""
    found, sizes = [], []
    for text in texts:
        words = (text or b"").lower().split()
        found.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        found.append(np.array([_END], np.uint64))
        sizes.append(len(words) + 1)
    return np.concatenate(found) if found else np.empty(0, np.uint64), np.array(sizes, np.int64)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens, text sizes and document keys, a bounded number at a time."""
    words, sizes, keys, n = [], [], [], 0
    for batch in batches:
        for i in range(0, len(batch), 500):
            part = batch.slice(i, 500)
            w, s = _tokens(part.column("text").to_pylist())
            words.append(w), sizes.append(s), keys.append(part.column("key").to_numpy())
            n += len(w)
            # A text's place in its portion has to fit into _BITS.
            if n >= PACKED_TOKENS or 500 * (len(keys) + 1) > 1 << _BITS:
                yield np.concatenate(words), np.concatenate(sizes), np.concatenate(keys)
                words, sizes, keys, n = [], [], [], 0
    if keys:
        yield np.concatenate(words), np.concatenate(sizes), np.concatenate(keys)


def _fold(keys: np.ndarray) -> np.ndarray:
    return keys & 7


def _learned(keys: np.ndarray) -> np.ndarray:
    return (_fold(keys) != HELD_OUT) & (_fold(keys) != UNKNOWN_FOLD)


def _pair_hash(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    return _mixed(words) ^ before


def _frequent_pairs(words: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with more tokens of a portion than half a task should get, and how many."""
    pair = _pair_hash(words, np.roll(words, 1))
    least = max(SPREAD_FROM, len(words) // (2 * tasks))
    # Few pairs pass a rough count by a part of the hash, so few are sorted.
    rough = (pair & np.uint64(0xFFFFF)).astype(np.int64)
    found, n = np.unique(pair[np.bincount(rough)[rough] >= least], return_counts=True)
    return found[n >= least], n[n >= least]


def word_counts(texts: DataFrame, tasks: int) -> DataFrame:
    """``word`` (its hash), ``n`` in all training texts, ``n_kept`` without the weight fold.

    Rows with ``is_pair`` are word pairs that may be too frequent for one of ``tasks``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, sizes, keys in _portions(batches):
            owner = np.repeat(keys, sizes)
            learned = _learned(owner)
            distinct, which = np.unique(words[learned], return_inverse=True)
            n = np.bincount(which, minlength=len(distinct))
            kept = np.bincount(which, _fold(owner[learned]) != WEIGHT_FOLD, len(distinct))
            pairs, n_pairs = _frequent_pairs(words, tasks)
            for is_pair, word, *counts in ((False, distinct, n, kept), (True, pairs, n_pairs, n_pairs)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(word), is_pair)), pa.array(word.view(np.int64)),
                     *(pa.array(c.astype(np.int64)) for c in counts)], ["is_pair", "word", "n", "n_kept"])

    parts = texts.mapInArrow(count, "is_pair boolean, word long, n long, n_kept long")
    return stored(parts.groupBy("is_pair", "word").agg(F.sum("n").alias("n"), F.sum("n_kept").alias("n_kept")), "word-counts")


class FrequentWords:
    """The frequent words in order of hash, with their counts, and the pairs to spread."""

    def __init__(self, word: np.ndarray, n: np.ndarray, n_kept: np.ndarray, spread: np.ndarray) -> None:
        self.word, self.n, self.n_kept, self.spread = word, n, n_kept, spread

    @classmethod
    def of(cls, counts: DataFrame, pairs: DataFrame, tasks: int) -> FrequentWords:
        # The lowest power of two that leaves no more words than allowed.
        sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().collect())
        least, n = 64, 0
        while least and n + sizes.get(least - 1, 0) <= FREQUENT_WORDS:
            least -= 1
            n += sizes.get(least, 0)
        rows = counts.where(F.floor(F.log2("n")) >= least).toArrow()
        word = rows.column("word").to_numpy().view(np.uint64)
        order = np.argsort(word)
        # No more than so many pairs can each have a quarter of a task's tokens.
        spread = pairs.orderBy(F.desc("n"), "word").limit(4 * tasks).select("word").toArrow().column("word").to_numpy()
        return cls(word[order], rows.column("n").to_numpy()[order], rows.column("n_kept").to_numpy()[order],
                   np.sort(spread.view(np.uint64)))

    def arrays(self) -> tuple[np.ndarray, ...]:
        """What tasks need to build this again; plain arrays travel without the library."""
        return self.word, self.n, self.n_kept, self.spread

    def place_of_pair(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's place among those to spread, or -1."""
        if not len(self.spread):
            return np.full(len(pairs), -1)
        at = np.minimum(np.searchsorted(self.spread, pairs), len(self.spread) - 1)
        return np.where(self.spread[at] == pairs, at, -1)

    def number(self, words: np.ndarray) -> np.ndarray:
        """Each word's place in the table, or _RARE."""
        if not len(self.word):
            return np.full(len(words), _RARE, np.uint64)
        at = np.minimum(np.searchsorted(self.word, words), len(self.word) - 1)
        return np.where(self.word[at] == words, at, _RARE).astype(np.uint64)


def _packed(values: np.ndarray) -> bytes:
    """Sorted integers as compressed differences, one plane per byte."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _packed_tokens(values: np.ndarray) -> bytes:
    """Sorted (word number, context number, text) integers, each part by itself.

    Differences of the whole integers would be as long as all parts together.
    """
    bits = np.uint64(_BITS)
    parts = np.stack([np.diff(values >> bits >> bits, prepend=np.uint64(0)), values >> bits & np.uint64(_RARE),
                      values & np.uint64(_RARE)]).astype("<u4")
    return zstandard.compress(parts.view(np.uint8).reshape(3, -1, 4).transpose(0, 2, 1).tobytes(), 1)


def _unpacked_tokens(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(3, 4, -1)
    step, context, text = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0].astype(np.uint64)
    bits = np.uint64(_BITS)
    return np.cumsum(step, dtype=np.uint64) << bits << bits | context << bits | text


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def _pairs(words: np.ndarray, table: FrequentWords, tasks: int) -> tuple[np.ndarray, ...]:
    """For every token: the word before it, both their numbers, the task that counts the pair,
    and the pair's place among those to spread.

    Pairs with a rare word go by that word, others by both, and spread ones anywhere.
    """
    # The end of a text stands before the first word of the next one.
    before, number = np.roll(words, 1), table.number(words)
    context = np.roll(number, 1)
    by = np.where(number == _RARE, words, np.where(context == _RARE, before, (number << np.uint64(_BITS)) | context))
    common = (number != _RARE) & (context != _RARE)
    spread = np.where(common, table.place_of_pair(_pair_hash(words, before)), -1)
    by = np.where(spread >= 0, np.arange(len(words), dtype=np.uint64) >> np.uint64(8), by)
    return before, number, context, _mixed(by) % np.uint64(tasks), spread


def _rare_counts(texts: DataFrame, counts: DataFrame, frequent, tasks: int) -> DataFrame:
    """The counts of rare words, for every ``task`` that meets them."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, _ in _portions(batches):
            before, number, context, task, _ = _pairs(words, FrequentWords(*frequent.value), tasks)
            for word, rare in ((words, number == _RARE), (before, context == _RARE)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(task[rare].astype(np.int32)), pa.array(word[rare].view(np.int64))], ["task", "word"])

    return texts.mapInArrow(meet, "task int, word long").distinct().join(counts, "word")


def _sent_tokens(texts: DataFrame, counts: DataFrame, frequent, tasks: int) -> DataFrame:
    """Every token, sent to the task that counts its word pair.

    ``common`` packs (word number, context number, text) into one integer.
    Pairs with a rare word have both hashes in ``words`` and ``before``, and the
    text in ``places``.  Rows with a ``word`` hold its counts instead, and rows
    with a ``pair`` those of a spread pair in one portion.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(_BITS)
        for words, sizes, keys in _portions(batches):
            before, number, context, task, spread = _pairs(words, FrequentWords(*frequent.value), tasks)
            text = np.repeat(np.arange(len(sizes)), sizes)
            pair = (number << shift) | context
            rare = (number == _RARE) | (context == _RARE)
            task = task.astype(np.uint16 if tasks < 65536 else np.int64)
            order = np.argsort(task, kind="stable")
            ends = np.searchsorted(task[order], np.arange(tasks + 1))
            rows = []
            for k in np.flatnonzero(np.diff(ends)):
                own = order[ends[k]:ends[k + 1]]
                used, place = np.unique(text[own], return_inverse=True)
                seldom = rare[own]
                common = np.sort((pair[own] << shift | place.astype(np.uint64))[~seldom])
                by_word = np.argsort(words[own][seldom])
                rows.append((int(k), keys[used].tobytes(), _packed_tokens(common), _packed(words[own][seldom][by_word]),
                             zstandard.compress(before[own][seldom][by_word].tobytes(), 1),
                             zstandard.compress(place[seldom][by_word].astype(np.uint32).tobytes(), 1)))
            task_id, *blobs = zip(*rows)
            empty = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(task_id, pa.int32()), *(pa.array(b, pa.binary()) for b in blobs), empty, empty, empty], names)
            owner = np.repeat(keys, sizes)
            counted = (spread >= 0) & _learned(owner)
            pairs, which = np.unique(spread[counted], return_inverse=True)
            kept = np.bincount(which, _fold(owner[counted]) != WEIGHT_FOLD, len(pairs))
            yield pa.RecordBatch.from_arrays(
                [pa.array((pairs % tasks).astype(np.int32)), *[pa.nulls(len(pairs), pa.binary())] * 5, pa.array(pairs.astype(np.int64)),
                 pa.array(np.bincount(which, minlength=len(pairs)).astype(np.int64)), pa.array(kept.astype(np.int64))], names)

    names = ["task", "texts", "common", "words", "before", "places", "pair", "n", "n_kept"]
    tokens = texts.mapInArrow(send, "task int, texts binary, common binary, words binary, before binary, places binary, "
                                    "pair long, n long, n_kept long")
    return (tokens.unionByName(_rare_counts(texts, counts, frequent, tasks), allowMissingColumns=True)
            .repartitionById(tasks, "task"))


def _cut(tokens: list[np.ndarray], size: int) -> Iterator[list[np.ndarray]]:
    """Sorted packed tokens in portions of about ``size``, each of them whole word pairs."""
    some = np.sort(np.concatenate([t[len(t) // 2 % 256::256] for t in tokens]))
    portions = -(-sum(map(len, tokens)) // size)
    bits = np.uint64(_BITS)
    cuts = np.unique(some[np.arange(1, portions) * len(some) // max(portions, 1)] >> bits << bits)
    ends = [np.concatenate([[0], np.searchsorted(t, cuts), [len(t)]]) for t in tokens]
    for i in range(len(cuts) + 1):
        yield [t[end[i]:end[i + 1]] for t, end in zip(tokens, ends)]


def _counted(batches: Iterator[pa.RecordBatch], table: FrequentWords, spread_n: np.ndarray,
             learned: Callable[[np.ndarray], np.ndarray], column: str) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, ...]]] | None:
    """The document keys of a task, and its tokens in portions of bounded size.

    A portion has for every token the place of its document key, and the counts
    of word, pair and context.  Pairs are counted in the texts that ``learned``
    accepts; ``column`` (``n`` or ``n_kept``) has the counts of single words in
    the same texts, and ``spread_n`` those of spread pairs.
    """
    empty = np.empty(0, np.uint64)
    keys, common, first, words, before, places, n = [], [], [], [empty], [empty], [np.empty(0, np.int64)], 0
    listed, listed_n = [empty], [np.empty(0, np.int64)]
    for batch in batches:
        counts = batch.filter(batch.column("word").is_valid())
        listed.append(counts.column("word").to_numpy().view(np.uint64))
        listed_n.append(counts.column(column).to_numpy())
        tokens = batch.filter(batch.column("texts").is_valid())
        for i in range(len(tokens)):
            row = {c: tokens.column(c)[i].as_py() for c in ("texts", "common", "words", "before", "places")}
            own = np.frombuffer(row["texts"], np.int64)
            keys.append(own)
            common.append(_unpacked_tokens(row["common"]))
            first.append(n)
            words.append(_unpacked(row["words"]))
            before.append(np.frombuffer(zstandard.decompress(row["before"]), np.uint64))
            places.append(np.frombuffer(zstandard.decompress(row["places"]), np.uint32).astype(np.int64) + n)
            n += len(own)
    if not keys:
        return None
    keys, words, before, places, listed, listed_n = map(
        np.concatenate, (keys, words, before, places, listed, listed_n))
    order = np.argsort(listed)
    listed, listed_n = np.append(listed[order], np.uint64(0)), np.append(listed_n[order], 0)
    frequent_n = np.append(getattr(table, column), 0)

    def count_of(word: np.ndarray) -> np.ndarray:
        number = table.number(word)
        at = np.searchsorted(listed[:-1], word)
        return np.where(number != _RARE, frequent_n[np.minimum(number, len(frequent_n) - 1).astype(np.int64)],
                        np.where(listed[at] == word, listed_n[at], 0))

    use = learned(keys)

    def pairs(pair: np.ndarray, text: np.ndarray, hash_of=None) -> np.ndarray:
        distinct, group = np.unique(pair, return_inverse=True)
        n_pair = np.bincount(group, use[text], len(distinct))
        if hash_of and len(table.spread):
            place = table.place_of_pair(hash_of(distinct))
            n_pair = np.where(place >= 0, spread_n[place], n_pair)
        return n_pair[group]

    both = lambda code: _pair_hash(table.word[(code >> np.uint64(_BITS)).astype(np.int64)],
                                   table.word[(code & np.uint64(_RARE)).astype(np.int64)])

    def portions() -> Iterator[tuple[np.ndarray, ...]]:
        for parts in _cut(common, COUNTED_TOKENS):
            text = np.concatenate([(p & np.uint64(_RARE)).astype(np.int64) + n for p, n in zip(parts, first)])
            pair = np.concatenate(parts) >> np.uint64(_BITS)
            yield (text, frequent_n[(pair >> np.uint64(_BITS)).astype(np.int64)], pairs(pair, text, both),
                   frequent_n[(pair & np.uint64(_RARE)).astype(np.int64)])
        hashed = _pair_hash(words, before)
        n_portions = -(-len(words) // COUNTED_TOKENS)
        portion = _mixed(hashed) % np.uint64(max(n_portions, 1))
        for i in range(n_portions):
            own = np.flatnonzero(portion == i)
            yield places[own], count_of(words[own]), pairs(hashed[own], places[own]), count_of(before[own])

    return keys, portions()


def _bucket(n_context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the count's power of two."""
    return np.frexp(n_context.astype(np.float64))[1]


def _shares(n_word, n_pair, n_context, total: int, distinct: int) -> np.ndarray:
    """Maximum-likelihood probabilities (token, order): uniform, word, pair."""
    return np.stack([np.full(len(n_word), 1 / (distinct + 1)), n_word / max(total, 1),
                     np.where(n_context > 0, n_pair, 0) / np.maximum(n_context, 1)], axis=1)


def learn_weights(found: np.ndarray) -> np.ndarray:
    """Mixture weights by context bucket, from held-out tokens.

    ``found`` has columns bucket, the three shares (up to a common factor),
    and how many tokens had them.
    """
    def learn(part: np.ndarray) -> np.ndarray:
        weight = np.full(3, 1 / 3)
        for _ in range(EM_ROUNDS if len(part) else 0):
            share = part[:, 1:4] * weight
            weight = part[:, 4] @ (share / share.sum(axis=1, keepdims=True)) / part[:, 4].sum()
        return 0.999 * weight + 0.001 * np.array([1.0, 0.0, 0.0])

    weights = np.tile(learn(found), (64, 1))
    for bucket in np.unique(found[:, 0]).astype(int):
        weights[bucket] = learn(found[found[:, 0] == bucket])
    # Without counts of its own, a context leaves its share to the others.
    weights[0] = [weights[0, 0], weights[0, 1] + weights[0, 2], 0]
    return weights


def count_tasks(n_bytes: int) -> int:
    """How many tasks count the tokens of so many bytes of text."""
    return max(LEAST_TASKS, -(-n_bytes // TASK_BYTES))


def score_texts(docs: DataFrame, fold: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text.

    ``fold`` deals the documents into folds 0 to 6: the model learns from all
    but fold 2 (and those without a fold), and its mixture weights on fold 3.
    Returns one row per document row: ``id``, ``fold``, ``n_tokens`` (words and
    the end), ``n_known``, ``train_tokens``, ``base_score`` (single words,
    add-one) and ``score``.  Without training texts every word is unknown.
    """
    spark = docs.sparkSession
    key = F.xxhash64(id_col, text_col).bitwiseAND(F.lit(-8)).bitwiseOR(F.coalesce(fold, F.lit(UNKNOWN_FOLD)).cast("long"))
    texts = docs.select(key.alias("key"), F.col(text_col).cast("binary").alias("text"))
    tasks = count_tasks(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    found = word_counts(texts, tasks)
    counts = found.where("NOT is_pair").drop("is_pair")
    total, distinct, kept_total, kept_distinct = (x or 0 for x in counts.agg(
        F.sum("n"), F.count("*"), F.sum("n_kept"), F.count_if(F.col("n_kept") > 0)).first())
    frequent = FrequentWords.of(counts, found.where("is_pair"), tasks)
    shared = spark.sparkContext.broadcast(frequent.arrays())
    ensure_checkpoint_dir(spark)
    sent = _sent_tokens(texts, counts, shared, tasks).checkpoint()
    spread_n, spread_kept = np.zeros((2, len(frequent.spread) + 1))
    for pair, *n in sent.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n"), F.sum("n_kept")).collect():
        spread_n[pair], spread_kept[pair] = n

    def held_out_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _counted(batches, FrequentWords(*shared.value), spread_kept,
                         lambda k: _learned(k) & (_fold(k) != WEIGHT_FOLD), "n_kept")
        if found is None:
            return
        keys, portions = found
        held_out = _fold(keys) == WEIGHT_FOLD
        for text, *counts in portions:
            own = held_out[text]
            counts = [c[own] for c in counts]
            shares = _shares(*counts, kept_total, kept_distinct)
            # Relative to the uniform share, in steps of a quarter of a power of two:
            # that bounds the rows, and moves a share by 9 % at most before averaging.
            with np.errstate(divide="ignore"):
                steps = np.maximum(np.rint(4 * np.log2(shares[:, 1:] / shares[:, :1])), -400).astype(np.int64)
            rows, n = np.unique(np.column_stack([_bucket(counts[2]), steps]), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*rows.T.astype(np.int64), n.astype(np.int64))],
                                             ["bucket", "word", "pair", "n"])

    held = (sent.mapInArrow(held_out_shares, "bucket long, word long, pair long, n long")
            .groupBy("bucket", "word", "pair").agg(F.sum("n").alias("n")).toPandas())
    share = lambda steps: np.where(steps > -400, 2.0 ** (steps / 4), 0.0)
    weights = learn_weights(np.column_stack([
        held["bucket"], np.ones(len(held)), share(held["word"].to_numpy()), share(held["pair"].to_numpy()), held["n"]]
    ).astype(np.float64))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        found = _counted(batches, FrequentWords(*shared.value), spread_n, _learned, "n")
        if found is None:
            return
        keys, portions = found
        distinct_keys, owner = np.unique(keys, return_inverse=True)
        sums = np.zeros((4, len(distinct_keys)))
        for text, n_word, n_pair, n_context in portions:
            mixed = (_shares(n_word, n_pair, n_context, total, distinct) * weights[_bucket(n_context)]).sum(axis=1)
            for of_text, x in zip(sums, (np.ones(len(text)), (n_word > 0).astype(np.float64),
                                         np.log10((n_word + 1) / (total + distinct + 1)), np.log10(mixed))):
                np.add.at(of_text, owner[text], x)
        yield pa.RecordBatch.from_arrays([pa.array(distinct_keys), *map(pa.array, sums)],
                                         ["key", "n_tokens", "n_known", "base_score", "score"])

    columns = ["n_tokens", "n_known", "base_score", "score"]
    sums = stored(sent.mapInArrow(scores, "key long, " + ", ".join(f"{c} double" for c in columns))
                  .groupBy("key").agg(*[F.sum(c).alias(c) for c in columns]), "scores")
    rows = docs.select(F.col(id_col).alias("id"), fold.alias("fold"), key.alias("key"))
    # Repeated rows share a key, so their sums hold each of them.
    repeats = rows.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    each = sums.join(repeats, "key", "left").select(
        "key", *[(F.col(c) / F.coalesce("rows", F.lit(1))).alias(c) for c in columns])
    return rows.join(each, "key").select(
        "id", "fold", F.col("n_tokens").cast("long"), F.col("n_known").cast("long"),
        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
