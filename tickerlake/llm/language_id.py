"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes, one forwards and one
backwards.  Together they give every position a probability for each language;
a document's probabilities are the means over its positions.  The network is
trained in numpy by backpropagation through time, on a bounded sample, and runs
inside Spark tasks over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The training sample: at most so many stretches of text for each language.
SAMPLES_PER_LANGUAGE = 2000
# Bytes that the network reads from a fresh state, in training and in use.
TRAINED_BYTES, READ_BYTES = 64, 128
UNITS = 8
STEPS, BATCH, RATE = 300, 192, 0.02
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights of both directions, stacked.

    Gates are clipped lines, not logistic curves, which is as good and faster.
    """

    languages: list[str]
    inputs: np.ndarray    # (2 * 256, 3 * units): forward bytes, then backward
    states: np.ndarray    # (2, units, 3 * units)
    outputs: np.ndarray   # (2 * units + 1, languages), the last row is the bias

    @classmethod
    def fresh(cls, languages: list[str], units: int, rng: np.random.Generator) -> ByteNetwork:
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(languages, draw(512, 3 * units, scale=0.3), draw(2, units, 3 * units, scale=units ** -0.5),
                   draw(2 * units + 1, len(languages), scale=0.1))

    def _read(self, text: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (time, 2, batch, units) after each byte; ``text`` is (time, batch)."""
        n = self.states.shape[1]
        index = np.stack([text, text[::-1].astype(np.intp) + 256], axis=1)
        h = np.zeros((2, text.shape[1], n), np.float32)
        states = np.empty((len(text), *h.shape), np.float32)
        for t in range(len(text)):
            x = self.inputs.take(index[t], axis=0)
            u = h @ self.states
            gates = x[..., :2 * n] + u[..., :2 * n]
            gates *= 0.25
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            update, reset = gates[..., :n], gates[..., n:]
            new = np.tanh(x[..., 2 * n:] + reset * u[..., 2 * n:])
            if trace is not None:
                trace.append((index[t], h, u[..., 2 * n:], update, reset, new))
            h = new + update * (h - new)
            states[t] = h
        return states

    def _label(self, states: np.ndarray) -> np.ndarray:
        n = self.states.shape[1]
        scores = states[:, 0] @ self.outputs[:n]
        scores += states[::-1, 1] @ self.outputs[n:-1]
        scores += self.outputs[-1]
        np.exp(np.clip(scores, -60, 60, out=scores), out=scores)
        scores /= (scores @ np.ones(scores.shape[-1], scores.dtype))[..., None]
        return scores

    def positions(self, text: np.ndarray) -> np.ndarray:
        """Probabilities (time, batch, languages) for texts laid out in columns."""
        return self._label(self._read(text))

    def gradients(self, text: np.ndarray, known: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy at all ``known`` positions."""
        n, trace = self.states.shape[1], []
        states = self._read(text, trace)
        error = self._label(states)
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
        error[:, np.arange(text.shape[1]), language] -= 1
        error *= known[..., None] / known.sum()
        d_outputs = np.concatenate([np.einsum("tbi,tbk->ik", both, error), error.sum(axis=(0, 1))[None]])
        d_both = error @ self.outputs[:-1].T
        d_inputs, d_states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        back = np.zeros_like(states[0])
        for t in range(len(text) - 1, -1, -1):
            index, h, u, update, reset, new = trace[t]
            back = back + np.stack([d_both[t, :, :n], d_both[len(text) - 1 - t, :, n:]])
            d_new = back * (1 - update) * (1 - new * new)
            slope = lambda gate: 0.25 * ((gate > 0) & (gate < 1))
            d_update = back * (h - new) * slope(update)
            d_reset = d_new * u * slope(reset)
            np.add.at(d_inputs, index, np.concatenate([d_update, d_reset, d_new], axis=-1))
            d_u = np.concatenate([d_update, d_reset, d_new * reset], axis=-1)
            d_states += h.transpose(0, 2, 1) @ d_u
            back = back * update + d_u @ self.states.transpose(0, 2, 1)
        return [d_inputs, d_states, d_outputs]


def _laid_out(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts as rows of ``size`` bytes, filled up with spaces; and their rows."""
    rows = np.array([-(-len(t) // size) for t in texts], np.int64)
    filled = b"".join(t.ljust(n * size) for t, n in zip(texts, rows.tolist()))
    return np.frombuffer(filled, np.uint8).reshape(-1, size), rows


def train(texts: list[bytes], languages: list[str], seed: int = 1, steps: int = STEPS) -> ByteNetwork:
    """Learn from stretches of text of known language (Adam, falling rate)."""
    rng = np.random.default_rng(seed)
    names, language = np.unique(np.array(languages, object).astype(str), return_inverse=True)
    rows, _ = _laid_out([t[:TRAINED_BYTES] or b" " for t in texts], TRAINED_BYTES)
    length = np.array([max(1, min(len(t), TRAINED_BYTES)) for t in texts])
    by_language = [np.flatnonzero(language == k) for k in range(len(names))]
    net = ByteNetwork.fresh(names.tolist(), UNITS, rng)
    weights = [net.inputs, net.states, net.outputs]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = np.array([rng.choice(by_language[k]) for k in rng.integers(0, len(names), BATCH)])
        known = np.arange(TRAINED_BYTES)[:, None] < length[chosen]
        for w, m, v, g in zip(weights, mean, spread, net.gradients(rows[chosen].T, known, language[chosen])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= RATE * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def pooled(net: ByteNetwork, texts: list[bytes], windows: int = 1024) -> np.ndarray:
    """Probabilities (text, language) over all positions of each whole text."""
    total = np.zeros((len(texts), len(net.languages)))
    length = np.array([len(t) for t in texts], np.int64)
    rows, count = _laid_out(texts, READ_BYTES)
    owner = np.repeat(np.arange(len(texts)), count)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
    left = np.minimum(length[owner] - nth * READ_BYTES, READ_BYTES)
    for i in range(0, len(rows), windows):
        part = slice(i, i + windows)
        known = np.arange(READ_BYTES)[:, None] < left[part]
        found = net.positions(rows[part].T)
        found[~known] = 0
        np.add.at(total, owner[part], found.reshape(READ_BYTES, -1).sum(axis=0).reshape(-1, total.shape[1]))
    return total / np.maximum(length, 1)[:, None]


def training_sample(docs: DataFrame, text_col: str, lang_col: str,
                    per_language: int = SAMPLES_PER_LANGUAGE) -> tuple[list[bytes], list[str]]:
    """One stretch from a random place of some documents of each language.

    Texts are drawn by hash: those below a share of all hash values that leaves
    about twice as many as needed, then the first of these.  No task ever holds
    more of a language, however common it is.
    """
    text, place = F.col(text_col), F.xxhash64(F.lit(3), text_col)
    start = F.pmod(place, F.greatest(F.char_length(text) - TRAINED_BYTES, F.lit(1))) + 1
    known = docs.where(text.rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("language"), place.alias("place"), text.alias("text"), start.cast("int").alias("start"))
    # Repeated texts share a hash, so distinct ones are counted and drawn.
    sizes = known.groupBy("language").agg(F.approx_count_distinct("place").alias("n"))
    draw = F.pmod(F.xxhash64("place"), F.lit(1 << 30)) < (1 << 30) * F.lit(2.0 * per_language) / F.col("n")
    rank = F.row_number().over(Window.partitionBy("language").orderBy("place"))
    rows = (known.join(F.broadcast(sizes), "language").where(draw)
            .groupBy("language", "place").agg(F.min(F.substring("text", F.col("start"), F.lit(TRAINED_BYTES))).alias("part"))
            .withColumn("rank", rank).where(F.col("rank") <= per_language).orderBy("language", "rank")
            .select(F.col("part").cast("binary"), "language").collect())
    return [bytes(r["part"]) for r in rows], [r["language"] for r in rows]


def identify_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` (0 to 1) of every document row.

    Learns from the rows where ``learn_from`` holds.  The prediction sees the
    text only.  A text that is NULL or has no letter is ``und`` with score 0;
    so is everything if there is nothing to learn from.  Of equally likely
    languages the first by name is given.  Repeated rows each have their row, and
    an empty table gives an empty result.
    """
    texts, languages = training_sample(docs.where(learn_from), text_col, lang_col)
    net = train(texts, languages) if texts else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                texts = [t or b"" for t in part.column("text").to_pylist()]
                share = pooled(net, texts)
                best = share.argmax(axis=1)
                found = [net.languages[k] if t else UNDETERMINED for k, t in zip(best, texts)]
                score = np.clip(share[np.arange(len(best)), best], 0, 1)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.string()), pa.array(score)],
                                                 ["id", "lang_pred", "score"])

    has_letter = F.col(text_col).rlike(r"\p{L}")
    rows = docs.select(F.col(id_col).alias("id"), F.when(has_letter, F.col(text_col)).cast("binary").alias("text"))
    if net is None:
        return rows.select("id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(read, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
