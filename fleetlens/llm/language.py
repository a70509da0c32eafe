"""Language identification by a small convolutional network over bytes, trained and applied in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import frugal
from fleetlens.llm.words import pieces

WINDOW = 256
# Filters of each width; a filter sees that many neighbouring bytes.
FILTERS = {2: 8, 3: 12, 4: 12}
# The network learns from at most this many texts of each language, and this many windows of a text.
TEXTS_PER_LANGUAGE, WINDOWS_PER_TEXT = 1500, 4
UNDETERMINED = "und"

_WIDTH = max(FILTERS)
_SYMBOLS = 128
# Letters without case, 64 continuation bytes, 32 leading bytes, and one symbol each for space, digits and the rest.
_SYMBOL = np.full(256, 29, np.int32)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(26)
_SYMBOL[[0, 9, 10, 11, 12, 13, 32]] = 27
_SYMBOL[48:58] = 28
_SYMBOL[128:192] = np.arange(32, 96)
_SYMBOL[192:256] = np.arange(64) // 2 + 96


class Network(NamedTuple):
    """Filter weights by place and symbol, their biases, and the softmax layer over ``languages``."""

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray


def windows(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, the windows of all texts as symbols, and each text's number of windows.

    A text's last window is filled up with spaces; an empty text has one window of spaces.
    """
    for piece in pieces(column):
        size = np.diff(piece.bounds)
        count = np.maximum(1, -(-size // WINDOW))
        starts = np.concatenate([[0], np.cumsum(count)[:-1]]) * WINDOW
        table = np.full(int(count.sum()) * WINDOW, _SYMBOL[32], np.int32)
        table[np.arange(len(piece.data)) + np.repeat(starts - piece.bounds[:-1], size)] = _SYMBOL[piece.data]
        yield piece.first, table.reshape(-1, WINDOW), count


def _pool(network: Network, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every filter's largest response in each window, and where it is."""
    at = symbols[:, :WINDOW - _WIDTH + 1]
    out = network.filters[0][at]
    for i in range(1, _WIDTH):
        out += network.filters[i][symbols[:, i:WINDOW - _WIDTH + 1 + i]]
    return np.maximum(out.max(axis=1) + network.bias, 0), out.argmax(axis=1)


def train(symbols: np.ndarray, language: np.ndarray, steps: int = 900, batch: int = 64, rate: float = 0.01) -> Network:
    """Fit the network to windows and their languages by Adam; the same rows give the same network."""
    random = np.random.default_rng(3)
    names, target = np.unique(language.astype(str), return_inverse=True)
    hidden = sum(FILTERS.values())
    shape = np.concatenate([np.repeat(np.arange(_WIDTH)[:, None] < w, n, axis=1) for w, n in FILTERS.items()], axis=1)[:, None, :]
    weights = [random.normal(0, 0.3, (_WIDTH, _SYMBOLS, hidden)).astype(np.float32) * shape, np.zeros(hidden, np.float32),
               random.normal(0, 0.2, (hidden, len(names))).astype(np.float32), np.zeros(len(names), np.float32)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    # Every language is drawn equally often.
    by_language = [np.flatnonzero(target == k) for k in range(len(names))]
    for step in range(1, steps + 1):
        rows = np.array([random.choice(by_language[k]) for k in random.integers(0, len(names), batch)])
        network = Network(list(names), *weights)
        pooled, where = _pool(network, symbols[rows])
        odds = pooled @ weights[2] + weights[3]
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(batch), target[rows]] -= 1
        error /= batch
        back = (error @ weights[2].T) * (pooled > 0)
        slopes = [np.zeros_like(weights[0]), back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
        column = np.broadcast_to(np.arange(hidden), where.shape)
        for i in range(_WIDTH):
            np.add.at(slopes[0][i], (symbols[rows[:, None], where + i], column), back)
        slopes[0] *= shape
        for w, g, (m, v) in zip(weights, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return Network(list(names), *weights)


def pair_tables(network: Network) -> tuple[np.ndarray, np.ndarray]:
    """The filters' responses to every pair of symbols at places 0, 1 and at places 2, 3."""
    f = network.filters
    return tuple((f[i][:, None, :] + f[i + 1][None, :, :]).reshape(_SYMBOLS * _SYMBOLS, -1) for i in (0, 2))


def scores(network: Network, tables: tuple[np.ndarray, np.ndarray], symbols: np.ndarray) -> np.ndarray:
    """Each window's score for each language, before the softmax."""
    out = np.empty((len(symbols), len(network.languages)), np.float32)
    places = WINDOW - _WIDTH + 1
    for i in range(0, len(symbols), 16):
        some = symbols[i:i + 16]
        pairs = some[:, :-1] * _SYMBOLS + some[:, 1:]
        heat = tables[0].take(pairs[:, :places], axis=0, mode="wrap")
        heat += tables[1].take(pairs[:, 2:places + 2], axis=0, mode="wrap")
        out[i:i + 16] = np.maximum(heat.max(axis=1) + network.bias, 0) @ network.dense + network.dense_bias
    return out


def _sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, symbols, count in windows(batch.column(0)):
            starts = np.concatenate([[0], np.cumsum(count)[:-1]])
            rows = np.arange(WINDOWS_PER_TEXT)[None, :] * np.maximum(1, count // WINDOWS_PER_TEXT)[:, None]
            text, _ = np.nonzero(rows < count[:, None])
            rows = (rows + starts[:, None])[rows < count[:, None]]
            yield pa.record_batch([pa.array([s.tobytes() for s in symbols[rows].astype(np.uint8)], pa.binary()),
                                   batch.column(1).slice(first, len(count)).take(pa.array(text))], ["symbols", "lang"])


def fit_language(labelled: DataFrame) -> Network:
    """Train on ``labelled`` (``text``, ``lang``), from a sample of bounded size of each language's distinct texts.

    Rows without a text or a language are left out.  Where nothing is left, the network finds every text UNDETERMINED.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    counts = labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()
    if not counts:
        hidden = sum(FILTERS.values())
        return Network([UNDETERMINED], np.zeros((_WIDTH, _SYMBOLS, hidden), np.float32), np.zeros(hidden, np.float32),
                       np.zeros((hidden, 1), np.float32), np.zeros(1, np.float32))
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], TEXTS_PER_LANGUAGE / row["count"]).otherwise(share)
    chosen = labelled.where(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000)
    # Copies of a text give the same windows; one of each goes to the driver.
    sample = chosen.mapInArrow(_sample_windows, "symbols binary, lang string").distinct().toArrow()
    if not len(sample):
        sample = labelled.limit(TEXTS_PER_LANGUAGE).mapInArrow(_sample_windows, "symbols binary, lang string").toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("symbols", "ascending")])
    symbols = np.frombuffer(b"".join(sample["symbols"].to_pylist()), np.uint8).reshape(-1, WINDOW).astype(np.int32)
    return train(symbols, np.array(sample["lang"].to_pylist()))


def identify_language(docs: DataFrame, network: Network, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language of each whole text and the network's probability of it to ``docs``, under ``names``.

    The scores of a text's windows are averaged.  A text that is null or has no letter is ``und`` with
    probability 0.  All other columns pass through; columns that already have one of ``names`` are replaced.
    """
    docs = docs.drop(*names)
    place = docs.columns.index("text")
    languages = np.array(network.languages, object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pair_tables(network)
        for batch in batches:
            texts = batch.column(place)
            found, sure = np.empty(len(texts), object), np.zeros(len(texts))
            for first, symbols, count in windows(texts):
                mean = np.add.reduceat(scores(network, tables, symbols), np.concatenate([[0], np.cumsum(count)[:-1]])) / count[:, None]
                odds = np.exp(mean - mean.max(axis=1, keepdims=True))
                found[first:first + len(count)] = languages[odds.argmax(axis=1)]
                sure[first:first + len(count)] = 1 / odds.sum(axis=1)
            blank = [not any(map(str.isalpha, t.as_py() or "")) for t in texts]
            found[blank], sure[blank] = UNDETERMINED, 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(sure)], names=[*batch.schema.names, *names])

    schema = docs.select("*", F.lit("").alias(names[0]), F.lit(0.0).alias(names[1])).schema
    return docs.mapInArrow(frugal(predict), schema)
