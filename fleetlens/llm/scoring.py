"""A hashed maximum-entropy language model over words, with classes, trained across the cluster.

The probability of a word is that of its class times that of the word in its class.  Both are softmax layers
over the word before, the pair before, and the words two and three places back.  The most frequent words have
classes of ``CLASS_WORDS``.  The further ones share a class that is split by falling count into ``CLASS_WORDS``
parts, three times over, down to single words.  Words seen once, which show nothing about their context, and those
beyond ``TABLE_WORDS`` form the last class, in which add-one counts of the whole corpus decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import most_frequent, store
from fleetlens.llm.words import mix, pieces, split

CLASSES, CLASS_WORDS = 64, 64
# Words whose counts every task holds; the counts of all others are joined.
TABLE_WORDS = 1 << 18
# Passes of gradient updates; each takes a share of the training texts, together all of them.
ROUNDS = 3
RATE, BATCH = 0.3, 4096
# Rows of weights that are worked on at once, few enough to stay in the processor's cache.
BLOCK = 512
# Training tokens for each task at least, so that the weight changes that tasks write stay small beside the texts.
TASK_TOKENS = 1 << 20
# By how much each step of summing the tasks' weight changes reduces their number.
MERGE = 32

_END = np.uint64(0x9AE16A3B2F90404F)
_HEAD = CLASSES * CLASS_WORDS
_SYMBOLS = _HEAD + 1024
_PAIRS, _INNER = 6144, 32768
_SLOT_BITS = 20


class Model(NamedTuple):
    """Weights by feature: for classes (the last two are the further words' and the rarest ones'), and for the parts of a class."""

    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray


def _slots(hashes: np.ndarray, table: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS * (table + 1)) & np.uint64((1 << _SLOT_BITS) - 1)).astype(np.int64)


class Vocabulary:
    """The words that every task knows: counts by hash, and ranks by falling count."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.lexsort((hashes, -counts))
        self.hashes, self.counts = hashes[order], counts[order].astype(np.float64)
        # Of words that fall into one slot the most frequent stays; the others go to the next table.
        self.places, left = [], np.arange(len(hashes), dtype=np.int32)
        for table in range(3):
            place = np.full(1 << _SLOT_BITS, -1, np.int32)
            slots = _slots(self.hashes[left], table)
            place[slots[::-1]] = left[::-1]
            self.places.append(place)
            left = left[place[slots] != left]
            if not len(left):
                break
        # Words of the model's own; one that found no slot, if any, counts as unknown here.
        self.own = int((self.counts > 1).sum())
        self.modelled = np.ones(self.own, bool)
        self.modelled[left[left < self.own]] = False

    def __reduce__(self):
        """Tasks get the words alone and build the tables anew, which are several times as large."""
        return Vocabulary, (self.hashes, self.counts)

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word among the known ones, by falling count; -1 if it is not known."""
        found = np.full(len(hashes), -1)
        if not len(self.hashes):
            return found
        left = np.arange(len(hashes))
        for table, places in enumerate(self.places):
            place = places.take(_slots(hashes[left], table))
            fits = (place >= 0) & (self.hashes[place] == hashes[left])
            found[left[fits]] = place[fits]
            left = left[~fits]
        return found

    def model_ranks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ranks``, and the same with -1 for words that the model leaves to their counts."""
        rank = self.ranks(hashes)
        return rank, np.where(rank < self.own, rank, -1)


def text_tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, the hashes of all words with an end after each text, and bounds."""
    for piece in pieces(column):
        words = split(piece)
        texts = len(words.bounds) - 1
        bounds = words.bounds + np.arange(texts + 1)
        tokens = np.full(bounds[-1], _END)
        tokens[np.arange(len(words.hashes)) + np.repeat(np.arange(texts), np.diff(words.bounds))] = words.hashes
        yield piece.first, tokens, bounds


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [t for _, t, _ in text_tokens(batch.column(0))]
        if tokens:
            word, n = np.unique(np.concatenate(tokens), return_counts=True)
            yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def features(tokens: np.ndarray, rank: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the class weights for each token (one column for each feature), and the symbols before it.

    Before a text stands a run of ends.
    """
    symbol = np.where((rank >= 0) & (rank < _HEAD), rank, _HEAD + (tokens & np.uint64(1023)).astype(np.int64))
    start = np.repeat(bounds[:-1], np.diff(bounds))
    at = np.arange(len(tokens))
    before = np.stack([np.where(at - back >= start, symbol[np.maximum(at - back, 0)], _SYMBOLS - 1) for back in (1, 2, 3)])
    pair = mix((before[0] * _SYMBOLS + before[1]).astype(np.uint64)) % np.uint64(_PAIRS)
    rows = np.stack([before[0], *(before[1:] + _SYMBOLS), pair.astype(np.int64) + 2 * _SYMBOLS])
    return rows.astype(np.uint16), before


def _classes(rank: np.ndarray) -> np.ndarray:
    return np.where(rank < 0, CLASSES + 1, np.minimum(rank // CLASS_WORDS, CLASSES))


def _choices(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The choices that lead from a token's class to its word: token, group that is chosen from, and part of it."""
    n = CLASS_WORDS
    head, tail = np.flatnonzero((rank >= 0) & (rank < _HEAD)), np.flatnonzero(rank >= _HEAD)
    far = rank[tail] - _HEAD
    return (np.concatenate([head, tail, tail, tail]),
            np.concatenate([rank[head] // n, np.full(len(tail), CLASSES), CLASSES + 1 + far // n**2, CLASSES + 1 + n + far // n]),
            np.concatenate([rank[head] % n, far // n**2, far // n % n, far % n]))


def _group_counts(vocabulary: Vocabulary) -> np.ndarray:
    """How often each part of each group of ``_choices`` occurs."""
    n = CLASS_WORDS
    words = np.zeros(_HEAD + n**3)
    words[:vocabulary.own] = np.where(vocabulary.modelled, vocabulary.counts[:vocabulary.own], 0)
    tail = words[_HEAD:].reshape(n, n, n)
    return np.concatenate([words[:_HEAD].reshape(CLASSES, n), tail.sum(axis=(1, 2))[None], tail.sum(axis=2), tail.reshape(-1, n)])


def _inner_rows(group: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Rows of the weights within groups, for the words one, two and three places back and the pair before."""
    group = mix(group.astype(np.uint64))
    seen = [*before, before[0] * _SYMBOLS + before[1]]
    return np.stack([(mix(group + b.astype(np.uint64), k) % np.uint64(_INNER)).astype(np.uint16) for k, b in enumerate(seen)])


def _odds(weights: np.ndarray, rows: np.ndarray, bias: np.ndarray, group: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each token the exponentials of its features' summed weights, and the sums of these.

    With ``group``, ``bias`` has a row for each group.
    """
    tokens, width = rows.shape[1], weights.shape[1]
    total, whole = np.empty((tokens, width), np.float32), np.empty(tokens, np.float32)
    spare = np.empty((BLOCK, width), np.float32)
    for first in range(0, tokens, BLOCK):
        some = slice(first, first + BLOCK)
        part = total[some]
        part[:] = bias if group is None else bias.take(group[some], axis=0)
        for row in rows[:, some]:
            part += weights.take(row, axis=0, out=spare[:len(part)], mode="clip")
        # Exponentials of smaller sums neither overflow nor vanish.
        if max(part.max(), -part.min()) > 60:
            part -= part.max(axis=1, keepdims=True)
        np.exp(part, out=part)
        np.einsum("ij->i", part, out=whole[some])
    return total, whole


def log_odds(model: Model, rank: np.ndarray, rows: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token's class and, but for the last class, of the word in it."""
    group = _classes(rank)
    out = np.empty(len(rank))
    for first in range(0, len(rank), BATCH):
        part = slice(first, first + BATCH)
        table, whole = _odds(model.classes, rows[:, part], model.class_bias)
        out[part] = np.log(np.maximum(table[np.arange(len(table)), group[part]], 1e-37) / whole)
        token, inner, choice = _choices(rank[part])
        if len(token):
            table, whole = _odds(model.words, _inner_rows(inner, before[:, part][:, token]), model.word_bias, inner)
            odds = np.log(np.maximum(table[np.arange(len(token)), choice], 1e-37) / whole)
            out[part] += np.bincount(token, odds, len(out[part]))
    return out


def _group_sums(values: np.ndarray, order: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values``, taken in ``order``, by group; ``first`` says where in it each group begins.

    Most groups have a few rows, which are added one after the other for all groups at once.  Groups of more than
    four rows come first, then those of four, three, two and one.
    """
    total = values.take(order[first], axis=0)
    for done in range(1, 4):
        more = np.count_nonzero(size > done)
        total[:more] += values.take(order[first[:more] + done], axis=0)
    more = np.count_nonzero(size > 4)
    if more:
        rest = size[:more] - 4
        start = np.cumsum(rest) - rest
        rows = order[np.repeat(first[:more] + 4 - start, rest) + np.arange(rest.sum())]
        total[:more] += np.add.reduceat(values.take(rows, axis=0), start, axis=0)
    return total


def _put(table: np.ndarray, names: np.ndarray, values: np.ndarray) -> None:
    """``table[names] = values``, but faster, as each row is copied as one item."""
    item = np.dtype((np.void, table.strides[0]))
    table.view(item)[:, 0].put(names, values.view(item))


def _update(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, error: np.ndarray) -> None:
    """One Adagrad step; no weight moves by more than ``RATE``, however many tokens share its feature."""
    for row in rows:
        order = np.argsort(row, kind="stable")
        names = row[order]
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        size = np.diff(np.append(first, len(order)))
        largest = np.argsort(5 - np.minimum(size, 5).astype(np.uint8), kind="stable")
        first, size = first[largest], size[largest]
        names = names[first].astype(np.intp)
        for at in range(0, len(names), BLOCK):
            some = slice(at, at + BLOCK)
            name, slope = names[some], _group_sums(error, order, first[some], size[some])
            squares = slope * slope
            squares += seen.take(name, axis=0)
            _put(seen, name, squares)
            squares += 1
            slope *= RATE
            slope /= np.sqrt(squares, out=squares)
            _put(weights, name, np.subtract(weights.take(name, axis=0), slope, out=slope))


def learn(model: Model, seen: tuple[np.ndarray, np.ndarray], rank: np.ndarray, rows: np.ndarray, before: np.ndarray) -> None:
    """Gradient updates of ``model``, in place, from one run of tokens."""
    group = _classes(rank)
    for first in range(0, len(rank), BATCH):
        part = slice(first, first + BATCH)
        error, whole = _odds(model.classes, rows[:, part], model.class_bias)
        error /= whole[:, None]
        error[np.arange(len(error)), group[part]] -= 1
        _update(model.classes, seen[0], rows[:, part], error)
        token, inner, choice = _choices(rank[part])
        if len(token):
            inner_rows = _inner_rows(inner, before[:, part][:, token])
            error, whole = _odds(model.words, inner_rows, model.word_bias, inner)
            error /= whole[:, None]
            error[np.arange(len(token)), choice] -= 1
            _update(model.words, seen[1], inner_rows, error)


def _train_round(model: Model, vocabulary: Vocabulary):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*(w.astype(np.float32) for w in model))
        seen, count = (np.zeros_like(own.classes), np.zeros_like(own.words)), 0
        for batch in batches:
            for _, tokens, bounds in text_tokens(batch.column(0)):
                _, rank = vocabulary.model_ranks(tokens)
                learn(own, seen, rank, *features(tokens, rank, bounds))
                count += len(tokens)
        if count:
            # Each feature's change weighs as much as the task has seen of it.
            for name, new, old, weight in (("classes", own.classes, model.classes, seen[0]), ("words", own.words, model.words, seen[1])):
                yield pa.record_batch([pa.array([name]), pa.array([(new - old).astype(np.float16).tobytes()], pa.binary()),
                                       pa.array([weight.sum(axis=1).tobytes()], pa.binary())], ["layer", "change", "weight"])
    return train


def _sum_changes(width: dict[str, int]):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Weighted sums of the changes of each layer, one row for each."""
        total: dict[str, list] = {}
        for batch in batches:
            for row in range(len(batch)):
                name = batch.column(0)[row].as_py()
                weight = np.frombuffer(batch.column(2)[row].as_buffer(), np.float32)
                change = np.frombuffer(batch.column(1)[row].as_buffer(), np.float16).reshape(-1, width[name]) * weight[:, None]
                if name in total:
                    total[name][0] += change
                    total[name][1] += weight
                else:
                    total[name] = [change, weight.copy()]
        for name, (change, weight) in total.items():
            mean = change / np.maximum(weight, 1e-9)[:, None]
            yield pa.record_batch([pa.array([name]), pa.array([mean.astype(np.float16).tobytes()], pa.binary()),
                                   pa.array([weight.tobytes()], pa.binary())], ["layer", "change", "weight"])
    return merge


def first_model(vocabulary: Vocabulary, tokens: int) -> Model:
    """The model before training, which goes by the words' counts alone."""
    groups = _group_counts(vocabulary)
    sums = groups[:CLASSES + 1].sum(axis=1)
    # Words that no text can show keep a negligible share; so does an empty class.
    bias = np.log(np.append(sums, max(0.0, tokens - sums.sum())) + 0.5).astype(np.float32)
    return Model(np.zeros((2 * _SYMBOLS + _PAIRS, CLASSES + 2), np.float32), bias,
                 np.zeros((_INNER, CLASS_WORDS), np.float32), np.log(groups + 1e-3).astype(np.float32))


def fit_model(texts: DataFrame, vocabulary: Vocabulary, tokens: int) -> Model:
    """Train on every text of ``texts`` (``text``): tasks update copies of the weights, which are then averaged."""
    model = first_model(vocabulary, tokens)
    layers = "layer string, change binary, weight binary"
    width = {"classes": CLASSES + 2, "words": CLASS_WORDS}
    for number in range(ROUNDS):
        share = texts.where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(ROUNDS)) == number).select("text").coalesce(tokens // TASK_TOKENS + 1)
        changes = share.mapInArrow(_train_round(model, vocabulary), layers)
        groups = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) // MERGE
        while groups > 1:
            changes = changes.repartition(groups).mapInArrow(_sum_changes(width), layers)
            groups //= MERGE
        merged = changes.repartition(2, "layer").mapInArrow(_sum_changes(width), layers)
        for row in merged.collect():
            weights = getattr(model, row["layer"])
            weights += np.frombuffer(row["change"], np.float16).reshape(weights.shape)
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (``doc_id, text, held_out``) by a model of those that are not held out.

    A text is its words and one end.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the
    training texts hold), ``train_tokens``, ``base_score`` (log10 probability by add-one counts) and ``score``
    (log10 probability by the model).  A null text is an empty one, of one token.  Rows that repeat an id are
    scored as they are, each with the text it has.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "held_out")
    training = docs.where("not held_out")
    counts = store(training.select("text").mapInArrow(_count_tokens, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    table = most_frequent(counts, TABLE_WORDS).toArrow()
    vocabulary = Vocabulary(table["word"].to_numpy().view(np.uint64), table["n"].to_numpy())
    model = fit_model(training, vocabulary, total["tokens"])
    shared = docs.sparkSession.sparkContext.broadcast((model, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, vocabulary = shared.value
        logs = np.log10(np.append(vocabulary.counts, 0) + 1)
        for batch in batches:
            for first, tokens, bounds in text_tokens(batch.column(1)):
                rank, own = vocabulary.model_ranks(tokens)
                odds = log_odds(model, own, *features(tokens, own, bounds)) / np.log(10)
                rare, unknown = own < 0, rank < 0
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (logs[rank], odds + np.where(rare, logs[rank], 0), rare.astype(np.int64), (~unknown).astype(np.int64))]
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.add.reduceat(unknown.astype(np.int32), bounds[:-1]))).astype(np.int32),
                                                 pa.array(tokens[unknown].view(np.int64)))
                rows = len(bounds) - 1
                yield pa.record_batch([batch.column(0).slice(first, rows), batch.column(2).slice(first, rows), pa.array(np.diff(bounds)), *map(pa.array, sums), lists],
                                      ["doc_id", "held_out", "n_tokens", "base", "model", "rare", "known", "unknown"])

    scored = store(docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, base double, model double, rare long, known long, unknown array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "scores")
    found = (scored.select("row", F.explode("unknown").alias("word")).join(counts, "word").groupBy("row")
             .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("others")))
    own = vocabulary.counts[:vocabulary.own][vocabulary.modelled]
    # One place is kept for all words never seen, in either model.
    everything = float(np.log10(total["tokens"] + total["words"] + 1))
    others = float(np.log10(total["tokens"] - own.sum() + total["words"] - len(own) + 1))
    more, known = F.coalesce("more", F.lit(0.0)), F.coalesce("others", F.lit(0))
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + known).alias("n_known"), F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * everything).alias("base_score"), (F.col("model") + more - F.col("rare") * others).alias("score"))
