"""Toxic texts found by a support vector machine with a subsequence string kernel.

Two words are alike by the runs of three letters that both hold, also with other letters between them: a gap
of each letter costs a factor of ``DECAY``.  So ``idxiot`` and ``i.d.i.o.t`` stay close to ``idiot``.  The kernel of
two sentences sums the likeness, sharpened by a power, of all pairs of their distinct words.  The machine sees
a sentence through its kernel with a bounded number of landmark words (the Nyström method), so its margin is a
sum over words, and each distinct word is compared with the landmarks once.

Labels belong to whole texts.  A clean text has only clean sentences; of a toxic one the machine takes the
sentence that it finds most toxic, and learns again.  A text is as toxic as its most toxic sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.words import Piece, is_space, mix, pieces

# Texts are worked on in blocks of about this size.
PIECE_BYTES = 1 << 20

DECAY = 0.8
# Letters of a subsequence lie within so many letters of a word.
REACH = 5
# A pair of words counts by this power of its likeness.
SHARPNESS = 2
# Words of a sentence; a longer one goes on as the next.  Words are cut after so many letters.
SENTENCE_WORDS, WORD_LETTERS = 32, 32
# The machine learns from at most this many texts of each label, and this many sentences of a text.
TEXTS_PER_LABEL, SENTENCES_PER_TEXT = 2000, 24
# Landmark words that tell toxic texts from clean ones, and as many frequent ones.
LANDMARKS = 64
# So many of its most toxic sentences decide on a text.
TOP = 2
# Passes over the training sentences, and subsequences looked up at a time.
ROUNDS, CODES = 4, 1 << 14

# Letters without case are 1 to 26, bytes of other letters 27 to 31; all else is no letter.
_LETTER = np.zeros(256, np.uint8)
_LETTER[65:91] = _LETTER[97:123] = np.arange(1, 27)
_LETTER[128:192] = 27 + np.arange(64) % 5
_GAPS = [(a, b) for b in range(2, REACH) for a in range(1, b)]


class Units(NamedTuple):
    """The words of a run of texts: their letters, where each begins, its hash, and its sentence and text."""

    letters: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    sentences: np.ndarray
    texts: np.ndarray


def split_units(data: np.ndarray, bounds: np.ndarray) -> Units:
    """Cut texts into sentences and words; letters that stand alone in a row are one word (``i d i o t``)."""
    n = len(data)
    space = is_space(data)
    ends = (data == 46) | (data == 33) | (data == 63)
    at = np.flatnonzero(_LETTER[data])
    if not len(at):
        none = np.zeros(0, np.int64)
        return Units(none, none, none.astype(np.uint64), none, none)
    text_start = np.zeros(n + 1, np.int64)
    np.add.at(text_start, bounds[:-1], 1)
    # Marks before each letter: spaces, sentence ends and text starts since the letter before it.
    closed = np.zeros(n, np.int64)
    closed[1:] = (space[1:] & ends[:-1]) | (data[1:] == 10)
    spaces, closes, begun = (np.cumsum(x)[at] for x in (space, closed, text_start[:n]))
    new_text = np.diff(begun, prepend=-1) > 0
    new_sentence = new_text | (np.diff(closes, prepend=-1) > 0)
    starts = np.flatnonzero(new_sentence | (np.diff(spaces, prepend=-1) > 0))
    size = np.diff(starts, append=len(at))
    joined = np.zeros(len(starts), bool)
    joined[1:] = (size[1:] == 1) & (size[:-1] == 1) & ~new_sentence[starts[1:]]
    starts = starts[~joined]
    size = np.diff(starts, append=len(at))
    # Long words go on as further words, which overlap in no letter.
    parts = -(-size // WORD_LETTERS)
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + inner * WORD_LETTERS
    letters = _LETTER[data[at]]
    place = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    hashes = np.add.reduceat(mix((place * 32 + letters).astype(np.uint64)), starts)
    first = new_sentence[starts] & (inner == 0)
    index = np.arange(len(starts))
    since = index - np.maximum.accumulate(np.where(first, index, 0))
    sentences = np.cumsum(first | (since % SENTENCE_WORDS == 0)) - 1
    return Units(letters, starts, hashes, sentences, begun[starts] - 1)


def all_units(texts: list[bytes]) -> Units:
    """The words of many texts, which are cut some at a time."""
    parts, letters, sentences = [], 0, 0
    for i in range(0, len(texts), 256):
        some = [text + b"\n" for text in texts[i:i + 256]]
        units = split_units(np.frombuffer(b"".join(some), np.uint8), np.cumsum([0, *map(len, some)]))
        parts.append((units.letters, units.starts + letters, units.hashes, units.sentences + sentences, units.texts + i))
        letters, sentences = letters + len(units.letters), sentences + int(units.sentences.max(initial=-1)) + 1
    return Units(*map(np.concatenate, zip(*parts))) if parts else split_units(np.zeros(0, np.uint8), np.zeros(1, np.int64))


def subsequences(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of every three letters within reach of each other in a word of ``size`` letters, and their weights."""
    at = np.array([(i, i + a, i + b) for a, b in _GAPS for i in range(size - b)], np.int64).reshape(-1, 3)
    return at, np.float32(DECAY) ** (at[:, 2] - at[:, 0] - 2).astype(np.float32)


def by_length(letters: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of equal length, some at a time: which they are, the codes of their subsequences, and the weights of these."""
    size = np.diff(starts, append=len(letters))
    order = np.argsort(size, kind="stable")
    for n, first, count in zip(*np.unique(size[order], return_index=True, return_counts=True)):
        at, weight = subsequences(int(n))
        step = max(1, CODES // max(1, len(weight)))
        for i in range(first, first + count if len(weight) else first, step):
            words = order[i:min(i + step, first + count)]
            a, b, c = (letters[starts[words][:, None] + at[:, k]].astype(np.int64) for k in range(3))
            yield words, (a << 10) | (b << 5) | c, weight


def landmarks(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The weight of every subsequence in each landmark word, scaled to length one."""
    table = np.zeros((1 << 15, len(starts)), np.float32)
    for words, code, weight in by_length(letters, starts):
        np.add.at(table, (code, words[:, None]), np.broadcast_to(weight, code.shape))
    return table / np.maximum(np.linalg.norm(table, axis=0), 1e-6)


def likeness(letters: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The sharpened kernel of each word with each landmark; words of fewer than three letters are like none."""
    out = np.zeros((len(starts), table.shape[1]), np.float32)
    for words, code, weight in by_length(letters, starts):
        # A word's length counts a subsequence that it holds more than once with its whole weight.
        own, which = np.unique(np.arange(len(words))[:, None] << 15 | code, return_inverse=True)
        total = np.bincount(which.ravel(), np.broadcast_to(weight, code.shape).ravel())
        length = np.sqrt(np.bincount(own >> 15, total * total)).astype(np.float32)
        out[words] = (weight @ table[code] / length[:, None]) ** SHARPNESS
    return out


class Machine(NamedTuple):
    """The landmark words with their weights, the bias, and the weights of a text's top margins in its log odds."""

    table: np.ndarray
    weights: np.ndarray
    bias: float
    odds: np.ndarray


def sentence_members(units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, by a place of each, and every (sentence, distinct word) once."""
    _, first, word = np.unique(units.hashes, return_index=True, return_inverse=True)
    pairs = np.unique(units.sentences * len(first) + word)
    return first, pairs // max(1, len(first)), pairs % max(1, len(first))


def words_at(units: Units, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of some words, and where each begins."""
    size = np.diff(units.starts, append=len(units.letters))[places]
    starts = np.cumsum(size) - size
    return units.letters[np.arange(size.sum()) + np.repeat(units.starts[places] - starts, size)], starts


def _separate(features: np.ndarray, rows: np.ndarray, label: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear machine for some rows with squared hinge loss, by Newton's method; the last feature is one for all."""
    weights = np.zeros(features.shape[1], np.float32)
    held = ridge * np.eye(features.shape[1])
    held[-1, -1] = 1e-6
    for _ in range(30):
        inside = rows[label[rows] * (features @ weights)[rows] < 1]
        some = features[inside]
        new = np.linalg.solve(held + some.T @ some, some.T @ label[inside]).astype(np.float32)
        if np.allclose(new, weights, atol=1e-5):
            break
        weights = new
    return weights


def top_margins(texts: np.ndarray, margin: np.ndarray, count: int, bias: float) -> np.ndarray:
    """The TOP greatest of each text's sentence margins, greatest first, and a one; ``bias`` where a text has fewer."""
    order = np.lexsort((-margin, texts))
    place = np.arange(len(order)) - np.searchsorted(texts[order], texts[order])
    best = np.full((count, TOP + 1), bias)
    best[:, TOP] = 1
    best[texts[order][place < TOP], place[place < TOP]] = margin[order][place < TOP]
    return best


def probability(best: np.ndarray, odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(best @ odds, -30, 30)))


def _fit_odds(best: np.ndarray, label: np.ndarray, stands_for: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on a text's top margins, by Newton's method; each row ``stands_for`` so many texts."""
    odds, held = np.zeros(TOP + 1), 1e-2 * np.eye(TOP + 1)
    for _ in range(50):
        p = probability(best, odds)
        odds = odds + np.linalg.solve((best * (stands_for * p * (1 - p))[:, None]).T @ best + held, best.T @ (stands_for * (label - p)) - held @ odds)
    return odds


def spread(units: Units, words: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """LANDMARKS of the ``words``: each time the one worth most, less the more it is like one taken before."""
    best = np.argsort(-worth, kind="stable")[:LANDMARKS * 4]
    letters, starts = words_at(units, words[best])
    alike, left = likeness(letters, starts, landmarks(letters, starts)), worth[best].copy()
    taken = []
    for _ in range(min(LANDMARKS, len(best))):
        taken.append(int(left.argmax()))
        left = np.minimum(left, worth[best] * (1 - alike[:, taken[-1]]))
        left[taken] = -np.inf
    return best[taken]


def train(units: Units, toxic: np.ndarray, stands_for: tuple[float, float] = (1.0, 1.0)) -> Machine:
    """Fit a machine to texts whose labels are ``toxic``; the same rows give the same machine.

    A clean and a toxic text ``stands_for`` so many of their kind, as a sample may hold more of one than of the other.

    Where only one label is known, or no text has a word, every text gets the share of toxic ones.
    """
    if not len(units.starts) or toxic.min() == toxic.max():
        share = (toxic.sum() + 0.5) / (len(toxic) + 2)
        return Machine(np.zeros((1 << 15, 0), np.float32), np.zeros(0, np.float32), 0.0, np.append(np.zeros(TOP), np.log(share / (1 - share))))
    first, sentence, word = sentence_members(units)
    text_of = np.zeros(units.sentences.max(initial=-1) + 1, np.int64)
    text_of[units.sentences] = units.texts
    # How many texts of each label hold a word.
    held = np.unique(text_of[sentence] * len(first) + word)
    share = [np.bincount(held[toxic[held // len(first)] == k] % len(first), minlength=len(first)) / max(1, (toxic == k).sum()) for k in (0, 1)]
    telling = spread(units, first, share[1] - share[0])
    common = np.setdiff1d(spread(units, first, share[0]), telling)
    letters, starts = words_at(units, first[np.concatenate([telling, common])])
    table = landmarks(letters, starts)
    kernel = likeness(letters, starts, table).astype(np.float64)
    value, vector = np.linalg.eigh((kernel + kernel.T) / 2)
    root = vector / np.sqrt(np.maximum(value, 1e-3))
    alike = likeness(*words_at(units, first), table)
    features = np.empty((len(text_of), table.shape[1]), np.float32)
    begins = np.searchsorted(sentence, np.arange(len(text_of) + 1))
    for i in range(0, len(text_of), 1024):
        some = begins[i:i + 1025]
        features[i:i + 1024] = np.add.reduceat(alike[word[some[0]:some[-1]]], some[:len(features[i:i + 1024])] - some[0])
    mapped = np.empty((len(features), features.shape[1] + 1), np.float32)
    np.matmul(features, root.astype(np.float32), out=mapped[:, :-1])
    mapped[:, -1] = 1
    clean = toxic[text_of] == 0
    margin = features[:, :len(telling)].sum(axis=1)
    for _ in range(ROUNDS):
        # The most toxic sentences of each toxic text.
        order = np.lexsort((-margin, text_of))
        place = np.arange(len(order)) - np.searchsorted(text_of[order], text_of[order])
        chosen = order[(place < TOP) & ~clean[order]]
        rows = np.concatenate([np.flatnonzero(clean), chosen])
        weights = _separate(mapped, rows, np.where(clean, -1, 1).astype(np.float32))
        margin = mapped @ weights
    odds = _fit_odds(top_margins(text_of, margin, len(toxic), weights[-1]), toxic, np.array(stands_for)[toxic])
    return Machine(table, (root @ weights[:-1]).astype(np.float32), float(weights[-1]), odds)


def sentence_margins(machine: Machine, units: Units) -> tuple[np.ndarray, np.ndarray]:
    """The text and the margin of every sentence."""
    first, sentence, word = sentence_members(units)
    value = likeness(*words_at(units, first), machine.table) @ machine.weights
    texts = np.zeros(units.sentences.max(initial=-1) + 1, np.int64)
    texts[units.sentences] = units.texts
    return texts, np.bincount(sentence, value[word], len(texts)) + machine.bias


def blocks(piece: Piece) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A piece as bytes and bounds; a very long text in blocks that end at a space, where there is one."""
    if len(piece.data) <= 2 * PIECE_BYTES:
        yield piece.data, piece.bounds
        return
    at = 0
    while at < len(piece.data):
        spaces = np.flatnonzero(is_space(piece.data[at + PIECE_BYTES:at + 2 * PIECE_BYTES]))
        end = min(len(piece.data), at + PIECE_BYTES + (int(spaces[0]) + 1 if len(spaces) else PIECE_BYTES))
        yield piece.data[at:end], np.array([0, end - at])
        at = end


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letters of some sentences of each text, spread evenly over it: words apart by spaces, sentences by line ends."""
    letter = np.concatenate([[0], np.arange(97, 123), np.arange(128, 133)]).astype(np.uint8)
    for batch in batches:
        found = []
        for text in batch.column(0):
            lines = []
            for piece in pieces(pa.array([text.as_py()]), PIECE_BYTES):
                for data, bounds in blocks(piece):
                    units = split_units(data, bounds)
                    words = np.split(letter[units.letters], units.starts[1:]) if len(units.starts) else []
                    cut = np.flatnonzero(np.diff(units.sentences, prepend=-1))
                    lines += [b" ".join(w.tobytes() for w in words[i:j]) for i, j in zip(cut, [*cut[1:], len(words)])]
            take = np.unique(np.linspace(0, len(lines) - 1, min(len(lines), SENTENCES_PER_TEXT)).astype(int)) if lines else []
            found.append(b"\n".join(lines[i] for i in take))
        yield pa.record_batch([pa.array(found, pa.binary()), batch.column(1)], ["letters", "toxic"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> Machine:
    """Train on a bounded sample of the texts of ``docs`` that ``labels`` (``key``, ``toxic`` 0 or 1) marks.

    Equal texts are drawn once for each label.  Rows without a text or a label are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select(key, F.col("toxic").cast("int").alias("toxic"))
    texts = docs.where("text is not null").select(key, F.xxhash64("text").alias("_text"))
    rows = texts.join(known, key).groupBy("toxic", "_text").agg(F.min(key).alias(key))
    counts = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("toxic") == label, TEXTS_PER_LABEL / count).otherwise(share)
    chosen = rows.where(F.pmod(F.col("_text"), F.lit(1_000_003)) < share * 1_000_003).select(key, "toxic")
    # About TEXTS_PER_LABEL ids for each of the two labels.
    sample = (docs.where("text is not null").select(key, "text").join(F.broadcast(chosen), key).select("text", "toxic")
              .mapInArrow(_sample, "letters binary, toxic int").toArrow().combine_chunks()
              .sort_by([("toxic", "ascending"), ("letters", "ascending")]))
    return train(all_units(sample["letters"].to_pylist()), sample["toxic"].to_numpy(),
                 tuple(max(1.0, counts.get(label, 0) / TEXTS_PER_LABEL) for label in (0, 1)))


def score_toxicity(docs: DataFrame, machine: Machine, name: str = "score") -> DataFrame:
    """Add to ``docs`` how likely each whole text is toxic, 0 to 1, under ``name``.

    A null text counts as an empty one, which like all texts without a word has no evidence against it.
    Other columns pass through; one called ``name`` is replaced.
    """
    docs = docs.drop(name)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(len(batch))
            for piece in pieces(batch.column(place), PIECE_BYTES):
                parts = [sentence_margins(machine, split_units(*block)) for block in blocks(piece)]
                texts, margins = (np.concatenate(p) for p in zip(*parts))
                best = top_margins(texts, margins, piece.last - piece.first, machine.bias)
                found[piece.first:piece.last] = probability(best, machine.odds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
