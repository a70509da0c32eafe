"""Benchmark passages in documents: CGK embedding, bit-sampling LSH and exact edit distance, over words.

A random walk over a word sequence (Chakraborty, Goldenberg and Koucky, "Streaming algorithms for embedding
and computing edit distance", 2016) copies the current word at each step and moves on if a random bit of the
step and word says so.  Two sequences with few edits walk in step again soon after each edit, so their copies
differ in few places, and hashes of a few sampled places agree often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import Words, mix, pieces, split

# A passage matches an item if at most this share of the item's words is edited.
EDITS = 0.2
# Items below this many words are not searched for; they occur in clean text by chance.
LEAST_WORDS = 6
# Walks, samples of each walk, and places in a sample.
WALKS, SAMPLES, PLACES = 6, 12, 2
# Text of the items held in a task at a time; a larger benchmark is searched for in several passes.
PASS_BYTES = 1 << 25

_SEED_WORDS = 3
_SLOTS = 1 << 20
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32


def allowed_edits(words: np.ndarray | int) -> np.ndarray | int:
    return np.floor(np.asarray(words) * EDITS + 1e-9).astype(np.int64)


def plain_words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """For runs of texts: the first row and the words, in lower case and without ASCII punctuation."""
    for piece in pieces(pc.utf8_lower(texts)):
        yield piece.first, split(piece._replace(data=_PLAIN.take(piece.data.astype(np.intp), mode="wrap")))


def _seeds(hashes: np.ndarray) -> np.ndarray:
    """A hash of every three neighbouring words."""
    n = max(0, len(hashes) - _SEED_WORDS + 1)
    return mix(mix(mix(hashes[:n]) ^ hashes[1:n + 1]) ^ hashes[2:n + 2])


def walk_keys(sequences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of the sampled places of every walk over each row's first ``lengths`` words."""
    random = np.random.default_rng(16)
    rows, steps = np.arange(len(lengths)), int(1.5 * lengths.max()) + 1
    keys = []
    for walk in range(WALKS):
        copies = np.zeros((len(lengths), steps), np.uint64)
        at = np.zeros(len(lengths), np.int64)
        for step in range(steps):
            word = np.where(at < lengths, sequences[rows, np.minimum(at, lengths - 1)], np.uint64(0))
            copies[:, step] = word
            at += (mix(word, 1 + step * WALKS + walk) >> np.uint64(63)).astype(np.int64)
        for sample in range(SAMPLES):
            key = lengths.astype(np.uint64) + np.uint64(1000 * (walk * SAMPLES + sample))
            for share in random.random(PLACES):
                key = mix(key) ^ copies[rows, (share * 1.5 * lengths).astype(np.int64)]
            keys.append(mix(key))
    return np.stack(keys, axis=1)


def least_edits(items: np.ndarray, lengths: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The edit distance of each item (its first ``lengths`` words) to the closest run of words of its text row."""
    place = np.arange(texts.shape[1] + 1)
    cost = np.zeros((len(items), len(place)), np.int64)
    found = np.zeros(len(items), np.int64)
    for i in range(int(lengths.max(initial=0))):
        step = cost + 1
        step[:, 1:] = np.minimum(step[:, 1:], cost[:, :-1] + (texts != items[:, i:i + 1]))
        cost = np.minimum.accumulate(step - place, axis=1) + place
        done = lengths == i + 1
        found[done] = cost[done].min(axis=1)
    return found


class Passages:
    """An index of benchmark items that finds them in text columns."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array):
        self.item_ids = item_ids
        found = [w.hashes[lo:hi] for _, w in plain_words(texts) for lo, hi in zip(w.bounds[:-1], w.bounds[1:])]
        size = np.array([len(h) for h in found], np.int64)
        self.rows = np.flatnonzero(size >= LEAST_WORDS)
        self.lengths = size[self.rows]
        self.words = np.zeros((len(self.rows), int(self.lengths.max(initial=1))), np.uint64)
        for k, row in enumerate(self.rows):
            self.words[k, :size[row]] = found[row]
        if not len(self.rows):
            return
        keys = walk_keys(self.words, self.lengths)
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys, self.owner = keys.ravel()[order], order // keys.shape[1]
        seeds = [_seeds(found[row]) for row in self.rows]
        # What a seed says about a window: where it begins before the seed, and its length.
        self.seeds = np.concatenate(seeds)
        self.before = np.concatenate([np.arange(len(s)) for s in seeds])
        self.size = np.repeat(self.lengths, [len(s) for s in seeds])
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.before, self.size = self.seeds[order], self.before[order], self.size[order]
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[self.seeds & np.uint64(_SLOTS - 1)] = True

    def _windows(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Item-sized windows of the texts that could match: text row, length, words, and words with a margin.

        Few enough edits leave three neighbouring words of an item as they are, so windows are laid through
        all places where three words of an item stand, and nowhere else.
        """
        rows, sizes, wide = [], [], []
        margin = int(allowed_edits(self.lengths.max()))
        span = np.arange(-margin, self.words.shape[1] + margin)
        for first, words in plain_words(texts):
            seeds = _seeds(words.hashes)
            hits = np.flatnonzero(self.slots[(seeds & np.uint64(_SLOTS - 1)).astype(np.int64)])
            low, high = (np.searchsorted(self.seeds, seeds[hits], side) for side in ("left", "right"))
            count = high - low
            if not count.sum():
                continue
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            hit = np.repeat(hits, count)
            row = np.searchsorted(words.bounds, hit, "right") - 1
            start, size = hit - self.before[entry], self.size[entry]
            start, size, row = np.unique(np.stack([start, size, row]), axis=1)
            at = start[:, None] + span
            inside = (at >= words.bounds[row][:, None]) & (at < words.bounds[row + 1][:, None]) & (span < (size + allowed_edits(size))[:, None])
            wide.append(np.where(inside, words.hashes[np.clip(at, 0, len(words.hashes) - 1)], np.uint64(1)))
            rows.append(row + first)
            sizes.append(size)
        if not rows:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros((0, 1), np.uint64), np.zeros((0, 1), np.uint64)
        wide = np.concatenate(wide)
        return np.concatenate(rows), np.concatenate(sizes), wide[:, margin:margin + self.words.shape[1]], wide

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item (its row in the benchmark) and edits of every item found in the texts, each pair once."""
        none = np.zeros(0, np.int64)
        if not len(self.rows):
            return none, none, none
        row, size, window, wide = self._windows(texts)
        if not len(row):
            return none, none, none
        found = []
        for first in range(0, len(row), 20_000):
            part = slice(first, first + 20_000)
            keys = walk_keys(window[part], size[part])
            flat = keys.ravel()
            low, high = np.searchsorted(self.keys, flat, "left"), np.searchsorted(self.keys, flat, "right")
            count = high - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            pairs = np.unique(np.stack([np.repeat(np.arange(len(flat)) // keys.shape[1], count), self.owner[entry]]), axis=1)
            if pairs.shape[1]:
                at, item = pairs
                edits = least_edits(self.words[item], self.lengths[item], wide[part][at])
                good = edits <= allowed_edits(self.lengths[item])
                found.append(np.stack([row[part][at[good]], self.rows[item[good]], edits[good]]))
        if not found:
            return none, none, none
        rows, items, edits = np.concatenate(found, axis=1)
        order = np.lexsort((edits, items, rows))
        rows, items, edits = rows[order], items[order], edits[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (items[1:] != items[:-1])
        return rows[new], items[new], edits[new]


def _passes(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's distinct items as indexes of bounded size."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // PASS_BYTES + 1
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").toArrow()
        yield Passages(part["item_id"].combine_chunks(), part["text"].combine_chunks())


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every item of ``benchmark`` (``item_id``, ``text``) that stands in a text of ``docs`` (``doc_id``, ``text``).

    An item matches where a run of the text's words is at most a fifth of the item's words away from it in
    edits; case and ASCII punctuation don't count.  Returns ``doc_id``, ``item_id`` and ``edits``, one row for each pair.  Null and empty texts, and
    items of fewer than ``LEAST_WORDS`` words, match nothing.
    """
    found = None
    for passages in _passes(benchmark):
        def search(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, items, edits = passages.find(batch.column(1))
                yield pa.record_batch([batch.column(0).take(pa.array(rows)), passages.item_ids.take(pa.array(items)).cast(pa.int64()), pa.array(edits)],
                                      ["doc_id", "item_id", "edits"])

        part = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, edits long")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds an item of ``benchmark``; all columns pass through."""
    place = docs.columns.index("text")
    for passages in _passes(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[passages.find(batch.column(place))[0]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
