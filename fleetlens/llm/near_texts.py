"""Near-duplicate documents by MinHash: fast similarity sketches, banding and exact verification.

Sketches follow Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017): in each round every
shingle throws one hashed value into one hashed bin, and later rounds only fill what is still empty, so
that a sketch costs about one pass over the shingles, each coordinate fills, and two sketches agree in a
coordinate with probability equal to the sets' Jaccard similarity, with strong concentration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.tables import block_pairs, frugal, store
from fleetlens.llm.words import mix, pieces, split

SHINGLE_WORDS = 5
# Coordinates of a band, and how many pairs just similar enough may share no band.
BAND_ROWS, MISSED = 7, 1e-6
# Shingles of one slice of a family of candidates: 32 MB of hashes in a task that compares two slices.
SLICE_SHINGLES = 2_000_000

_PLACES = np.random.default_rng(5).integers(1, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_PIECE = 1 << 20


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int = _PIECE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, all texts' distinct shingle hashes end to end, and their bounds.

    A text of one to four words has its whole word sequence as its one shingle; without words it has none.
    """
    n = SHINGLE_WORDS
    for piece in pieces(column, size):
        words = split(piece)
        h = words.hashes
        runs = sum((h[i:len(h) - n + 1 + i] * _PLACES[i] for i in range(n)), np.zeros(max(0, len(h) - n + 1), np.uint64))
        runs = mix(runs)
        sets = []
        for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if hi - lo >= n:
                own = np.sort(runs[lo:hi - n + 1])
                sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
            elif hi > lo:
                sets.append(mix((h[lo:hi] * _PLACES[:hi - lo]).sum(keepdims=True), hi - lo))
            else:
                sets.append(h[:0])
        bounds = np.zeros(len(sets) + 1, np.int64)
        np.cumsum([len(s) for s in sets], out=bounds[1:])
        yield piece.first, np.concatenate(sets), bounds


def sketches(values: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each set ``values[bounds[i]:bounds[i + 1]]``; none may be empty."""
    sets = len(bounds) - 1
    table = np.full(sets * bins, _EMPTY)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    for step in range(2 * bins):
        x = mix(values, step)
        value = np.uint64(step << 50) | (x * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(14))
        if step < bins:
            place = ((x >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            place = step - bins
        # The step leads the value, so a coordinate that an earlier step filled stays as it is.
        np.minimum.at(table, owner * bins + place, value)
        open_sets = (table.reshape(sets, bins) == _EMPTY).any(axis=1)
        if not open_sets.any():
            break
        keep = open_sets[owner]
        if not keep.all():
            values, owner = values[keep], owner[keep]
    return table.reshape(sets, bins)


def banding(percent: int) -> tuple[int, int]:
    """Coordinates of a band and number of bands that miss at most ``MISSED`` of the pairs at similarity ``percent`` / 100.

    Bands get shorter where fewer than a fifth of such pairs would share one.
    """
    like = min(percent, 99) / 100
    rows = max(1, min(BAND_ROWS, int(math.log(0.2) / math.log(like))))
    return rows, math.ceil(math.log(MISSED) / math.log(1 - like ** rows))


def _sketch_batches(percent: int):
    rows, bands = banding(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in shingle_sets(batch.column(1)):
                count = np.diff(bounds)
                full = np.flatnonzero(count)
                keys = np.zeros((len(count), bands), np.uint64)
                marks = np.zeros((2, len(count)), np.uint64)
                if len(full):
                    starts = bounds[full]
                    table = sketches(values, np.append(starts, bounds[-1]), rows * bands).reshape(len(full), bands, rows)
                    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands))
                    for i in range(rows):
                        key = mix(key ^ table[:, :, i], i)
                    keys[full] = key
                    marks[:, full] = np.add.reduceat(values, starts), np.add.reduceat(mix(values, 77), starts)
                yield pa.record_batch([
                    batch.column(0).slice(first, len(count)), pa.array(count), *(pa.array(m.view(np.int64)) for m in marks),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.view(np.int64).ravel()),
                ], ["doc_id", "n_shingles", "mark_a", "mark_b", "keys"])
    return sketch


def linked_sets(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set of its component, where sets link at Jaccard >= ``percent`` / 100.

    Grows one component at a time and compares only with sets not yet reached, so that a group of
    copies costs about one pass.  Shingles that no other set holds are counted, not compared.
    """
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    _, code, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[code] > 1
    code, owner = code[shared], owner[shared]
    # At most the shared shingles can be common to two sets, and their union holds all of either.
    common = np.bincount(owner, minlength=len(size))
    label = np.arange(len(size))
    left = 100 * common >= percent * size
    marked = np.zeros(len(count), bool)
    keep = left[owner]
    code, owner = code[keep], owner[keep]
    spans = np.searchsorted(owner, np.arange(len(size) + 1))
    sets = {i: code[spans[i]:spans[i + 1]] for i in np.flatnonzero(left)}
    for seed in np.flatnonzero(left):
        if not left[seed]:
            continue
        left[seed], queue = False, [seed]
        while queue:
            one = queue.pop()
            marked[sets[one]] = True
            both = np.bincount(owner[marked[code]], minlength=len(size))
            marked[sets[one]] = False
            near = np.flatnonzero(left & (100 * both >= percent * (size + size[one] - both)))
            label[near], left[near] = seed, False
            queue.extend(near)
            if len(near) > 16:
                keep = left[owner]
                code, owner = code[keep], owner[keep]
    return label


def _family_links(percent: int):
    def links(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        parts = list(shingle_sets(table.column("text").take(pa.array(order))))
        values = np.concatenate([p[1] for p in parts])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
        label = linked_sets(values, bounds, percent)
        joined = np.flatnonzero(label != np.arange(len(label)))
        ids = ids[order]
        return pa.table({"a": ids[joined], "b": ids[label[joined]]})
    return links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The near-duplicate group of every document of ``docs`` (columns ``doc_id`` and ``text``).

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at least
    ``percent`` / 100, confirmed on the full sets.  Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, the document's own included) and ``kept`` (it is that one).

    Null texts and texts without words have no shingles and no links.  Rows that repeat an id are one
    document if their texts agree; other columns are ignored.  Equal sets are joined by their hash
    before banding, so a group of copies counts as one set.  Documents that share a band with a third
    form a family, whose texts meet in slices of bounded size; all of a family's links are looked at.
    """
    docs = docs.select("doc_id", "text")
    found = store(docs.mapInArrow(
        frugal(_sketch_batches(percent)), "doc_id long, n_shingles long, mark_a long, mark_b long, keys array<long>"), "sketches")
    some = found.where("n_shingles > 0")
    equal = some.groupBy("mark_a", "mark_b", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = some.join(equal, ["mark_a", "mark_b", "n_shingles"]).select("doc_id", "first")
    bands = (some.join(equal.select(F.col("first").alias("doc_id"), "mark_a", "mark_b"), ["doc_id", "mark_a", "mark_b"])
             .select("doc_id", F.explode("keys").alias("key")))
    shared = bands.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    stars = bands.join(shared, "key").where("doc_id > low").select("doc_id", "low")
    families = (connected_components(stars).withColumnRenamed("id", "doc_id")
                .join(some.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id"))
    dealt = block_pairs(families, ["component"], "doc_id", "n_shingles", SLICE_SHINGLES)
    links = (docs.join(dealt, "doc_id").groupBy("component", "low", "high")
             .applyInArrow(_family_links(percent), "a long, b long"))
    groups = connected_components(copies.union(links))
    return (found.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
