"""Near-duplicate vectors by spherical-cap filters from random product codes.

Filters are directions put together from one code word for each block of coordinates (Becker, Ducas, Gama and
Laarhoven, "New directions in nearest neighbor searching", 2016).  A vector joins every filter whose direction
it exceeds a height towards; those are decoded block by block, without a look at most directions.  Vectors
that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.tables import block_pairs, store

BLOCKS, TURNS = 2, 16
# Random pairs at the threshold that must all share a filter: about one pair in so many is missed.
TRIALS = 3000
# Vectors of one filter that meet in a task, in two slices of that many at most.
SLICE_ROWS = 4000


class Caps:
    """The filters for vectors of ``size`` numbers: in each of several turned spaces, code words for each
    block of coordinates, and the height to exceed."""

    def __init__(self, size: int, vectors: int, cosine: float):
        random = np.random.default_rng(size)
        # More vectors get more and so higher filters, which keeps a filter's share of them small.
        words = int(np.clip(64 * (vectors / 50_000) ** 0.25, 32, 256))
        cuts = np.linspace(0, size, BLOCKS + 1).astype(int)
        self.blocks = [slice(*cut) for cut in zip(cuts[:-1], cuts[1:])]
        self.turns = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(TURNS)]
        self.words = []
        for _ in range(TURNS):
            code = [random.normal(size=(b.stop - b.start, words)) for b in self.blocks]
            self.words.append([c / np.maximum(np.linalg.norm(c, axis=0), 1e-9) / np.sqrt(BLOCKS) for c in code])
        self.height = self._height(random, size, cosine)

    def _height(self, random: np.random.Generator, size: int, cosine: float) -> float:
        """The largest height at which each of ``TRIALS`` random pairs at ``cosine`` shares a filter."""
        one, other = random.normal(size=(2, TRIALS, size))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        other -= (other * one).sum(axis=1, keepdims=True) * one
        other = cosine * one + np.sqrt(1 - cosine ** 2) * other / np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-9)
        best = np.full(TRIALS, -1.0)
        for turn, code in zip(self.turns, self.words):
            for first in range(0, TRIALS, 100):
                part = slice(first, first + 100)
                sums = []
                for vectors in (one[part] @ turn, other[part] @ turn):
                    total = np.zeros((len(vectors), 1))
                    for block, word in zip(self.blocks, code):
                        total = (total[:, :, None] + (vectors[:, block] @ word)[:, None, :]).reshape(len(vectors), -1)
                    sums.append(total)
                best[part] = np.maximum(best[part], np.minimum(*sums).max(axis=1))
        return float(best.min())

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter of every direction that a vector (of length 1) exceeds the height towards."""
        found = []
        for number, (turn, code) in enumerate(zip(self.turns, self.words)):
            turned = vectors @ turn
            parts = [turned[:, block] @ word for block, word in zip(self.blocks, code)]
            row, name, height = np.arange(len(vectors)), np.full(len(vectors), number), np.zeros(len(vectors))
            for k, part in enumerate(parts):
                # What the blocks to come can add at most.
                rest = sum((p.max(axis=1) for p in parts[k + 1:]), np.zeros(len(vectors)))
                total = height[:, None] + part[row]
                at, word = np.nonzero(total >= (self.height - rest)[row][:, None])
                row, name, height = row[at], name[at] * part.shape[1] + word, total[at, word]
            found.append((row, name))
        return tuple(np.concatenate(x) for x in zip(*found))


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of usable vectors, and those vectors in double precision at length 1 (all of one size)."""
    column = column.cast(pa.list_(pa.float64()))
    table = np.stack([np.asarray(v.values.to_numpy(zero_copy_only=False), float) for v in column])
    top = np.abs(table).max(axis=1, keepdims=True)
    good = np.flatnonzero(np.isfinite(top[:, 0]) & (top[:, 0] > 0))
    table = table[good] / top[good]
    return good, table / np.linalg.norm(table, axis=1, keepdims=True)


def _join_filters(caps: dict[int, Caps]):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(1)])
            for size in np.unique(sizes).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                for first in range(0, len(part), 500):
                    some = part.slice(first, 500)
                    good, unit = _unit(some.column(1))
                    row, code = caps[size].decode(unit)
                    yield pa.record_batch([some.column(0).take(pa.array(good[row])), pa.array(code)], ["rep", "filter"])
    return join


def _compare(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares neighbours of equal key at growing distance in the sorted rows."""
        kept = None
        for batch in _with_end(batches):
            some = [b for b in (kept, batch) if b is not None and len(b)]
            if not some:
                continue
            rows = pa.Table.from_batches(some).combine_chunks()
            key = np.stack([rows[c].to_numpy() for c in ("group_key", "low", "high")])
            cut = len(rows)
            if batch is not None:
                # The last group may go on in the next batch.
                cut = int(np.flatnonzero((key != key[:, -1:]).any(axis=0))[-1]) + 1 if (key != key[:, -1:]).any() else 0
                kept = rows.slice(cut).combine_chunks().to_batches()[0]
            if cut:
                yield from _links(rows.slice(0, cut), key[:, :cut], cosine)
    return compare


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if len(b))
    yield None


def _links(rows: pa.Table, key: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    ids, part = rows["rep"].to_numpy(), rows["slice"].to_numpy()
    unit = np.full((len(rows), max(len(v) for v in rows["embedding"])), 0.0)
    for i, v in enumerate(rows["embedding"].combine_chunks()):
        unit[i, :len(v)] = v.values.to_numpy(zero_copy_only=False)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for gap in range(1, len(rows)):
        left = np.flatnonzero((key[:, gap:] == key[:, :-gap]).all(axis=0))
        if not len(left):
            break
        right = left + gap
        # Rows of one slice meet where low is high; elsewhere only rows of different slices do.
        once = (key[1, left] == key[2, left]) | (part[left] != part[right])
        left, right = left[once], right[once]
        for first in range(0, len(left), 20_000):
            a, b = left[first:first + 20_000], right[first:first + 20_000]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
            if near.any():
                a, b = ids[a[near]], ids[b[near]]
                yield pa.record_batch([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Direct links and groups of ``vectors`` (``vec_id``, ``embedding``, ``label``) at ``cosine`` or above.

    Only vectors with equal, non-null labels and equal sizes are compared, in double precision.  Returns
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id reachable, its own
    included) and ``kept`` (it is that one).  Vectors that are null, empty, zero or hold null or non-finite
    numbers link with nothing.  Equal vectors of a label are compared as one and counted as many.
    """
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select("vec_id", "embedding", "label")
    known = rows.where(usable).select("vec_id", "label", "embedding", F.sha2(F.to_json("embedding"), 256).alias("mark"))
    known = store(known, "vectors")
    classes = known.groupBy("label", "mark").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    sizes = {r["size"]: r["n"] for r in known.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).collect()}
    caps = {size: Caps(size, n, cosine) for size, n in sizes.items()}
    reps = store(known.join(classes.select(F.col("rep").alias("vec_id"), "label", "mark"), ["vec_id", "label", "mark"])
                 .select(F.col("vec_id").alias("rep"), "embedding", "label"), "vectors")
    joined = (reps.select("rep", "embedding").mapInArrow(_join_filters(caps), "rep long, filter long").join(reps, "rep")
              .select("rep", "embedding", F.xxhash64("label", "filter", F.size("embedding")).alias("group_key"), F.lit(1).alias("one")))
    joined = store(joined, "filters")
    dealt = block_pairs(joined, ["group_key"], "rep", "one", SLICE_ROWS)
    links = store(dealt.repartition("group_key", "low", "high").sortWithinPartitions("group_key", "low", "high")
                  .select("rep", "embedding", "group_key", "low", "high", "slice")
                  .mapInArrow(_compare(cosine), "a long, b long").distinct(), "links")
    both = links.union(links.select("b", "a"))
    others = (both.join(classes.select(F.col("rep").alias("b"), "copies"), "b").groupBy(F.col("a").alias("rep"))
              .agg(F.sum("copies").alias("others")))
    members = known.select("vec_id", "label", "mark").join(classes, ["label", "mark"]).select("vec_id", "rep", "copies")
    groups = connected_components(links)
    linked = (members.join(others, "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
              .select("vec_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "rep").alias("component_id")))
    return (rows.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
