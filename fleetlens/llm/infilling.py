"""Rearranges texts for training models to fill in the middle, and restores them.

A text is cut twice, at points that its id draws.  Its parts go out with a marker before each, in the order
prefix, suffix, middle (form ``psm``) or suffix, prefix, middle (``spm``); some texts stay as they are
(``plain``).  Every byte of a batch gets the distance to its place in the output: the differences between
neighbouring parts are put down at the cuts and summed up, and one numpy scatter builds all outputs.
Restoring finds the markers, and gathers the bytes back by distances made in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.words import Piece, pieces

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
# Of 100 texts so many stay plain, and of 100 others so many have the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20
ADDED = ("n", "form", "prefix_chars", "middle_chars", "output")


def distances(starts: np.ndarray, moves: np.ndarray, size: int) -> np.ndarray:
    """How far each of ``size`` bytes moves, given by part: where parts start, in order, and how far each moves."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(moves, prepend=0))
    return np.cumsum(steps[:size])


def arrange(data: np.ndarray, cuts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The outputs' bytes and bounds.

    ``cuts`` has a row for each text: where prefix, middle and suffix start, and the end.  ``form`` is 0 for
    plain texts (all of which is prefix), 1 for ``psm`` and 2 for ``spm``.
    """
    prefix, middle, suffix = np.diff(cuts, axis=1).T
    mark = np.where(form > 0, len(PREFIX), 0)
    bounds = np.concatenate([[0], np.cumsum(cuts[:, 3] - cuts[:, 0] + 3 * mark)])
    first = bounds[:-1]
    to_prefix = first + mark + np.where(form == 2, suffix + mark, 0)
    to_suffix = first + mark + np.where(form == 1, prefix + mark, 0)
    to_middle = first + 3 * mark + prefix + suffix
    out = np.empty(bounds[-1], np.uint8)
    moves = np.stack([to_prefix, to_middle, to_suffix], axis=1) - cuts[:, :3]
    out[np.arange(len(data)) + distances(cuts[:, :3].ravel(), moves.ravel(), len(data))] = data
    for marker, place in zip(MARKERS, (to_prefix, to_suffix, to_middle)):
        out[place[form > 0, None] + np.arange(-len(marker), 0)] = np.frombuffer(marker, np.uint8)
    return out, bounds


def restore(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts from which ``arrange`` made these outputs, as bytes and bounds."""
    moved = form > 0
    mark = np.where(moved, len(PREFIX), 0)
    # Each rearranged output holds each marker once.
    inside = np.repeat(moved, np.diff(bounds))
    after = np.repeat(bounds[:-1, None], 3, axis=1)
    for k, marker in enumerate(MARKERS):
        found = (data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2]) & inside[2:]
        after[moved, k] = np.flatnonzero(found) + len(marker)
    prefix, suffix, middle = after.T
    end = bounds[1:]
    n_prefix = np.where(form == 1, suffix - mark, np.where(form == 2, middle - mark, end)) - prefix
    n_suffix = np.where(form == 1, middle - mark, np.where(form == 2, prefix - mark, suffix)) - suffix
    out = np.concatenate([[0], np.cumsum(end - bounds[:-1] - 3 * mark)])
    starts = out[:-1, None] + np.stack([np.zeros_like(n_prefix), n_prefix, np.diff(out) - n_suffix], axis=1)
    moves = np.stack([prefix, middle, suffix], axis=1) - starts
    return data[np.arange(out[-1]) + distances(starts.ravel(), moves.ravel(), out[-1])], out


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


_FORMS = pa.array(["plain", "psm", "spm"])


def _mapped(table: DataFrame, text: str, name: str, build: Callable[[Piece, pa.RecordBatch], pa.Array]) -> DataFrame:
    """``table`` with a text column ``name``, built from runs of whole texts."""
    place = table.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(place)):
                rows = batch.slice(piece.first, piece.last - piece.first)
                yield pa.RecordBatch.from_arrays([*rows.columns, build(piece, rows)], names=[*rows.schema.names, name])

    return table.mapInArrow(run, T.StructType([*table.schema.fields, T.StructField(name, T.StringType())]))


def infill(docs: DataFrame, key: str = "doc_id", seed: int = 1) -> DataFrame:
    """Add the rearranged text of every document as ``output``, with ``n``, ``form``, ``prefix_chars`` and ``middle_chars``.

    ``n`` and the sizes of the parts count code points; the sizes are null for plain texts.  ``key`` and ``seed``
    alone draw the cuts and the form.  A null text is an empty one, a null key counts as an empty one.  Empty texts
    and those that hold a marker stay plain.  Repeated rows give equal outputs.  Other columns pass through; columns
    that have one of the added names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    text = F.coalesce("text", F.lit(""))
    drawn = docs.drop(*ADDED).withColumns({"n": F.length(text).cast("long"), "_digest": digest})
    h = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    plain = (F.col("n") == 0) | (h[2] % 100 >= 100 - PLAIN)
    for marker in MARKERS:
        plain = plain | F.contains(text, F.lit(marker.decode()))
    one, two = h[0] % (F.col("n") + 1), h[1] % (F.col("n") + 1)
    drawn = drawn.withColumn("form", F.when(plain, "plain").when(h[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    cut = F.col("form") != "plain"
    drawn = drawn.withColumns({"prefix_chars": F.when(cut, F.least(one, two)),
                               "middle_chars": F.when(cut, F.greatest(one, two) - F.least(one, two))}).drop("_digest")

    def build(piece: Piece, rows: pa.RecordBatch) -> pa.Array:
        form = pc.index_in(rows["form"], _FORMS).to_numpy(zero_copy_only=False)
        chars = np.append(np.flatnonzero(piece.data & 0xC0 != 0x80), len(piece.data))
        first = np.searchsorted(chars, piece.bounds[:-1])
        sizes = [rows[c].fill_null(0).to_numpy(zero_copy_only=False) for c in ("prefix_chars", "middle_chars")]
        middle, suffix = chars[first + sizes[0]], chars[first + sizes[0] + sizes[1]]
        end = piece.bounds[1:]
        cuts = np.stack([piece.bounds[:-1], np.where(form > 0, middle, end), np.where(form > 0, suffix, end), end], axis=1)
        return _strings(*arrange(piece.data, cuts, form))

    return _mapped(drawn, "text", "output", build)


def restore_texts(rows: DataFrame, name: str = "restored") -> DataFrame:
    """Add the text that ``output`` and ``form`` alone give back, under ``name``; a null text comes back empty."""
    def build(piece: Piece, some: pa.RecordBatch) -> pa.Array:
        form = pc.index_in(some["form"], _FORMS).to_numpy(zero_copy_only=False)
        return _strings(*restore(piece.data, piece.bounds, form))

    return _mapped(rows.drop(name), "output", name, build)
