"""Repeated passages across documents, by common-prefix intervals of suffix arrays.

A passage repeats if a string of ``LENGTH`` bytes also starts in another document.  Every such string holds
``GRAM``-byte strings, and equal ones have the same smallest hash among them.  So the text is cut into runs of
neighbouring strings that share that hash; runs whose hash occurs in one document only are done, and the text
of the others is gathered by hash.  There a suffix array with its common prefixes gives all maximal repeats.

Texts travel as compressed blocks, and messages between blocks and hash ranges as packed arrays, one row for
each block and range, the way a shuffle has one segment for each of its map and reduce tasks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import frugal, frugal_group, store
from fleetlens.llm.words import Piece, mix, pieces

LENGTH = 50
GRAM = 16
BLOCK_BYTES = 1 << 21
# Ranges that a task takes one after the other from the part it has got, which bounds its memory.
FINE = 64
# Neighbouring strings in a run, whose fates fit into the bits of a number.
_RUN = 64
_STRINGS = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C17)
_BYTES = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)


def codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit number for each byte."""
    return _BYTES.take(data.astype(np.intp), mode="wrap")


class Runs(NamedTuple):
    """Runs of neighbouring strings by start and count, with the hash they share and their text's row."""

    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    row: np.ndarray


_STEP = 1 << 18
_POWERS, _INVERSES = (np.multiply.accumulate(np.array([1] + [base] * (_STEP + 256), np.uint64))
                      for base in (int(_FACTOR), pow(int(_FACTOR), -1, 1 << 64)))


def _span_hashes(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of the short byte strings that begin at the rising places ``start``."""
    found = np.empty(len(start), np.uint64)
    cuts = np.searchsorted(start, np.arange(0, len(data) + _STEP, _STEP))
    for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        part = data[number * _STEP:(number + 1) * _STEP + 255]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes(part) * _POWERS[:len(part)], out=sums[1:])
        at = start[a:b] - number * _STEP
        found[a:b] = (sums[at + size[a:b]] - sums[at]) * _INVERSES[at]
    return mix(found, 3) ^ mix(size.astype(np.uint64))


def _sliding_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` (a power of two) neighbouring values."""
    factor = [int(_FACTOR)]
    while 1 << len(factor) <= width:
        factor.append(factor[-1] ** 2 % (1 << 64))
    for step, power in zip(range(width.bit_length() - 1), factor):
        shift = 1 << step
        values = values[:-shift] * np.uint64(power) + values[shift:]
    return values


def string_runs(piece: Piece) -> Runs:
    """All strings of ``LENGTH`` bytes within the texts of a piece, in runs that share their smallest hash."""
    n = len(piece.data) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.astype(np.uint64), none)
    least = _sliding_hash(codes(piece.data), GRAM)
    least = least ^ (least >> np.uint64(29))
    least *= np.uint64(0xBF58476D1CE4E5B9)
    width, done = LENGTH - GRAM + 1, 1
    while done < width:
        shift = min(done, width - done)
        least = np.minimum(least[:-shift], least[shift:])
        done += shift
    # Strings may not reach over the end of their text.
    over = np.zeros(n + 1, np.int64)
    np.add.at(over, np.minimum(np.maximum(piece.bounds[1:] - LENGTH + 1, piece.bounds[:-1]), n), 1)
    np.add.at(over, np.minimum(piece.bounds[1:], n), -1)
    inside = np.cumsum(over[:-1]) == 0
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, n))
    start, count = start[inside[start]], count[inside[start]]
    parts = -(-count // _RUN)
    if (parts > 1).any():
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, count = np.repeat(start, parts) + part * _RUN, np.minimum(np.repeat(count, parts) - part * _RUN, _RUN)
    return Runs(start, count, mix(least[start]), np.searchsorted(piece.bounds, start, "right") - 1)


def suffix_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes ``data[starts[i]:ends[i]]``, and each one's common prefix with the one before."""
    width = int((ends - starts).max())
    padded = np.concatenate([data, np.zeros(width + 8, np.uint8)])
    words = []
    for shift in range(0, width, 8):
        word = np.lib.stride_tricks.sliding_window_view(padded, 8)[starts + shift].copy().view(">u8").ravel().astype(np.uint64)
        extra = np.clip(starts + shift + 8 - ends, 0, 8).astype(np.uint64)
        words.append(np.where(extra == 8, np.uint64(0), word >> (extra * np.uint64(8) % np.uint64(64)) << (extra * np.uint64(8) % np.uint64(64))))
    order = np.lexsort((ends - starts, *words[::-1]))
    prefix, same = np.zeros(len(order), np.int64), np.ones(len(order) - 1, bool)
    for word in words:
        word = word[order]
        differ = word[1:] ^ word[:-1]
        # Equal leading bytes, from the highest bit that differs; the bit below it is cleared against rounding up.
        high = np.frexp((differ & ~(differ >> np.uint64(1))).astype(np.float64))[1]
        equal = np.where(differ == 0, 8, (64 - np.minimum(high, 64)) // 8)
        prefix[1:] += np.where(same, equal, 0)
        same &= differ == 0
    size = (ends - starts)[order]
    prefix[1:] = np.minimum(prefix[1:], np.minimum(size[1:], size[:-1]))
    return order, prefix


def prefix_intervals(prefix: np.ndarray, skip: np.ndarray, least: int) -> np.ndarray:
    """The common-prefix intervals of a suffix array: rows of prefix length, first and last place.

    One scan with a stack gives the nodes of the interval tree from length ``least`` on.  Stretches whose
    first place is in ``skip`` are passed over.
    """
    found = []
    breaks = np.flatnonzero(np.append(prefix, 0) < least)
    for low, high in zip(breaks[:-1].tolist(), breaks[1:].tolist()):
        if high - low < 2 or skip[low]:
            continue
        stack = []
        for place, length in enumerate(prefix[low + 1:high].tolist(), low + 1):
            first = place - 1
            while stack and stack[-1][0] > length:
                top, first = stack.pop()
                found.append((top, first, place - 1))
            if not stack or stack[-1][0] < length:
                stack.append((length, first))
        found.extend((top, first, high - 1) for top, first in reversed(stack))
    return np.array(found, np.int64).reshape(-1, 3)


def maximal_repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, left: np.ndarray, least: int = LENGTH):
    """All maximal repeats of at least ``least`` bytes among the suffixes ``data[starts[i]:ends[i]]``.

    ``left`` holds what stands before each suffix; it must tell suffixes apart that nothing stands before.
    A repeat is maximal if its occurrences differ in it, as they do in what follows.  Returns the order of the
    suffixes and rows of length, first and last place: the places between are all occurrences of a repeat.
    """
    order, prefix = suffix_array(data, starts, ends)
    changes = np.zeros(len(order), np.int64)
    np.cumsum(left[order][1:] != left[order][:-1], out=changes[1:])
    breaks = np.flatnonzero(np.append(prefix, 0) < least)
    skip = np.zeros(len(order) + 1, bool)
    skip[breaks[:-1]] = changes[breaks[1:] - 1] == changes[breaks[:-1]]
    found = prefix_intervals(prefix, skip, least)
    return order, found[changes[found[:, 2]] > changes[found[:, 1]]]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for piece in pieces(batch.column(1), BLOCK_BYTES):
            ids = batch.column(0).slice(piece.first, piece.last - piece.first).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.record_batch([pa.array([uuid.uuid4().hex]), *(pa.array([x], pa.binary()) for x in (
                ids.tobytes(), piece.bounds.tobytes(), packer.compress(piece.data.tobytes())))], ["block", "ids", "bounds", "data"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, so that only one at a time is copied."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


class Block:
    """A block's texts, their runs, and the distinct keys of these."""

    def __init__(self, row: dict):
        self.ids, self.bounds = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["bounds"], np.int64)
        self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"]), np.uint8) if self.bounds[-1] else np.zeros(0, np.uint8)
        found, first = [], 0
        while first < len(self.ids):
            last = max(first + 1, int(np.searchsorted(self.bounds, self.bounds[first] + (1 << 18), "right")) - 1)
            low = self.bounds[first]
            runs = string_runs(Piece(first, last, self.data[low:self.bounds[last]], self.bounds[first:last + 1] - low))
            found.append((runs.start + low, runs.count, runs.key, runs.row + first))
            first = last
        self.runs = Runs(*(np.concatenate(x) for x in zip(*found)))
        self.keys, self.code = np.unique(self.runs.key, return_inverse=True)

    def select(self, flags: list[dict]) -> None:
        """Keep the runs whose keys are flagged, and find their distinct texts, by key."""
        bits = [np.unpackbits(np.frombuffer(f["flags"], np.uint8), count=f["n"]) for f in sorted(flags, key=lambda f: f["part"])]
        marked = np.concatenate([*bits, np.zeros(0, np.uint8)]).astype(bool)[self.code]
        self.runs = Runs(*(x[marked] for x in self.runs))
        start, count, key, row = self.runs
        text = _span_hashes(self.data, start, count + LENGTH - 1)
        order = np.lexsort((self.ids[row], text, key))
        new = np.ones(len(order), bool)
        new[1:] = (text[order][1:] != text[order][:-1]) | (key[order][1:] != key[order][:-1])
        self.first = order[new]
        self.text = np.empty(len(order), np.int64)
        self.text[order] = np.cumsum(new) - 1


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Bounds of the parts of sorted keys, where each part has an equal range of keys."""
    limits = [(k << 64) // parts for k in range(1, parts)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(limits, np.uint64)), [len(keys)]]).astype(np.int64)


def _send_keys(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            ids = block.ids[block.runs.row]
            low, high = np.full(len(block.keys), np.iinfo(np.int64).max), np.full(len(block.keys), np.iinfo(np.int64).min)
            np.minimum.at(low, block.code, ids)
            np.maximum.at(high, block.code, ids)
            cuts = _parts(block.keys, parts)
            # Which part a key is in tells its leading bits; of the rest 32 bits do, as a chance match only costs a look.
            short = (block.keys * np.uint64(parts) >> np.uint64(32)).astype(np.uint32)
            rows = [(k, row["block"], short[a:b].tobytes(), np.packbits((low != high)[a:b]).tobytes())
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["part", "block", "keys", "many"])
    return send


def _flag_keys(table: pa.Table) -> pa.Table:
    """Which keys occur in more than one document."""
    keys = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
    many = [np.unpackbits(np.frombuffer(m, np.uint8), count=len(k)) for m, k in zip(table["many"].to_pylist(), keys)]
    everything = np.sort(np.concatenate(keys))
    again = np.unique(everything[1:][everything[1:] == everything[:-1]])
    flags = []
    for k, m in zip(keys, many):
        at = np.minimum(np.searchsorted(again, k), max(0, len(again) - 1))
        flags.append(np.packbits(m.astype(bool) | (again[at] == k if len(again) else False)).tobytes())
    return pa.table({"block": table["block"], "part": table["part"], "n": pa.array([len(k) for k in keys], pa.int64()), "flags": pa.array(flags, pa.binary())})


def _send_texts(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for row in _rows(batches):
            block = Block(row)
            block.select(row["found"])
            start, count, key, owner = (x[block.first] for x in block.runs)
            cuts = _parts(key, parts * FINE)
            size = count + LENGTH - 1
            rows = []
            for k in range(parts):
                fine = cuts[k * FINE:(k + 1) * FINE + 1]
                a, b = fine[0], fine[-1]
                if b > a:
                    rows.append((k, row["block"], (fine - a).tobytes(), block.ids[owner[a:b]].tobytes(), count[a:b].astype(np.uint8).tobytes(),
                                 block.data[np.repeat(start[a:b] - np.cumsum(size[a:b]) + size[a:b], size[a:b]) + np.arange(size[a:b].sum())].tobytes()))
                    rows[-1] = (*rows[-1][:-1], packer.compress(rows[-1][-1]))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["part", "block", "cuts", "ids", "counts", "texts"])
    return send


def _judge_texts(table: pa.Table) -> pa.Table:
    """For each text of each block the strings, as bits, that also start in a document with a smaller id."""
    rows, unpacker = [], zstandard.ZstdDecompressor()
    for row in table.to_pylist():
        count = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
        ends = np.append(0, np.cumsum(count + LENGTH - 1))
        rows.append((np.frombuffer(row["cuts"], np.int64), np.frombuffer(row["ids"], np.int64), count, np.frombuffer(unpacker.decompress(row["texts"]), np.uint8), ends))
    masks: list[list[bytes]] = [[] for _ in rows]
    for fine in range(FINE):
        spans = [(c[fine], c[fine + 1]) for c, *_ in rows]
        if not any(b > a for a, b in spans):
            continue
        found = _judge(np.concatenate([r[1][a:b] for r, (a, b) in zip(rows, spans)]), np.concatenate([r[2][a:b] for r, (a, b) in zip(rows, spans)]),
                       np.concatenate([r[3][r[4][a]:r[4][b]] for r, (a, b) in zip(rows, spans)]))
        at = 0
        for own, (a, b) in zip(masks, spans):
            own.append(found[at:at + b - a].tobytes())
            at += b - a
    return pa.table({"block": table["block"], "part": table["part"], "masks": pa.array([b"".join(m) for m in masks], pa.binary())})


def _occurring_again(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of ``starts`` begin a string of ``LENGTH`` bytes that begins at another of them too.

    Strings are compared by hash, so a few others may be among them.
    """
    wide = _sliding_hash(codes(data), 32)
    strings = mix(wide[starts]) + wide[starts + LENGTH - 32]
    order = np.argsort(strings)
    same = np.zeros(len(starts) + 1, bool)
    same[1:-1] = strings[order[1:]] == strings[order[:-1]]
    again = np.empty(len(starts), bool)
    again[order] = same[1:] | same[:-1]
    return again


def _judge(ids: np.ndarray, count: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The masks for texts of ``count`` strings each, end to end in ``data``, in documents ``ids``."""
    size = count + LENGTH - 1
    begin = np.cumsum(size) - size
    whole = data.tobytes()
    numbers: dict[bytes, int] = {}
    text = np.fromiter((numbers.setdefault(whole[a:b], len(numbers)) for a, b in zip(begin.tolist(), (begin + size).tolist())), np.int64, len(size))
    _, one = np.unique(text, return_index=True)
    lowest = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(lowest, text, ids)
    begin, count_one = begin[one], count[one]
    owner = np.repeat(np.arange(len(one)), count_one)
    place = np.arange(count_one.sum()) - np.repeat(np.cumsum(count_one) - count_one, count_one)
    starts = begin[owner] + place
    # No other suffix can share a prefix of that length with one that is left out.
    again = _occurring_again(data, starts)
    owner, place, starts = owner[again], place[again], starts[again]
    best = np.repeat(lowest, _RUN)
    found = np.zeros((0, 3), np.int64)
    if len(starts):
        left = np.where(place == 0, -1 - owner, data[np.maximum(starts - 1, 0)].astype(np.int64))
        order, found = maximal_repeats(data, starts, (begin + count_one + LENGTH - 1)[owner], left)
    # As many repeats at a time as hold about _STRINGS strings in all of their occurrences.
    strings = np.cumsum((found[:, 0] - LENGTH + 1) * (found[:, 2] - found[:, 1] + 1))
    cuts = np.unique(np.append(0, np.searchsorted(strings, np.arange(_STRINGS, strings[-1] + _STRINGS, _STRINGS), "right"))) if len(found) else [0]
    for first, last in zip(cuts[:-1], cuts[1:]):
        length, low, high = found[first:last].T
        n = high - low + 1
        member = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        smallest = np.minimum.reduceat(lowest[owner[member]], np.cumsum(n) - n)
        strings = np.repeat(length - LENGTH + 1, n)
        at = np.repeat(owner[member] * _RUN + place[member] - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
        np.minimum.at(best, at, np.repeat(np.repeat(smallest, n), strings))
    best = best.reshape(-1, _RUN)
    bits = np.uint64(1) << np.arange(_RUN, dtype=np.uint64)
    return np.concatenate([((best[text[i:i + 5_000]] < ids[i:i + 5_000, None]) * bits).sum(axis=1, dtype=np.uint64) for i in range(0, len(ids), 5_000)])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        block = Block(row)
        block.select(row["found"])
        start, count, _, owner = block.runs
        masks = np.concatenate([*(np.frombuffer(m["masks"], np.uint64) for m in sorted(row["judged"] or [], key=lambda m: m["part"])), np.zeros(0, np.uint64)])
        # A text's mask is that of its smallest document in the block; all others have it from that one.
        later = block.ids[owner] > block.ids[block.runs.row[block.first]][block.text]
        mask = np.where(later, ~np.uint64(0), masks[block.text])
        change = np.zeros(len(block.data) + 1, np.int32)
        for bit in range(int(count.max(initial=0))):
            at = start[(mask >> np.uint64(bit) & np.uint64(1) == 1) & (bit < count)] + bit
            np.add.at(change, at, 1)
            np.add.at(change, at + LENGTH, -1)
        np.cumsum(change, out=change)
        gone = change[:-1] > 0
        del change
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        inner = block.bounds[:-1][block.bounds[:-1] < len(gone)]
        first[inner] = gone[inner]
        # Counted text by text, as running sums would take several times the memory of the texts.
        texts = [slice(a, b) for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())]
        removed, spans = (np.array([np.count_nonzero(x[t]) for t in texts], np.int64) for x in (gone, first))
        yield pa.record_batch([pa.array(block.ids), pa.array(np.diff(block.bounds)), pa.array(removed), pa.array(spans),
                               pa.array([block.data[t][~gone[t]].tobytes() for t in texts], pa.binary()),
                               pa.array([zlib.crc32(block.data[t]) for t in texts], pa.int64())],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "text_crc32"])


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _cut(batches):
        text = pa.array([t.decode(errors="ignore") for t in batch["kept"].to_pylist()], pa.string())
        yield pa.record_batch([batch["doc_id"], batch["text_crc32"], text], ["doc_id", "_crc", "_kept"])


def _judged_blocks(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` in blocks, with what is known of each block's strings."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = store(docs.select("doc_id", "text").mapInArrow(frugal(_pack_blocks), "block string, ids binary, bounds binary, data binary"), "blocks")
    sent = blocks.mapInArrow(frugal(_send_keys(parts)), "part long, block string, keys binary, many binary")
    flags = sent.groupBy("part").applyInArrow(frugal_group(_flag_keys), "block string, part long, n long, flags binary")
    found = store(flags.groupBy("block").agg(F.collect_list(F.struct("part", "n", "flags")).alias("found")), "flags")
    shared = blocks.join(found, "block")
    texts = shared.mapInArrow(frugal(_send_texts(parts)), "part long, block string, cuts binary, ids binary, counts binary, texts binary")
    judged = (texts.groupBy("part").applyInArrow(frugal_group(_judge_texts), "block string, part long, masks binary")
              .groupBy("block").agg(F.collect_list(F.struct("part", "masks")).alias("judged")))
    return (blocks.join(found, "block", "left").join(judged, "block", "left")
            .withColumn("found", F.coalesce("found", F.array())))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out of each text what a document with a smaller id has too, in strings of ``LENGTH`` bytes or more.

    ``docs`` has ``doc_id`` and ``text``.  Every byte that such a string covers goes; strings are judged on
    the texts as given, not on what is left of them, and never reach over two documents.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept``, the bytes that stay, and the
    ``text_crc32`` of the text as given.  A null
    text is an empty one.  Rows that repeat an id do not count as different documents.
    """
    return _judged_blocks(docs).mapInArrow(
        frugal(_cut), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, text_crc32 long")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each text cut by ``remove_repeats``; rows of which nothing is left go.

    All other columns pass through.  A character that is cut into goes as a whole.
    """
    cut = (_judged_blocks(docs).mapInArrow(frugal(_cut_texts), "doc_id long, _crc long, _kept string")
           .where("_kept != ''").dropDuplicates(["doc_id", "_crc"]))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    # All columns travel as one, so that none can clash with those of the cut texts.
    rows = docs.select("doc_id", crc.alias("_crc"), F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("_row"))
    return rows.join(cut, ["doc_id", "_crc"]).select(*[F.col("_kept" if c == "text" else f"_row.`{c}`").alias(c) for c in docs.columns])
