"""Byte-pair encoding of whole corpora through a table of distinct words, and decoding through the pieces.

The tokenizers this serves never join text across white space, so a text's ids are those of its words in
order.  Words are split and counted in Spark; the most frequent ones are encoded once for the whole corpus
and their ids joined back by position from a table of bounded size.  Words outside that table are encoded
once for each batch of texts and joined the same way.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import frugal, most_frequent, store

# Entries of the shared table, about ten megabytes.
TABLE_WORDS = 1 << 18
# Bytes of text and words encoded at a time, and words a task keeps beyond the shared ones.
STEP_BYTES, STEP_WORDS, OWN_WORDS = 1 << 20, 1 << 12, 1 << 17


def _tokenizer(config: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(config)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _flat_ids(tokenizer, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words end to end, and how many each has."""
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for i in range(0, len(words), STEP_WORDS):
        # The library's own form of an encoding takes about a hundred times the memory of the ids.
        found = [e.ids for e in tokenizer.encode_batch([w.decode() for w in words[i:i + STEP_WORDS]], add_special_tokens=False)]
        counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), np.int32, int(counts[-1].sum())))
    return np.concatenate(ids), np.concatenate(counts)


class WordTable(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes text columns; starts from the shared words and their ids."""

    def __init__(self, config: str, shared: tuple[list[bytes], np.ndarray, np.ndarray]):
        self.tokenizer, self.shared = _tokenizer(config), shared
        self._reset()

    def _reset(self) -> None:
        words, self.ids, self.count = self.shared
        self.table = WordTable(zip(words, range(len(words))))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        numbers, sizes = [], []
        for text in texts.cast(pa.binary()):
            words = (text.as_py() or b"").split()
            sizes.append(len(words))
            numbers.append(np.fromiter(map(self.table.__getitem__, words), np.int64, len(words)))
        known = len(self.count)
        if len(self.table) > known:
            ids, count = _flat_ids(self.tokenizer, list(self.table)[known:])
            self.ids, self.count = np.concatenate([self.ids, ids]), np.concatenate([self.count, count])
        number = np.concatenate([*numbers, np.zeros(0, np.int64)])
        size = self.count[number]
        ends = np.cumsum(size)
        starts = (np.cumsum(self.count) - self.count)[number]
        ids = self.ids[np.repeat(starts - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
        if len(self.table) > len(self.shared[0]) + OWN_WORDS:
            self._reset()
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))


class Decoder:
    """Joins ids with the pieces of a tokenizer's vocabulary; pieces are joined by ``separator``."""

    def __init__(self, tokenizer, separator: str = " "):
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        pieces = [""] * (max(vocabulary.values()) + 1)
        for piece, number in vocabulary.items():
            pieces[number] = piece
        self.pieces, self.separator = pa.array(pieces), separator

    def __call__(self, ids: pa.ListArray) -> pa.StringArray:
        return joined(ids, self.pieces, self.separator)


def joined(ids: pa.ListArray, names: pa.StringArray, separator: str = " ") -> pa.StringArray:
    """Each list's ids by name, as one string."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), separator)


def steps(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of about ``STEP_BYTES``, with the first row of each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + STEP_BYTES, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in steps(batch.column(0)):
            words = Counter(chain.from_iterable((t.as_py() or b"").split() for t in texts.cast(pa.binary())))
            yield pa.record_batch([pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word of all texts (``word``) and how often it occurs (``n``)."""
    return docs.select("text").mapInArrow(frugal(_word_counts), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_encoder(docs: DataFrame, config: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The shared part of the word table for ``docs`` (``text``): words, and their ids as ``Encoder`` takes them."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(config)
        for batch in batches:
            ids, count = _flat_ids(tokenizer, batch.column(0).to_pylist())
            bounds = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))], ["word", "ids"])

    table = most_frequent(store(count_words(docs), "words"), TABLE_WORDS).select("word").mapInArrow(frugal(encode), "word binary, ids array<int>").toArrow().combine_chunks()
    if not len(table):
        return [], np.zeros(0, np.int32), np.zeros(0, np.int64)
    ids = table["ids"].combine_chunks()
    return table["word"].to_pylist(), ids.flatten().to_numpy(), pc.list_value_length(ids).to_numpy().astype(np.int64)


def encode_texts(docs: DataFrame, config: str, name: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of each whole text of ``docs`` as column ``name``, and if asked the text they decode to as ``decoded``.

    ``config`` is the content of a tokenizer's JSON file.  Ids are those the tokenizers library gives without
    special tokens added.  A null or empty text has no ids; other columns pass through, and a column that is
    already called ``name`` or ``decoded`` is replaced.
    """
    names = [name, *([decoded] if decoded else [])]
    docs = docs.drop(*names)
    shared, place = docs.sparkSession.sparkContext.broadcast(fit_encoder(docs, config)), docs.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(config, shared.value)
        decoder = Decoder(encoder.tokenizer) if decoded else None
        for batch in batches:
            for first, texts in steps(batch.column(place)):
                ids = encoder(texts)
                added = [ids, decoder(ids)] if decoder else [ids]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(texts)).columns, *added], names=[*batch.schema.names, *names])

    schema = docs.select("*", F.array().cast("array<int>").alias(name), *[F.lit("").alias(n) for n in names[1:]]).schema
    return docs.mapInArrow(frugal(encode), schema)


def decode_ids(rows: DataFrame, config: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that the array column ``ids`` stands for as column ``name``; null ids give a null text."""
    rows = rows.drop(name)
    place = rows.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(_tokenizer(config))
        for batch in batches:
            lists = batch.column(place)
            lists = pa.ListArray.from_arrays(lists.offsets, lists.values, mask=lists.is_null()) if lists.null_count else lists
            yield pa.RecordBatch.from_arrays([*batch.columns, decoder(lists)], names=[*batch.schema.names, name])

    return rows.mapInArrow(decode, rows.select("*", F.lit("").alias(name)).schema)


def token_digests(docs: DataFrame, config: str) -> DataFrame:
    """For each document of ``docs`` (``doc_id``, ``text``): number of ids, and SHA-256 of ids and of decoded text.

    The ids are hashed as decimal numbers joined by one space.  Encodes and decodes in one pass, so that the
    ids of the corpus, several times its size, stay where they are made.
    """
    from hashlib import sha256

    shared = docs.sparkSession.sparkContext.broadcast(fit_encoder(docs, config))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(config, shared.value)
        decoder = Decoder(encoder.tokenizer)
        numbers = pa.array(map(str, range(len(decoder.pieces))))
        for batch in batches:
            for first, texts in steps(batch.column(1)):
                ids = encoder(texts)
                hashes = [pa.array([sha256(t.as_buffer()).hexdigest() for t in column.cast(pa.binary())])
                          for column in (joined(ids, numbers), decoder(ids))]
                yield pa.record_batch([batch.column(0).slice(first, len(texts)), pc.list_value_length(ids).cast(pa.int64()), *hashes],
                                      ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(frugal(digest), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
