"""The operators applied to the landed tables, one function of (spark, tables_dir) for each job."""

from __future__ import annotations

import os
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (bpe, decontaminate, filter_audit, infilling, language, near_texts, near_vectors, repeats, scoring, shards,
                           toxicity, url_rules, warc)
from fleetlens.session import run_dir
from fleetlens.sources.tables import read_table

# Hosts and paths whose URLs are decided by hand; the longest rule that fits counts.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = 40
# Bytes that a record takes in a shard besides its text.
RECORD_BYTES = 16


def tokenizer_config(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def part_of(column: str, parts: int) -> Column:
    """A fixed pseudo-random part, 0 to ``parts`` - 1, for each id."""
    return F.crc32(F.col(column).cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_texts.near_duplicates(read_table(spark, tables_dir, "documents"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each crawled page by its URL; labels of a document count for the page of the same id."""
    labels = read_table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), labels, URL_RULES)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in shards of nearly equal bytes; equal texts are neighbours in the order that is cut."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    cut = shards.balanced_shards(rows, F.col("size"), ["text_crc32", "size", "doc_id"], SHARDS)
    return cut.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                      F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network trained on four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", part_of("doc_id", 5) == 0)
    network = language.fit_language(docs.where("not held_out"))
    return language.identify_language(docs.select("doc_id", "text", "held_out"), network).select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page as the archives written from them give it back."""
    folder = run_dir(spark, "warc")
    index = warc.archive_pages(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of the token ids of every document, and of the text they decode to."""
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), tokenizer_config())


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings with equal labels."""
    return near_vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items found in each document, with the number of edited words."""
    return decontaminate.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has, as counts and a digest."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is, by a model trained on six sevenths of them and by word counts alone."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", part_of("doc_id", 7) == 2)
    return scoring.score_texts(docs)


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, as digests of the output and of the text restored from it."""
    cut = infilling.restore_texts(infilling.infill(read_table(spark, tables_dir, "documents").select("doc_id", "text")))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2("restored", 256).alias("restored_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, by a machine trained on four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (part_of("doc_id", 5) == 0).alias("held_out"))
    machine = toxicity.fit_toxicity(docs.where("not held_out"), read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, machine).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters do in each of their 120 orders, by source.

    They drop documents that are short (A), repeat their words (B), hold many capitals (C) or symbols (D), or copy a
    document with a smaller id (E).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.sha2(text, 256).alias("digest"), text.alias("text"), words.alias("words"))
    flagged = docs.select(
        "doc_id", "source", "digest", (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
        (100 * (F.length("text") - F.length(F.translate("text", ascii_uppercase, ""))) > 5 * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"))
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    counted = filter_audit.count_copies(flagged.join(labels, "doc_id", "left"), "digest", "doc_id")
    return filter_audit.audit_filters(counted, "source", {**{f: F.col(f) for f in "ABCD"}, "E": F.col("later")}, "rows",
                                      {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
