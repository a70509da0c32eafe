"""From raw documents to token ids: each stage works on all that the one before it kept.

``run`` applies ``STAGES`` to the ``documents`` table and stores every stage's rows in the shared folder, so that
a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, decontaminate, language, near_texts, repeats
from fleetlens.llm.queries import tokenizer_config
from fleetlens.llm.tables import store
from fleetlens.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language, which is filled in where it was unknown; those without a text or a letter go."""
    known = language.identify_language(docs, language.fit_language(docs), ("_language", "_certainty")).where("_certainty > 0")
    found = F.when(F.col("_language") != language.UNDETERMINED, F.col("_language"))
    return known.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates (similarity of 0.8 or more)."""
    kept = near_texts.near_duplicates(docs, percent=80).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that a document with a smaller id has too."""
    cut = repeats.drop_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document that is left, and the text that they decode to."""
    encoded = bpe.encode_texts(docs, tokenizer_config(), decoded="decoded")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicates", keep_first_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
