"""Prepare a document corpus for language-model training, in five stages.

Toxic documents go, one document of each near-duplicate group stays, passages
seen before are cut, documents that hold benchmark items go, and what is left
is packed into training sequences.  Each stage reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm import decontamination, near_duplicates, packing, repeats, toxicity
from inkwell.llm.tables import split_by_ids, stored, table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among ``ids``."""
    named, others = split_by_ids(docs, ids)
    return others.unionByName(named.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a classifier trained on the labels finds harmless."""
    classifier = toxicity.train(docs, table(spark, data_dir, "labels"))
    return _without(docs, stored(toxicity.toxicity_scores(docs, classifier).where("score >= 0.5"), "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group whose five-word shingles are at least 80% alike."""
    return _without(docs, stored(near_duplicates.near_duplicates(docs).where("NOT kept"), "near-duplicates"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 or more words that occur earlier; a document stays, if with less text."""
    kept = repeats.remove_repeats(docs)
    return kept.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long"))
                           .otherwise(F.col("n_chars"))).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    found = decontamination.benchmark_matches(docs, table(spark, data_dir, "benchmark"))
    return _without(docs, stored(found, "contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
