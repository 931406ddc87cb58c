"""A training corpus from raw documents: filter, deduplicate, redact, mix, pack.

``STAGES`` lists the steps.  Each takes the session, the documents so far and the
folder of tables, and returns the documents that go on; the last one returns the
packed sequences.  ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deuce.llm.mixing import mix_sources
from deuce.llm.packing import pack_sequences, tokenizer_path
from deuce.llm.queries import TOXIC_FROM, table, trained_toxicity, weighted_quotas, word_count
from deuce.llm.secret_scan import redact_secrets
from deuce.llm.simhash import near_duplicates
from deuce.llm.staging import staged
from deuce.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    score = toxicity(F.col("text"), trained_toxicity(spark, folder))["score"]
    return docs.where(score < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id.

    Rows that repeat an id stay or go together, and documents without an id all stay.
    """
    groups = near_duplicates(docs, shingle_words=3, max_distance=2)
    kept = staged(groups.where("doc_id = component_id").select("doc_id").distinct(), "kept")
    # The kept ids grow with the corpus, so they are merged with the texts, never broadcast.
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").union(docs.where("doc_id is null"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its weight."""
    _, quotas = weighted_quotas(docs.select("source", word_count("text").alias("size")))
    mixed = mix_sources(docs, quotas, F.array("source"), word_count("text"))
    return mixed.select(F.inline(F.array_repeat(F.struct(*docs.columns), F.col("mix_copies"))))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_sequences(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
