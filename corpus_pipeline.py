"""From crawled documents to packed training sequences, in five stages.

Each stage takes what the one before it kept.  Its result is written and read
back before the next begins, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.packing import pack_documents
from tickwise.llm.repeated_text import shorten_documents
from tickwise.llm.secret_scan import redact_documents
from tickwise.llm.similar_text import drop_near_copies
from tickwise.llm.storage import Steps, documents_of
from tickwise.llm.toxicity import drop_toxic, machine_for


def _counted(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` anew where a stage has changed the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, machine_for(docs, documents_of(spark, folder, "labels")))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-copies."""
    return drop_near_copies(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out that an earlier document, or the same one, already has."""
    return _counted(shorten_documents(docs))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens by a mark."""
    return _counted(redact_documents(docs))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and place them in sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near copies", near_copies),
    ("repeated text", repeated_text),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    steps = Steps(spark, "corpus")
    docs = documents_of(spark, folder)
    for name, stage in STAGES:
        docs = steps.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
