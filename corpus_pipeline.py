"""A training corpus from raw documents: clean, deduplicated and packed into sequences.

Each stage takes (spark, docs, folder of the tables) and returns the documents
it keeps, with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import packing, passages, quality, simhash, toxicity
from tidewater.llm.common import saved


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the classifier, trained on the labelled ones, takes for toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.clean_documents(docs, toxicity.train(docs, labels.where(toxicity.fold("doc_id", 5) != 0)))


def without_junk(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops short and repetitive documents, and those unlike others in their language."""
    return quality.good_documents(docs, quality.language_references(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages of 35 words or more that occur more than once; n_chars is that of the new text."""
    others = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")])
    cut = passages.without_repeats(docs.select("doc_id", "text", others.alias("doc")), also=("doc",))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*[(new[c] if c in new else F.col("doc")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 2048 tokens."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_junk),
    ("near_copies", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
