"""From raw documents to packed training sequences.

Each stage works on what the stage before it kept. ``run`` writes every stage's result to the shared
work folder and reads it back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.exact_dedup import drop_exact_duplicates
from spindle.llm.mixing import mix_sources
from spindle.llm.near_duplicates import drop_near_duplicates
from spindle.llm.packing import pack, sequences
from spindle.llm.quality import keep_good
from spindle.llm.tables import read, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject the documents that the quality classifier finds poor."""
    return keep_good(docs, read(spark, sf_dir, "labels"), docs["source"], docs["lang"])


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as the mix asks for: not at all, once or twice."""
    mix = mix_sources(docs, weights=(5, 2, 1), keep_row=True)
    return mix.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences, which say what they hold."""
    return sequences(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
