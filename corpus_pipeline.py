"""Turn raw documents into tokens for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what goes on to the next: documents that the
language model of trusted text keeps, one of each group of equal texts, one of each group of near
copies, a mix of all sources at their target weights, and at last that mix as token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyrx.llm import bpe
from tallyrx.llm.exact_dedup import drop_copies
from tallyrx.llm.jobs import documents, trusted_ids
from tallyrx.llm.mixing import mix
from tallyrx.llm.near_dedup import drop_near_duplicates
from tallyrx.llm.perplexity import drop_rejected
from tallyrx.session import checkpoint_dir


def keep_fluent(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of the trusted ones finds too odd or too repetitive."""
    return drop_rejected(docs, trusted_ids(spark, tables_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of the documents whose texts are equal but for white space."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of their five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and draw documents until each source has its target share of the words."""
    return mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the text by packed token ids of the vocabulary in the folder that TOKENIZER_DIR names."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.with_tokens(docs, definition).drop("text")


STAGES = [
    ("quality classifier", keep_fluent),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written to the shared checkpoint folder."""
    docs = documents(spark, tables_dir)
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
