"""Prepare documents for language-model training: filter, clean, deduplicate, decontaminate, tokenize.

Each stage is a function of (spark, docs, base_dir) that returns what the next
one gets as docs. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.llm.batches import stored
from starlens.llm.decontamination import remove_contaminated
from starlens.llm.quality import reject_low_quality
from starlens.llm.queries import vocabulary
from starlens.llm.simhash import keep_one_of_each
from starlens.llm.templates import clean_template_lines
from starlens.llm.tokenizing import encode_and_decode
from starlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that read like trusted text."""
    return reject_low_quality(docs, read_table(spark, base_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines of recurring templates."""
    return clean_template_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return remove_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encode_and_decode(docs, vocabulary()).select("doc_id", "token_ids", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after another, over the table `documents`; what each returns is written before the next one reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
