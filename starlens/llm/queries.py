"""Corpus jobs as functions of (spark, base_dir) that return a table of digests.

Each applies one operator of this package, with its production settings, to a
whole table and sums up the operator's output in columns that are easy to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.decontamination import benchmark_passages
from starlens.llm.extraction import extract_main_text
from starlens.llm.licenses import scan_licenses
from starlens.llm.privacy import PATTERNS, find_personal_data
from starlens.llm.quality import assess_quality
from starlens.llm.repeats import remove_repeats
from starlens.llm.scoring import score_texts
from starlens.llm.simhash import group_near_copies
from starlens.llm.suffixes import remove_repeated_bytes
from starlens.llm.templates import drop_template_lines
from starlens.llm.tokenizing import encode_and_decode
from starlens.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def vocabulary() -> str:
    """The tokenizer's JSON, from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's token ids and decoded text as digests."""
    tokens = encode_and_decode(read_table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary())
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout faults of each document, and whether its wording is close enough to trusted text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = assess_quality(docs, read_table(spark, base_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names, where, and how complete its best notice is."""
    found = scan_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    names = lambda *arrays: F.array_join(F.array_sort(F.array_distinct(F.concat(*arrays))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"), F.array_max("phrases.start").cast("long").alias("last_word"),
        names("phrases.label").alias("base_labels"), names("phrases.label", "notices.label").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def repeat_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    found = remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    found = group_near_copies(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data, by kind, terms that disclose it included."""
    found = find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in PATTERNS),
        F.sha2(listed(F.filter("spans", lambda x: x.kind != "term")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def template_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's text without lines of templates that recur all over the corpus."""
    found = drop_template_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", "text")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = extract_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is under a model of four fifths of them; `held_out` marks the other fifth."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    found = score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without long byte strings that occur more than once."""
    found = remove_repeated_bytes(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
