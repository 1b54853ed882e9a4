"""Text-mining jobs over the lines of decoded README responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.operators import crawl
from starlens.operators import textmining as tm
from starlens.sources.tables import read_table

DEFAULT_TOKEN = "a"
DEFAULT_NEEDLES = ["a", "b"]


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    payloads = crawl.readme_payloads(read_table(spark, base_dir, "api_responses"))
    return tm.readme_lines(payloads.select("response_id", "plaincontent"))


def readme_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded README texts as one row per line."""
    return _lines(spark, base_dir)


def tokenize_without_common(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each README line as lower-case words without ten common words."""
    return tm.tokenized_lines(_lines(spark, base_dir))


def count_lines_with_token(spark: SparkSession, base_dir: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """README lines holding ``token`` as a whole space-delimited word."""
    return tm.count_lines_with_token(_lines(spark, base_dir), token)


def count_lines_with_substrings(spark: SparkSession, base_dir: str, needles: list[str] | None = None) -> DataFrame:
    """README lines containing each needle."""
    return tm.count_lines_with_substrings(_lines(spark, base_dir), needles or DEFAULT_NEEDLES)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all README lines."""
    return tm.word_count(_lines(spark, base_dir))


def idf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverse document frequency of every term over the tokenized README lines."""
    return tm.idf_weights(tm.tokenized_lines(_lines(spark, base_dir)))


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of every term of every tokenized README line."""
    return tm.tfidf_weights(tm.tokenized_lines(_lines(spark, base_dir)), ["response_id", "line_no"])
