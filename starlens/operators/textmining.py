"""Text mining over README lines: line splitting, token counts and TF-IDF.

Term statistics are computed relationally (explode, group, join), so every
term keeps its own row and no vocabulary has to fit one machine. Counting
aggregates combine partially inside each map task before the shuffle, which
keeps very frequent words cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.text import split_lines, tokenize_without_common


def readme_lines(texts: DataFrame, text_col: str = "plaincontent", id_col: str = "response_id") -> DataFrame:
    """One row per (id, line_no) line of every non-null text; terminators excluded."""
    return texts.where(F.col(text_col).isNotNull()).select(
        id_col, F.posexplode(split_lines(F.col(text_col))).alias("line_no", "value")
    ).withColumn("line_no", F.col("line_no").cast("int"))


def tokenized_lines(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Lower-case words of each line split at single spaces, common words removed."""
    keys = keys or ["response_id", "line_no"]
    return lines.select(*keys, tokenize_without_common(F.col("value")).alias("words"))


def count_lines_with_token(lines: DataFrame, token: str) -> DataFrame:
    """Lines that hold ``token`` as a whole space-delimited piece (case-sensitive). One row."""
    n = F.count_if(F.array_contains(F.split(F.col("value"), " ", -1), token))
    return lines.agg(F.coalesce(n, F.lit(0)).cast("long").alias("n_lines")).select(
        F.lit(token).alias("token"), "n_lines"
    )


def count_lines_with_substrings(lines: DataFrame, needles: list[str]) -> DataFrame:
    """Lines containing each needle anywhere (case-sensitive), in one pass; one row per needle."""
    counts = lines.agg(
        *[F.coalesce(F.count_if(F.col("value").contains(n)), F.lit(0)).cast("long").alias(f"n{i}") for i, n in enumerate(needles)]
    )
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("n_lines")) for i, n in enumerate(needles)])
    return counts.select(F.inline(pairs))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every space-separated word (exact, case-sensitive; empty pieces ignored)."""
    words = lines.select(F.explode(F.split(F.col("value"), " ", -1)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def idf_weights(docs: DataFrame, words_col: str = "words") -> DataFrame:
    """Inverse document frequency ``ln((N + 1) / (df + 1))`` of every term.

    ``docs`` holds one row per document; N is their number, taken as a scalar
    subquery so the plan stays one job. The empty string is a term like any
    other.
    """
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    df = docs.select(F.explode(F.array_distinct(F.col(words_col))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df")
    )
    return df.select("term", "df", F.ln((n_docs + F.lit(1)) / (F.col("df") + F.lit(1))).alias("idf"))


def tfidf_weights(docs: DataFrame, keys: list[str], words_col: str = "words") -> DataFrame:
    """Term count times IDF for every (document, term), unnormalised."""
    idf = idf_weights(docs, words_col)
    tf = docs.select(*keys, F.explode(F.col(words_col)).alias("term")).groupBy(*keys, "term").agg(
        F.count(F.lit(1)).alias("tf")
    )
    return tf.join(idf.select("term", "idf"), "term").select(
        *keys, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )
