"""Keep documents that read more like trusted text than like the raw corpus.

Words and word pairs are hashed into buckets. Two multinomials over the buckets,
one of trusted documents and one of all documents, give each bucket a
log-likelihood ratio; a document's score is the mean ratio of its words and
pairs. Simple counts of layout faults come with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import add_columns, gather, keep_columns
from starlens.llm.words import Words, covered, distinct, ngrams, scramble, split_words

BUCKETS = 1 << 16
#: Counts added to each bucket on both sides, so that a bucket with few counts says little.
PRIOR = 10
#: Trusted documents that the target distribution is learnt from, at most.
TRUSTED_DOCS = 20_000
#: Documents whose mean log ratio (natural log, for each word or pair) is below this are rejected.
LEAST_SCORE = -0.2
MIN_WORDS = 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def assess_quality(docs: DataFrame, labels: DataFrame, least_score: float = LEAST_SCORE, trusted_docs: int = TRUSTED_DOCS) -> DataFrame:
    """Documents with counts of layout faults, `score`, `base_failed` and `kept`.

    docs: any columns, `doc_id` and `text` among them. labels: `doc_id`,
    `quality`, `toxic`; documents of quality 1 that aren't toxic are trusted, a
    bounded sample of them by hash. New columns: `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (lines equal to an earlier one), `n_repeat_words`
    (words in three-word runs that the text repeats), `score`, `base_failed` (under
    50 words, or over half of them repeated) and `kept` (not `base_failed`, and
    `score` at least `least_score`). Null and empty texts have no words, score 0
    and are not kept; without trusted documents all scores are 0. Repeated rows
    count each; columns named like the new ones are replaced.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, labels, trusted_docs))

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        n, repeated = words.counts, repeat_words(words)
        scores = per_text(words, ratios.value[buckets(words)])
        failed = (n < MIN_WORDS) | (100 * repeated > 50 * n)
        score = scores / np.maximum(2 * n - 1, 1)
        counts = [n, characters(words), symbols(words), repeat_lines(texts), repeated]
        return [*(pa.array(x.astype(np.int64)) for x in counts), pa.array(score), pa.array(failed), pa.array(~failed & (score >= least_score))]

    return add_columns(docs, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, score double, base_failed boolean, kept boolean", compute)


def reject_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, columns unchanged, that `assess_quality` keeps."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept"]
    return keep_columns(docs, names, lambda own: assess_quality(own, labels).where("kept"))


def log_ratios(docs: DataFrame, labels: DataFrame, trusted_docs: int) -> np.ndarray:
    """log(trusted count / the count expected from the raw share) of each bucket, both smoothed alike."""
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    trusted = trusted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_docs).withColumn("trusted", F.lit(True))
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))

    def count(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, BUCKETS), np.int64)
        for part in slices:
            words = split_words(part.column(0))
            grams, chosen = buckets(words), part.column(1).to_numpy(zero_copy_only=False)[words.text_of]
            chosen = np.concatenate([chosen, chosen[1:]])
            raw += np.bincount(grams, minlength=BUCKETS + 1)[:-1]
            target += np.bincount(grams[chosen], minlength=BUCKETS + 1)[:-1]
        at = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, raw[at], target[at])], ["bucket", "raw", "target"])

    rows = gather(marked, "bucket bigint, raw bigint, target bigint", count).groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, target = np.zeros((2, BUCKETS))
    for bucket, n, m in rows:
        raw[bucket], target[bucket] = n, m
    ratios = np.log(target + PRIOR) - np.log(raw * target.sum() / max(raw.sum(), 1) + PRIOR)
    return np.append(ratios, 0.0)


def buckets(words: Words) -> np.ndarray:
    """The bucket of each word, then of each word with the next; a pair across texts has the extra last bucket."""
    hashes = words.hashes()
    pairs = (ngrams(hashes, 2) % np.uint64(BUCKETS)).astype(np.int64)
    edges = words.first[1:-1]
    pairs[edges[(edges > 0) & (edges < len(hashes))] - 1] = BUCKETS
    return np.concatenate([(hashes % np.uint64(BUCKETS)).astype(np.int64), pairs])


def per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sums of the values of a text's words and pairs."""
    n = len(words.starts)
    values = values[:n] + np.append(values[n:], np.zeros(min(n, 1)))
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[words.first])


def between(words: Words, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[words.offsets])


def characters(words: Words) -> np.ndarray:
    sizes = words.ends - words.starts
    continued = np.concatenate([[0], np.cumsum((words.data & 0xC0) == 0x80)])
    sizes = sizes - (continued[words.ends] - continued[words.starts])
    return np.diff(np.concatenate([[0], np.cumsum(sizes)])[words.first])


def symbols(words: Words) -> np.ndarray:
    return between(words, SYMBOLS[words.data])


def repeat_lines(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts.to_pylist()):
        if text and "\n" in text:
            lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
            counts[k] = len(lines) - len(set(lines))
    return counts


def repeat_words(words: Words) -> np.ndarray:
    """Words of each text inside three-word runs that it has twice or more."""
    starts = np.flatnonzero(words.room() >= 3)
    codes, first = distinct(scramble(ngrams(words.hashes(), 3)[starts], words.text_of[starts].astype(np.uint64)))
    inside = covered(starts[np.bincount(codes, minlength=len(first))[codes] > 1], 3, len(words.starts))
    return np.diff(np.concatenate([[0], np.cumsum(inside)])[words.first])
