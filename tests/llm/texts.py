"""Small corpora of made-up text with copies, shared passages and odd rows."""

import random
import re

from pyspark.sql import functions as F

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = ["the", "of", "Über", "naïve", "x1", "and", "sea", "don't", "a,b", "Köln", "stone", "river", "mit"]


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """(doc_id, text) with nulls in both, empty and blank texts, repeated rows, copies and a long text."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(WORDS, k=45))
    out = [(None, "no id here"), (900, None), (901, ""), (902, " \n\t "), (903, " ".join(rng.choices(WORDS, k=5000)))]
    for k in range(n):
        text = "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\n"]) for _ in range(rng.choice([1, 3, 9, 40, 120])))
        out.append((k, text + passage if k % 5 == 0 else text))
    return out + [(1000, out[8][1]), out[9], out[9]]


def documents(spark, data=None):
    """The rows as documents, dealt over partitions, with columns that clash with names operators add."""
    frame = spark.createDataFrame(rows() if data is None else data, "doc_id long, text string").repartition(3)
    return frame.withColumns({name: F.lit("own") for name in ("n_words", "score", "fingerprint", "kept", "items", "spans", "_other")})


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def same(frame, expected):
    got = [tuple(row) for row in frame.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
