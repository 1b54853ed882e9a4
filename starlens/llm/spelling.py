"""Group words of a corpus with their likely misspellings.

Two words are near if one inserted, deleted or replaced letter makes one of the
other. Then either the first half of a word is the beginning of the other one, or
the second half is its end. So words are dealt to tasks by such halves, and each
task indexes its words for full-text search: a half is matched as it is, and the
search goes on over the other half with one error. A word is taken for a
misspelling of its most frequent near word if that is much more frequent.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import stored
from starlens.llm.fmindex import WordIndex

#: Letters of a word at least; fewer make too many near words by chance.
LETTERS = 7
#: Occurrences of a word at least.
OCCURRENCES = 2
#: How many times as frequent as its misspelling a word is at least.
RATIO = 10
#: Words that one task indexes at a time, about.
BLOCK = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def group_spellings(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """`word`, `n`, `n_near`, `form`, `form_n` and `root` of all words with `LETTERS` letters that occur `OCCURRENCES` times.

    docs: any columns, `text` among them. Letters are those of A-Z, in lower
    case, and U+00C0 to U+00FF as they are. `form` is the most frequent near word
    (of equally frequent ones the first in code-point order) if it is `RATIO` times as
    frequent as the word, else null; `root` is the end of the chain of forms. Null
    and empty texts have no words; repeated rows count each.
    """
    words = stored(count_words(docs), "words")
    near = near_words(words, block)
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *(F.when(-F.col("best.less") >= RATIO * F.col("n"), x).alias(name) for name, x in [("form", F.col("best.near")), ("form_n", -F.col("best.less"))]),
    )
    found = stored(found, "spellings")
    forms = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    # Each form is RATIO times as frequent as the word before, which bounds the length of a chain.
    most = words.agg(F.max("n")).first()[0] or 1
    chains = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(int(math.log(most, RATIO))):
        chains = chains.join(forms, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(chains, "word", "left").withColumn("root", F.coalesce("root", "word"))


def count_words(docs: DataFrame) -> DataFrame:
    """`word` and its number of occurrences `n`."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{LETTERS},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).select(F.translate("run", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= OCCURRENCES)


def near_words(words: DataFrame, block: int) -> DataFrame:
    """For each word with near words their number `n_near`, and the `best` of them: `less`, its negated frequency, and `near`."""
    length = F.length("word")
    # Halves of the words that are one letter shorter, as long and one letter longer; the word itself is searched by its own half.
    sides = {"start": lambda n: F.substring("word", F.lit(1), n), "end": lambda n: F.right("word", n)}
    keys = [
        F.struct(F.lit(side).alias("side"), half(size).alias("half"), (size == own).alias("query"))
        for side, half in sides.items()
        for own in [F.floor(length / 2).cast("int") if side == "start" else F.ceil(length / 2).cast("int")]
        for size in (own, own + F.when((length % 2 == 0) == F.lit(side == "start"), -1).otherwise(1))
    ]
    entries = words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("word", "n", "key.*")
    # Words of a half that is too frequent for one task are dealt to several; its queries go to all of them.
    hot = F.broadcast(entries.groupBy("side", "half").count().where(F.col("count") > block).select("side", "half", F.ceil(F.col("count") / block).cast("int").alias("parts")))
    entries = entries.join(hot, ["side", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    entries = entries.withColumn("part", F.explode(F.when(F.col("query"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))))
    blocks = max(1, 2 * words.count() // block)
    entries = entries.select("side", F.pmod(F.xxhash64("half", "part"), F.lit(blocks)).alias("block"), "word", "n", F.length("half").alias("size"), "query", (own == F.col("part")).alias("indexed"))
    found = entries.groupBy("side", "block").applyInArrow(search_block, "word string, n_near bigint, less bigint, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))


def search_block(rows: pa.Table) -> pa.Table:
    """Near words of the queries among the indexed words; those of side `start` are read backwards, so that the half to match comes last."""
    side, words, n, sizes, query, indexed = (rows.column(name).to_pylist() for name in ("side", "word", "n", "size", "query", "indexed"))
    backwards = side[0] == "start"
    turn = (lambda word: word[::-1]) if backwards else (lambda word: word)
    counts = {word: k for word, k, there in zip(words, n, indexed) if there}
    dealt = {(word, size) for word, size, there in zip(words, sizes, indexed) if there}
    known = sorted(map(turn, counts))
    asked = sorted({word for word, there in zip(words, query) if there})
    halves = [len(word) // 2 if backwards else -(-len(word) // 2) for word in asked]
    pairs = WordIndex([word.encode("latin-1") for word in known]).near([turn(word).encode("latin-1") for word in asked], np.array(halves, np.int64))
    found: dict[str, list] = {}
    for i, j in zip(*(x.tolist() for x in pairs)):
        word, near = asked[i], turn(known[j])
        # A word may be here for another half than the query's, and is then found where that half is.
        if (near, halves[i]) not in dealt:
            continue
        # A letter inserted or deleted between the halves leaves both as they are; such a word is found from its end alone.
        if backwards and near.endswith(word[len(word) // 2 :]):
            continue
        found.setdefault(word, []).append((-counts[near], near))
    best = [min(near) for near in found.values()]
    columns = [list(found), [len(near) for near in found.values()], [x[0] for x in best], [x[1] for x in best]]
    return pa.Table.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "less", "near"])
