"""Score texts with a language model that is learnt from part of the corpus.

The model knows all words of the training texts and all word pairs that occur
twice or more. Probabilities of pairs are smoothed by absolute discounting; those
and the contexts' back-off weights take one byte each. Tasks hold the frequent part as a
trie of two levels: words, and below each the words that follow it, an
Elias-Fano sequence of (context, word) numbers that is searched relative to the
context. The rest, which grows with the corpus, stays a table where Spark looks up
the words and pairs that the trie lacks. So the trie's bounds don't change any score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import add_columns, gather, stored, without
from starlens.llm.eliasfano import EliasFano
from starlens.llm.keys import bitmap
from starlens.llm.packing import look_up, repeated_pairs
from starlens.llm.words import following, lookup, scramble, tally, tokens

#: Words and word pairs that the trie holds at most, the most frequent ones.
TRIE_WORDS = 1_000_000
TRIE_PAIRS = 4_000_000
#: Words whose pairs are counted by number, the most frequent ones; other pairs take more room on their way.
NUMBERED_WORDS = 1_000_000
#: Text that is scored at a time. Scoring takes some 40 times as much memory, beside the model.
SCORED_BYTES = 1 << 20
#: Word pairs of the trie are collected in so many ranges of contexts (a power of two), so that the driver holds few of them beside it.
RANGES_LOG2 = 4
#: Bits of the filter that tells which words and pairs may be in the table of rare ones; false hits are looked up in vain.
FILTER_BITS = 1 << 28
DISCOUNT = 0.75
#: In place of a word, makes the key of a context's back-off weight.
ANY = np.uint64(0)
#: Logarithms from 0 down to -12.75 in steps of 0.05.
STEP = -0.05


def score_texts(docs: DataFrame, training: DataFrame, trie_words: int = TRIE_WORDS, trie_pairs: int = TRIE_PAIRS) -> DataFrame:
    """Documents without `text`, with `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    docs: any columns, `text` among them; training: texts to learn from. Tokens
    are the words in lower case and one end. `base_score` sums up log10 of the
    smoothed share of each token in training, `score` is the model's log10
    probability of the text; `n_known` counts tokens seen in training. A null or
    empty text is one end. Repeated rows have equal scores and count each in
    training; without training texts all tokens are unknown. Columns named like
    the new ones are replaced.
    """
    context = docs.sparkSession.sparkContext
    words, pairs = count_training(training)
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    norm = total + 0.5 * (kinds + 1)
    least = least_power(words, trie_words)
    least_pair = max(least, least_power(pairs, trie_pairs))  # so that both words of a pair are in the trie
    frequent = words.where(power() >= least).toArrow()
    rare = rare_part(words, pairs, frequent, least, least_pair, norm)
    trie = Trie(frequent, by_context(pairs.where(power() >= least_pair)), norm)
    model = context.broadcast((trie, bitmap(rare, "key", FILTER_BITS)))

    def compute(texts: pa.Array) -> list[pa.Array]:
        trie, others = model.value
        return trie.score(tokens(texts), others)

    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    numbered = without(docs, [*names, "_id"]).withColumn("_id", F.monotonically_increasing_id())
    marked = add_columns(numbered, "n_tokens bigint, n_known bigint, base_score double, score double, _rare array<bigint>", compute, size=SCORED_BYTES)
    marked = stored(marked.drop("text"), "scores")
    more = look_up(marked.where(F.size("_rare") > 0).select("_id", "_rare"), rare)
    added = ["n_known", "base_score", "score"]
    more = more.withColumnsRenamed({f"more_{name}": f"_{name}" for name in added}).withColumn("_n_known", F.col("_n_known").cast("long"))
    found = marked.join(more, "_id", "left").withColumn("train_tokens", F.lit(total).cast("long"))
    found = found.withColumns({name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in added})
    return found.drop("_id", "_rare", *(f"_{name}" for name in added))


def count_training(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words with their count `n` and the discounted count `seen` of pairs that they begin; and pairs that occur twice or more."""
    texts = training.select("text")
    words = stored(gather(texts, "word bigint, n bigint", count_words).groupBy("word").agg(F.sum("n").alias("n")), "words")
    frequent = words.where(power() >= least_power(words, NUMBERED_WORDS)).select("word").toArrow()
    pairs = stored(repeated_pairs(texts, np.sort(frequent["word"].to_numpy().view(np.uint64))), "pairs")
    seen = pairs.groupBy(F.col("context").alias("word")).agg(F.sum(F.col("n") - DISCOUNT).alias("seen"))
    begins = words.where("n > 1").join(seen, "word", "left").select("word", "n", F.coalesce("seen", F.lit(0.0)).alias("seen"))
    return stored(begins.unionAll(words.where("n = 1").select("word", "n", F.lit(0.0))), "contexts"), pairs


def power() -> Column:
    """The power of two that a count is in."""
    return F.floor(F.log2("n")).cast("int")


def least_power(counts: DataFrame, most: int) -> int:
    """The smallest power of two so that at most `most` rows have an `n` from there on."""
    held, least = 0, 64
    for size, rows in sorted(counts.groupBy(power()).count().collect(), reverse=True):
        if (held := held + rows) > most:
            break
        least = size
    return least


def by_context(pairs: DataFrame) -> Iterator[pa.Table]:
    """The pairs in ranges of rising contexts, each collected when it is asked for."""
    for k in range(1 << RANGES_LOG2):
        yield pairs.where(F.shiftrightunsigned("context", 64 - RANGES_LOG2) == k).toArrow()


def rare_part(words: DataFrame, pairs: DataFrame, frequent: pa.Table, least: int, least_pair: int, norm: float) -> DataFrame:
    """What the trie lacks: by `key` of a word, context or pair, what it adds to the columns of a text that has it.

    Tasks hold the `frequent` words, those of the trie, so that only pairs with another word are joined with their words.
    """
    context = words.sparkSession.sparkContext
    hashes, *facts = arrays(frequent)
    order = np.argsort(hashes.view(np.uint64))
    held = context.broadcast((hashes.view(np.uint64)[order], *(fact[order] for fact in facts)))

    def of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, n, seen in map(arrays, batches):
            alone, rest = probabilities(n, seen, norm)
            gain, none = alone - np.log10(0.5 / norm), np.zeros(len(word))
            yield changes(word.view(np.uint64), none + 1, gain, gain)
            weight = quantise(np.log10(rest))
            some = weight > 0  # the others change nothing
            yield changes(scramble(word.view(np.uint64), ANY)[some], none[some], none[some], weight[some] * STEP)

    def of_pairs(context: np.ndarray, word: np.ndarray, times: np.ndarray, n: np.ndarray, seen: np.ndarray, word_n: np.ndarray) -> pa.RecordBatch:
        rest, alone, none = probabilities(n, seen, norm)[1], probabilities(word_n, 0, norm)[0], np.zeros(len(word))
        score = quantise(after(times, n, rest, alone)) * STEP - quantise(np.log10(rest)) * STEP - alone
        return changes(scramble(context.view(np.uint64), word.view(np.uint64)), none, none, score)

    def of_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n, seen = held.value
        for context, word, times in map(arrays, batches):
            (known, first), (known_, second) = (lookup(x.view(np.uint64), hashes) for x in (context, word))
            both = known & known_
            first, second = first[both], second[both]
            yield of_pairs(context[both], word[both], times[both], n[first], seen[first], n[second])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, known_ = (lookup(x.view(np.uint64), held.value[0])[0] for x in arrays(batch)[:2])
            yield batch.filter(pa.array(~(known & known_)))

    fields = "key bigint, more_n_known double, more_base_score double, more_score double"
    pairs = pairs.where(power() < least_pair).select("context", "word", "n")
    repeated = words.where("n > 1")  # no other word is in a repeated pair
    contexts = repeated.select(F.col("word").alias("context"), F.col("n").alias("context_n"), "seen")
    joined = pairs.mapInArrow(others, pairs.schema).join(contexts, "context").join(repeated.select("word", F.col("n").alias("word_n")), "word")
    joined = joined.select("context", "word", "n", "context_n", "seen", "word_n")
    joined = joined.mapInArrow(lambda batches: (of_pairs(*arrays(batch)) for batch in batches), fields)
    rare = stored(words.where(power() < least).mapInArrow(of_words, fields).unionAll(pairs.mapInArrow(of_frequent, fields)).unionAll(joined), "rare")
    held.destroy()
    return rare


def arrays(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [column.to_numpy() for column in rows.columns]


def changes(key: np.ndarray, known: np.ndarray, base_score: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    columns = [key.view(np.int64), known, base_score, score]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "more_n_known", "more_base_score", "more_score"])


def probabilities(n: np.ndarray, seen: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of words by themselves, and the share that each leaves to words not seen after it."""
    return np.log10((n + 0.5) / norm), np.clip(1 - seen / n, 10**-12.75, 1)


def after(times: np.ndarray, n: np.ndarray, rest: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Log10 probability of words after a context that occurs `n` times, `times` of them before the word."""
    return np.log10((times - DISCOUNT) / n + rest * 10**alone)


def count_words(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices:
        found = tokens(part.column(0))[0]
        yield tally(found, [found], ["word", "n"])


class Trie:
    """Log10 probabilities of words, and of words after a context."""

    def __init__(self, words: pa.Table, pairs: Iterable[pa.Table], norm: float):
        """`pairs` come in parts, with all contexts of a part above those of the parts before it."""
        hashes, n, seen = arrays(words)
        order = np.argsort(hashes.view(np.uint64))
        n = n[order]
        self.words = hashes.view(np.uint64)[order]
        self.unseen = np.log10(0.5 / norm)
        self.alone, rest = probabilities(n, seen[order], norm)
        self.rest = quantise(np.log10(rest))

        def numbered(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            context, word, times = arrays(part)
            context, word = (np.searchsorted(self.words, x.view(np.uint64)) for x in (context, word))
            numbers = context * len(self.words) + word
            order = np.argsort(numbers)
            return numbers[order].astype(np.uint64), quantise(after(times, n[context], rest[context], self.alone[word]))[order]

        numbers, self.after = map(np.concatenate, zip(*map(numbered, pairs)))
        self.pairs = EliasFano(numbers, max(len(self.words), 1) ** 2)

    def score(self, found: tuple[np.ndarray, np.ndarray], others: np.ndarray) -> list[pa.Array]:
        """Token counts and scores of texts, and keys of their words, contexts and pairs that may be among the `others`."""
        hashes, first = found
        known, number = lookup(hashes, self.words)
        alone = np.full(len(hashes), self.unseen)
        alone[known] = self.alone[number[known]]
        score, at = alone.copy(), following(first)
        backed = at[known[at - 1]]
        score[backed] += self.rest[number[backed - 1]] * STEP
        both = backed[known[backed]]
        place = self.pairs.find((number[both - 1] * len(self.words) + number[both]).astype(np.uint64))
        score[both[place >= 0]] = self.after[place[place >= 0]] * STEP

        single = np.flatnonzero(~known)
        pair = np.setdiff1d(at, both[place >= 0], assume_unique=True)
        context = at[~known[at - 1]]
        places = np.concatenate([single, pair, context])
        keys = np.concatenate([hashes[single], scramble(hashes[pair - 1], hashes[pair]), scramble(hashes[context - 1], ANY)])
        bit = (keys % np.uint64(8 * len(others))).astype(np.int64)
        maybe = np.flatnonzero(others[bit >> 3] >> (bit & 7) & 1)
        maybe = maybe[np.argsort(places[maybe], kind="stable")]
        lists = pa.ListArray.from_arrays(np.searchsorted(places[maybe], first).astype(np.int32), pa.array(keys[maybe].view(np.int64)))
        sums = lambda values: np.add.reduceat(values, first[:-1]) if len(values) else values
        return [pa.array(np.diff(first)), pa.array(sums(known.astype(np.int64))), pa.array(sums(alone)), pa.array(sums(score)), lists]


def quantise(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(logs / STEP), 0, 255).astype(np.uint8)
