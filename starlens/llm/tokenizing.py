"""Encode whole texts with a byte-pair tokenizer through a table of distinct words, and decode them.

A tokenizer that splits at white space gives a word the same ids wherever it
stands. So Spark counts the corpus's distinct words, encodes the frequent ones
once, and tasks put the ids in the places of the words. The table has a bound,
as tasks hold it in memory; a word outside it is encoded where it occurs, once
for some megabytes of text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm.batches import add_columns, gather
from starlens.llm.words import SLICE_BYTES, Words, distinct, member, split_words, spread
from starlens.session import ensure_lineage_checkpoints

#: Words that the table holds at most.
TABLE_WORDS = 400_000


def encode_and_decode(docs: DataFrame, tokenizer: str, table_words: int = TABLE_WORDS) -> DataFrame:
    """Documents with `token_ids` and `decoded`, the text that the ids stand for.

    docs: any columns, `text` among them. tokenizer: the JSON of a BPE tokenizer
    that drops white space and has no decoder, so that decoding joins pieces with
    spaces. Special tokens in a text keep their ids and none are added. A null or
    empty text has no ids and decodes to an empty one; repeated rows are encoded
    alike; columns named like the new ones are replaced.
    """
    context = docs.sparkSession.sparkContext
    table = context.broadcast(WordTable(encoded_words(docs, tokenizer, table_words)))
    source, pieces = context.broadcast(tokenizer), context.broadcast(piece_table(tokenizer))

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = table.value.encode(split_words(texts), source.value)
        return [ids, pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces.value.take(ids.values)), " ")]

    return add_columns(docs, "token_ids array<int>, decoded string", compute, size=SLICE_BYTES)


def encoded_words(docs: DataFrame, tokenizer: str, most: int) -> pa.Table:
    """The most frequent words, at most `most`, with their ids; each is encoded once."""
    ensure_lineage_checkpoints(docs.sparkSession)
    counts = gather(docs.select("text"), "word string, n bigint", count_words).groupBy("word").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("size", F.floor(F.log2("n")).cast("int")).checkpoint()
    held, least = 0, 64
    for size, words in sorted(counts.groupBy("size").count().collect(), reverse=True):
        if (held := held + words) > most:
            break
        least = size
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), encode_words(batch.column(0), source.value)], ["word", "ids"])

    return counts.where(F.col("size") >= least).select("word").mapInArrow(encode, "word string, ids array<int>").toArrow()


def count_words(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices:
        words = split_words(part.column(0))
        codes, first = distinct(words.hashes())
        yield pa.RecordBatch.from_arrays([words.strings(first), pa.array(np.bincount(codes, minlength=len(first)).astype(np.int64))], ["word", "n"])


class WordTable:
    """Token ids by word; words are found by their 64-bit hashes."""

    def __init__(self, table: pa.Table):
        words = split_words(table["word"].combine_chunks())
        hashes, ids = words.hashes(), table["ids"].combine_chunks()
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids.take(pa.array(order))

    def encode(self, words: Words, tokenizer: str) -> pa.ListArray:
        """The ids of each text."""
        hashes = words.hashes()
        codes, first = distinct(hashes)
        known, where = member(hashes[first], self.hashes)
        own = encode_words(words.strings(first[~known]), tokenizer)
        # Where the ids of each distinct word begin in `pool`, and how many they are.
        pool = np.concatenate([self.ids.values.to_numpy(), own.flatten().to_numpy()])
        begin, size = np.empty((2, len(first)), np.int64)
        for rows, offsets, at in ((known, self.ids.offsets.to_numpy(), where[known]), (~known, own.offsets.to_numpy() + len(self.ids.values), slice(None))):
            begin[rows], size[rows] = offsets[:-1][at], np.diff(offsets)[at]
        ends = np.concatenate([[0], np.cumsum(size[codes])])
        return pa.ListArray.from_arrays(ends[words.first].astype(np.int32), pa.array(pool[spread(begin[codes], size[codes])]))


@lru_cache(1)
def load(tokenizer: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_str(tokenizer)
    found.no_truncation()
    found.no_padding()
    return found


def encode_words(words: pa.Array, tokenizer: str) -> pa.ListArray:
    return pa.array([x.ids for x in load(tokenizer).encode_batch_fast(words.to_pylist(), add_special_tokens=False)], pa.list_(pa.int32()))


def piece_table(tokenizer: str) -> pa.Array:
    """The piece of each id; ids without one have an empty piece."""
    vocabulary = load(tokenizer).get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = piece
    return pa.array(pieces, pa.string())
