"""Tokens against the tokenizer itself; scores against counts and held-out texts."""

import itertools
import math
import os
import pathlib
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm.eliasfano import EliasFano
from starlens.llm.packing import PairCoder, look_up, repeated_pairs
from starlens.llm.scoring import SCORED_BYTES, Trie, score_texts, tokens
from starlens.llm.tokenizing import encode_and_decode
from tests.llm.texts import LOWER, documents, rows, same, spaced


@pytest.mark.parametrize("table_words", [0, 5, 1000])
def test_tokens_equal_the_tokenizers(spark, table_words):
    source = pathlib.Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    data = rows() + [(7, "<|endoftext|>mid<|ENDOFTEXT|> é é   \x1c 中文12 don't!!")]
    plain = Tokenizer.from_str(source)
    ids = [plain.encode(text or "", add_special_tokens=False).ids for _, text in data]
    expected = [(row[0], found, plain.decode(found, skip_special_tokens=False)) for row, found in zip(data, ids)]
    same(encode_and_decode(documents(spark, data), source, table_words).select("doc_id", "token_ids", "decoded"), expected)
    assert encode_and_decode(documents(spark, []), source).count() == 0


def test_scores(spark):
    data = rows()
    docs = documents(spark, data)
    tokens = [[*spaced((text or "").translate(LOWER)), ""] for _, text in data]
    counts = Counter(token for row in tokens for token in row)
    total = sum(counts.values())
    base = lambda row: sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in row)
    for words in (0, 6, 1000):
        found = score_texts(docs, docs, trie_words=words)
        got = sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found.collect()), key=repr)
        assert got == sorted(((row[0], len(t), len(t), total, round(base(t), 6)) for row, t in zip(data, tokens)), key=repr)
    assert score_texts(docs, docs.limit(0)).where("n_known > 0").count() == 0


def smoothed(data, training):
    """Scores by plain counts: discounted pairs that occur twice or more, logarithms in steps of 0.05."""
    tokens = lambda text: [*spaced((text or "").translate(LOWER)), ""]
    counts = Counter(token for _, text in training for token in tokens(text))
    pairs = Counter(pair for _, text in training for pair in itertools.pairwise(tokens(text)))
    pairs = {pair: n for pair, n in pairs.items() if n > 1}
    norm = sum(counts.values()) + 0.5 * (len(counts) + 1)
    seen = Counter()
    for (context, _), n in pairs.items():
        seen[context] += n - 0.75
    step = lambda x: round(x / 0.05) * 0.05

    def score(context, word):
        alone = math.log10((counts[word] + 0.5) / norm)
        if context not in counts:
            return alone
        rest = 1 - seen[context] / counts[context]
        if (context, word) in pairs:
            return step(math.log10((pairs[context, word] - 0.75) / counts[context] + rest * 10**alone))
        return alone + step(math.log10(rest))

    return [(row[0], round(sum(score(a, b) for a, b in itertools.pairwise([None, *tokens(row[1])])), 4)) for row in data]


@pytest.mark.parametrize("words, pairs", [(0, 0), (8, 0), (8, 20), (1000, 20), (1000, 1000)])
def test_scores_are_those_of_the_whole_model_whatever_the_trie_holds(spark, words, pairs):
    data, training = rows(2), rows(3, 20)
    found = score_texts(documents(spark, data), documents(spark, training), words, pairs)
    same(found.select("doc_id", F.round("score", 4)), smoothed(data, training))


def test_word_order_helps_to_predict_held_out_texts(spark):
    cycle = "one two three four five six seven eight nine ten".split()
    texts = [(k, " ".join(cycle[(k + j) % 10] for j in range(60))) for k in range(40)]
    docs = documents(spark, texts)
    found = score_texts(docs.where("doc_id % 5 = 1"), docs.where("doc_id % 5 != 1")).collect()
    assert all(r.score > 0.3 * r.base_score for r in found)


def test_elias_fano_finds_all_and_nothing_else():
    rng = np.random.default_rng(3)
    for bound, n in ((1, 1), (70_000, 500), (1 << 34, 20_000), (1 << 20, 0)):
        values = np.unique(rng.integers(0, bound, n)).astype(np.uint64)
        asked = np.concatenate([values, rng.integers(0, bound, 2000).astype(np.uint64)])
        place = {int(v): k for k, v in enumerate(values)}
        assert EliasFano(values, bound).find(asked).tolist() == [place.get(int(v), -1) for v in asked]


def test_scoring_needs_little_memory_beside_the_model():
    rng = np.random.default_rng(1)
    size = 1 << 19
    hashes = np.unique(rng.integers(0, 1 << 63, 50_000))
    words = pa.table({"word": hashes, "n": np.full(len(hashes), 99), "seen": np.full(len(hashes), 9.0)})
    contexts = np.sort(rng.choice(hashes, size))

    def parts():
        for part in np.array_split(np.arange(len(hashes)), 16):
            context = contexts[(contexts >= hashes[part[0]]) & (contexts <= hashes[part[-1]])]
            yield pa.table({"context": context, "word": rng.choice(hashes, len(context)), "n": np.full(len(context), 2)})

    def peak(work):
        tracemalloc.start()
        try:
            return work(), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    trie, used = peak(lambda: Trie(words, parts(), 1e7))
    assert trie.pairs.size == size and used < 70 * size
    texts = pa.array([" ".join(f"w{x}" for x in part) for part in rng.integers(0, 9999, (SCORED_BYTES // 6000, 1000))])
    assert peak(lambda: trie.score(tokens(texts), np.full(1 << 20, 255, np.uint8)))[1] < 64 << 20


@pytest.mark.parametrize("numbered", [0, 7, 1000])
def test_repeated_pairs_are_counted_whichever_words_have_numbers(spark, numbered):
    texts = [text for _, text in rows(4, 30)]
    hashes = [tokens(pa.array([text], pa.string()))[0].view(np.int64).tolist() for text in texts]
    counts = Counter(pair for found in hashes for pair in itertools.pairwise(found))
    vocabulary = np.unique(np.concatenate(hashes).astype(np.int64).view(np.uint64))[:numbered]
    found = repeated_pairs(documents(spark, rows(4, 30)).select("text"), vocabulary)
    same(found.select("context", "word", "n"), [(*pair, n) for pair, n in counts.items() if n > 1])


def test_pairs_take_few_bytes_on_their_way():
    numbers = np.random.default_rng(5).integers(0, 50_000, 600_000)
    texts = pa.array([" ".join(f"w{x}" for x in part) for part in np.array_split(numbers, 100)])
    found = tokens(texts)[0]
    assert PairCoder(np.unique(found)).pack(texts).nbytes < 5 * len(found)


def test_keys_are_looked_up_for_every_row_that_asks(spark):
    rng = np.random.default_rng(6)
    keys = np.unique(rng.integers(-(1 << 63), 1 << 63, 300))
    table = {int(key): k / 2 for k, key in enumerate(keys[::2])}
    asked = [(int(row) << 31, [int(key) for key in rng.choice(keys, row % 9)]) for row in range(50)]
    found = look_up(spark.createDataFrame(asked, "id bigint, keys array<bigint>"), spark.createDataFrame(list(table.items()), "key bigint, more double"))
    wanted = {row: [table[key] for key in wanted if key in table] for row, wanted in asked}
    same(found, [(row, sum(values)) for row, values in wanted.items() if values])
