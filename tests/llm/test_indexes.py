"""Spelling variants, repeated bytes and shared openings of conversations against plain loops."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starlens.llm.prefixes import build_prefix_tree
from starlens.llm.spelling import group_spellings
from starlens.llm.suffixes import remove_repeated_bytes
from tests.llm.texts import documents, same


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_spelling_variants_match_all_pairs_of_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abÉ", k=rng.choice([7, 7, 8, 9]))): rng.choice([1, 2, 3, 30, 400]) for _ in range(120)}
    # Made-up misspellings that chain: each is ten times rarer than the word before.
    words |= {"wondering": 2000, "wonderin": 200, "wondrin": 20, "windrin": 2, "ZEBRAS": 9, "aaaaaaaa": 5, "aaaaaaa": 50, "é" * 300: 2}
    counts = Counter()
    for word, n in words.items():
        counts[word.replace("Z", "z")] += n
    texts = [(None, None), (1, ""), (2, "ab 12")] + [(3, "\n".join([word, "sea"] * n)) for word, n in words.items()]
    known = {word: n for word, n in counts.items() if len(word) >= 7 and n > 1}
    neighbours = {a: [b for b in known if near(a, b)] for a in known}
    best = {a: min(near_a, key=lambda b: (-known[b], b)) for a, near_a in neighbours.items() if near_a}
    forms = {a: b for a, b in best.items() if known[b] >= 10 * known[a]}
    expected = []
    for word, n in known.items():
        root = word
        while root in forms:
            root = forms[root]
        expected.append((word, n, len(neighbours[word]), forms.get(word), known.get(forms.get(word)), root))
    assert ("windrin", 2, 1, "wondrin", 20, "wondering") in expected
    for block in (100_000, 20, 3):  # in one index, and in many with halves dealt to several
        same(group_spellings(documents(spark, texts), block).select("word", "n", "n_near", "form", "form_n", "root"), expected)
    assert group_spellings(documents(spark, [])).count() == 0


def test_repeated_bytes_go_and_the_rest_stays(spark):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choices(["a", "b ", "é", "的", "xyz ", "q"], k=n))
    passage, short = text(600), text(180)
    data = [(None, passage), (1, None), (2, ""), (3, text(50)), (4, text(9000)), (5, "a" * 3000)]
    for k in range(40):
        shared = passage[rng.randint(0, 300) : rng.randint(300, 600)] if k % 2 else short
        data.append((k + 10, text(rng.choice([5, 100, 900])) + shared + text(rng.choice([0, 3, 700]))))
    data += [data[-1], data[-1], (99, data[20][1])]
    texts = [(doc_id, (text or "").encode()) for doc_id, text in data]
    seen = Counter(text[k : k + 400] for _, text in texts for k in range(len(text) - 399))
    expected = []
    for doc_id, text in texts:
        gone = set()
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone.update(range(k, k + 400))
        runs = sum(k - 1 not in gone for k in gone)
        expected.append((doc_id, len(text), len(gone), runs, bytearray(x for k, x in enumerate(text) if k not in gone)))
    assert sum(row[2] > 0 for row in expected) > 10
    for group, batch in ((20_000, 1 << 18), (20_000, 2000), (3, 1000)):  # one suffix array, many that merge, and strings counted by Spark
        found = remove_repeated_bytes(documents(spark, data), group, batch)
        same(found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), expected)
    assert remove_repeated_bytes(documents(spark, [])).count() == 0


def test_prefix_tree_matches_all_openings(spark):
    rng = random.Random(2)
    # Made-up turns; few different ones, so that conversations share openings of any length.
    turns = [("user", "hi"), ("user", None), ("bot", "hi"), (None, "hi"), ("", "bye é"), ("bot", "")]
    data = [(k, rng.choices(turns[: rng.choice([1, 2, 6])], k=rng.choice([0, 1, 2, 3, 5, 9, 40]))) for k in range(-5, 150)]
    data += [(200, data[3][1] * 20), (201, data[3][1] * 20 + [turns[0]]), (202, None), (None, [turns[0]])]
    paths = {conv_id: tuple((role or "", text or "") for role, text in path or []) for conv_id, path in data if conv_id is not None}
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, inside in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(inside) - 1) * len(path[-1][1]) if path else 0
    expected = []
    for path, inside in members.items():
        ends = ",".join(str(x) for x in sorted(inside) if len(paths[x]) == len(path))
        expected.append((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    frame = spark.createDataFrame(data, "conv_id long, turns array<struct<role:string,text:string>>").repartition(3).withColumn("key", F.lit("own")).withColumn("left", F.lit(1))
    for batch in (500_000, 30):
        same(build_prefix_tree(frame, batch), expected)
    assert build_prefix_tree(frame.limit(0)).count() == 0
