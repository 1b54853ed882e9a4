"""Benchmark passages, repeated passages and licences against plain loops over words."""

from collections import Counter

from pyspark.sql import functions as F

from starlens.llm.decontamination import benchmark_passages, remove_contaminated
from starlens.llm.licenses import PHRASES, scan_licenses
from starlens.llm.repeats import remove_repeats
from tests.llm.texts import alphanumeric, documents, rows, same, spaced


def test_benchmark_passages_match_a_plain_search(spark):
    data = rows()
    items = [("a", " ".join(alphanumeric(data[10][1])[:30])), ("b", data[20][1]), ("c", "sea stone river"), ("c", "sea stone river"), ("d", None), (None, "KÖLN mit x1 x1 the"), ("e", "?")]
    expected = []
    for doc_id, text in data:
        words, hit, found = alphanumeric(text), set(), set()
        for name, item in items:
            item = alphanumeric(item)
            n = min(len(item), 10)
            passages = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            at = [k for k in range(len(words) - n + 1) if n and tuple(words[k : k + n]) in passages]
            hit.update(k + j for k in at for j in range(n))
            found |= {name or ""} if at else set()
        expected.append((doc_id, len(words), sorted(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 20):  # in one block, and in several
        found = benchmark_passages(documents(spark), benchmark, block_bytes)
        same(found.select("doc_id", "n_words", "hit_words", "items"), expected)
    clean = remove_contaminated(documents(spark), benchmark)
    same(clean.select("doc_id", "n_words"), [(row[0], "own") for row in expected if not row[2]])
    assert benchmark_passages(documents(spark), benchmark.limit(0)).where(F.size("items") > 0).count() == 0
    assert benchmark_passages(documents(spark, []), benchmark).count() == 0


def test_repeated_windows_go_and_the_rest_stays(spark):
    data = rows()
    seen = Counter(tuple(words[k : k + 35]) for _, text in data for words in [spaced(text)] for k in range(len(words) - 34))
    expected = []
    for doc_id, text in data:
        words = spaced(text)
        gone = {k + j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(35)}
        expected.append((doc_id, len(words), len(gone), " ".join(word for k, word in enumerate(words) if k not in gone)))
    assert any(row[2] for row in expected)
    for bits in (1 << 20, 32768):  # a full bitmap may only cost time
        same(remove_repeats(documents(spark), bits).select("doc_id", "n_words", "n_removed", "kept_text"), expected)
    assert remove_repeats(documents(spark, [])).count() == 0


def test_licence_phrases_and_notices(spark):
    data = rows() + [
        (1, "x\nLicensed under the APACHE\nlicense, version 2.0 and CC BY"),
        (2, "Intro.\nReleased under the MIT License.\nmit license"),
        (3, "Permission is hereby granted, free of charge, to any person who obtains a copy of this software and the associated documentation files"),
    ]
    found = scan_licenses(documents(spark, data)).collect()
    expected = []
    for doc_id, text in data:
        words = alphanumeric(text)
        places = [(k, label) for label, phrase in PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        expected.append((doc_id, len(words), sorted(places)))
    assert sorted(((r.doc_id, r.n_words, [tuple(p) for p in r.phrases]) for r in found), key=repr) == sorted(expected, key=repr)
    notices = {r.doc_id: [(n.line, n.label) for n in r.notices] for r in found if r.notices}
    assert notices[2] == [(1, "mit-release")] and notices[3] == [(0, "mit-notice")] and 5 not in notices
    assert scan_licenses(documents(spark, [])).count() == 0


def test_licence_notices_wrapped_over_lines(spark):
    gpl = ["# This program is free software: you can redistribute it and/or modify", "# it under the terms of the GNU General Public License as published by",
           "# the Free Software Foundation, either version 3 of the License, or", "# (at your option) any later version."]
    mit = ["Permission is hereby granted, free of charge, to any person obtaining a copy", 'of this software and associated documentation files (the "Software"), to deal']
    data = [(1, "\n".join(["# A tool", "#", *gpl, "", "x = 1"])), (2, "\n".join(["Copyright", "", *mit, "", *mit])), (3, "\n".join([mit[0], *["Other words stand here"] * 9, mit[1]])), (4, mit[0]), (5, mit[1])]
    found = {r.doc_id: [(n.line, n.label) for n in r.notices] for r in scan_licenses(documents(spark, data)).collect()}
    assert (2, "gpl-notice") in found[1] and found[2] == [(2, "mit-notice"), (5, "mit-notice")] and found[3] == found[4] == found[5] == []
