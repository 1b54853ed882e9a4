"""Near copies, quality counts, template lines, personal data and pages on small made-up inputs."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starlens.llm import privacy, simhash
from starlens.llm.extraction import extract_main_text, main_text
from starlens.llm.privacy import find_personal_data, generalise
from starlens.llm.quality import assess_quality, reject_low_quality
from starlens.llm.templates import clean_template_lines, drop_template_lines
from tests.llm.texts import LOWER, documents, rows, same, spaced


def fingerprint(text):
    words = spaced((text or "").translate(LOWER))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(values, most):
    """The first value that each can reach, by search over all pairs."""
    root = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= most and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_near_copies(spark, monkeypatch):
    data = rows()
    prints = [fingerprint(text) for _, text in data]
    root = reachable(prints, 4)
    least = {}
    for (doc_id, _), r in zip(data, root):
        if doc_id is not None:
            least[r] = min(doc_id, least.get(r, doc_id))
    expected = [(row[0], (p + 2**63) % 2**64 - 2**63, least.get(r)) for row, p, r in zip(data, prints, root)]
    for size in (100_000, 3):  # tries whole, and dealt out in parts
        monkeypatch.setattr(simhash, "TRIE_SIZE", size)
        same(simhash.group_near_copies(documents(spark)).select("doc_id", "fingerprint", "component_id"), expected)
    kept = simhash.keep_one_of_each(documents(spark))
    assert kept.columns == documents(spark).columns and kept.count() == len(set(root))
    assert simhash.keep_one_of_each(documents(spark, [])).count() == 0


def test_trie_join_connects_dense_groups():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 62, 6)
    values = np.unique([int(b) ^ sum(1 << int(k) for k in rng.integers(0, 12, 4)) for b in base for _ in range(60)]).astype(np.uint64)
    found = simhash.connect(values, np.array([0]), 3).tolist()
    assert found == reachable([int(v) for v in values], 3)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(4)
    clean = [(k, " ".join(rng.choices("a calm stone lay by our old river and it was warm".split(), k=90))) for k in range(100, 160)]
    junk = [(k, " ".join(f"%%{word}$$" for word in rng.choices("abcdefghijkl", k=90))) for k in range(200, 230)]
    data = rows() + clean + junk
    labels = spark.createDataFrame([(k, 1, 0) for k in range(100, 130)] + [(200, 0, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    found = assess_quality(documents(spark, data), labels)
    expected = []
    for doc_id, text in data:
        words, lines = spaced(text), [line for line in (text or "").split("\n") if spaced(line)]
        grams = list(zip(words, words[1:], words[2:]))
        counts = Counter(grams)
        repeated = len({k + j for k, gram in enumerate(grams) if counts[gram] > 1 for j in range(3)})
        expected.append((doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), repeated, len(words) < 50 or 2 * repeated > len(words)))
    same(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), expected)
    kept = {r.doc_id for r in reject_low_quality(documents(spark, data), labels).collect()}
    assert kept >= set(range(100, 160)) and not kept & set(range(200, 230))
    assert assess_quality(documents(spark, []), labels.limit(0)).count() == 0


def test_template_lines_go_but_copies_keep_their_text(spark):
    story = "\n".join(f"Line {word} of a story that was copied" for word in "abcdefgh")
    data = [(k, f"Opening {chr(65 + k)} here\nShown {k} times on page {k * 7}\nClosing words {chr(65 + k)}") for k in range(26)]
    data += [(100 + k, story) for k in range(40)] + [(900, None), (901, ""), (902, "\n\n")]
    found = {r.doc_id: r for r in drop_template_lines(documents(spark, data)).collect()}
    assert found[3].text == "Opening D here\nClosing words D" and found[3].n_dropped == 1 and found[3].n_lines == 3
    assert found[105].text == story and found[900].text is None and found[901].text == "" and found[902].text == "\n\n"
    assert clean_template_lines(documents(spark, data)).columns == documents(spark, data).columns
    assert drop_template_lines(documents(spark, [])).count() == 0


def test_notices_of_several_lines_go_from_all_places(spark):
    head, notice, foot = "Home\nNews\nContact", "Free to copy\n\nAsk the author first\nNo warranty", "All rights reserved"
    own = lambda k: [f"Text {chr(65 + k)} {word}" for word in ("begins", "goes on", "ends")]
    data = [(k, "\n".join([head, own(k)[0], notice, *own(k)[1:], "", foot])) for k in range(26)]
    story = [f"Line {word} of a story with many versions" for word in "abcdefghij"]
    data += [(100 + k, "\n".join([*story[: k % 10], f"Changed by {chr(65 + k)}", *story[k % 10 + 1 :]])) for k in range(40)]
    found = {r.doc_id: r for r in drop_template_lines(documents(spark, data)).collect()}
    assert all(found[k].text == "\n".join([own(k)[0], "", *own(k)[1:], ""]) and found[k].n_dropped == 7 for k in range(26))
    assert all(found[k].text == text for k, text in data if k >= 100)


def test_copies_of_a_text_do_not_keep_its_template_lines(spark):
    data = [(k, f"Opening {chr(65 + k)} here\nShown {k} times on page {k * 7}\nClosing words {chr(65 + k)}") for k in range(26)]
    data += [(100 + k, data[3][1]) for k in range(300)]
    found = drop_template_lines(documents(spark, data)).collect()
    assert len(found) == 326 and all(r.n_dropped == 1 for r in found)


def test_personal_data_and_terms_that_disclose_it(spark):
    # All addresses, numbers and names are made up for the test.
    odd = "é a@b.c.+x@d.ef 10.0.0.256; 10.0.0.25; 4111 1111-1111 1111; 4111111111111112; +49 (30) 1234-567; +1 22"
    near = [(k, f"case {chr(97 + k) * 4} the gardener Quillby wrote from q@mail.example {chr(98 + k) * 5}") for k in range(6)]
    data = [(50, odd), *near, (60, "Yesterday quillby came by"), *[(k, f"the gardener wrote case {k}") for k in range(70, 110)], (900, None), (901, "")]
    found = find_personal_data(documents(spark, data))
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    values = [("email", "a@b.c"), ("email", ".+x@d.ef"), ("ip", "10.0.0.25"), ("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 1234-567")]
    assert [(kind, odd[a:b]) for kind, a, b in spans[50]] == values
    assert ("term", 10, 17) in spans[60] and spans[80] == [] and spans[900] == [] and spans[901] == []
    texts = {r.doc_id: r.text for r in generalise(found).collect()}
    assert texts[60] == "Yesterday <term> came by" and "<email>" in texts[0] and texts[900] is None
    assert find_personal_data(documents(spark, [])).count() == 0


def test_disclosing_terms_with_capitals_of_all_alphabets(spark):
    # The names and the address are made up for the test.
    data = [(k, f"case {chr(97 + k) * 4} by Élodie and Иван from q@mail.example {chr(98 + k) * 5}") for k in range(6)]
    data += [(60, "Élodie met ИВАН"), *[(k, f"case {k} by and from") for k in range(70, 110)]]
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(documents(spark, data)).collect()}
    assert spans[60] == [("term", 0, 6), ("term", 11, 15)]


def test_common_words_are_ruled_out_before_all_texts_are_counted(spark, monkeypatch):
    # The name and the address are made up for the test.
    data = [(k, f"case {chr(97 + k) * 4} the gardener Quillby wrote from q@mail.example {chr(98 + k) * 5}") for k in range(6)]
    data += [(k, f"the gardener wrote from case {k}") for k in range(100, 1100)]
    counted, count = [], privacy.count_texts

    def count_texts(texts, terms):
        counted.append({r.term for r in terms.collect()})
        return count(texts, terms)

    monkeypatch.setattr(privacy, "count_texts", count_texts)
    found = {r.term for r in privacy.disclosing_terms(documents(spark, data), privacy.DISCLOSURE, privacy.CONTEXTS).collect()}
    assert {"gardener", "quillby"} <= counted[0] and "gardener" not in counted[-1] and found == counted[-1] == {"quillby"}


def test_main_text_without_template(spark):
    page = lambda k: (f"<html><head><title>t</title></head><body class=has-sidebar><nav><a href=/>Home</a></nav><div id=top>Daily Stones</div><div class='text'><h2>Title {k}</h2>"
                      f"<p>First &amp; <b>bold</b>{k}<br>line<p>Second\n  {k}</div><div class=\"cookie-notice\">We use cookies {k}</div><form>Send {k}</form><script>var a='<p>x</p>'</script></body>")
    pages = [(k, "https://stones.example/" + str(k), page(k)) for k in range(20)]
    article = "<header>Top</header><main><article><header><h1>Head</h1></header><p>Body<!-- x --> text</p><aside>Ad</aside></article><section class=comments><p>Nice!</p></section></main>"
    pages += [(50, None, article), (51, "nonsense", None), (52, "", ""), (53, "https://stones.example/x", "a < b &lt; c")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit("own"))
    found = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert found[3] == "Title 3\nFirst & bold3 line\nSecond 3"
    assert found[50] == "Head\nBody text" and found[51] == found[52] == "" and found[53] == "a < b < c"
    assert extract_main_text(frame.limit(0)).count() == 0


STORY = "<h1>Old stones</h1><p>A stone lay by the river for a long time.</p><p>Then it was gone.</p>"


@pytest.mark.parametrize("html", [
    f"<body><div class='container with-sidebar'><article>{STORY}</article></div><div class=sidebar>Menu</div>",
    f"<body><div class='search-enabled'>{STORY}</div><div class='search-box'>Find</div>",
    f"<!DOCTYPE html><html><head><title>Old</title><meta charset=utf-8><body><article>{STORY}</article>",
    f"<body><article><svg-icon></svg-icon><svg width=1 />{STORY}</article>",
    f"<body><form id=page><nav>Menu</nav><article>{STORY}</article><footer>End</footer></form>",
    f"<body><form action=/><div>{STORY}</div></form>",
    f"<body><article><div class='share-price-story'>{STORY}</div><div class='share-buttons'>Share</div></article>",
    f"<body><main>{STORY}<article><p>Read this too</p></article></main>",
    f"<body><main>{STORY}</main><article class=teaser><p>Read this too</p></article>",
    f"<body><div id='content-sidebar-wrap'><main>{STORY}</main><div class=leftSidebar>Links</div></div>",
    f"<body><article>{STORY}<form><label>Your address</label></form></article><section class=related><article><h1>More</h1><p>Other news</p></article></section>",
    f"<body><div class=site-header><h1>Daily Stones</h1></div><div>{STORY}</div><div id=comment-list><article><p>Nice story, I liked it a lot!</p></article></div>",
])
def test_main_text_of_unusual_markup(html):
    assert main_text(html, [], set()) == "Old stones\nA stone lay by the river for a long time.\nThen it was gone."


def test_templates_of_layouts_and_small_hosts(spark):
    # Notices stand in elements without telling names, so that only the template can tell.
    one = lambda k: f"<body class=p{k}><div id=top>Daily Stones</div><div id=text><p>Story {chr(65 + k)}</p><p>Made by hand</p></div>"
    two = lambda k: f"<body><table><tr><td>Stones at night<tr><td>Tale {chr(65 + k)}</table><div>Call us at noon</div>"
    pages = [(k, "https://two.example/" + str(k), one(k) if k < 12 else two(k)) for k in range(20)]
    pages += [(100 + k, "https://small.example/" + str(k), one(k)) for k in range(9)] + [(200, "https://tiny.example/", one(0))]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[k] == (f"Story {chr(65 + k)}" if k < 12 else f"Tale {chr(65 + k)}") for k in range(20))
    assert all(found[100 + k] == f"Story {chr(65 + k)}" for k in range(9))
    assert found[200] == "Daily Stones\nStory A\nMade by hand"
