"""Extract the main text of web pages with templates learnt for each host.

Pages of one host share templates, one for each layout: pages whose trees agree near
the root. The most common page tree of a layout serves as its reference; simple tree
matching aligns the layout's other trees with it. A text that stands at the same node on
most of the different pages that have this node is constant and belongs to the template;
slots whose text varies hold content, unless their elements say that they are menus,
adverts or the like.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import add_columns, gather, stored, without
from starlens.llm.html import Node, main_blocks, read_page

#: A text is constant if this share of a layout's different pages with its node, and so many at least, have it there.
CONSTANT_SHARE = 0.9
CONSTANT_PAGES = 5

#: Trees of one layout have the same nodes down to this depth: the children of the page's body.
LAYOUT_DEPTH = 3


def extract_main_text(pages: DataFrame, constant_share: float = CONSTANT_SHARE, constant_pages: int = CONSTANT_PAGES) -> DataFrame:
    """Pages with `text`, their main text: its blocks in page order, joined by \\n.

    pages: any columns, `url` and `html` among them. If a page has an article, or
    else a main part, only text in it counts. White space within a block becomes
    one space. A null or empty page has an empty text, and a null `html` becomes ''; pages without a readable
    host share templates; layouts of fewer than `constant_pages` pages use the template of their host's most common
    layout. Repeated rows have the same text and count once in
    learning. Columns named like the new one are replaced.
    """
    hosted = without(pages, ["text", "_host", "_templates"]).withColumn("_host", host()).withColumn("html", F.coalesce("html", F.lit("")))
    found = stored(gather(hosted.select("_host", "html"), "_host string, layout bigint, tree string, page bigint, nodes array<int>, texts array<bigint>", outlines, "html"), "page-outlines")
    different = found.dropDuplicates(["_host", "page"])
    trees = different.groupBy("_host", "layout", "tree").count()
    layouts = trees.groupBy("_host", "layout").agg(F.sum("count").alias("pages"), F.max_by("tree", F.struct("count", "tree")).alias("tree"))
    first = F.max(F.struct("pages", "layout", "tree"))
    common = layouts.groupBy("_host").agg(first.alias("first"), F.collect_list(F.when(F.col("pages") >= constant_pages, F.struct("pages", "layout", "tree"))).alias("others"))
    references = stored(common.select("_host", F.array_distinct(F.concat(F.array("first"), "others")).alias("_references")), "page-layouts")
    seen = different.join(references, "_host").mapInArrow(aligned_blocks, "_host string, layout bigint, node int, text bigint").groupBy("_host", "layout", "node", "text").count()
    often = stored(seen.where(F.col("count") >= constant_pages), "page-texts")
    present = often.where("text is null").select("_host", "layout", "node", F.col("count").alias("pages"))
    fixed = often.where("text is not null").join(present, ["_host", "layout", "node"]).where(F.col("count") >= constant_share * F.col("pages"))
    constant = fixed.groupBy("_host").agg(F.collect_list(F.struct("layout", "node", "text")).alias("constant"))
    learnt = stored(references.join(constant, "_host", "left").select("_host", F.struct("_references", "constant").alias("_templates")), "page-templates")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        hosts, templates = batch.column("_host").to_pylist(), batch.column("_templates")
        known = {}
        for row, name in enumerate(hosts):
            if name not in known:
                known[name] = template(templates[row].as_py())
        return [pa.array([main_text(html, *known[name]) for html, name in zip(batch.column("html").to_pylist(), hosts)], pa.string())]

    return without(add_columns(hosted.join(learnt, "_host"), "text string", compute, "html", whole=True), ["_host", "_templates"])


def host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def template(learnt: dict) -> tuple[list[dict], set[tuple[int, int, int]]]:
    """A host's reference trees, and its constant texts as (layout, node, text)."""
    return learnt["_references"], {(x["layout"], x["node"], x["text"]) for x in learnt["constant"] or ()}


def main_text(html: str, references: list[dict], constant: set[tuple[int, int, int]]) -> str:
    root, blocks = read_page(html)
    if constant:
        tree = outline(root)
        reference = reference_of(layout_of(tree), references)
        places = align(tree, reference["tree"])
        blocks = [block for block in blocks if (reference["layout"], places.get(block[0].number), text_number(block[1])) not in constant]
    return "\n".join(main_blocks(blocks))


def layout_of(tree: str) -> int:
    """A digest of the tree's nodes near the root, without names that the page itself and its body have."""
    top = [line for line in tree.split("\n") if int(line.partition(" ")[0]) <= LAYOUT_DEPTH]
    return text_number("\n".join(sorted({line if line.startswith(str(LAYOUT_DEPTH)) else line.partition(".")[0] for line in top})))


def reference_of(layout: int, references: list[dict]) -> dict:
    """The layout's own reference, or that of the host's most common layout."""
    return next((x for x in references if x["layout"] == layout), references[0])


def outlines(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's layout and tree, with the node and a digest of each text block."""
    for part in slices:
        rows = []
        for html in part.column("html").to_pylist():
            root, blocks = read_page(html)
            tree = outline(root)
            texts = [text_number(text) for _, text, _ in blocks]
            rows.append((layout_of(tree), tree, text_number(str(texts)), [node.number for node, _, _ in blocks], texts))
        kinds = pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        yield pa.RecordBatch.from_arrays([part.column("_host"), *columns], ["_host", "layout", "tree", "page", "nodes", "texts"])


def aligned_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different texts of each page by node of its layout's reference, and a null text for each node that has any."""
    for batch in batches:
        found = []
        for name, layout, tree, nodes, texts, references in zip(*(batch.column(c).to_pylist() for c in ("_host", "layout", "tree", "nodes", "texts", "_references"))):
            reference = reference_of(layout, references)
            places = align(tree, reference["tree"])
            placed = {(places[node], text) for node, text in zip(nodes, texts) if node in places}
            found += [(name, reference["layout"], *pair) for pair in placed | {(node, None) for node, _ in placed}]
        kinds = pa.string(), pa.int64(), pa.int32(), pa.int64()
        columns = zip(*found) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["_host", "layout", "node", "text"])


def text_number(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - 2**63


def outline(root: Node) -> str:
    """The tree as text, one node a line with its depth; numbers the nodes in this order."""
    lines, stack = [], [(root, 0)]
    while stack:
        node, depth = stack.pop()
        node.number = len(lines)
        lines.append(f"{depth} {node.label}")
        stack += [(child, depth + 1) for child in reversed(node.children.values())]
    return "\n".join(lines)


@lru_cache(10_000)
def align(page: str, reference: str) -> dict[int, int]:
    """Nodes of the page's tree that simple tree matching pairs with nodes of the reference."""
    one, other = children_of(page), children_of(reference)
    weights: dict[tuple[int, int], int] = {}

    def table(a: int, b: int) -> list[list[int]]:
        best = [[0] * (len(other[b]) + 1)]
        for x, label in one[a]:
            row = [0]
            for j, (y, other_label) in enumerate(other[b]):
                pair = best[-1][j] + weight(x, y) if label == other_label else 0
                row.append(max(best[-1][j + 1], row[j], pair))
            best.append(row)
        return best

    def weight(a: int, b: int) -> int:
        if (a, b) not in weights:
            weights[a, b] = 1 + table(a, b)[-1][-1]
        return weights[a, b]

    pairs, stack = {0: 0}, [(0, 0)]
    while stack:
        a, b = stack.pop()
        best, i, j = table(a, b), len(one[a]), len(other[b])
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs[one[a][i][0]] = other[b][j][0]
                stack.append((one[a][i][0], other[b][j][0]))
    return pairs


def children_of(tree: str) -> list[list[tuple[int, str]]]:
    """Number and label of each node's children."""
    children, path = [], []
    for number, line in enumerate(tree.split("\n")):
        depth, _, label = line.partition(" ")
        del path[int(depth) :]
        if path:
            children[path[-1]].append((number, label))
        path.append(number)
        children.append([])
    return children
