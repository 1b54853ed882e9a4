"""Read HTML into text blocks, each with the node of a page tree that holds it."""

from __future__ import annotations

import re
from html import unescape

#: Their content is never shown as text. Raw text runs to the page's end if nothing ends it; a picture may end in its own tag.
UNSEEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^>]*/>|<(script|style|iframe|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(template|noscript|svg)(?=[\s/>]).*?</\2\s*>|<title(?=[\s/>]).*?(?:</title\s*>|(?=</head\b|<body\b)|\Z)", re.S | re.I)
TAG = re.compile(r"""(<[/!?a-zA-Z](?:(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>))""")
NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: An element of the first kind ends open ones of the second, down to one of the third.
IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

#: Elements that aren't part of an article, and names in class, id and role that say so.
SIDE_TAGS = set("nav footer aside button select dialog menu".split())
SIDE_WORDS = set("ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer form gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo related search share sharing sidebar social sponsor sponsored subscribe widget".split())
HEAD_WORDS = {"header", "masthead", "banner"}
#: Words that may follow the telling word of a name, as in "share-buttons", and words that turn its meaning, as in "with-sidebar".
PART_WORDS = set("active area articles bar block body bottom box btn button buttons by container content cta fixed group icons inner item items left link links list open panel posts primary right row secondary section signup slot sticky stories text this thread title top unit visible wrap wrapper".split())
TURNING_WORDS = {"with", "has", "no", "without"}
#: A form that holds one of these is a frame around the page.
FRAME_TAGS = {"main", "article", "h1", "nav", "header", "footer"}


class Node:
    """All elements of one label below one parent."""

    __slots__ = ("label", "children", "number")

    def __init__(self, label: str):
        self.label, self.children, self.number = label, {}, 0


def read_page(html: str) -> tuple[Node, list[tuple[Node, str, int]]]:
    """The page tree and its text blocks in order: node, text, and rank (2 in an article, 1 in a main part, 0 else, -1 beside it).

    A form, or an element whose name tells that it stands beside the article, doesn't count as such if it holds the page's main part.
    """
    root = Node("")
    blocks, text = [], []
    headline = False  # whether the first one in an article has come
    held = []  # of each element that may stand beside the article: its tag and the tags in it
    stack = [("", root, 0, ())]  # element, node, rank, numbers in `held`

    def flush() -> None:
        if text:
            joined = " ".join(unescape("".join(text)).split())
            text.clear()
            if joined:
                blocks.append((stack[-1][1:], joined))

    for k, part in enumerate(TAG.split(UNSEEN.sub(" ", html))):
        if not k % 2:
            if part:
                text.append(part)
            continue
        name = NAME.match(part)
        if not name:
            continue
        name = name[1].lower()
        block = name in BLOCKS
        if part[1] == "/":
            if block:
                flush()
            elif name in ("td", "th"):
                text.append(" ")
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if at and (block or all(x[0] not in BLOCKS for x in stack[at + 1 :])):
                if not block and (stack[at][2] < 0 <= stack[at - 1][2] or stack[at][3] != stack[at - 1][3]):
                    flush()
                del stack[at:]
            continue
        if name in VOID:
            text.append(" ") if name != "hr" else flush()
            continue
        if block:
            flush()
            close(stack, {"p"}, BLOCKS - {"p"})
        if name in IMPLIED_ENDS:
            close(stack, *IMPLIED_ENDS[name])
        parent, rank, beside = stack[-1][1:]
        headline = headline or name == "h1" and rank == 2
        for number in beside:
            held[number][1].add("headline" if headline is True else name)
        headline = headline and "seen"
        plain = len(part) == len(name) + 2
        if plain and not block and name not in SIDE_TAGS:
            continue
        names, hidden = ([], False) if plain else marks(part)
        new = rank_of(name, names, hidden, rank)
        if name == "form" or name not in ("html", "body", "main") and any(telling(x) in SIDE_WORDS for x in names):
            held.append((name, set()))
            beside = (*beside, len(held) - 1)
        if not block and new == rank and beside == stack[-1][3]:
            stack.append((name, parent, rank, beside))
            continue
        if new < 0 <= rank or beside != stack[-1][3]:
            flush()
        label = ".".join([name, *(word for x in names for word in x)])
        stack.append((name, parent.children.setdefault(label, Node(label)), new, beside))
    flush()
    size = sum(len(text) for (_, rank, _), text in blocks if rank >= 0)
    frames = set()
    for number, (name, tags) in enumerate(held):
        if name == "form":
            inside = sum(len(text) for (_, rank, beside), text in blocks if rank >= 0 and number in beside) if "p" in tags else 0
            frame = 2 * inside > size or not tags.isdisjoint({*FRAME_TAGS, "headline"})
        else:
            frame = not tags.isdisjoint({"main", "headline"})
        if frame:
            frames.add(number)
    return root, [(node, text, rank if frames.issuperset(beside) else -1) for (node, rank, beside), text in blocks]


def close(stack: list, names: set[str], until: set[str]) -> None:
    for at in range(len(stack) - 1, 0, -1):
        if stack[at][0] in names:
            del stack[at:]
            return
        if stack[at][0] in until:
            return


def marks(tag: str) -> tuple[list[list[str]], bool]:
    """The names in an element's class, id and role as words without numbers, and whether it is hidden."""
    names, hidden = [], False
    for name, *value in ATTRIBUTE.findall(tag):
        value = "".join(value)
        if name.lower() == "hidden":
            hidden = True
        elif name.lower() == "style":
            hidden |= "display:none" in value.lower().replace(" ", "")
        else:
            names += [[word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", x)] for x in value.split()]
    return [words for words in names if words], hidden


def telling(words: list[str]) -> str:
    """The word of a name that says what the element is: "share" in "share-buttons", "story" in "share-price-story"."""
    if not TURNING_WORDS.isdisjoint(words):
        return ""
    return next((word for word in reversed(words) if word not in PART_WORDS), words[0])


def rank_of(name: str, names: list[list[str]], hidden: bool, rank: int) -> int:
    if rank < 0 or hidden or name in SIDE_TAGS:
        return -1
    if rank == 0 and name not in ("html", "body") and (name == "header" or any(telling(x) in HEAD_WORDS for x in names)):
        return -1
    if name == "article":
        return 2
    return max(rank, 1) if name == "main" or ["main"] in names else rank


def main_blocks(blocks: list[tuple[Node, str, int]]) -> list[str]:
    """Texts of the article, or else of the main part, or else all that isn't beside them.

    An article that is shorter than the rest of the main part is a teaser; and either
    must have at least a quarter of the text that stands elsewhere.
    """
    other, main, article = (sum(len(text) for _, text, rank in blocks if rank == k) for k in range(3))
    best = 2 if article and article >= main and 4 * article >= other else 1 if main and 4 * main >= other else 0
    return [text for _, text, rank in blocks if rank == best]
