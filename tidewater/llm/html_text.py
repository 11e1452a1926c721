"""Main text of web pages by composite text density.

Every node of a page's tree is weighed by its characters per tag, lowered by its share of
links. The node whose children's weights add up to most lies in the article. The lowest
weight on its path to the body is the threshold below which lists of links and loose lines
beside that path are left out; all other text around it belongs to the article.

Tags and labels (class, id, role) name what may lie inside an article without being part of
it, such as adverts or reader comments. Density overrules the weaker ones: a form or an
element labelled "search" that holds nearly all of a page's text is no side matter.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import map_texts, read_table

#: A comment, a declaration, or a tag up to its ``>``. Quotes count only where a value starts, and nothing is tried twice,
#: so time grows with the length of the page. What the page's end cuts off is markup too.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>?""", re.S)
_LABELS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold prose rather than loose lines.
PROSE = frozenset("blockquote dd h1 h2 h3 h4 h5 h6 li p pre td".split())
#: Elements that are never part of an article's text.
ASIDE = frozenset(
    "aside button dialog footer head iframe label menu nav noscript script select style svg template textarea title".split())
CONTAINERS = frozenset("article main section div td body html".split())
#: An element that starts closes an open one of these, up to the nearest element of the second group.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Words in class, id or role that name menus, footers, adverts, cookie notices and reader comments.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored cookie cookies consent menu nav navbar navigation breadcrumb breadcrumbs "
    "footer masthead comment comments disqus respond replies contentinfo".split())
#: Words that name other side matter, but are also given to elements around a whole article.
WEAK_WORDS = frozenset(
    "promo banner notice popup modal overlay sidebar share sharing social related recommended newsletter subscribe signup login search "
    "widget pagination pager complementary alert".split())
#: Labels such as "no-sidebar" tell what surrounds an element, not what it is.
NEGATIONS = frozenset("no has with without".split())
WEAK, STRONG = 1, 2
#: An element with a weak label is part of the article if it outweighs all text outside labelled elements this many times.
OVERRULED = 10


class Node:
    __slots__ = ("tag", "parent", "children", "side", "chars", "tags", "link_chars", "link_tags", "density", "prose", "in_article")

    def __init__(self, tag: str, parent: Node | None, side: int = 0):
        self.tag, self.parent, self.side = tag, parent, side
        self.children: list[Node | str] = []
        self.density = 0.0
        self.in_article = tag == "article" or parent is not None and parent.in_article

    def inner_density(self) -> float:
        """Sum of the children's densities."""
        return sum(c.density for c in self.children if isinstance(c, Node) and not c.side)


def _side(tag: str, attributes: str, inside_article: bool) -> int:
    """How surely tag and labels name an element as side matter: 0, ``WEAK`` or ``STRONG``."""
    if tag in ASIDE or tag == "header" and not inside_article:
        return STRONG
    found = WEAK if tag == "form" else 0
    if not attributes or tag in ("html", "body", "main"):
        return found
    labels = {label for value in _LABELS.findall(attributes) for label in value.strip("\"'").lower().split()}
    if tag == "article":
        return STRONG if labels & {"comment", "ad"} else found
    if labels & {"header", "site-header"} and not inside_article:
        return STRONG
    for label in labels:
        words = re.split("[-_]+", label)
        if words[0] not in NEGATIONS:
            found = max(found, STRONG if SIDE_WORDS.intersection(words) else WEAK if WEAK_WORDS.intersection(words) else 0)
    return found


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page's tree and its nodes in page order; unclosed and stray tags are mended as browsers do."""
    root = here = Node("html", None)
    nodes, at, end = [root], 0, len(page)
    opened: Counter[str] = Counter()

    def text(upto: int) -> None:
        if upto > at:
            piece = page[at:upto]
            here.children.append(html.unescape(piece) if "&" in piece else piece)

    def close(tags: set[str], stop: frozenset[str] | set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` and all inside it, unless one of ``stop`` lies between."""
        nonlocal here
        if not any(opened[tag] for tag in tags):
            return
        node = here
        while node.parent is not None and node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
        if node.parent is None:
            return
        while here is not node.parent:
            opened[here.tag] -= 1
            here = here.parent

    while mark := _MARKUP.search(page, at):
        text(mark.start())
        at = mark.end()
        if not (tag := (mark[2] or "").lower()) or page[at - 1] != ">":
            continue
        if mark[1]:
            close({tag})
            continue
        if tag in CLOSES:
            close(*CLOSES[tag])
        elif tag in BLOCKS:
            close({"p"}, CONTAINERS)
        node = Node(tag, here, _side(tag, mark[3], here.in_article))
        here.children.append(node)
        nodes.append(node)
        if tag in RAW:
            last = re.compile(rf"</{tag}\s*+>", re.I).search(page, at)
            at = last.end() if last else end
        elif tag not in VOID and not mark[3].endswith("/"):
            here = node
            opened[tag] += 1
    text(end)
    return root, nodes


def weigh(nodes: list[Node]) -> None:
    """Set every node's density: characters per tag, lowered the more of them are links.

    For C characters (white space apart) and T tags below a node, LC and LT of them in links, and the page's share of
    links s, density is C / T * ln(C / LC * T / LT) / ln(1 + ln(C / (C - LC) * LC + s * C + e)); a zero below a
    fraction line counts as one. Side matter adds nothing to the nodes above it.
    """
    for node in nodes:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.prose = node.tag in PROSE
    for node in reversed(nodes):  # children come after their parents
        node.chars += sum(len(word) for c in node.children if isinstance(c, str) for word in c.split())
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None and not node.side:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
            up.prose |= node.prose
    share = nodes[0].link_chars / max(1, nodes[0].chars)
    for node in nodes:
        chars, tags, linked = node.chars, max(1, node.tags), node.link_chars
        ratio = chars / max(1, linked) * tags / max(1, node.link_tags)
        damping = math.log(1 + math.log(chars / max(1, chars - linked) * linked + share * chars + math.e))
        node.density = chars / tags * math.log(max(1.0, ratio)) / damping


def _overrule(nodes: list[Node]) -> bool:
    """Take the weak labels off the element that outweighs everything outside labelled elements; whether there was one."""
    hosts: dict[int, Node | None] = {}
    most: dict[int, float] = {}
    labelled: dict[int, Node] = {}
    outside = 0.0
    for node in nodes:
        host = hosts[id(node)] = node if node.side else hosts[id(node.parent)] if node.parent else None
        weight = max(node.inner_density(), node.density)
        if host is None:
            # The root's own density covers all its text, however loose.
            outside = max(outside, weight)
        elif host.side == WEAK:
            labelled[id(host)] = host
            most[id(host)] = max(most.get(id(host), 0.0), weight)
    for key in sorted(most, key=most.get, reverse=True):
        if most[key] <= OVERRULED * outside:
            return False
        chain, node = [], labelled[key]
        while node is not None:
            chain.append(node)
            node = hosts[id(node.parent)] if node.parent else None
        if all(node.side == WEAK for node in chain):
            for node in chain:
                node.side = 0
            return True
    return False


def _article(nodes: list[Node]) -> Node:
    """The top of the article; what does not belong to it below that node becomes side matter."""
    weigh(nodes)
    if _overrule(nodes):
        weigh(nodes)
    hidden: set[int] = set()
    best, most = nodes[0], 0.0
    for node in nodes:
        if node.side or id(node.parent) in hidden:
            hidden.add(id(node))
        elif (total := node.inner_density()) > most:
            best, most = node, total
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    whole = [node for node in path if node.tag == "article"]
    if whole:
        return whole[-1]
    on_path = set(map(id, path))
    for above in path:
        outermost = above.tag in ("html", "body")
        if above is best and not outermost:
            continue
        for node in above.children:
            if isinstance(node, Node) and node.tag in BLOCKS and id(node) not in on_path and node.density < threshold:
                menu = node.link_tags > 1 and 3 * node.link_chars > node.chars
                if menu or outermost and not node.prose:
                    node.side = STRONG
    return path[-1]


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line, with single blanks between words."""
    _, nodes = parse(page)
    blocks: list[list[str]] = [[]]
    todo: list[Node | str | None] = [_article(nodes)]
    while todo:
        item = todo.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif item.tag == "br":
            blocks[-1].append(" ")
        elif item.side:
            if item.tag in BLOCKS:
                blocks.append([])
        else:
            todo += [None, *reversed(item.children), None] if item.tag in BLOCKS else reversed(item.children)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col``, ``text`` and ``n_chars`` of every page; null or empty pages, and pages without an article, give the empty text."""
    def make():
        def function(texts):
            found = [main_text(page) for page in texts]
            return [pa.array(found, pa.string()), pa.array(list(map(len, found)), pa.int64())]

        return function

    return map_texts(pages, make, "text string, n_chars long", id_col, html_col)


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page with its address."""
    pages = read_table(spark, root, "pages")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_text(keyed, "page").select("page.page_id", "page.url", "text", "n_chars")
