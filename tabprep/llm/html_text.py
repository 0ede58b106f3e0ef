"""Main text of web pages by wrapper induction.

Pages of one host are filled into the same template.  Their DOM trees are aligned by simple tree
matching, which finds the largest set of node pairs that keeps parents and order.  The aligned
trees make up the host's wrapper.  Each page is then aligned with its wrapper, and the pages that have
a text at a node are counted.  Text that most pages share there belongs to the template, whatever its
length or element; the container that holds most of the varying text is where the article stands, and
each page is read at that place without its template.

Menus, adverts, comments and the like also vary from page to page.  They are told from the article
by their tags and by roles and class names that are one of a few words.  Such a word within a longer
name or an id only helps to choose the container: inside it, a section on search is article text.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabprep.llm.tables import byte_slices, table
from tabprep.session import fresh_path

# What is never closed, be it a comment, a tag or a quoted value, lasts to the end of the page, like in browsers.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"""
                   r"""((?:[^>=]++|=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"html", "body", "div", "form", "section", "article", "main", "table", "tbody", "tr", "td", "center"}
# An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
# Elements that never hold article text, and classes and roles that say the same.
ASIDE_TAGS = {"head", "nav", "aside", "footer", "button", "select", "dialog", "menu", *RAW}
ASIDE_WORDS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "alert", "banner",
               "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo",
               "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "notification", "pagination", "popup", "promo",
               "promotion", "reactions", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup",
               "skip", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget"}
# A header outside of these belongs to the page, not to an article.
SECTIONS = {"article", "main", "section"}
# A form around one of these is the whole page's.
PAGE_PARTS = {"article", "main", "nav", "header", "footer"}
# The part of a class name that may differ by page, and a grid's small numbers, which tell columns apart.
NUMBERED = re.compile(r"[^-_\d]*\d[^-_]*")
COLUMN = re.compile(r"(?<!\d)(?:[1-9]|1[0-2])$")
# A text is template if this share of the pages with text at its node have it there.  Nodes with text on
# fewer pages prove less: there it has to stand on every page of the host, and on two at least.
TEMPLATE_SHARE = 0.5
LEAST_PAGES = 5
CONTENT_SHARE = 0.6
FAN_IN = 32
# Elements nested deeper count as part of the last one above, like in browsers.
DEEPEST = 200


class Node:
    """An element with its children and texts in page order."""

    __slots__ = ("tag", "label", "column", "aside", "unlikely", "items", "slot")

    def __init__(self, tag: str, name: str = "", aside: bool = False, unlikely: bool = False):
        self.tag, self.aside = tag, aside
        self.label = f"{tag}.{NUMBERED.sub('#', name)}" if name else tag
        self.column = COLUMN.findall(name)
        self.unlikely = aside or unlikely  # not where to look for the article
        self.items: list[Node | str] = []
        self.slot: dict | None = None  # its node in the page's skeleton


def parse(page: str) -> Node:
    """The DOM tree of a page, tolerant of missing end tags."""
    root = Node("html")
    stack, at, size, deeper = [root], 0, len(page), 0
    forms: list[Node] = []
    around: set[int] = set()  # forms that hold parts of the page
    while at < size:
        match = TOKEN.search(page, at)
        text = page[at:match.start() if match else size]
        if text:
            stack[-1].items.append(text)
        if not match:
            break
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if closing and deeper:
            deeper -= 1
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag == "html":
            continue
        if tag not in INLINE and tag not in VOID:
            # A block ends an open paragraph, with what inline elements were left open in it.
            depth = next((i for i in range(len(stack) - 1, 0, -1)
                          if stack[i].tag == "p" or stack[i].tag not in INLINE), 0)
            if depth and (stack[depth].tag == "p" or stack[depth].tag in ENDS.get(tag, ())):
                del stack[depth:]
        node = _element(tag, attributes)
        stack[-1].items.append(node)
        if tag == "header" and not any(x.tag in SECTIONS for x in stack):
            node.aside = node.unlikely = True
        if tag == "form":
            forms.append(node)
        elif forms and tag in PAGE_PARTS:
            around.update(id(x) for x in stack if x.tag == "form")
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else size
        elif tag not in VOID and not match[0].endswith("/>"):
            if len(stack) < DEEPEST:
                stack.append(node)
            else:
                deeper += 1
    if forms and _text_outside_forms(root):
        for form in forms:
            if id(form) not in around:
                form.aside = form.unlikely = True
    return root


def _text_outside_forms(root: Node) -> bool:
    stack = [root]
    while stack:
        for item in stack.pop().items:
            if isinstance(item, Node):
                if item.tag not in ("head", "form", *RAW):
                    stack.append(item)
            elif item and not item.isspace():
                return True
    return False


def _element(tag: str, attributes: str) -> Node:
    if not attributes:
        return Node(tag, aside=tag in ASIDE_TAGS)
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(attributes):
        found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    classes = found.get("class", "").split()
    aside = tag in ASIDE_TAGS or "hidden" in found or \
        bool(re.search(r"display\s*:\s*none", found.get("style", ""), re.I))
    unlikely = False
    if tag not in ("html", "body", "article", "main"):
        names = [*classes, *found.get("role", "").split()]
        aside = aside or not ASIDE_WORDS.isdisjoint(x.lower() for x in names)
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join([*names, found.get("id", "")])).lower())
        unlikely = not ASIDE_WORDS.isdisjoint(words)
    return Node(tag, classes[0] if classes else "", aside, unlikely)


def clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def skeleton(node: Node) -> dict:
    """A tree of blocks for alignment: neighbouring children of the same kind count as one repeated child.

    l: label; a: unlikely to hold the article; c: children.
    """
    out = node.slot = {"l": node.label, "a": node.unlikely, "c": []}
    stack, last = [iter(node.items)], None
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, str) or child.tag in ("head", *RAW, *VOID):
            continue
        elif child.tag in INLINE:  # its text belongs to the block around it
            stack.append(iter(child.items))
        else:
            tree, kind = skeleton(child), (child.label, child.column)
            if kind == last:
                _absorb(out["c"][-1], tree)
            else:
                out["c"].append(tree)
            last = kind
    return out


def align(left: list[dict], right: list[dict], known: dict[tuple[int, int], int]) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two lists of children: nodes in the largest matching, and its index pairs.

    ``known`` keeps what was found for pairs of trees, so that each pair is compared once.
    """
    if not left or not right:
        return 0, []
    # Leaves of one kind at either end can be paired without loss.
    start, n, m = 0, len(left), len(right)
    while start < min(n, m) and _same_leaves(left[start], right[start]):
        start += 1
    while min(n, m) > start and _same_leaves(left[n - 1], right[m - 1]):
        n, m = n - 1, m - 1
    pairs = [(i, i) for i in range(start)]
    tail = [(n + i, m + i) for i in range(len(left) - n)]
    count = len(pairs) + len(tail)
    if start == min(n, m):
        return count, pairs + tail
    kinds = [x["l"] for x in left[start:n]]
    if kinds == [x["l"] for x in right[start:m]] and len(set(kinds)) == len(kinds):  # there is one way only
        middle = [(i, i) for i in range(start, n)]
        return count + sum([_matched(left[i], right[i], known) for i, _ in middle]), pairs + middle + tail
    best = [[0] * (m - start + 1)]
    for a in left[start:n]:
        above, row = best[-1], [0]
        for j, b in enumerate(right[start:m], 1):
            most = above[j] if above[j] > row[-1] else row[-1]
            if a["l"] == b["l"]:
                most = max(most, above[j - 1] + _matched(a, b, known))
            row.append(most)
        best.append(row)
    middle, i, j = [], n - start, m - start
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            middle.append((start + i, start + j))
    return count + best[-1][-1], pairs + middle[::-1] + tail


def _same_leaves(a: dict, b: dict) -> bool:
    return a["l"] == b["l"] and not a["c"] and not b["c"]


def _matched(a: dict, b: dict, known: dict[tuple[int, int], int]) -> int:
    """Nodes in the largest matching of two trees whose roots are of one kind."""
    key = id(a), id(b)
    if key not in known:
        known[key] = 1 + align(a["c"], b["c"], known)[0]
    return known[key]


def _absorb(wrapper: dict, tree: dict, known: dict[tuple[int, int], int] | None = None) -> None:
    """Add an aligned tree to a wrapper."""
    known = {} if known is None else known
    tree["into"] = wrapper  # for elements whose slot this tree was
    old, new, merged, i, j = wrapper["c"], tree["c"], [], 0, 0
    for a, b in align(old, new, known)[1]:
        merged += [*old[i:a], *new[j:b], old[a]]
        _absorb(old[a], new[b], known)
        i, j = a + 1, b + 1
    wrapper["c"] = [*merged, *old[i:], *new[j:]]


def _slot(node: Node, slots: dict[int, dict]) -> dict | None:
    """The wrapper's node that an element is aligned with."""
    own = node.slot
    while own and "into" in own:
        own = own["into"]
    return slots.get(id(own))


class Wrapper:
    """The aligned tree of a host's pages, its nodes numbered in page order as i.

    ``texts`` has (node, digest, characters on all pages) of template texts, and of each node's whole
    text with None as digest.
    """

    def __init__(self, tree: dict, texts: Iterable[tuple[int, int | None, int]] = ()):
        self.tree = tree
        stack, number = [tree], 0
        while stack:
            node = stack.pop()
            node["i"], number = number, number + 1
            stack += reversed(node["c"])
        self.template: dict[int, set[int]] = {}
        whole: Counter[int] = Counter()
        varying: Counter[int] = Counter()
        for node, text, size in texts:
            if text is None:
                whole[node] += size
                varying[node] += size
            else:
                self.template.setdefault(node, set()).add(text)
                varying[node] -= size
        # Where nothing varies, pages are copies of each other.
        self.content = self._content(varying if _weigh(tree, varying) else whole)

    def _content(self, sizes: Counter[int]) -> dict:
        """The container that holds most of the text."""
        _weigh(self.tree, sizes)
        node = self.tree
        while node["c"]:
            best = max(node["c"], key=lambda c: c["w"])
            if best["l"].split(".")[0] not in CONTAINERS or best["w"] < CONTENT_SHARE * sum(c["w"] for c in node["c"]):
                break
            node = best
        return node


def _weigh(node: dict, sizes: Counter[int]) -> int:
    """Notes as w how much text is at and below each node, without unlikely places."""
    below = sum(_weigh(c, sizes) for c in node["c"])
    node["w"] = 0 if node["a"] else sizes[node["i"]] + below
    return node["w"]


def _place(tree: dict, wrapper: dict) -> dict[int, dict]:
    """For each node of a page's skeleton, by identity, the wrapper's node that it is aligned with."""
    slots, known, stack = {}, {}, [(tree, wrapper)]
    while stack:
        tree, wrapper = stack.pop()
        slots[id(tree)] = wrapper
        stack += [(tree["c"][j], wrapper["c"][i]) for i, j in align(wrapper["c"], tree["c"], known)[1]]
    return slots


def shared_texts(page: str, wrapper: Wrapper) -> Iterator[tuple[int, int | None, int]]:
    """What a page adds to the texts of its wrapper: (node, digest, characters), each once."""
    root = parse(page)
    slots = _place(skeleton(root), wrapper.tree)
    sizes: Counter[tuple[int, int | None]] = Counter()
    for element, text in _blocks(root):
        if slot := _slot(element, slots):
            sizes[slot["i"], None] += len(text)
            sizes[slot["i"], digest(text)] += len(text)
    if sizes:
        sizes[0, None] += 0  # the root counts the host's pages
    return ((node, text, size) for (node, text), size in sizes.items())


def extract(page: str, wrapper: Wrapper) -> str:
    """The article of a page: its blocks, joined by empty lines."""
    root = parse(page)
    slots = _place(skeleton(root), wrapper.tree)
    top = _find(root, lambda x: _slot(x, slots) is wrapper.content)
    named = _find(root, lambda x: x.tag == "article" and not x.aside) or \
        _find(root, lambda x: x.tag == "main" and not x.aside)
    if top is None or named is not None and _find(named, lambda x: x is top) is None:
        top = named or top or root
    whole, varying = [], []
    for element, text in _blocks(top):
        whole.append(text)
        slot = _slot(element, slots)
        template = wrapper.template.get(slot["i"]) if slot else None
        if not template or digest(text) not in template:
            varying.append(text)
    # A template can't be the whole article: such pages are copies of each other.
    return "\n\n".join(varying or whole)


def _find(node: Node, test) -> Node | None:
    """The first element that passes, in page order, outside of asides."""
    stack = [node]
    while stack:
        node = stack.pop()
        if test(node):
            return node
        stack += [x for x in reversed(node.items) if isinstance(x, Node) and not x.aside]
    return None


def _blocks(top: Node) -> Iterator[tuple[Node, str]]:
    """The text blocks below ``top``, inline elements included, each with the element it stands in."""
    parts: list[str] = []
    within = [top]
    stack: list[tuple[Node, int]] = [(top, 0)]
    while stack:
        node, at = stack.pop()
        block = node is top or node.tag not in INLINE
        if at == 0 and block and node is not top:
            if text := clean("".join(parts)):
                yield within[-1], text
            parts.clear()
            within.append(node)
        while at < len(node.items):
            item, at = node.items[at], at + 1
            if isinstance(item, str):
                parts.append(item)
            elif item.tag == "br":
                parts.append(" ")
            elif not item.aside:
                stack += [(node, at), (item, 0)]
                break
        else:
            if block:
                if text := clean("".join(parts)):
                    yield within[-1], text
                parts.clear()
                within.pop()


def page_host(url: str = "url"):
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(host)


def _merge_wrappers(trees: Iterable[tuple[str, int, dict]]) -> dict[tuple[str, int], dict]:
    """One tree per host and run."""
    out: dict[tuple[str, int], dict] = {}
    for host, run, tree in trees:
        if (host, run) in out:
            _absorb(out[host, run], tree)
        else:
            out[host, run] = tree
    return out


WRAPPER = "host string, run long, wrapper string"


def _wrapper_batch(found: dict[tuple[str, int], dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([h for h, _ in found], pa.string()), pa.array([r for _, r in found], pa.int64()),
         pa.array([json.dumps(t) for t in found.values()], pa.string())], ["host", "run", "wrapper"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host (host, wrapper as JSON), from all its pages.

    Every partition merges its own pages; the partial wrappers, as small as one page's structure,
    are merged up a tree, so that no task sees all partitions of a large host.
    """
    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId()
        yield _wrapper_batch(_merge_wrappers(
            (host, run, skeleton(parse(page or ""))) for part in byte_slices(batches, "html")
            for host, page in zip(part["host"].to_pylist(), part["html"].to_pylist(), strict=True)))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _wrapper_batch(_merge_wrappers(
            (row["host"], row["run"], json.loads(row["wrapper"])) for b in batches for row in b.to_pylist()))

    rows = pages.select(page_host().alias("host"), "html")
    runs = rows.rdd.getNumPartitions()
    wrappers = rows.mapInArrow(learn, WRAPPER)
    while runs > 1:
        runs = -(-runs // FAN_IN)
        wrappers = (wrappers.withColumn("run", F.floor(F.col("run") / FAN_IN))
                    .repartition("host", "run").sortWithinPartitions("host", "run").mapInArrow(merge, WRAPPER))
    return wrappers.select("host", "wrapper")


def _with_wrappers(pages: DataFrame, path: str) -> DataFrame:
    """``pages`` with __host and __wrapper.

    Wrappers are read from where they were stored, so that Spark knows their size: few are broadcast,
    many are shuffled.
    """
    wrappers = pages.sparkSession.read.parquet(path).withColumnsRenamed({"host": "__host", "wrapper": "__wrapper"})
    return pages.join(wrappers, page_host() == F.col("__host"))


def _each_page(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[str, str, Wrapper]]]]:
    """Slices of the batches, with host, html and wrapper of their pages."""
    known: dict[str, Wrapper] = {}
    for part in byte_slices(batches, "html"):
        found = []
        for host, page, wrapper in zip(*(part[c].to_pylist() for c in ("__host", "html", "__wrapper")), strict=True):
            if host not in known:
                if len(known) > 500:
                    known = {}
                known[host] = Wrapper(*json.loads(wrapper))
            found.append((host, page or "", known[host]))
        yield part, found


def learn_templates(pages: DataFrame) -> str:
    """Stores each host's wrapper with its template texts (host, wrapper as JSON) and returns the path.

    Every text of every page is counted, by host, node and digest.  What is left for a host is no more
    than the nodes and texts of a few pages.
    """
    spark = pages.sparkSession
    trees, counted, path = (fresh_path(spark, x) for x in ("trees", "texts", "wrappers"))
    induce_wrappers(pages).withColumn("wrapper", F.concat(F.lit("["), "wrapper", F.lit("]"))).write.parquet(trees)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _each_page(batches):
            rows = [(host, *row) for host, page, wrapper in found for row in shared_texts(page, wrapper)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), *[pa.int64()] * 3))],
                ["host", "node", "digest", "size"])

    (_with_wrappers(pages.select("url", "html"), trees).select("__host", "html", "__wrapper")
     .mapInArrow(count, "host string, node long, digest long, size long")
     .groupBy("host", "node", "digest").agg(F.count("*").alias("pages"), F.sum("size").alias("size"))
     .where("pages > 1 OR digest IS NULL").write.parquet(counted))
    texts = spark.read.parquet(counted)
    nodes = texts.where("digest IS NULL")
    hosts = nodes.where("node = 0").select("host", F.col("pages").alias("host_pages"))
    template = (texts.where("digest IS NOT NULL")
                .join(nodes.select("host", "node", F.col("pages").alias("node_pages")), ["host", "node"])
                .join(hosts, "host")
                .where((F.col("pages") == F.col("host_pages")) | (F.col("node_pages") >= LEAST_PAGES)
                       & (F.col("pages") >= TEMPLATE_SHARE * F.col("node_pages"))))
    listed = (nodes.select("host", "node", "digest", "size").unionByName(template.select("host", "node", "digest", "size"))
              .groupBy("host").agg(F.to_json(F.collect_list(F.array("node", "digest", "size"))).alias("texts")))
    (spark.read.parquet(trees).join(listed, "host", "left")
     .select("host", F.concat(F.expr("left(wrapper, length(wrapper) - 1)"), F.lit(","),
                              F.coalesce("texts", F.lit("[]")), F.lit("]")).alias("wrapper")).write.parquet(path))
    return path


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with text: the article of each page, from its whole html.

    Headers, menus, forms and the like are left out; a form around the whole page is not one of them.
    Character references are decoded, white space inside a block is one space, blocks are in page
    order with an empty line between.  Null or empty html gives an empty text.  Pages without a
    host share one wrapper.  A column named text is replaced, others stay; repeated pages are
    read each, and an empty table gives an empty one.
    """
    kept = pages.drop("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _each_page(batches):
            texts = [extract(page, wrapper) for _, page, wrapper in found]
            yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(texts, pa.string())],
                                             [*part.schema.names[:-2], "text"])

    return _with_wrappers(kept, learn_templates(pages)).mapInArrow(
        run, StructType([*kept.schema.fields, StructField("text", StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    found = extract_main_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
