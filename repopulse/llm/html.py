"""Extract the main text of web pages with wrappers inferred per host.

Pages of one host come from the same templates.  Their element trees are
aligned one after another into a wrapper, a regular expression without unions:
an element that some pages lack becomes optional, neighbours that recur become
a repeated group, and text that differs becomes a slot; text that never
changes belongs to the template.  Each slot counts the text it took, so the
wrapper shows in which element a host keeps its articles.  ``article`` and
``main`` tags only say where in that element's ancestry the article begins;
they decide alone on pages that the host's wrapper doesn't fit.

Wrappers are merged inside each task first and then per host, so what meets in
one place is a few wrappers, not a host's pages.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comments, declarations, tags (quoted attributes may hold ">") and text.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|[^<]+|<""", re.S)
LABELS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "title", "svg", "math", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: Elements that a new one of the same kind ends; a paragraph ends at any block.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "select", "article", "main", "section", "div", "body"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
ASIDE_WORD = (
    r"(?:ads?|adverts?|advertisement|banner|sponsored|promo|cookies?|consent|notices?|alert|menu|nav|navbar|navigation|sidebar"
    r"|footer|breadcrumbs?|comments?|replies|respond|disqus|share|sharing|social|related|newsletter|subscribe|popup|modal)"
)
#: A class or role marks an element as no part of the article by one such word,
#: an id only if it has no other words: ids also name sections ("related-work").
ASIDE_CLASS = re.compile(rf"(?:^|[\s_-]){ASIDE_WORD}(?:$|[\s_-])", re.I)
ASIDE_ID = re.compile(rf"{ASIDE_WORD}(?:[_-](?:{ASIDE_WORD}|area|bar|box|list|links|section|thread|wrapper|\d+))*", re.I)
#: Labels never make these a part of something else.
TEXTUAL = {"html", "body", "article", "main", "p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
MAIN = {"article", "main"}

#: A wrapper's element holds the articles if it has this share of its parent's text.
MOSTLY = 0.6

#: Copies of each host's wrapper over which its pages are spread.
SALTS = 32

#: Wrappers describe elements down to this depth, and what lies below as text.
DEPTH = 60


@dataclass
class Node:
    """An element of a page: its name with labels, and texts and elements."""

    name: str
    labels: str = ""
    aside: bool = False
    parts: list = field(default_factory=list)

    @property
    def key(self) -> str:
        """Name and labels, without the numbers that differ between pages."""
        return f"{self.name}.{re.sub(r'[^a-z]+', '-', self.labels.lower())}" if self.labels else self.name


def parse(page: str) -> Node:
    """The element tree of a page, as forgiving as a browser about missing
    end tags.  Text inside scripts, styles and the like is left out."""
    root = Node("root")
    open_, names = [root], ["root"]

    def end_from(depth: int) -> None:
        del open_[depth:], names[depth:]

    at = 0
    while at < len(page):
        m = TOKEN.match(page, at)
        at = m.end()
        end, name, attributes = m.groups()
        if not name:
            if not m[0].startswith(("<!", "<?")):
                open_[-1].parts.append(m[0])
            continue
        name = name.lower()
        if end:
            if name in names:
                end_from(len(names) - 1 - names[::-1].index(name))
            continue
        if name in RAW:
            if not attributes.endswith("/"):
                closing = re.compile(f"</{re.escape(name)}(?=[\\s/>])|\\Z", re.I).search(page, at)
                at = closing.start()
            continue
        if name not in INLINE and name not in VOID and "p" in names:
            depth = len(names) - 1 - names[::-1].index("p")
            if HOLDERS.isdisjoint(names[depth:]):
                end_from(depth)
        if name in SIBLINGS:
            for depth in range(len(names) - 1, 0, -1):
                if names[depth] in SIBLINGS[name]:
                    end_from(depth)
                    break
                if names[depth] in HOLDERS:
                    break
        node = Node(name)
        if attributes:
            labels = [(kind.lower(), "".join(value)) for kind, *value in LABELS.findall(attributes)]
            node.labels = " ".join(value for _, value in labels)
            other = any(ASIDE_ID.fullmatch(v.strip()) if kind == "id" else ASIDE_CLASS.search(v) for kind, v in labels)
            node.aside = (other and name not in TEXTUAL) or bool(HIDDEN.search(attributes))
        node.aside |= name in ASIDE or (name == "header" and MAIN.isdisjoint(names))
        open_[-1].parts.append(node)
        if name not in VOID:
            open_.append(node)
            names.append(name)
    return root


def blocks(node: Node) -> list[str]:
    """The text blocks below ``node`` in page order, white space made even."""
    out, line = [], []

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            out.append(text)
        line.clear()

    todo = [node]
    while todo:
        part = todo.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            line.append(part)
        elif part.name in {"br", "wbr", "img"}:
            line.append(" " if part.name == "br" else "")
        elif not part.aside:
            if part.name in INLINE:
                todo += reversed(part.parts)
            else:
                close()
                todo += [None, *reversed(part.parts)]
        elif part.name not in INLINE:
            close()
    close()
    return out


def main_nodes(root: Node, path: list[str]) -> list[Node]:
    """Where a page keeps its article: the elements on the host's ``path``; on
    a page without them its outermost ``article`` or ``main`` elements, or else
    the whole page."""
    level = [root]
    for key in path:
        level = [p for n in level for p in n.parts if isinstance(p, Node) and p.key == key and not p.aside]
    if path and level:
        return level
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.name in MAIN:
            found.append(node)
        elif not node.aside:
            todo += [p for p in reversed(node.parts) if isinstance(p, Node)]
    return found or [root]


def extract(page: str | None, path: list[str]) -> str:
    """The main text: blocks with an empty line between them."""
    return "\n\n".join(b for node in main_nodes(parse(page or ""), path) for b in blocks(node))


# Wrappers are lists [key, how often, text, size, parts]; how often is "1",
# "?", "+" or "*", text is the template's text or None for a slot, and size
# counts the characters that slots took on all pages.


def wrapper(node: Node, depth: int = 0) -> list:
    """The wrapper that fits one page.  Inline elements count as text."""
    texts, parts, todo = [], [], node.parts[::-1]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            texts.append(part)
        elif not part.aside and part.name not in VOID:
            if part.name in INLINE or depth == DEPTH:
                todo += reversed(part.parts)
            else:
                parts.append(wrapper(part, depth + 1))
    text = " ".join("".join(texts).split())
    return [node.key, "1", text, len(text), folded(parts)]


def folded(parts: list) -> list:
    """Make neighbours that recur, alone or up to four in turn, repeated."""
    out: list = []
    for part in parts:
        out.append(part)
        for n in range(1, 5):
            if len(out) >= 2 * n and [p[0] for p in out[-n:]] == [p[0] for p in out[-2 * n : -n]]:
                again = [aligned(a, b) for a, b in zip(out[-2 * n : -n], out[-n:])]
                out[-2 * n :] = [[a[0], "*" if a[1] in "?*" else "+", *a[2:]] for a in again]
                break
    return out


def aligned(a: list, b: list) -> list:
    """The wrapper that fits whatever ``a`` or ``b`` fits."""
    often = {"11": "1", "1?": "?", "?1": "?", "??": "?", "1+": "+", "+1": "+", "++": "+"}.get(a[1] + b[1], "*")
    keys = [[p[0] for p in x[4]] for x in (a, b)]
    parts = []
    if keys[0] == keys[1]:
        parts = [aligned(x, y) for x, y in zip(a[4], b[4])]
    else:
        for same, i, j, k, m in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
            if same == "equal":
                parts += [aligned(x, y) for x, y in zip(a[4][i:j], b[4][k:m])]
            else:
                parts += [[p[0], "*" if p[1] in "+*" else "?", *p[2:]] for p in (*a[4][i:j], *b[4][k:m])]
        parts = folded(parts)
    return [a[0], often, a[2] if a[2] == b[2] else None, a[3] + b[3], parts]


def slot_size(w: list) -> int:
    """Characters that a wrapper's slots took; the template's don't count."""
    return (w[3] if w[2] is None else 0) + sum(map(slot_size, w[4]))


def article_path(w: list) -> list[str]:
    """From the root to the element with most of the slots' text: the first
    that is an ``article`` or ``main``, else the innermost that isn't itself a
    paragraph or one of a repeated group."""
    path = []
    while True:
        sizes = [slot_size(p) for p in w[4]]
        best = max(range(len(sizes)), key=sizes.__getitem__, default=None)
        if best is None or not sizes[best] or sizes[best] < MOSTLY * slot_size(w):
            return path
        if w[4][best][1] in "+*" or re.match(r"(?:p|h\d|li|pre|blockquote)\b", w[4][best][0]):
            return path
        w = w[4][best]
        path.append(w[0])
        if w[0].split(".")[0] in MAIN:
            return path


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``path`` to its articles, from all its pages."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts: dict = {}
        for batch in batches:
            for host, page in zip(*[c.to_pylist() for c in batch.columns]):
                new = wrapper(parse(page or ""))
                hosts[host] = aligned(hosts[host], new) if host in hosts else new
        yield pa.RecordBatch.from_pydict({"host": pa.array(list(hosts), pa.string()), "wrapper": pa.array(map(json.dumps, hosts.values()), pa.string())})

    def joined(rows: pd.DataFrame) -> str:
        whole = None
        for w in map(json.loads, sorted(rows)):
            whole = aligned(whole, w) if whole else w
        return json.dumps(whole)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"][:1], "wrapper": [joined(group["wrapper"])]})

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"][:1], "path": [article_path(json.loads(joined(group["wrapper"])))]})

    parts = pages.select("host", "html").mapInArrow(per_task, "host string, wrapper string")
    salted = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS)).alias("salt"))
    return salted.applyInPandas(merge, "host string, wrapper string").groupBy("host").applyInPandas(finish, "host string, path array<string>")


def extracted(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``page_id``, ``url`` and ``html``.  A page without a
    host in its address shares the wrapper of all such pages; an empty or NULL
    page gives an empty text."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    paths = infer_wrappers(pages).withColumnRenamed("host", "of").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    spread = pages.withColumn("spread", F.monotonically_increasing_id() % SALTS)
    found = spread.join(paths, (F.col("host") == F.col("of")) & (F.col("spread") == F.col("salt")), "left")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page, path or []) for page, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return found.select("page_id", "url", "html", "path").mapInArrow(read, f"page_id {kind}, url string, text string")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extracted(pages).withColumn("n_chars", F.length("text").cast("long"))
