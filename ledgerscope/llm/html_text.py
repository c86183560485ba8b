"""Main text of web pages through wrappers inferred from pages of the same host.

A page is a stream of block elements and texts. The wrapper of a host is a union-free regular
expression over such streams: it starts as the host's first page and is aligned with one page after
another. Where they differ, a part that either lacks becomes optional, a part that follows itself
becomes repeated, and a text that changes becomes a slot. What stays the same on every page is the
template.

Each partition infers wrappers from all its pages, and wrappers of one host are merged by the same
alignment, so the busiest host weighs one small wrapper per partition. A page is then read along its
host's wrapper: slots of the article are its main text; template text and parts that serve
navigation, adverts, forms or comments are not.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.stored import stored
from ledgerscope.operators.joins import maybe_broadcast

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|style|hidden)\b(?!-)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

#: Elements that are part of the text around them; all others start and end blocks.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same kind.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements, and words in class, id or role, of parts that are not the article's text.
ASIDE_ELEMENTS = set("head nav footer aside form menu dialog button".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies"
    " disqus footer form login menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion"
    " related reply replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that hold a piece of text; their class or id names its subject or looks, not a part of the page.
_TEXT_ELEMENTS = set("h1 h2 h3 h4 h5 h6 p li dt dd pre blockquote figcaption caption td th".split())
_HEADER_WORDS = {"header", "masthead"}
_MAIN = {"article", "main"}
#: Elements around the whole text, whose classes tell of the page's layout.
_WHOLE = {"html", "body", *_MAIN}

#: Pages that must agree on a text before it counts as template.
_TEMPLATE_PAGES = 5


def _short(text: str) -> str:
    """A text as wrappers keep it: itself or, if longer, a digest of the whole."""
    return text if len(text) <= 40 else hashlib.blake2b(text.encode(errors="replace"), digest_size=12).hexdigest()


def _label(name: str, attributes: str) -> str:
    """An element with the words of its class, id and role, without numbers."""
    words = {name: None}
    for key, a, b, c in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        value = (a or b or c).lower()
        if key.lower() == "hidden" or key.lower() == "style" and re.search(r"display\s*:\s*none", value):
            words["!hidden"] = None
        elif key.lower() != "style":
            words.update(dict.fromkeys(re.findall(r"[a-z]+", value)))
    return " ".join(words)


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The page's texts in order, each with the labels of the elements around it."""
    path: list[str] = []
    blocks: list[tuple[tuple[str, ...], str]] = []
    held: list[str] = []

    def end_block() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            held.clear()
            if text:
                blocks.append((tuple(path), text))

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            held.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name in ("br", "img"):
                held.append(" ")
            continue
        end_block()
        if token[2]:
            names = [p.partition(" ")[0] for p in path]
            if name in names:
                del path[len(names) - 1 - names[::-1].index(name) :]
            continue
        if path and path[-1].partition(" ")[0] in _CLOSES.get(name, ()):
            path.pop()
        if name not in VOID:
            path.append(_label(name, token[4]))
    held.append(page[at:])
    end_block()
    return blocks


class Part:
    """A node of a wrapper: an element or, with the label ``#``, a text."""

    __slots__ = ("label", "optional", "repeated", "text", "pages", "parts")

    def __init__(self, label: str, text: str | None = None) -> None:
        self.label, self.text = label, text
        self.optional = self.repeated = False
        self.pages, self.parts = 1, []

    def align(self, other: Part) -> None:
        """Generalise this part so that it also matches ``other``."""
        self.pages += other.pages
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.text != other.text:
            self.text = None
        mine, theirs = self.parts, other.parts
        if [p.label for p in mine] == [p.label for p in theirs]:
            for a, b in zip(mine, theirs):
                a.align(b)
            return
        merged: list[Part] = []
        match = SequenceMatcher(None, [p.label for p in mine], [p.label for p in theirs], autojunk=False)
        for kind, a, b, c, d in match.get_opcodes():
            if kind == "equal":
                for x, y in zip(mine[a:b], theirs[c:d]):
                    x.align(y)
                    merged.append(x)
                continue
            for part in [*mine[a:b], *theirs[c:d]]:
                part.optional = True
                merged.append(part)
        self.parts = fold(merged)

    def dump(self) -> list:
        return [self.label, self.optional, self.repeated, self.text, self.pages, [p.dump() for p in self.parts]]

    @classmethod
    def load(cls, data: list) -> Part:
        part = cls(data[0], data[3])
        part.optional, part.repeated, part.pages = data[1], data[2], data[4]
        part.parts = [cls.load(p) for p in data[5]]
        return part


#: Different parts side by side above which order is given up and each label stands once.
_MOST_PARTS = 60


def fold(parts: list[Part]) -> list[Part]:
    """Parts that follow themselves become one repeated part."""
    out: list[Part] = []
    every = len(parts) > _MOST_PARTS and len({p.label for p in parts}) < len(parts)
    known: dict[str, Part] = {}
    for part in parts:
        same = known.get(part.label) if every else out[-1] if out and out[-1].label == part.label else None
        if same is None:
            out.append(part)
            known[part.label] = part
            continue
        pages, optional = max(same.pages, part.pages), same.optional and part.optional
        same.align(part)
        same.pages, same.optional, same.repeated = pages, optional, True
    return out


def page_wrapper(blocks: list[tuple[tuple[str, ...], str]]) -> Part:
    """The wrapper that one page makes: its own structure, with repeats folded."""
    root = Part("")
    open_parts: list[Part] = [root]
    before: tuple[str, ...] = ()
    for path, text in blocks:
        same = 0
        while same < min(len(path), len(before)) and path[same] == before[same]:
            same += 1
        del open_parts[same + 1 :]
        for label in path[same:]:
            part = Part(label)
            open_parts[-1].parts.append(part)
            open_parts.append(part)
        open_parts[-1].parts.append(Part("#", _short(text)))
        before = path

    def close(part: Part) -> None:
        for p in part.parts:
            close(p)
        part.parts = fold(part.parts)

    close(root)
    return root


def host_of(url: str | None) -> str:
    return re.sub(r"^[a-z]+://([^/?#]*).*", r"\1", url or "", flags=re.I | re.S).lower()


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of the hosts of a partition, handed on when there are many."""
    found: dict[str, Part] = {}

    def emit() -> pa.RecordBatch:
        dumped = [json.dumps(w.dump()) for w in found.values()]
        return pa.record_batch([pa.array(list(found), pa.string()), pa.array(dumped, pa.string())], ["host", "wrapper"])

    for batch in batches:
        for url, page in zip(batch["url"].to_pylist(), batch["html"].to_pylist()):
            if not page:
                continue
            wrapper, host = page_wrapper(page_blocks(page)), host_of(url)
            if host in found:
                found[host].align(wrapper)
            else:
                found[host] = wrapper
            if len(found) >= 5000:
                yield emit()
                found.clear()
    if found:
        yield emit()


def _template(part: Part, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], str]]:
    for p in part.parts:
        if p.label == "#" and p.text is not None and not p.optional and not p.repeated and p.pages >= _TEMPLATE_PAGES:
            yield path, p.text
        yield from _template(p, (*path, p.label))


def _has_slot(part: Part) -> bool:
    return any(p.label == "#" and p.text is None or _has_slot(p) for p in part.parts)


def _merge_wrappers(table: pa.Table) -> pa.Table:
    """One host's wrappers as one, reduced to the places and texts of its template."""
    first, *rest = (Part.load(json.loads(w)) for w in table["wrapper"].to_pylist())
    for wrapper in rest:
        first.align(wrapper)
    # Pages without any difference are copies of one page, which tell nothing about a template.
    template = sorted(set(_template(first))) if _has_slot(first) else []
    return pa.table({"host": table["host"][:1], "template": [json.dumps(template)]})


def _is_aside(label: str) -> bool:
    name, *words = label.split(" ")
    return name in ASIDE_ELEMENTS or "!hidden" in words or name not in _WHOLE | _TEXT_ELEMENTS and not ASIDE_WORDS.isdisjoint(words)


def _is_header(label: str) -> bool:
    return not _HEADER_WORDS.isdisjoint(label.split(" "))


def _is_main(label: str) -> bool:
    name, *words = label.split(" ")
    return name in _MAIN or words == ["main"]


def main_text(page: str | None, template: set[tuple[tuple[str, ...], str]]) -> str:
    """The page's article: its blocks in page order, one per line.

    Blocks that the host's wrapper has as slots are candidates. If most of their text lies within an
    ``article`` or ``main`` element, that element is the article; if less does, it is a teaser or a
    part, and all candidates stay.
    """
    blocks = [(path, text) for path, text in page_blocks(page or "") if not any(map(_is_aside, path))]
    article = [text for path, text in blocks if any(map(_is_main, path))]
    others = [
        (path, text)
        for path, text in blocks
        if not any(map(_is_main, path)) and not any(map(_is_header, path)) and (path, _short(text)) not in template
    ]
    if article and sum(map(len, article)) >= sum(len(text) for _, text in others):
        return "\n".join(article)
    kept = set(others)
    return "\n".join(text for path, text in blocks if any(map(_is_main, path)) or (path, text) in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    templates: dict[str, set] = {}
    for batch in batches:
        texts = []
        for page, stated in zip(batch["html"].to_pylist(), batch["template"].to_pylist()):
            stated = stated or "[]"
            if stated not in templates:
                if len(templates) > 1000:
                    templates.clear()
                templates[stated] = {(tuple(path), text) for path, text in json.loads(stated)}
            texts.append(main_text(page, templates[stated]))
        yield pa.record_batch([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """``id``, ``url`` and main ``text`` of every row of ``pages``.

    Blocks are joined in page order by a line break; white space inside one is a single space and
    character references are decoded. A null or empty html, or a page without an article, gives an
    empty text. Pages with a null url share a wrapper. Repeated rows give equal texts.
    """
    url = F.col(url_column)
    rows = pages.select(F.col(id_column).alias("id"), url.alias("url"), F.col(html_column).alias("html"))
    wrappers = rows.select("url", "html").mapInArrow(_wrappers, "host string, wrapper string")
    merged = stored(wrappers.groupBy("host").applyInArrow(_merge_wrappers, "host string, template string"))
    host = F.lower(F.regexp_replace(F.coalesce("url", F.lit("")), r"(?is)^[a-z]+://([^/?#]*).*", "$1"))
    templates = merged.where("template <> '[]'")
    # Templates are short; beyond a checked number of hosts the join is left to Spark.
    joined = rows.withColumn("host", host).join(maybe_broadcast(templates, 20_000), "host", "left")
    return joined.select("id", "url", "html", "template").mapInArrow(_extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string")
