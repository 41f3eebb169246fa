"""Main text of web pages, by a template deduced from the pages of each host.

Pages of one host come from one template. Its tokens, elements and whole
blocks of text, occur equally often on every page where they occur at all, so
tokens with equal occurrence vectors form a class. Vectors are never built:
each page adds a hash of its own count, and equal sums mean equal vectors. The
classes found on most pages are the template. A text belongs to it if its
class also has an element around it, so the two come and go together; a
passage that many articles quote does not. What is left between the
template's texts, inside the article, is extracted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Container, Iterable, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairbook.llm.storage import stored
from pairbook.llm.text import small_batches

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)>|<[!?/][^>]*>", re.DOTALL
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text; any other element starts and ends a block.
INLINE = set(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time u"
    " var wbr".split()
)
#: Elements that are never part of an article.
CHROME_TAGS = set("head nav footer aside form button select dialog menu svg".split())
#: Class and role names that only consist of these words, the first one of `CHROME_NAMES`, mark elements that are not
#: part of it. So do ids, but only if the host's template has them, since ids are often made from a heading's text.
#: Other names, like related-work, say what a section is about.
CHROME_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer header login menu modal nav navbar navigation newsletter notice notification popup promo related"
    " search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
PLAIN_NAMES = CHROME_NAMES | set(
    "area bar block bottom box button buttons container content form icons inner item items left links list main posts right"
    " section signup site slot top unit wrap wrapper".split()
)
ARTICLES = ("article", "main")
#: Elements that are never judged by their names.
UNNAMED = {"html", "body", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Left out of names in paths: numbers, and characters that mean something in a path.
VARYING = re.compile(r"[^\w-]|\d")
MARKED = re.compile("[!~?]")
#: Copies of one article say nothing about a template, so its texts must be seen around this many different ones.
MIN_ARTICLES = 8


def _is_chrome(name: str) -> bool:
    words = [word for word in re.split(r"[-_\d]+", name) if word]
    return bool(words) and words[0] in CHROME_NAMES and PLAIN_NAMES.issuperset(words)


def _label(tag: str, attributes: str) -> str:
    """An element's step in a path.

    Parts around the article are marked: by a leading ``!`` if their tag says
    so, ``~`` if a class or role does, and ``?`` if only an id does or if it is
    called a header, which an article may have too. Numbers in names differ
    between pages of one template, and so do the names of articles; both are
    left out.
    """
    found = [(kind.lower(), name) for kind, *parts in NAMES.findall(attributes) for name in "".join(parts).lower().split()]
    chrome = [(kind, name) for kind, name in found if tag not in UNNAMED and _is_chrome(name)]
    sure = any(kind != "id" and not name.startswith("header") for kind, name in chrome)
    mark = "!" if tag in CHROME_TAGS else "~" if sure else "?" if chrome else ""
    names = [] if tag in ARTICLES else [VARYING.sub("", name) for _, name in found[:1]]
    return mark + ".".join([tag, *names])


def page_blocks(html: str) -> Iterator[tuple[str, str]]:
    """(path, text) of each element that opens, with an empty text, and of each block of text.

    A marked paragraph is a step of its text's path; text of elements inside a
    line that a class or role marks is left out, except in programs, where
    such names tell comments from code.
    """
    path: list[str] = []
    open_tags: list[str] = []
    run: list[str] = []
    paragraph: list[str] = []  # the label of an open paragraph, if that is marked
    skipped: list[str] = []  # open elements inside a line, from a marked one on
    skipped_in = 0  # how many elements were open around that one
    in_paragraph = in_code = ends_with_paragraph = False
    position = 0

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            yield "/".join([*path, *paragraph]), text

    while match := TAG.search(html, position):
        if not skipped:
            run.append(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if tag in INLINE:
            if tag == "br":
                run.append(" ")
            elif tag == "code":
                in_code = not closing
            if closing and tag in skipped:
                del skipped[len(skipped) - 1 - skipped[::-1].index(tag) :]
            elif closing or tag in EMPTY:
                continue
            elif skipped:
                skipped.append(tag)
            elif "=" in attributes and not in_code and "pre" not in open_tags and _label(tag, attributes)[0] == "~":
                skipped.append(tag)
                skipped_in, ends_with_paragraph = len(open_tags), in_paragraph
            continue
        if not tag:
            continue
        yield from block()
        if tag not in RAW:
            paragraph, in_paragraph = [], tag == "p" and not closing
            if ends_with_paragraph:
                skipped.clear()
        if tag in RAW and not closing:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(html, position)
            position = end.start() if end else len(html)
        elif tag == "p" or tag in EMPTY or tag in RAW:
            # Paragraphs are often left open, so they only separate blocks.
            label = _label(tag, attributes) if in_paragraph and attributes else ""
            if MARKED.match(label):
                paragraph = [label]
        elif not closing:
            if open_tags and open_tags[-1] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                open_tags.pop()
                path.pop()
            label = _label(tag, attributes)
            if tag == "header" and not any(step.lstrip("~?").split(".")[0] in ARTICLES for step in path):
                label = "!" + label.lstrip("~?")
            open_tags.append(tag)
            path.append(label)
            yield "/".join(path), ""
        elif tag in open_tags:
            keep = len(open_tags) - 1 - open_tags[::-1].index(tag)
            del open_tags[keep:], path[keep:]
        if len(open_tags) < skipped_in:
            skipped.clear()
    if not skipped:
        run.append(html[position:])
    yield from block()


def _tag(path: str) -> str:
    return path.rpartition("/")[2].lstrip("!~?").split(".")[0]


def own_article(sizes: dict[str, int]) -> str | None:
    """The article or main element with the most text, the outermost of equal ones.

    One in a part that its names mark, like a comment, counts only if there is
    less text outside such parts.
    """
    articles = [p for p, chars in sizes.items() if chars and _tag(p) in ARTICLES and "!" not in p]
    articles = [p for p in articles if not MARKED.search(p) or sizes[p] > sizes.get("", 0)]
    return min(articles, key=lambda p: (bool(MARKED.search(p)), -sizes[p], p.count("/"), p), default=None)


def main_slot(sizes: dict[str, int]) -> str:
    """The path of the article among elements with the characters of text inside each.

    An article or main element, or else the innermost element that holds over
    half of the text.
    """
    article = own_article(sizes)
    if article is not None:
        return article
    full = [p for p, chars in sizes.items() if 2 * chars > sizes.get("", 0) and not MARKED.search(p)]
    return max(full, key=lambda p: (p.count("/"), p), default="")


def _is_in(path: str, slot: str) -> bool:
    return not slot or path == slot or path.startswith(slot + "/")


def text_key(path: str, text: str) -> int:
    """64 bits that stand for a block of text at its place."""
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def main_text(html: str, slot: str | None, furniture: Container[str] = (), repeated: Container[int] = ()) -> str:
    """Blocks of the page's own article, joined by empty lines.

    A page without an article element uses `slot`, its host's, and if it has
    no text there, the element with most of its text. Marked parts of the
    article are left out, those with only an id to tell if they are `furniture`,
    the paths of such elements in the host's template. So are the template's texts,
    whose keys are `repeated`, unless the article has no other.
    """
    blocks = list(page_blocks(html))
    sizes = _sizes(blocks)
    if own_article(sizes) is not None or slot is None or not sizes.get(slot):
        slot = main_slot(sizes)
    whole_page = _tag(slot) in ("", "html", "body")

    def stays(path: str) -> bool:
        marks = [m.start() for m in MARKED.finditer(path, len(slot))]
        ends = [path.find("/", start) for start in marks]
        return not any(
            path[start] != "?" or whole_page or path[: end if end > 0 else None] in furniture
            for start, end in zip(marks, ends, strict=True)
        )

    inside = [(path, text) for path, text in blocks if text and _is_in(path, slot) and stays(path)]
    own = [text for path, text in inside if text_key(path, text) not in repeated] if repeated else []
    return "\n\n".join(own or [text for _, text in inside])


def _sizes(blocks: Iterable[tuple[str, str]]) -> dict[str, int]:
    """Characters inside each element, without those in marked parts of it; the whole page has the path ``""``."""
    own: dict[str, int] = {}
    for path, text in blocks:
        own[path] = own.get(path, 0) + len(text)
    sizes = dict.fromkeys(["", *own], 0)
    for path, chars in own.items():
        sizes[path] += chars
        while chars and path and not MARKED.match(path.rpartition("/")[2]):
            path = path.rpartition("/")[0]
            sizes[path] = sizes.get(path, 0) + chars
    return sizes


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page, how often it has each element and each block of text in its article.

    Elements come with the characters inside and no ``text``, blocks with their
    key. ``article`` has one of 64 bits set, by a hash of the article.
    """
    names = ["host", "page_id", "path", "text", "times", "chars", "article"]
    for batch in small_batches(batches):
        rows = []
        for host, page_id, html in zip(*(batch.column(c).to_pylist() for c in ("host", "page_id", "html")), strict=True):
            blocks = list(page_blocks(html or ""))
            sizes = _sizes(blocks)
            slot = main_slot(sizes)
            inside = [(path, text) for path, text in blocks if text and _is_in(path, slot)]
            bit = zlib.crc32("\n".join(text for _, text in inside).encode("utf-8", "replace")) % 64
            article = (1 << bit) - (1 << 64 if bit == 63 else 0)
            times: dict[str, int] = {}
            for path, text in blocks:
                times[path] = times.get(path, 0) + (not text)
            rows += [(host, page_id, path, None, times.get(path, 1), chars, article) for path, chars in sizes.items()]
            texts: dict[tuple[str, str], int] = {}
            for block in inside:
                texts[block] = texts.get(block, 0) + 1
            rows += [(host, page_id, path, text_key(path, text), n, 0, article) for (path, text), n in texts.items()]
        kinds = [pa.string(), pa.int64(), pa.string(), *[pa.int64()] * 4]
        yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def template_texts(classes: list[dict]) -> list[int]:
    """Keys of the texts whose class also has an element around them."""
    found = []
    for own in classes:
        elements = [e["path"] for e in own["tokens"] if e["text"] is None and e["path"]]
        found += [e["text"] for e in own["tokens"] if e["text"] is not None and any(_is_in(e["path"], p) for p in elements)]
    return found


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each template's article, its elements that only ids mark, if on more than one page, and its texts."""
    for batch in batches:
        slots, furniture, repeated = [], [], []
        for classes in batch.column("classes").to_pylist():
            slots.append(main_slot({e["path"]: e["chars"] for c in classes for e in c["tokens"] if e["text"] is None}))
            usual = [e["path"] for c in classes if c["on_pages"] > 1 for e in c["tokens"] if e["text"] is None]
            furniture.append([p for p in usual if p.rpartition("/")[2].startswith("?")])
            repeated.append(template_texts(classes))
        lists = [pa.array(furniture, pa.list_(pa.string())), pa.array(repeated, pa.list_(pa.int64()))]
        yield pa.record_batch([batch.column("host"), pa.array(slots, pa.string()), *lists], ["host", "slot", "furniture", "repeated"])


def host_templates(pages: DataFrame) -> DataFrame:
    """Each host's template as ``classes`` of tokens with equal occurrence vectors.

    A token belongs to the template if over half of the host's pages have it,
    so a template is at most twice as large as the host's average page.
    """
    tokens = pages.mapInArrow(
        _tokens, "host string, page_id long, path string, text long, times long, chars long, article long"
    )
    vector = F.bit_xor(F.xxhash64("page_id", "times")).alias("vector")
    counts = [F.count(F.lit(1)).alias("on_pages"), F.sum("chars").alias("chars"), F.bit_or("article").alias("articles")]
    found = tokens.groupBy("host", "path", "text").agg(vector, *counts)
    # Most texts are on one page; without them, a large host has few rows from here on.
    found = found.where(F.col("text").isNull() | (F.bit_count("articles") >= MIN_ARTICLES))
    # Tokens are grouped by task and host first, so counting a large host's pages takes no window over it.
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    usual = found.join(totals, "host").where("2 * on_pages > pages")
    classes = usual.groupBy("host", "vector", "on_pages").agg(F.collect_list(F.struct("path", "text", "chars")).alias("tokens"))
    return classes.groupBy("host").agg(F.collect_list(F.struct("on_pages", "tokens")).alias("classes"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        pages = zip(*(batch.column(c).to_pylist() for c in ("html", "slot", "furniture", "repeated")), strict=True)
        texts = [main_text(html or "", slot, furniture or (), set(repeated or ())) for html, slot, furniture, repeated in pages]
        columns = [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string())]
        yield pa.record_batch([*columns, pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page.

    Returns ``page_id``, ``url``, ``text`` (blocks in page order with an empty
    line between them, white space inside a block turned into single spaces;
    empty if there is none) and ``n_chars``, one row per input row. Null html
    counts as empty; pages without a url form one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = host_templates(pages).mapInArrow(_slots, "host string, slot string, furniture array<string>, repeated array<long>")
    slots = stored(templates, "page-slots")
    return pages.join(slots, "host", "left").select("page_id", "url", "html", "slot", "furniture", "repeated").mapInArrow(
        _texts, "page_id long, url string, text string, n_chars long"
    )
