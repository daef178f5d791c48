"""Main text of web pages by wrappers learned from each host's own pages.

The pages of a host come from a few templates.  A page is read as a stream of text
slots, each named by the block elements around it; slots that follow themselves, alone or as
a group, are one repeated slot or group.  Streams of a host are aligned one after the other
with the wrapper so far, and slots missing on either side become optional.  The result is a
regular expression without alternatives that matches every page.  It gives each text a
place, and texts that all pages with that place share belong to the template and are left out.

Menus, notices, adverts, forms and comments are no slots.  A page with an article or main
element has slots only in there, whatever other pages of its host look like.  Texts that its
template shares are left out around the article's own text; between its parts, and as its
opening heading, they belong to the article.

Distinct streams of a host are dealt to groups, whose wrappers are then merged, so no task
holds all streams of a large host.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.session import written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>|([^<]+|<)", re.I | re.S)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br input link meta".split())
OUTSIDE_TAGS = set("nav footer aside form menu dialog button head".split())
OUTSIDE_NAMES = set("nav navbar navigation menu footer header sidebar side ad ads advert advertisement banner promo sponsor "
                    "sponsored cookie cookies consent notice alert comment comments reply replies disqus share social related "
                    "breadcrumb breadcrumbs subscribe newsletter popup modal widget login search form".split())
MAIN = ("article", "main")
#: Elements whose ids are link targets, often made from a heading's words, and say nothing about their role.
LINK_TARGETS = set("h1 h2 h3 h4 h5 h6 section p li dt dd table tr th td pre figure blockquote".split())
#: The open elements that a start tag ends where their own end tags were left out, up to the element that holds them.
ENDED_BY = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
            "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
            "tbody": (("thead", "tbody"), ("table",)), "tfoot": (("thead", "tbody"), ("table",))}
HEADING = re.compile(r"(?:^|/)h[1-6](?:\.[^/]*)?$")
#: Groups that a host's distinct streams are dealt to before their wrappers are merged.
PARTS = 256
#: Stands among an element's names if its whole id or role is "main"; words of longer names, as in "main-title", don't count.
MAIN_NAME = "=main"
IS_MAIN = re.compile(r"\b(?:id|role)\s*=\s*(?:\"main\"|'main'|main(?=[\s/]|\Z))", re.I)


def _end_open(stack: list[str], tag: str) -> None:
    """Leave the elements that a start tag ends, such as the cell before a new cell."""
    ended, holders = ENDED_BY.get(tag, ((), ()))
    for i in range(len(stack) - 1, -1, -1) if ended else ():
        around = stack[i].split(".")[0]
        if around in ended:
            del stack[i:]
        if around in ended or around in holders:
            return


def _names(tag: str, attributes: str) -> list[str]:
    """Words of an element's class, id and role; ids that are link targets only where they name the comments."""
    found = [(kind.lower(), "".join(value).lower()) for kind, *value in NAMES.findall(attributes)]
    return re.findall(r"[a-z]+", " ".join(v for kind, v in found if kind != "id" or tag not in LINK_TARGETS or v in ("comments", "main")))


def slots(html: str) -> list[tuple[str, str]]:
    """The blocks of text in page order, each with the path of block elements around it."""
    stack, blocks, text = [], [], []

    def end_block():
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            blocks.append(("/".join(stack), joined))
        text.clear()

    for m in TOKEN.finditer(html):
        if m[5]:
            text.append(m[5])
        elif m[3]:
            tag = m[3].lower()
            if tag in INLINE:
                if tag == "br":
                    text.append(" ")
                continue
            end_block()
            if m[2]:
                at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].split(".")[0] == tag), None)
                if at is not None:
                    del stack[at:]
            else:
                if tag == "p" and stack and stack[-1].split(".")[0] == "p":
                    stack.pop()
                _end_open(stack, tag)
                names = _names(tag, m[4]) if m[4] else []
                if "main" in names and IS_MAIN.search(m[4]):
                    names.append(MAIN_NAME)
                if not m[4].endswith("/") and tag != "hr":
                    stack.append(".".join([tag, *names]))
    end_block()
    return blocks


def numbered(paths: list[str]) -> tuple[list[str], list[int]]:
    """The paths in order, with each run of one path or group of paths given once, and where in there each path went."""
    out: list[str] = []
    members: list[list[int]] = []
    seen: dict[str, list[int]] = {}
    for i, path in enumerate(paths):
        places = seen.setdefault(path, [])
        size = len(out) - places[-1] if places else 0
        out.append(path)
        members.append([i])
        places.append(len(out) - 1)
        if size and out[-size:] == out[-2 * size:-size]:
            for k in range(size):
                members[-2 * size + k] += members[-size + k]
                seen[out[-size + k]].pop()
            del out[-size:], members[-size:]
    at = [0] * len(paths)
    for place, inside in enumerate(members):
        for i in inside:
            at[i] = place
    return out, at


def folded(blocks: list[tuple[str, str]]) -> list[str]:
    """The paths of the blocks in order, with each run of one path or group of paths given once."""
    return numbered([path for path, _ in blocks])[0]


def align(wrapper: list[tuple[str, bool]], stream: list[str]) -> list[tuple[str, bool]]:
    """The wrapper extended to match ``stream``; slots that only one of them has become optional."""
    if not wrapper:
        return [(path, False) for path in stream]
    out: list[tuple[str, bool]] = []
    for kind, a, b, c, d in SequenceMatcher(None, [p for p, _ in wrapper], stream, autojunk=False).get_opcodes():
        if kind == "equal":
            out += wrapper[a:b]
        else:
            out += [(p, True) for p, _ in wrapper[a:b]] + [(p, True) for p in stream[c:d]]
    return out


def matched(wrapper: list[str], stream: list[str]) -> list[int] | None:
    """The wrapper's slot for each slot of ``stream``, leaving out optional ones; None if the wrapper lacks some."""
    out, at = [], -1
    for path in stream:
        try:
            at = wrapper.index(path, at + 1)
        except ValueError:
            return None
        out.append(at)
    return out


def outside(path: str, around_main: Container[str] = ()) -> bool:
    """Whether an element around the text is a menu, advert, comment list or the like.

    Names say nothing about the article or main element itself, nor about the elements
    ``around_main``, which contain it.
    """
    inside_main, inside_article, end = False, False, -1
    for element in path.split("/"):
        end += len(element) + 1
        tag, *names = element.split(".")
        named = tag not in ("body", "html", "main") and (tag != "article" or inside_article) and OUTSIDE_NAMES & set(names)
        if tag in OUTSIDE_TAGS or tag == "header" and not inside_main or named and path[:end] not in around_main:
            return True
        inside_main |= tag in MAIN
        inside_article |= tag == "article"
    return False


def main_slots(paths: Iterable[str]) -> set[str]:
    """Those of a page's paths that lie in its article or main element; none if it has no such text.

    The first article or main element is the page's own, so the elements around it are no
    adverts or comments whatever their names; later articles may well be comments.
    """
    found = {p: [e.split(".")[0] for e in p.split("/")] for p in dict.fromkeys(paths)}
    around: set[str] = set()
    for tag in MAIN:
        for path, tags in found.items():
            if tag in tags and not OUTSIDE_TAGS & set(tags[:tags.index(tag)]):
                around.update("/".join(path.split("/")[:i]) for i in range(1, tags.index(tag) + 1))
                break
    return {p for p, tags in found.items() if (set(MAIN) & set(tags) or MAIN_NAME in p.replace("/", ".").split(".")) and not outside(p, around)}


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def text_slots(html: str) -> tuple[list[tuple[str, str]], bool]:
    """The blocks that may be a page's text, and whether they lie in an article or main element."""
    blocks = slots(html)
    main = main_slots(p for p, _ in blocks)
    return [(p, t) for p, t in blocks if (p in main if main else not outside(p))], bool(main)


def own_text(blocks: list[tuple[str, str]], shared: list[bool], in_main: bool) -> list[str]:
    """The texts of a page without those that its template gives, which are ``shared``."""
    if in_main and not all(shared):
        first = next(i for i, (path, _) in enumerate(blocks) if not shared[i] or HEADING.search(path))
        last = max(i for i, s in enumerate(shared) if not s)
        return [t for _, t in blocks[first:last + 1]]
    return [t for (_, t), s in zip(blocks, shared) if in_main or not s]


def _places(wrapper: list[str], blocks: list[tuple[str, str]]) -> list[int]:
    stream, at = numbered([p for p, _ in blocks])
    slot = matched(wrapper, stream)
    return [slot[i] for i in at] if slot else [-1] * len(at)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = {(host, tuple(folded(text_slots(html.as_py())[0]))) for host, html in zip(b["host"].to_pylist(), b["html"])}
        found = [(host, stream) for host, stream in found if stream]
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in found], pa.string()), pa.array([s for _, s in found], pa.list_(pa.string()))],
                                         ["host", "slots"])


def _wrapper(rows: pa.Table) -> pa.Table:
    """One wrapper that matches all streams, or wrappers, of a host."""
    wrapper: list[tuple[str, bool]] = []
    for stream in sorted(rows["slots"].to_pylist(), key=lambda s: (-len(s), s)):
        if matched([p for p, _ in wrapper], stream) is None:
            wrapper = align(wrapper, stream)
    return pa.table([rows["host"].combine_chunks()[:1], pa.array([[p for p, _ in wrapper]], pa.list_(pa.string()))], names=["host", "slots"])


def host_wrappers(rows: DataFrame) -> DataFrame:
    """``host`` and the ``slots`` of its wrapper, for hosts that have pages with text."""
    schema = "host string, slots array<string>"
    parts = (rows.select("host", "html").mapInArrow(_streams, schema).distinct().withColumn("part", F.pmod(F.xxhash64("slots"), F.lit(PARTS)))
             .groupBy("host", "part").applyInArrow(_wrapper, schema))
    return parts.groupBy("host").applyInArrow(_wrapper, schema)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each page, as digests with their places in the wrapper."""
    for b in batches:
        found = []
        for host, url, html, wrapper in zip(b["host"].to_pylist(), b["url"].to_pylist(), b["html"], b["slots"].to_pylist()):
            blocks, _ = text_slots(html.as_py())
            if blocks:
                page, source = digest("\n".join(t for _, t in blocks)), digest(f"{url}\n{blocks[0][1]}")
                found += {(host, place, digest(t), page, source) for place, (_, t) in zip(_places(wrapper, blocks), blocks)}
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 5, [pa.string()] + [pa.int64()] * 4)],
                                         ["host", "place", "text", "page", "source"])


def repeated_texts(texts: DataFrame) -> DataFrame:
    """Per ``host`` the texts, each with its place, that all pages with text in that place share.

    It takes three pages of differing text, and captures of one URL with the same first text
    count as one page: copies prove nothing.
    """
    pages = F.count_distinct("page").alias("pages")
    shared = texts.groupBy("host", "place", "text").agg(pages, F.count_distinct("source").alias("sources")).where("pages > 2 AND sources > 2")
    return (shared.join(texts.groupBy("host", "place").agg(pages), ["host", "place", "pages"])
            .groupBy("host").agg(F.collect_list(F.struct("place", "text")).alias("repeated")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        texts = []
        for html, wrapper, repeated in zip(b["html"], b["slots"].to_pylist(), b["repeated"].to_pylist()):
            blocks, in_main = text_slots(html.as_py())
            template = {(r["place"], r["text"]) for r in repeated or ()}
            shared = [(place, digest(t)) in template for place, (_, t) in zip(_places(wrapper, blocks), blocks)] if template else [False] * len(blocks)
            texts.append("\n".join(own_text(blocks, shared, in_main)))
        yield pa.RecordBatch.from_arrays([b["id"], b["url"], pa.array(texts, pa.string())], ["id", "url", "text"])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and main ``text`` of every page; empty where a page has none.

    Blocks of text are joined by line breaks, with white space inside a block made one space.
    Pages without a URL share one wrapper.  Null html is an empty page; repeated rows are
    extracted once each.
    """
    host = F.coalesce(F.regexp_extract(F.lower(F.col(url_col)), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    wrappers = written(host_wrappers(rows), "wrappers")
    texts = written(rows.join(wrappers, "host").select("host", "url", "html", "slots").mapInArrow(
        _texts, "host string, place long, text long, page long, source long"), "texts")
    templates = written(repeated_texts(texts).join(wrappers, "host"), "templates")
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.join(templates, "host", "left").select("id", "url", "html", "slots", "repeated").mapInArrow(
        _extract, f"id {id_type}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
