"""Extract the main text of web pages.

A page is a sequence of words and tags. Words score positive and tags negative, with weights
learnt from pages whose own markup names the article; one scan finds the contiguous region with
the highest sum. Words in menus, footers, adverts, forms and the like score just below zero, so
that they neither start nor end a region, and are left out where they stand inside it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campanile.llm.hashing import chunks
from campanile.sources.tables import read_table

MAX_LABELLED_PAGES = 2000
WORD, SIDE_WORD, SIDE_TAG = "word", "side word", "side tag"
#: No tag costs more words than this, but for those that frame a whole article.
DEAREST_TAG = -0.5
FRAMES = {"article": -50.0, "/article": -50.0, "main": -50.0, "/main": -50.0}
#: On a page with an article element (or else a main element), a word outside it counts this much.
OUTSIDE_WORD = 0.2

#: Elements whose content is not markup, or is never shown as text.
RAW = "script style title noscript template iframe object textarea select svg audio video canvas annotation-xml annotation".split()
#: Elements of formulas, whose text belongs to the line around it.
FORMULA = set("""math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup
    munder mover munderover mmultiscripts mprescripts mtable mtr mtd menclose mfenced maction""".split())
#: Elements that hold something other than the article.
SIDE = set("nav footer aside form menu dialog button".split())
#: Those that may also be wrapped around a whole page.
WRAPPING = {"form", "header"}
#: Names of reader comments, whose articles are not the page's, and words that turn a name into a trait of the page.
COMMENT_NAMES = {"comment", "comments", "reply", "replies", "respond", "disqus"}
TRAITS = {"has", "with", "no", "without", "open", "closed", "enabled", "disabled"}
#: An element with so many times the words that stand outside all side elements is the page's text itself.
WRAPPER_WORDS = 2
#: Words in a class, id or role that mark such elements.
SIDE_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    menu nav navbar navigation breadcrumb breadcrumbs sidebar widget footer masthead toolbar pagination
    comment comments reply replies respond disqus cookie cookies consent notice notices gdpr popup modal
    newsletter subscribe signup login share sharing social related recommended copyright disclaimer""".split())
#: Elements that start and end a block of text.
BLOCKS = set("""address article blockquote body center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())

#: A quote opens a value only right after "=", and closes it only before the next attribute or the tag's end. A tag
#: without an end stops before the next one, so no character is read more than a few times.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>]))?+)*+"""
_END = r"(?:>|(?=<)|\Z)"
_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^<>]*+{_END}|<(?P<raw>{'|'.join(RAW)})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTES}){_END}|(?P<text>[^<]+|<)", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)


def _names(attributes: str) -> list[str]:
    """The words in an element's class, id and role."""
    return re.findall(r"[a-z]+", " ".join(_NAMED.findall(attributes)).lower())


def _is_side(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    names = _names(attributes)
    return not SIDE_NAMES.isdisjoint(names) or "header" in names and not in_article or bool(_HIDDEN.search(attributes))


def _never_wraps(tag: str, attributes: str) -> bool:
    names = _names(attributes)
    return tag in SIDE - WRAPPING or not COMMENT_NAMES.isdisjoint(names) and TRAITS.isdisjoint(names)


def _wrappers(found: list[re.Match]) -> set[int]:
    """Places of start tags that look like those of side elements, but hold the page's own text.

    These are the elements around the page's main element and around its article, which is the
    longest of those within the fewest side elements. Within those, or within the page if it has
    neither, it is also the element with the most words of its own, if few words stand outside
    side elements, and all elements around it. Asides, reader comments and the like never are.
    """
    opened, spans, words, in_article = {}, {}, [0], False
    for k, m in enumerate(found):
        words.append(words[-1] + (len(m["text"].split()) if m["text"] else 0))
        tag = (m["tag"] or "").lower()
        if m["end"] and opened.get(tag):
            start, side = opened[tag].pop()
            if side or tag in ("main", "article"):
                spans[start] = (k, tag, side)
        elif tag and not m["end"] and tag not in VOID:
            opened.setdefault(tag, []).append((k, _is_side(tag, m["attributes"], in_article)))
        in_article = not m["end"] if tag == "article" else in_article
    sides = {k: (end, _never_wraps(tag, found[k]["attributes"])) for k, (end, tag, side) in spans.items() if side}
    if not sides:
        return set()

    # Candidates for the page's own main and article: within as few side elements as can be, then the longest.
    beside, around, own, texts = -1, [], {}, {"main": [], "article": []}
    for k in sorted(spans):
        end, tag, side = spans[k]
        while around and sides[around[-1]][0] < k:
            around.pop()
        if side:
            around.append(k)
            beside = max(beside, end) if sides[k][1] else beside
        elif words[end] > words[k] and (tag == "main" or k > beside and SIDE_NAMES.isdisjoint(_names(found[k]["attributes"]))):
            texts[tag].append((-len(around), words[end] - words[k], -k))
    cores = [-max(t)[2] for t in texts.values() if t]
    wrappers = {k for k, (end, _) in sides.items() if any(k < core < end for core in cores)}
    around, beside, within = [], -1, set()
    first = max(cores, default=-1)
    last = spans[first][0] if cores else len(found)
    outside = words[last] - words[max(first, 0)]
    for k in sorted(k for k in sides if first < k < last):
        end = min(sides[k][0], last)
        while around and sides[around[-1]][0] < k:
            around.pop()
        own[k] = words[end] - words[k]
        if around:
            own[around[-1]] -= own[k]
        else:
            outside -= own[k]
        around.append(k)
        beside = max(beside, end) if sides[k][1] else beside
        if k < beside:
            within.add(k)
    most = max(own.keys() - within, key=lambda k: (own[k], -k), default=None)
    if most is not None and own[most] > WRAPPER_WORDS * outside:
        wrappers |= {k for k in own if k <= most < sides[k][0]}
    return wrappers


def page_tokens(html: str) -> list[tuple[str, str]]:
    """(kind, text) of every tag and text run; the kind of a tag is its name, with / before an end.

    An element that is beside the article counts as such up to its own end tag. If that is
    missing, only the element's first text run does. An element around the page's own text is
    not beside it, whatever its name.
    """
    tokens, side, depth, opened_at, in_article = [], None, 0, 0, False
    found = list(_TOKENS.finditer(html))
    wrappers = _wrappers(found)
    for place, m in enumerate(found):
        if m["text"]:
            tokens.append((SIDE_WORD if side else WORD, m["text"]))
        elif m["tag"] and m["tag"].lower() not in FORMULA:
            tag = m["tag"].lower()
            if side:
                depth += 0 if tag != side else -1 if m["end"] else 1
                tokens.append((SIDE_TAG, m["end"] + tag))
                side = side if depth else None
                continue
            if not m["end"] and tag not in VOID and place not in wrappers and _is_side(tag, m["attributes"], in_article):
                side, depth, opened_at = tag, 1, len(tokens)
                tokens.append((SIDE_TAG, tag))
                continue
            if tag == "article":
                in_article = not m["end"]
            tokens.append((m["end"] + tag, ""))
    if side:
        seen = False
        for k in range(opened_at, len(tokens)):
            kind, text = tokens[k]
            if kind == SIDE_TAG:
                tokens[k] = (text, "") if seen else tokens[k]
            else:
                tokens[k] = (WORD, text) if seen else tokens[k]
                seen = seen or bool(text.strip())
    return tokens


def _enclosing(tokens: list[tuple[str, str]], region: tuple[int, int]) -> tuple[int, int]:
    """The innermost article or main element around a region, or the region itself."""
    opened = {"article": [], "main": []}
    for k, (kind, _) in enumerate(tokens):
        if kind in opened and k <= region[0]:
            opened[kind].append(k)
        elif kind in opened:
            opened[kind].append(None)
        elif kind[1:] in opened and kind[0] == "/" and opened[kind[1:]]:
            start = opened[kind[1:]].pop()
            if start is not None and k + 1 >= region[1] > region[0]:
                return start, k + 1
    return region


def main_text(html: str, weights: dict[str, float]) -> str:
    """The text of the highest-scoring region, up to the borders of the article or main element around it.

    Unknown tags cost the most. Text that the page marks as its article wins over text outside it that is
    up to a few times as long.
    """
    tokens = page_tokens(html)
    kinds = {kind for kind, _ in tokens}
    marked = next((tag for tag in ("article", "main") if tag in kinds), None)
    best, region, total, start, inside = 0.0, (0, 0), 0.0, 0, 0
    for k, (kind, text) in enumerate(tokens):
        if marked and kind.strip("/") == marked:
            inside = max(inside + (1 if kind == marked else -1), 0)
        if kind in (WORD, SIDE_WORD):
            total += weights[kind] * len(text.split()) * (OUTSIDE_WORD if marked and not inside else 1)
        else:
            total += weights.get(kind, DEAREST_TAG)
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, region = total, (start, k + 1)
    region = _enclosing(tokens, region)
    blocks = [[]]
    for kind, text in tokens[slice(*region)]:
        if kind == WORD:
            blocks[-1].append(unescape(text))
        elif kind == "br":
            blocks[-1].append(" ")
        elif (text if kind == SIDE_TAG else kind).strip("/") in BLOCKS:
            blocks.append([])
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def learn_weights(pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES) -> dict[str, float]:
    """Weights of words and tags from pages (page_id, html) that mark their article element.

    A tag's weight is its log-odds of standing inside the article over that of a word, which
    scores 1; it lies between ``DEAREST_TAG`` and a little below 0. At most ``max_pages`` pages are read, those with the smallest hashes of
    their page_id. Without any such page, every tag costs the most.
    """
    chosen = (pages.where("page_id is not null and lower(html) like '%<article%'").select("page_id")
              .orderBy(F.xxhash64("page_id")).limit(max_pages).distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for part in chunks(batches, "html"):
            for html in part.column("html").to_pylist():
                own = outside
                for kind, text in page_tokens(html):
                    own = outside if kind == "/article" else own
                    own[kind] += len(text.split()) if kind in (WORD, SIDE_WORD) else 1
                    own = inside if kind == "article" else own
        kinds = sorted({*inside, *outside})
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array([inside[k] for k in kinds], pa.int64()),
                                          pa.array([outside[k] for k in kinds], pa.int64())], ["kind", "inside", "outside"])

    # At most max_pages ids; the counts are one row per tag name on those pages.
    counts = (pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").select("html")
              .mapInArrow(count, "kind string, inside long, outside long").groupBy("kind")
              .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
              .collect())
    all_in, all_out = (sum(r[c] for r in counts) + len(counts) + 1 for c in ("inside", "outside"))
    odds = {r.kind: log((r.inside + 1) / all_in) - log((r.outside + 1) / all_out) for r in counts}
    word = max(odds.pop(WORD, 1.0), 1.0)
    weights = {kind: min(max(x / word, DEAREST_TAG), -0.01) for kind, x in odds.items()}
    return weights | FRAMES | {WORD: 1.0, SIDE_WORD: -0.001, SIDE_TAG: -0.001}


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The main text of every page (page_id, url, html): page_id, url, text, n_chars.

    White space within a block becomes one space, and blocks are joined by an empty line. A null
    or empty page, or one without words outside its side elements, has an empty text. Of regions
    with equal scores, the first is taken. Repeated rows are kept, other columns are ignored, and
    an empty table gives an empty one. Pages are read whole, in time that grows with their length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "html"):
            texts = [main_text(html or "", weights) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def run_extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of all ``pages``."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, learn_weights(pages))
