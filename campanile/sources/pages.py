"""Elements of HTML pages stored in a table ``(page_id, html)``.

Pages are parsed leniently, the way browsers treat loose markup: text inside
``script`` and ``style`` is not markup, entities are decoded, and an element left
unclosed ends at the next block-level tag (an inline element) or at the next list item
or enclosing block end (a block element). Parsing runs per partition through
``mapInPandas``; Spark only distributes the pages and keeps ``(page_id, spec, pos)``
rows, so no page is ever gathered on the driver.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

BLOCK_TAGS = frozenset(
    "address article aside blockquote body dd div dl dt fieldset figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot "
    "th thead tr ul".split())

# Tags without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

ELEMENT_SCHEMA = "page_id bigint, spec int, pos int, text string"


class _Capture:
    """An open element that is collected, and how many of each tag are open inside it."""
    __slots__ = ("spec", "pos", "tag", "inside", "parts")

    def __init__(self, spec, pos, tag):
        self.spec, self.pos, self.tag, self.inside, self.parts = spec, pos, tag, Counter(), []

    def ends_before(self, tag):
        """Whether the start of ``tag`` shows that the element was left unclosed: a block for
        an inline element, the next item of the enclosing list for a block."""
        if self.tag not in BLOCK_TAGS:
            return tag in BLOCK_TAGS
        return tag == "li" and not (self.inside["ul"] or self.inside["ol"])


class ElementCollector(HTMLParser):
    """Collect the text of elements matching ``(tag, css_class)`` specs, in page order."""

    def __init__(self, specs):
        super().__init__(convert_charrefs=True)
        self.specs = [(t.lower(), c) for t, c in specs]
        self.open: list[_Capture] = []
        self.found: list[tuple[int, int, str]] = []
        self.counts = [0] * len(self.specs)

    def _close(self, cap):
        self.open.remove(cap)
        self.found.append((cap.spec, cap.pos, "".join(cap.parts)))

    def handle_starttag(self, tag, attrs):
        for cap in list(self.open):
            if cap.ends_before(tag):
                self._close(cap)
            elif tag not in VOID_TAGS:
                cap.inside[tag] += 1
        classes = set()
        for name, value in attrs:
            if name == "class" and value:
                classes.update(value.split())
        for i, (t, c) in enumerate(self.specs):
            if tag == t and c in classes:
                self.open.append(_Capture(i, self.counts[i], tag))
                self.counts[i] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for cap in list(self.open):
            if cap.inside[tag]:
                cap.inside[tag] -= 1
            elif tag == cap.tag or tag in BLOCK_TAGS:
                self._close(cap)

    def handle_data(self, data):
        for cap in self.open:
            cap.parts.append(data)

    def finish(self):
        self.close()
        for cap in list(self.open):
            self._close(cap)
        return sorted(self.found, key=lambda r: (r[0], r[1]))


def parse_elements(html: str | None, specs) -> list[tuple[int, int, str]]:
    """``(spec, pos, text)`` for every element of ``html`` matching one of ``specs``."""
    if not html:
        return []
    collector = ElementCollector(specs)
    collector.feed(html)
    return collector.finish()


def extract_elements(pages: DataFrame, specs: list[tuple[str, str]]) -> DataFrame:
    """``(page_id, spec, pos, text)``: ``spec`` indexes ``specs``; ``pos`` counts the
    matches of that spec in page order from 0."""
    specs = list(specs)

    def run(batches):
        for batch in batches:
            rows = []
            for page_id, html in zip(batch["page_id"], batch["html"]):
                for spec, pos, text in parse_elements(html, specs):
                    rows.append((page_id, spec, pos, text))
            yield pd.DataFrame(rows, columns=["page_id", "spec", "pos", "text"]).astype(
                {"page_id": "int64", "spec": "int32", "pos": "int32"})

    return pages.select("page_id", "html").mapInPandas(run, ELEMENT_SCHEMA)


def listing_elements(pages: DataFrame, tag: str = "span", css_class: str = "programma") -> DataFrame:
    """``(page_id, pos, text)`` of every ``tag`` element with class ``css_class``."""
    return extract_elements(pages, [(tag, css_class)]).select("page_id", "pos", "text")
