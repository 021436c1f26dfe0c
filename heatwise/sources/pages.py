"""Saved web pages of the tour provider, as a ``(url, fetched_at, html)`` table.

Only the latest fetch of each URL counts.  Extraction that depends on element
nesting (a link inside a grid whose heading says "completed events", the cells
of a table row) runs in ``mapInPandas`` with the standard library's HTML parser:
each task parses its own batch of pages once and emits flat rows of every kind
asked for, and everything before and after (latest fetch, dedup, joins) stays in Spark.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator
from functools import reduce
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark import cloudpickle
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.functions.text import url_param
from heatwise.sources.documents import with_row_identity

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


#: End tags that pages may leave out: a tag ends the open elements named first, up to the nearest of those named last.
IMPLIED_ENDS = {
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"td", "th", "tr"}, {"table"}),
    "li": ({"li"}, {"ul", "ol", "table"}), "p": ({"p"}, {"td", "th", "table", "button"}),
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    @property
    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def iter(self) -> Iterator[Node]:
        """This element and every element below it, in document order."""
        waiting = [self]  # no recursion: broken pages nest thousands of elements
        while waiting:
            node = waiting.pop()
            yield node
            waiting.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def find_all(self, tag: str | None = None, cls: str | None = None) -> list[Node]:
        return [n for n in self.iter() if n is not self and (tag is None or n.tag == tag)
                and (cls is None or cls in n.classes)]

    def find(self, tag: str | None = None, cls: str | None = None) -> Node | None:
        found = self.find_all(tag, cls)
        return found[0] if found else None

    def strings(self) -> list[str]:
        """The pieces of text below this element, in document order."""
        parts, waiting = [], [self]
        while waiting:
            item = waiting.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                waiting.extend(reversed(item.children))
        return parts

    def text(self) -> str:
        """Text content with whitespace runs (no-break spaces included) squashed and trimmed."""
        return " ".join("".join(self.strings()).split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.cur = self.root

    def end_open(self, ended: set[str], scope: set[str]) -> None:
        node = self.cur
        while node is not None and node.tag not in scope:
            if node.tag in ended:
                self.cur = node.parent
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in IMPLIED_ENDS:
            self.end_open(*IMPLIED_ENDS[tag])
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(html: str | None) -> Node:
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def latest_pages(raw: DataFrame) -> DataFrame:
    """The latest fetch of each URL (fetches of one URL at the same time are copies).

    ``raw`` must come straight from a file scan.  The pick is made on URLs, times and row
    positions; joining it back needs no shuffle of pages while that table is small.
    """
    pages = with_row_identity(raw.select("url", "fetched_at", "html"))
    pick = F.max(F.struct("fetched_at", "row_file", "row_index")).alias("pick")
    latest = pages.groupBy("url").agg(pick).select("pick.row_file", "pick.row_index")
    return pages.join(latest, ["row_file", "row_index"], "left_semi").select("url", "fetched_at", "html")


def _none_if_nan(v: str | None) -> str | None:
    if v is None or v == "" or v.lower() == "nan":
        return None
    return v


# --- extractors: one page in, rows out -------------------------------------------------

def seasons(doc: Node) -> list[dict]:
    out = []
    for box in doc.iter():
        if {"nav-sub", "select-box"} <= box.classes:
            for ul in box.find_all("ul"):
                for a in ul.find_all("a"):
                    t = a.text()
                    if re.fullmatch(r"[0-9]+", t):
                        href = a.attrs.get("href", "")
                        sid = href.rsplit("id=", 1)[1] if "id=" in href else None
                        out.append({"year": t, "season_id": sid})
    return out


def event_cards(doc: Node) -> list[dict]:
    out = []
    for grid in doc.find_all(cls="event-calendar-grid"):
        h3 = grid.find("h3")
        if h3 is None or h3.text().lower() != "completed events":
            continue
        for a in grid.find_all("a", "event-calendar-link"):
            title, date = a.find(cls="event-title"), a.find(cls="event-date")
            out.append({"href": a.attrs.get("href"), "title": title.text() if title else None,
                        "date_text": date.text() if date else None})
    return out


def ladder_links(doc: Node) -> list[dict]:
    if doc.find(cls="no-entries-found-msg") is not None:
        return []
    out = []
    for a in doc.find_all("a"):
        href = a.attrs.get("href", "")
        if "showUid" not in href:
            continue
        code = None
        if "%5Bladder%5D=" in href:
            code = href.split("%5Bladder%5D=", 1)[1].split("&", 1)[0]
        out.append({"pos": len(out), "code": code, "label": a.text()})
    return out


def discipline_links(doc: Node) -> list[dict]:
    first_ul = doc.find("ul")
    anchors = (first_ul or doc).find_all("a")
    codes: dict[str, str] = {}
    for a in anchors:
        label = a.text()
        m = re.search(r"eventDiscipline%5D=([0-9]+)", a.attrs.get("href", ""))
        if m:
            codes[label] = m.group(1)
    return [{"label": k, "code": v} for k, v in codes.items()]


def result_rows(doc: Node) -> list[dict]:
    table = doc.find("table")
    if table is None:
        return [{"pos": None, "rejected": True}]
    rows = table.find_all("tr")[1:]
    out = []
    for tr in rows:
        cells = [c for c in tr.find_all() if c.tag in ("td", "th") and c.parent is tr]
        if len(cells) < 6:
            continue
        rank_name = cells[1].find("div", "rank-name")
        name = (rank_name or cells[1]).text()
        sail = cells[2].text()
        words = name.split(" ")
        key_name = " ".join(words[1:]) if len(words) > 1 else name
        out.append({"pos": len(out), "place_text": cells[0].text(), "name": name, "sail_no": sail,
                    "points_text": cells[5].text(), "athlete_id": f"{key_name}_{sail}", "rejected": False})
    return out


def profile_links(doc: Node) -> list[dict]:
    out = []
    for a in doc.find_all("a"):
        kind = "profile" if "sailor-link" in a.classes else "page" if "page-link" in a.classes else None
        if kind is None:
            continue
        out.append({"link_kind": kind, "link": a.attrs.get("href", "").replace("&amp;", "&")})
    return out


def profile(doc: Node) -> list[dict]:
    top = doc.find(cls="sailor-details-info-top")
    if top is None:
        return []
    h2, sail = top.find("h2"), doc.find(cls="sail-no")
    base = doc.find(cls="sailor-details-info-base")
    age = nationality = None
    if base is not None:
        m = re.search(r"Age:\s*([0-9]+)", base.text())
        age = int(m.group(1)) if m else None
        pieces = [piece for s in base.strings() if (piece := " ".join(s.split()))]
        label = next((i for i, piece in enumerate(pieces) if "Nationality:" in piece), None)
        if label is not None:  # the value may stand in an element of its own, but another label is no value
            value = pieces[label].split("Nationality:", 1)[1].strip() or next(iter(pieces[label + 1:]), "")
            nationality = None if value.endswith(":") else value
    spons = doc.find(cls="sponsors")
    sponsors = spons.text() if spons is not None else None
    if sponsors is not None:
        sponsors = sponsors.removeprefix("Sponsors").strip()
    name = _none_if_nan(h2.text() if h2 else None)
    sail_no = _none_if_nan(sail.text() if sail else None)
    return [{
        "name": name, "sail_no": sail_no, "age": age,
        "nationality": _none_if_nan(nationality), "sponsors": _none_if_nan(sponsors),
        "valid": name is not None and sail_no is not None and re.search(r"[0-9]", sail_no) is not None,
    }]


class Kind(NamedTuple):
    """One kind of rows that pages hold."""

    rows: Callable[[Node], list[dict]]
    columns: str
    #: Class names or link keys, as the site writes them: a page without any of them has no such rows.
    marks: tuple[str, ...]


KINDS = {
    "season": Kind(seasons, "year string, season_id string", ("nav-sub",)),
    "event_card": Kind(event_cards, "href string, title string, date_text string", ("event-calendar-grid",)),
    "ladder_link": Kind(ladder_links, "pos int, code string, label string", ("showUid",)),
    "discipline_link": Kind(discipline_links, "label string, code string", ("eventDiscipline%5D=",)),
    "result": Kind(result_rows, "pos int, place_text string, name string, sail_no string, points_text string, athlete_id string, "
                   "rejected boolean", ()),
    "profile_link": Kind(profile_links, "link_kind string, link string", ("sailor-link", "page-link")),
    "profile": Kind(profile, "name string, sail_no string, age int, nationality string, sponsors string, valid boolean",
                    ("sailor-details-info-top",)),
}
#: Result tables carry no mark of their own; their pages are known by this key in the URL.
RESULT_PAGE_KEY = "tx_disc%5BeventDiscipline%5D"


def _holds(kind: str) -> Column:
    if kind == "result":
        return url_param("url", RESULT_PAGE_KEY).isNotNull()
    return reduce(operator.or_, [F.contains("html", F.lit(mark)) for mark in KINDS[kind].marks])


def extract(pages: DataFrame, *kinds: str) -> DataFrame:
    """Rows of the given kinds from one parse of each page: ``url, kind`` and the columns of all these kinds.

    Which kinds a page can hold is told from its text before it is parsed, so pages without
    any of them never reach Python.
    """
    columns = dict(column.split() for kind in kinds for column in KINDS[kind].columns.split(", "))
    held = F.filter(F.array(*[F.when(_holds(kind), F.lit(kind)) for kind in kinds]), lambda kind: kind.isNotNull())
    blank = dict.fromkeys(columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url, html, held_kinds in zip(batch["url"], batch["html"], batch["held"]):
                page = parse_html(html)
                rows += [{"url": url, "kind": kind, **blank, **row} for kind in held_kinds for row in KINDS[kind].rows(page)]
            yield pd.DataFrame(rows, columns=["url", "kind", *columns])

    schema = ", ".join(["url string", "kind string", *[f"{name} {type_}" for name, type_ in columns.items()]])
    return pages.select("url", "html", held.alias("held")).filter(F.size("held") > 0).mapInPandas(run, schema)


def of_kind(rows: DataFrame, kind: str) -> DataFrame:
    """Rows of one kind with that kind's columns."""
    return rows.filter(F.col("kind") == kind).select("url", *[column.split()[0] for column in KINDS[kind].columns.split(", ")])


# Ship the extractors by value, so executors need only pandas and the standard library.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["extract"]))
