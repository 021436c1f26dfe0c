"""Main text of web pages by consensus of each host's pages.

A page alone may mislead: a short article next to a long list of teasers looks like the
lesser part.  Pages of one host share templates, though.  So every page scores its
containers and votes for the best one, named by its path of tags and classes with digits
left out.  Spark adds up the votes per host, and each page is then read again through the
paths that won on its host.  A vote goes to the whole article around the best container, as
headline, lead and body often have containers of their own.  A page that has none of them falls back on its own choice.

Classes and ids tell menus, adverts and comments from text, on containers as well as on single
blocks and phrases.  A name may mislead, so a container so named still counts when it holds the
page's headline and most of its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatwise.llm.tables import read_table
from heatwise.session import scratch_path

#: Paths kept per host, and the share of its votes that each needs.
HOST_PATHS = 4
MIN_SHARE = 0.05
VOTE_ENTRIES = 100_000

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      | <[!?/a-z][^>]*+>""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold other blocks; their tags and classes make up paths.
CONTAINERS = frozenset("""html body main article section div header footer nav aside form ul ol dl table tbody thead tfoot
    blockquote figure fieldset details center menu dialog select button""".split())
#: Elements whose text is one block, each closed by the next of its kind.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr pre address figcaption caption summary legend hr".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog select button".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
#: Words in classes and ids that name menus, notices, adverts, comments and the like.
BOILERPLATE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentform
    commentlist comments consent cookie cookies disclaimer disqus footer login menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
#: Words in classes and ids of containers that hold an article where no tag says so.
ARTICLE_WORDS = frozenset("article content entry post story".split())
#: Classes in which blogs list what an article is about; they say nothing about its place on the page.
TOPIC_CLASS = re.compile(r"(?:author|category|format|tag|tax|term|topic|type)[-_]", re.I)
HEADINGS = frozenset(("header", "masthead"))
NEVER_BOILERPLATE = frozenset("html body main article".split())


class Container(NamedTuple):
    """An open container: the number of the outermost article around it (0: none), whether it is
    boilerplate, and the numbers of the containers around it that only their names call so."""

    tag: str = ""
    path: str = ""
    article: int = 0
    hidden: bool = False
    doubtful: tuple[int, ...] = ()


class Block(NamedTuple):
    path: str
    text: str
    article: int
    headline: bool
    doubtful: tuple[int, ...]


class Hidden:
    """A block or phrase that its own name calls boilerplate, until it ends."""

    def __init__(self, tag: str, depth: int):
        self.tag, self.depth, self.same, self.inner = tag, depth, 0, 0

    def ends(self, tag: str, closes: bool, depth: int) -> bool:
        """Whether a tag, seen ``depth`` containers deep, ends it; end tags may have been left out."""
        if depth != self.depth:
            return depth < self.depth
        if self.tag in BLOCKS:
            return tag == self.tag or self.tag == "p" and not closes and tag in BLOCKS | CONTAINERS
        if tag == self.tag:
            self.same += -1 if closes else 1
            return self.same < 0
        if tag in BLOCKS:
            self.inner += -1 if closes else 1
        return self.inner < 0


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, each with the path of the container it stands in.

    Boilerplate elements are left out with everything inside them.  Site headers are too,
    but a header inside an article is part of it.  Broken markup is read as far as it goes.
    """
    out: list[Block] = []
    stack = [Container()]
    skip: Hidden | None = None
    text: list[str] = []
    last, kind = 0, ""

    def flush() -> None:
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            if block:
                at = stack[-1]
                out.append(Block(at.path, block, at.article, kind == "h1", at.doubtful))
            text.clear()

    for m in MARKUP.finditer(page):
        if m.start() > last and not skip and not stack[-1].hidden:
            text.append(page[last:m.start()])
        last = m.end()
        tag = m["tag"]
        if not tag:
            continue
        tag, closes = tag.lower(), bool(m["close"])
        if skip and skip.ends(tag, closes, len(stack)):
            skip = None
        if tag in BLOCKS:
            flush()
            kind = "" if closes else tag
        elif tag in CONTAINERS:
            flush()
            kind = ""
            if closes:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k].tag == tag:
                        del stack[k:]
                        break
            elif not m["attrs"].endswith("/"):
                stack.append(_enter(tag, m["attrs"], stack, m.end()))
            continue
        elif tag in ("br", "td", "th"):
            text.append(" ")
        if m["attrs"] and not closes and not skip and not stack[-1].hidden and tag not in VOID and tag != "h1":
            if not _words(_names(m["attrs"])).isdisjoint(BOILERPLATE_WORDS):
                skip = Hidden(tag, len(stack))
    if last < len(page) and not skip and not stack[-1].hidden:
        text.append(page[last:])
    flush()
    return _cleared(out)


def _cleared(found: list[Block]) -> list[Block]:
    """Blocks without those in doubtful containers, unless these hold the headline and most of the text."""
    size: Counter[int] = Counter()
    for b in found:
        size.update(dict.fromkeys(b.doubtful, len(b.text)))
    half = sum(len(b.text) for b in found) / 2
    cleared = {k for b in found if b.headline for k in b.doubtful if size[k] > half}
    return [b for b in found if cleared.issuperset(b.doubtful)]


def _names(attrs: str) -> dict[str, str]:
    return {a.lower(): x or y or z for a, x, y, z in NAMES.findall(attrs)}


def _words(names: dict[str, str]) -> set[str]:
    """Words of classes and id; topics named in the classes of an article are left out."""
    classes = names.get("class", "").split()
    if not ARTICLE_WORDS.isdisjoint(classes):
        classes = [c for c in classes if not TOPIC_CLASS.match(c)]
    return {w.lower() for w in WORD.findall(" ".join([*classes, names.get("id", "")]))}


def _enter(tag: str, attrs: str, stack: list[Container], number: int) -> Container:
    """The container that a start tag opens; ``number`` tells it from all others of the page."""
    around = stack[-1]
    if around.hidden:
        return around._replace(tag=tag)
    names = _names(attrs) if attrs else {}
    classes = re.sub(r"\d+", "", names.get("class", "")).split()
    path = f"{around.path}>{'.'.join([tag, *sorted(classes)])}"
    if not ARTICLE_WORDS.isdisjoint(w.lower() for w in WORD.findall(names.get("id", ""))):
        path += "#" + re.sub(r"[\d\s>]+", "", names["id"])
    hidden, doubtful = False, around.doubtful
    if tag not in NEVER_BOILERPLATE:
        words = _words(names)
        hidden = tag in BOILERPLATE_TAGS or names.get("role", "").lower() in BOILERPLATE_ROLES
        if not hidden and (tag == "header" or not words.isdisjoint(HEADINGS)):
            hidden = not any(c.tag in ("article", "main") for c in stack)
        if not words.isdisjoint(BOILERPLATE_WORDS):
            doubtful = (*doubtful, number)
    return Container(tag, path, around.article or number * (tag == "article"), hidden, doubtful)


def best_container(found: list[Block]) -> str | None:
    """The article around the path with the most text; a container also gets half of what its children hold."""
    scores: Counter[str] = Counter()
    for block in found:
        scores[block.path] += len(block.text)
        parent = block.path.rpartition(">")[0]
        if parent:
            scores[parent] += len(block.text) / 2
    return whole_article(min(scores, key=lambda p: (-scores[p], p))) if scores else None


def whole_article(path: str) -> str:
    """The outermost ``article`` on a path, else ``main``, else a container named like one, else the path itself."""
    steps = path.split(">")
    tags = [re.split("[.#]", step, maxsplit=1)[0] for step in steps]
    for tag in ("article", "main"):
        if tag in tags:
            return ">".join(steps[:tags.index(tag) + 1])
    for k, step in enumerate(steps):
        if tags[k] not in ("html", "body") and not ARTICLE_WORDS.isdisjoint(w.lower() for w in WORD.findall(step)):
            return ">".join(steps[:k + 1])
    return path


def main_text(page: str, paths: list[str]) -> str:
    """Blocks below the first of ``paths`` that the page has, or below its own best container.

    Of several articles at that place the main one counts: with the headline, else the longest.
    """
    found = blocks(page)
    for path in [*paths, best_container(found)]:
        if path is not None:
            inside = [b for b in found if b.path == path or b.path.startswith(path + ">")]
            if inside:
                return "\n\n".join(b.text for b in _main_article(inside))
    return ""


def _main_article(inside: list[Block]) -> list[Block]:
    if not all(b.article for b in inside):
        return inside
    size: Counter[int] = Counter()
    for b in inside:
        size[b.article] += len(b.text)
    with_headline = {b.article for b in inside if b.headline} or size.keys()
    main = min(with_headline, key=lambda a: (-size[a], a))
    return [b for b in inside if b.article == main]


def host(url: Column) -> Column:
    """Host name of a URL in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, paths``: winning container paths of each host, most votes first."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        votes: Counter[tuple[str, str]] = Counter()

        def result() -> pd.DataFrame:
            return pd.DataFrame([(h, p, n) for (h, p), n in votes.items()], columns=["host", "path", "votes"])

        for batch in batches:
            for name, page in zip(batch["host"], batch["html"]):
                path = best_container(blocks(page))
                if path is not None:
                    votes[name, path] += 1
            if len(votes) > VOTE_ENTRIES:
                yield result()
                votes.clear()
        yield result()

    cast = (pages.where(F.col(html_col).isNotNull()).select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
            .mapInPandas(vote, "host string, path string, votes long").groupBy("host", "path").agg(F.sum("votes").alias("votes")))
    # the total comes from its own sum, so that a host's many rare paths never gather in one task
    totals = cast.groupBy("host").agg(F.sum("votes").alias("total"))
    rank = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    return (cast.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= HOST_PATHS).join(totals, "host")
            .where(F.col("votes") >= F.col("total") * MIN_SHARE)
            .groupBy("host").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "path"))), lambda x: x["path"]).alias("paths")))


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` without the html, plus ``text_col``: the main text, empty if there is none.

    Null html counts as empty and a null or odd URL as the host without a name.  One row
    per input row.
    """
    spark = pages.sparkSession
    table = scratch_path(spark, "host-paths")
    # written out, so that the planner knows its size when it picks the join
    host_paths(pages, url_col, html_col).withColumnRenamed("host", "_host").withColumnRenamed("paths", "_paths").write.parquet(table)

    @F.pandas_udf("string")
    def read(page: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, [] if p is None else list(p)) for h, p in zip(page.fillna(""), paths)], dtype=object)

    joined = pages.join(spark.read.parquet(table), host(F.col(url_col)) == F.col("_host"), "left")
    return joined.withColumn("_text", read(F.col(html_col), F.col("_paths"))).drop("_host", "_paths", html_col, text_col).withColumnRenamed("_text", text_col)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every saved page."""
    texts = extract(read_table(spark, base_dir, "pages", "page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
