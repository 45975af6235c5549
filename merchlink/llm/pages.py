"""The main text of web pages: neighbouring pages show what is template, markup corrects the result.

A page is read as lines (the text between block elements).  Each page is paired with the page of its
host whose URL path is nearest, all lines of both are aligned by their longest common subsequence, and
shared lines go, because templates repeat from page to page.

Markup then corrects the comparison where it is certain.  Elements that say what they are, such
as ``nav``, ``footer``, ``form`` or a class ``ad``, go with all they hold, even if no neighbour has them.
If the page marks its ``article``, only lines within it can be main text, and they stay even if a
neighbour has them: licence lines, quotations and articles published twice are shared too.  So the
comparison has the last word on pages without an ``article``, whether or not their neighbour marks its
menus and footers, and on lines within one that consist of links alone (share buttons, related pages).
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlink.llm.joins import join_few
from merchlink.operators.blocking import global_positions
from merchlink.session import new_output_dir

# Elements within a line; all others begin a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("script style noscript template head title svg math iframe object canvas audio video select button textarea datalist".split())
BOILERPLATE = frozenset("nav footer aside form dialog menu header".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
# Words of class names and ids that say an element is not the article.
HINTS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead comment comments disqus replies share sharing social "
    "related recommended newsletter subscribe subscription signup login popup modal overlay pagination pager toolbar widget".split()
)
COPY_SHARE = 0.9  # neighbours with more than this share of their text in common are copies of one page


def says_boilerplate(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """True if an element's name, role, class or id says that it is not main text."""
    if tag in BOILERPLATE:
        return True
    if tag in ("html", "body", "main"):
        return False
    for name, value in attributes:
        if name == "role" and (value or "").strip().lower() in ROLES:
            return True
        if name in ("class", "id"):
            for word in (value or "").lower().split():
                parts = word.replace("_", "-").split("-")
                if parts[0] not in ("has", "with", "no") and (parts[0] in HINTS or parts[-1] in HINTS):
                    return True
    return False


class PageLines(HTMLParser):
    """Collects the lines of one page as (text, in boilerplate, in an article, links alone)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool, bool]] = []
        self.open: list[tuple[str, bool, bool, bool, bool]] = []  # tag, no text, in boilerplate, in article, in link
        self.depth: Counter[str] = Counter()
        self.words: list[str] = []
        self.template: list[str] = []  # words of the current line within boilerplate
        self.plain = False  # the current line has text outside links
        self.article = False

    def state(self) -> tuple[bool, bool, bool, bool]:
        return self.open[-1][1:] if self.open else (False, False, False, False)

    def end_line(self) -> None:
        for words, boilerplate in (self.words, False), (self.template, True):
            text = " ".join("".join(words).split())
            if text:
                self.lines.append((text, boilerplate, self.article, not self.plain))
        self.words, self.template, self.plain = [], [], False

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        silent, boilerplate, article, link = self.state()
        own_header = tag == "header" and article
        no_text = tag in NO_TEXT
        template = not own_header and says_boilerplate(tag, attributes)
        if not no_text and not template and (tag == "p" or tag in INLINE and tag != "a"):
            return  # formatting changes nothing, and is often left open
        article = article or tag == "article"
        self.open.append((tag, silent or no_text, boilerplate or template, article, link or tag == "a"))
        self.depth[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if not self.depth[tag]:
            return
        if tag in INLINE or tag == "p":  # these cannot close the blocks around them
            if self.open[-1][0] != tag:
                return
        while self.open:
            closed = self.open.pop()[0]
            self.depth[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        silent, boilerplate, article, link = self.state()
        if silent:
            return
        if boilerplate:
            self.template.append(data)
            return
        if not self.words:
            self.article = article
        self.words.append(data)
        if not link and not data.isspace():
            self.plain = True


def page_lines(html: str | None) -> list[tuple[str, bool, int | None]]:
    """All lines of a page, in order: text, whether markup rules it out as main text, and the number of an open line.

    Open lines, which markup leaves to the comparison with another page, are numbered from 0."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    marked = any(article for _, boilerplate, article, _ in parser.lines if not boilerplate)
    found, number = [], 0
    for text, boilerplate, article, links in parser.lines:
        out = boilerplate or (marked and not article)
        undecided = not out and (links or not marked)
        found.append((text, out, number if undecided else None))
        number += undecided
    return found


LINES = pa.list_(pa.struct([("text", pa.string()), ("out", pa.bool_()), ("number", pa.int32())]))
LINES_DDL = "array<struct<text:string,out:boolean,number:int>>"


def common_lines(left: list[int], right: list[int]) -> tuple[list[bool], list[bool]]:
    """Which lines of either side belong to the longest common subsequence.

    The second line of some text can only match the second such line of the other side, so
    every line has one possible partner and the search takes n log n steps."""

    def numbered(lines: list[int]) -> list[tuple[int, int]]:
        seen: Counter[int] = Counter()
        keys = []
        for line in lines:
            keys.append((line, seen[line]))
            seen[line] += 1
        return keys

    where = {key: j for j, key in enumerate(numbered(right))}
    pairs = [(i, where[key]) for i, key in enumerate(numbered(left)) if key in where]
    ends: list[int] = []  # the last partner of the best rising sequence of each length
    at: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        length = bisect_left(ends, j)
        before.append(at[length - 1] if length else -1)
        if length == len(ends):
            ends.append(j)
            at.append(k)
        else:
            ends[length], at[length] = j, k
    shared = [False] * len(left), [False] * len(right)
    k = at[-1] if at else -1
    while k >= 0:
        i, j = pairs[k]
        shared[0][i] = shared[1][j] = True
        k = before[k]
    return shared


def compare_neighbours(left: pa.Array, right: pa.Array) -> pa.Array:
    """For pairs of pages (path, keys of lines, sizes of open ones and 0 for others, size): which open lines
    of either the other page has too, and how alike path and text are."""
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        mine, yours = common_lines(a["keys"], b["keys"])
        size = max(a["size"], b["size"], 1)
        near = 0
        for x, y in zip(a["path"], b["path"]):
            if x != y:
                break
            near += 1
        left, right = ([(n, s) for n, s in zip(page["sizes"], shared) if n] for page, shared in ((a, mine), (b, yours)))
        alike = max(sum(n for n, s in side if s) for side in (left, right)) / size
        out.append({"near": near, "alike": alike, "left": [s for _, s in left], "right": [s for _, s in right]})
    return pa.array(out, pa.struct([("near", pa.int32()), ("alike", pa.float64()), ("left", pa.list_(pa.bool_())), ("right", pa.list_(pa.bool_()))]))


def shared_lines(pages: DataFrame) -> DataFrame:
    """(page_key, shared): for pages (host, path, keys, sizes, size, page_key), which open lines their neighbour has too.

    Pages of equal host and text share a ``page_key`` and count once, so copies are not each
    other's neighbours.  Of the pages before and after it in order of path, a page is compared with
    the one whose path agrees longer; near copies are passed over."""
    each = pages.groupBy("page_key", "host").agg(F.min(F.struct("path", "keys", "sizes", "size")).alias("page"))
    each = each.withColumns({"everything": F.lit(0), "path": F.col("page.path")})
    placed = global_positions(each, ["host", "path", "page_key"], group_col="everything").select("pos", "host", "page_key", "page")
    after = placed.select((F.col("pos") - 1).alias("pos"), *[F.col(c).alias(f"next_{c}") for c in ("host", "page_key", "page")])
    pairs = placed.join(after, "pos").where("host = next_host")
    compare = F.arrow_udf(compare_neighbours, "struct<near:int,alike:double,left:array<boolean>,right:array<boolean>>")
    compared = pairs.select("page_key", "next_page_key", compare("page", "next_page").alias("c")).where(F.col("c.alike") <= COPY_SHARE)
    sides = F.explode(F.array(
        F.struct("page_key", F.col("c.left").alias("shared"), F.col("c.near").alias("near"), F.lit(0).alias("before")),
        F.struct(F.col("next_page_key").alias("page_key"), F.col("c.right").alias("shared"), F.col("c.near").alias("near"), F.lit(1).alias("before")),
    ))
    either = compared.select(sides.alias("side")).select("side.*")
    return either.groupBy("page_key").agg(F.max_by("shared", F.struct("near", "before")).alias("shared"))


def address(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; the path without query, fragment, final slash and ``.html``."""
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    path = F.regexp_replace(F.regexp_extract(url, pattern, 2), r"(\.html?)?/?$", "")
    return F.nullif(F.lower(F.regexp_extract(url, pattern, 1)), F.lit("")), path


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text: its lines joined by one space.

    White space within a line (no-break spaces included) becomes one space and character
    references are decoded.  A null or empty page, or one without main text, gives an empty text.
    Pages without a host in ``url`` have no neighbour.  Other columns stay; a column ``text`` is replaced.
    """
    spark = pages.sparkSession
    lines = F.arrow_udf(lambda htmls: pa.array([page_lines(h) for h in htmls.to_pylist()], LINES), LINES_DDL)
    kept = [c for c in pages.columns if c not in ("html", "text")]
    path = new_output_dir(spark, "page_lines")
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    host, url_path = address(F.col("url"))
    read = pages.select(row, host.alias("host"), url_path.alias("path"), lines("html").alias("lines"))
    possible = F.filter("lines", lambda x: ~x["out"])
    length = lambda lines: F.transform(lines, lambda x: F.length(x["text"]))
    has_lines = (F.size("lines") > 0) & F.col("host").isNotNull()
    read.withColumn("page_key", F.when(has_lines, F.xxhash64("host", possible))).write.parquet(path)
    written = spark.read.parquet(path)
    compared = written.where("page_key is not null").select(
        "page_key", "host", "path",
        F.transform("lines", lambda x: F.xxhash64(x["text"])).alias("keys"),
        F.transform("lines", lambda x: F.when(x["number"].isNull(), 0).otherwise(F.length(x["text"]))).alias("sizes"),
        F.aggregate(length(possible), F.lit(0), lambda total, n: total + n).alias("size"),
    )
    shared = shared_lines(compared).where(F.exists("shared", lambda x: x)).checkpoint()
    found = join_few(written, shared, "page_key", "left", F.size("shared"))
    main = F.filter("lines", lambda x: ~x["out"] & (x["number"].isNull() | F.col("shared").isNull() | ~F.get("shared", x["number"])))
    return found.select(*[F.col(f"row.`{c}`") for c in kept], F.array_join(F.transform(main, lambda x: x["text"]), " ").alias("text"))
