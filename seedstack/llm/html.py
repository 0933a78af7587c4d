"""Main text of web pages: structure first, then what a site repeats.

Each page is parsed once.  Elements that HTML or their class, id or role mark as
navigation, notices, adverts, forms or reader comments go at once.  What is left
of the article (or of the main element, or else of the body) becomes blocks of
text, each with the hashes of the element subtrees that it stands in.

A subtree that recurs in many different articles of a host is that site's
template, marked up or not, and its blocks go too.  The same holds among the
host's articles of one design, which stand in the same elements.  Copies of one article
count once, so a text that a site publishes many times isn't taken for a template.

* Null and empty pages have an empty text.  Unclosed, misnested and cut-off
  markup is read as far as it goes.
* Pages without a host in their url are compared among themselves.  Repeated
  rows each get their text.  Extra columns are left out.
"""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack.llm.common import map_batches, read_table, staged

# A template recurs in at least so many articles of a host or design, and this share of them.
LEAST_ARTICLES = 8
LEAST_SHARE = 0.6

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
DROPPED = set("audio button canvas dialog fieldset footer form head iframe input label menu nav noscript object script select style svg template textarea title video aside".split())
DROPPED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Parts of class names and ids that leave no doubt, as in "site-footer", and words that
# count only as a whole name: "social-impact" may be an article's section.
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|breadcrumbs?|comments?|cookies?|disqus|footer|navbar|navigation|newsletter|popup|sidebar|subscribe|toolbar)(?:$|[\s_-])"
    r"|(?:^|\s)(?:banner|consent|menu|modal|nav|notices?|promo|related|replies|respond|share|sharing|signup|social|sponsor(?:ed)?|widget)(?:$|\s)"
)
# Elements that stand within a line of text, so that the text goes on behind them.
WITHIN = INLINE | set("audio button canvas iframe label noscript object script select style svg template textarea video".split())
# An opening tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = set("article aside blockquote body details div dl fieldset figure footer form header main nav ol section table td th ul".split())


class PageReader(HTMLParser):
    """Reads one page into blocks: (text, subtrees around it, inside article, inside main)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, tuple[int, ...], bool, bool]] = []
        self.open: list[tuple[str, int, bool]] = []  # tag, subtree, whether it drops its content
        self.content: list[list[str]] = []  # of each subtree: its tag and what it holds
        self.names: list[str] = []  # of each subtree: its tag and classes
        self.text: list[str] = []
        self.dropping = self.articles = self.mains = 0

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text:
                around = tuple(subtree for _, subtree, _ in self.open)
                for subtree in around:
                    self.content[subtree].append(text)
                self.blocks.append((text, around, self.articles > 0, self.mains > 0))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE and not attrs and not self.dropping:
            return
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            elif tag == "hr":
                self.flush()
            return
        named = {k: (v or "").lower() for k, v in attrs} if attrs else {}
        marked = tag in DROPPED or bool(named) and (
            "hidden" in named or named.get("aria-hidden") == "true" or named.get("role", "") in DROPPED_ROLES
            or bool(DROPPED_NAMES.search(f"{named.get('class', '')} {named.get('id', '')}"))
        ) and tag not in ("body", "html", "article", "main")
        marked = marked or tag == "header" and not self.articles or tag == "article" and "comment" in f"{named.get('class', '')} {named.get('id', '')}"
        # Within a dropped element, inline elements count too: their ends must not end it.
        if tag in INLINE and not marked and not self.dropping:
            return
        if not self.dropping and tag not in WITHIN:
            self.flush()
        if tag in ENDS or tag not in WITHIN:
            self.close_open(ENDS.get(tag, {"p"}))
        self.open.append((tag, len(self.content), marked))
        self.content.append([tag])
        # Classes with digits often name the single page.
        self.names.append(".".join([tag, *sorted(c for c in named.get("class", "").split() if not re.search(r"\d", c))]))
        self.dropping += marked
        self.articles += tag == "article"
        self.mains += tag == "main" or named.get("role") == "main"

    handle_startendtag = handle_starttag

    def close_open(self, tags: set[str]) -> None:
        """Ends the nearest open element of these tags that no other holder hides."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                return self.end(k)
            if self.open[k][0] in HOLDERS:
                return None
        return None

    def end(self, k: int) -> None:
        for tag, _, marked in self.open[k:]:
            self.dropping -= marked
            self.articles -= tag == "article"
            self.mains -= tag == "main"
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                if not self.dropping and tag not in WITHIN:
                    self.flush()
                return self.end(k)
        if tag == "p" and not self.dropping:
            self.flush()
        return None

    def handle_data(self, data: str) -> None:
        if not self.dropping:
            self.text.append(data)


def read_page(html: str) -> tuple[list[str], list[list[int]], int]:
    """Blocks of a page's main part, the hashes of the subtrees around each, and the
    page's design: a hash of the elements that all blocks stand in."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.flush()
    blocks = [b for b in reader.blocks if b[2]] or [b for b in reader.blocks if b[3]] or reader.blocks

    def hashed(parts: list[str]) -> int:
        return xxhash.xxh3_64_intdigest("\x00".join(parts)) - (1 << 63)

    hashes = {}
    for subtree in {s for b in blocks for s in b[1]}:
        hashes[subtree] = hashed(reader.content[subtree])
    shared = os.path.commonprefix([b[1] for b in blocks]) if blocks else ()
    return [b[0] for b in blocks], [[hashes[s] for s in b[1]] for b in blocks], hashed([reader.names[s] for s in shared])


def page_blocks(pages: DataFrame) -> DataFrame:
    """Each page's blocks with the subtrees around them, its host, and a hash of its text."""

    def read(batch: pa.RecordBatch) -> dict:
        found = [read_page(html or "") for html in batch["html"].to_pylist()]
        return {
            "page_id": batch["page_id"], "url": batch["url"], "host": batch["host"],
            "blocks": pa.array([b for b, *_ in found], pa.list_(pa.string())),
            "around": pa.array([a for _, a, _ in found], pa.list_(pa.list_(pa.int64()))),
            "design": pa.array([d for *_, d in found], pa.int64()),
        }

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    chosen = pages.select(pages["page_id"].cast("long").alias("page_id"), "url", host.alias("host"), "html")
    return map_batches(chosen, read, "page_id long, url string, host string, blocks array<string>, around array<array<long>>, design long")


def site_templates(pages: DataFrame, least: int = LEAST_ARTICLES, share: float = LEAST_SHARE) -> DataFrame:
    """The recurring subtrees of each host and design: at most subtrees per page / ``share``
    of them for the design and as many for the host."""
    own = ["host", "design"]
    pages = pages.withColumn("article", F.xxhash64("blocks"))
    seen = pages.select(*own, "article", F.explode(F.array_distinct(F.flatten("around"))).alias("subtree"))
    seen = seen.groupBy("host", "article", "subtree").agg(F.min("design").alias("design"))  # copies in several designs count once
    articles = staged(pages.select(*own, "article").distinct(), "designs")

    def sizes(key: list[str]) -> DataFrame:
        return articles.select(*key, "article").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("articles"))

    counts = staged(seen.groupBy(*own, "subtree").agg(F.count(F.lit(1)).alias("found")), "subtrees")

    def often(counts: DataFrame, key: list[str]) -> DataFrame:
        return counts.where(F.col("found") >= least).join(sizes(key), key).where(F.col("found") >= share * F.col("articles")).select(*key, "subtree")

    whole = often(counts.groupBy("host", "subtree").agg(F.sum("found").alias("found")), ["host"])
    found = often(counts, own).unionByName(whole.join(articles.select(own).distinct(), "host").select(*own, "subtree"))
    return found.groupBy(own).agg(F.collect_set("subtree").alias("template"))


def main_texts(pages: DataFrame, least: int = LEAST_ARTICLES, share: float = LEAST_SHARE) -> DataFrame:
    """Main text of every page, one block to a line."""
    read = staged(page_blocks(pages), "page-blocks")
    templates = staged(site_templates(read, least, share), "site-templates")
    known = read.join(templates, ["host", "design"], "left")
    own = F.filter("blocks", lambda _, i: ~F.arrays_overlap(F.col("around")[i], F.col("template")))
    text = F.array_join(F.when(F.col("template").isNull(), F.col("blocks")).otherwise(own), "\n")
    return known.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return main_texts(read_table(spark, folder, "pages"))
