"""Extract the main text of web pages by detecting and removing site-wide templates."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from squallcast.llm.batches import map_rows, sanitize_text
from squallcast.llm.page import Page
from squallcast.llm.storage import materialize
from squallcast.operators.skew import skew_aware_join


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum page count (``pages``) and fraction of a host's pages (``share``) for a subtree to count as template.

    Large hosts have separate templates per section and language, so a subtree that appears outside marked articles on
    ``enough`` pages qualifies regardless of its share. Inside marked articles the share always applies, which protects
    articles with many near duplicates.
    """

    pages: int
    share: float
    enough: float = math.inf

    def reached(
        self, pages: Column, pages_outside: Column, host_pages: Column
    ) -> Column:
        return (pages >= self.pages) & (
            (pages >= self.share * host_pages) | (pages_outside >= self.enough)
        )


# Sites rotate their menus and ads, so a layout element counts as template even if it appears on only a few pages.
LAYOUT_THRESHOLD = TemplateThreshold(pages=3, share=0.01, enough=100)
# Articles may quote the same sentence, so prose counts as template only if it is on nearly all or very many pages.
PROSE_THRESHOLD = TemplateThreshold(pages=6, share=0.8, enough=1_000)

MAX_BROADCAST_SUBTREES = 1_000_000


def extract_main_text(
    pages: DataFrame,
    layout_threshold: TemplateThreshold = LAYOUT_THRESHOLD,
    prose_threshold: TemplateThreshold = PROSE_THRESHOLD,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the ``html`` and the number of ``template_subtrees`` removed.

    Element subtrees are hashed and counted per host, and recurring ones are removed. Pages with the same text are
    counted once, so duplicates of an article do not turn it into a template. Boilerplate that frequency counts cannot
    detect, such as reader comments or the menu of a single-page host, is identified from its markup.

    Each input row produces one output row, regardless of its id. Null or empty HTML produces empty text. A page with
    no host in its ``url`` has no template. Pages are never truncated, other columns are ignored, and empty input
    produces no rows.
    """
    host = F.lower(
        F.regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]{0,255})", 1
        )
    )
    # Subtrees are identified by their own hash, so collisions on this key are harmless.
    page_key = F.xxhash64("page_id", "url")
    keyed_pages = pages.select(
        "page_id",
        "url",
        sanitize_text("html"),
        host.alias("host"),
        page_key.alias("page"),
    )
    subtrees = materialize(
        _hash_subtrees(keyed_pages.select("page", "host", "html").where("host != ''"))
    )
    templates = materialize(
        _find_template_subtrees(subtrees, layout_threshold, prose_threshold)
    )

    def remove_templates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html, template_hashes in rows:
            page = Page(html)
            template_subtrees = page.template_subtrees(frozenset(template_hashes or ()))
            yield page_id, url, page.main_text(template_subtrees), len(
                template_subtrees
            )

    joined = _join_template_hashes(keyed_pages, subtrees, templates).select(
        "page_id", "url", "html", "template"
    )
    return map_rows(
        joined,
        remove_templates,
        "page_id long, url string, text string, template_subtrees int",
    )


def _join_template_hashes(
    pages: DataFrame, subtrees: DataFrame, templates: DataFrame
) -> DataFrame:
    """Attach template hashes to each page: broadcast per host if ``templates`` is small, else shuffle-join per page."""
    template_hashes = F.collect_set("subtree").alias("template")
    if templates.count() <= MAX_BROADCAST_SUBTREES:
        return pages.join(
            F.broadcast(templates.groupBy("host").agg(template_hashes)), "host", "left"
        )
    occurrences = subtrees.select(
        "page", "host", F.explode(F.concat("layout", "prose")).alias("subtree")
    )
    template_occurrences = skew_aware_join(
        occurrences, templates, ["host", "subtree"], "page", "inner"
    )
    return pages.join(
        materialize(template_occurrences.groupBy("page").agg(template_hashes)),
        "page",
        "left",
    )


def _hash_subtrees(pages: DataFrame) -> DataFrame:
    """Return each page's ``content`` hash and the distinct hashes of its ``layout`` and ``prose`` subtrees.

    When the two arrays are concatenated, the first ``outside`` hashes belong to subtrees outside the marked articles.
    """

    def hash_subtrees(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_key, host, html in rows:
            page = Page(html)
            blocks = page.subtrees()
            layout_hashes = {block.subtree_hash for block in blocks if block.is_layout}
            prose_hashes = {block.subtree_hash for block in blocks} - layout_hashes
            inside_hashes = {
                block.subtree_hash for block in page.inside_articles(blocks)
            } - layout_hashes
            outside_hashes = prose_hashes - inside_hashes
            content_hash = xxh3_64_intdigest(page.main_text().encode()) >> 1
            yield page_key, host, content_hash, list(layout_hashes), [
                *outside_hashes,
                *inside_hashes,
            ], len(layout_hashes) + len(outside_hashes)

    schema = "page long, host string, content long, layout array<long>, prose array<long>, outside int"
    return map_rows(pages, hash_subtrees, schema)


def _find_template_subtrees(
    subtrees: DataFrame,
    layout_threshold: TemplateThreshold,
    prose_threshold: TemplateThreshold,
) -> DataFrame:
    """Return the ``host`` and ``subtree`` hash of every subtree that reaches its template threshold."""
    host_sizes = subtrees.groupBy("host").agg(
        F.count_distinct("content").alias("host_pages")
    )
    exploded_hashes = F.posexplode(F.concat("layout", "prose"))
    counts = materialize(
        subtrees.select(
            "host",
            "content",
            "outside",
            F.size("layout").alias("boxes"),
            exploded_hashes,
        )
        .groupBy(
            "host",
            F.col("col").alias("subtree"),
            (F.col("pos") < F.col("boxes")).alias("is_layout"),
            "content",
        )
        .agg(F.bool_or(F.col("pos") < F.col("outside")).alias("is_outside"))
        .groupBy("host", "subtree", "is_layout")
        .agg(
            F.count("*").alias("pages"), F.count_if("is_outside").alias("pages_outside")
        )
        .where(F.col("pages") >= min(layout_threshold.pages, prose_threshold.pages))
    )
    count_cols = F.col("pages"), F.col("pages_outside"), F.col("host_pages")
    is_template = F.when(
        F.col("is_layout"), layout_threshold.reached(*count_cols)
    ).otherwise(prose_threshold.reached(*count_cols))
    return (
        skew_aware_join(counts, host_sizes, ["host"], "subtree", "inner")
        .where(is_template)
        .select("host", "subtree")
    )
