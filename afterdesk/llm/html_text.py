"""Extract the main text of web pages by removing each site's template.

Each page is parsed once into text blocks and hashes of its element subtrees. Spark counts the
hashes per host and removes the recurring subtrees. Boilerplate that does not recur, such as reader
comments or the menu of a single-page host, can only be detected from markup: tags, roles, class
names and link density.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.llm.columns import map_texts
from afterdesk.llm.html_blocks import PAGE_TYPE, cut_page
from afterdesk.llm.urls import url_host
from afterdesk.operators.joins import join_on, lookup_join, never_broadcast
from afterdesk.sinks.datasets import read_parquet


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a subtree as part of its host's template.

    Pages with duplicate content count as one page.

    Attributes:
        min_pages: Minimum number of pages on which the subtree must appear.
        fixed_share: A subtree on more than this fraction of the host's pages is part of the
            template, even inside an article element.
        rotating_share: Minimum fraction of pages for rotating content, such as ads, outside an
            article element. Applies only if the subtree's slot (DOM path) mostly holds recurring
            subtrees. These fractions also bound the size of a host's template, regardless of its
            page count.
        slot_share: Minimum fraction of a slot's subtree occurrences that must be recurring for
            ``rotating_share`` to apply.
        max_broadcast: Maximum total number of template subtrees for a broadcast join. Above this,
            a shuffle join is used. Does not affect the result.
    """

    min_pages: int = 3
    fixed_share: float = 0.5
    rotating_share: float = 0.005
    slot_share: float = 0.7
    max_broadcast: int = 2_000_000


DEFAULT_TEMPLATE_RULES = TemplateRules()


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``host`` and the ``cut_page`` fields, materialized for reuse."""
    page = map_texts(cut_page, "html", PAGE_TYPE).alias("page")
    parsed = pages.select("page_id", "url", url_host("url").alias("host"), page)
    parsed = parsed.select("page_id", "url", "host", "page.*")
    path = scratch.new_scratch_folder(pages.sparkSession).path
    parsed.write.parquet(path, compression="zstd")
    return read_parquet(pages.sparkSession, [path], parsed.schema)


def find_site_templates(
    parsed: DataFrame, rules: TemplateRules = DEFAULT_TEMPLATE_RULES
) -> DataFrame:
    """Return the ``host``, ``subtree`` hash and page count (``pages``) of each template subtree."""
    pages_with_host = parsed.where(F.col("host").isNotNull())
    host_counts = pages_with_host.groupBy("host").agg(
        F.count_distinct("content").alias("host_pages")
    )
    subtree_counts = scratch.materialize(
        pages_with_host.select("host", "content", F.inline("subtrees"))
        .groupBy("host", "slot", "subtree")
        .agg(F.count_distinct("content").alias("pages"))
    )
    is_recurring = F.col("pages") >= rules.min_pages
    slot_stats = (
        subtree_counts.where(F.col("slot").isNotNull())
        .groupBy("host", "slot")
        .agg(
            (F.sum(F.when(is_recurring, F.col("pages"))) / F.sum("pages")).alias(
                "recurring"
            )
        )
    )
    page_share = F.col("pages") / F.col("host_pages")
    is_rotating = (page_share >= rules.rotating_share) & (
        F.col("recurring") >= rules.slot_share
    )
    return (
        lookup_join(
            join_on(subtree_counts.where(is_recurring), host_counts, ["host"]),
            slot_stats,
            ["host", "slot"],
        )
        .where((page_share > rules.fixed_share) | is_rotating)
        .select("host", "subtree", "pages")
    )


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = DEFAULT_TEMPLATE_RULES
) -> DataFrame:
    """Extract the main text of each page.

    Returns ``page_id``, ``url``, ``text`` and ``template_subtrees`` (the number removed).

    Character references are decoded, whitespace within a block is collapsed to single spaces, and
    blocks are joined with newlines. ``html`` is parsed in full, however long or malformed; if it is
    null or has no main text, ``text`` is empty. Pages without a host are cleaned using markup
    heuristics only. Null ids and duplicate rows are preserved, and duplicate pages never cause
    their own article to be classified as a template. Other columns are ignored. Empty input
    produces empty output.
    """
    parsed = parse_pages(pages)
    template_subtrees, n_subtrees = scratch.materialize_with_count(
        find_site_templates(parsed, rules)
    )
    templates = template_subtrees.groupBy("host").agg(
        F.collect_list("subtree").alias("template")
    )
    join_hint = F.broadcast if n_subtrees <= rules.max_broadcast else never_broadcast
    deleted_subtrees = F.array_intersect(
        "subtrees.subtree", F.coalesce("template", F.array())
    )
    content_blocks = F.filter(
        "blocks", lambda block: ~F.arrays_overlap(block["subtrees"], "deleted")
    )
    return (
        lookup_join(parsed, join_hint(templates), ["host"])
        .withColumn("deleted", deleted_subtrees)
        .select(
            "page_id",
            "url",
            F.array_join(content_blocks["text"], "\n").alias("text"),
            F.size("deleted").alias("template_subtrees"),
        )
    )
