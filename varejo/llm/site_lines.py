"""Removal of lines that a site repeats on many of its pages.

Menus, notices and other boilerplate stand on a large share of one site's pages
and nowhere else, so each line is judged against the page total of its own host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varejo.llm.common import stored

MAX_RATIO = 0.2
MIN_PAGES = 2
#: Elements that end a line of visible text.
BLOCK_TAGS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|"
              "head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|tbody|td|tfoot|th|thead|title|tr|ul")


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, or an empty text."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def page_lines(html: Column) -> Column:
    """A page's visible text, one line per block element."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", "")
    text = F.regexp_replace(text, r"\s+", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[a-zA-Z/!?][^>]*>", "")
    return F.trim(F.regexp_replace(text, r"\s*\n\s*", "\n"))


def drop_site_boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
                          id_col: str = "page_id", host_col: str = "host", text_col: str = "text") -> DataFrame:
    """page_id, host, text, n_lines and n_dropped of every row of ``pages``.

    A line goes when it stands on at least ``min_pages`` pages of its host and these
    are more than ``max_ratio`` of all the host's pages. Lines are compared trimmed;
    empty lines are never counted and never dropped. A host's pages with the same text
    count as one, or a copied article would pass for boilerplate, and a line repeated
    inside a page counts once. A null text has no lines and stays null; pages without a
    host are judged together.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(host_col), F.lit("")).alias("host"),
                        F.col(text_col).alias("text"))
    lines = F.split("text", "\n")
    different = rows.select("host", "text").distinct()
    totals = different.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    # A digest stands for a line in the shuffle; partial counts keep a hot line small.
    marks = F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), lambda x: F.md5(F.trim(x))))
    seen = (different.select("host", F.explode(marks).alias("mark")).groupBy("host", "mark")
            .agg(F.count(F.lit(1)).alias("line_pages")).where(F.col("line_pages") >= min_pages))
    # At most (lines per page / max_ratio) lines of a host can exceed the ratio, so
    # its list is short however many pages it has.
    frequent = stored(
        seen.join(totals, "host").where(F.col("line_pages") > max_ratio * F.col("host_pages"))
        .groupBy("host").agg(F.collect_list("mark").alias("boilerplate")), "site-boilerplate")
    found = rows.join(frequent, "host", "left")
    stays = F.filter(lines, lambda x: (F.trim(x) == "")
                     | ~F.array_contains(F.coalesce("boilerplate", F.array().cast("array<string>")), F.md5(F.trim(x))))
    return (found.withColumn("kept_lines", stays)
            .select("page_id", "host", F.array_join("kept_lines", "\n").alias("text"),
                    F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size(lines) - F.size("kept_lines"), F.lit(0)).alias("n_dropped")))
