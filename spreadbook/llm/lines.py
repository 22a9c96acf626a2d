"""Drops boilerplate lines: lines that stand on many pages of a site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.llm.near_duplicates import near_duplicates

#: A line is boilerplate when more than this share of its site's pages have it, and at least so many pages. At a lower
#: share, short lines that pages have in common by chance, such as "And.", go too.
RATIO, LEAST_PAGES = 0.005, 5
#: How lines of program code end in many languages.
CODE_ENDS = [";", "{", "}"]
#: Boilerplate lines of all sites that may be broadcast. A site has at most its mean number of lines a page / RATIO.
BROADCAST_LINES = 4_000_000


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_boilerplate(pages: DataFrame, site: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """All pages without the boilerplate lines of their site, and `n_dropped`, how many lines were dropped.

    Lines are compared without spaces around them. Blank lines, lines without a letter and lines that end like
    statements or blocks of program code stay, however often they occur, as a text is broken without them. A group of near duplicates counts as one page of
    its site, so copies of a page, also edited ones, don't turn its lines into boilerplate. Pages without a site or text
    stay as they are. doc_id must be unique and not null. Other columns are kept; one named n_dropped is replaced.
    """
    lines = F.split("text", "\n")
    counted = F.filter(lines, lambda x: x.rlike(r"\p{L}") & ~F.right(F.trim(x), F.lit(1)).isin(CODE_ENDS))
    hashes = F.array_distinct(F.transform(counted, _line_hash))
    copies = near_duplicates(pages).where("component_id != doc_id").select("doc_id", "component_id").distinct().checkpoint()
    seen = (
        pages.where(F.col(site).isNotNull() & F.col("text").rlike("[^ \n]")).select(F.col(site).alias("_site"), "doc_id", hashes.alias("lines"))
        .join(bounded_broadcast(copies), "doc_id", "left").select("_site", F.coalesce("component_id", "doc_id").alias("page"), "lines")
    )
    totals = seen.groupBy("_site").agg(F.count_distinct("page").alias("pages"))
    counts = (
        seen.select("_site", "page", F.explode("lines").alias("line"))
        .distinct().groupBy("_site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_pages)
    )
    common = (
        counts.join(totals, "_site").where(F.col("n") > ratio * F.col("pages"))
        .groupBy("_site").agg(F.collect_list("line").alias("_common")).checkpoint()
    )
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("_common", _line_hash(x)))
    n_common = common.agg(F.sum(F.size("_common"))).first()[0] or 0
    joined = pages.drop("n_dropped").join(F.broadcast(common) if n_common <= BROADCAST_LINES else common, F.col(site) == F.col("_site"), "left")
    return (
        joined.withColumn("_kept", F.when(F.col("_common").isNotNull(), kept))
        .withColumn("n_dropped", F.coalesce(F.size(lines) - F.when(F.col("_kept").isNotNull(), F.size("_kept")), F.lit(0)))
        .withColumn("text", F.when(F.col("n_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text")))
        .drop("_site", "_common", "_kept")
    )
