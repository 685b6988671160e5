"""The parsed form of a set of current pages, shared by every page extractor.

Tokenising HTML is the one Python step of the page jobs, so a load tokenises each page once:
``ParsedPages.staged`` writes the element rows to the cluster's shared folder and every
extractor reads them back from there. Everything derived from the elements (routes, titles,
key-value maps, table rows with their section headings, page text) is a plain DataFrame built
lazily on first use, so a job that needs only titles never builds table rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pages as P
from ..operators.html import attr, has_class, page_elements, raw_elements, with_text
from ..session import prepare, shared_dir
from ..sources.tables import read_table
from . import pages as page_jobs


def field(fields: Column | str, *keys: str) -> Column:
    """The first non-empty value of ``keys`` in a string map (missing keys are skipped)."""
    m = F.col(fields) if isinstance(fields, str) else fields
    vals = [F.nullif(F.trim(F.try_element_at(m, F.lit(k))), F.lit("")) for k in keys]
    return vals[0] if len(vals) == 1 else F.coalesce(*vals)


def first_field(fields: Column | str, *keys: str) -> Column:
    """The value of the first of ``keys`` present in the map, even when it is empty."""
    m = F.col(fields) if isinstance(fields, str) else fields
    return F.coalesce(*[F.try_element_at(m, F.lit(k)) for k in keys])


class ParsedPages:
    """Current pages of one or more sources and their element rows, with derived relations."""

    def __init__(self, pages: DataFrame, elements: DataFrame, spark: SparkSession | None = None,
                 folder: str | None = None) -> None:
        self.pages = pages
        self.elements = elements
        self._spark = spark
        self._folder = folder

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        """In a staged bundle, write a derived relation once next to the elements and read it back."""
        if self._folder is None:
            return df
        path = f"{self._folder}-{name}"
        df.write.mode("errorifexists").parquet(path)
        return self._spark.read.parquet(path)

    @classmethod
    def of(cls, pages: DataFrame) -> ParsedPages:
        """Tokenise lazily: suits a job that reads the elements once."""
        return cls(pages, page_elements(pages))

    @classmethod
    def staged(cls, spark: SparkSession, pages: DataFrame, tokenised: DataFrame | None = None) -> ParsedPages:
        """Tokenise once into a written table in the shared folder and read it back.

        Many extractors then scan the same files instead of re-running the tokenizer, and a lost
        executor re-reads files rather than recomputing the Python step. The table stores text
        offsets and each page's text once (``raw_elements``), so its size follows the pages'
        size, not their nesting depth; element text is cut when a job reads the elements.
        ``tokenised`` holds such rows of these pages, and maybe others, from an earlier step.
        """
        folder = shared_dir(spark, "page-elements")
        rows = raw_elements(pages) if tokenised is None else tokenised.join(pages.select("page_id"), "page_id", "left_semi")
        rows.write.mode("errorifexists").parquet(folder)
        pages.drop("html").write.mode("errorifexists").parquet(f"{folder}-pages")
        staged_pages = spark.read.parquet(f"{folder}-pages")
        return cls(staged_pages, with_text(spark.read.parquet(folder), staged_pages), spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, root: str, source: str, staged: bool = False) -> ParsedPages:
        prepare(spark)
        pages = P.current_pages(read_table(spark, root, "web_pages").where(F.col("source") == source))
        return cls.staged(spark, pages) if staged else cls.of(pages)

    # ------------------------------------------------------------ derived relations

    @cached_property
    def info(self) -> DataFrame:
        """One row per page: ids, url, fetch time, route and title."""
        routes = page_jobs.routes(self.elements, self.pages).select("page_id", "page_type")
        titles = page_jobs.titles(self.elements, self.pages)
        return self._kept(self.pages.select("page_id", "source", "kind", "url", "final_url", "depth", "fetched_at")
                          .join(routes, "page_id", "left").join(titles, "page_id", "left"), "info")

    def of_type(self, page_type: str) -> DataFrame:
        return self.info.where(F.col("page_type") == page_type)

    @cached_property
    def text(self) -> DataFrame:
        return self._kept(P.document_text(self.elements), "text")

    @cached_property
    def key_values(self) -> DataFrame:
        return self._kept(P.key_values(self.elements, self.pages), "key-values")

    @cached_property
    def table_rows(self) -> DataFrame:
        """Header-keyed table rows with the heading above their table and joined text forms."""
        sections = P.section_of_tables(self.elements).select("page_id", "table_id", "section")
        rows = P.table_rows(self.elements, self.pages).join(sections, ["page_id", "table_id"], "left")
        return self._kept(rows.select(
            "*",
            F.concat_ws(" ", "headers").alias("header_text"),
            F.concat_ws(" ", F.map_values("fields")).alias("values_text")), "table-rows")

    def anchors(self, href_pattern: str) -> DataFrame:
        """Links whose href matches ``href_pattern``: page_id, node_id, ancestors, href, text."""
        return self.elements.where((F.col("tag") == "a") & attr("href").rlike(href_pattern)).select(
            "page_id", "node_id", "ancestors", attr("href").alias("href"), "text", "text_tight")

    def with_class(self, *names: str) -> DataFrame:
        cond = None
        for n in names:
            c = has_class(n)
            cond = c if cond is None else cond | c
        return self.elements.where(cond)
