"""Cards and detail sections out of stored HTML pages.

Both operators run the visible-text helper in ``mapInArrow`` tasks: each
task parses its own pages and returns only the small text columns, so the
HTML never crosses a shuffle. Select and filter pages before calling them;
Catalyst cannot push work through a Python map.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from fundscope.functions.html_text import page_cards, page_sections
from fundscope.session import ship_package

SECTION_MARKERS = ("tab_tldr", "tab_key-highlights", "tab_top-keywords",
                   "aside_section_research_categories", "aside_section_content")
SECTION_COLUMNS = ("tldr_text", "highlights_text", "keywords_text", "categories_text",
                   "details_text")

CARD_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("campus_slug", StringType()),
    StructField("card_pos", IntegerType()),
    StructField("href", StringType()),
    StructField("card_text", StringType()),
])

SECTION_SCHEMA = StructType(
    [StructField("detail_id", LongType()), StructField("href", StringType()),
     StructField("fetched_at", TimestampType())]
    + [StructField(c, StringType()) for c in SECTION_COLUMNS])


CARD_SCHEMA_FETCHED = StructType(CARD_SCHEMA.fields + [StructField("fetched_at", TimestampType())])

_CARD_ARROW = [("page_id", pa.int64()), ("campus_slug", pa.string()), ("card_pos", pa.int32()),
               ("href", pa.string()), ("card_text", pa.string())]
_FETCHED_ARROW = ("fetched_at", pa.timestamp("us", tz="UTC"))


#: Pages whose HTML a task holds as Python text at once.
PAGES_AT_ONCE = 32


def _few_pages(batches):
    """The batches' rows, ``PAGES_AT_ONCE`` at a time, so that memory doesn't follow the size of a batch."""
    for batch in batches:
        for first in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(first, PAGES_AT_ONCE)


def _cards_of_batches(batches, keep_fetched_at: bool):
    arrow_schema = pa.schema(_CARD_ARROW + ([_FETCHED_ARROW] if keep_fetched_at else []))
    for batch in _few_pages(batches):
        cols = batch.to_pydict()
        out = {name: [] for name in arrow_schema.names}
        fetched = cols.get("fetched_at") or [None] * batch.num_rows
        for pid, slug, url, html, at in zip(cols["page_id"], cols["campus_slug"], cols["url"],
                                            cols["html"], fetched):
            for pos, href, text in page_cards(html, url):
                out["page_id"].append(pid)
                out["campus_slug"].append(slug)
                out["card_pos"].append(pos)
                out["href"].append(href)
                out["card_text"].append(text)
                if keep_fetched_at:
                    out["fetched_at"].append(at)
        yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)


PARSE_TASKS = "spark.fundscope.parseTasks"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over as many tasks as the session's ``spark.fundscope.parseTasks`` says.

    HTML parsing is CPU-bound Python, so pages stored in few files gain from more tasks, at the
    cost of one shuffle of their text. Without the setting each input split is parsed where it is read.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def extract_cards(pages: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One row per grant card of every stored listing page.

    A card is an ``article`` whose ``data-bt`` is ``project_result_item``;
    ``card_pos`` is its 0-based order among the page's cards; ``href`` is its
    first detail link resolved against the page URL (null without one);
    ``card_text`` is its visible text, one line per block element.
    Re-fetched pages give their own rows. ``keep_fetched_at`` carries the
    page's fetch time along, which the grant build uses to pick a card.
    """
    ship_package(pages.sparkSession)
    cols = ["page_id", "campus_slug", "url", "html"] + (["fetched_at"] if keep_fetched_at else [])
    schema = CARD_SCHEMA_FETCHED if keep_fetched_at else CARD_SCHEMA
    return (spread(pages.select(*cols))
            .mapInArrow(lambda it: _cards_of_batches(it, keep_fetched_at), schema))


def _sections_of_batches(batches):
    arrow_schema = pa.schema(
        [("detail_id", pa.int64()), ("href", pa.string()),
         ("fetched_at", pa.timestamp("us", tz="UTC"))]
        + [(c, pa.string()) for c in SECTION_COLUMNS])
    for batch in _few_pages(batches):
        cols = batch.to_pydict()
        texts = [page_sections(h, SECTION_MARKERS) for h in cols["html"]]
        out = {"detail_id": cols["detail_id"], "href": cols["href"],
               "fetched_at": cols["fetched_at"]}
        for i, name in enumerate(SECTION_COLUMNS):
            out[name] = [t[i] for t in texts]
        yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)


def successful_fetches(details: DataFrame) -> DataFrame:
    """Detail fetches that returned a page: status 200 and some HTML."""
    return details.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def extract_detail_sections(details: DataFrame) -> DataFrame:
    """One row per successful detail fetch with the text of its five sections.

    Each section is the visible text of the first element carrying its
    ``data-bt`` marker: null when absent, empty when present but blank.
    """
    ship_package(details.sparkSession)
    return (spread(successful_fetches(details)
                   .select("detail_id", "href", "fetched_at", "html"))
            .mapInArrow(_sections_of_batches, SECTION_SCHEMA))
