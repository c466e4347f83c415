"""Extract accident file links from portal pages and night market listings from directory pages."""

from collections.abc import Callable, Iterable, Iterator
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanternway.functions import text
from lanternway.functions.sql import with_sql_columns, literal
from lanternway.operators.merge import pick_last, deduplicate_by_key
from lanternway.sources.html import parse_page, text_of
from lanternway.sources.places import is_market_name
from lanternway.sources.regions import CityRegions

DOWNLOAD_TITLE = "下載檔案"


def extract_download_links(portal_pages: DataFrame) -> DataFrame:
    """Return download links deduplicated by `href`, keeping the most recently fetched one."""
    links = _extract_rows(
        portal_pages,
        _iter_titled_links,
        "link_no INT, href STRING, title STRING, topic STRING",
    ).where(f"contains(title, {literal(DOWNLOAD_TITLE)})")
    latest_links = deduplicate_by_key(
        links,
        ["href"],
        pick_last(["page_id", "title", "topic"], ["fetched_at", "page_id", "link_no"]),
    )
    file_type = text.strip(f"replace(title, {literal(DOWNLOAD_TITLE)})")
    return with_sql_columns(latest_links, file_type=file_type).selectExpr(
        "href",
        "page_id",
        "file_type",
        "replace(topic, '.zip') AS page_topic",
        "lower(file_type) IN ('csv', 'zip') AS is_loadable",
    )


def extract_market_directory(
    market_pages: DataFrame, regions: CityRegions
) -> DataFrame:
    """Return one row per market listing, taking the city from the heading of its table."""
    entries = _extract_rows(
        market_pages,
        _iter_table_entries,
        "table_no INT, row_no INT, city STRING, market_name STRING, address STRING",
    )
    return entries.where(is_market_name("market_name")).selectExpr(
        "page_id",
        "table_no",
        "row_no",
        f"{regions.lookup('city', 'load_region')} AS region",
        "city",
        "market_name",
        "address",
    )


def _extract_rows(
    pages: DataFrame, extractor: Callable[[Element], Iterator[dict]], columns_ddl: str
) -> DataFrame:
    """Apply `extractor` to each page and return its rows with the page ID and fetch time."""
    schema = StructType.fromDDL(
        f"page_id BIGINT, fetched_at TIMESTAMP_NTZ, {columns_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.to_pylist()
            rows = [
                page | row
                for page in pages
                for row in extractor(parse_page(page["html"]))
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    html_df = pages.where("html IS NOT NULL").select("page_id", "fetched_at", "html")
    # Rebalance partitions by size first, since parsing a page costs far more than shuffling it.
    return html_df.hint("rebalance").mapInArrow(parse_batches, schema)


def _iter_titled_links(page: Element) -> Iterator[dict]:
    list_item_spans = set(page.iterfind(".//main//li/span"))
    topic = next(
        (text_of(span) for span in page.iter("span") if span in list_item_spans), None
    )
    for link_no, link in enumerate(page.iter("a")):
        href, title = link.get("href"), link.get("title")
        if href and title:
            yield {"link_no": link_no, "href": href, "title": title, "topic": topic}


def _iter_table_entries(page: Element) -> Iterator[dict]:
    cities = map(text_of, page.iter("h3"))
    tables = [
        table
        for table in page.iter("table")
        if "wikitable" in table.get("class", "").split()
    ]
    for table_no, table in enumerate(tables, start=1):
        table_fields = {"table_no": table_no, "city": next(cities, None)}
        for row_no, row in enumerate(table.iter("tr")):
            cells = [text_of(cell) for cell in row.iter("td")]
            if row_no > 0 and len(cells) >= 2:
                yield table_fields | {
                    "row_no": row_no,
                    "market_name": cells[0],
                    "address": cells[1],
                }
