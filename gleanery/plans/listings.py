"""Extract links to report files and folders from directory listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import markup, urls
from gleanery.functions.strings import render_template
from gleanery.operators.graphs import shortest_depths
from gleanery.operators.joins import flag_matched
from gleanery.operators.rows import compute_once, explode_numbered, union_sources
from gleanery.sources import fetch_log
from gleanery.sources.tables import read_table
from gleanery.workspace import repartition_small_input

ROOT_PATH = "/public/"
DOWNLOAD_URL_TEMPLATE = f"{{origin}}{ROOT_PATH}{{folder}}/{{href}}"
# A report's latest file has no version suffix; older versions have `_v1`, `_v2` and so on.
WANTED, VERSIONED = "csv", "_v"


def anchors(pages: DataFrame) -> DataFrame:
    """Explode each `body` into one row per anchor: `anchor_no` (page order), raw `anchor`, `href`."""
    anchor_rows = explode_numbered(
        repartition_small_input(pages),
        markup.elements("body", "a"),
        "anchor_no",
        "anchor",
    )
    href = markup.get_attribute(F.col("anchor.attributes"), "href")
    return compute_once(anchor_rows.drop("body"), href=href)


def extract_download_links(
    listing_pages: DataFrame, include: str = WANTED, exclude: str = VERSIONED
) -> DataFrame:
    """Return download URLs for anchors with `include` but not `exclude` in their text or attributes."""

    def anchor_contains(substring: str) -> Column:
        return F.exists("texts", lambda text: text.contains(substring).eqNullSafe(True))

    listings = fetch_log.current(fetch_log.filter_by_kind(listing_pages, "directory"))
    attribute_values = markup.get_attribute_values(F.col("anchor.attributes"))
    texts = F.array_append(attribute_values, markup.plain_text("anchor.content"))
    links = compute_once(anchors(listings).filter("href IS NOT NULL"), texts=texts)
    origin = urls.origin("url")
    folder = urls.last_segment("url")
    download_url = render_template(DOWNLOAD_URL_TEMPLATE, origin=origin, folder=folder)
    return links.filter(anchor_contains(include) & ~anchor_contains(exclude)).select(
        "site_id",
        F.col("url").alias("page_url"),
        "anchor_no",
        download_url.alias("download_url"),
    )


def crawl_folders(listing_pages: DataFrame, root: str = ROOT_PATH) -> DataFrame:
    """List the folders reachable from each site's `root`, with `depth` and a `landed` flag."""
    key_columns = ["site_id", "path"]
    path = F.regexp_replace(urls.after_origin("url"), r"(?<!/)\z", "/")
    listings = fetch_log.filter_successful(
        fetch_log.filter_by_kind(listing_pages, "directory")
    ).withColumn("path", path)
    href = F.col("href")
    links = anchors(fetch_log.latest(listings, per=key_columns)).filter(
        href.startswith(root) & href.endswith("/")
    )
    # Add a self-loop on the root so that every site has a start node, even if it has no links.
    root_edges = listings.select(
        "site_id", F.lit(root).alias("source"), F.lit(root).alias("target")
    )
    edges = root_edges.union(links.select("site_id", "path", "href")).distinct()
    reachable_folders = shortest_depths(edges, ["site_id"], root).withColumnRenamed(
        "node", "path"
    )
    return flag_matched(reachable_folders, listings, key_columns, "landed")


def page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every link on every page, numbered in page order, with its text and file name."""
    listings = fetch_log.filter_successful(read_table(spark, data_dir, "listing_pages"))
    pages_by_source = {
        "listing_pages": listings.selectExpr("fetch_id AS page_id", "body"),
        "pages": read_table(spark, data_dir, "pages").selectExpr(
            "page_id", "html AS body"
        ),
    }
    return anchors(union_sources(pages_by_source)).select(
        "source",
        "page_id",
        "anchor_no",
        "href",
        markup.plain_text("anchor.content").alias("link_text"),
        urls.file_name("href").alias("file_name"),
    )


def report_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the download URLs of the unversioned CSV files in the directory listings."""
    return extract_download_links(read_table(spark, data_dir, "listing_pages"))


def listing_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow folder links from each site's root listing and report each folder's fetch status."""
    return crawl_folders(read_table(spark, data_dir, "listing_pages"))
