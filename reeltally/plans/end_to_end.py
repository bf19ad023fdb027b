"""End-to-end pipeline from a raw delivery to the dashboard tables."""

import logging

from pyspark.sql import DataFrame

from reeltally.ingest.delivery import TITLE_FILES, ingest_delivery
from reeltally.plans.build import store_enriched, store_summary
from reeltally.reports.dashboard import get_most_voted, get_top_rated
from reeltally.retries import retry_once
from reeltally.storage.lock import exclusive_run
from reeltally.storage.warehouse import Warehouse

TOP_RATED_TABLE = "top_rated_titles"
MOST_VOTED_TABLE = "most_voted_titles"

_log = logging.getLogger(__name__)


def refresh_dashboard(
    raw_dir: str, warehouse: Warehouse, title_files: str = TITLE_FILES
) -> DataFrame:
    """Ingest, enrich and summarize a delivery, write both rankings and return the stored summary.

    Each stage reads the previous stage's stored output. If a stage fails twice, its error aborts
    the run, and its table and all downstream tables keep their previous contents. A lock prevents
    concurrent runs on the same warehouse.
    """
    with exclusive_run(warehouse.spark, warehouse.root):
        _log.info("loading %s into %s", raw_dir, warehouse.root)
        delivery = ingest_delivery(raw_dir, warehouse, title_files)
        _log.info("joining ratings and titles")
        retry_once("the join", lambda: store_enriched(*delivery, warehouse))
        _log.info("building the summary and the top lists")
        summary = retry_once("the summary", lambda: store_summary(warehouse))
        retry_once(
            TOP_RATED_TABLE,
            lambda: warehouse.replace(TOP_RATED_TABLE, get_top_rated(summary)),
        )
        retry_once(
            MOST_VOTED_TABLE,
            lambda: warehouse.replace(MOST_VOTED_TABLE, get_most_voted(summary)),
        )
    return summary
