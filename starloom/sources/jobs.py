"""Ingestion jobs over a folder of tables. They replay its recorded ``feed_responses``, so they run offline."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schema import FEED_FIELDS, FEED_RESPONSES
from starloom.sources.documents import BAD_PAYLOAD
from starloom.sources.feed import ingest_feed, parse_response_id, replay
from starloom.sources.landing import read_checked_batches
from starloom.sources.tables import read_table
from starloom.storage import new_output_path

log = logging.getLogger(__name__)


def ingest_http_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Classify feed responses as valid, empty, malformed or failed, and write the valid ones to a landing folder."""
    return ingest_feed(
        read_table(spark, folder, FEED_RESPONSES),
        new_output_path(spark, "landing"),
        replay,
    )


def ingest_json_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid feed responses to a landing folder as JSON files and read their records."""
    landing_folder = new_output_path(spark, "landing")
    report_df = ingest_feed(
        read_table(spark, folder, FEED_RESPONSES), landing_folder, replay
    )
    if rejected_count := report_df.filter(F.col("outcome") == BAD_PAYLOAD).count():
        log.warning("refused %d malformed documents", rejected_count)
    records_df = read_checked_batches(spark, landing_folder)
    return records_df.select(
        parse_response_id(F.col("file")).alias("response_id"), *FEED_FIELDS
    )
