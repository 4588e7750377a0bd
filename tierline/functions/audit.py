"""Audit stamps: the run time of a load and its text ingestion date.

A run is stamped with one instant, fixed on the driver before any action, so
that every action of the run (preview, write, re-read) sees the same value.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Session setting that fixes the run time of the packaged jobs when no explicit
# run time is passed, written as 'yyyy-MM-dd HH:mm:ss' in the session time zone.
RUN_TIME_CONF = "tierline.runTime"
# Environment variable with the same meaning, for jobs whose session is made elsewhere.
RUN_TIME_VARIABLE = "TIERLINE_RUN_TIME"
# Pattern of the text ingestion date stamped on bronze rows.
INGESTION_DATE_PATTERN = "dd-MM-yyyy"


def resolve_run_time(spark: SparkSession | None = None, as_of: str | datetime | None = None) -> str:
    """Return the run time as 'yyyy-MM-dd HH:mm:ss[.ffffff]' text.

    Order of precedence: the ``as_of`` argument, the session setting
    ``tierline.runTime``, the environment variable ``TIERLINE_RUN_TIME``, then
    the clock. A job calls this once, so all its layers carry the same stamp.
    """
    if as_of is None and spark is not None:
        as_of = spark.conf.get(RUN_TIME_CONF, None)
    if as_of is None:
        as_of = os.environ.get(RUN_TIME_VARIABLE) or current_run_time()
    if isinstance(as_of, datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(as_of)


def current_run_time() -> str:
    """The driver's clock now, for callers who want a live stamp fixed once per run."""
    return datetime.now().strftime("%Y-%m-%d %H:%M:%S.%f")


def run_timestamp(as_of: str) -> Column:
    """The run time as a ``timestamp`` literal, read in the session time zone."""
    return F.lit(as_of).cast("timestamp")


def ingestion_date_text(as_of: str, pattern: str = INGESTION_DATE_PATTERN) -> Column:
    """The calendar date of the run time as text, by default 'dd-MM-yyyy'."""
    return F.date_format(F.lit(as_of).cast("timestamp_ntz"), pattern)
