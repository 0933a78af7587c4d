"""Job-wide constants and session-derived locations.

Output tables, snapshots and stream state live under one shared folder so
that every executor can reach them and a lost executor's work can be redone.
The folder is read from the session:

* ``spark.seedstack.output.dir`` when the deployment names one, else
* ``<spark.checkpoint.dir>/seedstack``.

Only a ``local[...]`` session without either setting gets a fresh private
folder; a cluster session without them is a configuration error, because a
machine-local folder would not be visible to the other nodes.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Default as-of times of the refresh and update jobs.
MARKET_AS_OF = _dt.datetime(2026, 6, 30, 23, 59, 59)
CALENDAR_AS_OF = _dt.date(2026, 7, 1)
SOURCE_UPDATE_AS_OF = _dt.date(2026, 7, 15)

# Seed of the repeatable investor draw and of the train/test split.
DEFAULT_SEED = 42

# Lineage tags written into source_system, one per source.
SOURCE_STARTUPS = "OLTP1_Startups"
SOURCE_INVESTORS = "OLTP2_Investors"
SOURCE_ACCELERATORS = "CSV_Accelerators"
SOURCE_ECONOMIC = "CSV_EconomicData"
SOURCE_COMPETITORS = "CSV_Competitors"
SOURCE_MARKET = "API_YahooFinance"

OUTPUT_DIR_CONF = "spark.seedstack.output.dir"

# Version of the stored layout (tables, stream state, trained scores).  A
# change of any stored schema or state bumps it, so a new release never
# resumes from state an older one wrote.
STORAGE_LAYOUT = "layout-4"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The SparkContext checkpoint directory is set from it when unset.  A local
    session without the setting gets a private temporary folder; a cluster
    session without it raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="seedstack-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for the warehouse, snapshots, reports and stream state."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_root(spark) + "/seedstack"
        spark.conf.set(OUTPUT_DIR_CONF, root)
    return f"{root.rstrip('/')}/{STORAGE_LAYOUT}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the output root for one run of ``job``."""
    return f"{output_root(spark)}/runs/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The persistent folder of ``job`` (warehouse tables, stream state)."""
    return f"{output_root(spark)}/{job}"
