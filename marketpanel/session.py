"""Where jobs keep their tables and checkpoints.

Every location is resolved from the session's own configuration, so the same
code writes to shared storage on a cluster and to a scratch folder in tests:

* ``spark.marketpanel.warehouse`` names the root of the layered tables; when it
  is unset the root is ``<spark.sql.warehouse.dir>/marketpanel``.
* ``spark.checkpoint.dir`` names the shared folder for checkpoints; when it is
  unset, checkpoints go to ``<warehouse root>/_checkpoints``.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.marketpanel.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of all layered tables for this session."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketpanel"
    return root.rstrip("/")


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Warehouse folder for the tables derived from one folder of source tables.

    Each source folder gets its own namespace so that jobs over different
    inputs never overwrite each other's layers, while reruns over the same input
    land on the same tables.
    """
    norm = data_dir.rstrip("/")
    label = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{warehouse_root(spark)}/{label}-{digest}"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder: the cluster's setting, else one in the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return warehouse_root(spark) + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a directory already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root
