"""Session-level helpers: where jobs keep their intermediate tables.

Jobs write intermediate tables, checkpoints and saved models under the shared
folder that the cluster names in ``spark.checkpoint.dir``. The setting is read
from the session; the library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Looks at the SparkContext first (``setCheckpointDir``), then at the
    ``spark.checkpoint.dir`` setting. Raises when neither is set, because
    lineage cuts and job outputs need storage every executor can reach.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: claimrisk needs a shared folder for "
            "checkpoints and job outputs (set it on the cluster or with "
            "SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def registry_dir(spark: SparkSession) -> str:
    """The model registry that publishing and scoring jobs share.

    Named by the setting ``spark.claimrisk.registry.dir``; without it, a folder
    below the configured checkpoint folder, in which each session has its own
    sub-folder. So a model published in one session is found by the next.
    """
    return spark.conf.get("spark.claimrisk.registry.dir", None) or f"{checkpoint_root(spark).rsplit('/', 1)[0]}/claimrisk/registry"


def tables_dir_of_catalog(spark: SparkSession) -> str:
    """Where the files of the catalog tables lie that jobs replace by name.

    Named by the setting ``spark.claimrisk.tables.dir``; without it, a folder
    below this session's checkpoint folder.
    """
    return spark.conf.get("spark.claimrisk.tables.dir", None) or f"{checkpoint_root(spark)}/claimrisk/tables"


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder path for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/claimrisk/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``Dataset.checkpoint`` has a reliable folder to write to."""
    return checkpoint_root(spark)
