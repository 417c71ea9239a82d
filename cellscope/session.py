"""Session helpers: where jobs write their tables, and a session builder for local use."""

from __future__ import annotations

import os
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

WORK_SUBDIR = "cellscope"

# Applications whose context already has the package zip registered.
_SHIPPED: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    ``spark.checkpoint.dir`` names it and must be set on a cluster; on one machine the warehouse
    folder takes its place when it is unset. The checkpoint directory of the context is
    set to the same place when it is not set yet, so ``DataFrame.checkpoint`` works.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        base = spark.conf.get("spark.sql.warehouse.dir")
        base = base.rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{WORK_SUBDIR}/{job}/{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make the ``cellscope`` package importable in the Python workers, once per application.

    Tasks that run Python (Arrow UDFs, ``mapInArrow``, ``applyInPandas``) unpickle their
    functions by module name, so the workers need the package on their path. When the shared
    folder is a file-system path, a zip of the package is written there and registered with
    ``addPyFile``, as ``--py-files`` would do at submit time. On object stores the package is
    expected to be shipped at submit time (``--py-files``) or installed on the executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    package = Path(__file__).resolve().parent
    if not package.is_dir():
        # Imported from an archive: the package was shipped at submit time already.
        return
    base = shared_dir(spark)
    if "://" in base and not base.startswith("file:"):
        return
    local = base.removeprefix("file://").removeprefix("file:")
    folder = Path(local) / WORK_SUBDIR / "_library" / uuid.uuid4().hex[:12]
    folder.mkdir(parents=True, exist_ok=True)
    target = folder / "cellscope.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*.py")):
            zf.write(path, Path("cellscope") / path.relative_to(package))
    sc.addPyFile(str(target))


def local_session(app: str = "cellscope", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, Arrow, no UI).

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the folder jobs write their tables to.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("CELLSCOPE_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
