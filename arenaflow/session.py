"""Session helpers: shared storage locations and the settings every job relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC for every date derived from an instant, adaptive execution for
# skewed keys and runtime join choice. Parsing a page costs far more than its size suggests, so even small
# shuffles are spread over all cores instead of being merged into partitions of a megabyte.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on (idempotent)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch space (lineage cuts, exported bundles, stream checkpoints) write below
    this folder, never to a machine-local temporary directory. The setting must be present.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster, so its own disk is the shared folder.
        import tempfile

        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(f"{root}/lineage")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return str(root).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared root (``spark.checkpoint.dir``) if not yet set."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = f"{shared_root(spark)}/arenaflow/lineage"
    sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/arenaflow/{purpose}/{uuid.uuid4().hex}"


def new_run_id() -> str:
    return uuid.uuid4().hex


_SHIPPED: set[tuple[str, str]] = set()


def _package_zip() -> tuple[bytes, str]:
    """The ``arenaflow`` package as zip bytes, with a content hash."""
    import hashlib
    import io
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    digest = hashlib.sha256()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(pkg_dir):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if not name.endswith(".py"):
                    continue
                full = os.path.join(folder, name)
                arc = os.path.relpath(full, parent)
                with open(full, "rb") as fh:
                    data = fh.read()
                digest.update(arc.encode() + data)
                zf.writestr(arc, data)
    return buf.getvalue(), digest.hexdigest()[:16]


def ship_package(spark: SparkSession) -> None:
    """Make ``arenaflow`` importable in Python workers (once per application and code version).

    The package is zipped, written below the shared root and added with ``addPyFile``, so executors
    on any machine receive the same code the driver runs.
    """
    sc = spark.sparkContext
    # Once per application: a running application cannot swap the code its workers import.
    if any(app == sc.applicationId for app, _ in _SHIPPED):
        return
    data, version = _package_zip()
    key = (sc.applicationId, version)
    path = f"{shared_root(spark)}/arenaflow/pyfiles/{version}/arenaflow.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        stream = fs.create(hpath, True)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()
    sc.addPyFile(path)
    _SHIPPED.add(key)
