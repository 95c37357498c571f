"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every logkiln job relies on. The time zone matters only for how Spark
# shows TIMESTAMP values; no computation here depends on it.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpointed intermediates go when nothing refers to them any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "logkiln", **conf: str) -> SparkSession:
    """Create (or reuse) a session with logkiln's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir`` when the cluster names one. Only
    when it is unset in a local session, as in tests, does logkiln choose its own,
    under a fresh temporary folder, and register it as the checkpoint folder. On a
    cluster a temporary folder would be a different one on each machine, so there the
    setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    chosen = tempfile.mkdtemp(prefix="logkiln-")
    sc.setCheckpointDir(chosen)
    return chosen


def job_dir(spark: SparkSession, job: str, source: str, fresh: bool = False) -> str:
    """A stable folder for ``job`` over ``source`` inside the shared folder.

    The folder name carries a digest of the input location, so reruns over the same
    input land in the same place (and replace it), while other inputs do not
    collide. ``fresh=True`` adds a unique suffix for one-off runs such as a stream
    drained from scratch.
    """
    # a location with a scheme, such as s3a://, does not depend on the working directory
    place = source if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source) else os.path.abspath(source)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    path = f"{shared_dir(spark)}/logkiln/{job}/{digest}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def checkpointed(df):
    """Compute ``df`` once and keep it in the shared folder, for jobs that read it several times.

    The data survives the loss of an executor, and Spark removes it once nothing refers
    to it any more.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def hadoop_path(spark: SparkSession, path: str):
    """``(Path, FileSystem)`` of ``path`` through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version(base: str) -> str:
    """A new version folder under ``base``; names sort in the order they were made.

    Outputs that a rerun replaces are written as versions: a run writes its own new
    folder and the newest complete one is current. Nothing of an earlier run is
    deleted or overwritten, and readers of an older version are never disturbed.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, base: str, prefix: str = "v-") -> list[str]:
    """All complete (committed, with ``_SUCCESS``) version folders under ``base``, oldest first."""
    hpath, fs = hadoop_path(spark, base)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    done = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(name)
    return [f"{base.rstrip('/')}/{name}" for name in sorted(done)]


def current_version(spark: SparkSession, base: str, prefix: str = "v-") -> str | None:
    """The newest complete version folder under ``base``."""
    return max(complete_versions(spark, base, prefix), default=None)
