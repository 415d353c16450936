"""Session settings the warehouse relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every computation assumes: instants are UTC and decimal overflow
# raises instead of silently turning into null.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# Settings that help at scale but do not change results.
TUNING_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the warehouse needs to an existing session."""
    for key, value in {**TUNING_SETTINGS, **REQUIRED_SETTINGS}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "emporium",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**TUNING_SETTINGS, **REQUIRED_SETTINGS}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``; the caller must set it when it is
    absent, so that no job ever falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint in the cluster's checkpoint folder.

    Later jobs read the written rows instead of recomputing the plan, and a
    lost executor cannot force recomputation past this point.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
