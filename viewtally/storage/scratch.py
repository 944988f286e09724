"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewtally.storage.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="viewtally-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    folder = Location.resolve(spark, checkpoint_dir)
    if not f"{current_dir}/".startswith(f"{folder}/"):
        sc.setCheckpointDir(folder.uri)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty folder for files that back a result and must outlive the call."""
    return (get_checkpoint_folder(spark) / f"{prefix}-{uuid4().hex}").make_folder()
