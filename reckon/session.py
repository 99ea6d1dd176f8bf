"""Session helpers: time zone pinning and the shared work folder.

Jobs that materialise intermediate tables write them below the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage, so a written table survives the loss of any executor and cuts the
lineage of long plans.  Each run writes into a fresh folder of its own and
never removes anything it did not create in the same run.

Tables that outlive a run have a name: :class:`PublishedTables` replaces them
as a whole, so readers always find exactly one current version.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Row, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    The operators compute dates and instants zone-independently, but results
    are displayed and collected in the session zone, so every entry point pins it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and materialised tables."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not value and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        # All tasks run in this process, so a folder on this machine is shared by all of them.
        value = tempfile.mkdtemp(prefix="reckon-run-")
        spark.conf.set(CHECKPOINT_CONF, value)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs that write tables"
        )
    return value.rstrip("/")


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    This cuts the lineage: later steps, and recovery after a lost executor,
    read the stored rows instead of recomputing them.  Unlike an RDD
    checkpoint it computes ``df`` once and stores it columnar and compressed.
    """
    return Workspace(df.sparkSession, "checkpoints").write(df, name)


class Workspace:
    """A fresh folder for one run of a job, below the shared folder.

    Tables written here may be replaced later in the same run (``overwrite``),
    because the run created them; nothing outside the folder is touched.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        base = (root or shared_dir(spark)).rstrip("/")
        self.root = f"{base}/reckon/{job}/{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by=(), fmt: str = "parquet") -> DataFrame:
        """Write ``df`` as table ``name`` (replacing this run's previous version) and read it back."""
        target = self.path(name)
        writer = df.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return self.spark.read.schema(df.schema).format(fmt).load(target).select(*df.columns)


class PublishedTables:
    """Named tables of a job, each run's version replacing the one before.

    A version is written in full to a folder of its own before one small entry
    in the table's log makes it current.  Readers look up the newest entry and
    read that folder, so they see the old or the new table, never parts of
    both, and a run that fails changes nothing.  Of versions published at the
    same moment, all readers agree on one.  Earlier versions stay for readers
    that still use them; ``superseded`` lists their folders for clean-up by age.
    """

    _ENTRY = "number long, version string"

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = f"{(root or shared_dir(spark)).rstrip('/')}/reckon/published/{job}"

    def _log(self, name: str) -> list[Row]:
        """Published versions, the current one last."""
        log = f"{self.root}/{name}/log"
        self.spark.createDataFrame([], self._ENTRY).write.mode("ignore").json(f"{log}/start")
        return sorted(self.spark.read.schema(self._ENTRY).json(f"{log}/*").collect())

    def _folder(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/versions/{version}"

    def write(self, df: DataFrame, name: str, partition_by=()) -> DataFrame:
        """Publish ``df`` as the current version of table ``name`` and read that version back."""
        version = uuid.uuid4().hex
        # Rows of one partition meet in few tasks, so that its folder gets few files.
        placed = df.hint("rebalance", *partition_by) if partition_by else df
        placed.write.partitionBy(*partition_by).parquet(self._folder(name, version))
        number = max((entry["number"] for entry in self._log(name)), default=0) + 1
        entry = self.spark.createDataFrame([(number, version)], self._ENTRY).coalesce(1)
        entry.write.json(f"{self.root}/{name}/log/{version}")
        return self.spark.read.schema(df.schema).parquet(self._folder(name, version)).select(*df.columns)

    def read(self, name: str) -> DataFrame:
        """The current version of table ``name``."""
        published = self._log(name)
        if not published:
            raise LookupError(f"no version of {name} has been published below {self.root}")
        return self.spark.read.parquet(self._folder(name, published[-1]["version"]))

    def superseded(self, name: str) -> list[str]:
        """Folders of the versions that newer ones have replaced, oldest first."""
        return [self._folder(name, entry["version"]) for entry in self._log(name)[:-1]]
