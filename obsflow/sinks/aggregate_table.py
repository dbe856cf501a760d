"""The aggregate table: a log of window revisions stored as Parquet.

Each micro-batch adds one row per window it revised, tagged with its batch id.
Two write modes:

* ``append_batch``: append as the live job does; a re-run batch appends again
  (at-least-once), and readers use the current view to collapse revisions.
* ``replace_batch``: the table is partitioned by ``batch_id`` and a batch
  overwrites only its own partition (dynamic partition overwrite), so
  re-running a batch after a crash replaces its rows.  Batch ids restart with
  a new checkpoint, so each checkpoint needs its own table folder.

Rows of many batches that are written at once share the partition without a
batch id, and keep their own id in a column of its files.  A folder per batch
would make such a write as slow as there are batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow import schemas

#: Column of the batch ids in the shared partition, and that partition's folder.
SHARED_ID, SHARED_FOLDER = "shared_batch_id", "batch_id=__HIVE_DEFAULT_PARTITION__"


def create_if_absent(spark: SparkSession, path: str) -> None:
    """Create an empty table at ``path`` unless one exists; existing rows stay."""
    spark.createDataFrame([], schemas.AGGREGATE).write.mode("ignore").partitionBy("batch_id").parquet(path)


def _shaped(df: DataFrame, batch_id: int | None) -> DataFrame:
    if batch_id is not None:
        df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.AGGREGATE.fields])


def _one_file(batch: DataFrame) -> DataFrame:
    """Gather a micro-batch's rows, one per window it touched, for one file."""
    return batch.repartition("batch_id")


def _shared(df: DataFrame) -> DataFrame:
    """Rows of any number of batches, laid out for the shared partition."""
    return _shaped(df, None).withColumns({SHARED_ID: F.col("batch_id"), "batch_id": F.lit(None).cast("long")})


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows already shaped like the table (with ``batch_id``)."""
    _shared(df).write.mode("append").partitionBy("batch_id").parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch's window revisions under its batch id."""
    _one_file(_shaped(df, batch_id)).write.mode("append").partitionBy("batch_id").parquet(path)


def replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's revisions, replacing an earlier write of it.

    If the shared partition holds rows of the batch, it is written anew
    without them.
    """
    rows = _one_file(_shaped(df, batch_id))
    spark = df.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{SHARED_FOLDER}")
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        shared = read(spark, place.toString())
        if not shared.filter(F.col("batch_id") == batch_id).isEmpty():
            others = shared.filter(~F.col("batch_id").eqNullSafe(F.lit(batch_id)))
            rows = rows.withColumn(SHARED_ID, F.lit(None).cast("long")).unionByName(_shared(others))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with its columns in table order."""
    stored = T.StructType([*schemas.AGGREGATE.fields, T.StructField(SHARED_ID, T.LongType())])
    df = spark.read.schema(stored).parquet(path)
    df = df.withColumn("batch_id", F.coalesce("batch_id", SHARED_ID))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.AGGREGATE.fields])


def _versions(spark: SparkSession, root: str, holding: str = "") -> list[int]:
    """Numbers of the versions below ``root``, or of those that hold a certain file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*{holding}")
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place) or []
    return sorted(int(str(f.getPath()).split("/version=")[-1].split("/")[0]) for f in found)


def write_version(df: DataFrame, root: str) -> str:
    """Store a whole table as the next version below ``root``; returns its folder.

    Readers of ``current_version`` see the version before until this one is
    complete, as Spark marks it last.  Other versions, also unfinished ones of
    a run that failed, are left in place.
    """
    path = f"{root}/version={max(_versions(df.sparkSession, root), default=-1) + 1}"
    _shared(df).write.partitionBy("batch_id").parquet(path)
    return path


def current_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version below ``root``."""
    return read(spark, f"{root}/version={_versions(spark, root, '/_SUCCESS')[-1]}")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                with_batch_id: bool = False) -> None:
    """Append window revisions to a database table over JDBC.

    By default only the nine summary columns are written, the shape of a
    keyless SQL table; each micro-batch's rows are inserted by the tasks
    (at-least-once: a re-run batch inserts again).
    """
    cols = [f.name for f in schemas.AGGREGATE.fields if with_batch_id or f.name != "batch_id"]
    df.select(*cols).write.jdbc(url, table, mode="append", properties=properties or {})


def create_jdbc_if_absent(spark: SparkSession, url: str, table: str,
                          properties: dict[str, str] | None = None) -> None:
    """Create the database table from an empty frame unless it exists."""
    empty = spark.createDataFrame([], schemas.AGGREGATE).drop("batch_id")
    empty.write.jdbc(url, table, mode="ignore", properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the database table, keeping zone-less window times zone-less."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.jdbc(url, table, properties=props)
