"""The link change feed as Structured Streaming queries.

The feed is a folder of Parquet files (or one file) of edits
``change_id, changed_at, received_at, action, src, dst``, arriving in
``received_at`` order. Every query here runs with ``trigger(availableNow)``:
it processes what has arrived, keeps its state (deduplication, per-link state,
open windows) in a checkpoint folder, and on the next run continues exactly
where it stopped, so edits are neither repeated nor lost across restarts.

The feed itself is read once, by deduplication; the other stages stream from the
table of edits that it writes. State lies in RocksDB, on the executors' disks, so the
ids seen so far need not fit in their memory.

Stages:
  dedup      one row per change_id; redeliveries days later are still dropped
             (the seen-id state is kept without expiry)
  validate   action trimmed of spaces and lower-cased; 'add' and 'remove'
             pass, anything else is written once to a quarantine table
  late       edits delivered an hour or more after they happened
  hourly     add/remove counts per UTC hour of on-time edits, each window
             written once the watermark has passed it
  link state per (src, dst) the deciding edit (latest changed_at, then the
             greatest change_id): every micro-batch adds one row per link it
             touches, and these rows are merged when read, and stored merged
             from time to time
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
    ]
)
COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]
VALID_ACTIONS = ("add", "remove")
LATE_AFTER = "INTERVAL 1 HOUR"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Link updates of more micro-batches than this are merged into one stored table.
MERGE_AFTER_BATCHES = 32


# --------------------------------------------------------------------- source


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 64) -> DataFrame:
    """The feed as a stream. ``path`` is a folder of Parquet files, or one file
    (streamed through its folder with a file-name filter)."""
    reader = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_edits(spark: SparkSession, edits_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The deduplicated edits that :func:`dedup_stream` stores, as a stream."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(edits_path)


# ----------------------------------------------------------------- transforms


def dedup(feed: DataFrame) -> DataFrame:
    """One row per change_id: copies of an edit are identical, the first kept."""
    return feed.dropDuplicates(["change_id"])


def normalised_action(action: str = "action"):
    """The action with surrounding spaces removed, lower-cased."""
    return F.lower(F.trim(F.col(action)))


def is_valid():
    return F.coalesce(normalised_action().isin(*VALID_ACTIONS), F.lit(False))


def normalise(edits: DataFrame) -> DataFrame:
    return edits.withColumn("action", normalised_action())


def is_late():
    """Delivered one hour or more after it happened."""
    return F.col("received_at") >= F.col("changed_at") + F.expr(LATE_AFTER)


def delay_seconds():
    micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return (micros / F.lit(1_000_000.0)).alias("delay_seconds")


# -------------------------------------------------------------------- running


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def _append_table(stream: DataFrame, out: str, checkpoint: str) -> None:
    _run(stream.sparkSession, stream.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def _batch_dir(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch={batch_id:09d}")


def _read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Union of the per-batch folders written by an idempotent batch writer."""
    try:
        df = spark.read.schema(schema).option("basePath", root).parquet(
            posixpath.join(root, "batch=*")
        )
    except Exception as exc:  # no batch yet: the feed was empty
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())


def dedup_stream(spark: SparkSession, feed_path: str, out: str, checkpoint: str) -> DataFrame:
    """Run deduplication; ``out`` receives one row per edit, as delivered."""
    _append_table(dedup(read_feed(spark, feed_path)), out, checkpoint)
    return spark.read.schema(CHANGE_SCHEMA).parquet(out)


def validate_stream(
    spark: SparkSession, edits_path: str, out: str, quarantine: str, checkpoint: str
) -> tuple[DataFrame, DataFrame]:
    """Run validation: valid edits (normalised) to ``out``, the others unchanged
    to ``quarantine``. Each micro-batch overwrites its own folders, so a batch
    replayed after a failure replaces its first attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        normalise(batch.where(is_valid())).write.mode("overwrite").parquet(
            _batch_dir(out, batch_id)
        )
        batch.where(~is_valid()).write.mode("overwrite").parquet(_batch_dir(quarantine, batch_id))
        batch.unpersist()

    _run(spark, read_edits(spark, edits_path, 512).writeStream.foreachBatch(write), checkpoint)
    return (
        _read_batches(spark, out, CHANGE_SCHEMA),
        _read_batches(spark, quarantine, CHANGE_SCHEMA),
    )


LATE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("delay_seconds", T.DoubleType()),
    ]
)


def late_stream(spark: SparkSession, edits_path: str, out: str, checkpoint: str) -> DataFrame:
    """Write deduplicated edits delivered an hour or more late to ``out``."""
    late = read_edits(spark, edits_path, 512).where(is_late())
    _append_table(late.select("change_id", "changed_at", "received_at", delay_seconds()), out, checkpoint)
    return spark.read.schema(LATE_SCHEMA).parquet(out)


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_add", T.LongType()),
        T.StructField("n_remove", T.LongType()),
    ]
)


def hourly_stream(spark: SparkSession, edits_path: str, out: str, checkpoint: str) -> DataFrame:
    """Add/remove counts per UTC hour of on-time valid edits.

    Late edits never enter, so on-time edits are never behind the one-hour
    watermark (the feed arrives in received_at order). A stored file of edits spans
    its whole micro-batch, so all new files are taken together: between two of them the
    watermark would pass edits still to come. Closed windows are
    appended to ``out`` once; the returned table adds the windows still open
    at the end of the available data, read from the query's state.
    """
    edits = normalise(read_edits(spark, edits_path).where(is_valid() & ~is_late()))
    hourly = (
        edits.withWatermark("changed_at", "1 hour")
        .groupBy(F.window("changed_at", "1 hour"))
        .agg(
            F.count(F.when(F.col("action") == "add", 1)).alias("n_add"),
            F.count(F.when(F.col("action") == "remove", 1)).alias("n_remove"),
        )
        .select(F.col("window.start").alias("window_start"), "n_add", "n_remove")
    )
    _append_table(hourly, out, checkpoint)
    closed = spark.read.schema(HOURLY_SCHEMA).parquet(out)
    return closed.unionByName(_open_windows(spark, checkpoint))


def _open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows the aggregation still holds in its state store."""
    operators = spark.read.format("state-metadata").load(checkpoint).collect()
    for op in operators:
        state = spark.read.format("statestore").option("operatorId", op["operatorId"]).load(
            checkpoint
        )
        key_fields = state.schema["key"].dataType.fieldNames()
        if "window" in key_fields:
            return state.select(
                F.col("key.window.start").alias("window_start"),
                F.col("value").cast("struct<n_add:bigint,n_remove:bigint>").alias("v"),
            ).select("window_start", "v.n_add", "v.n_remove")
    return spark.createDataFrame([], HOURLY_SCHEMA)


LINK_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("n_edits", T.LongType()),
    ]
)


def finished(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the completely written folders ``<prefix>=<number>`` below ``root``."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(posixpath.join(root, f"{prefix}=*", "_SUCCESS"))
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(int(f.getPath().getParent().getName().split("=", 1)[1]) for f in found or [])


def _merge_updates(updates: DataFrame) -> DataFrame:
    """One update per link: the deciding edit of all of them and the sum of their edits."""
    merged = updates.groupBy("src", "dst").agg(
        F.max(F.struct("changed_at", "change_id", "action")).alias("last"),
        F.sum("n_edits").alias("n_edits"),
    )
    return merged.select("src", "dst", "last.*", "n_edits")


def link_state_stream(
    spark: SparkSession,
    edits_path: str,
    state_root: str,
    checkpoint: str,
    merge_after: int = MERGE_AFTER_BATCHES,
) -> DataFrame:
    """Maintain the per-link state from the valid edits.

    Each micro-batch writes one update per link it touches to its own folder, which a
    replay overwrites. The state is all updates merged. Once more than ``merge_after``
    folders have come since the last merged table, a new one is stored, named for the last
    batch it holds; later runs read that table and the folders after it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("src", "dst", "changed_at", "change_id", "action", F.lit(1).alias("n_edits"))
        _merge_updates(updates).write.mode("overwrite").parquet(_batch_dir(state_root, batch_id))

    edits = normalise(read_edits(spark, edits_path, 512).where(is_valid()))
    _run(spark, edits.writeStream.foreachBatch(write), checkpoint)

    merged_up_to = max(finished(spark, state_root, "merged"), default=-1)
    batches = [b for b in finished(spark, state_root, "batch") if b > merged_up_to]
    paths = [_batch_dir(state_root, b) for b in batches]
    if merged_up_to >= 0:
        paths.append(posixpath.join(state_root, f"merged={merged_up_to:09d}"))
    updates = (
        spark.read.schema(LINK_UPDATE_SCHEMA).parquet(*paths)
        if paths
        else spark.createDataFrame([], LINK_UPDATE_SCHEMA)
    )
    state = _merge_updates(updates)
    if len(batches) > merge_after:
        path = posixpath.join(state_root, f"merged={batches[-1]:09d}")
        state.write.mode("overwrite").parquet(path)
        state = spark.read.schema(LINK_UPDATE_SCHEMA).parquet(path)
    return state.select(
        "src",
        "dst",
        (F.col("action") == "add").alias("present"),
        F.col("changed_at").alias("last_changed_at"),
        F.col("change_id").alias("last_change_id"),
        "n_edits",
    )
