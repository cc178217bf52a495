"""Consumer positions: effective commits, out-of-order commits, lag and archive drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators.ranges import count_in_long_ranges
from trackflow.operators.sequence import with_running_max_before
from trackflow.sources.tables import read_commits, read_legacy_archive, read_message_log

STREAM_GROUP = "connected-devices"

# Effective committed position per group and partition (DuckDB SQL).
COMMITTED_POSITIONS_SQL = """
SELECT group_id, topic, "partition", max(committed_offset) AS committed_offset,
       max(commit_time) AS last_commit_time
FROM consumer_commits GROUP BY ALL
"""

# Commits that would have moved a position backwards (DuckDB SQL).
COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, commit_time FROM consumer_commits),
m AS (
  SELECT *, max(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                        ORDER BY commit_time, committed_offset
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
  FROM c
)
SELECT group_id, topic, "partition", commit_time, committed_offset, previous_max
FROM m WHERE committed_offset < previous_max
"""

# Lag of every consumer group behind the end of each partition (DuckDB SQL).
CONSUMER_LAG_SQL = """
WITH pos AS (
  SELECT group_id, topic, "partition", max(committed_offset) AS committed
  FROM consumer_commits GROUP BY ALL
), bounds AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS log_end
  FROM message_log GROUP BY ALL
), cand AS (
  SELECT g.group_id, b.topic, b."partition", COALESCE(p.committed, b.first_offset) AS position, b.log_end
  FROM (SELECT DISTINCT group_id, topic FROM consumer_commits) g
  JOIN bounds b ON b.topic = g.topic
  LEFT JOIN pos p ON p.group_id = g.group_id AND p.topic = b.topic AND p."partition" = b."partition"
)
SELECT c.group_id, c.topic, c."partition", c.position, c.log_end, c.log_end - c.position AS lag_offsets,
       (SELECT count(*) FROM message_log m
        WHERE m.topic = c.topic AND m."partition" = c."partition" AND m."offset" >= c.position) AS lag_records
FROM cand c
"""

# How far the archive ran ahead of the stream job's commits (DuckDB SQL).
COMMIT_ARCHIVE_DRIFT_SQL = """
WITH a AS (
  SELECT topic, CAST(kafkaPartition AS INTEGER) AS "partition", max(CAST(untilOffset AS BIGINT)) AS archive_end
  FROM legacy_archive GROUP BY ALL
), c AS (
  SELECT topic, "partition", max(committed_offset) AS committed
  FROM consumer_commits WHERE group_id = 'connected-devices' GROUP BY ALL
), j AS (
  SELECT COALESCE(a.topic, c.topic) AS topic, COALESCE(a."partition", c."partition") AS "partition",
         a.archive_end, c.committed, a.archive_end - c.committed AS drift
  FROM a FULL OUTER JOIN c ON a.topic = c.topic AND a."partition" = c."partition"
)
SELECT j.*, CASE WHEN drift > 0 THEN
  (SELECT count(*) FROM message_log m WHERE m.topic = j.topic AND m."partition" = j."partition"
     AND m."offset" >= j.committed AND m."offset" < j.archive_end) ELSE 0 END AS records
FROM j
"""


def committed_positions_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's effective position per partition: the largest offset it committed.

    A commit that completes late with a smaller offset never moves the
    position back; repeats change nothing.
    """
    return committed_positions(read_commits(spark, data_dir))


def committed_positions(commits: DataFrame) -> DataFrame:
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max("committed_offset").alias("committed_offset"),
        F.max("commit_time").alias("last_commit_time"),
    )


def commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits with a smaller offset than an earlier commit of the same group and partition."""
    commits = read_commits(spark, data_dir).dropDuplicates(
        ["group_id", "topic", "partition", "committed_offset", "commit_time"]
    )
    keys = ["group_id", "topic", "partition"]
    seq = with_running_max_before(
        commits,
        keys,
        ["commit_time", "committed_offset"],
        "committed_offset",
        F.floor(F.unix_seconds("commit_time") / F.lit(3600)),
        "previous_max",
    )
    return seq.filter(F.col("committed_offset") < F.col("previous_max")).select(
        *keys, "commit_time", "committed_offset", "previous_max"
    )


def _log_bounds(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("log_end")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group is behind the end of every partition of the topics it reads.

    Partitions of a topic the group committed on, but without a commit of
    their own, start at their earliest offset.
    """
    log = read_message_log(spark, data_dir).select("topic", "partition", "offset")
    commits = read_commits(spark, data_dir)
    positions = committed_positions(commits).select(
        "group_id", "topic", "partition", F.col("committed_offset").alias("committed")
    )
    group_topics = commits.select("group_id", "topic").distinct()
    candidates = (
        group_topics.join(_log_bounds(log), "topic")
        .join(positions, ["group_id", "topic", "partition"], "left")
        .select(
            "group_id", "topic", "partition",
            F.coalesce("committed", "first_offset").alias("position"), "log_end",
        )
    )
    lagging = count_in_long_ranges(
        log, candidates, ["topic", "partition"], "offset", "position", "log_end", "lag_records"
    )
    return lagging.select(
        "group_id", "topic", "partition", "position", "log_end",
        (F.col("log_end") - F.col("position")).alias("lag_offsets"), "lag_records",
    )


def commit_archive_drift(spark: SparkSession, data_dir: str, group_id: str = STREAM_GROUP) -> DataFrame:
    """Per partition: the archive's end, the stream job's committed position and the records between.

    Those records were archived but never committed, so a restart from the
    commits archives them again.
    """
    archive_end = read_legacy_archive(spark, data_dir).groupBy(
        "topic", F.col("kafkaPartition").try_cast("int").alias("partition")
    ).agg(F.max(F.col("untilOffset").try_cast("long")).alias("archive_end"))
    committed = (
        read_commits(spark, data_dir)
        .filter(F.col("group_id") == group_id)
        .groupBy("topic", "partition")
        .agg(F.max("committed_offset").alias("committed"))
    )
    joined = archive_end.join(committed, ["topic", "partition"], "full_outer").withColumn(
        "drift", F.col("archive_end") - F.col("committed")
    )
    log = read_message_log(spark, data_dir).select("topic", "partition", "offset")
    ahead = joined.filter(F.col("drift") > 0)
    counted = count_in_long_ranges(
        log, ahead, ["topic", "partition"], "offset", "committed", "archive_end"
    ).select("topic", "partition", "records")
    return joined.join(counted, ["topic", "partition"], "left").select(
        "topic", "partition", "archive_end", "committed", "drift",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )
