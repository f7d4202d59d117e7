"""Distribute numbered groups of bounded size evenly across tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.group import GroupedData

from tillbook.session import get_shuffle_partitions

_TASKS_PER_PARTITION = 4


def task_count(spark: SparkSession, num_groups: int) -> int:
    """Return the task count: one per group, capped at a multiple of the shuffle partition count."""
    return max(1, min(num_groups, _TASKS_PER_PARTITION * get_shuffle_partitions(spark)))


def group_round_robin(df: DataFrame, group_id_col: str, num_groups: int) -> GroupedData:
    """Group `df` by the zero-based `group_id_col`, assigning groups to tasks round-robin.

    Hash partitioning would give some tasks several groups and others none, and Spark would
    coalesce partitions that are small in bytes but expensive to process.
    """
    return df.repartitionById(
        task_count(df.sparkSession, num_groups), group_id_col
    ).groupBy(group_id_col)
