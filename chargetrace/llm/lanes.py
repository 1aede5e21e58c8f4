"""A salted join that attaches a group's row to each member without shuffling the whole group to one partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.llm.batches import temp_column_name
from chargetrace.operators.skew import skew_join, get_parallelism


def salted_join(
    members_df: DataFrame,
    groups_df: DataFrame,
    key: str,
    salt: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``members_df``, which is read twice, to ``groups_df``, which has one row per ``key``.

    Members are hashed by ``salt`` into one bucket per task, and a group's row is replicated only to buckets that
    contain its members. Large groups are spread evenly across tasks, while a group of two needs at most two replicas.
    """
    bucket_col = temp_column_name()
    salted_df = members_df.withColumn(
        bucket_col,
        F.pmod(F.hash(salt), F.lit(get_parallelism(members_df.sparkSession))),
    )
    replicated_df = salted_df.select(key, bucket_col).distinct().join(groups_df, key)
    return skew_join(salted_df, replicated_df, [key, bucket_col], how).drop(bucket_col)
