import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from patchmine.llm.joins import skew_aware_join
from tests.helpers import create_df, rows, settings


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_regular_join(spark, no_broadcasts, how):
    members = create_df(
        spark,
        "key long, id long",
        [*((n % 4, n) for n in range(40)), (1, 1), (None, 50), (7, None)],
    )
    group_rows = [
        (0, 10, "a"),
        (0, 4, "b"),
        (1, 11, "c"),
        (2, None, "d"),
        (None, 5, "e"),
        (9, 0, "f"),
    ]
    groups = create_df(spark, "key long, size long, name string", group_rows)
    assert rows(
        skew_aware_join(members, groups, len(group_rows), "key", "size", how)
    ) == rows(members.join(groups, "key", how))
    assert skew_aware_join(members, groups.limit(0), 0, "key", "size", how).count() == (
        43 if how == "left" else 0
    )


def test_hot_key_is_spread_evenly_across_partitions(spark, no_broadcasts):
    members = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false"},
    ):
        joined = skew_aware_join(
            members, members.groupBy("key").count(), 20_001, "key", "count"
        )
        partition_sizes = [
            count for _, count in rows(joined.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1.2 * 30_000 / 20
