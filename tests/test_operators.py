import random
import statistics
from collections import Counter, defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, min_by, spark_partition_id, xxhash64

from aeromart.operators import joins, keys, merge, ordered, ranking
from aeromart.operators.sampling import sample_per_group
from tests.support import get_executed_plan, collect_sorted_rows, settings

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_deduplication_keeps_whole_rows_and_sorts_nulls_first(spark):
    rows = [(1, 2, None), (1, 2, "a"), (1, 3, "0"), (2, 9, "z"), (2, 9, "z")]
    df = spark.createDataFrame(rows, "k int, n int, s string")
    assert collect_sorted_rows(merge.first_per_key(df, ["k"])) == [
        (1, 2, None),
        (2, 9, "z"),
    ]
    assert collect_sorted_rows(merge.last_per_key(df, ["k"], ["s"])) == [
        (1, 2, "a"),
        (2, 9, "z"),
    ]


def test_upsert_overwrites_only_listed_columns_even_with_null(spark):
    ddl = "k int, value string, fixed string"
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "x"), (3, None, None), (4, "d", "x"), (6, None, None)],
        ddl,
    )
    source_df = spark.createDataFrame(
        [(1, None, "y"), (2, "B", "y"), (3, None, "y"), (5, "e", "y"), (6, "f", "y")],
        ddl,
    )
    changes = merge.get_changed_rows(target_df, source_df, ["k"], ["value"])
    assert collect_sorted_rows(changes) == [
        (1, None, "x", "updated"),
        (2, "B", "x", "updated"),
        (5, "e", "y", "inserted"),
        (6, "f", None, "updated"),
    ]
    merged = merge.replace_by_key(target_df, changes, ["k"])
    assert collect_sorted_rows(merged, "k", "value") == [
        (1, None),
        (2, "B"),
        (3, None),
        (4, "d"),
        (5, "e"),
        (6, "f"),
    ]


def test_get_changed_keys_detects_value_moved_to_null_column(spark):
    ddl = "k int, a string, b string"
    target_df = spark.createDataFrame(
        [(1, "x", None), (2, "x", None), (3, "x", ""), (4, "x", "y")], ddl
    )
    source_df = spark.createDataFrame(
        [(1, "x", None), (2, None, "x"), (3, "", "x"), (5, "x", "y")], ddl
    )
    assert collect_sorted_rows(merge.get_changed_keys(target_df, source_df, ["k"])) == [
        (2,),
        (3,),
        (5,),
    ]


def test_align_by_key_keeps_unmatched_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k int, l string")
    right = spark.createDataFrame([(2, -1), (3, -2)], "k int, r int")
    assert collect_sorted_rows(merge.align_by_key([left, right], ["k"])) == [
        (1, "a", None),
        (2, "b", -1),
        (3, None, -2),
    ]


def test_surrogate_keys_are_new_unique_and_independent_of_partitioning(spark):
    natural_keys = spark.range(20_000).selectExpr(
        "shiftleft(id % 200, 55) AS a", "shiftleft(id div 200, 32) AS b"
    )
    result = collect_sorted_rows(
        keys.with_surrogate_key(natural_keys, ["a", "b"], "key", above=500)
    )
    assert len({key for *_, key in result}) == 20_000
    assert min(key for *_, key in result) > 500
    assert result == collect_sorted_rows(
        keys.with_surrogate_key(
            natural_keys.repartition(3), ["a", "b"], "key", above=500
        )
    )


def test_split_orphans_flags_every_foreign_key_violation(spark):
    df = spark.createDataFrame([(0, 0), (0, 5), (5, 5), (None, 0)], "a long, b long")
    foreign_keys = [
        keys.ForeignKey(name, spark.range(2), f"no_{name}") for name in "ab"
    ]
    valid_df, rejected_df = keys.split_orphans(df, foreign_keys)
    assert collect_sorted_rows(valid_df) == [(0, 0)]
    assert collect_sorted_rows(rejected_df) == [
        (None, 0, True, False),
        (0, 5, False, True),
        (5, 5, True, True),
    ]


def test_prefilter_broadcasts_only_up_to_max_keys(spark):
    df = spark.range(100)
    keys_df = spark.range(10, 20, 3)
    with settings(spark, NO_BROADCAST):
        within_limit = joins.prefilter_by_keys(df, keys_df, "id", max_keys=4)
        over_limit = joins.prefilter_by_keys(df, keys_df, "id", max_keys=3)
        assert collect_sorted_rows(within_limit) == collect_sorted_rows(
            keys_df
        ) and "Broadcast" in get_executed_plan(within_limit)
        assert collect_sorted_rows(over_limit) == collect_sorted_rows(
            spark.range(10, 20)
        ) and "Exchange" not in get_executed_plan(over_limit)
    assert joins.prefilter_by_keys(df, keys_df.limit(0), "id").isEmpty()


def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(spark):
    df = spark.range(600_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN -1 ELSE id % 5000 END AS k"
    )
    lookup_df = spark.range(4000).selectExpr("id AS k", "id * 2 AS value")
    checksum = [F.count("*"), F.sum(F.hash("id", "k", "value"))]
    assert sorted(joins.find_hot_keys(df, "k")) == [-1, 7]
    with settings(spark, NO_BROADCAST):
        for how in ("inner", "left"):
            joined = joins.salted_join(df, lookup_df, "k", "id", how)
            assert (
                joined.agg(*checksum).first()
                == df.join(lookup_df, "k", how).agg(*checksum).first()
            )
            partition_sizes = [
                size
                for _, size in joined.groupBy(spark_partition_id()).count().collect()
            ]
            assert max(partition_sizes) < 2 * statistics.mean(partition_sizes)


def test_salted_join_skips_sampling_for_broadcast_join(spark):
    unreadable_df = spark.range(10).selectExpr("id", "bigint(raise_error('read')) AS k")
    assert joins.salted_join(
        unreadable_df, spark.range(5).toDF("k"), "k", "id"
    ).columns == ["k", "id"]
    assert not joins.fits_broadcast(spark.range(10**9))


def test_split_orphans_distributes_hot_unmatched_key_across_partitions(spark):
    df = spark.range(450_000).selectExpr("id", "if(id % 3 = 0, -1, id % 5000) AS k")
    with settings(spark, NO_BROADCAST):
        valid_df, rejected_df = keys.split_orphans(
            df, [keys.ForeignKey("k", spark.range(5000), "missing")], "id"
        )
        partition_sizes = [
            size
            for _, size in rejected_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (valid_df.count(), sum(partition_sizes)) == (300_000, 150_000) and max(
            partition_sizes
        ) < 50_000


def test_top_n_breaks_ties_by_code_point_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, 5), ("a", 5), ("B", 5), ("z", 9), ("0", 1)], "name string, n int"
    )
    assert collect_sorted_rows(ranking.top_n(df, 4, "n", ["name"])) == [
        (1, "z", 9),
        (2, "B", 5),
        (3, "a", 5),
        (4, None, 5),
    ]


def test_group_by_collated_ignores_case_and_accents_but_not_whitespace(spark):
    names = ["Zürich", "ZURICH", "Zürich", "Zürich ", None, None]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    counts = ranking.group_by_collated(df, ["name"], F.count("*"))
    assert collect_sorted_rows(counts) == [(None, 2), ("ZURICH", 3), ("Zürich ", 1)]


def make_skewed_pairs(count):
    rng = random.Random(count)
    return [
        (
            rng.choice([0, rng.randrange(60), rng.randrange(60)]),
            rng.randrange(-300, 300),
        )
        for _ in range(count)
    ]


def group_values_by_key(pairs):
    values = defaultdict(list)
    for key, value in sorted(pairs):
        values[key].append(value)
    return values


def test_with_previous_crosses_block_boundaries(spark):
    pairs = set(make_skewed_pairs(900))
    df = spark.createDataFrame(sorted(pairs), "k int, v int")
    result = ordered.with_previous(df, ["k"], ["v"], ["v"])
    expected = [
        (key, *pair)
        for key, values in group_values_by_key(pairs).items()
        for pair in zip(values, [None, *values])
    ]
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "60"},
    ):
        assert collect_sorted_rows(result, "k", "v", "previous.v") == expected


def test_forward_rolling_sum_crosses_block_boundaries(spark):
    pairs = [(key, value + 1000) for key, value in make_skewed_pairs(700)]
    df = spark.createDataFrame(pairs, "k int, at long").withColumn("one", lit(1))
    expected = sorted(
        (
            k,
            ts,
            sum(
                k == other_k and ts <= other_ts <= ts + 25
                for other_k, other_ts in pairs
            ),
        )
        for k, ts in pairs
    )
    for block_length in (10, 100):
        window = Window.partitionBy("k", "block").orderBy("at")
        blocks = ordered.assign_overlapping_blocks(df, "at", block_length, 25)
        result = blocks.withColumn(
            "ahead", ordered.forward_rolling_sum("one", window, 25)
        ).filter("at_home")
        assert collect_sorted_rows(result, "k", "at", "ahead") == expected


def test_medians_are_exact(spark):
    pairs = make_skewed_pairs(800) + [
        (100, 5),
        (101, 1),
        (101, 250),
        (102, 3),
        (102, 3),
        (102, 3),
        (102, 99),
    ]
    df = spark.createDataFrame([*pairs, (100, None), (103, None)], "k int, v int")
    expected = [
        (key, statistics.median(values))
        for key, values in group_values_by_key(pairs).items()
    ]
    assert (
        collect_sorted_rows(ordered.exact_median(df, ["k"], "v", block_width=16))
        == expected
    )


def test_sample_per_group_has_exact_size_and_ignores_row_order(spark):
    df = spark.range(9000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 0 WHEN id < 55 THEN 1 ELSE 2 END AS g"
    )
    sizes = df.groupBy("g").agg(F.count("*").alias("group_size"))
    sample = collect_sorted_rows(sample_per_group(df, sizes, "g", "id", 50))
    assert Counter(row[1:] for row in set(sample)) == {
        (0, 5): 5,
        (1, 50): 50,
        (2, 8945): 50,
    }
    assert sample == collect_sorted_rows(
        sample_per_group(df.orderBy(desc("id")).repartition(5), sizes, "g", "id", 50)
    )
    assert sample != collect_sorted_rows(
        sample_per_group(df, sizes, "g", "id", 50, seed=1)
    )


def test_sample_per_group_is_complete_when_initial_threshold_undersamples(spark):
    df = spark.range(60_000).selectExpr("id", "id % 600 AS g")
    sample = sample_per_group(
        df, df.groupBy("g").agg(F.count("*").alias("group_size")), "g", "id", 1
    )
    assert collect_sorted_rows(sample, "g", "id") == collect_sorted_rows(
        df.groupBy("g").agg(min_by("id", xxhash64("id", lit(0))))
    )
