import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, mode, spark_partition_id

from examlake.operators import aggregates, overlap, rows
from examlake.operators.conform import conform_to_catalog
from examlake.operators.graph import find_tree_roots
from examlake.operators.joins import join_on_row_key, join_lookup, salted_join
from examlake.operators.ordering import running_totals
from examlake.operators.overlap import find_overlapping_pairs
from examlake.plans.school.sheets import find_similar_sheets
from examlake.sources.lake import write_and_read_zone
from examlake.workspace import BROADCAST_LIMIT_SETTING
from tests.support import assert_rows, get_physical_plan, settings, get_test_data_dir

NAN = float("nan")


def get_partition_sizes(df) -> list[int]:
    return list(Counter(df.select(spark_partition_id()).collect()).values())


def test_filter_range_excludes_bounds_and_missing_values(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (NAN,), (None,)], "x double")
    assert_rows(rows.filter_range(df, {"x": (0, 2)}), [(1.0,)])
    assert_rows(rows.filter_range(df, {"x": (0, None)}), [(1.0,), (2.0,)])
    assert_rows(rows.filter_range(df, {"x": (None, 1)}), [(0.0,)])


def test_extend_rejects_existing_columns(spark):
    with pytest.raises(ValueError, match="id"):
        rows.extend(spark.range(1), {"ID": lit(0)})


def test_distinct_rows_deduplicates_before_projection(spark):
    data = [
        (1, 2.0, None),
        (1, None, 2.0),
        (1, NAN, 0.0),
        (1, NAN, -0.0),
        (1, 2.0, None),
    ]
    df = spark.createDataFrame(data, "k int, a double, b double")
    assert_rows(rows.distinct_rows(df, keep=["k"]), [(1,)] * 3)


def test_sql_parameters_prevent_injection(spark):
    df = spark.createDataFrame([("MG",), ("x' OR '1'='1",)], "state string")
    query = "SELECT * FROM places WHERE state = :state"
    result = rows.sql_over_view(df, "places", query, {"state": "x' OR '1'='1"})
    assert_rows(result, [("x' OR '1'='1",)])


def test_segment_matching_is_exact_and_null_safe(spark):
    data = [
        ("male", 20.0),
        ("male", 40.0),
        ("male", NAN),
        ("female", 36.0),
        (None, None),
    ]
    ages = spark.createDataFrame(data, "sex string, age double")
    segment_means = aggregates.segment_mean(
        ages, "sex", "age", ["male", "Female", None]
    )
    assert_rows(segment_means, [("male", 3, 2, 30.0), (None, 1, 0, None)])
    assert_rows(aggregates.mean(ages, "age"), [(5, 3, 32.0)])


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_join_on_row_key_requires_unique_non_null_keys(spark, keys):
    base = spark.createDataFrame([(1, "a")], "k int, a string")
    feature = spark.createDataFrame([(key, "b") for key in keys], "k int, b string")
    with pytest.raises(ValueError, match="unique key of table 1"):
        join_on_row_key(base, feature, key="k")


def test_small_lookup_is_broadcast_without_shuffle(spark):
    joined = join_lookup(
        spark.range(100), spark.range(5).withColumn("x", lit(1)), ["id"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joined
    ) and "hashpartitioning" not in get_physical_plan(joined)


@pytest.mark.parametrize("limit", ["0", "20000"])
@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_large_lookup_join_matches_broadcast_join(spark, how, limit):
    facts = spark.range(9000).selectExpr(
        "id", "nullif(id % 3000, 0) AS k", "nullif(string(id % 2), '0') AS part"
    )
    lookup = facts.where("id % 7 = 0 OR id < 50").withColumnRenamed("id", "label")
    expected = join_lookup(facts, lookup, ["k", "part"], how).collect()
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert_rows(join_lookup(facts, lookup, ["k", "part"], how), expected)


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_splits_skewed_key_and_preserves_rows(spark):
    facts = spark.range(24_000).selectExpr("id", "if(id % 4 > 0, NULL, id) AS k")
    lookup = spark.range(0, 24_000, 8).selectExpr(
        "nullif(id, 0) AS k", "id + 1 AS label"
    )
    joined = salted_join(facts, lookup, ["k"])
    expected = [
        (i, None, 1) if i % 4 else (i, i, i + 1 if i and i % 8 == 0 else None)
        for i in range(24_000)
    ]
    assert_rows(joined, expected)
    assert max(get_partition_sizes(joined)) < 12_000


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_split_skewed_group_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 > 0, NULL, id % 2) AS k", "id", "id % 5 AS w"
    )
    groups = {}
    for key, sort_key, weight in df.collect():
        groups.setdefault(key, []).append((sort_key, weight))
    expected = []
    for key, group_rows in groups.items():
        weights = [w for _, w in group_rows]
        next_sort_keys = [s for s, _ in group_rows[1:]] + [None]
        for i, row in enumerate(group_rows):
            expected.append(
                (key, *row, sum(weights[:i]), sum(weights), next_sort_keys[i])
            )
    totals = running_totals(df, ["k"], "id", "w")
    assert_rows(totals, expected)
    assert max(get_partition_sizes(totals.where("before >= 0"))) < 2000


@pytest.mark.parametrize(
    "universe, size, min_overlap, large",
    [
        (40, 22, 14, 5000),
        (40, 22, 14, 70),
        (40, 22, 14, 3),
        (600, 70, 12, 5000),
        (600, 70, 12, 3),
        (300, 66, 20, 30),
        (600, 9, 1, 3),
        (30, 5, 2, 3),
    ],
)
def test_overlap_search_matches_brute_force(spark, universe, size, min_overlap, large):
    rng = random.Random(1)
    sets = [rng.sample(range(universe), rng.randint(size - 4, size)) for _ in range(70)]
    sets += sets[:3]
    df = spark.createDataFrame(
        [(None, record_id, tokens) for record_id, tokens in enumerate(sets)],
        "k int, id int, t array<int>",
    )
    expected = [
        (None, a, b, n_shared)
        for a, b in combinations(range(len(sets)), 2)
        if (n_shared := len(set(sets[a]) & set(sets[b]))) >= min_overlap
    ]
    assert len(expected) > 10
    assert_rows(
        find_overlapping_pairs(df, ["k"], "id", "t", min_overlap, large, large),
        expected,
    )


def test_signatures_are_generated_only_for_large_groups(spark, monkeypatch):
    captured, original = [], overlap._signatures
    monkeypatch.setattr(
        overlap,
        "_signatures",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    sizes = {"small": 4, "large": 5}
    data = [
        (key, record_id, [1, 2, 3, 10 + record_id])
        for key, size in sizes.items()
        for record_id in range(size)
    ]
    df = spark.createDataFrame(data, "k string, id int, t array<int>")
    expected = [
        (key, a, b, 3)
        for key, size in sizes.items()
        for a, b in combinations(range(size), 2)
    ]
    assert_rows(
        find_overlapping_pairs(df, ["k"], "id", "t", 3, large_group=4), expected
    )
    assert captured[0].select("_set").distinct().count() == sizes["large"]


@pytest.mark.parametrize(
    "large, broadcast_limit", [(1000, "1000000"), (1, "1000000"), (4, "0")]
)
def test_overlap_search_handles_null_empty_and_duplicate_rows(
    spark, large, broadcast_limit
):
    data = [
        *[(None, 1, [0, 63, 64])] * 2,
        (None, 2, [64, 63, 0]),
        (None, None, [0, 63, 64]),
        (0, 3, [0, 63, 64, 255, 256]),
        (0, 3, [0, 63, 64, 255, 256, 512]),
        *[(0, 4, [0, 255, 256, 512])] * 2,
        (0, 5, [256, 319, 320]),
        (0, 6, []),
        (0, 7, None),
        *[(1, 8, [0, 63, 64])] * 2,
    ]
    df = spark.createDataFrame(data, "k int, id int, t array<int>")
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert_rows(
            find_overlapping_pairs(df, ["k"], "id", "t", 3, large),
            [(None, 1, 2, 3), (0, 3, 4, 4)],
        )
        assert_rows(
            find_overlapping_pairs(df.where("id = 6"), ["k"], "id", "t", 3, large), []
        )


def test_small_group_pairs_are_deduplicated_and_spread_across_partitions(spark):
    data = [(0, record_id, [1, 2, 300]) for record_id in range(100)]
    df = spark.createDataFrame(data * 3, "k int, owner int, _tokens array<int>")
    pairs = overlap._compare_all_pairs(df, ["k"], 3)
    sizes = get_partition_sizes(overlap._max_overlap_per_pair(pairs, ["k"]))
    assert pairs.count() == sum(sizes) == 100 * 99 // 2 and max(sizes) < sum(sizes) / 3


def test_large_school_similarity_search_is_exact_with_few_comparisons(
    spark, monkeypatch
):
    captured, original = [], overlap._signatures
    monkeypatch.setattr(
        overlap,
        "_signatures",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    candidates = spark.read.parquet(f"{get_test_data_dir('sf0.1')}/candidates.parquet")
    key = candidates.agg(mode("tx_gabarito_mt")).first()[0]
    school = candidates.where(col("tx_gabarito_mt") == key).withColumns(
        {"co_escola": lit(1), "nu_ano": lit(1)}
    )
    errors = [
        (
            record_id,
            {
                (i, a)
                for i, (a, k) in enumerate(zip(answers or "", key))
                if a != k and {a, k} <= set("ABCDE")
            },
        )
        for record_id, answers in sorted(
            school.select("nu_inscricao", "tx_respostas_mt").collect()
        )
    ]
    matches = sorted(
        (n, a, b)
        for (a, x), (b, y) in combinations(errors, 2)
        if a != b and (n := len(x & y)) >= 18
    )
    expected = {(1, 1, a, b): n for n, a, b in matches}
    assert_rows(
        find_similar_sheets(school), [(*pair, n) for pair, n in expected.items()]
    )
    n_comparisons = (
        captured[0]
        .groupBy("_signature")
        .count()
        .selectExpr("sum(count * (count - 1))")
        .first()[0]
    )
    assert len(errors) > 4000 and n_comparisons < 0.06 * len(errors) ** 2


def test_conform_casts_numeric_columns_without_string_round_trip(spark):
    values = [
        17.0,
        -17.5,
        12345678.5,
        0.0005,
        2.0**63,
        -(2.0**63),
        NAN,
        float("inf"),
        None,
    ]
    longs = [17, -17, 12345678, 0, None, -(2**63), None, None, -3]
    data = [(x, x, 2**63 - 1, "1e3", 7) for x in values]
    df = spark.createDataFrame(data, "a double, b double, c long, d string, e int")
    conformed = conform_to_catalog(
        df, {"a": "Long", "b": "Double", "c": "Long", "d": "Double", "e": "String"}
    )
    assert_rows(
        conformed,
        [(n, x, 2**63 - 1, None, "7") for n, x in zip(longs, values)],
        tolerance=0,
    )


def test_find_tree_roots_resolves_long_chains_and_terminates_on_cycles(spark):
    chain = [(node, node - 1) for node in range(1500)]
    cycle = [(5000, 5001), (5001, 5000), (5002, 5000), (5003, 5003)]
    roots = find_tree_roots(
        spark.createDataFrame(chain + cycle, "node bigint, parent bigint")
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycle
    ]
    assert_rows(roots, expected)
