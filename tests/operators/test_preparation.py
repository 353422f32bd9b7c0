import re

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from clusterframe import (
    InvalidInput,
    TooFewPoints,
    assemble_features,
    encode_categories,
    fit_lloyd,
    fit_scaler,
    label_centroids,
    prepare_dataset,
    standardize,
)
from clusterframe.operators.categories import Dictionary, fit_dictionary
from clusterframe.operators.encoding import Encoder
from clusterframe.operators.scaling import GroupScaler
from clusterframe.sources.versioned import VersionedFolder
from tests.compare import assert_close, assert_same_table
from tests.frames import (
    make_blobs,
    collect_columns,
    get_physical_plan,
    make_points_df,
    session_setting,
    get_shuffle_row_counts,
)

FEATURES = ["proto", "n_bytes", "urgent"]


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        (0, "udp", 100, 0.1, "normal"),
        (1, "udp", 100, 0.1, "normal"),
        (2, "tcp", 500, 0.1, None),
        (3, "icmp", 500, 0.1, "attack"),
        (4, "arp", 900, float("nan"), "ghost"),
        (5, None, None, 0.1, "normal"),
    ]
    return spark.createDataFrame(
        rows, "id long, proto string, n_bytes long, urgent double, label string"
    )


@pytest.fixture(scope="module")
def long_tailed(spark):
    """Return skewed rows: a third share one service, and most other services occur once."""
    return spark.range(600).selectExpr(
        "id",
        "if(id % 3 = 0, 'web', concat('rare', id % 500)) AS service",
        "if(id = 7, 'odd', 'usual') AS flag",
        "1e9 + id % 11 AS size",
        "nullif(id % 4, 3) AS label",
    )


def test_codes_follow_byte_order_not_frequency(records):
    encoded, dictionary = encode_categories(records.drop("label"))
    assert collect_columns(encoded, "id")["proto"].tolist() == [3, 3, 2, 1, 0, None]
    assert [row[1:] for row in dictionary.orderBy("code").collect()] == [
        ("arp", 0, 1),
        ("icmp", 1, 1),
        ("tcp", 2, 1),
        ("udp", 3, 2),
    ]


def test_binary_columns_are_encoded_as_categories(spark):
    df = spark.createDataFrame(
        [(0, b"\xff"), (1, b"a\x00b"), (2, b"a")], "id long, kind binary"
    )
    assert collect_columns(encode_categories(df)[0], "id")["kind"].tolist() == [2, 1, 0]


def test_dataset_is_fitted_on_complete_records_only(records):
    dataset = prepare_dataset(records, FEATURES, "label")
    features = collect_columns(dataset.points, "id")["features"]
    assert features[:, 1].tolist() == [-1, -1, 1, 1] and not features[:, 2].any()
    assert collect_columns(dataset.unscaled().points, "id")["features"][
        :, 0
    ].tolist() == [2, 2, 1, 0]
    assert collect_columns(dataset.rejects, "id")["bad_feature"].tolist() == [
        "urgent",
        "proto",
    ]
    assert_same_table(
        dataset.class_table().toArrow(), label_centroids(dataset.points).toArrow()
    )


def test_single_scan_matches_separate_operators(long_tailed):
    features = ["service", "flag", "size"]
    vectors = assemble_features(encode_categories(long_tailed)[0], features)
    expected = standardize(vectors, fit_scaler(vectors)).select("id", "features")
    result = collect_columns(prepare_dataset(long_tailed, features).points, "id")[
        "features"
    ]
    np.testing.assert_allclose(
        result, collect_columns(expected, "id")["features"], atol=1e-6
    )
    np.testing.assert_allclose(result.var(axis=0), 1, atol=1e-6)


@pytest.mark.parametrize(
    ("max_bytes", "compact"), [(10_000, {"service"}), (3000, set())]
)
def test_dictionary_over_broadcast_limit_produces_same_vectors(
    spark, long_tailed, broadcast_bound, byte_bound, tmp_path, max_bytes, compact
):
    features = ["service", "flag", "id"]
    new_records = long_tailed.replace("rare1", "unseen", "service")
    baseline = prepare_dataset(long_tailed, features, "label")
    with broadcast_bound(20), byte_bound(max_bytes):
        over_limit = prepare_dataset(long_tailed, features, "label")
        folder = VersionedFolder(spark, str(tmp_path))
        folder.publish(**over_limit.encoder.tables())
        loaded = Encoder.read(spark, folder.path())
    assert loaded.dictionary.long_tailed == ("service",)
    assert loaded.dictionary.compact.keys() == compact
    assert sorted(loaded.dictionary.commonest["category"].to_pylist()) == [
        "odd",
        "usual",
        "web",
    ]
    assert get_physical_plan(over_limit.points).count("Range (0, 600") == 1
    assert_same_table(over_limit.points.toArrow(), baseline.points.toArrow())
    assert_same_table(
        loaded.transform(new_records).toArrow(),
        baseline.encoder.transform(new_records).toArrow(),
    )
    assert_close(over_limit.class_means.vectors, baseline.class_means.vectors)


@pytest.mark.parametrize(("max_bytes", "searches"), [(10_000, 2), (4500, 1), (1000, 0)])
def test_multiple_long_tailed_columns_with_nulls_match_broadcast_encoding(
    long_tailed, broadcast_bound, byte_bound, max_bytes, searches
):
    records = long_tailed.withColumn(
        "user", expr("if(id % 2 = 0, 'root', nullif(hex(id), 'F'))")
    )
    with broadcast_bound(30), byte_bound(max_bytes):
        encoded, dictionary = encode_categories(records)
    assert get_physical_plan(encoded).count("rare_code(") == searches
    expected_encoded, expected_dictionary = encode_categories(records)
    assert_same_table(encoded.toArrow(), expected_encoded.toArrow())
    assert_same_table(dictionary.toArrow(), expected_dictionary.toArrow())


def test_dictionary_over_byte_limit_shuffles_only_records_with_rare_values(
    spark, tmp_path, broadcast_bound, byte_bound
):
    spark.range(1000).selectExpr(
        "id",
        "if(id % 10 = 0, concat('rare', id), if(id % 10 = 1, NULL, 'web')) AS service",
        "if(id % 25 = 0, hex(id), if(id % 25 = 10, NULL, 'root')) AS user",
    ).write.parquet(f"{tmp_path}/records")
    records = spark.read.parquet(f"{tmp_path}/records")
    features = ["service", "user"]
    train_df = records.filter("id != 50")
    with broadcast_bound(30), byte_bound(100):
        encoded = fit_dictionary(train_df, features).encode(records, features)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result = encoded.toArrow()
    assert_same_table(
        result, fit_dictionary(train_df, features).encode(records, features).toArrow()
    )
    assert get_shuffle_row_counts(encoded, "id") == [120, 120]


def test_table_with_mostly_rare_values_is_scanned_once(
    spark, long_tailed, tmp_path, broadcast_bound, byte_bound
):
    long_tailed.write.parquet(f"{tmp_path}/records")
    with broadcast_bound(20), byte_bound(1000):
        encoded, _ = encode_categories(spark.read.parquet(f"{tmp_path}/records"))
    assert get_physical_plan(encoded).count("FileScan") == 1


def test_encodes_one_million_categories_without_shuffling_records(spark):
    rank_expr = "if(id % 3 = 0, 7, (id - id div 3) * 7919 % 1000000)"
    records = spark.range(1_500_000).selectExpr(f"{rank_expr} AS rank")
    records = records.selectExpr(
        "rank", "concat('service-', lpad(rank, 6, '0')) AS service"
    )
    encoded, _ = encode_categories(records)
    plan = get_physical_plan(encoded)
    assert plan.count("Range (0, 1500000") == 1 and not re.search(r"\bExchange", plan)
    result = encoded.agg(
        count_if(col("service") == col("rank")), F.max("service")
    ).first()
    assert tuple(result) == (1_500_000, 999_999)


def test_compact_dictionary_requires_exact_byte_match(spark, broadcast_bound):
    known = [b"", b"a", b"a\x00", b"a\x00b", b"x" * 3000, b"x" * 3001, b"\xfe", b"\xff"]
    unknown = [None, b"\x00", b"A", b"x" * 2999, b"\xfd", b"\xff\xff"]
    df = spark.createDataFrame(list(enumerate(known + unknown)), "id long, kind binary")
    with broadcast_bound(4):
        dictionary = fit_dictionary(df.filter(col("id") < len(known)), ["kind"])
    assert dictionary.compact.keys() == {"kind"} and dictionary.commonest.num_rows == 0
    codes = collect_columns(dictionary.encode(df, ["kind"]), "id")["kind"].tolist()
    assert codes == [*range(len(known)), *[None] * len(unknown)]


def test_rejects_long_tailed_dictionary_whose_codes_are_not_ranks(
    long_tailed, broadcast_bound
):
    table = fit_dictionary(long_tailed, ["service"]).table
    with broadcast_bound(20), pytest.raises(InvalidInput, match="not the ranks"):
        Dictionary.of(table.filter("code != 5"))


def test_string_length_counts_toward_broadcast_limit(spark, broadcast_bound):
    long_strings = spark.range(3).selectExpr("repeat(string(id), 5000) AS essay")
    with broadcast_bound(30):
        assert fit_dictionary(long_strings, ["essay"]).commonest.num_rows == 0


def test_initializing_from_class_means_requires_labels(records):
    dataset = prepare_dataset(records, ["n_bytes"])
    assert dataset.class_table().isEmpty()
    with pytest.raises(InvalidInput, match="no complete record has a label"):
        fit_lloyd(dataset.points, dataset.class_means)


def test_empty_input_returns_empty_dictionary(records):
    assert all(df.isEmpty() for df in encode_categories(records.limit(0)))


def test_invalid_records_raise_descriptive_errors(records):
    with pytest.raises(TooFewPoints):
        prepare_dataset(records.filter("id > 3"), FEATURES)
    with pytest.raises(InvalidInput, match="absent"):
        prepare_dataset(records, ["proto", "absent"])
    with pytest.raises(InvalidInput, match="encode_categories"):
        assemble_features(records, FEATURES)
    with pytest.raises(SparkRuntimeException, match="not finite"):
        assemble_features(records, ["urgent"]).collect()


def test_scaler_uses_population_stddev(tiny):
    scaler = collect_columns(fit_scaler(tiny), "dim")
    assert_close(scaler["mean"], [5, 1])
    assert_close(scaler["scale"], [20**0.5, 0.8**0.5])
    assert_close(
        collect_columns(standardize(tiny, fit_scaler(tiny)), "id")["features"][0],
        -(1.25**0.5),
    )


def test_scaler_rejects_dimension_mismatch(spark, tiny):
    with pytest.raises(SparkRuntimeException, match="2 dimensions"):
        standardize(make_points_df(spark, [[1, 2, 3]]), fit_scaler(tiny)).collect()


def test_group_scalers_over_broadcast_limit_fall_back_to_join(spark, broadcast_bound):
    vectors = make_blobs(60)
    groups = np.arange(60) % 6
    points = make_points_df(spark, vectors, site=groups)
    with broadcast_bound(2):
        scaler = GroupScaler.fit(points, "site", 3)
    scaled = collect_columns(scaler.standardize(points), "id")["features"]
    for group in range(6):
        group_vectors = vectors[groups == group]
        assert_close(
            scaled[groups == group],
            (group_vectors - group_vectors.mean(axis=0)) / group_vectors.std(axis=0),
        )
