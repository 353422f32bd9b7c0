from clusterframe import prepare_dataset
from clusterframe.plans.segmentation import SegmentModel, segment_owners
from clusterframe.queries.inputs import class_model
from tests.compare import assert_close, assert_same_table
from tests.frames import collect_columns


def test_segments_are_capped_at_distinct_profiles_and_reproduced_by_saved_model(
    spark, tmp_path
):
    small, large = (1.0, "small"), (9.0, "large")
    records_by_owner = {
        1: [small],
        2: [small] * 3,
        3: [small, large, (None, "large")],
        None: [large],
    }
    rows = [
        (owner, *record)
        for owner, records in records_by_owner.items()
        for record in records
    ]
    records = spark.createDataFrame(rows, "host long, size double, label string")
    record_model = class_model(prepare_dataset(records, ["size"], "label"))

    owners_df = segment_owners(
        record_model, records, "host", str(tmp_path)
    ).results.read("owners")
    actual = collect_columns(owners_df, "host")
    assert actual["n"].tolist() == [1, 3, 2] and not actual["dist2"].any()
    assert_close(actual["profile"], [[0, 1], [0, 1], [0.5, 0.5]])
    assert actual["segment_id"].tolist() in ([0, 0, 1], [1, 1, 0])
    loaded_model = SegmentModel.load(spark, f"{tmp_path}/model")
    assert_same_table(
        loaded_model.assign(records, "host").toArrow(), owners_df.toArrow()
    )
