"""Tests for incrementally updated tables."""

from skyledger.plans.outputs.derive import critical_events
from skyledger.plans.upkeep.archive import ObservationArchive
from skyledger.plans.upkeep.attention import open_attention_snapshots, publish_attention
from skyledger.plans.upkeep.trailing import TrailingBaselines
from tests.rows import timestamp_at, create_df, sorted_values, make_reading, values


def test_archive_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, folder
):
    archive = ObservationArchive(folder)
    archive.load(
        create_df(
            spark,
            [
                make_reading(timestamp_at(0), 1),
                make_reading(timestamp_at(1), 2, landed_at=timestamp_at(99)),
                make_reading(timestamp_at(30), 3),
            ],
        )
    )
    incoming_rows = [
        make_reading(timestamp_at(hour), None, landed_at=timestamp_at(50))
        for hour in (0, 1, 2)
    ]
    for _ in range(2):
        archive.merge(create_df(spark, incoming_rows))
        assert sorted_values(
            archive.read(), "observed_at", "temperature", "merge_action"
        ) == [
            (timestamp_at(0), None, "matched"),
            (timestamp_at(1), 2, "matched"),
            (timestamp_at(2), None, "inserted"),
            (timestamp_at(30), 3, "kept"),
        ]
    assert (folder / "batch_1_rev_0").names("utc_day=*") == ["utc_day=2024-01-01"]


def test_trailing_baseline_ignores_replayed_batches_and_evicts_expired_hours(
    spark, folder
):
    first_batch_df = create_df(
        spark,
        [
            make_reading(timestamp_at(0), 50),
            make_reading(timestamp_at(1), 10),
            make_reading(timestamp_at(0), 5, station_id="B"),
        ],
    )
    second_batch_df = create_df(
        spark,
        [
            make_reading(timestamp_at(168), 30),
            make_reading(timestamp_at(2), 20, landed_at=timestamp_at(168)),
        ],
    )
    for batch_df, batch_id in (
        (first_batch_df, 0),
        (second_batch_df, 1),
        (second_batch_df, 1),
        (first_batch_df, 0),
    ):
        TrailingBaselines(folder).merge(batch_df, batch_id)
    assert sorted_values(TrailingBaselines(folder).read()) == [
        ("A", timestamp_at(1), timestamp_at(169), 3, 20, 50),
        ("B", timestamp_at(-167), timestamp_at(1), 1, 5, 50),
    ]


def test_attention_counts_accumulate_across_batches(spark, folder):
    snapshots = open_attention_snapshots(folder)
    batch_df = create_df(
        spark,
        [
            make_reading(timestamp_at(0), humidity=h, station_id=None)
            for h in (10, 45, 90)
        ],
    )
    for batch_id in (0, 1, 1):
        publish_attention(snapshots, batch_df, batch_id)
    assert values(snapshots.read()) == [(None, 4)]
