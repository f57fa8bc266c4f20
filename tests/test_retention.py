"""Check that expiry counts each reading exactly once, even when rerun or interrupted."""

from pathlib import Path

import pytest

from skyledger.plans.outputs.derive import baselines
from skyledger.plans.upkeep.retention import HistoryStore
from skyledger.storage.folder import Folder
from skyledger.storage.tables import DailyLog, DailyTable
from tests.comparing import assert_same_table
from tests.rows import timestamp_at, create_df, sorted_values, make_reading

# The latest `landed_at` is on day 9, so day 2 is the earliest day retained.
EXPIRING_READINGS = [
    make_reading(timestamp_at(0), 10),
    make_reading(timestamp_at(0.5), 20, None),
    make_reading(
        timestamp_at(48, microseconds=-1), None, landed_at=timestamp_at(days=9, hours=5)
    ),
]
RETAINED_READINGS = [
    make_reading(timestamp_at(48), 7, latitude=1.0, longitude=2.0, poller_id=3)
] * 2
COMPARED_COLUMNS = ("tier", "period_start", "reading_count", "avg_temperature")
EXPECTED_STORED_ROWS = [
    ("hourly", timestamp_at(0), 2, 15),
    ("hourly", timestamp_at(47), 1, None),
    *[("raw", timestamp_at(48), 1, 7)] * 2,
]


@pytest.fixture
def store(spark, folder):
    store = HistoryStore(folder)
    null_timestamp_reading = make_reading(None, landed_at=timestamp_at(days=99))
    store.add(
        create_df(
            spark, [*EXPIRING_READINGS, *RETAINED_READINGS, null_timestamp_reading]
        ),
        0,
    )
    return store


def list_raw_files(folder) -> set[Path]:
    return set(Path(folder.path, "raw").rglob("*.parquet"))


def test_expiry_deletes_only_expired_partitions(spark, folder, store):
    retained_files = {
        path
        for path in list_raw_files(folder)
        if path.parent.name == "utc_day=2024-01-03"
    }
    store.expire()
    assert list_raw_files(folder) == retained_files
    assert sorted_values(store.readings()) == RETAINED_READINGS
    assert sorted_values(store.read(), *COMPARED_COLUMNS) == EXPECTED_STORED_ROWS
    expected_baselines_df = baselines(
        create_df(spark, EXPIRING_READINGS + RETAINED_READINGS)
    )
    assert_same_table(store.baselines().toArrow(), expected_baselines_df.toArrow())


def test_late_reading_is_merged_into_hourly_rollup_exactly_once(spark, folder, store):
    store.expire()
    for _ in range(2):
        reopened_store = HistoryStore(folder)
        reopened_store.add(create_df(spark, [make_reading(timestamp_at(0.25), 60)]), 2)
        reopened_store.expire()
        assert sorted_values(reopened_store.read(), *COMPARED_COLUMNS) == [
            ("hourly", timestamp_at(0), 3, 30),
            *EXPECTED_STORED_ROWS[1:],
        ]
    with pytest.raises(ValueError, match="must rise"):
        store.add(create_df(spark, EXPIRING_READINGS), 1)


def test_fully_rolled_up_batches_are_not_listed_again(
    spark, folder, store, monkeypatch
):
    recent_reading = make_reading(timestamp_at(days=30))
    store.add(create_df(spark, [recent_reading]), 1)
    store.expire()
    original_names, listed_folders = Folder.names, []

    def record_listing(listed_folder: Folder, *pattern: str) -> list[str]:
        listed_folders.append(listed_folder.name)
        return original_names(listed_folder, *pattern)

    monkeypatch.setattr(Folder, "names", record_listing)
    assert sorted_values(HistoryStore(folder).readings()) == [recent_reading]
    assert [name for name in listed_folders if name.startswith("batch_")] == [
        "batch_1_rev_0"
    ]


@pytest.mark.parametrize("step", [(DailyTable, "_commit"), (DailyLog, "remove_own")])
def test_interrupted_expiry_causes_no_data_loss_or_duplicates(
    folder, store, monkeypatch, step
):
    def crash(*_):
        raise OSError("disk gone")

    original_files = list_raw_files(folder)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(*step, crash)
        store.expire()
    reopened_store = HistoryStore(folder)
    assert sum(sorted_values(reopened_store.read(), "reading_count")) == 5

    reopened_store.expire()
    assert (
        sorted_values(reopened_store.read(), *COMPARED_COLUMNS) == EXPECTED_STORED_ROWS
    )
    assert list_raw_files(folder) == original_files
    expired_partitions = [Path(path).name for path in reopened_store.superseded_paths()]
    assert expired_partitions == ["utc_day=2024-01-01", "utc_day=2024-01-02"]
