"""Tests for the trip recovery job's input scans and output directory, using synthetic trips."""

import math
from pathlib import Path

import pytest

from cabgrid.jobs import cleaning
from cabgrid.jobs.cleaning import recover_trips
from cabgrid.operators.recovery import with_borrowed_points
from cabgrid.plans.inputs import load_trips
from tests.comparing import assert_same_rows
from tests.made_up import make_arrow_table, make_df, make_trip

DONOR_TRIP = make_trip(pickup=0, dropoff=10)
INVALID_TRIP = make_trip(end="5.5", pickup=15, dropoff=25, pickup_longitude=0.0)


def list_visible_entries(directory: Path) -> set[str]:
    return {
        entry.name for entry in directory.iterdir() if not entry.name.startswith(".")
    }


def test_recovery_reads_its_input_once(spark, record, sample_dir, tmp_path):
    trips = load_trips(spark, sample_dir)
    with record() as metrics:
        clean_df, quarantine_df = recover_trips(trips, str(tmp_path))
    assert (
        metrics.rows_scanned("trips.parquet")
        == trips.count()
        == clean_df.count() + quarantine_df.count()
    )
    assert metrics.rows_scanned(tmp_path.name) < 1.1 * trips.count()


def test_preserves_duplicates_and_quarantines_unrecoverable_trips_unchanged(
    spark, tmp_path
):
    key_overrides = [{}, {"medallion": ""}, {"medallion": None}, {"hack_license": None}]
    recoverable = [
        INVALID_TRIP,
        INVALID_TRIP,
        {**INVALID_TRIP, "medallion": "", "pickup_longitude": math.nan},
    ]
    null_cols = [
        "medallion",
        "hack_license",
        "pickup_datetime",
        "dropoff_latitude",
        "total_amount",
    ]
    unrecoverable = [
        *({**INVALID_TRIP, name: None} for name in null_cols),
        make_trip(total_amount=0.0),
        dict.fromkeys(INVALID_TRIP),
    ] * 2
    trips = make_df(
        spark,
        [
            *({**DONOR_TRIP, **keys} for keys in key_overrides * 2),
            *recoverable,
            *unrecoverable,
        ],
    )
    clean_df, quarantine_df = recover_trips(trips, str(tmp_path))
    assert dict(clean_df.groupBy("filled").count().collect()) == {
        "none": 8,
        "pickup": 3,
    }
    assert_same_rows(quarantine_df.drop("reasons"), make_arrow_table(unrecoverable))


@pytest.mark.parametrize(
    ("trips", "tables"),
    [
        ([], []),
        ([DONOR_TRIP], ["clean"]),
        ([INVALID_TRIP], ["quarantine"]),
        ([DONOR_TRIP, INVALID_TRIP], ["clean"]),
    ],
)
def test_rerun_overwrites_previous_output(spark, tmp_path, trips, tables):
    cleaning.sort_out_trips(make_df(spark, [DONOR_TRIP, INVALID_TRIP]), str(tmp_path))
    clean_df, quarantine_df = recover_trips(make_df(spark, trips), str(tmp_path))
    assert clean_df.count() + quarantine_df.count() == len(trips)
    assert list_visible_entries(tmp_path) == {
        "_SUCCESS",
        *(f"status={table}" for table in tables),
    }


def test_interrupted_recovery_leaves_no_success_marker(spark, monkeypatch, tmp_path):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    trips = make_df(spark, [DONOR_TRIP, INVALID_TRIP])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cleaning, "with_borrowed_points", raise_interrupted)
        recover_trips(trips, str(tmp_path))
    assert list_visible_entries(tmp_path) <= {"status=clean"}
    assert [table.count() for table in recover_trips(trips, str(tmp_path))] == [2, 0]


def test_imputation_uses_input_trips_as_default_donors(spark):
    imputed_df = with_borrowed_points(
        make_df(spark, [DONOR_TRIP, INVALID_TRIP])
    ).orderBy("pickup_datetime")
    point = (DONOR_TRIP["dropoff_longitude"], DONOR_TRIP["dropoff_latitude"])
    assert [row.borrowed_pickup for row in imputed_df.collect()] == [None, point]
