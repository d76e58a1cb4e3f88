"""Test the tables that data quality jobs write in addition to the reports they return."""

import pytest

from tests.compare import assert_same_rows
from thermocline.quality import deliveries, discards
from thermocline.schema import LINEAGE
from thermocline.sources.datasets import create_scratch_lake, load


def test_quality_gate_accepts_or_quarantines_whole_files(spark, lake, sample_dir):
    bronze_df = load(spark, sample_dir, "bronze_readings")
    accepted = lake.table("accepted")
    quarantined = lake.table("held")
    report = deliveries.apply_quality_gate(bronze_df, accepted, quarantined)

    assert_same_rows(accepted.read().union(quarantined.read()), bronze_df)
    for table, condition in ((quarantined, "held"), (accepted, "NOT held")):
        expected = report.where(condition).select(*LINEAGE, "row_count").collect()
        assert expected
        assert sorted(table.read().groupBy(*LINEAGE).count().collect()) == sorted(
            expected
        )


def test_rebuild_with_quarantine_fails_on_row_count_mismatch(
    spark, awkward_dir, monkeypatch
):
    lake = create_scratch_lake(spark, awkward_dir, "bronze")
    get_discarded = discards.discarded
    monkeypatch.setattr(discards, "discarded", lambda df: get_discarded(df).offset(1))
    with pytest.raises(discards.RowCountMismatchError):
        discards.rebuild_with_quarantine(lake, lake.table("quarantine"))
    assert not lake.silver.exists() and not lake.table("quarantine").exists()
