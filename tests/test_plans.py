"""Test physical plans for scan pruning, shuffles and JVM-only execution."""

import re

import pytest

from tests.conftest import configured
from thermocline.analytics import cells, fleet, incidents, series
from thermocline.plans import gold, incremental, silver
from thermocline.quality import deliveries, discards
from thermocline.sources.datasets import create_scratch_lake, load
from thermocline.sources.table import Table


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(job, table: str) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            job(load(spark, sample_dir, table)).explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange \w+\((.*)\)", plan)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (silver.clean, "bronze_readings"),
        (deliveries.assess_files, "bronze_readings"),
        (deliveries.audit_lines, "raw_lines"),
        (gold.hourly_metrics, "silver_readings"),
    ],
)
def test_partial_aggregation_precedes_single_shuffle(plan, job, table):
    text = plan(job, table)
    assert len(find_shuffles(text)) == 1
    assert "partial_" in text.split("Exchange")[1]
    assert not re.search("Python|Pandas|Arrow", text)


def test_null_machine_id_filter_is_pushed_down(plan):
    assert "PushedFilters: [IsNotNull(machine_id)]" in plan(
        silver.clean, "bronze_readings"
    )


def test_duplicates_are_ranked_once_and_null_machine_ids_are_salted(plan):
    text = plan(discards.reconcile_files, "bronze_readings")
    assert (
        len(find_shuffles(text)) == 3
        and sum("apart" in keys for keys in find_shuffles(text)) == 1
    )


def test_gold_prunes_lineage_columns(plan):
    assert "source_file" not in plan(gold.hourly_metrics, "silver_readings")


def test_daily_top_n_applies_partial_limit_before_shuffle(plan):
    assert re.search(
        "WindowGroupLimit .* Partial", plan(fleet.most_troubled, "silver_readings")
    )


@pytest.mark.usefixtures("strained")
@pytest.mark.parametrize(
    "job", [incidents.silences, series.fill_forward, series.resample]
)
def test_readings_are_shuffled_once_by_machine_and_slice(plan, job):
    text = plan(job, "silver_readings")
    readings_branch = text[: text.index("FileScan")]
    (keys,) = find_shuffles(readings_branch)
    assert "machine_id" in keys and "_slice" in keys
    assert "source_file" not in text


def test_layer_jobs_shuffle_once_per_write(spark, sample_dir, capsys, monkeypatch):
    original_write = Table._write

    def explain_and_write(table, df):
        df.explain()
        return original_write(table, df)

    def merge(lake):
        incremental.merge_into_silver(lake, lake.bronze.read())

    monkeypatch.setattr(Table, "_write", explain_and_write)
    lake = create_scratch_lake(spark, sample_dir, "bronze")
    for job in (silver.rebuild_silver, gold.rebuild_gold, merge):
        job(lake)
        assert len(find_shuffles(capsys.readouterr().out)) == 1


def test_machines_in_same_cell_are_joined_by_week(spark, sample_dir, plan):
    machines = load(spark, sample_dir, "machines")
    text = plan(
        lambda df: cells.compute_peak_correlations(df, machines), "silver_readings"
    )
    (join_node,) = re.findall(r"Join \[cell_id.*tile.*", text)
    assert "week" in join_node and "hour" not in join_node
