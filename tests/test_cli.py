"""End-to-end CLI tests, from feed generation through export."""

import pytest

from tests.awkward_data import HEADER
from thermocline.cli import main


@pytest.fixture
def run(spark, lake, capsys):
    def run_command(name: str, *options: object) -> str:
        lake_args = [] if name in ("generate", "query") else ["--lake", lake.location]
        main([name, *lake_args, *map(str, options)], spark)
        return capsys.readouterr().out

    return run_command


def test_commands_build_and_maintain_lake(run, tmp_path):
    feed = tmp_path / "feed"
    landing = tmp_path / "landing"
    run("generate", "--to", feed, "--machines", 1)
    assert run("generate", "--to", feed) == "generated 5050 rows\n"
    assert "gold: succeeded, 420 rows" in run(
        "refresh", "--delivery", feed, "--run-id", "first"
    )
    assert "bronze: 0 rows" in run("ingest", "--delivery", feed, "--run-id", "first")
    assert "bronze: 5050 rows" in run("ingest", "--delivery", feed)
    assert "0 inserted, 0 updated, 0 deleted" in run("merge", "--since", "2000-01-01")
    assert "1 days compacted" in run("compact")
    assert "/bronze/data/" in run("unused")
    assert "240 machine-hours" in run(
        "backfill", "--first", "2026-01-01", "--last", "2026-01-01"
    )

    landing.mkdir()
    (landing / "new.csv").write_text(f"{HEADER}\nNEW,2025-12-31T00:00:00,70,2,5,OK\n")
    run("watch", "--landing", landing)
    counts = run("counts")
    assert "bronze: 10101 rows" in counts and "gold: 421 rows" in counts
    run("clean")
    run("aggregate")
    assert run("counts") == counts

    assert "1 readings archived" in run("archive", "--before", "2026-01-01")
    assert "exported 4850 rows" in run("export", "--to", tmp_path / "export")
    assert "/current/gold" in run("publish")
    assert "gold: 421 rows copied" in run(
        "migrate", "--to", tmp_path / "new", "--to-format", "orc"
    )
    assert "0 rows withdrawn" in run(
        "withdraw", "--source", "none.csv", "--ingested-at", "2026-01-01"
    )


def test_builtin_query_writes_result(run, sample_dir, tmp_path):
    path_args = ["--data", sample_dir, "--to", tmp_path / "profile"]
    assert run("query", "quality.bronze_column_profile", *path_args).startswith(
        "wrote "
    )
    with pytest.raises(SystemExit):
        run("query", "quality.unheard_of", *path_args)


def test_blank_location_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["clean", "--lake", "  "])
    assert "missing or blank" in capsys.readouterr().err
