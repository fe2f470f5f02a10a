"""End-to-end CLI tests, from source ingestion to reporting."""

import json
from pathlib import Path

import pytest

from tests import builders as make
from tillstar.cli import main
from tillstar.jobs import all_jobs
from tillstar.schema import CARDS, STAR_TABLES
from tillstar.sources.catalogue import get_live_sources, read_settings


def test_stream_ingests_landing_files(spark, extracts, warehouse, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root.uri]
    main(
        [
            "load",
            "process_cards",
            "--extracts",
            extracts(**make.valid_tables()),
            *warehouse_args,
        ],
        spark,
    )
    pdf_path = tmp_path / "landing" / "card_pdf_files" / "new.pdf"
    pdf_path.parent.mkdir(parents=True)
    pdf_path.write_bytes(make.pdf(make.card_page([make.card(3)])))
    assert (
        main(
            [
                "stream",
                "cards",
                "--landing",
                str(tmp_path / "landing"),
                *warehouse_args,
            ],
            spark,
        )
        == 0
    )
    assert warehouse.read(CARDS.name).count() == 3


def test_preview_shows_first_rows_of_each_extract(spark, extracts, capsys):
    main(
        ["preview", extracts(raw_stores=[make.store(number) for number in range(9)])],
        spark,
    )
    stdout = capsys.readouterr().out
    assert stdout.count("ST-") == 5 and all(
        table.extract in stdout for table in STAR_TABLES
    )


def test_tidy_lists_unused_directories_without_deleting_them(spark, warehouse, capsys):
    warehouse.replace("a", spark.range(3))
    main(
        ["tidy", "--warehouse", warehouse.root.uri, "--compact", "a", "--keep", "1"],
        spark,
    )
    (unused_dir,) = capsys.readouterr().out.split()
    assert Path(unused_dir).is_dir()


def test_run_passes_options_to_job(spark, extracts, capsys):
    extracts_dir = extracts(
        raw_stores=[make.store(1, locality="Alpha"), make.store(2, locality="Beta")]
    )
    main(["run", "top_store_localities", extracts_dir, "--set", "top=1"], spark)
    stdout = capsys.readouterr().out
    assert "Alpha" in stdout and "Beta" not in stdout


def test_failed_source_check_returns_nonzero_exit_code(
    spark, empty_extracts, warehouse
):
    argv = [
        "load",
        "checks",
        "--extracts",
        empty_extracts,
        "--warehouse",
        warehouse.root.uri,
    ]
    assert main(argv, spark) == 1


@pytest.mark.parametrize(
    "line",
    [
        "load process_all --extracts a --warehouse b",
        "run clean_cards a --warehouse b",
        "run top_sales_months a --set bottom=1",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(line):
    with pytest.raises(SystemExit):
        main(line.split())


def test_example_settings_configure_all_sources(spark, monkeypatch):
    # Dummy credentials.
    for name in ("SOURCE_USER", "SOURCE_PASSWORD", "TARGET_USER", "TARGET_PASSWORD"):
        monkeypatch.setenv(name, "made-up")
    monkeypatch.setenv("STORE_SERVICE_KEY", "made-up")
    settings = read_settings(str(Path(__file__).parents[1] / "settings.example.toml"))
    sources = get_live_sources(spark, settings)
    assert set(sources) == set(STAR_TABLES)
    assert "made-up" not in repr(sources)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []
