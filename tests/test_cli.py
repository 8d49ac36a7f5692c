import shlex
from datetime import datetime

import pytest

from moundwork.cli import main
from tests.builders import make_cache_json, make_cell_html, make_page_html, row
from tests.support import assert_rows_equal, read_table_rows


@pytest.fixture
def run(spark, small_data, tmp_path_factory):
    """Return a function that runs a CLI command and reads its output. {data} expands to the input table directory."""

    def run_command(command_line, **paths):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert (
            main(
                [
                    *(
                        arg.format(data=small_data, **paths)
                        for arg in shlex.split(command_line)
                    ),
                    "--output",
                    output_path,
                ]
            )
            == 0
        )
        return spark.read.parquet(output_path)

    return run_command


@pytest.mark.parametrize(
    "line, column",
    [
        ("query season_strikeout_leaders --data {data}", "place"),
        (
            "pitch-rollup --data {data} --start 2025-01-01 --end 2025-12-31",
            "mean_speed",
        ),
        (
            "merge-pitches --data {data} --folder {out} --load-name all --period year",
            "first_loaded_at",
        ),
        ("merge-rollup --data {data} --folder {out} --load-name all", "total_pitches"),
        ("merge-history --data {data} --folder {out}", "valid_to"),
        ("refresh --data {data} --folder {out}", "strikeout_props_count"),
        (
            "board --data {data} --folder {out} --now 2025-07-01T18:00 --max-age-hours 0.5",
            "label",
        ),
        (
            "refresh-board --data {data} --folder {out} --board 1 --now 2025-09-01T12:00 --buckets 2",
            "page_id",
        ),
        ("restore-caches --data {data} --folder {out}", "file_path"),
        (
            "triage-pages --data {data} --folder {out} --tables prop_pages redesigned_pages",
            "last_ok_page_id",
        ),
        ("forecast --data {data} --folder {out} --start 2025-07-01", "predicted"),
        ("stream latest-lines --data {data} --folder {out} --buckets 3", "first_seen"),
        ("scrape-report --data {data} --folder {out}", "betting_options"),
        (
            "profile-pages --data {data} --folder {out} --names Ulv Drath",
            "name_elements",
        ),
        (
            "extract --data {data} --selectors 'nav li' p --fields text= link=a@href",
            "link",
        ),
        (
            "stream request-freshness --data {data} --folder {out} --files-per-batch 1",
            "fresh_snapshots",
        ),
    ],
)
def test_command(run, tmp_path, line, column):
    assert run(line, out=tmp_path / "out").dropna(subset=[column]).count() > 0


def test_end_to_end_from_raw_files_to_scores(
    run, small_data, medium_data, tmp_path, caplog
):
    paths = {name: tmp_path / name for name in ("files", "training", "model", "job")}
    paths["files"].mkdir()
    stat_files = read_table_rows(medium_data, "stat_files")
    for file in stat_files:
        (paths["files"] / file["file_name"]).write_bytes(file["csv_text"].encode())
    assert run("check-files --files {files}", **paths).count() == len(stat_files)

    build_summary_df = run(
        "build-training --data {files} --csv --folder {training} --seasons 2017 2018 2030",
        **paths,
    )
    assert sorted(summary.season for summary in build_summary_df.collect()) == [
        2017,
        2018,
    ]
    metrics = run(
        "train --folder {training} --model {model} --test-share 0.5", **paths
    ).first()
    assert metrics.test_count - metrics.train_count in (0, 1)
    assert all(
        word in caplog.text
        for word in ("2030", "median_value", "importance", "baseline_rmse")
    )

    request_count = len(read_table_rows(small_data, "score_requests"))
    assert run("score --data {data} --model {model}", **paths).count() == request_count
    prediction_df = run("predict --model {model} --age 25 --era unsure", **paths)
    assert_rows_equal(
        prediction_df.select("age_source", "era_source", "whip_source"),
        [("given", "invalid", "blank")],
    )
    assert (
        run(
            "stream-scores --data {data} --folder {job} --model {model}", **paths
        ).count()
        == request_count
    )


def test_end_to_end_from_saved_files_to_board(spark, run, tmp_path):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "page.html").write_bytes(
        make_page_html(row("Ann", make_cell_html("O", "4.5"))).encode() + b"\xff"
    )
    (tmp_path / "saved" / "cache.json").write_text(
        make_cache_json(datetime(2100, 1, 1), {"Bo": "2.5"})
    )
    paths = {"saved": tmp_path / "saved", "tables": tmp_path / "tables"}
    for command, table, expected_card in [
        ("import-pages", "prop_pages", (3, "page", "Ann", "K O/U: 4.5")),
        ("import-snapshots", "prop_snapshots", (3, "cache", "Bo", "K O/U: 2.5")),
    ]:
        run(command + " --files {saved} --board 3", **paths).write.parquet(
            f"{paths['tables']}/{table}.parquet"
        )
        board_df = run(
            "board --data {tables} --folder {out} --now 2100-01-01T00:30",
            out=tmp_path / table,
            **paths,
        )
        assert_rows_equal(
            board_df.select("board_id", "source", "pitcher", "label"), [expected_card]
        )


def test_existing_output_is_not_overwritten(spark, small_data, tmp_path, capsys):
    (tmp_path / "kept.txt").write_text("kept")
    assert (
        main(
            ["query", "heavy_pitchers", "--data", small_data, "--output", str(tmp_path)]
        )
        == 1
    )
    assert f"{tmp_path} exists already" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_user_error_prints_message_and_exits_nonzero(
    spark, small_data, tmp_path, capsys
):
    assert main(["score", "--data", small_data, "--model", str(tmp_path)]) == 1
    assert "no trained model" in capsys.readouterr().err
