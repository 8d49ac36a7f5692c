import math
import re
from collections import Counter
from datetime import date
from statistics import fmean
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from moundwork.plans.betting import outlook, over_model, queries, review, settlement
from moundwork.plans.model.forest import StrikeoutModel
from moundwork.plans.pages.queries import page_quotes
from moundwork.plans.pages.quotes import get_closing_quotes
from moundwork.plans.pitches.games import aggregate_game_lines
from moundwork.plans.seasons.queries import pitcher_season_totals
from moundwork.plans.seasons.sources import standardise_basic
from moundwork.plans.seasons.totals import aggregate_season_totals
from moundwork.sources.snapshots import valid_snapshots
from moundwork.sources.tables import read_tables
from moundwork.statements import statement
from tests.builders import (
    NOON,
    minutes_after_noon,
    make_basic_stats_df,
    make_cache_json,
    pitches,
    snapshots,
)
from tests.support import assert_rows_equal, write_tables, run_sql

CUTOFF = date(2025, 7, 1)


def make_pitcher_register_df(spark, *names):
    return spark.createDataFrame(
        list(enumerate(names, start=7)), "pitcher long, name string"
    )


def make_closing_lines_df(spark, lines):
    return outlook.get_closing_lines_with_names(
        snapshots(spark, {"json_text": make_cache_json(NOON, lines)})
    )


def test_settlement_uses_first_game_of_uniquely_matched_pitcher(spark):
    strikeout = {"game_date": NOON.date(), "outcome": "strikeout"}
    games_df = aggregate_game_lines(
        pitches(
            spark, strikeout, strikeout | {"game_id": 2}, strikeout | {"game_id": 2}
        )
    )
    lines_df = make_closing_lines_df(
        spark,
        {
            "Ánn": "1",
            "Ann ": "0.5",
            "Ann": "1.5",
            "ann": "1",
            "Bo": "1",
            "Cy": "1",
            "ゾ": "1",
        },
    )
    settled_df = settlement.settle_lines(
        lines_df,
        make_pitcher_register_df(spark, "Ann", "Bo", "Bo ", "Cy", ""),
        games_df,
    )
    assert_rows_equal(
        settled_df.select("pitcher", "pitcher_id", "game_id", "result"),
        [
            ("Ánn", 7, 1, "push"),
            ("Ann ", 7, 1, "over"),
            ("Ann", 7, 1, "under"),
            ("Cy", 10, None, "no_game"),
        ]
        + [(name, None, None, "unknown_pitcher") for name in ("ann", "Bo", "ゾ")],
    )
    untrained_df = over_model.predict_over_probabilities(
        settled_df,
        games_df,
        aggregate_season_totals(standardise_basic(make_basic_stats_df(spark))),
        CUTOFF,
    )
    assert_rows_equal(
        untrained_df.select("went_over", "base_rate", "over_probability"),
        [(True, 0.5, 0.5), (False, 0.5, 0.5)],
    )


def test_last_season_comparison_excludes_current_season(spark):
    stats_df = make_basic_stats_df(
        spark,
        {"season": 2022, "so": 10},
        {"season": 2023, "so": 45},
        {"season": 2025},
        {"season": 2025, "name": "Bo"},
    )
    comparison_df = outlook.compare_to_last_season(
        make_closing_lines_df(spark, {"Ann Arm": "4.5", "Bo": "4.5"}),
        aggregate_season_totals(standardise_basic(stats_df)),
    )
    assert_rows_equal(
        comparison_df.select("pitcher", "stats_season", "lean"),
        [("Ann Arm", 2023, "even"), ("Bo", None, "unknown")],
    )


def test_name_matching_counts_ties_only_at_minimum_distance(spark):
    snapshots_df = valid_snapshots(
        snapshots(
            spark,
            {
                "json_text": make_cache_json(
                    NOON, {}, ["ANN ARM", "Xnn Arm", "Nobody", "TBD", " "]
                )
            },
        )
    )
    matches_df = settlement.match_board_names(
        snapshots_df,
        make_pitcher_register_df(
            spark, "Ann Army", "Ánn Arm", "ann arm", "Inn Arm", None
        ),
    )
    assert_rows_equal(
        matches_df,
        [
            ("ANN ARM", 8, "Ann Arm", 0, 2),
            ("Xnn Arm", 8, "Ann Arm", 1, 3),
            ("Nobody", None, None, None, 0),
        ],
    )


def test_pick_results_are_grouped_by_side_and_edge_size(spark):
    picks_df = spark.createDataFrame(
        [
            ("over", 0.25, 5.25, 5.0, 7, "over"),
            ("over", 0.25, 5.25, 5.0, 5, "push"),
            ("over", 0.25, 5.25, 5.0, 4, "under"),
            ("under", 3.6 - 4.1, 3.6, 4.1, 3, "under"),
            ("under", -1.0, 4.0, 5.0, None, "no_game"),
            ("none", 0.0, 5.0, 5.0, 6, "over"),
        ],
        "pick string, edge double, predicted double, closing_line double, strikeouts long, result string",
    )
    expected = [
        ("over", 0.0, 3, 1, 1, 0.5, 3.25 / 3, 1.0),
        ("under", 0.5, 1, 1, 0, 1.0, 0.6, 1.1),
    ]
    assert_rows_equal(review.summarise_pick_results(picks_df), expected)


def test_pick_results_cover_only_settled_lines(spark, medium_data):
    result_counts = Counter(
        row[-1] for row in run_sql(medium_data, statement("line_settlement")).fetchall()
    )
    rows = queries.model_pick_results(spark, medium_data).collect()
    assert (
        0
        < sum(row.picks for row in rows)
        <= result_counts["over"] + result_counts["under"] + result_counts["push"]
    )
    for side in ("over", "under"):
        assert sum(row.wins for row in rows if row.pick == side) <= result_counts[side]


def test_pick_model_trains_on_all_prior_samples_without_leakage(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        season_basic=make_basic_stats_df(
            spark, *[{"season": 2024, "so": 70}, {"season": 2025, "so": 0}] * 20
        ),
        prop_snapshots=snapshots(
            spark, {"json_text": make_cache_json(NOON, {"Ann Arm": "6.5"})}
        ),
        player_register=spark.createDataFrame(
            [(7, "Ann Arm")], "pitcher bigint, name string"
        ),
        pitch_events=pitches(
            spark, *[{"game_date": NOON.date(), "outcome": "strikeout"}] * 9
        ),
    )
    with patch.object(StrikeoutModel, "fit", wraps=StrikeoutModel.fit) as fit_spy:
        assert_rows_equal(
            queries.model_pick_results(spark, data_dir),
            [("over", 0.5, 1, 1, 0, 1.0, 2.0, 2.5)],
        )
    assert_rows_equal(
        fit_spy.call_args.args[0].select("season", "held_out"), [(2024, False)] * 20
    )


def test_lines_are_kept_with_no_pick_when_training_data_is_empty(spark, tmp_path):
    snapshots_df = snapshots(
        spark, {"json_text": make_cache_json(NOON, {"Ann Arm": "6.5"})}
    )
    data_dir = write_tables(
        tmp_path,
        season_basic=make_basic_stats_df(spark, {"g": 0}),
        prop_snapshots=snapshots_df,
    )
    assert_rows_equal(
        queries.model_line_edges(spark, data_dir),
        [(1, NOON.date(), "Ann Arm", 6.5, *[None] * 5, "none")],
    )


def test_forecast_uses_only_prior_days(spark, tmp_path):
    def run_forecast(subdir, *games):
        pitch_events = (
            {
                "game_id": game_id,
                "pitcher": pitcher,
                "game_date": date(2025, *month_day),
                "outcome": "strikeout",
            }
            for game_id, (pitcher, month_day, strikeouts) in enumerate(games)
            for _ in range(strikeouts)
        )
        (tmp_path / subdir).mkdir()
        register_df = spark.createDataFrame(
            [(7, "Ann Arm")], "pitcher bigint, name string"
        )
        tables = {
            "pitch_events": pitches(spark, *pitch_events),
            "player_register": register_df,
        }
        data_dir = write_tables(
            tmp_path / subdir, season_basic=make_basic_stats_df(spark, {}), **tables
        )
        return [
            row[4:]
            for row in sorted(
                queries.game_strikeout_forecast(spark, data_dir).collect()
            )
        ]

    prior_games = [(7, (6, 1), 2), (7, (6, 6), 5), (8, (6, 1), 8)]
    first, second, new_pitcher = run_forecast(
        "one", *prior_games, (7, (7, 1), 1), (7, (7, 1), 9), (9, (7, 1), 3)
    )
    assert (
        first == second
        and first[:2] == (2, 3.5)
        and new_pitcher[:2] == (0, 5.0)
        and new_pitcher[2] >= 0
    )
    assert run_forecast("other", *prior_games, (7, (7, 1), 20)) == [first]
    assert run_forecast("untrained", (7, (7, 1), 4), (7, (7, 2), 1)) == [
        (0, 0.0, 0.0),
        (1, 4.0, 4.0),
    ]


def test_forecast_outperforms_pitcher_mean_baseline(spark, data_root):
    rows = queries.game_strikeout_forecast(spark, str(data_root / "sf0.1")).collect()
    mean_squared_errors = [
        fmean((row[column] - row.strikeouts) ** 2 for row in rows)
        for column in ("predicted", "baseline")
    ]
    assert mean_squared_errors[0] < 0.98 * mean_squared_errors[1]


def test_pairing_audit_validates_pairs_against_same_day_games(spark, tmp_path):
    register_names = ["Ann", "Bo", "Cy", "Di", "Ed", "Twin", "Twin", "TBD"]
    board_names = [
        "Ánn",
        "Bo",
        "Ann",
        "Cy",
        "Ann",
        "Di",
        "Di",
        "Ed",
        "Bo",
        " Bo",
        "Ann",
        "Twin",
        "Cy",
    ]
    games = [
        (0, 5, NOON.date()),
        (1, 5, NOON.date()),
        (2, 6, NOON.date()),
        (3, 4, date(2025, 6, 30)),
    ]
    data_dir = write_tables(
        tmp_path,
        prop_snapshots=snapshots(
            spark,
            *[{"snapshot_id": 1, "json_text": make_cache_json(NOON, {}, board_names)}]
            * 2,
        ),
        player_register=spark.createDataFrame(
            list(enumerate(register_names)), "pitcher bigint, name string"
        ),
        pitch_events=pitches(
            spark,
            *(dict(zip(("pitcher", "game_id", "game_date"), game)) for game in games),
        ),
    )
    assert [
        row[5:]
        for row in sorted(queries.board_pairing_audit(spark, data_dir).collect())
    ] == [
        (0, 1, "confirmed", 5),
        (0, 2, "mispaired", None),
        (0, 3, "one_sided", None),
        (3, 4, "untracked", None),
        (1, 1, "same_pitcher", None),
        (0, None, "unknown_pitcher", None),
        (2, None, "unknown_pitcher", None),
    ]


def test_pairing_audit_applies_corrections_without_shuffling_props_or_partial_pitch_aggregates(
    spark, tmp_path
):
    cache_json = make_cache_json(
        NOON, {"Ann": "4.5"}, ["Ann", "Bo", "Ann", "Cy", "Ann", "Di", ""]
    )
    snapshot_rows = [
        {"snapshot_id": n, "json_text": text}
        for n, text in enumerate([cache_json, make_cache_json(NOON, {}), None])
    ]
    pitch_rows = [
        {"pitcher": n, "at_bat_number": n, "pitch_number": 1, "game_date": NOON.date()}
        for n in range(7, 11)
    ]
    pitch_rows += [
        pitch_rows[2] | {"pitcher": None, "loaded_at": minutes_after_noon(1)}
    ]
    pitch_rows += [
        pitch_rows[3]
        | {"game_date": date(2025, 6, 30), "loaded_at": minutes_after_noon(1)}
    ]
    data_dir = write_tables(
        tmp_path,
        prop_snapshots=snapshots(spark, *snapshot_rows, *snapshot_rows),
        player_register=make_pitcher_register_df(spark, "Ann", "Bo", "Cy", "Di", None),
        pitch_events=pitches(spark, *pitch_rows, *pitch_rows),
    )
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        audit_df = queries.board_pairing_audit(spark, data_dir)
    assert [row[5:] for row in sorted(audit_df.collect())] == [
        (7, 8, "confirmed", 1),
        (7, 9, "one_sided", None),
        (7, 10, "one_sided", None),
        (None, None, "unknown_pitcher", None),
    ]
    physical_plans = "".join(
        call.args[0]._df._jdf.queryExecution().executedPlan().toString()
        for call in write_spy.call_args_list
    )
    assert (
        "first(all_pitchers" in physical_plans and "first(props" not in physical_plans
    )
    assert not re.search(r"Exchange .*\n.*partial_max_by", physical_plans)


def test_line_moves_are_evaluated_against_opening_and_closing_lines(spark):
    rows = [
        (4.5, 5.0, 5),
        (4.5, 6.5, 7),
        (5.5, 5.5, 2),
        (6.0, 5.0, 5),
        (3.5, 2.5, None),
    ]
    settled_df = spark.createDataFrame(
        rows, "opening_line double, closing_line double, strikeouts bigint"
    )
    assert_rows_equal(
        review.summarise_line_moves(settled_df),
        [
            ("up", 2, 1.5, 1.0, 0.25, 1.0),
            ("level", 1, 3.5, 0.0, 3.5, 0.0),
            ("down", 1, 1.0, 0.0, 0.0, None),
        ],
    )


def test_closing_odds_calibration(spark, medium_data):
    sql = f"""SELECT name, game_date, arg_min(strikeouts, game_id) FROM ({statement('pitcher_game_log')})
        WHERE name IN (SELECT name FROM ({statement('register_names')}) GROUP BY name HAVING count(*) = 1)
        GROUP BY ALL"""
    strikeout_lookup = {
        (name, game_date): strikeouts
        for name, game_date, strikeouts in run_sql(medium_data, sql).fetchall()
    }

    def calculate_profit(odds, won):
        return -1 if not won else odds / 100 if odds > 0 else -100 / odds

    bets_by_band = {}
    for quote in get_closing_quotes(page_quotes(spark, medium_data)).dropna().collect():
        strikeouts, fair_probability = (
            strikeout_lookup.get((quote.name, quote.quote_date), quote.line),
            quote.fair_over_probability,
        )
        if strikeouts != quote.line:
            went_over = strikeouts > quote.line
            bet = (
                fair_probability,
                went_over,
                calculate_profit(quote.over_odds, went_over),
                calculate_profit(quote.under_odds, not went_over),
            )
            bets_by_band.setdefault(
                math.floor(round(fair_probability * 20, 9)) / 20, []
            ).append(bet)
    expected = [
        (band, len(bets), *map(fmean, zip(*bets)))
        for band, bets in bets_by_band.items()
    ]
    assert expected
    assert_rows_equal(queries.closing_odds_calibration(spark, medium_data), expected)


def test_over_probabilities_outperform_base_rate_after_cutoff(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    decided_lines = [
        row
        for row in run_sql(data_dir, statement("line_settlement")).fetchall()
        if row[-1] in ("over", "under")
    ]
    train_labels = [row[-1] for row in decided_lines if row[1] < CUTOFF]
    base_rate = (train_labels.count("over") + 1) / (len(train_labels) + 2)
    rows = queries.over_probability_model(spark, data_dir).collect()
    assert_rows_equal(
        [row[:6] for row in rows],
        [
            (*row[:4], row[-1] == "over", base_rate)
            for row in decided_lines
            if row[1] >= CUTOFF
        ],
    )

    def log_loss(column):
        return -fmean(
            math.log(row[column] if row.went_over else 1 - row[column]) for row in rows
        )

    assert log_loss("over_probability") < log_loss("base_rate")


def test_over_probabilities_use_only_prior_days_and_seasons(spark, medium_data):
    snapshots_df, register_df, pitches_df = read_tables(
        spark, medium_data, "prop_snapshots", "player_register", "pitch_events"
    )
    lines_df = outlook.get_closing_lines_with_names(snapshots_df)
    games_df = aggregate_game_lines(pitches_df)
    totals_df = pitcher_season_totals(spark, medium_data)

    def predict_probabilities(games_df, totals_df):
        rows = over_model.predict_over_probabilities(
            settlement.settle_lines(lines_df, register_df, games_df),
            games_df,
            totals_df,
            CUTOFF,
        ).collect()
        return {row[:3]: row.over_probability for row in rows}

    def inflate_strikeouts(df, condition):
        return df.withColumn(
            "strikeouts", F.when(condition, 99).otherwise(F.col("strikeouts"))
        )

    before = predict_probabilities(games_df, totals_df)
    median_date = sorted(key[1] for key in before)[len(before) // 2]
    after = predict_probabilities(
        inflate_strikeouts(games_df, F.col("game_date") >= median_date),
        inflate_strikeouts(totals_df, F.col("season") >= 2025),
    )
    unaffected_keys = [key for key in before if key[1] <= median_date]
    assert_rows_equal(
        [(*key, after[key]) for key in unaffected_keys],
        [(*key, before[key]) for key in unaffected_keys],
    )
    assert any(after[key] > before[key] for key in before)
