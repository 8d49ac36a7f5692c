"""Evaluate model picks, line moves and odds calibration against settled lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.functions.numbers import label_comparison
from moundwork.functions.odds import implied_probability
from moundwork.operators.frames import alias_columns

EDGE_BAND_WIDTH = 0.5
PROBABILITY_BANDS = 20


def summarise_pick_results(settled_picks: DataFrame) -> DataFrame:
    """Aggregate pick results by side and absolute edge band, where `edge_from` is the band's lower bound.

    Expects the output of `outlook.compute_model_edges` after `settlement.settle_lines`. `hit_rate` excludes pushes.
    """
    result, pick = F.col("result"), F.col("pick")
    wins = F.count_if(result == pick)
    pushes = F.count_if(result == "push")
    band = F.floor(F.round(F.abs("edge"), 2) / EDGE_BAND_WIDTH) * EDGE_BAND_WIDTH
    return (
        settled_picks.filter((pick != "none") & F.col("strikeouts").isNotNull())
        .groupBy("pick", band.alias("edge_from"))
        .agg(
            *alias_columns(
                picks=F.count("*"),
                wins=wins,
                pushes=pushes,
                hit_rate=F.try_divide(wins, F.count("*") - pushes),
                model_mae=F.avg(F.abs(F.col("predicted") - F.col("strikeouts"))),
                line_mae=F.avg(F.abs(F.col("closing_line") - F.col("strikeouts"))),
            )
        )
    )


def summarise_line_moves(settled_movements: DataFrame) -> DataFrame:
    """Compare opening and closing line accuracy by direction of the intraday move: 'up', 'down' or 'level'.

    Expects the output of `lines.compute_daily_movement` after `settlement.settle_lines`. Over rates exclude pushes.
    """
    actual = F.col("strikeouts")
    direction = label_comparison(
        F.col("closing_line"), F.col("opening_line"), "up", "down", "level"
    )
    metrics = {"lines": F.count("*")}
    for line_type in ("opening", "closing"):
        line = F.col(f"{line_type}_line")
        metrics[f"{line_type}_mae"] = F.avg(F.abs(actual - line))
        metrics[f"{line_type}_over_rate"] = F.try_divide(
            F.count_if(actual > line), F.count_if(actual != line)
        )
    return (
        settled_movements.filter(actual.isNotNull())
        .groupBy(direction.alias("direction"))
        .agg(*alias_columns(**metrics))
    )


def compute_odds_calibration(settled_quotes: DataFrame) -> DataFrame:
    """Compute the observed over rate and each side's mean profit per unit bet, by band of fair over probability.

    Expects the output of `quotes.get_closing_quotes` after `settlement.settle_lines`. Pushes are excluded.
    """
    result = F.col("result")
    fair_probability = F.col("fair_over_probability")
    went_over = (result == "over").cast("double")

    def average_profit(side: str) -> Column:
        return F.avg(
            F.when(
                result == side, 1 / implied_probability(F.col(f"{side}_odds"))
            ).otherwise(0)
            - 1
        )

    band = F.floor(F.round(fair_probability * PROBABILITY_BANDS, 9)) / PROBABILITY_BANDS
    return (
        settled_quotes.filter(
            result.isin("over", "under") & fair_probability.isNotNull()
        )
        .groupBy(band.alias("probability_from"))
        .agg(
            *alias_columns(
                quotes=F.count("*"),
                mean_fair_over=F.avg(fair_probability),
                over_rate=F.avg(went_over),
                over_profit=average_profit("over"),
                under_profit=average_profit("under"),
            )
        )
    )
