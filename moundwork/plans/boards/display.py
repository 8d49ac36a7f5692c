"""What a board shows for a snapshot. Its list is read in pairs: away and home pitcher of game 1, and so on."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.functions.times import HOUR, format_long_date, is_fresh, local_time
from moundwork.operators.frames import compute_once, alias_columns, union_by_name
from moundwork.operators.ranks import top_n_per_key
from moundwork.operators.selection import filter_by_keys
from moundwork.plans.boards.refresh import (
    BoardCaches,
    lookup_pitcher_lines,
    page_snapshots,
)
from moundwork.plans.pages.layout import TBD_NAME
from moundwork.sources.scratch import materialise
from moundwork.sources.snapshots import parse_snapshots

NO_LINE = "Not Available"
LABEL_PREFIX = "K O/U: "


def pitcher_cards() -> Column:
    """A snapshot's (pitcher, line, game_no, side) for each list entry that is a real pitcher with a line."""

    def card(line: Column, position: Column) -> Column:
        return F.struct(
            *alias_columns(
                pitcher=F.get("all_pitchers", position),
                line=line,
                game_no=(position / 2).cast("int") + 1,
                side=F.when(position % 2 == 0, "away").otherwise("home"),
            )
        )

    entries = F.transform(
        lookup_pitcher_lines(F.col("all_pitchers"), F.col("props")), card
    )
    return F.filter(
        entries,
        lambda entry: (entry["pitcher"] != TBD_NAME) & (entry["line"] != NO_LINE),
    )


def _game_count() -> Column:
    return F.ceil(F.size("all_pitchers") / 2).cast("int")


def games(snapshots: DataFrame, *keep: Column) -> DataFrame:
    """One row per game of each valid snapshot, with both lines. The list has no teams or times to show."""
    unpaired = F.size("all_pitchers") % 2
    padded = snapshots.withColumn(
        "pitchers", F.concat("all_pitchers", F.array_repeat(F.lit(TBD_NAME), unpaired))
    )
    # As ordinary columns the lines are dropped where they aren't used, and `props` with them from any earlier shuffle.
    with_lines = padded.withColumn(
        "lines", lookup_pitcher_lines(F.col("pitchers"), F.col("props"))
    )
    numbered = with_lines.withColumn(
        "game_no", F.explode(F.sequence(F.lit(1), F.nullif(_game_count(), F.lit(0))))
    )

    sides = {"away": 2 * F.col("game_no") - 2, "home": 2 * F.col("game_no") - 1}
    pitchers = {f"{side}_pitcher": F.get("pitchers", at) for side, at in sides.items()}
    lines = {
        f"{side}_strikeouts": F.coalesce(F.get("lines", at), F.lit(NO_LINE))
        for side, at in sides.items()
    }
    rows = numbered.select(
        "snapshot_id", "game_no", "board_id", *alias_columns(**pitchers, **lines), *keep
    )
    return rows.withColumns(
        {name: F.lit(TBD_NAME) for name in ("away_team", "home_team", "game_time")}
    )


def build_board_headers(snapshots: DataFrame) -> DataFrame:
    """The counts and the date at the top of the board, once for each valid one of the parsed snapshots."""

    def on_side(side: str) -> Column:
        return F.size(F.filter("cards", lambda card: card["side"] == side))

    counts = compute_once(
        snapshots.filter(F.col("snapshot_time").isNotNull()), cards=pitcher_cards()
    ).select(
        "snapshot_id",
        "board_id",
        *alias_columns(
            games=_game_count(),
            pitchers_with_props=F.size("cards"),
            away_with_props=on_side("away"),
            home_with_props=on_side("home"),
            is_empty=F.size("all_pitchers") == 0,
            date_label=format_long_date(F.col("snapshot_time")),
        ),
    )
    return counts.distinct()


def serve_boards(
    snapshot_files: DataFrame | None,
    pages: DataFrame,
    caches: BoardCaches,
    now: datetime,
    max_age: timedelta = HOUR,
) -> DataFrame:
    """Every board's cards at `now`: from its cache if that is fresh, else from its newest page.

    A board's cache is the last file it received, in `snapshot_files` or in `caches`; a missing or unreadable
    one is stale. A board served from a page gets a new snapshot in `caches`, stamped `now`.
    """
    moment = local_time(now)
    candidates = caches.as_snapshot_files().filter(F.col("received_at") <= moment)
    if snapshot_files is not None:
        candidates = candidates.unionByName(
            _newest(snapshot_files, "snapshot_id", "received_at", moment)
        )
    last_files = top_n_per_key(
        parse_snapshots(candidates),
        ["board_id"],
        [F.desc("received_at"), F.desc("snapshot_id")],
        1,
    )
    cached = materialise(
        last_files.filter(is_fresh(F.col("snapshot_time"), moment, max_age))
    )

    scraped = page_snapshots(
        _newest(pages, "page_id", "fetched_at", moment, except_boards=cached)
    )
    scraped = materialise(scraped.withColumn("snapshot_time", moment))
    caches.save(scraped)

    served = union_by_name(
        [
            cached.withColumn("source", F.lit("cache")),
            scraped.withColumn("source", F.lit("page")),
        ]
    )
    counts = {"games": _game_count(), "pitchers_with_props": F.size("cards")}
    boards = compute_once(served, cards=pitcher_cards()).withColumns(counts)
    return boards.select("*", F.inline("cards")).select(
        "board_id",
        "game_no",
        "side",
        "source",
        "pitcher",
        F.concat(F.lit(LABEL_PREFIX), "line").alias("label"),
        "games",
        "pitchers_with_props",
        format_long_date(moment).alias("date_label"),
    )


def _newest(
    table: DataFrame,
    row_id: str,
    time: str,
    now: Column,
    except_boards: DataFrame | None = None,
) -> DataFrame:
    """Each board's last row up to `now`. It is chosen by its keys alone, so the text of all others is never moved."""
    keys = table.select("board_id", time, row_id).filter(F.col(time) <= now)
    newest = top_n_per_key(keys, ["board_id"], [F.desc(time), F.desc(row_id)], 1)
    if except_boards is not None:
        newest = newest.join(except_boards, "board_id", "left_anti")
    return filter_by_keys(table, newest, row_id, time)
