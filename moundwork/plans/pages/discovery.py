"""Infer selectors for layouts that no longer parse, using values extracted from pages that still do.

A redesign changes the markup, but the same pitchers, lines and odds keep appearing, so previously extracted values
serve as labelled examples. In each new layout, the best candidate for a field is the selector whose elements contain
many of that field's examples and little else. The row selector is then the one whose elements contain exactly one
name together with its bets. Every CSS class of an element is a candidate; a class generated for a single page scores
low because it covers so little of its layout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moundwork.functions import markup
from moundwork.operators.frames import compute_once, alias_columns
from moundwork.operators.joins import lookup_join
from moundwork.operators.ranks import top_n_per_key
from moundwork.plans.pages import layout
from moundwork.plans.pages.triage import Quarantine
from moundwork.sources.html import parse_pages
from moundwork.sources.scratch import materialise, temporary_tables
from moundwork.sources.stored import PartitionLayout, StoredTable, keep_latest_by

# Key columns that identify a page's template.
LAYOUT_KEYS = ["site", "site_version"]
OPTION_FIELDS = ("line", "odds")
FIELDS = ("name", *OPTION_FIELDS)

# A selector is proposed for a field only if at least this fraction of its elements match one of the field's examples.
MIN_PRECISION = 0.4

_CANDIDATES_PER_PAGE = 5
_PAGES_PER_BATCH = 256
_PARSED_COLUMNS = ("shown_values", "reported")
_NODE_FIELDS = ["selectors", "leaf_text", "wraps", "descendants"]


def with_layout(pages: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the `site` and `site_version` columns if they are missing.

    `site` is derived from the URL host, and `site_version` from the page's name and odds selectors. Among selectors
    with similar scores on a page, the one that matches the most pages of the same site is chosen.
    """
    if "site" not in pages.columns:
        pages = pages.withColumn(
            "site", F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))
        )
    if "site_version" in pages.columns:
        return pages
    with temporary_tables() as persist_result:
        stats_df = _score_field_selectors(
            _parse_nodes(pages.withColumn("site_version", F.col("page_id"))), examples
        )
        candidates = _rank_selectors(
            stats_df.filter(F.col("field") != "line"), _CANDIDATES_PER_PAGE
        ).filter(F.col("score") > 0.9)
        candidates = materialise(
            candidates.withColumnRenamed("site_version", "page_id")
        )
        join_keys = ["site", "field", "selector"]
        counts_df = lookup_join(
            candidates, candidates.groupBy(*join_keys).count(), join_keys
        )
        best_selectors = top_n_per_key(
            counts_df, ["page_id", "field"], [F.desc("count"), "place"], 1
        )
        version = F.array_join(
            F.sort_array(F.collect_list(F.struct("field", "selector")))["selector"],
            ", ",
        )
        versions = persist_result(
            best_selectors.groupBy("page_id").agg(version.alias("site_version"))
        )
    return pages.join(versions, "page_id", "left").fillna("", "site_version")


def parse_default_layout(pages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Parse the fetched pages and return `keep_columns`, the `shown_values` of their rows and a `reported` flag.

    Pass the result to `extract_known_values` and `filter_unreported_pages` so that they share one parse of the crawl.
    `html` is null for reported pages, since they don't need to be parsed again.
    """
    if set(_PARSED_COLUMNS) <= set(pages.columns):
        return pages

    def extract_values(row: Column) -> Column:
        def build_entry(field: str, text: Column) -> Column:
            return F.struct(*alias_columns(field=F.lit(field), text=text))

        options = layout.betting_options(row, OPTION_FIELDS)
        entries = F.transform(
            options,
            lambda option: F.array(
                *(build_entry(name, option[name]) for name in OPTION_FIELDS)
            ),
        )
        return F.array_append(
            F.flatten(entries), build_entry("name", layout.NAME.read(row))
        )

    inner_selectors = [
        layout.NAME.selector,
        layout.CELL,
        *(layout.CELL_FIELDS[name].selector for name in OPTION_FIELDS),
    ]
    parsed_df = layout.extract_page_records(
        pages.filter(layout.is_fetched()),
        keep_columns,
        layout.ROW_SELECTORS,
        extract_values,
        False,
        inner_selectors,
    )
    has_name = F.exists(
        "records", lambda record: F.element_at(record, -1)["text"].isNotNull()
    )
    is_reported = has_name & F.col("selector_used").isin(*layout.REPORT_SELECTORS)
    parsed_df = parsed_df.select(
        *keep_columns,
        *alias_columns(shown_values=F.flatten("records"), reported=is_reported),
    )
    return (
        parsed_df.withColumn("html", F.when(~F.col("reported"), F.col("html")))
        if "html" in keep_columns
        else parsed_df
    )


def extract_known_values(pages: DataFrame) -> DataFrame:
    """Return (field, text, sightings) for the non-placeholder names, lines and odds on fetched default-layout pages."""
    values_df = (
        parse_default_layout(pages, [])
        .select(F.inline("shown_values"))
        .filter(layout.is_real_name(F.col("text")))
    )
    return values_df.groupBy("field", "text").agg(F.count("*").alias("sightings"))


def filter_unreported_pages(pages: DataFrame) -> DataFrame:
    """Return the fetched pages on which the scrape report finds no name."""
    return (
        parse_default_layout(pages, pages.columns)
        .filter(~F.col("reported"))
        .drop(*_PARSED_COLUMNS)
    )


def propose_selectors(
    pages: DataFrame, examples: DataFrame, proposals: int = 3
) -> DataFrame:
    """Return the top selectors for 'name', 'line', 'odds' and the enclosing 'row' for each layout in `pages`.

    `examples` is the materialised output of `extract_known_values`. `hits` counts the selector's `elements` that match
    an example of the field or, for rows, contain one name with its bets; `precision` is the hit rate. `place` is the
    rank by `score`, which is normalised to 1 for the best selector. The score increases with the hit count, the frequency
    of the matched values among the examples, the precision, and the precision of the selector's class across all tags.
    """
    with temporary_tables() as persist_result:
        nodes = materialise(_parse_nodes(with_layout(pages, examples)))
        fields_df = materialise(
            _rank_selectors(_score_field_selectors(nodes, examples), proposals)
        )
        return persist_result(
            fields_df.unionByName(
                _rank_selectors(
                    _score_row_selectors(nodes, get_best_selectors(fields_df)),
                    proposals,
                )
            )
        )


def get_best_selectors(proposals: DataFrame) -> DataFrame:
    """Return one row per layout with its top selector for `row`, `name`, `line` and `odds`, null where there is none."""
    aggregations = {
        name: F.max(F.when(F.col("field") == name, F.col("selector")))
        for name in ("row", *FIELDS)
    }
    return (
        proposals.filter(F.col("place") == 1)
        .groupBy(*LAYOUT_KEYS)
        .agg(*alias_columns(**aggregations))
    )


class RecoveryStore:
    """Storage for the `selectors` inferred per layout, the `rows` recovered with them, and a page `quarantine`."""

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        by_layout = PartitionLayout.by_hash(*LAYOUT_KEYS, buckets=1)
        by_time = PartitionLayout.by_period("fetched_at", period)
        self.selectors = StoredTable(
            spark,
            f"{path}/selectors",
            by_layout,
            combine=keep_latest_by(LAYOUT_KEYS, "revision"),
        )
        self.rows = StoredTable(
            spark,
            f"{path}/rows",
            by_time,
            combine=keep_latest_by(["page_id"], "revision"),
        )
        self.quarantine = Quarantine(spark, f"{path}/quarantine", period)

    def recover(
        self, pages: DataFrame, reference_pages: DataFrame, learn: bool = True
    ) -> DataFrame:
        """Return the rows recovered from `pages`, flagging those whose name also appears in `reference_pages`.

        If `learn` is false, the stored selectors are used unchanged. Recovered rows are upserted by `page_id`.
        """
        examples = materialise(extract_known_values(reference_pages))
        pages = with_layout(pages, examples)
        if learn:
            best_selectors = get_best_selectors(
                propose_selectors(pages, examples, proposals=1)
            )
            self.selectors.append(
                best_selectors.withColumn("revision", F.lit(self.selectors.version))
            )
        extracted_df = materialise(
            _extract_with_selectors(
                pages.filter(layout.is_fetched()), self.selectors.read()
            )
        )
        has_rows = F.size("records") > 0
        self.rows.append(
            extracted_df.filter(has_rows)
            .drop("html")
            .withColumn("revision", F.lit(self.rows.version))
        )
        quarantine_reason = {"source": F.lit("recovery"), "status": F.lit("no_rows")}
        self.quarantine.add(
            extracted_df.filter(~has_rows).withColumns(quarantine_reason)
        )

        known_names = examples.filter(F.col("field") == "name").select(
            F.col("text").alias("player_name"), "sightings"
        )
        recovered_df = lookup_join(
            layout.explode_records(extracted_df.drop("html")),
            known_names,
            ["player_name"],
        )
        record_columns = [
            "player_name",
            F.col("sightings").isNotNull().alias("known_name"),
            "lines",
            "odds",
        ]
        return recovered_df.select(
            "page_id", "row_index", "board_id", "fetched_at", *record_columns
        )


def _parse_nodes(pages: DataFrame) -> DataFrame:
    parsed_df = parse_pages(
        pages.filter(layout.is_fetched()), LAYOUT_KEYS, _NODE_FIELDS
    )
    return parsed_df.select(*LAYOUT_KEYS, F.col("elements").alias("nodes"))


def _score_field_selectors(nodes: DataFrame, examples: DataFrame) -> DataFrame:
    elements = nodes.select(*LAYOUT_KEYS, F.inline("nodes")).withColumnRenamed(
        "leaf_text", "text"
    )
    elements = elements.withColumn("selector", F.explode("selectors"))
    text_counts = elements.groupBy(*LAYOUT_KEYS, "selector", "text").agg(
        *alias_columns(count=F.count("*"), wrappers=F.count_if("wraps"))
    )
    example_counts = (
        examples.groupBy("text").pivot("field", list(FIELDS)).sum("sightings")
    )
    count = F.col("count")

    def aggregate_hits(field: str) -> Column:
        hits = F.sum(F.when(F.col(field).isNotNull(), count).otherwise(0))
        return F.struct(
            *alias_columns(
                field=F.lit(field),
                hits=hits,
                evidence=F.sum(count * F.col(field).cast("double")),
            )
        )

    aggregations = alias_columns(
        elements=F.sum(count),
        wrappers=F.sum("wrappers"),
        tallies=F.array(*map(aggregate_hits, FIELDS)),
    )
    stats_df = (
        lookup_join(materialise(text_counts), example_counts, ["text"])
        .groupBy(*LAYOUT_KEYS, "selector")
        .agg(*aggregations)
    )
    field_stats_df = stats_df.select("*", F.inline("tallies"))

    # A CSS class shared by all fields is a weak signal, even if combining it with a tag happens to isolate one field.
    class_window = Window.partitionBy(
        *LAYOUT_KEYS, "field", F.regexp_extract("selector", r"\.(.*)", 1)
    )
    precision_columns = {
        "precision": F.col("hits") / F.col("elements"),
        "class_precision": F.sum("hits").over(class_window)
        / F.sum("elements").over(class_window),
    }
    return field_stats_df.withColumns(precision_columns).filter(
        F.col("precision") >= MIN_PRECISION
    )


def _score_row_selectors(nodes: DataFrame, field_selectors: DataFrame) -> DataFrame:
    """Score candidate row selectors. Precision only counts elements that contain a name, since no others yield a row."""

    def count_row_matches(batch: pa.RecordBatch) -> pa.Table:
        elements = batch["nodes"].flatten()
        page_idx = pc.list_parent_indices(batch["nodes"]).to_numpy()
        selector_lists = elements.field("selectors")
        selectors = selector_lists.flatten()
        element_idx = pc.list_parent_indices(selector_lists).to_numpy()
        last_descendant_idx = (
            np.arange(len(elements)) + elements.field("descendants").to_numpy()
        )

        def count_descendant_matches(field: str) -> np.ndarray:
            matches = np.asarray(
                pc.equal(selectors, batch[field].take(page_idx[element_idx])).fill_null(
                    False
                )
            )
            cumulative_matches = np.cumsum(
                np.bincount(element_idx[matches], minlength=len(elements)) > 0
            )
            return cumulative_matches[last_descendant_idx] - cumulative_matches

        name_counts = count_descendant_matches("name")
        bet_counts = sum(map(count_descendant_matches, OPTION_FIELDS))
        has_no_bet_selectors = np.all(
            [batch[field].is_null().to_numpy(False) for field in OPTION_FIELDS], 0
        )[page_idx]
        is_row = (name_counts == 1) & ((bet_counts > 0) | has_no_bet_selectors)
        flags = pa.table(
            {
                "page": page_idx[element_idx],
                "selector": selectors,
                "row": is_row[element_idx],
                "name": name_counts[element_idx] > 0,
            }
        )
        arrow_aggregations = [([], "count_all"), ("row", "sum"), ("name", "sum")]
        counts = flags.group_by(["page", "selector"], use_threads=False).aggregate(
            arrow_aggregations
        )
        layout_columns = {
            name: batch[name].take(counts["page"]) for name in LAYOUT_KEYS
        }
        count_columns = {
            name: counts[name].cast(pa.int64())
            for name in ("count_all", "row_sum", "name_sum")
        }
        return pa.table(
            {**layout_columns, "selector": counts["selector"], **count_columns}
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                yield from count_row_matches(
                    batch.slice(start, _PAGES_PER_BATCH)
                ).to_batches()

    pages = lookup_join(nodes, field_selectors, LAYOUT_KEYS).filter(
        F.col("name").isNotNull()
    )
    schema = (
        pages.select(*LAYOUT_KEYS)
        .schema.add("selector", "string")
        .add("count_all", "long")
    )
    counts_df = pages.mapInArrow(
        process_batches, schema.add("row_sum", "long").add("name_sum", "long")
    )
    hits = F.sum("row_sum")
    precision = F.try_divide(hits, F.sum("name_sum"))
    aggregations = alias_columns(
        elements=F.sum("count_all"), hits=hits, evidence=hits, precision=precision
    )
    stats_df = (
        counts_df.groupBy(*LAYOUT_KEYS, "selector")
        .agg(*aggregations)
        .withColumn("class_precision", F.col("precision"))
    )
    return stats_df.filter(F.col("hits") > 0).withColumns(
        {"field": F.lit("row"), "wrappers": F.lit(0)}
    )


def _rank_selectors(stats_df: DataFrame, proposals: int) -> DataFrame:
    """Return the top selectors per layout and field, breaking ties by fewest elements, fewest wrappers, then longest selector."""
    partition_keys = [*LAYOUT_KEYS, "field"]
    scored_df = stats_df.withColumn(
        "score",
        F.col("evidence") * F.pow(F.col("precision") * F.col("class_precision"), 2),
    )
    sort_order = [
        F.desc("score"),
        "elements",
        "wrappers",
        F.length("selector").desc(),
        "selector",
    ]
    top_selectors = top_n_per_key(scored_df, partition_keys, sort_order, proposals)
    normalised_score = (
        F.col("score") / F.max("score").over(Window.partitionBy(*partition_keys))
    ).alias("score")
    return top_selectors.select(
        *partition_keys,
        "place",
        "selector",
        "elements",
        "hits",
        "precision",
        normalised_score,
    )


def _extract_with_selectors(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Extract each page's `records` with its layout's selectors, keeping `html` only for pages with no records."""
    page_columns = ["page_id", "board_id", "fetched_at"]
    parsed_df = parse_pages(
        lookup_join(pages, selectors, LAYOUT_KEYS),
        [*page_columns, "html", "row", *FIELDS],
        markup.SEARCH_FIELDS,
    )

    def extract_record(row: Column) -> Column:
        names, lines, odds = (
            F.transform(markup.select_dynamic(F.col(name), row), markup.text)
            for name in FIELDS
        )
        return F.struct(
            *alias_columns(player_name=F.get(names, 0), lines=lines, odds=odds)
        )

    records = F.filter(
        F.transform(markup.select_dynamic(F.col("row")), extract_record),
        lambda row: row["player_name"].isNotNull(),
    )
    html = F.when(F.size("records") == 0, F.col("html")).alias("html")
    return compute_once(parsed_df, records=records).select(
        *page_columns, "records", html
    )
