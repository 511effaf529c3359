"""Live dashboard metrics, all derived from the changelog's current counts."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.functions.columns import percent, sum_or_zero
from shoptide.functions.labels import format_percent, sentence_case
from shoptide.functions.shop import FUNNEL_TYPES, is_type
from shoptide.operators.joins import blocked_cross_join
from shoptide.operators.ordered import running_sum, with_running_aggregates
from shoptide.sources.changelog import KPI_KEY, read_changelog, get_snapshot
from shoptide.sources.workspace import materialize

RECENT_ROWS = 20

# Pie slices below this percentage are too thin to fit a label.
MIN_LABELLED_SHARE = 5.0


def sort_chronologically(counts: DataFrame) -> DataFrame:
    return counts.orderBy(*KPI_KEY)


def compute_type_totals(counts: DataFrame) -> DataFrame:
    """Return the all-time ``total`` for each event type."""
    return counts.groupBy("event_type").agg(F.sum("event_count").alias("total"))


def build_tiles(totals: DataFrame) -> DataFrame:
    """Return the totals with a display ``label`` for each event type's tile."""
    return totals.select(
        "event_type", sentence_case("event_type").alias("label"), "total"
    )


def with_share(totals: DataFrame) -> DataFrame:
    """Add ``share_pct``, the percentage of the grand total, or null if the grand total is 0."""
    return totals.withColumn(
        "share_pct", percent("total", totals.agg(F.sum("total")).scalar())
    )


def build_pie_chart(totals: DataFrame) -> DataFrame:
    """Return the totals with their percentage share, slice label and legend label."""
    share = F.col("share_pct")
    share_label = format_percent("share_pct")
    return with_share(totals).withColumns(
        {
            "slice_label": F.when(share < MIN_LABELLED_SHARE, "").otherwise(
                share_label
            ),
            "legend_label": F.concat(
                "event_type", F.lit(" ("), share_label, F.lit(")")
            ),
        }
    )


def build_trend(counts: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Pivot to one row per observed window, with a zero-filled ``<type>_count`` per event type.

    If ``types`` is given, all other types are summed into ``other_count``. Otherwise every
    distinct type gets a column, sorted by name.
    """
    by_window = counts.groupBy("window_start")
    if types is not None:
        conditions = [*map(is_type, types), ~is_type(*types)]
        pivoted = by_window.agg(
            *(sum_or_zero("event_count", where=cond) for cond in conditions)
        )
        return pivoted.toDF("window_start", *_count_column_names([*types, "other"]))
    # This collects only one name per output column.
    pivot_values = sorted(
        name for (name,) in counts.select("event_type").distinct().collect()
    )
    pivoted = by_window.pivot("event_type", pivot_values).sum("event_count")
    filled = pivoted.toDF(
        "window_start", *(f"cell_{n}" for n in range(len(pivot_values)))
    ).fillna(0)
    return filled.toDF("window_start", *_count_column_names(pivot_values))


def _count_column_names(types: Sequence[str]) -> list[str]:
    """Build unique count column names. Spark ignores case, so case variants get a numeric suffix.

    The last variant has no suffix: sorted ``View``, ``view`` give ``View_count_2``, ``view_count``.
    """
    name_counts: Counter[str] = Counter()
    names = []
    for name in reversed(types):
        name_counts[name.lower()] += 1
        occurrence = name_counts[name.lower()]
        names.append(
            f"{name}_count" if occurrence == 1 else f"{name}_count_{occurrence}"
        )
    return names[::-1]


def compute_running_totals(
    counts: DataFrame, types: DataFrame | None = None
) -> DataFrame:
    """Return each type's ``running_total`` at every observed window, treating missing counts as 0.

    ``types`` may include extra columns per type. Materialize ``counts``, as it is read repeatedly.
    """
    if types is None:
        types = counts.select("event_type").distinct()
    grid = blocked_cross_join(counts.select("window_start").distinct(), types)
    filled = grid.join(counts.drop("window_end"), list(KPI_KEY), "left").fillna(
        0, "event_count"
    )
    total = running_sum("event_count")
    return with_running_aggregates(
        materialize(filled), ["event_type"], ["window_start"], running_total=total
    )


def get_latest_rows(counts: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the latest ``limit`` rows with a 1-based ``row_rank``. This may split a time window."""
    sort_order = (F.desc("window_start"), "event_type")
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("row_rank")
    return counts.orderBy(*sort_order).limit(limit).select(rank, "*")


@dataclass(frozen=True)
class Dashboard:
    """Dashboard views over a single snapshot, so they stay consistent as the changelog grows."""

    counts: DataFrame

    @classmethod
    def refresh(cls, spark: SparkSession, changelog_path: str) -> "Dashboard":
        """Reload the full changelog. A missing or empty changelog produces empty views."""
        return cls(materialize(get_snapshot(read_changelog(spark, changelog_path))))

    def views(
        self, trend_types: Sequence[str] | None = FUNNEL_TYPES
    ) -> dict[str, DataFrame]:
        """Return one DataFrame per panel, with time series sorted chronologically.

        Event types are free text, so by default the trend shows the funnel types plus "other".
        """
        totals = compute_type_totals(self.counts)
        return {
            "tiles": build_tiles(totals),
            "pie": build_pie_chart(totals),
            "trend": build_trend(self.counts, trend_types).orderBy("window_start"),
            "growth": sort_chronologically(compute_running_totals(self.counts)),
            "recent": get_latest_rows(self.counts),
        }

    def as_one_table(self) -> DataFrame:
        """Return the metrics of all panels, with one row per observed window and event type."""
        totals = materialize(compute_type_totals(self.counts))
        type_totals = with_share(totals).withColumnRenamed("total", "type_total")
        recent = get_latest_rows(self.counts).select(*KPI_KEY, "row_rank")
        return (
            compute_running_totals(self.counts, type_totals)
            .join(F.broadcast(recent), list(KPI_KEY), "left")
            .select(
                *KPI_KEY,
                "event_count",
                "running_total",
                "type_total",
                "share_pct",
                F.col("row_rank").isNotNull().alias("is_recent"),
            )
        )
