"""Rank analytics: movements, stability, streaks, weekly charts and survival curves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions.clock import truncate_to_week
from ranklake.history.series import apply_with_skew_split, select_product_rows
from ranklake.history.views import (
    CAPTURE_KEY,
    LIST_PRODUCT_KEY,
    build_capture_timeline,
    get_closing_captures,
    get_closing_observations,
    choose_series_bucket_span,
    sightings,
)
from ranklake.operators.distribution import sort_task_count
from ranklake.operators.ranking import top_n_per_group
from ranklake.operators.series import with_run_numbers, with_running_total
from ranklake.session import MAX_GROUP_ROWS
from ranklake.workspace import materialize


def compute_capture_transitions(
    rows: DataFrame, timeline: DataFrame, value_col: str = "row_index"
) -> DataFrame:
    """Diff each capture against the previous one, returning one row per product in either, keyed by the later capture.

    ``presence`` is ``kept``, ``entered``, ``returned`` or ``left``. ``before`` and ``after`` hold the
    product's ``value_col`` in the two captures. Entries and exits are derived from each product's
    previous and next observations, which avoids a self-join of the captures.
    """
    observations = apply_with_skew_split(
        timeline,
        lambda subset: subset.linked_sightings(
            select_product_rows(rows, value_col), timeline, value_col
        ),
    )
    was_in_previous = F.col("previous.captured_at") == F.col("previous_at")
    is_in_next = F.col("following.captured_at").eqNullSafe(F.col("next_at"))
    presence_event = F.struct(
        "captured_at",
        F.when(was_in_previous, "kept")
        .when(F.isnull("previous"), "entered")
        .otherwise("returned")
        .alias("presence"),
        F.when(was_in_previous, F.col(f"previous.{value_col}")).alias("before"),
        F.col(value_col).alias("after"),
    )
    exit_event = F.struct(
        F.col("next_at").alias("captured_at"),
        F.lit("left").alias("presence"),
        F.col(value_col).alias("before"),
        F.lit(None).alias("after"),
    )
    events = F.array(
        F.when(F.isnotnull("previous_at"), presence_event),
        F.when(~is_in_next, exit_event),
    )
    return observations.select(*LIST_PRODUCT_KEY, F.inline(events)).where(
        F.isnotnull("presence")
    )


def compute_rank_movements(rows: DataFrame) -> DataFrame:
    """Compute each product's ``rank_gain`` and ``move`` between consecutive captures of a list."""
    rank_gain = F.col("before") - F.col("after")
    move = (
        F.when(F.col("presence") != "kept", F.col("presence"))
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .when(rank_gain == 0, "same")
        .otherwise("unranked")
    )
    return compute_capture_transitions(
        rows, build_capture_timeline(rows), "rank_no"
    ).select(
        *CAPTURE_KEY,
        "name",
        F.col("before").alias("previous_rank"),
        F.col("after").alias("current_rank"),
        rank_gain.alias("rank_gain"),
        move.alias("move"),
    )


def compute_rank_stability(rows: DataFrame) -> DataFrame:
    """Compute the Jaccard overlap of consecutive captures and the Spearman correlation of their retained products."""
    timeline = build_capture_timeline(rows)
    is_retained = F.col("presence") == "kept"
    totals = (
        _with_retained_positions(
            compute_capture_transitions(rows, timeline).drop("name"), timeline
        )
        .groupBy(CAPTURE_KEY)
        .agg(
            F.count_if(is_retained).alias("kept_count"),
            F.count_if(F.isnull("before")).alias("entered_count"),
            F.count_if(F.isnull("after")).alias("left_count"),
            F.sum(
                F.when(is_retained, (F.col("place_before") - F.col("place_after")) ** 2)
            ).alias("squared_shifts"),
        )
    )
    n = F.col("kept_count").cast("double")
    return (
        timeline.where(F.isnotnull("previous_at"))
        .join(totals, CAPTURE_KEY, "left")
        .fillna(0)
        .select(
            *CAPTURE_KEY,
            "previous_at",
            "kept_count",
            "entered_count",
            "left_count",
            F.try_divide(n, n + F.col("entered_count") + F.col("left_count")).alias(
                "overlap"
            ),
            (1 - F.try_divide(6 * F.col("squared_shifts"), n * (n * n - 1))).alias(
                "order_correlation"
            ),
        )
    )


def _with_retained_positions(transitions: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add ``place_before`` and ``place_after``: each product's position among the retained products in both captures."""
    max_group_rows = MAX_GROUP_ROWS.of(transitions.sparkSession)
    max_capture_rows, total_rows = timeline.agg(
        F.max("delivered_rows"), F.sum("delivered_rows")
    ).first()
    fits_one_task = (max_capture_rows or 0) <= max_group_rows
    if fits_one_task:
        transitions = transitions.repartition(
            sort_task_count(transitions.sparkSession, total_rows), *CAPTURE_KEY
        )
    retained_flag = (F.col("presence") == "kept").cast("int")
    for side, other_side in (("before", "after"), ("after", "before")):
        # Products missing from this side add 0 to the running total, so their sort position does not matter.
        sort_key = F.coalesce(side, other_side)
        if fits_one_task:
            numbered = with_running_total(
                transitions, CAPTURE_KEY, [sort_key], retained_flag, block=None
            )
        else:
            numbered = with_running_total(
                materialize(transitions),
                CAPTURE_KEY,
                [sort_key],
                retained_flag,
                F.floor(sort_key / max_group_rows),
            )
        transitions = numbered.withColumnRenamed("running_total", f"place_{side}").drop(
            "grand_total"
        )
    return transitions


def join_previous_day(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the closing observations of products that were also in the previous calendar day's closing capture.

    The ``yesterday`` struct holds that day's values of ``columns``. Rows with a null in any of these
    columns on either day are dropped.
    """
    closing_observations = get_closing_observations(
        rows, get_closing_captures(rows), *columns
    ).dropna(subset=list(columns))
    yesterday = F.lag(F.struct("day", *columns)).over(
        Window.partitionBy(LIST_PRODUCT_KEY).orderBy("day")
    )
    return closing_observations.withColumn("yesterday", yesterday).where(
        F.datediff("day", "yesterday.day") == 1
    )


def find_top_movers(rows: DataFrame, size: int = 10) -> DataFrame:
    """Find each list's largest rank gains and losses between consecutive daily closes."""
    rank_gain = F.col("yesterday.rank_no") - F.col("rank_no")
    movers = (
        join_previous_day(rows, "rank_no")
        .where(rank_gain != 0)
        .select(
            "dataset",
            "day",
            F.when(rank_gain > 0, "up").otherwise("down").alias("direction"),
            "name",
            F.col("yesterday.rank_no").alias("previous_rank"),
            F.col("rank_no").alias("current_rank"),
            rank_gain.alias("rank_gain"),
        )
    )
    sort_order = [F.abs("rank_gain").desc(), "current_rank", "name"]
    return top_n_per_group(movers, ["dataset", "day", "direction"], sort_order, size)


def find_top_rank_streaks(rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Find every maximal run of consecutive captures in which a product ranks within the ``top_n``."""
    in_top_n = F.col("rank_no") <= top_n
    timeline = build_capture_timeline(
        rows, F.max(F.when(in_top_n, F.col("row_index"))).alias("last_top_index")
    )
    # Prune rows after a capture's last top-N row: they can neither qualify nor replace a top-N row in deduplication.
    candidate_rows = rows.join(timeline, CAPTURE_KEY).where(
        F.col("row_index") <= F.col("last_top_index")
    )
    top_observations = sightings(
        candidate_rows, "rank_no", "previous_at", "next_at"
    ).where(in_top_n)
    was_in_previous = F.col("previous.captured_at") == F.col("previous_at")
    return (
        with_run_numbers(
            top_observations,
            LIST_PRODUCT_KEY,
            "captured_at",
            [],
            was_in_previous,
            choose_series_bucket_span(timeline),
        )
        .groupBy(*LIST_PRODUCT_KEY, "run_no")
        .agg(
            F.min("captured_at").alias("started_at"),
            F.max("captured_at").alias("ended_at"),
            F.count("*").alias("capture_count"),
            F.min("rank_no").alias("best_rank"),
            F.bool_or(F.isnull("next_at")).alias("is_open"),
        )
        .drop("run_no")
    )


def build_weekly_charts(rows: DataFrame, size: int = 200) -> DataFrame:
    """Build each list's weekly chart by points: an observation scores ``size`` at rank 1, down to 1 at rank ``size``."""
    scores = (
        sightings(rows, "rank_no")
        .where(F.col("rank_no") <= size)
        .groupBy("dataset", truncate_to_week("captured_at").alias("week_start"), "name")
        .agg(
            F.sum(size + 1 - F.col("rank_no")).alias("points"),
            F.min("rank_no").alias("best_rank"),
            F.count("*").alias("sighting_count"),
        )
    )
    chart = top_n_per_group(
        scores, ["dataset", "week_start"], [F.desc("points"), "best_rank", "name"], size
    )
    previous_week_window = (
        Window.partitionBy(LIST_PRODUCT_KEY)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return chart.withColumn(
        "previous_position", F.max("position").over(previous_week_window)
    )


def compute_survival_curves(rows: DataFrame) -> DataFrame:
    """Compute each list's Kaplan-Meier curve of how many consecutive closing captures a product stays after entering.

    Spells in progress at the list's first close are excluded, and those still open at its last are right-censored.
    """
    day_window = Window.partitionBy("dataset").orderBy("day")
    closing_captures = get_closing_captures(rows).select(
        *CAPTURE_KEY,
        F.row_number().over(day_window).alias("closing_no"),
        F.isnull(F.lead("day").over(day_window)).alias("is_last"),
    )
    absence_count = F.col("closing_no") - F.row_number().over(
        Window.partitionBy(LIST_PRODUCT_KEY).orderBy("closing_no")
    )
    spells = (
        sightings(rows.join(closing_captures, CAPTURE_KEY), "closing_no", "is_last")
        .withColumn("absences", absence_count)
        .where(F.col("absences") > 0)
        .groupBy(*LIST_PRODUCT_KEY, "absences")
        .agg(
            F.count("*").cast("int").alias("stay_length"),
            F.max("is_last").alias("is_censored"),
        )
    )
    event_counts = spells.groupBy("dataset", "stay_length").agg(
        F.count_if(~F.col("is_censored")).alias("ended"),
        F.count_if("is_censored").alias("censored"),
    )
    list_window = Window.partitionBy("dataset")
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        list_window.orderBy(F.desc("stay_length"))
    )
    return event_counts.select(
        "dataset", "stay_length", at_risk.alias("at_risk"), "ended", "censored"
    ).withColumn(
        "survival",
        F.product(1 - F.col("ended") / F.col("at_risk")).over(
            list_window.orderBy("stay_length")
        ),
    )
