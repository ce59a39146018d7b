"""Range, pattern and calendar joins, each planned as an equi-join and never as a nested loop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
)

from flowgauge.functions.calendar import day_of, period_of
from flowgauge.functions.durations import micros_between
from flowgauge.functions.text import ascii_lower, contains_prefix_pattern
from flowgauge.operators.ranking import with_row_number


def _explode_sprint_days(sprints: DataFrame) -> DataFrame:
    days = sequence(day_of("starts_at"), day_of("ends_at"))
    valid_sprints = sprints.where(col("starts_at") < col("ends_at"))
    return valid_sprints.select(
        "sprint", "starts_at", "ends_at", explode(days).alias("sprint_day")
    )


def join_active_sprints(df: DataFrame, time_col: str, sprints: DataFrame) -> DataFrame:
    """Join each row to every sprint where ``starts_at <= time_col < ends_at``."""
    is_active = (col("starts_at") <= col(time_col)) & (col(time_col) < col("ends_at"))
    same_day = day_of(time_col) == col("sprint_day")
    return df.join(_explode_sprint_days(sprints), same_day & is_active).drop(
        "sprint_day"
    )


def with_active_sprint(
    df: DataFrame, time_col: str, sprints: DataFrame, output_col: str
) -> DataFrame:
    """Add the sprint active at ``time_col``, preferring the latest start, then greatest name."""
    newest_first = sort_array(
        collect_list(struct("starts_at", "sprint", "ends_at")), False
    )
    sprints_by_day = (
        _explode_sprint_days(sprints)
        .groupBy("sprint_day")
        .agg(newest_first.alias("that_day"))
    )
    active_sprints = F.filter(
        "that_day",
        lambda s: (s["starts_at"] <= col(time_col)) & (col(time_col) < s["ends_at"]),
    )
    return (
        df.join(sprints_by_day, day_of(time_col) == col("sprint_day"), "left")
        .withColumn(output_col, get(active_sprints, 0)["sprint"])
        .drop("sprint_day", "that_day")
    )


def cross_join_sprints(groups: DataFrame, sprints: DataFrame) -> DataFrame:
    """Pair each squad or project with every sprint, so reports include sprints with no activity.

    ``sprint_no`` numbers the sprints from 1, ordered by start time and then by name.
    """
    calendar_df = with_row_number(sprints, "starts_at", "sprint").withColumnRenamed(
        "row_no", "sprint_no"
    )
    sprint_numbers = sequence(lit(1), lit(sprints.count()).cast("long"))
    return groups.withColumn("sprint_no", explode(sprint_numbers)).join(
        calendar_df, "sprint_no"
    )


def join_within_interval(
    earlier_df: DataFrame,
    start_col: str,
    later_df: DataFrame,
    end_col: str,
    join_key: str,
    interval_micros: int,
) -> DataFrame:
    """Join on ``join_key`` where ``end_col`` is 0 to ``interval_micros`` after ``start_col``.

    Time is bucketed by the interval length, so each row is compared with only two buckets.
    """
    bucket_size = max(interval_micros, 1)
    end_bucket = period_of(end_col, bucket_size)
    bucketed_df = later_df.withColumn(
        "period", explode(array(end_bucket - 1, end_bucket))
    )
    return (
        earlier_df.withColumn("period", period_of(start_col, bucket_size))
        .join(bucketed_df, [join_key, "period"])
        .where(micros_between(start_col, end_col).between(0, interval_micros))
        .drop("period")
    )


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to rows with a potentially skewed key.

    Spark splits a skewed join only if both sides come directly from a shuffle, and an aggregate
    on the join key would not otherwise be shuffled again.
    """
    return agg_df.hint("rebalance")


def fuzzy_left_join(
    df: DataFrame, text_col: str, names_df: DataFrame, name_col: str, prefix_length: int
) -> DataFrame:
    """Left-join ``names_df`` where ``name_col`` contains the prefix pattern of ``text_col``.

    Names are indexed by their n-grams of up to ``prefix_length`` characters, and
    ``contains_prefix_pattern`` is tested only where the pattern's first literal segment equals one.
    """
    first_literal = regexp_extract(
        ascii_lower(substring(text_col, 1, prefix_length)), "[^%_]+", 0
    )
    indexed_df = names_df.withColumn(
        "fragment", explode(_char_ngrams(ascii_lower(name_col), prefix_length))
    )
    join_condition = (first_literal == col("fragment")) & contains_prefix_pattern(
        name_col, text_col, prefix_length
    )
    return df.join(indexed_df, join_condition, "left").drop("fragment")


def _char_ngrams(text: Column, max_length: int) -> Column:
    def get_ngrams_at(position: Column) -> Column:
        return array(
            *(substr(text, position, lit(size)) for size in range(max_length + 1))
        )

    positions = sequence(lit(1), length(text) + 1)
    return array_distinct(flatten(transform(positions, get_ngrams_at)))
