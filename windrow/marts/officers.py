"""Officer terms and tenures, and their relationship to share unlocks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    exists,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from windrow.datasets import UNLOCKS
from windrow.functions.dates import parse_yyyymmdd, filter_valid_dates
from windrow.functions.values import empty_as_null, sum_where
from windrow.marts.unlocks import aggregate_daily_unlocks
from windrow.operators.components import connected_components
from windrow.operators.dedup import keep_last
from windrow.operators.intervals import assign_spans, merge_spans
from windrow.operators.skew import salted_join
from windrow.session import materialize

_OFFICER_KEY = ["ts_code", "name"]
_HOLDER_KEY = ["ts_code", "holder_name"]


def get_officer_terms(
    announcements: DataFrame, known_on: date | None = None
) -> DataFrame:
    """Return one row per officer, title and ``begin_date``, with the last announced ``end_date``.

    Missing or invalid end dates become null. Announcements after ``known_on`` are excluded.
    """
    rows = _filter_named_officers(announcements)
    for column in ("ann_date", "begin_date"):
        rows = filter_valid_dates(rows, column, column)
    if known_on is not None:
        rows = rows.filter(col("ann_date") <= known_on)
    term_key = [*_OFFICER_KEY, "title", "begin_date"]
    latest = keep_last(rows, term_key, ["ann_date", "row_seq"])
    return latest.select(*term_key, parse_yyyymmdd("end_date").alias("end_date"))


def get_roster_as_of(announcements: DataFrame, day: date) -> DataFrame:
    """Return the latest term active on ``day`` per officer and title, as known on that date."""
    known_terms = get_officer_terms(announcements, known_on=day)
    active_terms = known_terms.filter(
        lit(day).between(col("begin_date"), _effective_end_date())
    )
    return keep_last(active_terms, [*_OFFICER_KEY, "title"], ["begin_date"])


def build_tenures(announcements: DataFrame) -> DataFrame:
    """Merge each officer's terms at a company into continuous tenures, across all titles.

    An open-ended tenure has a null end date. A term adds a distinct title to its tenure unless the
    previous term with that title began in the same tenure. This allows terms to be pre-aggregated
    to counts per date before they are sorted for each officer.
    """
    title_window = Window.partitionBy(*_OFFICER_KEY, "title").orderBy("begin_date")
    terms_by_date = (
        get_officer_terms(announcements)
        .filter(col("begin_date") <= _effective_end_date())
        .withColumn("previous_begin", lag("begin_date").over(title_window))
        .groupBy(*_OFFICER_KEY, "begin_date", "previous_begin")
        .agg(
            F.max(_effective_end_date()).alias("last_day"),
            bool_and(isnotnull("end_date")).alias("ends"),
            count("*").alias("terms"),
            count("title").alias("titles"),
        )
    )
    is_new_title = isnull("previous_begin") | (
        col("previous_begin") < col("span_start")
    )
    return (
        assign_spans(terms_by_date, _OFFICER_KEY, "begin_date", "last_day")
        .groupBy(*_OFFICER_KEY, col("span_start").alias("tenure_start"))
        .agg(
            when(bool_and("ends"), F.max("last_day")).alias("tenure_end"),
            F.sum("terms").alias("term_count"),
            sum_where(is_new_title, "titles").alias("title_count"),
        )
    )


def find_unlocks_near_term_ends(
    announcements: DataFrame, unlock_events: DataFrame, days: int = 90
) -> DataFrame:
    """Return term ends within ``days`` days of an unlock at the same company, with unlock totals.

    End dates and unlock dates are unioned into one timeline per company and aggregated with range
    frames, which avoids a range join between term ends and unlocks.
    """
    term_ends = filter_valid_dates(
        _filter_named_officers(announcements), "end_date", "end_date"
    )
    term_ends = term_ends.select(*_OFFICER_KEY, "end_date").distinct()
    end_dates = term_ends.select("ts_code", "end_date").distinct()
    timeline = aggregate_daily_unlocks(unlock_events).unionByName(
        end_dates, allowMissingColumns=True
    )
    timeline = timeline.withColumn(
        "day_no", unix_date(coalesce("float_date", "end_date"))
    )

    date_window = Window.partitionBy("ts_code").orderBy("day_no")
    nearby_unlocks = timeline.select(
        "ts_code",
        "end_date",
        F.sum("unlock_count")
        .over(date_window.rangeBetween(-days, days))
        .alias("unlock_count"),
        F.sum("shares").over(date_window.rangeBetween(-days, days)).alias("shares"),
        F.max("float_date").over(date_window.rangeBetween(-days, 0)).alias("before"),
        F.min("float_date").over(date_window.rangeBetween(0, days)).alias("after"),
    ).filter(col("unlock_count") > 0)
    is_next_closer = datediff("after", "end_date") < datediff("end_date", "before")
    nearest_date = coalesce(when(is_next_closer, col("after")), "before", "after")
    return salted_join(
        term_ends, nearby_unlocks, ["ts_code", "end_date"], spread_by=["name"]
    ).select(
        *term_ends.columns,
        "unlock_count",
        "shares",
        nearest_date.alias("nearest_float_date"),
    )


def find_officer_unlocks(
    unlock_events: DataFrame, announcements: DataFrame
) -> DataFrame:
    """Return unlocks held by the company's officers, flagging those in office on the unlock date."""
    all_terms = get_officer_terms(announcements).withColumn(
        "last_day", _effective_end_date()
    )
    # The collected list is bounded: an officer has at most one span per calendar day. A term that
    # ends before it begins produces a span that matches no dates.
    officer_spans = (
        merge_spans(all_terms, _OFFICER_KEY, "begin_date", "last_day")
        .groupBy("ts_code", col("name").alias("holder_name"))
        .agg(collect_list(struct("span_start", "span_end")).alias("spans"))
    )
    dated_unlocks = filter_valid_dates(unlock_events, "float_date", "float_date")
    joined = salted_join(
        dated_unlocks,
        officer_spans,
        _HOLDER_KEY,
        spread_by=["row_seq"],
        counted_on=unlock_events,
    )
    float_date = col("float_date")
    in_office = exists(
        "spans", lambda span: float_date.between(span["span_start"], span["span_end"])
    )
    flagged = joined.select(
        "row_seq", *UNLOCKS.key, "float_share", in_office.alias("in_office")
    )
    # The join key is part of the deduplication key, so deduplicate after the join, on far fewer rows.
    deduplicated = keep_last(flagged, UNLOCKS.key, UNLOCKS.order)
    return deduplicated.select(
        "row_seq", *_HOLDER_KEY, float_date, "float_share", "in_office"
    )


def group_linked_companies(announcements: DataFrame) -> DataFrame:
    """Group companies into connected components by shared officers.

    Each company is returned with its group's size and lowest ``ts_code``. Companies that share an
    officer name are linked to the one with the lowest code instead of pairwise, so the edge count
    is linear rather than quadratic in the number of companies per officer.
    """
    company_officers = announcements.filter(isnotnull("ts_code"))
    company_officers = materialize(
        company_officers.select(
            "ts_code", empty_as_null("name").alias("name")
        ).distinct(),
        "seats",
    )
    hubs = company_officers.groupBy("name").agg(F.min("ts_code").alias("hub"))
    edges = salted_join(company_officers, hubs, ["name"], spread_by=["ts_code"])
    components = connected_components(
        edges.select("ts_code", "hub").toDF("left", "right")
    )

    members = (
        company_officers.select("ts_code")
        .distinct()
        .join(components.withColumnRenamed("node", "ts_code"), "ts_code", "left")
        .withColumn("component", coalesce("component", "ts_code"))
    )
    groups = members.groupBy("component").agg(
        F.min("ts_code").alias("group_code"), count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"], spread_by=["ts_code"]).drop(
        "component"
    )


def _filter_named_officers(announcements: DataFrame) -> DataFrame:
    return announcements.filter(isnotnull("ts_code") & (col("name") != ""))


def _effective_end_date() -> Column:
    """Return a term's end date, or 9999-12-31 if the term is open-ended."""
    return coalesce("end_date", lit("9999-12-31").cast("date"))
