"""Quality filtering with thresholds derived from the corpus, per language and source.

Uses only built-in Spark expressions; no Python runs in tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    grouping_id,
    inline,
    isnull,
    least,
    length,
    lit,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from windrow.llm.runtime import stage
from windrow.llm.words import WORD_PATTERN
from windrow.operators.skew import salted_join

_WINDOW_WORDS = 5
_QUARTILES = [0.25, 0.5, 0.75]


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two :func:`compute_text_stats` counts, and the tails to check for outliers.

    ``least_spread`` is a lower bound on the interquartile range (IQR). It applies when, for
    example, most documents have no symbols or a source is mostly duplicates of one text.
    """

    name: str
    count: str
    per: str
    least_spread: float
    sides: tuple[str, ...] = ("high",)

    @property
    def value(self) -> Column:
        """The ratio, or null if the text has no words."""
        return try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.75, ("low", "high")),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.08),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.05),
)


@dataclass(frozen=True)
class QualityRules:
    """Two base rules for all documents, plus settings for adaptive outlier bounds (Tukey fences).

    Attributes:
        min_words: Minimum word count for a document to pass.
        max_repeat_percent: Maximum percentage of a document's words in repeated windows.
        signals: The ratios to check for outliers.
        reach: IQR multiplier that sets how far each bound lies beyond its quartile.
        min_group: Minimum group size. Smaller groups fall back to their language's quartiles, then
            to the corpus-wide quartiles.
        accuracy: Quantile sketch accuracy. The relative rank error is at most ``1 / accuracy``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    signals: tuple[QualitySignal, ...] = QUALITY_SIGNALS
    reach: float = 3.0
    min_group: int = 50
    accuracy: int = 10_000


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate each (``doc_id``, ``text``, ``lang``, ``source``) row against its group.

    Rows are grouped by language and source. Returns ``doc_id``, the :func:`compute_text_stats`
    counts, ``base_failed``, ``kept`` and ``outliers``, the names of the out-of-bounds signals.
    Bounds aren't fixed percentiles, so a clean group loses no rows. Ratios are noisy for short
    texts, so their bounds widen by the square root of the group's median word count divided by
    the text's word count.

    Null or blank text has all-zero counts and fails the base rules. A null language or source
    forms its own group. Ids don't affect the result, and duplicate rows are each counted and
    evaluated. Other columns are ignored, and empty input produces empty output.
    """
    return _apply_quality_rules(docs, rules).drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, with all their columns."""
    rejected_df = (
        _apply_quality_rules(docs, rules).filter(~col("kept")).select("key").distinct()
    )
    keyed_df = docs.select(_row_key(), struct("*").alias("row"))
    # A partition's rejected keys are far smaller than its texts, so use a shuffle hash join to
    # avoid sorting the texts.
    lookup_df = stage(rejected_df, "rejected").hint("shuffle_hash")
    return keyed_df.join(lookup_df, "key", "left_anti").select("row.*")


def compute_text_stats(text: Column) -> Column:
    """Return a struct of word, line and character counts for the whole text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines containing a word,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by five-word windows that occur more than once in the text.
    """
    text = coalesce(text, lit(""))

    def build_stats(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        special_chars = parts["unusual"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(special_chars, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(special_chars, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(special_chars, lit(r"[^\p{L}\p{M}\s]")),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    text_parts = struct(
        # On the JVM this is equivalent to WORD_PATTERN, but faster.
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Strip lowercase ASCII letters and spaces in one pass. They make up most of a text, and
        # none of the three character counts needs them.
        regexp_replace(text, "[a-z ]+", "").alias("unusual"),
    )
    return _let(text_parts, build_stats)


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    # A generator evaluates the struct only once, no matter how many of its fields are read.
    counts = inline(array(compute_text_stats(col("text"))))
    group_key = struct("lang", "source").alias("group")
    stats_df = stage(docs.select(_row_key(), group_key, counts), "measures")
    quartiles_df = stage(_compute_group_quartiles(stats_df, rules), "quartiles")
    joined_df = salted_join(
        stats_df, quartiles_df, ["group"], "left", spread_by=["key"]
    )

    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    flags = [
        when(_is_outlier(signal, rules.reach), signal.name) for signal in rules.signals
    ]
    outliers = array_compact(array(*flags).cast("array<string>"))
    return joined_df.select(
        "key.doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        base_failed.alias("base_failed"),
        (~base_failed & (size(outliers) == 0)).alias("kept"),
        outliers.alias("outliers"),
        *["n_lines", "n_capitals", "n_non_letters", "key"],
    )


def _compute_group_quartiles(stats_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute approximate ``quartiles`` per ``group``. Only quantile sketches are shuffled."""
    metrics = {"n_words": col("n_words")} | {s.name: s.value for s in rules.signals}
    quartile_aggs = [
        percentile_approx(metric, _QUARTILES, rules.accuracy).alias(name)
        for name, metric in metrics.items()
    ]
    rollup_df = stage(
        stats_df.filter(col("n_words") > 0)
        .select("group.*", "*")
        .rollup("lang", "source")
        .agg(
            grouping_id().alias("level"),
            F.count("*").alias("docs"),
            struct(*quartile_aggs).alias("quartiles"),
        ),
        "sketches",
    )
    valid_quartiles = when(col("docs") >= rules.min_group, col("quartiles"))
    lang_key = struct("lang").alias("language")
    group_key = struct("lang", "source").alias("group")
    group_df = rollup_df.filter(col("level") == 0).select(
        group_key, lang_key, valid_quartiles.alias("own")
    )
    lang_df = rollup_df.filter(col("level") == 1).select(
        lang_key, valid_quartiles.alias("wider")
    )
    global_quartiles = rollup_df.filter(col("level") == 3).select("quartiles").scalar()
    quartiles = coalesce("own", "wider", global_quartiles).alias("quartiles")
    return group_df.join(lang_df, "language").select("group", quartiles)


def _is_outlier(signal: QualitySignal, iqr_multiplier: float) -> Column:
    quartiles = col("quartiles")
    q1 = quartiles[signal.name][0]
    q3 = quartiles[signal.name][2]
    length_ratio = greatest(try_divide(quartiles["n_words"][1], "n_words"), lit(1.0))
    margin = (
        iqr_multiplier
        * greatest(q3 - q1, lit(signal.least_spread))
        * sqrt(length_ratio)
    )
    too_low = lit("low" in signal.sides) & (signal.value < q1 - margin)
    too_high = lit("high" in signal.sides) & (signal.value > q3 + margin)
    return too_low | too_high


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, sorting by hash to make duplicate windows adjacent."""

    def hash_window(first_word: Column, start: Column) -> Column:
        return xxhash64(
            first_word, *[words[start + offset] for offset in range(1, _WINDOW_WORDS)]
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)
            next_window = get(sorted_windows, i + 1)
            return window["hash"].isin(prev_window["hash"], next_window["hash"])

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The first start has no predecessor; ``least`` ignores the resulting null.
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        total = _let(
            _let(sort_array(windows), find_repeated_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), total).otherwise(0)

    first_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    return _let(transform(first_words, hash_window), count_from_hashes)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per inner-loop element."""
    return transform(array(value), body)[0]


def _row_key() -> Column:
    """Build a join key from the id and a hash of every column that affects the quality result."""
    content_hash = xxhash64(
        *[struct(isnull(name), name) for name in ("text", "lang", "source")]
    )
    return struct("doc_id", content_hash.alias("content")).alias("key")
