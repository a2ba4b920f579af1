"""Rule-based quality filtering: a table of thresholds, compiled into Spark expressions.

All metrics are computed from a document's own row, so the plan is a scan and a projection, with no
shuffle and no Python UDFs. Repeats are detected by hashing or sorting rather than pairwise comparison.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from carepanel.llm.corpus import WORD_PATTERN, select_id_and_text, split_on_whitespace

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"
REPEAT_WINDOW = 8

# Base filter for every corpus: reject texts with too few words or too high a percentage of words in repeats.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Very common function words of English, French, German and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich sie und von zu
    al como con del el es las lo los no para por se su una y
""".split()
STOP_WORD_SCRIPTS = ("Latin",)


class QualityRule(NamedTuple):
    """Inclusive bounds (``least``, ``most``) on ``measure``, applied to texts with at least ``from_words`` words."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


DEFAULT_RULES = (
    QualityRule("word_length", "mean_word_length", least=2.5, most=12),
    QualityRule("symbols", "symbols_per_word", most=0.1),
    QualityRule("stop_words", "stop_word_share", least=0.02, from_words=50),
    QualityRule("duplicate_lines", "duplicate_line_share", most=0.4),
    QualityRule("bullet_lines", "bullet_line_share", most=0.9),
    QualityRule("ellipsis_lines", "ellipsis_line_share", most=0.3),
)


def _apply_steps(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply ``steps`` in order, binding each input to a lambda variable so that it is evaluated only once."""
    return reduce(transform, steps, array(value))[0]


def _may_have_repeats(words: Column) -> Column:
    """Check whether any two windows share a hash of four of their words. Most texts have no match and skip the sort."""

    def hash_pairs(gap: int) -> Callable[[Column], Column]:
        return lambda values: zip_with(
            values, F.slice(values, 1 + gap, size(values)), lambda a, b: xxhash64(a, b)
        )

    return _apply_steps(
        words, hash_pairs(2), hash_pairs(4), array_distinct, size
    ) < size(words)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, index - 1)["window"],
                get(sorted_windows, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: F.least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def build_window(word: Column, index: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the whole array for each window.
        text = concat_ws(
            " ",
            word,
            *(get(words, index + offset) for offset in range(1, REPEAT_WINDOW)),
        )
        return struct(text.alias("window"), index.alias("start"))

    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    count = _apply_steps(
        sort_array(transform(start_words, build_window)),
        find_duplicate_starts,
        count_covered_words,
    )
    return when(_may_have_repeats(words), count).otherwise(0)


def _compute_counts(
    docs: DataFrame, stop_words: Sequence[str], scripts: Sequence[str]
) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    # Excluding ASCII first avoids a Unicode script lookup for most characters.
    letter_class = r"[^\p{ASCII}]&&\p{L}" if "Latin" in scripts else r"\p{L}"
    foreign_pattern = (
        "["
        + letter_class
        + "".join(rf"&&\P{{Is{script}}}" for script in scripts)
        + "]++"
    )
    split_docs = select_id_and_text(docs).withColumns(
        {
            "words": split_on_whitespace(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(list(stop_words)))
        ),
        "n_foreign_letters": length(text)
        - length(regexp_replace(text, foreign_pattern, "")),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
    }
    count_columns = (count.cast("bigint").alias(name) for name, count in counts.items())
    return split_docs.select("doc_id", *count_columns)


def _build_ratio_columns() -> dict[str, Column]:
    fractions = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "stop_word_share": ("n_stop_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "bullet_line_share": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    }
    ratios = {
        name: try_divide(numerator, denominator)
        for name, (numerator, denominator) in fractions.items()
    }
    is_supported_script = 3 * col("n_foreign_letters") <= col("word_chars")
    return ratios | {
        "stop_word_share": when(is_supported_script, ratios["stop_word_share"])
    }


def _violates_rule(rule: QualityRule, metric: Column) -> Column:
    out_of_bounds = (metric < lit(rule.least)) | (metric > lit(rule.most))
    return out_of_bounds & (col("n_words") >= rule.from_words)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = tuple(STOP_WORDS),
    scripts: Sequence[str] = STOP_WORD_SCRIPTS,
) -> DataFrame:
    """Return each document's counts and ratios, the names of its ``broken_rules``, and whether it is ``kept``.

    ``base_failed`` flags texts that are too short or too repetitive, regardless of ``rules``. A document
    is kept if it passes this base filter and violates no rule. A rule may bound any count or ratio in the
    output. Bounds are inclusive, and a null ratio (zero denominator) passes. The ``stop_words`` ratio is
    also null if over a third of the non-whitespace characters are letters outside ``scripts``.

    Every input row produces one output row, including duplicates and null ids. Null text is treated as
    empty and fails the base filter. Columns other than ``doc_id`` and ``text`` are ignored. Long texts
    are not truncated, and empty input gives empty output.
    """
    ratios = _build_ratio_columns()
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    violations = (
        when(
            _violates_rule(rule, ratios.get(rule.measure, col(rule.measure))), rule.name
        )
        for rule in rules
    )
    broken_rules = array_compact(array(*violations).cast("array<string>"))
    result_columns = {
        "base_failed": base_failed,
        "broken_rules": broken_rules,
        "kept": ~base_failed & (size(broken_rules) == 0),
    }
    return _compute_counts(docs, stop_words, scripts).withColumns(
        ratios | result_columns
    )
