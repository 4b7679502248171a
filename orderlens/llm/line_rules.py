"""Rule-based quality filtering that cleans lines first and judges the document afterwards.

Every measure is a built-in expression over one row, so no Python runs and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from orderlens.llm.expressions import let, unique_column_name

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 5

SENTENCE_END = r"""[.!?…:;؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
PUNCTUATION_RUN = r"[!?#*$%&@^~]{2,}"
MENU_SEPARATOR = r"[|›·•]| [>»] "

# Lines that consist of nothing but one of these are links, not prose.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
# Short lines that contain one of these are notices of the site, not its content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)
RULE_NAMES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and for documents.

    A line fails the first of these rules that it breaks. Blank lines break none.

    - ``navigation``: it is just one of `navigation_labels`, or is dense in menu separators.
    - ``boilerplate``: it has at most `notice_chars` and contains one of `boilerplate_phrases`.
    - ``punctuation``: no sentence ends in its last `tail_chars`, or it is dense in runs of marks.

    Dense means at least twice, and more than once in every `dense_chars` characters.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_chars: int = 160
    tail_chars: int = 80
    dense_chars: int = 40
    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_percent: int = 50

    def broken_by(self, line: Column) -> Column:
        """The name of the rule that a line fails, or null."""
        length, lower = F.length(line), F.lower(line)

        def is_dense(pattern: str) -> Column:
            allowed = greatest(length / self.dense_chars, lit(1))
            return regexp_count(line, lit(pattern)) > allowed

        is_short = length <= self.notice_chars
        is_label = btrim(lower, lit(" \t\r.:…«»<>")).isin(*self.navigation_labels)
        phrases = lit(list(self.boilerplate_phrases)).cast("array<string>")
        is_notice = exists(phrases, lambda phrase: lower.contains(phrase))
        is_closed = right(rtrim(line), lit(self.tail_chars)).rlike(SENTENCE_END)
        return (
            when(~line.rlike(WORD), None)
            .when(is_short & is_label | is_dense(MENU_SEPARATOR), "navigation")
            .when(is_short & is_notice, "boilerplate")
            .when(~is_closed | is_dense(PUNCTUATION_RUN), "punctuation")
        )


def evaluate_text_quality(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """A struct with the measures of a whole text, what is left of it, and the verdict.

    Of the text as given: ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the lines with a word that equal an earlier line; ``n_repeat_words``, the words
    in five-word windows that occur more than once; and ``base_failed``, whether the text is too
    short or too repetitive.

    Of the cleaning: ``n_<rule>_lines`` for each rule, ``removed_chars`` in those lines, and the
    other lines as ``clean_text``. The text is ``kept`` unless it failed the base or lost too much.
    A null text is judged as an empty one: all counts are 0 and it is not kept.
    """
    text = coalesce(text, lit(""))
    lines = transform(
        split(text, "\n"),
        lambda line: struct(line.alias("text"), rules.broken_by(line).alias("rule")),
    )
    parts = struct(
        let(regexp_extract_all(text, lit(WORD), 0), _word_metrics).alias("words"),
        let(lines, _line_metrics).alias("lines"),
    )

    def verdict(measured: Column) -> Column:
        words = measured["words"]
        cleaning = measured["lines"]
        base_failed = (words["n_words"] < rules.min_words) | (
            100 * words["n_repeat_words"] > rules.max_repeat_percent * words["n_words"]
        )
        allowed_loss = rules.max_removed_percent * F.length(text).cast("long")
        cleaning_fields = [
            *map("n_{}_lines".format, RULE_NAMES),
            "removed_chars",
            "clean_text",
        ]
        return struct(
            words["n_words"].alias("n_words"),
            words["word_chars"].alias("word_chars"),
            regexp_count(text, lit(SYMBOL)).cast("long").alias("n_symbols"),
            cleaning["n_dup_lines"].alias("n_dup_lines"),
            words["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (100 * cleaning["removed_chars"] <= allowed_loss)).alias(
                "kept"
            ),
            *(cleaning[name].alias(name) for name in cleaning_fields),
        )

    return let(parts, verdict)


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """The rows that `judge_text` keeps, without their failing lines. Other columns stay.

    Null and empty texts go, and a text exactly at a limit stays. Texts of any length are judged
    whole, repeated rows are each judged, and an empty table gives no rows.
    """
    name = unique_column_name(docs, "judgement")
    # A generator's result is not inlined into the filter, so each text is judged only once.
    judged = docs.withColumn(
        name, explode(array(evaluate_text_quality(col(text_col), rules)))
    )
    kept = judged.filter(col(name)["kept"])
    return kept.withColumn(text_col, col(name)["clean_text"]).drop(name)


def _word_metrics(words: Column) -> Column:
    width = REPEAT_WINDOW_WORDS
    windows = transform(
        sequence(lit(1), size(words) - width + 1),
        lambda first: concat_ws(" ", F.slice(words, first, width)),
    )
    repeated = when(size(words) > width, let(windows, _count_repeated_words)).otherwise(
        0
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(concat_ws("", words)).cast("long").alias("word_chars"),
        repeated.cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(windows: Column) -> Column:
    """How many words the windows that occur twice cover. Sorting puts such windows side by side."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            before = get(ordered, index - 1)
            after = get(ordered, index + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return _array_sum(new_words)

    numbered = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    count = let(let(sort_array(numbered), repeated_starts), covered)
    return when(has_repeats, count).otherwise(0)


def _line_metrics(lines: Column) -> Column:
    def failing(rule: str) -> Column:
        count = size(F.filter(lines, lambda line: line["rule"] == rule))
        return count.cast("long").alias(f"n_{rule}_lines")

    worded = F.filter(lines["text"], lambda line: line.rlike(WORD))
    duplicates = let(worded, lambda found: size(found) - size(array_distinct(found)))
    removed = F.filter(lines, lambda line: line["rule"].isNotNull())["text"]
    remaining = F.filter(lines, lambda line: line["rule"].isNull())["text"]
    return struct(
        duplicates.cast("long").alias("n_dup_lines"),
        *map(failing, RULE_NAMES),
        _array_sum(transform(removed, lambda line: F.length(line))).alias(
            "removed_chars"
        ),
        concat_ws("\n", remaining).alias("clean_text"),
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda total, number: total + number)
