"""Text quality rules, applied as a cascade that short-circuits on the first rejection.

Each rule's cost and rejection rate are measured on a sample, and the rules are ordered by
rejections per second (Hellerstein and Stonebraker, "Predicate Migration", 1993). The order affects
only the filter's runtime, never its result. Everything runs inside the JVM.

Words are delimited by ASCII whitespace, which is all that Java's ``\\s`` matches.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.llm.corpus import read_documents
from tallyhouse.sources.scratch import materialize, temporary_steps

# A predicate on a non-null text column. True rejects the text; null is treated as false.
Rule = Callable[[Column], Column]

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Common English terms of abuse.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron "
    "pathetic scum scumbag stupid trash worthless"
).split()

# Approximate run-to-run timing noise, used as a lower bound on a rule's measured cost.
_TIMING_NOISE_SECONDS = 0.005


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), func)[0]


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S+"), 0)


def _count_matching_chars(text: Column, char_class: str) -> Column:
    """Count the code points in the text that match a regex character class."""
    return F.length(regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def _char_ratio_exceeds(text: Column, char_class: str, percent: int) -> Column:
    return 100 * _count_matching_chars(text, char_class) > percent * F.length(
        text
    ).cast("long")


def word_chars(text_words: Column) -> Column:
    return F.length(array_join(text_words, "")).cast("long")


def count_symbols(text: Column) -> Column:
    return _count_matching_chars(text, "#*$%&|<>")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _repeats(values: Column) -> Column:
    return (size(values) - size(array_distinct(values))).cast("long")


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return _bind_once(_non_blank_lines(text), _repeats)


def count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text."""

    def build_trigrams(all_words: Column) -> Column:
        first_words = F.slice(all_words, 1, greatest(size(all_words) - 2, lit(0)))
        return transform(
            first_words,
            lambda word, i: concat_ws(" ", word, all_words[i + 1], all_words[i + 2]),
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            previous = get(sorted_trigrams, i - 1).window
            following = get(sorted_trigrams, i + 1).window
            return (entry.window == previous) | (entry.window == following)

        positions = transform(
            F.filter(sorted_trigrams, is_duplicate), lambda e: sequence(e.at, e.at + 2)
        )
        return size(array_distinct(flatten(positions)))

    def count_repeats(trigrams: Column) -> Column:
        indexed = transform(
            trigrams, lambda trigram, i: struct(trigram.alias("window"), i.alias("at"))
        )
        return when(
            _repeats(trigrams) > 0, _bind_once(sort_array(indexed), count_covered_words)
        ).otherwise(0)

    return _bind_once(_bind_once(text_words, build_trigrams), count_repeats).cast(
        "long"
    )


def _is_repetitive(n_words: Column, n_repeated: Column) -> Column:
    return 100 * n_repeated > MAX_REPEATED_PERCENT * n_words.cast("long")


def too_short(text: Column) -> Column:
    return ~text.rlike(rf"\A\s*+(?:\S++\s++){{{MIN_WORDS - 1}}}\S")


def repetitive(text: Column) -> Column:
    return _bind_once(
        words(text),
        lambda tokens: _is_repetitive(size(tokens), count_repeated_words(tokens)),
    )


def full_of_symbols(text: Column) -> Column:
    """Reject text in which more than 3% of the characters are markup, table or decorative symbols."""
    return 100 * count_symbols(text) > 3 * F.length(text).cast("long")


def shouting(text: Column) -> Column:
    return _char_ratio_exceeds(text, r"\p{Lu}", 40)


def few_letters(text: Column) -> Column:
    n_non_letters = F.length(regexp_replace(text, r"[\p{L}\s\p{M}]+", "")).cast("long")
    return 100 * n_non_letters > 40 * F.length(text).cast("long")


def odd_word_length(text: Column) -> Column:
    """Reject text whose mean word length is below 2 or above 15 characters."""
    mean_length = _bind_once(
        words(text), lambda tokens: try_divide(word_chars(tokens), size(tokens))
    )
    return _bind_once(mean_length, lambda length: ~length.between(2, 15))


def mostly_duplicate_lines(text: Column) -> Column:
    return _bind_once(
        _non_blank_lines(text), lambda lines: 2 * _repeats(lines) > size(lines)
    )


def abusive(text: Column, terms: Sequence[str] = tuple(INSULTS)) -> Column:
    """Reject text in which ``terms`` occur at least twice and more than once per 2,000 characters."""
    initials = "".join(sorted({term[0] for term in terms}))
    n_matches = regexp_count(
        text, lit(rf"(?i)(?=[{initials}])\b(?:{'|'.join(terms)})\b")
    )
    return n_matches > greatest(lit(1), F.length(text) / 2000)


def _index_by_name(*rules: Rule) -> dict[str, Rule]:
    return {rule.__name__: rule for rule in rules}


BASE_RULES = _index_by_name(too_short, repetitive)
STYLE_RULES = _index_by_name(
    full_of_symbols,
    shouting,
    few_letters,
    odd_word_length,
    mostly_duplicate_lines,
    abusive,
)
RULES = BASE_RULES | STYLE_RULES


@dataclass(frozen=True)
class Step:
    """A rule with its runtime in seconds and its rejection rate, both measured on the sample."""

    name: str
    rule: Rule
    seconds: float
    rejected: float

    @property
    def merit(self) -> tuple[float, float]:
        return self.rejected / max(self.seconds, _TIMING_NOISE_SECONDS), -self.seconds


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 300
) -> list[Step]:
    """Profile the rules on about ``sample_rows`` random documents and rank by rejections per second."""

    def profile_rule(sample_df: DataFrame, rule: Rule) -> tuple[float, float]:
        rate_df = sample_df.agg(
            avg(rule(_text_or_empty()).eqNullSafe(True).cast("int"))
        )
        start = time.perf_counter()
        rejection_rate = rate_df.first()[0] or 0.0
        return time.perf_counter() - start, rejection_rate

    def baseline_rule(text: Column) -> Column:
        return octet_length(text) < 0

    with temporary_steps(docs.sparkSession):
        fraction = min(1.0, sample_rows / max(docs.count(), 1))
        sample_df = materialize(docs.select("text").sample(fraction, seed=1))
        overhead = min(profile_rule(sample_df, baseline_rule)[0] for _ in range(2))
        steps = []
        for name, rule in rules.items():
            seconds, rejection_rate = profile_rule(sample_df, rule)
            steps.append(Step(name, rule, max(seconds - overhead, 0.0), rejection_rate))
    return sorted(steps, key=lambda step: step.merit, reverse=True)


def first_failed_rule(cascade: Sequence[Step]) -> Column:
    """Return the name of the first rule that rejects ``text``, or null. Later rules are skipped."""
    return reduce(
        lambda acc, step: acc.when(step.rule(_text_or_empty()), step.name),
        cascade,
        when(lit(False), lit("")),
    )


def filter_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Return the rows whose ``text`` passes every rule, preserving all columns.

    Null text is treated as empty, which is too short. Rows are evaluated independently, so null
    ids and duplicate rows have no effect. A value exactly at a rule's threshold passes.
    """
    return docs.where(first_failed_rule(plan_cascade(docs, rules)).isNull())


def assess_quality(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and a ``kept`` flag matching ``filter_quality``.

    ``base_failed`` flags text that is too short or repetitive. Those two rules are derived from the
    metrics, so the cascade runs only the rest. Null text counts as empty; other columns are ignored.
    """
    metrics_df = docs.select(
        "doc_id", "text", words(_text_or_empty()).alias("words")
    ).select(
        "doc_id",
        "text",
        size("words").cast("long").alias("n_words"),
        word_chars(col("words")).alias("word_chars"),
        count_symbols(_text_or_empty()).alias("n_symbols"),
        count_duplicate_lines(_text_or_empty()).alias("n_dup_lines"),
        count_repeated_words(col("words")).alias("n_repeat_words"),
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | _is_repetitive(n_words, col("n_repeat_words"))
    style_passed = first_failed_rule(plan_cascade(docs, STYLE_RULES)).isNull()
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & style_passed}
    ).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and flag whether it is suitable for training."""
    return assess_quality(read_documents(spark, folder))
