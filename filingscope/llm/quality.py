"""Quality rules: a table of thresholds on text statistics, compiled into one expression of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from filingscope.functions.columns import let, share
from filingscope.llm.text import (
    WORD_PATTERN,
    count_matches,
    coalesce_empty,
    extract_words,
)

# Common function words of English, German, French and Spanish, one language to a line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or an but
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par sur au pas avec ce il
    el y los se del las por con una no su para es al lo como
    """.split())
SYMBOL = r"[#*$%&|<>]"
_BULLET_START = r"^\s*[-*•‣◦]\s"
_ELLIPSES = ("...", "…")
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A text passes if the count named ``measure``, divided by the count named ``per``, lies within the bounds."""

    name: str
    measure: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")

    def fails(self, counts: Column) -> Column:
        value = (
            share(counts[self.measure], counts[self.per])
            if self.per
            else counts[self.measure]
        )
        return ~value.between(self.least, self.most)


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
STANDARD_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=3, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.05),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def _count_where(items: Column, condition) -> Column:
    return size(F.filter(items, condition))


def _count_repeated_ngram_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once. Sorting the windows keeps long texts cheap."""

    def window(start: Column) -> Column:
        phrase = xxhash64(*[words[start + step] for step in range(_REPEAT_WINDOW)])
        return struct(phrase.alias("phrase"), start.alias("start"))

    def covered(ordered: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (one["phrase"] == before["phrase"]) | (
                one["phrase"] == after["phrase"]
            )

        starts = F.filter(ordered, has_twin)["start"]
        places = flatten(
            transform(starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1))
        )
        return size(array_distinct(places))

    windows = transform(sequence(lit(0), size(words) - _REPEAT_WINDOW), window)
    return when(
        size(words) > _REPEAT_WINDOW, let(sort_array(windows), covered)
    ).otherwise(0)


def compute_text_counts(
    text: Column | str, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """A struct of every count that a rule can name. Lines end at a line feed and count only if they hold a word."""

    def is_cut_off(line: Column) -> Column:
        return rtrim(line).endswith(_ELLIPSES[0]) | rtrim(line).endswith(_ELLIPSES[1])

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(text, SYMBOL),
            "n_stop_words": _count_where(
                words, lambda word: lower(word).isin(sorted(stop_words))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_where(
                lines, lambda line: line.rlike(_BULLET_START)
            ),
            "n_ellipsis_lines": _count_where(lines, is_cut_off),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in named.items()]
        )

    worded_lines = F.filter(
        split(coalesce_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(worded_lines, lambda lines: counts(words, lines)),
    )


def compile_rules(
    text: Column | str = "text",
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """A struct of the text's ``counts`` and the names of the rules that it ``failed``, in the table's order."""

    def verdict(counts: Column) -> Column:
        outcomes = array(*[when(rule.fails(counts), rule.name) for rule in rules]).cast(
            "array<string>"
        )
        return struct(counts.alias("counts"), array_compact(outcomes).alias("failed"))

    return let(compute_text_counts(text, stop_words), verdict)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Adds, or replaces, the column ``quality`` with the struct of ``compile_rules``. Nothing is shuffled.

    Every row is judged alone and on its whole text, so repeated rows get equal verdicts and other columns, null or
    not, pass through. A null text counts as empty. A ratio with nothing below the line is 0, and a value that equals
    a bound passes. An empty table gives an empty one. The standard rules reject prose that lacks the ``stop_words``, so
    give those of every language that is to be kept.
    """
    return docs.withColumn("quality", compile_rules("text", rules, stop_words))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows, unchanged, in which ``judge_quality`` finds no fault."""
    return docs.filter(size(compile_rules("text", rules, stop_words)["failed"]) == 0)
