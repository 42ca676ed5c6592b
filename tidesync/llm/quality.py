"""Text quality thresholds as one projection of built-in column functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK = r"[\x20\x09-\x0D]"
#: Frequent function words of English, French, German and Spanish; prose has some, lists and junk don't.
STOP_WORDS = ["the", "of", "and", "to", "in", "is", "that", "it", "a", "for", "was", "with",
              "le", "la", "les", "de", "des", "et", "un", "une", "est", "que",
              "der", "die", "das", "und", "ist", "ein", "mit", "von",
              "el", "los", "las", "y", "en", "una", "por"]

#: Each measure with the least and the greatest value that a kept text may have (None: no bound).
THRESHOLDS: list[tuple[str, float | None, float | None]] = [
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.25),
    ("stop_word_share", 0.02, None),
    ("dup_line_share", None, 0.3),
]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def repeated_words(words: Column, size: int = 8) -> Column:
    """How many words lie in runs of ``size`` words that occur more than once in the list.

    The runs' hashes are sorted with their positions, so equal runs become neighbours; the union of
    the repeated runs is then measured from one position to the next.
    """
    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, j: F.least(F.lit(size), F.coalesce(F.get(at, j + 1) - x, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeats(runs: Column) -> Column:
        twice = F.filter(runs, lambda x, j: F.coalesce(F.get(runs, j - 1)["k"] == x["k"], F.lit(False))
                         | F.coalesce(F.get(runs, j + 1)["k"] == x["k"], F.lit(False)))
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def of(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(hashes) - (size - 1)), lambda i: F.struct(
            F.xxhash64(F.slice(hashes, i, F.lit(size))).alias("k"), i.alias("i")))
        return F.when(F.size(hashes) > size, let(F.sort_array(runs), repeats)).otherwise(0)
    return let(F.transform(words, lambda w: F.xxhash64(w)), of).cast("long")


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def measures(text: Column) -> Column:
    """All counts of one text as a struct."""
    def of(words: Column, lines: Column, text: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(_without(text, " \t\n\v\f\r")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(_without(text, "#*$%&|<>"))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"))
    words = F.filter(F.split(text, _BLANK + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^" + _BLANK[1:]))
    return let(F.struct(words.alias("w"), lines.alias("l")), lambda x: of(x["w"], x["l"], text))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
          thresholds: list[tuple[str, float | None, float | None]] = THRESHOLDS) -> DataFrame:
    """Measure every text and compare it with the thresholds, in one projection without user functions.

    Returns one row per input row: ``doc_id``, the counts, ``base_failed`` (fewer than 20 words, or
    more than 30 % of them in repeated runs of eight) and ``kept``. A NULL text has no words and is
    not kept. Other columns are not read; repeated rows get equal results.
    """
    m = F.col("m")
    per_word = F.greatest(m["n_words"], F.lit(1))
    ratios = {
        "mean_word_length": m["word_chars"] / per_word,
        "symbols_per_word": m["n_symbols"] / per_word,
        "stop_word_share": m["n_stop_words"] / per_word,
        "dup_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    }
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    kept = ~failed
    for name, least, most in thresholds:
        if least is not None:
            kept &= ratios[name] >= least
        if most is not None:
            kept &= ratios[name] <= most
    text_column = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), measures(text_column).alias("m")).select(
        "doc_id", "m.*", failed.alias("base_failed"), kept.alias("kept"))
