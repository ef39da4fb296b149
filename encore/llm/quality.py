"""Quality rules for texts: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "it", "that", "was", "for", "with",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "est", "pour", "dans",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "zu", "den", "von", "mit",
    "el", "los", "las", "y", "en", "con", "por", "para", "del", "al", "se", "no",
)
#: (rule, least, most) of a ratio below; None leaves that side open.
THRESHOLDS = (
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_words_per_word", 0.02, None),
    ("dup_lines_per_line", None, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in windows of `width` words that the same array holds twice or more.

    Windows are compared by hash. Most texts repeat none and need no more than a
    count of distinct ones. For the others, a window becomes one long: its hash in
    the high part and its place in the low part, so that equal windows are
    neighbours once these are sorted. The hash keeps 63 bits less those that
    count the words (53 bits for a thousand words).
    """
    def of(words: Column) -> Column:
        hashes = F.transform(words, lambda w, i: F.coalesce(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, width))), F.lit(0).cast("long")))
        return _let(F.slice(hashes, 1, F.greatest(F.size(words) - width + 1, F.lit(0))), count)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(locate(hashes, F.size(hashes).cast("long")))

    def locate(hashes: Column, n: Column) -> Column:
        room = F.call_function("div", F.lit((1 << 63) - 1), n) - 1
        spots = F.transform(hashes, lambda h, i: F.coalesce(F.pmod(h, room) * n + i, F.lit(0).cast("long")))
        return _let(F.sort_array(spots), lambda spots: covered(spots, n))

    def covered(spots: Column, n: Column) -> Column:
        groups = F.transform(spots, lambda s: F.call_function("div", s, n))
        twice = _let(groups, lambda g: F.filter(spots, lambda s, i: (F.get(g, i - 1) == F.get(g, i)) | (F.get(g, i + 1) == F.get(g, i))))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda s: F.array(*(s % n + k for k in range(width)))))))

    return _let(words, of).cast("long")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                  max_repeat_pct: int = 50, thresholds: tuple = THRESHOLDS) -> DataFrame:
    """Measures and verdict of each text: id_col, counts, ratios, base_failed and kept.

    Words are runs without white space. `base_failed` marks texts of fewer than
    `min_words` words, or with more than `max_repeat_pct` percent of them in
    repeated windows of three. `kept` also asks for every ratio in `thresholds`
    to lie between its bounds. A null text counts as empty and is not kept.
    """
    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    measured = (
        docs.select(F.col(id_col), text.alias("text"), F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"), lines.alias("lines"))
        .select(
            id_col,
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_window_words(F.col("words")).alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).cast("long").alias("n_stop_words"),
        ))
    words = F.greatest("n_words", F.lit(1))
    ratios = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_words_per_word": F.col("n_stop_words") / words,
        "dup_lines_per_line": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    kept = ~failed
    for rule, least, most in thresholds:
        kept = kept if least is None else kept & (ratios[rule] >= least)
        kept = kept if most is None else kept & (ratios[rule] <= most)
    return measured.select("*", failed.alias("base_failed"), kept.alias("kept"))
