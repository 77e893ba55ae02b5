"""Quality rules for documents, compiled from a threshold table into Spark expressions.

Each rule bounds the ratio of two measures of a text: its length, its symbols,
its stop words, its repeated words and its lines.  Measures and verdict are
built-in functions over the row itself, so a table of any size is judged in
one pass without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are what stands between blanks (space, tab and the ASCII line breaks).
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "#*$%&|<>"

# Frequent words of English, German, French and Spanish; prose of any length holds several.
STOP_WORDS = [
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "it", "for", "as", "on", "by", "this",
    "der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "nicht", "ein", "eine", "für", "auf",
    "le", "la", "les", "de", "des", "et", "que", "un", "une", "dans", "pour", "qui", "pas", "sur", "est",
    "el", "los", "las", "y", "en", "por", "para", "no", "una", "se", "del", "con",
]

#: Name, measure, measure that it is divided by (none: counted as it is), least and greatest value allowed.
RULES = [
    ("few_words", "n_words", None, 50, None),
    ("repeated_words", "n_repeat_words", "n_words", None, 0.5),
    ("word_length", "word_chars", "n_words", 2, 15),
    ("symbols", "n_symbols", "n_words", None, 0.2),
    ("stop_words", "n_stop_words", None, 2, None),
    ("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
    ("bullet_lines", "n_bullet_lines", "n_lines", None, 0.9),
    ("cut_lines", "n_cut_lines", "n_lines", None, 0.3),
]
#: The rules that reject a text whatever the other ones say.
BASE_RULES = ("few_words", "repeated_words")

# Of a number that holds a hash and a position, the low bits are the position.
POSITION_BITS = 28


def broken(rule: tuple) -> Column:
    """Whether a row's measures break a rule; a share of nothing breaks none."""
    _, measure, per, least, most = rule
    whole = F.lit(1) if per is None else F.col(per)
    tests = [F.col(measure) < whole * least] * (least is not None) + [F.col(measure) > whole * most] * (most is not None)
    return reduce(Column.__or__, tests)


def repeated(prints: Column) -> Column:
    """The members of a sorted array whose hash another member has too."""
    of = lambda p: F.shiftright(p, POSITION_BITS)
    return F.filter(prints, lambda p, i: F.coalesce(of(p) == of(F.get(prints, i - 1)), F.lit(False)) | F.coalesce(of(p) == of(F.get(prints, i + 1)), F.lit(False)))


def judge_by_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[tuple] = RULES, window: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, the measures of ``rules``,
    ``base_failed``, ``kept`` and ``reasons`` (the names of the rules it breaks).

    ``n_repeat_words`` counts the words inside any ``window`` consecutive words
    that occur twice or more in the text, their first occurrence included;
    ``n_dup_lines`` the lines with a word that equal an earlier line;
    ``n_stop_words`` the different stop words.  A null text and one without
    words count as empty and are rejected for their length.  Repeated rows each
    get their verdict; other columns are ignored.  A text is held by one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    words, lines, position = F.col("words"), F.col("lines"), (1 << POSITION_BITS) - 1

    def print_of(i: Column, *salt: Column) -> Column:
        return F.shiftleft(F.xxhash64(*salt, *[F.get(words, i + k) for k in range(window)]), POSITION_BITS).bitwiseOR(i.cast("long"))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (window - 1), F.lit(0))), lambda _, i: print_of(i))
    measured = split.select(
        "id", F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", f"[^{SYMBOL}]+", "")).cast("long").alias("n_symbols"),
        F.size(F.array_intersect(F.transform(F.array_distinct(F.filter(words, lambda w: F.octet_length(w) <= 6)), F.lower), F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"),
        F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(lines, lambda line: line.rlike(r"^\s*[-*•] "))).alias("n_bullet_lines"),
        F.size(F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*$"))).alias("n_cut_lines"),
        "words", F.sort_array(windows).alias("prints"),
    )
    # Part of a hash finds the repeated windows; those found are compared by another hash.
    found = measured.withColumn("found", repeated(F.col("prints"))).drop("prints")
    again = found.withColumn("again", F.sort_array(F.transform("found", lambda p: print_of(p.bitwiseAND(position).cast("int"), F.lit(1))))).drop("found", "words")
    at = again.withColumn("at", F.sort_array(F.transform(repeated(F.col("again")), lambda p: p.bitwiseAND(position)))).drop("again")
    covered = F.transform("at", lambda p, i: F.least(F.lit(window), F.coalesce(F.get("at", i + 1) - p, F.lit(window))))
    counted = at.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)).drop("at")
    reasons = F.array_compact(F.array(*[F.when(broken(r), F.lit(r[0])) for r in rules]))
    base = reduce(Column.__or__, [broken(r) for r in rules if r[0] in BASE_RULES], F.lit(False))
    return counted.select(F.col("id").alias(id_col), *[c for c in counted.columns if c != "id"], base.alias("base_failed"), reasons.alias("reasons")).withColumn("kept", F.size("reasons") == 0)


def document_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rules' measures and verdict for all documents."""
    judged = judge_by_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "reasons")
