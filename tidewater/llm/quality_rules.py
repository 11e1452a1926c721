"""Quality rules: a table of thresholds compiled into Spark's own column expressions.

Every measure is a built-in array or string function, so nothing leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import read_table

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on with as was be by this are from at or an not have "
    "le la les de des du un une et en est que qui dans pour sur par au aux avec pas "
    "der die das und ist von zu mit den dem ein eine für auf im nicht sich auch "
    "el los las y del se con para su al lo como más no es por"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``measure`` lies between ``least`` and ``most``, both included."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def passes(self) -> Column:
        value, checks = F.col(self.measure), [F.lit(True)]
        if self.least is not None:
            checks.append(value >= F.lit(self.least))
        if self.most is not None:
            checks.append(value <= F.lit(self.most))
        return reduce(lambda a, b: a & b, checks)


#: Verdict on documents that pass the base limits (20 words, at most 30 % repeated words).
RULES = (
    Rule("word_length", "mean_word_chars", 3, 10),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("stop_words", "stop_word_share", 0.02, None),
    Rule("repeated_lines", "dup_line_share", None, 0.5),
)


def _repeated_words(windows: str) -> list[dict[str, Column]]:
    """Steps that count the words inside windows found twice or more.

    Documents whose windows are all different stop at the first comparison. In the others
    the windows are sorted by fingerprint, those with an equal neighbour keep their
    position, and each position adds the words that the next one does not cover.
    """
    def has_twin(item, k):
        twin = lambda j: F.coalesce(F.get("ranked", j)["h"] == item["h"], F.lit(False))
        return twin(k - 1) | twin(k + 1)

    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return [
        {"ranked": F.when(repeats, F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))},
        {"at": F.when(F.col("ranked").isNotNull(),
                      F.array_sort(F.transform(F.filter("ranked", has_twin), lambda item: item["i"])))},
        {"n_repeat_words": F.coalesce(F.aggregate(
            F.transform("at", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))},
    ]


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every whole text and judge it.

    Returns two struct columns: ``row`` holds the columns of ``docs`` untouched, so that no
    name can clash, and ``quality`` holds the measures, ``failed_rules``, ``base_failed`` and
    ``kept``. A null or blank text has no words: all measures are zero and it is not kept.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    n = F.greatest(F.col("n_words"), F.lit(1))
    steps = [
        {"words": F.filter(F.split("text", BLANKS), lambda w: w != ""),
         "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
         "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)).cast("long")},
        {"n_words": F.size("words").cast("long"),
         "word_chars": F.length(F.array_join("words", "")).cast("long"),
         "n_stop_words": F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))),
         "n_lines": F.size("lines"),
         "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
         "windows": F.when(F.size("words") >= WINDOW, F.transform(
             F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
             lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))},
        *_repeated_words("windows"),
        {"mean_word_chars": F.col("word_chars") / n,
         "symbols_per_word": F.col("n_symbols") / n,
         "stop_word_share": F.col("n_stop_words") / n,
         "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
         "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))},
        {"failed_rules": F.array_compact(F.array(*[F.when(~rule.passes(), rule.name) for rule in rules]))
            if rules else F.array().cast("array<string>")},
        {"kept": ~F.col("base_failed") & (F.size("failed_rules") == 0)},
    ]
    for step in steps:
        frame = frame.withColumns(step)
    return frame.select("row", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules", "mean_word_chars", "symbols_per_word", "stop_word_share", "dup_line_share").alias("quality"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with their columns unchanged."""
    # A filter is not pushed below explode, so the measures are planned and computed once.
    judged = judge(docs, text_col).select("row", F.explode(F.array("quality")).alias("verdict"))
    return judged.filter("verdict.kept").select("row.*")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return judge(docs).select("row.doc_id", "quality.*")
