"""Quality filter by rules that vote, weighed by how reliable they prove.

Instead of asking a document to pass every rule, each rule votes good or bad
or abstains.  The rules' accuracies are estimated from their agreement over
the whole corpus, and a document is kept when its posterior probability of
being good is at least one half.  All work on texts is plain column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import saved
from contrail.llm.weak_labels import VoteModel, fit_votes

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
BLOCK = 100  # words; variety is counted within blocks, since a whole text's share of distinct words falls with its length
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
KEEP = 0.5
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame) -> DataFrame:
    """Counts for every document, over its whole text; a null text has no words.

    Returns ``doc_id``, ``n_words`` (runs of non-space characters),
    ``word_chars`` (their characters), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier one), ``n_repeat_words`` (words inside
    windows of eight that occur twice or more in the text), and the helper
    counts ``n_upper``, ``n_marks``, ``n_lines`` and ``n_distinct``
    (distinct words of each hundred, added up).
    """
    # One step per select: what a step names is computed once.
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "doc_id",
        "text",
        F.array_remove(F.split("text", SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - WINDOW + 1))
    blocks = F.when(F.size("words") > 0, F.sequence(F.lit(1), F.size("words"), F.lit(BLOCK)))
    distinct = F.aggregate(blocks, F.lit(0), lambda total, i: total + F.size(F.array_distinct(F.slice("words", i, BLOCK))))
    windows = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _without(F.col("text"), " \t\n\x0b\x0c\r").cast("long").alias("word_chars"),
        (F.length("text") - _without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length("text") - _without(F.col("text"), UPPER)).alias("n_upper"),
        (F.length("text") - _without(F.col("text"), "!")).alias("n_marks"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(distinct, F.lit(0)).alias("n_distinct"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))).alias("windows"),
    )
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))
    ordered = windows.withColumn("ordered", F.when(repeats, F.sort_array(placed))).drop("windows")
    at = lambda i: F.get("ordered", i)["window"]
    again = F.filter(
        "ordered", lambda x, i: F.coalesce((x["window"] == at(i + 1)) | (x["window"] == at(i - 1)), x["window"] == at(i + 1), x["window"] == at(i - 1))
    )
    found = ordered.withColumn("again", F.sort_array(F.transform(again, lambda x: x["at"]))).drop("ordered")
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    covered = F.aggregate(
        "again",
        start,
        lambda done, i: F.struct(
            (done["words"] + i + WINDOW - F.greatest(i, done["end"])).alias("words"), (i + WINDOW).alias("end")
        ),
        lambda done: done["words"],
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("again")


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, 0).when(good, 1).otherwise(-1)


def votes() -> dict[str, Column]:
    """Every rule's vote on a measured document: 1 good, 0 bad, -1 abstains."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "length": _vote(words < MIN_WORDS, words >= 50),
        "word_length": _vote((chars < 2.5 * words) | (chars > 14 * words), chars.between(3 * words, 11 * words)),
        "symbols": _vote(F.col("n_symbols") > 0.1 * words, F.col("n_symbols") <= 0.02 * words),
        "symbol_share": _vote(F.col("n_symbols") > 0.015 * chars, F.col("n_symbols") <= 0.003 * chars),
        "capitals": _vote(F.col("n_upper") > 0.4 * chars, F.col("n_upper") < 0.2 * chars),
        "exclamation": _vote(F.col("n_marks") > 0.2 * words, F.col("n_marks") <= 0.02 * words),
        "lines": _vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines"), (F.col("n_dup_lines") == 0) & (F.col("n_lines") > 3)),
        "repeats": _vote(F.col("n_repeat_words") > 0.15 * words, (F.col("n_repeat_words") <= 0.02 * words) & (words >= 50)),
        "variety": _vote((F.col("n_distinct") < 0.4 * words) & (words >= 50), (F.col("n_distinct") > 0.6 * words) & (words >= 50)),
    }


def fit_rules(measured: DataFrame) -> VoteModel:
    """Accuracy of each rule, from how often each combination of votes occurs."""
    rules = votes()
    counted = measured.select(*[vote.alias(name) for name, vote in rules.items()]).groupBy(*rules).count()
    return fit_votes({tuple(row)[:-1]: row["count"] for row in counted.collect()}, len(rules))


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document; one output row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Adds
    to the counts of ``measure``: ``base_failed`` (fewer than 20 words, or
    over 30 % of them repeated), ``quality`` (posterior probability of being
    good) and ``kept``.  Null and empty texts fail for want of words.
    Repeated rows get equal verdicts; an empty table gives no rows.
    """
    measured = saved(measure(docs), "measured")
    model = fit_rules(measured)
    odds = F.lit(model.prior())
    for rule, vote in enumerate(votes().values()):
        bad, good = model.evidence(rule)
        odds += F.when(vote == 0, bad).when(vote == 1, good).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
