"""Quality rules for documents, with verdicts per host.

Every document is measured inside its own row. Rule failures are then counted per
host (the ``source`` column), each host's failure rate is shrunk towards the
corpus by a beta prior fitted to all hosts, and the verdict on the host is joined
back. A document that breaks a base rule is rejected wherever it comes from.

Every host also sets how many symbols a word its documents may hold: ``SYMBOLS_ALLOWED``
where they fail as often as the corpus's, less where the odds of a failure are higher, more
where they are lower, but always between the limit of the soft rule and one symbol a word.

One that breaks only a soft rule is otherwise rejected on a bad host and kept on any other,
so clean documents of a bad host stay. A host is bad when its documents clearly fail more
often than the corpus's: the odds of a failure, taken two standard errors below the shrunk
rate, still exceed a multiple of the corpus's odds. Where all hosts are alike, none is bad.

NULL texts count as empty (no words, base rule broken). Documents without a source belong
to no host: they are held to the base rules and to one symbol a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.llm.shared import documents_of, packed, stored, unpacked, whole_text, word_list

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "#*$%&|<>"
# Symbols a word: what breaks the soft rule, and what a host with the corpus's failure rate may hold.
MANY_SYMBOLS, SYMBOLS_ALLOWED = 0.1, 0.4
WINDOW = 5
SALTS = 32


def _window_hashes(words: str) -> Column:
    """A hash of every run of five words, by start position."""
    w = F.col(words)
    starts = F.sequence(F.lit(0), F.size(w) - F.lit(WINDOW))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))
    return F.when(F.size(w) >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))


def _covered_words(windows: str) -> Column:
    """Words that lie in a window found at two or more places of the text.

    Sorting (hash, position) puts equal windows side by side; the positions with an
    equal neighbour, in text order, each add the words up to the next one, five at most.
    """
    ordered = F.sort_array(F.transform(F.col(windows), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(s: Column) -> Column:
        marked = F.transform(
            s,
            lambda x, j: F.when(
                (x["h"] == F.when(j > 0, F.get(s, j - 1)["h"])) | (x["h"] == F.get(s, j + 1)["h"]), x["i"]
            ),
        )
        return F.sort_array(F.filter(marked, lambda p: p.isNotNull()))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, x: total + x)

    # One-element arrays bind each intermediate array to a lambda variable, so it is computed once.
    bound = F.transform(F.transform(F.array(ordered), positions), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), bound[0]).otherwise(F.lit(0).cast("bigint"))


def with_measures(docs: DataFrame) -> DataFrame:
    """Documents packed in ``row``, with the word, symbol and repetition counts of each whole text."""
    text = whole_text("row.text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = packed(docs).select(
        "row",
        word_list(text).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
    )
    windows = counted.select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        _window_hashes("words").alias("windows"),
    )
    return windows.select(
        "row", *MEASURES[:4], "n_lines", _covered_words("windows").alias("n_repeat_words")
    )


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def soft_failed() -> Column:
    """Signs of junk that alone do not condemn a document: symbols, repeated lines, odd word lengths."""
    mean_length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return (
        (F.col("n_symbols") > MANY_SYMBOLS * F.col("n_words"))
        | (F.col("n_dup_lines") > 0.3 * F.col("n_lines"))
        | ~mean_length.between(2, 15)
    )


def host_verdicts(judged: DataFrame, bad_odds: float = 2.0) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate, symbols allowed a word and whether the host is bad.

    The beta prior has the corpus's failure rate as its mean; its weight follows from how
    much the hosts' own rates spread around that mean (method of moments), between 1 and a
    million documents.
    """
    hosts = stored(
        judged.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("base_failed") | F.col("soft_failed")).alias("failed")),
        "hosts",
    )
    rate = F.col("failed") / F.col("n")
    all_hosts = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread")
    ).first()
    mean, spread = all_hosts["mean"] or 0.0, all_hosts["spread"] or 0.0
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    shrunk = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    surely = shrunk - 2 * F.sqrt(shrunk * (1 - shrunk) / (F.col("n") + weight + 1))
    bad = surely * (1 - mean) > bad_odds * mean * (1 - surely)
    allowed = F.try_divide(SYMBOLS_ALLOWED * mean * (1 - shrunk), shrunk * (1 - mean))
    allowed = F.greatest(F.lit(MANY_SYMBOLS), F.least(F.lit(1.0), F.coalesce(allowed, F.lit(SYMBOLS_ALLOWED))))
    return hosts.select(
        "host", "n", "failed", shrunk.alias("failure_rate"), allowed.alias("symbols_allowed"), bad.alias("host_bad")
    )


def _with_verdicts(docs: DataFrame, bad_odds: float, keep: list[str] | None) -> DataFrame:
    """Packed documents with their measures, ``base_failed`` and ``kept``.

    ``keep`` names the input columns to carry (default: all). The measured rows are
    stored once; hosts are few next to documents, but one may hold a third of them, so
    the join back is salted.
    """
    measured = with_measures(docs)
    if keep is not None:
        carried = F.struct(*[F.col(f"row.`{c}`") for c in keep])
        measured = measured.select(F.col("row.source").alias("host"), carried.alias("row"), *MEASURES, "n_lines")
    else:
        measured = measured.select(F.col("row.source").alias("host"), "row", *MEASURES, "n_lines")
    judged = stored(
        measured.select("*", base_failed().alias("base_failed"), soft_failed().alias("soft_failed")), "quality"
    )
    hosts = host_verdicts(judged, bad_odds).select(
        "host", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")).alias("salt"), "symbols_allowed", "host_bad"
    )
    salted = judged.withColumn("salt", F.monotonically_increasing_id() % SALTS)
    verdict = salted.join(hosts, ["host", "salt"], "left")
    junk = F.col("n_symbols") > F.coalesce("symbols_allowed", F.lit(1.0)) * F.col("n_words")
    kept = ~F.col("base_failed") & ~junk & ~(F.coalesce("host_bad", F.lit(False)) & F.col("soft_failed"))
    return verdict.withColumn("kept", kept)


def judge_documents(docs: DataFrame, bad_odds: float = 2.0, keep: list[str] | None = None) -> DataFrame:
    """Documents, or only their ``keep`` columns, with their measures, ``base_failed`` and ``kept``."""
    return unpacked(_with_verdicts(docs, bad_odds, keep), [*MEASURES, "base_failed", "kept"])


def accepted_documents(docs: DataFrame, bad_odds: float = 2.0) -> DataFrame:
    """The documents that pass, with their own columns and values, whatever these are called."""
    return unpacked(_with_verdicts(docs, bad_odds, None).where("kept"), [])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of the folder."""
    return judge_documents(documents_of(spark, folder), keep=["doc_id"])
