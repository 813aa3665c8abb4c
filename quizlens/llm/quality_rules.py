"""Which documents to keep: fixed rules on words and lines, then a comparison with trusted texts.

Words and pairs of words are hashed into ``BUCKETS`` buckets, which are counted over the
trusted texts and over the whole corpus.  A document's score is the mean, over its words and
pairs, of the log of how much likelier a bucket is in the trusted texts than in the corpus.
Documents that score below a threshold go; no chance is involved.

All of it is column expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.tables import broadcast_if_small, read_documents, read_text_table

BUCKETS = 1 << 16
THRESHOLD = -0.12
PRIOR = 10
WINDOW = 5

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def _windows(words: Column, size: int, use: Callable[[Column], Column]) -> Column:
    """``use`` of a 64-bit hash of each run of ``size`` words, in order."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: use(F.xxhash64(*(F.get(words, i + k if k else i) for k in range(size)))))


def _repeated(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        # sort_array compares rows as they are; array_sort would run an expression for each comparison
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        same = lambda s, w, at: F.coalesce(F.get(s, at)["hash"] == w["hash"], F.lit(False))
        again = lambda s: F.filter(s, lambda w, i: same(s, w, i + 1) | same(s, w, i - 1))
        # a window adds the words up to the next one, or all of its own
        step = lambda p, at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))
        count = lambda p: F.aggregate(F.transform(p, lambda at, i: step(p, at, i)), F.lit(0), lambda total, n: total + n)
        return _bind(placed, lambda s: _bind(F.sort_array(again(s)["place"]), count))

    return _bind(_windows(words, WINDOW, lambda h: h), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def _buckets(words: Column) -> Column:
    """The bucket of each word and of each pair of neighbouring words."""
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    return F.concat(_windows(words, 1, bucket), _windows(words, 2, bucket))


def learn_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with one array: for each bucket, the log of its chance in trusted texts over that in all texts.

    ``trusted`` has the doc_id of every trusted document of ``docs``.  Every bucket starts with
    ``PRIOR`` words of trusted texts and the matching number of the corpus, so rare ones weigh
    little.  Without trusted texts all weights are zero.
    """
    ids = broadcast_if_small(trusted.where("doc_id is not null").select("doc_id", F.lit(True).alias("trusted")).distinct())
    grams = docs.select("doc_id", "text").join(ids, "doc_id", "left").select("trusted", F.explode(_bind(_words(F.col("text")), _buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("trusted").alias("trusted"), F.count("*").alias("n"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("trusted"), F.lit(0).alias("n"))
    counts = counts.unionByName(every).groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("n").alias("n"))
    rows = counts.agg(F.array_sort(F.collect_list(F.struct("bucket", "trusted", "n"))).alias("by"), (F.sum("trusted") / F.sum("n")).alias("share"))
    weight = lambda b: F.log((b["trusted"] + PRIOR) / (b["n"] * F.col("share") + PRIOR))
    return rows.select(F.transform("by", lambda b: F.when(F.col("share") > 0, weight(b)).otherwise(0.0)).alias("weights"))


def judge_documents(docs: DataFrame, weights: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Apply the rules and the comparison to each document (doc_id, text).

    Returns doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in windows of five that
    recur), base_failed (under ten words, or over a fifth in such windows), kept, and score
    (0 without words).  A null text has no words.  Rows are kept as they come.
    """

    def facts(words: Column) -> Column:
        lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        copies = _bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))
        score = _bind(_buckets(words), lambda own: F.aggregate(own, F.lit(0.0), lambda total, b: total + F.get("weights", b)) / F.greatest(F.size(own), F.lit(1)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
            F.coalesce(copies, F.lit(0)).cast("long").alias("n_dup_lines"),
            _repeated(words).cast("long").alias("n_repeat_words"),
            score.alias("score"),
        )

    judged = docs.select("doc_id", "text", weights.scalar().alias("weights")).select("doc_id", _bind(_words(F.col("text")), facts).alias("facts"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "facts.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score",
    )


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document, with those labelled as good and not toxic as the trusted ones."""
    docs = read_documents(spark, data_dir)
    trusted = read_text_table(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return judge_documents(docs, learn_weights(docs, trusted))
