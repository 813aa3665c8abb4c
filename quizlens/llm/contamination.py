"""Benchmark passages in documents, found with a positional inverted index.

The index holds a posting (document, position) for every place of a benchmark word in the
documents.  A benchmark window of ten words is looked up from its rarest word: that word's
list, shifted by its offset, says where the item could stand.  The list of the second
rarest word is intersected with these places, and the other words' lists only where both
meet.  All work is joins and grouping of postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizlens.llm.tables import broadcast_if_small, read_documents, read_text_table
from quizlens.llm.word_columns import lower_ascii, row_key, word_array
from quizlens.plans.output import cut

WINDOW_WORDS = 10
NEAR_WORDS = 3


def item_words(benchmark: DataFrame) -> DataFrame:
    """(item_id, offset, term, n) for each word of each item, n being the item's number of words."""
    items = benchmark.where("item_id is not null").select("item_id", word_array(lower_ascii(F.col("text"))).alias("words")).distinct()
    return items.select("item_id", F.size("words").alias("n"), F.posexplode("words").alias("offset", "term"))


def item_windows(words: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window, length, offset, term): each run of ``size`` words by its first offset.

    An item with fewer words is one window.
    """
    last = F.greatest(F.col("n") - size, F.lit(0))
    holds = F.sequence(F.greatest(F.col("offset") - size + 1, F.lit(0)), F.least("offset", last))
    return words.select("item_id", F.explode(holds).alias("window"), F.least("n", F.lit(size)).alias("length"), "offset", "term")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, key, position) of the given terms in documents (doc_id, text), as a written table."""
    words = docs.select(row_key().alias("key"), F.posexplode(word_array(lower_ascii(F.col("text")))).alias("position", "term"))
    return cut(words.join(broadcast_if_small(terms), "term"))


def find_windows(index: DataFrame, words: DataFrame, windows: DataFrame, frequency: DataFrame) -> DataFrame:
    """All places (key, item_id, start, length) where a window's words stand in a row."""
    rarity = F.array_sort(F.collect_list(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "offset", "term")))
    rarest = windows.join(frequency, "term", "left").groupBy("item_id", "window", "length").agg(rarity.alias("by")).where("by[0].places > 0")
    first, second = F.col("by")[0], F.element_at("by", F.least(F.size("by"), F.lit(2)))
    anchor = [first["term"].alias("term"), first["offset"].alias("at"), second["term"].alias("next"), second["offset"].alias("next_at")]
    # neighbouring windows often share their rarest words; low and high bound the offsets of all of them
    anchors = rarest.select("item_id", "window", "length", *anchor).groupBy("item_id", "term", "at", "next", "next_at").agg(
        F.min("window").alias("low"), F.max(F.col("window") + F.col("length") - 1).alias("high"))
    anchors = cut(anchors)

    possible = index.join(broadcast_if_small(anchors), "term").select(
        "key", "item_id", "low", "high", (F.col("position") - F.col("at")).alias("shift"), F.col("next").alias("term"), (F.col("position") - F.col("at") + F.col("next_at")).alias("position")
    )
    seconds = index.join(broadcast_if_small(anchors.select(F.col("next").alias("term")).distinct()), "term")
    both = cut(possible.join(seconds, ["key", "term", "position"]).select("key", "item_id", "shift", "low", "high").distinct())

    # only the words around the place are looked up, however long the item is
    around = both.select("key", "item_id", "shift", F.explode(F.sequence("low", "high")).alias("offset")).distinct()
    expected = cut(around.join(broadcast_if_small(words), ["item_id", "offset"]).select("key", "item_id", "shift", "offset", "term", (F.col("shift") + F.col("offset")).alias("position")))
    met = index.join(broadcast_if_small(expected), ["key", "term", "position"]).select("key", "item_id", "shift", "offset").distinct()
    held = met.join(broadcast_if_small(windows.drop("term")), ["item_id", "offset"]).groupBy("key", "item_id", "shift", "window", "length").agg(F.count("*").alias("n"))
    return held.where("n = length").select("key", "item_id", (F.col("shift") + F.col("window")).alias("start"), "length")


def find_near(index: DataFrame, words: DataFrame, frequency: DataFrame) -> DataFrame:
    """(key, item_id, start, length) where an item's rarest words stand close together, in any order.

    The ``NEAR_WORDS`` rarest words of the item must meet within as many words as it has; an
    item with one that no document holds has no match.  Each match is as short as it can be:
    it ends where the last word joins, and begins at the earliest of the words' latest places.
    """
    own = Window.partitionBy("item_id", "n")
    places = F.coalesce("places", F.lit(0))
    terms = words.select("item_id", "n", "term").distinct().join(frequency, "term", "left").withColumn("places", places)
    terms = terms.withColumn("rank", F.row_number().over(own.orderBy("places", "term"))).where(F.col("rank") <= NEAR_WORDS)
    terms = terms.withColumn("wanted", F.count("*").over(own)).withColumn("fewest", F.min("places").over(own))
    terms = cut(terms.where("fewest > 0").select("item_id", "n", "term", "rank", "wanted"))
    held = index.join(broadcast_if_small(terms), "term")
    so_far = Window.partitionBy("key", "item_id", "n").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    latest = [F.last(F.when(F.col("rank") == rank, F.col("position")), ignorenulls=True).over(so_far) for rank in range(1, NEAR_WORDS + 1)]
    met = held.select("key", "item_id", "n", "wanted", "position", F.array_compact(F.array(*latest)).alias("latest")).where("size(latest) = wanted")
    met = met.withColumn("start", F.array_min("latest")).where("position - start < n")
    ends = met.groupBy("key", "item_id", "n", "start").agg(F.min("position").alias("end"))
    return ends.select("key", "item_id", "start", (F.col("end") - F.col("start") + 1).alias("length")).distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (text, doc_id and any other columns) that hold no window of a benchmark item.

    Rows are told apart by doc_id and text together, so a row without doc_id is judged too.
    """
    words = cut(item_words(benchmark))
    index = build_index(docs, cut(words.select("term").distinct()))
    frequency = cut(index.groupBy("term").agg(F.count("*").alias("places")))
    holding = cut(find_windows(index, words, cut(item_windows(words)), frequency).select("key").distinct())
    return docs.join(broadcast_if_small(holding), row_key() == holding["key"], "left_anti")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold windows of which benchmark items.

    Takes documents (doc_id, text) and items (item_id, text); A-Z count as a-z.  Returns a
    row per document: doc_id, n_words, n_hit (words inside any window found), n_items,
    items_sha256 (of the sorted item ids joined by commas), contaminated, n_near_items and
    near_matches (item_id, start, length), the places where an item's rarest words meet.
    A null or empty text has no words.  Repeated documents get the same findings, repeated
    items count once, and items without item_id are left out.
    """
    docs = docs.select("doc_id", "text")
    words = cut(item_words(benchmark))
    index = build_index(docs, cut(words.select("term").distinct()))
    frequency = cut(index.groupBy("term").agg(F.count("*").alias("places")))
    exact = cut(find_windows(index, words, cut(item_windows(words)), frequency))
    near = find_near(index, words, frequency)
    earlier = Window.partitionBy("key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    spans = exact.select("key", "start", "length").distinct().withColumn("covered", F.max(end).over(earlier))
    hits = spans.groupBy("key").agg(F.sum(F.greatest(end - F.greatest("start", F.coalesce("covered", "start")), F.lit(0))).alias("n_hit"))
    ids = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    items = exact.groupBy("key").agg(ids.alias("ids")).select("key", F.size("ids").alias("n_items"), F.array_join("ids", ",").alias("ids"))
    near = near.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("item_id", "start", "length"))).alias("near_matches"))
    near = near.withColumn("n_near_items", F.size(F.array_distinct("near_matches.item_id")))
    found = near.join(hits, "key", "full").join(items, "key", "full")
    counted = docs.select("doc_id", row_key().alias("key"), F.coalesce(F.size(word_array(lower_ascii(F.coalesce("text", F.lit(""))))), F.lit(0)).cast("long").alias("n_words"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return counted.join(found, "key", "left").select(
        "doc_id", "n_words", number("n_hit"), number("n_items"), F.sha2(F.coalesce("ids", F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), number("n_near_items"),
        F.coalesce("near_matches", F.array().cast("array<struct<item_id: bigint, start: int, length: int>>")).alias("near_matches"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of ``benchmark`` passages in ``documents``."""
    return find_contamination(read_documents(spark, data_dir), read_text_table(spark, data_dir, "benchmark"))
