"""Find passages of test items in training documents through a positional index.

The index stores where each document uses each word that occurs in a test item; no other
word can be asked for. Every run of ``window`` consecutive item words is then looked up
from its rarest word: the places of the next rarest word, moved by their distance in the
item, must meet those of the rarest. What is left is compared word by word along the
whole item, so a match is always exact. The same lookup gives proximity matches: documents
that use the two rarest words of a window within ``span`` words of each other, in any order.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Null and
empty texts have no words; an item of fewer than ``window`` words is one window, and one
without words matches nothing. Rows of both tables are told apart by keys of their own, so
missing and repeated ids keep their rows. Extra columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.workspace import Workspace
from marketlens.sources.tables import table_file

WINDOW = 10
SPAN = 20
RARE = 2  # words of a window that are looked up first
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def framed_words(text: Column) -> Column:
    """The words of a text with an empty string before the first and after the last."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.concat(F.lit(" "), lower, F.lit(" ")), BETWEEN_WORDS)


def item_words(items: DataFrame) -> DataFrame:
    """One row per word of the items: ``item`` (a key of the row), ``item_id``, ``n``
    words in the item, ``spot`` of the word (from 1) and ``term``."""
    words = framed_words(F.col("text"))
    rows = items.select(F.monotonically_increasing_id().alias("item"), "item_id", words.alias("words"))
    return (rows.select("item", "item_id", (F.size("words") - 2).alias("n"), F.posexplode("words").alias("spot", "term"))
            .where("term <> ''"))


def token_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Places of ``terms`` (``term``) in ``docs``: ``key`` of the row, ``term`` and
    ``place`` (from 1). Each row also has one posting of the empty term at place 0, which
    carries its ``doc_id`` and ``n_words``."""
    rows = docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", framed_words(F.col("text")).alias("words"))
    head = F.col("place") == 0
    places = rows.select("key", "doc_id", F.size("words").alias("n"), F.posexplode("words").alias("place", "term"))
    asked = terms.select("term").union(terms.sparkSession.range(1).select(F.lit("").alias("term")))
    return places.where(head | (F.col("term") != "")).join(asked, "term", "left_semi").select(
        "key", "place", "term", F.when(head, F.col("doc_id")).alias("doc_id"),
        F.when(head, F.col("n") - 2).cast("long").alias("n_words"))


def probes(words: DataFrame, postings: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rarest words of every window, as ``lead`` and ``others`` (``spot``, ``term``),
    with the ``item`` and the ``start`` of the first window they stand for."""
    used = postings.where("place > 0").groupBy("term").agg(F.count("*").alias("uses"))
    starts = F.sequence(F.greatest(F.lit(1), F.col("spot") - window + 1),
                        F.greatest(F.lit(1), F.least("spot", F.col("n") - window + 1)))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("uses", "spot", "term"))), 1, RARE)
    windows = (words.join(used, "term").select("*", F.explode(starts).alias("start"))
               .groupBy("item", "start", "n").agg(F.count("*").alias("known"), rarest.alias("rare"))
               .where(F.col("known") == F.least("n", F.lit(window))))  # a word that no document uses rules its windows out
    return (windows.groupBy("item", "rare").agg(F.min("start").alias("start"))
            .select("item", "start", F.col("rare")[0].alias("lead"), F.slice("rare", 2, RARE).alias("others")))


def nearby_words(asked: DataFrame, postings: DataFrame, span: int = SPAN) -> DataFrame:
    """For every place ``at`` of a window's rarest word, the other words to look for: their
    ``spot`` in the item, their ``term`` and the ``cell`` of ``span`` places to search."""
    places = postings.where("place > 0").select("key", "term", F.col("place").alias("at"))
    leads = places.join(asked, F.col("lead.term") == F.col("term"))
    others = leads.select("key", "item", "start", "at", (F.col("at") - F.col("lead.spot")).alias("shift"),
                          F.size("others").alias("needed"), F.posexplode_outer("others").alias("rank", "other"))
    cells = F.array(*(F.floor(F.col("at") / span) + i for i in (-1, 0, 1)))
    return others.select("key", "item", "start", "at", "shift", "needed", "rank", "other.spot", "other.term", F.explode(cells).alias("cell"))


def meeting_places(nearby: DataFrame, terms: DataFrame, postings: DataFrame, span: int = SPAN) -> DataFrame:
    """Where the rarest words of a window meet within ``span`` words: ``key``, ``item``,
    ``shift``, and whether they stand ``aligned`` as in the item."""
    # Few postings are of a word that is looked for here, so few are moved.
    postings = postings.where("place > 0").join(terms, "term", "left_semi")
    places = postings.select("key", "term", "place", F.floor(F.col("place") / span).alias("cell"))
    in_line = F.col("place") == F.col("shift") + F.col("spot")
    bit = F.call_function("shiftleft", F.lit(1), F.col("rank"))  # one for each of the other words
    met = (nearby.where("needed > 0").join(places, ["key", "term", "cell"]).where(F.abs(F.col("place") - F.col("at")) <= span)
           .groupBy("key", "item", "start", "at", "shift", "needed")
           .agg(F.bit_count(F.bit_or(bit)).alias("close"), F.bit_count(F.bit_or(F.when(in_line, bit).otherwise(0))).alias("in_line")))
    alone = nearby.where("needed = 0").select("key", "item", "shift", F.lit(True).alias("aligned"))
    return (met.where("close = needed").select("key", "item", "shift", (F.col("in_line") == F.col("needed")).alias("aligned"))
            .union(alone).distinct())


def expected_words(words: DataFrame, met: DataFrame) -> DataFrame:
    """The word that each place of a document needs for the document to go on like the item."""
    lines = met.where("aligned").select("key", "item", "shift").distinct()
    return lines.join(words, "item").select("key", "item", "shift", "n", (F.col("shift") + F.col("spot")).alias("place"), "term")


def equal_stretches(expected: DataFrame, keys: DataFrame, postings: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of the documents ``keys`` that equal a stretch of an item covering a window:
    ``key``, ``item``, ``first`` and ``last`` place."""
    equal = postings.select("key", "place", "term").join(keys, "key", "left_semi").join(expected, ["key", "place", "term"])
    line = ["key", "item", "shift", "n"]
    stretch = F.col("place") - F.row_number().over(Window.partitionBy(*line).orderBy("place"))
    return (equal.withColumn("stretch", stretch).groupBy(*line, "stretch")
            .agg(F.min("place").alias("first"), F.max("place").alias("last"))
            .where(F.col("last") - F.col("first") + 1 >= F.least("n", F.lit(window))).select("key", "item", "first", "last"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, span: int = SPAN) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, the exact ``passages`` as an array of
    (``first_word``, ``last_word``, ``item_id``), words from 0, and ``near_items``, the ids
    of items with an exact or a proximity match."""
    work = Workspace(docs.sparkSession, "phrase-index")
    words = work.save(item_words(items), "items")
    postings = work.save(token_postings(docs, work.save(words.select("term").distinct(), "terms")), "postings")
    asked = work.save(probes(words, postings, window), "probes")
    others = work.save(asked.select(F.explode("others.term").alias("term")).distinct(), "others")
    # Each table is written before it is joined to the postings, so that its true size decides how.
    met = work.save(meeting_places(work.save(nearby_words(asked, postings, span), "nearby"), others, postings, span), "met")
    keys = work.save(met.where("aligned").select("key").distinct(), "keys")
    expected = work.save(expected_words(words, met), "expected")
    ids = words.select("item", "item_id").distinct()
    passage = F.struct((F.col("first") - 1).cast("long").alias("first_word"), (F.col("last") - 1).cast("long").alias("last_word"), "item_id")
    exact = (equal_stretches(expected, keys, postings, window).join(ids, "item")
             .groupBy("key").agg(F.sort_array(F.collect_list(passage)).alias("passages")))
    near = met.select("key", "item").distinct().join(ids, "item").groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("near_items"))
    rows = postings.where("place = 0").select("key", "doc_id", "n_words")
    none = lambda column, like: F.coalesce(column, F.array().cast(like.schema[column].dataType)).alias(column)
    return (rows.join(exact, "key", "left").join(near, "key", "left")
            .select("doc_id", "n_words", none("passages", exact), none("near_items", near)))


def words_covered(passages: Column) -> Column:
    """Number of different words in ``passages``, which are sorted by their first word."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last"))
    add = lambda acc, p: F.struct(
        (acc["n"] + F.greatest(F.lit(0), p["last_word"] - F.greatest(acc["last"], p["first_word"] - 1))).alias("n"),
        F.greatest(acc["last"], p["last_word"]).alias("last"))
    return F.aggregate(passages, start, add, lambda acc: acc["n"])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in passages of benchmark items, and of which."""
    docs, items = (spark.read.parquet(table_file(folder, t)) for t in ("documents", "benchmark"))
    found = find_passages(docs, items)
    names = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string"))))
    names = F.filter(names, lambda name: name.isNotNull())
    return found.select(
        "doc_id", "n_words", words_covered(F.col("passages")).alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
