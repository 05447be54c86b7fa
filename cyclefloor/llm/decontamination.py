"""Find benchmark text in training documents with a positional inverted index."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclefloor.llm.common import broadcast_if_small, saved

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
NEAR_SHARE = 0.8


def words(text: str) -> Column:
    """Lower-cased words of a text column: runs of ASCII letters and digits and all other characters
    beyond ASCII. Only A-Z are lowered. A null text has none."""
    whole = F.coalesce(text, F.lit(""))
    plain = F.length(whole) == F.octet_length(whole)
    lowered = F.when(plain, F.lower(whole)).otherwise(
        F.translate(whole, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.filter(F.split(lowered, NOT_WORD), lambda w: w != "")


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings (row, doc_id, pos, term) of the vocabulary's terms in all documents, saved.

    ``row`` numbers the documents. The empty term marks each document's end, so its position is the
    document's number of words.
    """
    ended = F.concat(words("text"), F.array(F.lit("")))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    postings = numbered.select("row", "doc_id", F.posexplode(ended).alias("pos", "term"))
    return saved(postings.join(broadcast_if_small(vocabulary), "term"), "postings")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark passages in every document.

    Returns doc_id, n_words, n_hit (words inside an exact occurrence of ``window`` consecutive words
    of an item, or of a shorter item as a whole), items (the item_ids that occur so, as sorted text)
    and near_items (items without such an occurrence, of which four fifths of the words stand in place,
    the two rarest of a window among them). One row for each input row. Null texts have no words; items without words are no
    items.

    The words of all documents that any item uses are stored as postings. For each window the list
    of its rarest term gives the possible starts, and the list of the second rarest, moved by the
    distance of the two, must contain them too. What is left is one alignment of item and document,
    of which every word is looked up; runs of matches as long as a window are occurrences.
    """
    items = saved(
        benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", words("text").alias("terms"))
        .filter(F.size("terms") > 0)
        .select("*", F.least(F.size("terms"), F.lit(window)).alias("need")),
        "benchmark-words",
    )
    item_terms = items.select("item", F.posexplode("terms").alias("at", "term"))
    end_mark = docs.sparkSession.range(1).select(F.lit("").alias("term"))
    vocabulary = saved(item_terms.select("term").union(end_mark).distinct(), "terms")
    index = build_index(docs, vocabulary)

    counts = saved(index.groupBy("term").count(), "term-counts")
    starts = F.explode(F.sequence(F.lit(0), F.size("terms") - F.col("need"))).alias("first")
    ranked = (
        items.select("item", "need", starts)
        .join(item_terms, "item")
        .filter("at >= first and at < first + need")
        .join(counts, "term", "left")
        .groupBy("item", "first")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "at", "term"))).alias("t"))
        .filter("t[0].count > 0")
    )
    rarest = F.get("t", F.lit(0))
    second = F.get("t", F.least(F.size("t") - 1, F.lit(1)))
    probes = saved(
        ranked.select(
            "item",
            rarest["term"].alias("term"),
            rarest["at"].alias("at"),
            second["term"].alias("second"),
            (second["at"] - rarest["at"]).alias("distance"),
        ).distinct(),
        "probes",
    )
    starts_found = index.join(broadcast_if_small(probes), "term").select(
        "row", "item", (F.col("pos") - F.col("at")).alias("shift"), F.col("second").alias("term"),
        (F.col("pos") + F.col("distance")).alias("pos"),
    )
    second_lists = index.join(broadcast_if_small(probes.select(F.col("second").alias("term")).distinct()), "term")
    aligned = saved(
        starts_found.join(second_lists.select("row", "term", "pos"), ["row", "term", "pos"])
        .select("row", "item", "shift")
        .distinct(),
        "alignments",
    )
    candidates = saved(aligned.select("row").distinct(), "candidate-rows")
    expected = aligned.join(broadcast_if_small(item_terms), "item").select(
        "row", "item", "shift", "at", "term", (F.col("at") + F.col("shift")).alias("pos")
    )
    present = index.join(broadcast_if_small(candidates), "row", "left_semi").select("row", "pos", "term")
    place = Window.partitionBy("row", "item", "shift")
    runs = (
        expected.join(present, ["row", "pos", "term"])
        .select("row", "item", "shift", "pos", (F.col("pos") - F.row_number().over(place.orderBy("pos"))).alias("run"))
        .groupBy("row", "item", "shift", "run")
        .agg(F.min("pos").alias("start"), F.count("*").alias("length"))
        .groupBy("row", "item", "shift")
        .agg(F.collect_list(F.struct("start", "length")).alias("runs"), F.sum("length").alias("in_place"))
        .join(broadcast_if_small(items.select("item", "item_id", "need", F.size("terms").alias("size"))), "item")
        .select("row", F.col("item_id").cast("string").alias("item_id"), "size", "in_place",
                F.expr("filter(runs, r -> r.length >= need)").alias("runs"))
    )
    near = (F.size("runs") == 0) & (F.col("in_place") >= NEAR_SHARE * F.col("size"))
    spans = F.flatten(F.transform(F.flatten(F.collect_list("runs")), lambda r: F.sequence(r["start"], (r["start"] + r["length"] - 1).cast("int"))))
    found = runs.groupBy("row").agg(
        F.size(F.array_distinct(spans)).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.size("runs") > 0, F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set(F.when(near, F.col("item_id")))).alias("near"),
    )
    none = F.array().cast("array<string>")
    return (
        index.filter("term = ''")
        .select("row", "doc_id", F.col("pos").cast("long").alias("n_words"))
        .join(found, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", none).alias("items"),
            F.array_except(F.coalesce("near", none), F.coalesce("items", none)).alias("near_items"),
        )
    )


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> Column:
    """Whether at least a twentieth of a document's words, and one at least, are benchmark text."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
