"""How far the sources of a language differ in the words they use.

Each language has a vocabulary of its own: the terms in at least ten of its documents. The counts of all
documents of a source are added up, smoothed and compared with those of every other source of the
language, and with the language as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclefloor.llm.common import saved, slices

# What each byte of a text becomes: A-Z lower case, and a space for all else in ASCII that is no letter.
TO_TERMS = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
LEAST_DOCUMENTS = 10
MOST_TERMS = 2**31 - 1  # the largest vocabulary that can be asked for, so that no term is left out
PART_TERMS = 2_000_000
SIZED = 4 << 20  # bytes of text whose terms are counted at a time
SHARE = 1_000_000_000
SOURCES_AT_ONCE = 256
TERMS_AT_ONCE = 8192
PAIR = [("lang", pa.string()), ("a", pa.string()), ("b", pa.string()), ("value", pa.int64())]


def split_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """lang, source and the terms of each text that has any, a few megabytes of text at a time."""
    for part, raw in slices(batch, "text", SIZED):
        spaced = pa.array([t.translate(TO_TERMS).strip() for t in raw], pa.string())
        some = pc.greater(pc.binary_length(spaced), 0)
        terms = pc.ascii_split_whitespace(spaced.filter(some))
        yield pa.record_batch([*(part.column(c).filter(some) for c in ("lang", "source")), terms], names=["lang", "source", "terms"])


def numbered(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, and the distinct values in order of their numbers."""
    known = column.dictionary_encode()
    return known.indices.to_numpy().astype(np.int64), known.dictionary


def distinct_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of whole numbers, in order, and how often each occurs."""
    size = int(second.max(initial=0)) + 1
    pairs = np.sort(first * size + second)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts] // size, pairs[starts] % size, np.diff(starts, append=len(pairs))


def tagged(lang: pa.Array, term: pa.Array) -> pa.Array:
    """Terms behind their language and a colon. No term holds a colon, so the language can be any text."""
    return pc.binary_join_element_wise(lang, term, ":")


def documents_of_terms(part: pa.RecordBatch) -> pa.RecordBatch:
    """Each tagged term of some documents, and how many of them have it: term, n."""
    lists = part.column("terms")
    term, terms = numbered(lists.flatten())
    lang, langs = numbered(part.column("lang"))
    row, term, _ = distinct_pairs(pc.list_parent_indices(lists).to_numpy(), term)
    lang, term, n = distinct_pairs(lang[row], term)
    return pa.record_batch([tagged(langs.take(pa.array(lang)), terms.take(pa.array(term))), pa.array(n)], names=["term", "n"])


def counted_by_source(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of distinct tagged terms of a source, each of which counts ``times``: source, times, terms.

    A count is the sum of its powers of two. So a term that the source's documents use 500 times is in six
    rows, not in 500 places.
    """
    lists = part.column("terms")
    term, terms = numbered(lists.flatten())
    (lang, langs), (source, sources) = numbered(part.column("lang")), numbered(part.column("source"))
    group = (lang * len(sources) + source)[pc.list_parent_indices(lists).to_numpy()]
    group, term, n = distinct_pairs(group, term)
    for power in range(int(n.max(initial=0)).bit_length()):
        some = (n >> power) & 1 == 1
        own, starts = np.unique(group[some], return_index=True)
        names = tagged(langs.take(pa.array(group[some] // len(sources))), terms.take(pa.array(term[some])))
        rows = pa.ListArray.from_arrays(pa.array([*starts, len(names)], pa.int32()), names)
        times = pa.array(np.full(len(own), 1 << power))
        yield pa.record_batch([sources.take(pa.array(own % len(sources))), times, rows], names=["source", "times", "terms"])


def count_by_source(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`counted_by_source` of whole batches, with the texts of a source side by side."""
    for batch in batches:
        for part in split_terms(batch.sort_by([("lang", "ascending"), ("source", "ascending")])):
            yield from counted_by_source(part)


def terms_to_keep(texts: DataFrame) -> DataFrame:
    """The tagged terms in enough documents of a language."""
    found = texts.mapInArrow(
        lambda batches: map(documents_of_terms, chain.from_iterable(map(split_terms, batches))), "term string, n long"
    )
    enough = found.groupBy("term").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_DOCUMENTS)
    return saved(enough.select("term"), "terms")


def terms_of_part(rows: DataFrame, part: int, parts: int) -> DataFrame:
    """``rows`` with only those ``terms`` that fall into one of several parts of the vocabulary."""
    own = F.filter("terms", lambda t: F.pmod(F.xxhash64(t), F.lit(parts)) == part)
    return rows.withColumn("terms", own) if parts > 1 else rows


def group_counts(docs: DataFrame) -> DataFrame:
    """How often each source of a language uses each term that the language keeps: lang, source, term, n.

    The tags give every language its own part of one vocabulary, so a single model counts documents for
    all languages at once. Terms are chosen before a model is fitted, so that it only meets those it keeps.
    A vocabulary passes through the driver; where it has more than ``PART_TERMS`` terms, they are dealt into
    parts of about that many, with a model for each.
    """
    spark = docs.sparkSession
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = terms_to_keep(texts)
    parts = -(-kept.count() // PART_TERMS)
    counts = spark.createDataFrame([], "lang string, source string, term string, n long")
    for part in range(parts):
        own = terms_of_part(kept.select(F.array("term").alias("terms")), part, parts).filter(F.size("terms") > 0)
        if own.isEmpty():
            continue
        model = CountVectorizer(inputCol="terms", outputCol="vector", vocabSize=MOST_TERMS).fit(own)
        whole = texts.mapInArrow(count_by_source, "source string, times long, terms array<string>")
        tags = pd.Series(model.vocabulary).str.rpartition(":")
        names = pd.DataFrame({"place": np.arange(len(tags), dtype=np.int32), "lang": tags[0], "term": tags[2]})
        found = (
            model.transform(terms_of_part(whole, part, parts))
            .select("source", "times", F.explode(F.unwrap_udt("vector")["indices"]).alias("place"))
            .groupBy("source", "place")
            .agg(F.sum("times").alias("n"))
            .join(spark.createDataFrame(names), "place")
            .select("lang", "source", "term", "n")
        )
        counts = counts.union(found)
    return saved(counts, "term-counts")


def shares(counts: DataFrame) -> DataFrame:
    """``counts`` with p: the share of n in total, in billionths plus one, with two added to each of all terms."""
    exact = "cast({} as decimal(38,0))".format
    p = f"1 + {SHARE} * {exact('n + 2')} div greatest({exact('total')} + 2 * {exact('terms')}, 1)"
    return counts.withColumn("p", F.expr(p))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(rows: pa.Table) -> pa.Table:
    """Each pair of sources in a block with the sum of distances over the block's terms.

    A row with a term is a source's share of it, and the row without one is the share of the terms that
    the source lacks. Only terms that either source of a pair has are visited. The rest of the language's
    terms have one distance, which is counted for all terms in the first block and taken back here for
    the visited ones.
    """
    table = rows.to_pandas()
    plain, own = table[table["term"].isna()], table[table["term"].notna()]
    sources = plain["source"].to_numpy()
    absent = plain["p"].to_numpy()
    side = plain["side"].to_numpy()
    first, second = table["first"].iloc[0], table["second"].iloc[0]
    row = pd.Index(sources).get_indexer(own["source"])
    column, names = pd.factorize(own["term"])
    p = own["p"].to_numpy()
    shares_of = np.repeat(absent[:, None], len(names), axis=1)
    shares_of[row, column] = p
    by_row = np.argsort(row, kind="stable")
    ends = np.searchsorted(row[by_row], np.arange(len(sources) + 1))
    found = [pd.DataFrame({name: [] for name, _ in PAIR})]
    for a in np.flatnonzero(side == first):
        others = np.flatnonzero((side == second) & ((first < second) | (np.arange(len(sources)) > a)))
        mine = by_row[ends[a] : ends[a + 1]]
        terms = column[mine]
        only_there = np.ones(len(names), dtype=bool)
        only_there[terms] = False
        theirs = np.flatnonzero(only_there[column])
        value = distance(p[mine], shares_of[np.ix_(others, terms)]).sum(axis=1)
        # Sums of whole numbers far below 2**53, so exact in doubles.
        value += np.bincount(row[theirs], distance(absent[a], p[theirs]), len(sources)).astype(np.int64)[others]
        visited = len(terms) + np.bincount(row[theirs], minlength=len(sources))[others]
        value += (plain["base_terms"].to_numpy()[others] - visited) * distance(absent[a], absent[others])
        found.append(pd.DataFrame({"lang": table["lang"].iloc[0], "a": sources[a], "b": sources[others], "value": value}))
    return pa.Table.from_pandas(pd.concat(found), pa.schema(PAIR), preserve_index=False)


def source_pairs(counts: DataFrame, sources: DataFrame, most_terms: int, most_sources: int) -> DataFrame:
    """lang, a, b and value of every two sources of a language, each pair once.

    Terms are dealt into blocks, and so are sources where a language has many, so no task holds more than
    two blocks of sources with a block of terms.
    """
    term_blocks, source_blocks = -(-most_terms // TERMS_AT_ONCE) or 1, -(-most_sources // SOURCES_AT_ONCE) or 1
    block = F.pmod(F.xxhash64("term"), F.lit(term_blocks)).cast("int")
    absent = shares(sources.withColumn("n", F.lit(0))).select(
        "lang",
        "source",
        F.lit(None).cast("string").alias("term"),
        "p",
        F.explode(F.sequence(F.lit(0), F.lit(term_blocks - 1))).alias("block"),
        F.when(F.col("block") == 0, F.col("terms")).otherwise(0).alias("base_terms"),
    )
    present = shares(counts.join(sources, ["lang", "source"])).select(
        "lang", "source", "term", "p", block.alias("block"), F.lit(0).cast("long").alias("base_terms")
    )
    side = F.pmod(F.xxhash64("source"), F.lit(source_blocks)).cast("int")
    dealt = (
        absent.union(present)
        .withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(source_blocks - 1))))
        .withColumn("first", F.least("side", "other"))
        .withColumn("second", F.greatest("side", "other"))
    )
    found = dealt.groupBy("lang", "block", "first", "second").applyInArrow(compare_sources, "lang string, a string, b string, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, top_terms: int = 10) -> DataFrame:
    """The sources of each language, compared with one another and with the language as a whole.

    ``docs`` has text, lang and source; null counts as empty in each. Returns lang, source, part, item,
    value and rank. Part ``pair`` has every other source of the language, the most different first, with
    the sum of distances over all terms the language keeps. Part ``term`` has the ``top_terms`` terms that
    the source uses more often than the language does and that add most to its distance from it. Ties go
    to the smaller item in UTF-8 order. A source without any kept term is compared like the others.
    Repeated documents count each time.
    """
    counts = group_counts(docs)
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    languages = whole.groupBy("lang").agg(F.sum("n").alias("total"), F.count("*").alias("terms"))
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    none = F.lit(0).cast("long")
    sources = saved(
        named.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(languages.select("lang", "terms"), "lang", "left")
        .select("lang", "source", F.coalesce("total", none).alias("total"), F.coalesce("terms", none).alias("terms")),
        "sources",
    )
    most = sources.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms"))
    most = most.agg(F.max("sources").alias("sources"), F.max("terms").alias("terms")).first()
    pairs = source_pairs(counts, sources, most.terms or 0, most.sources or 0)
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    between = pairs.select("lang", "value", both.alias("x")).select(
        "lang", "x.source", F.lit("pair").alias("part"), "x.item", "value"
    )
    usual = shares(whole.join(languages, "lang")).select("lang", "term", F.col("p").alias("q"))
    p, q = F.col("p"), F.col("q")
    typical = (
        shares(counts.join(sources, ["lang", "source"]))
        .join(usual, ["lang", "term"])
        .filter(p > q)
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(best)
    return between.withColumn("rank", rank).union(typical.withColumn("rank", rank).filter(F.col("rank") <= top_terms))
