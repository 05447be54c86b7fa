"""Group the spelling variants of a corpus: words that differ by one inserted, deleted or replaced letter.

Two words are that near if they agree before some place and behind it, and at most one letter each stands
between. The words' beginnings are the nodes of a trie, and their ends those of a trie of the reversed
words. With the nodes numbered, near words meet in a dictionary of integer pairs: the node before a place
and the node behind it, with the letter there skipped, or with none skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclefloor.llm.common import broadcast_if_small, saved

RUN = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 5
LEAST_COUNT = 3

# What a word does at a place: it is cut there, or the letter behind the place is skipped. Skipping either
# of two equal letters side by side gives the same word, so the second is marked as such.
CUT, SKIP, SAME_SKIP = 0, 1, 2
WORDS_AT_ONCE = 4096


def words(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in every text (doc_id, word), with A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def path_numbers(letters: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """The number of the trie node behind each beginning of each word, the empty and the whole one included.

    ``letters`` has the words' code points one after another. A node's number is mixed from that of its
    parent and the letter between them, so all tasks give a node the same number.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])[order]
    outs = starts + order
    longest_first = -lengths[order]
    node = np.full(len(lengths), seed, dtype=np.uint64)
    numbers = np.empty(len(letters) + len(lengths), dtype=np.uint64)
    numbers[outs] = node
    for i in range(-longest_first[0] if len(lengths) else 0):
        n = np.searchsorted(longest_first, -i)
        node = (node[:n] ^ letters[starts[:n] + i]) * np.uint64(0x9E3779B97F4A7C15)
        node ^= node >> np.uint64(32)
        node *= np.uint64(0xD6E8FEB86659FD93)
        node ^= node >> np.uint64(29)
        numbers[outs[:n] + i + 1] = node
    return numbers.view(np.int64)


def both_tries(batch: list[str], seed: int) -> tuple[np.ndarray, ...]:
    """Letters and lengths of the words, and the nodes of their beginnings and of their ends by start."""
    lengths = np.fromiter(map(len, batch), dtype=np.int64, count=len(batch))
    letters = np.frombuffer("".join(batch).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    before = path_numbers(letters, lengths, seed)
    behind = path_numbers(letters[::-1], lengths[::-1], seed)[::-1]
    return letters, lengths, before, behind


def trie_nodes(table: DataFrame, seed: int) -> DataFrame:
    """node, parent and letter of every node of both tries, repeated for the tasks that meet it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), WORDS_AT_ONCE):
                letters, lengths, before, behind = both_tries(batch.column("word")[i : i + WORDS_AT_ONCE].to_pylist(), seed)
                at = np.arange(len(letters)) + np.repeat(np.arange(len(lengths)), lengths)
                node = np.concatenate([before[at + 1], behind[at]])
                parent = np.concatenate([before[at], behind[at + 1]])
                _, first = np.unique(np.stack([node, parent]), axis=1, return_index=True)
                columns = node[first], parent[first], np.tile(letters.astype(np.int32), 2)[first]
                yield pa.record_batch([pa.array(c) for c in columns], names=["node", "parent", "letter"])

    return table.select("word").mapInArrow(read, "node long, parent long, letter int")


def one_to_one(nodes: DataFrame) -> bool:
    """Whether each number stands for one node: it then has one parent and one letter."""
    each = nodes.groupBy("node").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("parent", "letter") for f in (F.min, F.max)))
    return each.filter("min_parent <> max_parent or min_letter <> max_letter").isEmpty()


def pair_dictionary(table: DataFrame, seed: int) -> DataFrame:
    """before, behind, id and role of every word of ``table`` (id, word) at each of its places."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), WORDS_AT_ONCE):
                some = batch.slice(i, WORDS_AT_ONCE)
                ids = some.column("id").to_numpy()
                letters, lengths, before, behind = both_tries(some.column("word").to_pylist(), seed)
                at = np.arange(len(letters)) + np.repeat(np.arange(len(lengths)), lengths)
                same = np.diff(letters, prepend=letters[:1]) == 0
                same[np.cumsum(lengths) - lengths] = False
                columns = (
                    np.concatenate([before, before[at]]),
                    np.concatenate([behind, behind[at + 1]]),
                    np.concatenate([np.repeat(ids, lengths + 1), np.repeat(ids, lengths)]),
                    np.concatenate([np.full(len(before), CUT), np.where(same, SAME_SKIP, SKIP)]).astype(np.int8),
                )
                yield pa.record_batch([pa.array(c) for c in columns], names=["before", "behind", "id", "role"])

    return table.select("id", "word").mapInArrow(read, "before long, behind long, id long, role byte")


def near_words(table: DataFrame) -> DataFrame:
    """For each word of ``table`` with a near one: id, the number of near words and the smallest id among them.

    Words that share a pair differ in one letter at most, so a pair never has more words than there are
    letters. Words of equal length share one pair, in which both skip. A word and a longer one share one in
    which the shorter is cut and the longer skips the first of equal letters. So every near word counts once.
    """
    seed = next(s for s in count(1) if one_to_one(trie_nodes(table, s)))

    def ids(*roles: int) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("role").isin(*roles), F.col("id"))))

    pairs = pair_dictionary(table, seed).groupBy("before", "behind").agg(
        F.count("*").alias("members"), ids(SKIP, SAME_SKIP).alias("replaced"), ids(SKIP).alias("longer"), ids(CUT).alias("cut")
    )

    def near(members: str, n: Column, best) -> Column:
        return F.transform(members, lambda i: F.struct(i.alias("id"), n.cast("long").alias("n_near"), best(i).alias("best")))

    found = F.concat(
        near("replaced", F.size("replaced") - 1, lambda i: F.when(F.get("replaced", F.lit(0)) == i, F.get("replaced", F.lit(1))).otherwise(F.get("replaced", F.lit(0)))),
        near("longer", F.size("cut"), lambda i: F.get("cut", F.lit(0))),
        near("cut", F.size("longer"), lambda i: F.get("longer", F.lit(0))),
    )
    return (
        pairs.filter("members > 1")
        .select(F.explode(F.filter(found, lambda x: x["n_near"] > 0)).alias("x"))
        .groupBy("x.id")
        .agg(F.sum("x.n_near").alias("n_near"), F.min("x.best").alias("best"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """The end of each chain of forms: ``forms`` (id, form) with root.

    Every round doubles the steps taken, and a chain is short because counts at least double along it.
    """
    roots = saved(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        further = broadcast_if_small(roots.select(F.col("id").alias("root"), F.col("root").alias("next")))
        moved = saved(roots.join(further, "root", "left"), "roots")
        if moved.filter("next is not null").isEmpty():
            return roots
        roots = moved.select("id", F.coalesce("next", "root").alias("root"))


def spelling_variants(found: DataFrame) -> DataFrame:
    """The words of a corpus with the more common word each is likely to be a variant of.

    ``found`` has one row (word) for each occurrence. Words of at least five letters that occur at least
    three times count. Returns word, form, root, n, n_near and form_n: a word's form is its near word with
    most occurrences (ties: the smallest in code-point order), if it has at least twice as many as the
    word, else null. root is where the forms lead in the end, or the word itself. Null words don't count.
    """
    counts = found.filter(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    # Ids ascend in the order in which near words are preferred.
    table = saved(
        counts.filter(F.col("n") >= LEAST_COUNT)
        .orderBy(F.desc("n"), "word")
        .select(F.monotonically_increasing_id().alias("id"), "word", "n"),
        "words",
    )
    other = table.select(F.col("id").alias("best"), F.col("word").alias("best_word"), F.col("n").alias("best_n"))
    near = saved(
        table.join(near_words(table), "id", "left")
        .join(other, "best", "left")
        .withColumn("form", F.when(F.col("best_n") >= 2 * F.col("n"), F.col("best"))),
        "near-words",
    )
    roots = last_forms(near.filter("form is not null").select("id", "form"))
    root_words = table.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    common = F.col("form").isNotNull()
    return (
        near.join(roots, "id", "left")
        .join(root_words, "root", "left")
        .select(
            "word",
            F.when(common, F.col("best_word")).alias("form"),
            F.coalesce("root_word", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, F.col("best_n")).alias("form_n"),
        )
    )
