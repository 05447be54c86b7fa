"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclefloor.llm.common import slices

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 0.5
UNDETERMINED = "und"
SPACE = 32
SLICE_BYTES = 1 << 20  # the arrays of a slice take some fifty times its size


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, their log priors, and log probabilities by n-gram bucket."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(sys.maxunicode + 1, SPACE, dtype=np.uint32)
    for c in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.category(c)[0] == "L":
            table[ord(c)] = ord(c.lower()[0])
    return table


def letter_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams at each letter of the texts, and the number of letters of each text.

    A letter gives two n-grams: itself with the character before it, and with both neighbours.
    Whatever is no letter counts as a space, so digits, marks and layout carry no weight.
    """
    plain = [t.decode("utf-8", "replace") for t in texts]
    joined = " " + "  ".join(plain) + "  "
    codes = letter_table()[np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")]
    at = np.flatnonzero(codes != SPACE)
    ends = 1 + np.cumsum([len(t) + 2 for t in plain])
    counts = np.diff(np.searchsorted(at, ends), prepend=0)
    before, here, after = codes[at - 1], codes[at], codes[at + 1]
    pair = before * np.uint32(0x9E3779B1) + here * np.uint32(0x85EBCA77)
    triple = pair + after * np.uint32(0xC2B2AE3D) + np.uint32(1)
    return np.stack([_bucket(pair), _bucket(triple)]), counts


def _bucket(code: np.ndarray) -> np.ndarray:
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    return code >> np.uint32(32 - BUCKET_BITS)


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang) whose lang is not null.

    Each task counts n-grams in a table of fixed size for each language and sends only its sums, so a
    language that holds most rows costs no more than another. The model that reaches the driver has
    65,536 numbers for each language, whatever the number of rows. Without any labelled row the model
    knows no language and every text is undetermined.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, raw in slices(batch, "text", SLICE_BYTES):
                ngrams, letters = letter_ngrams(raw)
                names = np.array(part.column("lang").to_pylist(), dtype=object)
                owner = np.repeat(np.arange(len(names)), letters)
                for lang in dict.fromkeys(names):
                    own = names == lang
                    total = totals.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                    total[:BUCKETS] += np.bincount(ngrams[:, own[owner]].ravel(), minlength=BUCKETS)
                    total[BUCKETS] += int(own.sum())
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    counts = (
        labelled.filter("lang is not null")
        .select("text", "lang")
        .mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else []] = counts["n"]
    smooth = table[:BUCKETS] + SMOOTHING
    return LanguageModel(
        languages,
        np.log(table[BUCKETS] / max(1, table[BUCKETS].sum())),
        np.log(smooth / smooth.sum(axis=0)).astype(np.float32),
    )


def score(model: LanguageModel, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its posterior probability."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    ngrams, letters = letter_ngrams(texts)
    known = letters > 0
    total = np.tile(model.log_prior, (len(texts), 1))
    if known.any():
        each = model.log_probability[ngrams[0]] + model.log_probability[ngrams[1]]
        first = np.concatenate([[0], np.cumsum(letters)[:-1]])
        total[known] += np.add.reduceat(each, first[known], axis=0, dtype=np.float64)
    best = total.argmax(axis=1)
    posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
    return names, np.where(known, posterior, 0.0)


def detect(spark, model: LanguageModel, text: str = "text") -> Column:
    """A struct column (lang, score) for a text column, by the broadcast model.

    A text that is null or has no letter gets ``und`` and score 0. Ties go to the first language in
    alphabetical order.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names: list[str] = []
            scores: list[np.ndarray] = [np.zeros(0)]
            for _, raw in slices(pa.record_batch([texts], names=["text"]), "text", SLICE_BYTES):
                n, s = score(shared.value, raw)
                names += n
                scores.append(s)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate(scores))], names=["lang", "score"]
            )

    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
