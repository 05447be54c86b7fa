"""Differences between sources against a plain version that visits every term of every pair."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cyclefloor.llm import divergence


def plain(rows, top_terms=10):
    terms_of, groups = [], defaultdict(Counter)
    documents = defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        terms_of.append((lang or "", source or "", terms))
        documents[lang or ""].update(set(terms))
    for lang, source, terms in terms_of:
        groups[lang, source].update(t for t in terms if documents[lang][t] >= 10)
    out = []
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in documents[lang].items() if n >= 10]
        sources = [s for lg, s in groups if lg == lang]
        whole = sum((groups[lang, s] for s in sources), Counter())

        def share(counts, term):
            return 1 + 10**9 * (counts[term] + 2) // (sum(counts.values()) + 2 * len(kept))

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            own = groups[lang, s]
            pairs = [
                (-sum(f(share(own, t), share(groups[lang, o], t)) for t in kept), o.encode(), o) for o in sources if o != s
            ]
            typical = [
                (-f(share(own, t), share(whole, t)), t.encode(), t)
                for t in kept
                if own[t] and share(own, t) > share(whole, t)
            ]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:top_terms])):
                out += [(lang, s, part, item, -v, i + 1) for i, (v, _, item) in enumerate(found)]
    return sorted(out)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0


def test_shares_of_large_counts_are_exact(spark):
    n, total, terms = 10**15, 10**17, 12_345
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    assert divergence.shares(row).first().p == 1 + 10**9 * (n + 2) // (total + 2 * terms)


def test_repeated_terms_are_counted_before_they_are_moved():
    texts = ["often Often"] * 500 + ["some"] * 9 + ["one"]
    batch = pa.record_batch({"lang": ["en"] * 510, "source": ["s", "t"] * 255, "text": texts})
    (found,) = map(divergence.documents_of_terms, divergence.split_terms(batch))
    assert dict(zip(*found.to_pydict().values())) == {"en:often": 500, "en:some": 9, "en:one": 1}
    counts, places = Counter(), 0
    for part in divergence.count_by_source([batch]):
        for row in part.to_pylist():
            places += len(row["terms"])
            counts.update({(row["source"], term): row["times"] for term in row["terms"]})
    assert counts == {("s", "en:often"): 500, ("t", "en:often"): 500, ("s", "en:some"): 5, ("t", "en:some"): 4, ("t", "en:one"): 1}
    assert places < 20
