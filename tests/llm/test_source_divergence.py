"""The comparison of sources against a plain one, on small and odd rows made up for the test."""

import random
import re
from collections import Counter, defaultdict

from distresskit.llm import source_divergence as sd


def plain_divergence(rows, least, top):
    groups, with_term = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        with_term[lang or ""].update(set(terms))
    found = []
    for lang, docs in with_term.items():
        kept = sorted(t for t, n in docs.items() if n >= least)
        own = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        each, whole = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(each[s][t] - each[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            marks = [(whole[t] - each[s][t], t.encode(), t) for t in kept if own[s][t] and each[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                found += [(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(items, 1)]
    return sorted(found)


def test_divergence_equals_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(sd, "SOURCE_BLOCK", 2)
    monkeypatch.setattr(sd, "TERM_BLOCK", 7)
    monkeypatch.setattr(sd, "TEXT_BYTES", 300)
    r = random.Random(4)
    vocabulary = ["alpha", "Beta", "GAMMA", "Öl", "öl", "漢字", "don't", "e4e", "x_y", "z"] + [f"t{'abcdefghij'[k]}" for k in range(10)]
    rows = [(" ".join(r.choices(vocabulary, k=r.randint(0, 30))), r.choice(["en", "de", None, ""]), r.choice(["a", "b", "é", "B", None, "c", "d"])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "fr", "one"), ("only here", "fr", "two"), (rows[0][0] * 900, "en", "a"), rows[1], rows[1]]
    docs = spark.createDataFrame([(*row, "x", 5) for row in rows], "text string, lang string, source string, term string, n int").repartition(3)
    assert sorted(tuple(x) for x in sd.source_divergence(docs, 6, 4).collect()) == plain_divergence(rows, 6, 4)
    assert sd.source_divergence(docs.limit(0)).collect() == []


def test_each_pair_has_one_row_in_whatever_order_slices_arrive(spark, monkeypatch):
    monkeypatch.setattr(sd, "TERM_BLOCK", 2)
    r = random.Random(9)
    rows = [(" ".join(r.choices([f"t{c}" for c in "abcdefghijklmnop"], k=12)), "en", r.choice("abcdefgh")) for _ in range(80)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert sorted(tuple(x) for x in sd.source_divergence(docs, 6, 4).collect()) == plain_divergence(rows, 6, 4)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
