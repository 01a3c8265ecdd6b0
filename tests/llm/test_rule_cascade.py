"""The rule cascade against a plain count on small and odd texts made up for the test."""

import re
from collections import Counter

import numpy as np

from distresskit.llm import rule_cascade
from distresskit.llm.arrays import text_blocks
from distresskit.llm.rule_cascade import PROSE_RULES, Rule, apply_rules, n_dup_lines, n_repeat_words, n_symbols, n_words, order_rules, word_chars

TEXTS = [
    None, "", " \n\t\r\n", "one", "a b c d", "Ein Fluß, ein Öl, ein Weg; the river runs past the old mill on a warm day.",
    "x y z u v w x y z u v", "A b c d e\na b c d e\nA b c d e\n\n \n", "line\nline\nline \n\nline", "### && %% <a> | $5", "SHOUTED WORDS " * 9 + "and one more",
    "the same five words here " * 40, "x" * 3_000_000, "漢字 かな " * 900, "last\n", "no break here it is one",
]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, covered, seen, again = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 5))
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_measures_equal_plain_counts(spark):
    rows = [*enumerate(TEXTS), (3, "one"), (None, "one")]
    docs = spark.createDataFrame([(i, t, False, 1) for i, t in rows], "doc_id long, text string, kept boolean, n_words int")
    found = apply_rules(docs, measures=(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, *r[1:6]) for r in found) == sorted((-1 if i is None else i, *plain_counts(t or "")) for i, t in rows)
    assert {r.doc_id for r in found if r.kept} == {5}
    assert apply_rules(docs.limit(0)).collect() == []


def test_short_circuit_changes_no_verdict(spark, monkeypatch):
    docs = spark.createDataFrame([(i, TEXTS[i % 12]) for i in range(600)], "doc_id long, text string").coalesce(1)
    at_once = {tuple(r) for r in apply_rules(docs).collect()}
    # Blocks of a few texts: all but the first go through the cascade.
    monkeypatch.setattr(rule_cascade, "text_blocks", lambda column: text_blocks(column, 2000))
    assert {tuple(r) for r in apply_rules(docs).collect()} == at_once
    for rule in PROSE_RULES:
        alone = {r.doc_id for r in apply_rules(docs, [rule]).where("kept").collect()}
        assert {i for i, kept in at_once if kept} <= alone


def test_rules_that_reject_most_per_second_come_first():
    passed = np.array([[1, 1, 1, 1, 1, 0], [0, 0, 0, 0, 1, 1], [0, 0, 0, 1, 1, 1], [1, 1, 1, 1, 1, 1]], bool)
    assert order_rules(passed, [1.0, 8.0, 2.0, 0.1]) == [2, 0, 1, 3]


def test_later_rules_see_only_what_is_left():
    seen = []

    def watched(texts):
        seen.append(len(texts))
        return np.zeros(len(texts))

    texts = rule_cascade.Texts(np.array([0, 2, 4, 4, 7]), np.frombuffer(b"ababxyz", np.uint8))
    left = texts.take(np.array([True, False, True, True]))
    assert bytes(left.data) == b"abxyz" and left.offsets.tolist() == [0, 2, 2, 5]
    assert Rule("watched", watched).passes(left).all() and seen == [3]
    assert n_words(left).tolist() == [1, 0, 1]
