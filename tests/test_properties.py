"""Properties of the two counts on random text, against a brute-force statement of the
rules in plain Python (str.split, str.strip, str.lower, re.findall)."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordtally.plans import jobs

# Letters, case pairs with special rules, and every kind of separator the rules treat
# differently: space, tab, line breaks, form feed, vertical tab, no-break space, U+001C,
# ideographic space, zero-width space.
ALPHABET = "aAbBzZéÉßİΣς.«» \t\n\r\f\u000b\u00a0\u001c\u3000\u200b"

cells = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), max_size=6)


def folded_brute(texts):
    out = Counter()
    for text in texts:
        if text is None:
            continue
        for line in re.split(r"\r\n|\r|\n", text):
            for token in line.split(" "):
                if token.strip() != "":
                    out[token.lower()] += 1
    return out


def exact_brute(texts):
    out = Counter()
    for text in texts:
        if text is not None:
            out.update(re.findall(r"[^ \t\n\r\f]+", text))
    return out


def ordered_folded(counts):
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))


def ordered_exact(counts):
    return sorted(counts.items(), key=lambda kv: kv[0].encode("utf-8"))


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts=cells)
def test_counts_match_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    folded = [(r.word, r.cnt) for r in jobs.wordcount_folded(df, "text").collect()]
    exact = [(r.word, r.cnt) for r in jobs.wordcount_exact(df, "text").collect()]
    assert folded == ordered_folded(folded_brute(texts))
    assert exact == ordered_exact(exact_brute(texts))


@SETTINGS
@given(texts=cells, cut=st.integers(min_value=0, max_value=6))
def test_counting_halves_and_merging_equals_counting_all(spark, texts, cut):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    head = spark.createDataFrame([(t,) for t in texts[:cut]], "text string")
    tail = spark.createDataFrame([(t,) for t in texts[cut:]], "text string")
    whole = {(r.word, r.cnt) for r in jobs.wordcount_exact(df, "text").collect()}
    merged = jobs.merge_counts(jobs.wordcount_exact(head, "text"), jobs.wordcount_exact(tail, "text"))
    assert {(r.word, r.cnt) for r in merged.collect()} == whole
    total = sum(c for _, c in whole)
    assert total == sum(exact_brute(texts).values())
