"""Source divergence against exact counting in plain Python."""

import random
import re
from collections import Counter

import pytest

from podium.llm import divergence


def plain(rows, min_docs, top):
    """All result rows, from every pair of sources and every kept term."""
    counts, docs = {}, {}
    for lang, source, text in [[v or "" for v in r] for r in rows]:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(found)
        docs.setdefault(lang, Counter()).update(set(found))
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def share(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode(), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", o, -v, k + 1) for k, (v, _, o) in enumerate(sorted(pairs))}
            out |= {(lang, s, "term", t, -v, k + 1) for k, (v, _, t) in enumerate(sorted(terms)[:top])}
    return out


@pytest.mark.parametrize("sources,terms", [(64, 4096), (2, 5)])
def test_equals_all_pairs_and_terms(spark, sources, terms):
    r = random.Random(3)
    known = ["Apple", "été", "ÉTÉ", "don't", "x1y", "日本", "ǅ", "naïve", *("".join(r.choices("abcXYZ", k=3)) for _ in range(40))]
    rows = [(r.choice(["en", "fr"]), r.choice("ABCDEF"), " ".join(r.choices(known, k=r.randint(0, 30)))) for _ in range(150)]
    rows += [(None, None, None), (None, "s", "one"), ("en", None, "Apple Apple"), ("de", "alone", None), ("en", "silent", "123"), ("fr", "B", "x" * 9999), rows[0], rows[0]]
    table = spark.createDataFrame([(*x, 1, "t") for x in rows], "lang string, source string, text string, value int, term string")
    got = divergence.source_divergence(table, min_docs=8, top_terms=6, sources_per_cell=sources, terms_per_cell=terms).collect()
    wanted = plain(rows, 8, 6)
    assert len(got) == len(wanted) and {tuple(x) for x in got} == wanted


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
