"""Phrases, fingerprints and spelling variants against plain Python, odd rows among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from tickwatch.llm.collocations import collocations
from tickwatch.llm.simhash_pivots import fingerprint, fingerprint_links, simhash_groups
from tickwatch.llm.spelling_variants import spelling_variants, word_counts

TEXTS = "doc_id long, text string, lang string, n long, words string, bits long"


def table(spark, texts):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, lang, 1, "x", 2) for i, text, lang in texts], TEXTS)


def phrase_texts():
    chance = random.Random(5)
    stock = ["of the", "on the other hand", "New York", "à la carte", "a a a", "x\ty  z"]
    texts = [(1, None, "en"), (2, "", None), (3, ". ,;\n", "en"), (4, "alone", "zz")]
    for i in range(150):
        parts = [
            chance.choice(stock) if chance.random() < 0.6 else f"w{chance.randrange(40)}"
            for _ in range(chance.randrange(1, 60))
        ]
        text = "".join(p + chance.choice([" ", " ", " ", ", ", "\n", "  ", "\x1c"]) for p in parts)
        texts.append((10 + i, text, chance.choice(["en", "en", "de", None])))
    return texts + texts[-3:]


def brute_collocations(texts, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for k in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[k : k + size])] += 1
    rows = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inside[p[k : k + size]] = max(inside[p[k : k + size]], a)
        scored = []
        for p, a in found.items():
            if inside[p] < a:
                n = totals[lang]
                cuts = [(1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (s, a, p, left, right, n) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, p.decode(), -a, left, right, n, -s))
    return sorted(rows)


@pytest.mark.parametrize("least, top", [(2, 10_000), (8, 10_000), (3, 7)])
def test_collocations_match_plain_counts(spark, least, top):
    texts = phrase_texts()
    got = collocations(table(spark, texts), least=least, top=top).collect()
    assert sorted(tuple(r) for r in got) == brute_collocations(texts, least, top)


def test_collocations_of_nothing(spark):
    assert collocations(table(spark, [])).count() == 0
    assert collocations(table(spark, [(1, None, None)]), least=1).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash_texts():
    texts = [(1, None), (2, ""), (3, "One two"), (4, "one  two"), (5, "ÉTÉ x y z"), (6, " \n")]
    for group in range(5):
        base = [f"w{random.Random(group * 1000 + k).randrange(3000)}" for k in range(250)]
        for copy in range(14):
            own, chance = list(base), random.Random(copy)
            for _ in range(copy % 4):
                own[chance.randrange(len(own))] = f"edit{chance.randrange(99)}"
            texts.append((100 * group + 20 + copy, " ".join(own)))
    return texts


def components(prints):
    component = {i: i for i in prints}
    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and component[a] != component[b]:
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {i: new if c == old else c for i, c in component.items()}
    return component


@pytest.mark.parametrize("paired_members", [64, 1])
def test_simhash_groups_match_all_pairs(spark, paired_members):
    texts = simhash_texts()
    prints = {i: plain_fingerprint(text) for i, text in texts}
    expected = components(prints)
    assert len(set(expected.values())) > 8 and len(set(expected.values())) < len(texts) - 20
    docs = table(spark, [(i, text, "en") for i, text in texts])
    got = simhash_groups(docs, paired_members).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints
    }


@pytest.mark.parametrize("paired_members", [64, 1])
def test_fingerprint_links_connect_every_close_pair(spark, paired_members):
    chance = random.Random(3)
    prints = set()
    for _ in range(30):
        base = chance.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in chance.sample(range(64), k % 5)) for k in range(20)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = fingerprint_links(spark.createDataFrame([(s,) for s in signed], "bits long"), paired_members)
    found = [(signed[r.a], signed[r.b]) for r in links.collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    joined = {p: p for p in prints}
    for a, b in found:
        old, new = sorted((joined[a], joined[b]), reverse=True)
        joined = {p: new if c == old else c for p, c in joined.items()}
    assert joined == components({p: p for p in prints})


def test_fingerprint_links_broadcast_no_buckets_or_neighbours(spark):
    """Both are many times the fingerprints, so few of these would fill the driver's memory."""
    links = fingerprint_links(spark.range(200).selectExpr("id AS bits"))
    links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_simhash_of_long_text_nothing_repeated_rows_and_missing_ids(spark):
    long_text = "many words here " * 100_000
    assert fingerprint(long_text) == plain_fingerprint("many words here " * 1000)
    assert simhash_groups(table(spark, [])).count() == 0
    texts = [(None, "a b c d", "en"), (7, "a b c d", "en"), (7, "a b c d", "en"), (None, "other", "en")]
    got = simhash_groups(table(spark, texts)).collect()
    assert sorted(str(r.component_id) for r in got) == ["7", "7", "7", "None"]


def edits(word, letters):
    for k in range(len(word) + 1):
        yield from (word[:k] + c + word[k:] for c in letters)
        if k < len(word):
            yield word[:k] + word[k + 1 :]
            yield from (word[:k] + c + word[k + 1 :] for c in letters)


def test_spelling_variants_match_all_edits(spark):
    chance = random.Random(11)
    letters = "abé"
    words = {"".join(chance.choice(letters) for _ in range(chance.randrange(3, 8))) for _ in range(500)}
    n = {w: chance.choice([1, 2, 3, 25, 40, 400, 5000, 2**40]) for w in words}
    near = {w: {e for e in edits(w, letters) if e in n and e != w} for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda e: (-n[e], e), default=None)
        form[w] = best if best is not None and n[best] >= 10 * n[w] else None

    def root(word):
        return root(form[word]) if form[word] else word

    assert max(len(set(near[w])) for w in n) > 10 and any(form[w] and form[form[w]] for w in n)
    rows = [(w, n[w], "extra") for w in n] + [(None, 5, "extra")]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long, best string")).collect()
    assert len(got) == len(n)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == {
        w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n
    }


def test_word_counts_match_the_letter_runs(spark):
    texts = ["Straße, STRASSEN; straßen×2 Čeština", None, "", "ÉCOLES écoles École's under_scored", "word \U0001f600longer"]
    texts += [texts[0]] * 2 + ["letters" * 50_000]
    runs = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            runs[re.sub("[A-Z]", lambda m: m.group().lower(), run)] += 1
    docs = table(spark, [(i, text, None) for i, text in enumerate(texts)])
    got = {r.word: r.n for r in word_counts(docs, least_letters=5, least_count=1).collect()}
    assert got == {w: c for w, c in runs.items() if len(w) >= 5}
    assert spelling_variants(word_counts(table(spark, []))).count() == 0
