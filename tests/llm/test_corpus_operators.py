"""The corpus operators against plain Python, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter

import pytest
import tokenizers
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, benchmark_removal, near_duplicate_removal, run
from tickwatch.llm import secret_ledger
from tickwatch.llm.common import stored
from tickwatch.llm.decontamination import contained_items
from tickwatch.llm.jobs import url_filter_job
from tickwatch.llm.main_text import main_text
from tickwatch.llm.near_duplicates import near_duplicates
from tickwatch.llm.passage_dedup import remove_repeated_passages
from tickwatch.llm.quality_thresholds import judge
from tickwatch.llm.sequence_packing import END_OF_DOCUMENT, pack, packing_plan, token_ids
from tickwatch.llm.toxicity import score_toxicity, thresholds_by_language
from tickwatch.llm.url_filter import judge_urls
from tickwatch.llm.web_archive import archived_pages, read_archives, write_archives

TEXTS = "doc_id long, text string, lang string, source string, findings string"


def prose(seed: int, words: int) -> list[str]:
    return [f"w{random.Random(seed * 100_003 + k).randrange(5000)}" for k in range(words)]


def rows(texts):
    """Documents with an extra column whose name an operator also uses."""
    return [(i, text, "en", "a", "extra") for i, text in texts]


def test_near_duplicates_match_all_pairs(spark):
    texts = [(1, None), (2, ""), (3, "one two"), (4, "One  two"), (5, "one"), (6, " \n")]
    for group in range(4):
        base = prose(group, 60 + 40 * group)
        for copy in range(12):
            own, chance = list(base), random.Random(copy)
            for _ in range(copy % 6):
                own[chance.randrange(len(own))] = f"edit{chance.randrange(99)}"
            texts.append((100 * group + 10 + copy, " ".join(own)))
    got = near_duplicates(spark.createDataFrame(rows(texts), TEXTS), words=3, percent=85).collect()

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(text) for i, text in texts}
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {i: new if c == old else c for i, c in component.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }


def test_edited_copies_of_one_template_match_all_pairs(spark):
    """A large group whose members were edited at random, most of them too much to be linked."""
    template, chance = prose(77, 120), random.Random(9)
    texts = []
    for i in range(300):
        own = list(template)
        for _ in range(chance.randrange(9)):
            at = chance.randrange(len(own))
            own[at : at + 1] = chance.choice([[], ["typo"], [f"e{chance.randrange(999)}"], ["new", own[at]]])
        texts.append((i, " ".join(own)))
    got = near_duplicates(spark.createDataFrame(rows(texts), TEXTS), words=3, percent=85).collect()
    sets = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} for i, w in ((i, t.split()) for i, t in texts)}
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {i: new if c == old else c for i, c in component.items()}
    assert 20 < len(set(component.values())) < 280
    assert {r.doc_id: r.component_id for r in got} == component


def test_near_duplicates_of_nothing_and_without_ids(spark):
    assert near_duplicates(spark.createDataFrame([], TEXTS)).count() == 0
    twice = rows([(None, "a b c"), (None, "a b c"), (7, "a b c"), (7, "a b c")])
    got = near_duplicates(spark.createDataFrame(twice, TEXTS)).collect()
    assert len(got) == 4 and all(r.kept for r in got)


def test_removal_stages_tell_rows_with_equal_or_no_ids_apart(spark, scratch_dir):
    same, other, item = (" ".join(prose(k, 60)) for k in (1, 2, 3))
    texts = [(None, same), (7, same), (7, same), (3, same), (7, other), (None, f"{other} x"), (None, item), (7, item)]
    docs = spark.createDataFrame(rows(texts), TEXTS)
    left = near_duplicate_removal(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in left.collect() if r.text != item) == sorted([(same, 3), (other, 7)])

    tables = f"{scratch_dir}/tables-{random.random()}"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    clean = benchmark_removal(spark, docs, tables).collect()
    assert sorted(r.text for r in clean) == sorted(text for _, text in texts if text != item)


def test_secrets_and_the_ledger(spark, scratch_dir):
    # Made-up credentials.
    key, digest = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [
        (1, f'é Token = "{digest}" and {key}.'),
        (2, "secret: short, password=longenough"),
        (3, None),
        (4, f'é Token = "{digest}" and {key}.'),
    ]
    ledger = f"{scratch_dir}/secrets-{random.random()}"
    first = secret_ledger.scan_versions(spark.createDataFrame(rows(texts), TEXTS), ledger)
    spans = {r[0]: r[1] for r in first.select("version.doc_id", secret_ledger.spans_text(F.col("findings"))).collect()}
    start = texts[0][1].index(key)
    assert spans[1] == spans[4] == f"assign:2:43,hex:11:43,access:{start}:{start + len(key)}"
    assert spans[2] == "assign:15:34" and spans[3] == ""
    assert spark.read.parquet(ledger).count() == 3

    secret_ledger.scan_versions(spark.createDataFrame(rows([*texts, (5, "new")]), TEXTS), ledger)
    assert spark.read.parquet(ledger).count() == 4, "only the new text is scanned"
    newer = [*secret_ledger.RULES[1:], secret_ledger.Rule("assign", 2, "longenough")]
    again = secret_ledger.scan_versions(spark.createDataFrame(rows(texts), TEXTS), ledger, rules=newer)
    found = {r.version.doc_id: [tuple(f) for f in r.findings] for r in again.collect()}
    assert found[2] == [("assign", 24, 34)]


def test_archives_survive_records_inside_payloads(spark, scratch_dir):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(i, f"http://a.example/{i}", f"<p>{'é' * i}</p>") for i in range(1, 40)]
    pages += [(50, None, None), (51, "x", ""), (52, "x", inner * 3 + "WARC/1.1\r\n"), (53, "y\r\nz", "same"), (54, "y", "same")]
    folder = f"{scratch_dir}/warc-{random.random()}"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), folder)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        got = {r.page_id: r for r in archived_pages(read_archives(spark, folder)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert got[page].payload_bytes == len(payload)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {50: 51, 53: 54}


def test_packing_fills_sequences_without_gaps(spark):
    texts = [(i, " ".join(prose(i, 5 + 97 * i % 900))) for i in range(60)] + [(None, None), (99, "")]
    got = pack(spark.createDataFrame(rows(texts), TEXTS), capacity=256).toPandas()
    ordered = got.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert ((ends - ordered.length) == ordered.offset).all() and ends.max() <= 256
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 256) + 1
    pieces = got[got.doc_id == 59].sort_values("piece")
    assert (pieces.start == pieces.length.cumsum() - pieces.length).all()
    assert (pieces.length[1:] == 256).all()


@pytest.mark.parametrize(
    "text",
    [
        "a <|endoftext|> b",
        "<|endoftext|>",
        "é\n\n<|endoftext|><|endoftext|>  it's",
        "<|endoftext|",
        "<|ENDOFTEXT|> <|endoftext|>\n",
        "plain  text 123",
    ],
)
def test_token_ids_equal_those_of_the_tokenizer_file(text):
    folder = os.environ["TOKENIZER_DIR"]
    expected = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text).ids
    assert token_ids(text, f"{folder}/byte_bpe_50k.tiktoken").tolist() == [*expected, END_OF_DOCUMENT]


def test_packing_plan_uses_every_piece_once():
    chance = random.Random(3)
    histogram = {length: chance.randrange(1, 50) for length in chance.sample(range(1, 129), 60)}
    used = dict.fromkeys(histogram, 0)
    for lengths, times in packing_plan(histogram, 128):
        assert sum(lengths) <= 128
        for length in lengths:
            used[length] += times
    assert used == histogram


def test_passages_inside_other_lines_are_removed_once(spark):
    passage = " ".join(prose(1, 70))
    texts = [
        (1, f"{' '.join(prose(2, 40))} {passage} {' '.join(prose(3, 40))}"),
        (2, f"é {' '.join(prose(4, 33))} {passage} {' '.join(prose(5, 40))}"),
        (3, " ".join(prose(6, 200))),
        (4, None),
        (5, ""),
    ]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows(texts), TEXTS)).collect()}
    whole = dict(texts)
    assert all(got[i].text == whole[i] and not got[i].removed for i in (1, 3, 4, 5))
    (span,) = got[2].removed
    taken = whole[2][span.start : span.end]
    assert taken in passage and len(taken.split()) > 40
    assert got[2].text == whole[2][: span.start] + whole[2][span.end :]


def test_repeated_passages_match_a_search_of_every_run(spark):
    chance = random.Random(8)
    texts = [(1, None), (2, ""), (3, "a " * 90), (4, "a b c " * 40), (5, "b c a " * 40), (6, "one line\none line")]
    for i in range(10, 90):
        words = prose(i, chance.randrange(5, 90))
        for _ in range(chance.randrange(1, 4)):
            other = prose(chance.randrange(10, 90), 90)
            start, place = chance.randrange(60), chance.randrange(len(words))
            words[place:place] = other[start : start + chance.randrange(10, 60)]
        text = "".join(w + ("\n" if chance.random() < 0.04 else " ") for w in words)
        texts += [(i, text)] * (1 + (i % 9 == 0))
    texts.append((10, "the same id again " * 12))

    seen, expected = set(), []
    for i, text in dict.fromkeys(texts):
        words = [(m.start(), m.end(), m.group()) for m in re.finditer(r"[^ \n]+", text or "")]
        units, first = [(k, k + 25) for k in range(len(words) - 24)], 0
        for line in (text or "").split("\n"):
            size = len(line.split())
            units += [(first, first + size)] if 0 < size < 25 else []
            first += size
        gone, places = set(), {}
        for start, end in units:
            unit = (end - start, *(w[2] for w in words[start:end]))
            if unit in seen:
                gone.update(range(start, end))
            elif unit in places:
                gone.update(range(max(start, places[unit] + end - start), end))
            else:
                places[unit] = start
        seen |= set(places)
        spans = []
        for k in sorted(gone):
            joins = spans and spans[-1][2] == k - 1
            spans[-1:] = [(spans[-1][0], words[k][1], k)] if joins else [*spans[-1:], (*words[k][:2], k)]
        done, left = 0, ""
        for start, end, _ in spans:
            left, done = left + text[done:start], end
        result = (i, left + text[done:] if spans else text, tuple((a, b) for a, b, _ in spans))
        expected += [result] * texts.count((i, text))

    got = remove_repeated_passages(spark.createDataFrame(rows(texts), TEXTS)).collect()
    assert sum(bool(spans) for _, _, spans in expected) > 30
    assert Counter((r.doc_id, r.text, tuple(map(tuple, r.removed))) for r in got) == Counter(expected)


def test_short_passages_and_lines_are_removed_whole(spark):
    # Passages of 25 words or more inside other lines, at every place of the search windows.
    passages = {i: " ".join(prose(i, 25 + i % 30)) for i in range(1, 200)}
    texts = [(i, f"{' '.join(prose(1000 + i, 30))} {p} {' '.join(prose(2000 + i, 9))}") for i, p in passages.items()]
    texts += [(1000 + i, f"{' '.join(prose(3000 + i, i % 40))} é {p} è") for i, p in passages.items()]
    texts += [(5000, "First one\nAll rights reserved\nsecond one"), (5001, "third\n\nall  Rights reserved\nAll rights"), (5002, "again " * 100)]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows(texts), TEXTS)).collect()}
    whole = dict(texts)
    assert all(not got[i].removed for i in [*passages, 5000])
    for i, passage in passages.items():
        assert [whole[1000 + i][s.start : s.end] for s in got[1000 + i].removed] == [passage]
    assert got[5001].text == "third\n\n\nAll rights"
    assert got[5002].text.split() == ["again"] * 25


def test_benchmark_items_are_found_in_long_documents(spark):
    item, other = prose(1, 30), prose(2, 12)
    changed = [*item[:28], "x", "y"]
    texts = [
        (1, " ".join([*prose(3, 3000), *item, *prose(4, 3000)])),
        (2, " ".join([*prose(5, 10), *changed]) + " "),
        (3, " ".join([*item[:15], *prose(6, 15)])),
        (4, None),
        (5, "\n" + " ".join(other).upper()),
    ]
    items = [(10, " ".join(item)), (11, " ".join(other)), (11, " ".join(other)), (12, "too short"), (13, None)]
    got = contained_items(
        spark.createDataFrame(rows(texts), TEXTS), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert sorted(map(tuple, got)) == [(1, 10, 26, 26), (2, 10, 26, 24), (5, 11, 8, 8)]


def test_benchmark_search_matches_comparing_every_pair(spark):
    """Items of all sizes, with words replaced at random until some copies no longer count."""
    draw = random.Random(5)
    items = [(i, " ".join(prose(i, size))) for i, size in enumerate([1, 3, 4, 5, 6, 9, 12, 13, 20, 21, 36, 37, 70, 300])]
    texts = [(0, None), (1, ""), (2, " \n "), (3, items[1][1].upper()), (4, f"{items[1][1]} more"), (5, f"\t{items[0][1]} ")]
    for i, text in items:
        for changes in range(0, 9):
            words = text.split()
            for _ in range(changes * len(words) // 40):
                words[draw.randrange(len(words))] = "x"
            around = prose(100 + i, draw.choice([0, 3, 400]))
            texts.append((len(texts), " ".join([*around, *words, *around])))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    expected = set()
    for (doc, text), (item, wanted) in itertools.product(texts, items):
        size, found = len(shingles(wanted)), len(shingles(wanted) & shingles(text))
        if 100 * found >= 80 * size:
            expected.add((doc, item, size, found))
    got = contained_items(
        spark.createDataFrame(rows(texts), TEXTS).union(spark.createDataFrame(rows(texts[:20]), TEXTS)),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert 40 < len(expected) < len(texts)


def test_quality_keeps_prose_and_drops_junk(spark):
    texts = [(i, " ".join(prose(i, 80))) for i in range(300)]
    texts += [(400, None), (401, "too short"), (402, "a b c d e f g h " * 9), (403, " ".join(f"{w}###" for w in prose(7, 80)))]
    judged = judge(spark.createDataFrame(rows(texts), TEXTS), ["doc_id", "findings"]).collect()
    assert {r.row.doc_id for r in judged if not r.kept} == {400, 401, 402, 403}
    counts = {r.row.doc_id: r for r in judged}
    assert (counts[402].n_words, counts[402].n_repeat_words, counts[402].base_failed) == (72, 72, True)
    assert counts[403].n_symbols == 240 and not counts[403].base_failed


@pytest.mark.parametrize("size", [150, 199, 200, 250])
def test_an_unusual_source_is_judged_by_its_own_texts(spark, size):
    # Tables whose every other word is a bar, beside ordinary prose.
    texts = [(i, " ".join(prose(i, 80)), "en", "prose", "") for i in range(400)]
    texts += [(1000 + i, " | ".join(prose(i, 40)), "en", "tables", "") for i in range(size)]
    judged = judge(spark.createDataFrame(texts, TEXTS), ["doc_id"])
    assert judged.filter("kept").count() == 400 + size


def test_measuring_twice_changes_no_verdict(spark):
    texts = rows([(i, " ".join([*prose(i, 60), "#$%" * (i % 50)])) for i in range(300)] + [(None, None)])
    docs = spark.createDataFrame(texts, TEXTS)
    once, twice = (sorted(map(str, judge(docs, docs.columns, again).collect())) for again in (False, True))
    assert once == twice and "kept=False" in once[0] + once[-1]


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000, "a" + "\t " * 600_000 + "b"])
def test_very_long_white_space_is_tokenized(text):
    folder = os.environ["TOKENIZER_DIR"]
    expected = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text).ids
    assert token_ids(text, f"{folder}/byte_bpe_50k.tiktoken").tolist() == [*expected, END_OF_DOCUMENT]


def test_pipeline_stages(spark, scratch_dir):
    item = " ".join(prose(500, 30))
    texts = [(i, " ".join(prose(i, 60))) for i in range(40)]
    # An edited copy, a leak, a made-up key, junk, an empty text and a repeated row.
    texts += [(50, texts[3][1] + " end"), (51, f"{texts[5][1][::-1]} {item}"), (52, " ".join(prose(52, 60)) + " AKIA" + "Q7" * 8)]
    texts += [(53, "word " * 90), (54, None), (55, ""), (7, texts[7][1])]
    tables = f"{scratch_dir}/corpus-{random.random()}"
    spark.createDataFrame(rows(texts), TEXTS).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tables}/documents.parquet"), []
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "findings"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left[0] == sorted([*range(40), 7, 50, 51, 52])
    assert left[1] == [*range(40), 51, 52]
    assert left[2] == left[3] == [*range(40), 52]
    assert "Q7Q7" not in docs.filter("doc_id = 52").first().text
    packed = run(spark, tables)
    assert sorted({r.doc_id for r in packed.collect()}) == left[3]


def test_unclosed_table_rows_take_no_longer_than_closed_ones():
    started = time.monotonic()
    text = main_text("<table>" + "<tr><td>one cell of a row<td>another" * 10_000)
    assert text.count("another") == 10_000 and time.monotonic() - started < 5
    assert main_text("<div>" * 5_000 + "deep" + "</i>" * 5_000) == "deep"


@pytest.mark.parametrize("name", ["comments-section", "post-comments", "ads-top", "advert-box"])
def test_parts_of_class_names_mark_side_matter(name):
    text = "<p>" + " ".join(prose(1, 90)) + "</p>"
    aside = f'<div class="{name}"><p>{" ".join(prose(2, 30))}</p></div>'
    for page in (f"<article>{text}{aside}</article>", f"<div>{text}</div>{aside}", f'<div class="{name}">{text}</div>'):
        assert main_text(f"<body>{page}</body>") == " ".join(prose(1, 90))


def test_all_articles_of_a_page_stay_but_comments_inside_them_go():
    first, second = (" ".join(prose(k, 60)) for k in (1, 2))
    comment = '<article class="comment"><p>Nice words from a reader</p></article>'
    page = f"<body><article><p>{first}</p>{comment}</article><article><p>{second}</p></article></body>"
    assert main_text(page) == f"{first}\n{second}"


def test_main_text_leaves_side_matter_out():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body>
      <header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div>
      <article><h1>Title &amp; more</h1><p><b>First   long paragraph
      of the article.<br><p>Yes.</p><aside>Related</aside><form>Mail</form></article>
      <section id="comments"><p>Nice words from a reader</p></section><footer>&copy;</footer>"""
    assert main_text(page) == "Title & more\nFirst long paragraph of the article.\nYes."
    assert main_text(None) == main_text("") == main_text("<script>x</script>") == ""


@pytest.mark.parametrize(
    "wrapper",
    [
        '<article class="post category-social-media">{}</article>',
        '<article class="related">{}</article>',
        '<div id="content" class="no-sidebar">{}</div>',
        '<div class="sidebar"><main id="menu">{}</main></div>',
        '<div class="social"><div id="share">{}</div></div>',
    ],
)
def test_names_of_wrappers_dont_hide_the_article(wrapper):
    text = "<h1>Title</h1><p>" + " ".join(prose(1, 90)) + "</p><p>" + " ".join(prose(2, 80)) + "</p>"
    page = f'<body><div class="big ads">Buy</div>{wrapper.format(text)}<div id="comments">Nice</div></body>'
    assert main_text(page) == "\n".join(["Title", " ".join(prose(1, 90)), " ".join(prose(2, 80))])


@pytest.mark.parametrize("block", ["<p>{}</p>", "<div>{}</div>", "<section><p>{}</p></section>"])
@pytest.mark.parametrize("sizes", [(1000, 180, 2), (2, 180, 1000, 3, 2, 2, 2, 2), (1000,), (150, 2, 2, 2, 2, 2, 2, 90, 1)])
def test_pages_without_an_article_keep_every_block(block, sizes):
    texts = ["Title", *[" ".join(prose(k, size)) for k, size in enumerate(sizes)]]
    blocks = "".join(block.format(text) for text in texts[1:])
    page = f"<body><nav>Home</nav><div><h1>Title</h1>{blocks}<div class='share'>Mail</div></div><footer>Us</footer></body>"
    assert main_text(page) == "\n".join(texts)


def test_rules_decide_before_the_model(spark):
    rules = {"org/": "allow", "a.org/x/": "block"}
    urls = ["http://B.A.ORG/x/1?q", "https://a.org/y", "http://aorg/x/", "ftp:/none", None, "http://a.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got[0] == ("b.a.org", "/x/1", "a.org/x/", "block")
    assert got[1] == ("a.org", "/y", "org/", "allow")
    assert [got[i][:3] for i in (2, 3, 4, 5)] == [("aorg", "/x/", None), ("", "", None), ("", "", None), ("a.org", "", None)]


def test_url_job_gives_each_page_the_verdict_of_its_rule(spark, tmp_path):
    urls = {
        "http://a.org/x": ("org/", "allow"),
        "http://example.org/es/1": ("example.org/es/", "block"),
        "http://www.example.org/en/12": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"),
        "http://a.com/fr/1": ("com/fr/", "allow"),
        "http://a.com/de/1": ("com/de/", "block"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter_job(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(urls.values()))


def test_trees_learn_lexical_signs(spark):
    urls = [f"http://a{i}.good.example/{'news/' * (i % 3)}" for i in range(150)]
    urls += [f"http://b{i}.bad.example/{i * 7919 % 10**6:06}?a={i}&b=1&c=2" for i in range(150)]
    urls += ["http://new.example/news/today", "http://other.example/938271?a=1&b=2&c=3"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"good.example/": "allow", "bad.example/": "block"}
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert (got[300], got[301]) == ("allow", "block")


def test_toxicity_thresholds_make_the_fewest_errors(spark):
    chance = random.Random(4)
    judged = [("xx", 0, 0.9, False), ("yy", 1, 0.2, False), ("yy", 0, 0.1, True), (None, 1, 1.0, False)]
    for lang, middle in (("en", 0.3), ("fr", 0.7), ("de", 0.5)):
        for _ in range(300):
            toxic = int(chance.random() < 0.3)
            score = min(0.9995, max(0.0005, chance.gauss(middle + (0.15 if toxic else -0.15), 0.12)))
            judged.append((lang, toxic, int(score * 1000) / 1000 + 0.0005, chance.random() < 0.2 + 0.5 * toxic))
    table = spark.createDataFrame(judged, "lang string, toxic int, score double, trained boolean")
    got = {r.lang: r.threshold for r in thresholds_by_language(table).collect()}
    assert got.keys() == {"xx", "yy", None, "en", "fr", "de"}

    for lang, threshold in got.items():
        own = [row for row in judged if row[0] == lang]
        spare = [row for row in own if not row[3]]
        count = lambda rows, label: sum(row[1] == label for row in rows)
        weight = {label: count(own, label) / max(1, count(spare, label)) for label in (0, 1)}
        errors = lambda cut: round(sum(weight[row[1]] for row in spare if (row[2] >= cut) != row[1]), 6)
        least = min(errors(k / 1000) for k in range(1002))
        assert errors(threshold) == least
        assert abs(threshold - 0.5) == min(abs(k / 1000 - 0.5) for k in range(1002) if errors(k / 1000) == least)


def test_toxicity_of_held_out_documents(spark):
    # Invented insults.
    texts = [(i, " ".join([*prose(i, 40), *(["grumblewort", "you"] if i % 3 == 0 else []), *prose(i + 9999, 20)])) for i in range(600)]
    documents = spark.createDataFrame(rows([*texts, (1000, None), (1001, "")]), TEXTS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = score_toxicity(documents, labels).collect()
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in held) > 0.95 * len(held)
    empty = {r.score for r in got if r.doc_id >= 1000}
    assert len(empty) == 1 and 0 <= empty.pop() < 0.5


@pytest.mark.parametrize("text", ["", "token", "a" * 100_000])
def test_base_rules_match_the_plain_patterns(text):
    rule = secret_ledger.RULES[2]
    assert [m.span() for m in re.finditer(rule.pattern, text)] == [
        m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
