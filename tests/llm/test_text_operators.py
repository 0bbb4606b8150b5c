"""Text operators on small tables built here, odd rows included, against brute force or known results."""

from __future__ import annotations

import functools
import hashlib
import math
import operator
import os
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostsift.llm import (
    decontaminate,
    fingerprints,
    language_model,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    token_counts,
    toxicity,
    url_filter,
)

DOCS = "doc_id long, text string, source string, size string"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base = words(120, 1)
    near = base[:60] + ["changed"] + base[61:]
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", " \t\n", "two words", "Two  WORDS", " ".join(words(90, 2))]
    docs = [(i, t, f"s{i % 3}" if i % 4 else None, "x") for i, t in enumerate(texts, 1)]
    return docs + [docs[0], (None, "text without an id", "s1", "x"), (50, " ".join(words(30_000, 3)), "s0", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(docs, none):
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs, 80).collect()}
    assert {i: found[i].component_id for i in (1, 2, 3, 4, 5, 6, 7, 8, 9)} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    assert [found[i].n_shingles for i in (1, 4, 6, 7)] == [116, 0, 0, 1]
    kept = near_duplicates.drop_near_duplicates(docs, 80)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 50]
    assert near_duplicates.group_near_duplicates(none).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    texts = []
    for group in range(8):
        base = words(80, 100 + group)
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(80)] = "w" + str(draw.randrange(10**6))
            texts.append(copy)
    sets = [{tuple(t[k : k + 5]) for k in range(76)} for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(frame, 85).collect()}
    assert [got[i] for i in range(len(texts))] == parent


def test_many_unlinked_variants_of_one_text(spark, monkeypatch):
    """Variants that share most entries but few links, with blocks small enough to be dealt into parts."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    draw, base, texts = random.Random(8), words(150, 9), []
    for _ in range(150):
        copy = list(base)
        for _ in range(draw.randint(1, 8)):
            copy[draw.randrange(150)] = "v" + str(draw.randrange(10**6))
        texts.append(copy)
    sets = [{tuple(t[k : k + 5]) for k in range(146)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 20
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(frame, 85).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_token_counts_equal_the_library(spark, docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["It's  a test\x1c\x1d ok\n\n  end", "aaaaaaaaaaaaa bbbbb", "<|endoftext|>x <|endoftext|>", "日本語 é ñ 123456", "a" * 3000, " \x85 "]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").union(docs.select("doc_id", "text"))
    for r in frame.select("text", token_counts.token_count(spark, frame.text, path).alias("n")).collect():
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids), repr(r.text)[:80]
    assert token_counts.count_tokens(none, path).count() == 0


def test_fingerprints(spark, docs, none):
    texts = ["One. Two. Three.\nFour", "One. Two. Three.\nFour", None, "\n".join(words(3000, 7)), "Five."]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(frame).collect()}
    for i, text in enumerate(texts):
        own, following = text or "", texts[(i + 1) % len(texts)] or ""
        edited = own[: len(own) - len(own) // 2] + following[: len(own) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
    assert got[0].fingerprint == got[1].fingerprint != got[3].fingerprint
    assert got[0].near_next == 1.0 and got[4].near_next == 0.0 and 0.3 < got[3].near_edited < 0.7
    assert fingerprints.fingerprint_edits(docs).count() == docs.count()
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_peeling_recovers_the_difference(spark):
    one, other = list(range(1, 400)), list(range(30, 430))
    frame = spark.createDataFrame([(one, other)], "a array<long>, b array<long>")
    got = frame.select(fingerprints.differing_digests(frame.a, frame.b).alias("d")).first().d
    assert sorted(got) == sorted(set(one) ^ set(other))


def test_table_cells_equal_brute_force(spark):
    digests = [random.Random(4).randrange(-(2**63), 2**63) for _ in range(40)]
    frame = spark.createDataFrame([(digests,)], "d array<long>")
    checks = dict(zip(digests, frame.select(F.transform("d", lambda d: F.xxhash64(d))).first()[0]))
    for size in fingerprints.TABLE_SIZES:
        part, want = size // 3, []
        for cell in range(size):
            own = [d for d in digests if ((d % 2**64) >> (16 + 15 * (cell // part))) % part == cell % part]
            want.append((len(own), functools.reduce(operator.xor, own, 0), functools.reduce(operator.xor, (checks[d] for d in own), 0)))
        assert [tuple(c) for c in frame.select(fingerprints.table(frame.d, size)).first()[0]] == want


def test_cell_places_are_not_computed_per_digest(spark):
    frame = spark.createDataFrame([([1, 2], [2, 3])], "a array<long>, b array<long>")
    likeness = frame.select(fingerprints.table(frame.a), fingerprints.peel(fingerprints.table(frame.b), 12))
    plan = likeness._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "floor(" not in plan and "shiftrightunsigned" not in plan


def test_peeling_stops_at_a_full_table(spark):
    frame = spark.createDataFrame([(list(range(1 << 16, 60 << 16, 1 << 16)), [7 << 16])], "full array<long>, one array<long>")
    got = frame.select(*(fingerprints.peel(fingerprints.table(frame[c]), 12).alias(c) for c in frame.columns), fingerprints.peel(fingerprints.table(F.slice("one", 1, 0)), 12).alias("none")).first()
    assert (got.full, got.one, got.none) == (None, [7 << 16], [])


def test_likeness_of_odd_rows_equals_brute_force(spark):
    rows = [(None, "One. Two."), (1, None), (2, "One. Two. Three."), (2, "One. Two. Three."), (3, ""), (4, "Three. Three. Four.")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = fingerprints.fingerprint_edits(frame).collect()
    parts = [{p for p in (text or "").replace(".", "").split()} for _, text in rows]
    want = [(i, len(a & b) / len(a | b) if a | b else 1.0) for (i, _), a, b in zip(rows, parts, parts[1:] + parts[:1])]
    assert sorted(((r.doc_id or 0, round(r.near_next, 9)) for r in got)) == sorted((i or 0, round(x, 9)) for i, x in want)


def test_word_table_finds_repeated_and_unknown_words():
    draw = np.random.default_rng(6)
    known = draw.integers(1, 2**63, 500).astype(np.uint64) * np.uint64(2)
    table = language_model.WordTable(known, np.arange(1, 501), 125_250, 500)
    tokens = np.concatenate([draw.choice(known, 2000), draw.choice(known, 300) + np.uint64(1), np.array([0, 2**64 - 1], np.uint64)])
    draw.shuffle(tokens)
    place = {int(w): i for i, w in enumerate(sorted(known))}
    assert table.find(tokens).tolist() == [place.get(int(t), -1) for t in tokens]
    assert table.find(tokens[:0]).tolist() == []
    assert language_model.WordTable(known[:0], np.arange(0), 0, 0).find(tokens[:3]).tolist() == [-1] * 3


def test_mix_reaches_targets(spark, docs, none):
    draw = random.Random(3)
    data = [(i, " ".join(["w"] * draw.randint(1, 60)), "abcd"[min(3, draw.randrange(8))], "x") for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(data, DOCS)).collect()
    for source in "abcd":
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 60
        assert own[0].target <= 3 * own[0].source_size
    odd = mixing.mix_sources(docs).collect()
    assert len(odd) == docs.count() and all(0 <= r.copies <= 3 for r in odd)
    assert mixing.mix_sources(none).count() == 0


def test_mix_prefers_longer_documents(spark):
    """Unequal inclusion odds: equal to ranking all documents by hand, and the target is still met."""
    rows = [(i, " ".join(["w"] * (4 if i % 2 else 400)), "b" if i % 5 else "a") for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(frame, mixing.by_length(F.col("text"))).withColumn("u", F.xxhash64(F.lit("mix"), "doc_id")).collect()
    for source in ("a", "b"):
        own = [r for r in mixed if r.source == source]
        ratio = own[0].target / own[0].source_size
        whole, part = int(ratio), ratio % 1
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, abs=400)

        def rank(r):
            u = (((r.u % 2**64) >> 11) + 0.5) / 2**53
            return u / (1 - u) / (part / (1 - part) * math.log2(len(r.text) + 2))

        taken = [rank(r) for r in own if r.copies > whole]
        left = [rank(r) for r in own if r.copies == whole]
        assert len(taken) + len(left) == len(own) and max(taken, default=0) < min(left, default=math.inf)
        if 0.05 < part < 0.95:
            often = [np.mean([r.copies > whole for r in own if (r.size > 4) == long]) for long in (False, True)]
            assert often[1] > often[0]


def test_leaks(spark, docs, none):
    items = [(i, " ".join(words(30, 200 + i)).capitalize() + ". " + " ".join(words(8, 300 + i)) + ".") for i in range(40)] + [(99, None)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    long = " ".join(words(5000, 8))
    held = [(1, f"{long} {items[3][1].upper()} {long}"), (2, items[7][1]), (3, long), (4, None), (5, items[9][1][:60])]
    frame = spark.createDataFrame(held, "doc_id long, text string")
    found = frame.select("doc_id", decontaminate.leaked_items(frame.text, bench).alias("x")).collect()
    assert {r.doc_id: [x.item_id for x in r.x] for r in found} == {1: [3], 2: [7], 3: [], 4: [], 5: []}
    assert decontaminate.drop_contaminated(docs, bench).count() == docs.count()
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == docs.count()
    assert decontaminate.drop_contaminated(none, bench).count() == 0


def test_automaton_finds_misspellings():
    automaton = toxicity.LexiconAutomaton({"nasty": 1.0, "foul*": 0.5}, frozenset({"hasty", "nasta"}))
    found = {w: automaton.weight(w) for w in ("nasty", "nassty", "nsty", "nazty", "nasta", "fouler", "fool", "nice", "")}
    assert found == {"nasty": 1.0, "nassty": 0.6, "nsty": 0.6, "nazty": 0.6, "nasta": 0.0, "fouler": 0.5, "fool": 0.0, "nice": 0.0, "": 0.0}


def test_quotation_weighs_less():
    automaton = toxicity.LexiconAutomaton({"nasty": 1.0}, frozenset())
    plain = toxicity.hit_totals("you are nasty indeed", automaton, {})
    assert toxicity.hit_totals('he wrote "nasty" there', automaton, {})[0] < plain[0]


def test_toxicity_on_held_out_documents(spark, docs, none):
    draw = random.Random(9)
    data = []
    for i in range(900):  # made-up texts; "vilewords" stands for an insult
        text = words(60, 1000 + i)
        if toxic := i % 5 == 0:
            text[draw.randrange(60)] = text[draw.randrange(60)] = "vilewords"
        data.append((i, " ".join(text), int(toxic)))
    frame = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    scorer = toxicity.learn_toxicity(frame, frame.select("doc_id", "toxic"))
    scored = frame.select("doc_id", "toxic", toxicity.score_toxicity(frame.text, scorer).alias("s")).collect()
    held = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert sum((r.s >= 0.7) == bool(r.toxic) for r in held) >= 0.97 * len(held)
    assert all(0 <= r.s <= 1 for r in docs.select(toxicity.score_toxicity(docs.text, scorer).alias("s")).collect())
    assert toxicity.drop_toxic(docs, frame.select("doc_id", "toxic").limit(0)).count() == docs.count()
    assert toxicity.drop_toxic(none, frame.select("doc_id", "toxic")).count() == 0


def test_licenses(spark, docs, none):
    texts = [
        "CC-BY 4.0; cc by cc by", "All  Rights\nReserved. GNU General Public License", None, "rights reserved all",
        "Permission is hereby granted, free of charge, to any person obtaining a copy", "free of charge permission granted to copy a person",
    ]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(frame).collect()}
    assert got[0][:6] == (0, 8, 3, 0, 6, "cc-by")
    assert got[1][:6] == (1, 7, 2, 0, 4, "gpl,reserved")
    assert got[2][:6] == (2, 0, 0, None, None, "")
    assert [got[i].labels for i in (3, 4, 5)] == ["", "mit", ""]
    notices = {
        "Released under the MIT License.": "mit", "BSD License": "bsd", "ISC License": "isc", "Apache License 2.0": "apache-2.0",
        "Mozilla Public License, v. 2.0": "mpl-2.0", "GNU Lesser General Public License": "gpl,lgpl", "a license from MIT": "",
    }
    named = licenses.scan_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(named)] == list(notices.values())
    assert all(r.score == pytest.approx(1.0 if r.labels else 0.0) for r in named)
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(none).count() == 0


def test_url_rules(spark):
    urls = {
        "http://WWW.Example.com/en/1?q": ("www.example.com/en/", "allow"), "https://a.example.com/en/x#y": ("example.com/en/", "block"),
        "http://example.com/de/": ("com/", "allow"), "http://x.net/es/1": ("net/es/", "block"), "http://example.com": (None, "allow"),
        "no url": (None, "allow"), None: (None, "allow"), "http://notexample.com/en/": ("com/", "allow"),
    }
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: (r.rule, r.verdict) for r in url_filter.filter_urls(frame, url_filter.PAGE_RULES).collect()}
    assert got == urls


def test_main_text():
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=x>Menu</a></nav>"
        "<div class='cookie-notice'>We use cookies</div>{}<div id=comments>first!</div><footer>&copy;</footer></body></html>"
    )
    body = "<h1>Head &amp; line</h1><p>One <b>bo</b>ld<br>two\n  three<p>End<div class=ad>Buy</div>"
    assert main_text.main_text(page.format(f"<article>{body}</article>")) == "Head & line One bold two three End"
    prose = "<p>" + "A long sentence of the text itself. " * 4 + "</p>"
    plain = main_text.main_text(page.format(prose * 3 + "<ul>" + "<li><a href=x>Link</a></li>" * 9 + "</ul>"))
    assert plain.count("sentence") == 12 and "Link" not in plain
    teaser = main_text.main_text(page.format("<article><h2>Teaser</h2></article>" + prose * 3 + "<ul>" + "<li><a href=x>Link</a></li>" * 9 + "</ul>"))
    assert teaser.startswith("Teaser A long") and teaser.count("sentence") == 12 and "Link" not in teaser
    assert main_text.main_text("") == "" and main_text.main_text("<![x[ <p>a <") is not None


@pytest.mark.parametrize("name", ["has-sidebar", "layout no-sidebar", "has-comments", "social-post", "post-with-widget sidebar"])
def test_main_text_inside_wrappers(name):
    """Wrappers named after a layout, or wrongly, don't hide the article; comments in articles of their own stay out."""
    body = "<h1>Title</h1><p>Short.</p><p>" + "A sentence of the article. " * 5 + "</p>"
    comments = "<div id=comments><article class=reply><p>First comment, and quite a long one at that.</p></article></div>"
    page = f"<body><nav>Menu</nav><div class='{name}'><article>{body}</article><div class=sidebar>Aside</div></div>{comments}</body>"
    assert main_text.main_text(page) == ("Title Short. " + "A sentence of the article. " * 5).strip()


def test_main_text_keeps_short_paragraphs_of_unmarked_pages():
    links = "<ul>" + "<li><a href=x>Link to a page</a></li>" * 9 + "</ul>"
    short = ["A heading", "Yes.", "No.", "It is so.", "Why not?"]
    prose = ("A long sentence of the text itself. " * 6).strip()
    page = f"<body>{links}<div><h1>{short[0]}</h1>{''.join(f'<p>{p}</p>' for p in short[1:])}{f'<p>{prose}</p>' * 4}<p>The end.</p></div>{links}</body>"
    assert main_text.main_text(page) == " ".join([*short, *[prose] * 4, "The end."])


def test_main_text_of_odd_rows(spark, tmp_path):
    long = "word " * 300_000
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>One</p>"), (3, "u", "<p>One</p>"), (None, "u", f"<article>{long}</article>")]
    pages = spark.createDataFrame([(*r, "kept out") for r in rows], "page_id long, url string, html string, text string")
    for name, table in (("some", pages), ("none", pages.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/pages.parquet")
    got = main_text.page_main_texts(spark, f"{tmp_path}/some").collect()
    want = [(1, "u", "", 0), (2, None, "", 0), (3, "u", "One", 3), (3, "u", "One", 3), (None, "u", long.strip(), len(long) - 1)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert main_text.page_main_texts(spark, f"{tmp_path}/none").count() == 0


def test_lexicon_entries_match_within_one_edit():
    """Edits anywhere in a made-up lexicon's words match, unless clean text uses the spelling."""
    automaton = toxicity.LexiconAutomaton({"grumble": 1.0, "fie": 0.8}, frozenset(["crumble"]))
    letters = "abcdefghijklmnopqrstuvwxyz1"
    word = "grumble"
    edits = {word[:i] + c + word[j:] for i in range(len(word) + 1) for j in (i, i + 1) for c in ["", *letters] if j <= len(word)} - {word}
    assert automaton.weight(word) == 1.0 and automaton.weight("crumble") == 0
    assert {automaton.weight(w) for w in edits - {"crumble"}} == {toxicity.FUZZY_WEIGHT}
    assert automaton.weight("fie") == 0.8 and automaton.weight("fia") == automaton.weight("grumbel1") == 0


def test_language_model(docs, none):
    got = language_model.score_documents(docs).collect()
    assert len(got) == docs.count()
    empty = [r for r in got if r.doc_id in (4, 5, 6)]
    assert {r.n_tokens for r in empty} == {1}
    assert all(r.base_score < 0 and r.score < 0 for r in got)
    assert language_model.score_documents(none).count() == 0


@pytest.mark.parametrize("frequent", [0, 60, 1000])
def test_language_model_counts_pairs_of_rare_words(spark, monkeypatch, frequent):
    """Equal to plain counting, whether words are top, frequent or rare."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "TOP_WORDS", 8)
    draw = random.Random(12)
    texts = [[f"w{int(150 * draw.random() ** 3)}" for _ in range(draw.randint(0, 60))] + ["rare", f"pair{i // 4}", f"next{i // 4}"] for i in range(120)]
    train = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2]
    ends = [["", *t, ""] for t in train]  # the end token also stands before a text
    single, pair = Counter(w for t in ends for w in t[1:]), Counter(p for t in ends for p in pairwise(t))
    total = sum(single.values())

    def seen(u, w, less):
        return (pair[u, w] - less) / max(single[u] - less, 1), (single[w] - less) / (total - less), 1 / (len(single) + 1)

    often = np.array(list(pair.values()), float)
    bucket = np.array([int(math.log2(single[u])) for u, _ in pair])
    weights = language_model.mixture_weights(bucket, np.array([seen(u, w, 1) for u, w in pair]).T, often)
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in language_model.score_documents(frame).collect():
        want = sum(math.log10(weights[int(math.log2(single[u] + 1))] @ seen(u, w, 0)) for u, w in pairwise(["", *texts[r.doc_id], ""]))
        assert r.score == pytest.approx(want, rel=0.01)
