import random
import re
import time

import numpy as np
import pytest
from changeyard.llm import neighbours
from changeyard.llm.language import UNDETERMINED, identify_languages, keep_identified, language_samples
from changeyard.llm.license_scan import NOTICES, scan_licenses
from changeyard.llm.license_texts import common_notices
from changeyard.llm.page_text import common_lines, extract_text, text_lines
from changeyard.llm.personal_data import (
    SpanClassifier,
    base_spans,
    find_personal_data,
    find_spans,
    mask_personal_data,
    overlap_with,
    train_classifier,
)


def test_article_without_its_surroundings():
    html = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class="cookie-notice">
      Accept</div><article><header><h1>Head&amp;line</h1></header><p>One <b>two<br>three</b><p>Four&nbsp;five<script>"</p>"</script>
      <form>Mail me</form><div id="comments"><p>First!</p></div></article><aside>More</aside><footer>&copy; us</footer>"""
    assert text_lines(html) == (["Head&line", "One two three", "Four five"], True)


def test_names_that_only_contain_a_word_stay():
    html = """<div class="content has-sidebar"><div class="search"><article><h2 id="search-algorithms">Search</h2><p>One</p>
      <section id="related-work"><p>Two</p></section><section class="advert">Three</section><div class="share-buttons">Share</div>
      <div class="ad">Buy</div></article></div></div><div class="site-footer">Imprint</div>"""
    assert text_lines(html) == (["Search", "One", "Two", "Three"], True)
    teaser = '<p>A long story without a mark</p><div class="related-posts"><article>More</article></div>'
    assert text_lines(teaser) == (["A long story without a mark"], False)


def test_elements_without_end_tags_lose_nothing_that_follows():
    assert text_lines('<article><h1>T</h1><p class="ad">Buy<p>One<p>Two</article>') == (["T", "One", "Two"], True)
    nested = '<main><ul><li class="ad">Buy<li>a<ul><li>b</ul><li>c</ul><dl><dt class="ad">x<dd>d</dl><table><tr><td class="ad">y<td>e<tr><td>f</table>'
    assert text_lines(nested) == (["a", "b", "c", "d", "e", "f"], True)
    assert text_lines("<p title=it's>a</p><p>b's</p><!-- c") == (["a", "b's"], False)


def test_teasers_around_an_article_are_no_part_of_it():
    teaser = "<div><h3>More</h3><p>Short</p></div>"
    page = f"<main><h1>Head</h1><article><p>A story that is longer than its teasers</p></article>{teaser}</main>"
    assert text_lines(page) == (["Head", "A story that is longer than its teasers"], True)
    card = "<main><p>A story that stands in the main part</p><article><p>Card</p></article></main>"
    assert text_lines(card) == (["A story that stands in the main part", "Card"], True)


def test_comments_of_readers_are_no_part_of_an_article():
    names = ['id="comments"', 'id="reader-comments"', 'class="user-comment"']
    said = "".join(f"<section {n}><h2>First!</h2></section><div {n}>Second</div>" for n in names)
    assert text_lines(f'<article><p>a{said}<section id="comments-in-code">b</section></article>') == (["a", "b"], True)


@pytest.mark.parametrize("part", ["if a <b and c ", "<", '<a "', "<b ='", "<!", "<p>x", "<div>x", "</p>", "<i>", "<script>"])
def test_reading_time_grows_with_the_length(part):
    started = time.process_time()
    text_lines(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 15


def test_unmarked_pages_lose_what_neighbours_share(llm_spark):
    page = lambda n: f"<div><p>Shop</p><p>Call us</p></div><p>story {n} a</p><p>story {n} b</p><p>Imprint</p>"
    rows = [(n, f"http://a.example/x/{n}", page(n), "t") for n in range(4)]
    rows += [(7, "http://a.example/x/2b", page(2), "t"), (8, "http://b.example/", page(8), "t"), (9, None, None, None)]
    pages = llm_spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert all(found[n] == f"story {n} a\n\nstory {n} b" for n in range(4))
    assert found[7] == found[2]
    assert found[8].startswith("Shop\n\n") and found[9] == ""
    assert extract_text(pages.limit(0)).count() == 0


def test_templates_are_told_from_copies(llm_spark):
    menu = [f"menu {n}" for n in range(25)]
    div = lambda lines: "".join(f"<div>{line}</div>" for line in lines)
    own = lambda n: [f"story {n} line {i}" for i in range(5)]
    rows = [(n, f"http://a.example/x/{n}", div(menu + own(n))) for n in range(4)]
    rows += [(10 + n, f"http://a.example/y?page={n}", div(menu + own(10))) for n in range(5)]  # copies in a row
    marked = lambda n: f"<nav>{div(menu)}</nav><article>{div(own(n))}</article>"
    rows += [(20, "http://b.example/1", marked(20)), (21, "http://b.example/2", div(menu[:5] + own(21))), (22, "http://b.example/3", marked(22))]
    rows += [(30 + n, f"http://c.example/{n}", div([f"visit {n}", *menu])) for n in range(3)]  # near copies and nothing else
    pages = llm_spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"].split("\n\n") for r in extract_text(pages).collect()}
    assert all(found.pop(n) == own(n) for n in (0, 1, 2, 3, 20, 21, 22))
    assert all(found.pop(10 + n) == own(10) for n in range(5))
    assert found == {30 + n: [f"visit {n}", *menu] for n in range(3)}


def test_marked_articles_lose_what_surrounds_others(llm_spark):
    # Made-up pages: the third repeats the host's notice inside its article; all articles quote one line.
    notice, quote = "<p>Read our letter</p>", "<p>To be or not to be</p>"
    page = lambda n, inside="", outside=notice: f"<article><p>story {n}</p>{quote}{inside}</article><div>{outside}</div>"
    rows = [(n, f"http://a.example/{n}", page(n)) for n in (0, 1, 3, 4)] + [(2, "http://a.example/2", page(2, notice, ""))]
    rows += [(2, "http://a.example/2", page("two")), (5, "http://b.example/", page(5, notice))]
    found = extract_text(llm_spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = [f"story {n}\n\nTo be or not to be" for n in (0, 1, 2, 3, 4, "two")]
    assert sorted(r["text"] for r in found) == sorted([*texts, "story 5\n\nTo be or not to be\n\nRead our letter"])


def test_common_lines_are_a_longest_subsequence():
    random.seed(3)
    for _ in range(200):
        a, b = ([random.randrange(5) for _ in range(random.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert sum(common_lines(a, b)) == best[-1][-1]


def test_license_notices_are_found_in_place(llm_spark, odd_docs):
    texts = [f"Some words before. {notice}! And after it {i}" for i, notice in enumerate(NOTICES.values())]
    texts += ["licensed under the  APACHE license -- version 2.0", "The license of the version is under the Apache"]
    docs = llm_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]): texts[r["doc_id"]][r["start"] : r["end"]] for r in scan_licenses(docs).collect()}
    for i, (name, notice) in enumerate(NOTICES.items()):
        assert found.pop((i, name)) == notice
    assert found == {(len(NOTICES), "Apache-2.0"): texts[len(NOTICES)]}
    assert scan_licenses(odd_docs).count() == 0


def test_the_best_matching_license_is_reported(llm_spark):
    header = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    bsd_2 = next(t for name, t in common_notices() if name == "BSD-2-Clause" and "DISCLAIMED" in t)
    texts = {
        "Licensed under the MIT License": "MIT",
        "SPDX-License-Identifier: MIT": "MIT",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0-only",
        "This work is licensed under the GNU General Public License, version 3 or later": "GPL-3.0-or-later",
        header.format("program", "", 2): "GPL-2.0-or-later",
        header.format("program", "", 3): "GPL-3.0-or-later",
        header.format("library", "Lesser ", "2.1"): "LGPL-2.1-or-later",
        header.format("program", "Affero ", 3): "AGPL-3.0-or-later",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "See creativecommons.org/publicdomain/zero/1.0/": "CC0-1.0",
        "Photo: CC BY-SA 4.0": "CC-BY-SA-4.0",
        "GNU Lesser General Public License version 2.0": "LGPL-2.0-only",
        "GNU General Public License as published by the Free Software Foundation, version 2": "GPL-2.0-only",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "LicenseRef-BSD",
        bsd_2.replace("1.", "*").replace("2.", "*"): "BSD-2-Clause",
    }
    docs = llm_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in scan_licenses(docs).collect())
    assert found == list(enumerate(texts.values()))


def test_another_version_is_no_notice(llm_spark):
    texts = ["Licensed under the Apache License, Version 1.1", "GNU Affero General Public License version 1"]
    docs = llm_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert scan_licenses(docs).count() == 0


def test_overlaps_equal_a_comparison_with_every_span():
    random.seed(3)
    for _ in range(2_000):
        spans = [(a, a + random.randrange(1, 9)) for a in random.choices(range(40), k=random.randrange(6))]
        overlaps = overlap_with(spans)
        for start in range(45):
            end = start + random.randrange(1, 5)
            assert overlaps(start, end) == any(start < b and a < end for a, b in spans)


def test_spans_of_a_long_text_take_time_by_its_length():
    # Made-up numbers and secrets.
    unit = "10.1.2.3 on 2024-01-05 call (030) 555-1234 or key=ab12cd34ef56ab12cd34ef56 4111 1111 1111 1111 "
    classifier = SpanClassifier().fit([])
    started = time.perf_counter()
    found = find_spans([unit, unit * 20_000], classifier)
    assert len(found[1]) == 20_000 * len(found[0])
    assert time.perf_counter() - started < 60  # comparing all pairs takes hours


def test_base_spans_match_their_patterns():
    random.seed(5)
    for _ in range(20_000):
        text = "".join(random.choice("ab123.@-+ ()é") for _ in range(random.randint(1, 40)))
        mail = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        ip = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        found = base_spans(text)
        assert found["email"] == [m.span() for m in mail]
        assert found["ip"] == [m.span() for m in ip if all(int(p) <= 255 for p in m[0].split("."))]


def test_learned_spans_and_masks(llm_spark, odd_docs):
    # Made-up secrets and numbers.
    random.seed(1)
    secret = lambda: "".join(random.choice("0123456789abcdef") for _ in range(32))
    rows = [(i, f'name token = "{secret()}" and file-{i}-in-a-long-folder-name +1 (555) 010-{1000 + i} end') for i in range(200)]
    docs = llm_spark.createDataFrame(rows, "doc_id long, text string")
    classifier = train_classifier(docs)
    new = llm_spark.createDataFrame([(1, f"see {secret()} or write a.b@mail.example.com", 5), (2, None, 5)], "doc_id long, text string, spans int")
    texts = {r["doc_id"]: r["text"] for r in mask_personal_data(new, classifier).collect()}
    assert texts == {1: "see [SECRET] or write [EMAIL]", 2: None}
    assert sum(len(r["spans"]) for r in find_personal_data(odd_docs, train_classifier(odd_docs)).collect()) == 0


def test_a_single_secret_is_reported(llm_spark):
    # Made-up secrets: one in a corpus that has no other, and one that holds a valid card number.
    texts = ["plain words"] * 50 + ['set token = "9f14a7029c8514dfe98aba92898d323168e199da" now', "password: 4111111111111111abcdefgh"]
    docs = llm_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs, train_classifier(docs)).where("doc_id > 49").collect()}
    assert masked == {50: 'set token = "[SECRET]" now', 51: "password: [SECRET]"}


def test_national_numbers_are_found_where_most_have_no_code(llm_spark):
    # Made-up numbers.
    code = lambda i: "+1 " if i % 5 == 0 else ""
    rows = [(i, f"call {code(i)}(555) 010-{1000 + i} from 10.{i}.115.200 on 2024-03-15 or so") for i in range(250)]
    docs = llm_spark.createDataFrame([*rows, (250, "on 15.03.2024 020 7946 0958 rang, version 12.345.6789")], "doc_id long, text string")
    texts = [r["text"] for r in mask_personal_data(docs, train_classifier(docs)).orderBy("doc_id").collect()]
    assert texts[0] == "call [PHONE] from [IP] on 2024-03-15 or so"
    assert {t for i, t in enumerate(texts[:250]) if i % 5} == {"call [NATIONAL_PHONE] from [IP] on 2024-03-15 or so"}
    assert texts[250] == "on 15.03.2024 [NATIONAL_PHONE] rang, version 12.345.6789"


def test_languages_by_held_out_texts(llm_spark, odd_docs):
    random.seed(9)
    words = {"en": "the of and house river with stone", "de": "der und haus mit fluss stein über", "fr": "le et maison rivière avec pierre"}
    text = lambda lang: " ".join(random.choice(words[lang].split()) for _ in range(30))
    docs = llm_spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate([*words] * 60)], "doc_id long, text string, lang string")
    samples = language_samples(docs.where("doc_id < 120"))
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    found = identify_languages(docs.where("doc_id >= 120"), samples).collect()
    assert all(r["lang_pred"] == truth[r["doc_id"]] and r["accepted"] and 0 < r["score"] <= 1 for r in found)
    odd = {r["doc_id"]: r for r in identify_languages(odd_docs, samples).collect()}
    assert [odd[i]["lang_pred"] for i in range(3)] == [UNDETERMINED] * 3
    assert {r["doc_id"] for r in keep_identified(odd_docs, samples).collect()}.isdisjoint(range(3))
    assert {r["lang_pred"] for r in identify_languages(odd_docs, {}).collect()} == {UNDETERMINED}


def test_texts_in_a_language_without_a_dictionary_are_rejected(llm_spark):
    random.seed(2)
    words = {
        "en": "the of and house river with stone under which people always water there their little",
        "de": "der und haus mit fluss stein über unter welche leute immer wasser dort ihre klein",
        "it": "della gli casa fiume con pietra sotto quale gente sempre acqua dove loro piccolo perché",
    }
    ends = {"en": ("s", "ed", "ing", "ly"), "de": ("en", "ung", "lich", "keit"), "it": ("are", "zione", "mente", "oso")}
    word = lambda lang: "".join(random.choices(words[lang].split(), k=2)) + random.choice(ends[lang])
    text = lambda lang, n: " ".join(word(lang) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(1000 + i, text(lang, n), lang) for i, (lang, n) in enumerate([(x, n) for x in words for n in (10, 60, 300)] * 5)]
    docs = llm_spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = keep_identified(docs.where("doc_id >= 1000"), language_samples(docs.where("doc_id < 1000"))).collect()
    assert {r["doc_id"] for r in kept} == {i for i, _, lang in rows if i >= 1000 and lang != "it"}


def test_neighbours_with_a_hot_vector_and_small_tasks(llm_spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 50)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 6)).astype("f4").astype(float)
    vectors[100:400] = vectors[0]
    rows = [(i, v.tolist(), "r") for i, v in enumerate(vectors)]
    rows += [(900, None, "r"), (905, [0.0] * 6, "r"), (910, [1.0, None, 1.0, 1.0, 1.0, 1.0], "r"), (915, [float("nan")] * 6, "r")]
    table = llm_spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    found = {}
    for row in neighbours.search(table, table.where("vec_id % 15 = 0"), k=7, recall=1.0).orderBy("rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    for query in range(0, 600, 15):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = np.lexsort((np.arange(600), -scores))
        assert found.pop(query) == order[order != query][:7].tolist()
    assert not found
    few = table.where("vec_id < 3")
    assert neighbours.search(few, few, k=7).count() == 6
    assert neighbours.search(table.limit(0), table).count() == 0


def test_vectors_meet_those_of_their_length(llm_spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, [1.0, 1.0]), (4, [1.0, 0.0, 2.0]), (5, [2.0, 1.0, 1.0]), (6, [1.0]), (7, [0.0, 0.0])]
    table = llm_spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in neighbours.search(table, table, k=2).collect()}
    assert found == {
        (1, 1): (2, 5.0), (1, 2): (3, 3.0), (2, 1): (1, 5.0), (2, 2): (3, 4.0), (3, 1): (2, 4.0), (3, 2): (1, 3.0),
        (4, 1): (5, 4.0), (5, 1): (4, 4.0),
    }
