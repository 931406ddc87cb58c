"""License automata, language profiles and address rules on small and whole tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from deuce.llm import language as language_module
from deuce.llm.language import language, learn_profiles
from deuce.llm.licenses import TokenAutomaton, license_matches
from deuce.llm.queries import URL_RULES, document_languages, license_report, url_verdicts
from deuce.llm.urls import WordSplitter, judge_urls, page_words, split_hosts, with_host_words

PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_license_phrases_are_found_at_every_place(spark, data_dir, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()}
    rows = license_report(spark, f"{data_dir}/{folder}").collect()
    assert len(rows) == len(texts) and sum(r.n_base for r in rows) > 5
    for r in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, k) for k, p in PHRASES.items() for i in range(len(words)) if words[i : i + len(p)] == p]
        starts = [i for i, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({k for _, k in places})))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert r.score == (1.0 if "-" in r.labels else 0.5 if r.labels else 0.0)


@pytest.mark.parametrize(
    ("template", "text", "places"),
    [
        ("a [[b c]] d", "a d a b c d a b d", [(0, 2), (2, 6)]),
        ("a <<2>> d", "a d a x d a x y d a x y z d", [(0, 2), (2, 5), (5, 9)]),
        ("a [[b [[c]]]] <<1>> d e", "a b x d e a a d e", [(0, 5), (5, 9), (6, 9)]),
        ("a b a", "a b a b a", [(0, 3), (2, 5)]),
        ("a|b [[c|d]] e", "a e b d e c e a c d e", [(0, 2), (2, 5)]),
    ],
)
def test_automaton_places(template, text, places):
    assert TokenAutomaton.compile("t", template).places(text.split()) == places


@pytest.mark.parametrize("template", ["a [[b", "a ]]", "<<3>>", ""])
def test_unpaired_markup_is_refused(template):
    with pytest.raises(ValueError, match="template t"):
        TokenAutomaton.compile("t", template)


def test_license_of_odd_texts(spark):
    rows = [None, "", "...", "MIT-License " * 30_000, "Released under the\nM.I.T license", "éMIT License"]
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    found = [r.m for r in docs.select(license_matches(F.col("text")).alias("m")).collect()]
    assert [(r.n_words, len(r.matches)) for r in found] == [(0, 0), (0, 0), (0, 0), (60_000, 30_000), (7, 0), (2, 0)]


def labels_and_scores(spark, path, texts):
    """(labels, score) of each text in the license report."""
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return [(r.labels.split(","), r.score) for r in license_report(spark, str(path)).orderBy("doc_id").collect()]


def test_customary_notices_are_whole_notices(spark, tmp_path):
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    notices = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-notice",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa-notice",
        "This work is licensed under the Creative Commons Attribution-NoDerivs 3.0 Unported License.": "cc-by-nd-notice",
        "The map is licensed under CC BY 4.0": "cc-by-notice",
        "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to Maps.": "cc0-notice",
        gnu.format("General"): "gpl-notice",
        gnu.format("Lesser General"): "lgpl-notice",
        gnu.format("Affero General"): "agpl-notice",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-notice",
    }
    for (labels, score), expected in zip(labels_and_scores(spark, tmp_path, notices), notices.values(), strict=True):
        assert [x for x in labels if "-" in x or "0" in x] == [expected] and score == 1.0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_only_unchanged_license_texts_are_whole(spark, tmp_path):
    texts = [
        MIT,
        MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS"),
        BSD,
        BSD.replace("THIS SOFTWARE IS", "3. Redistributions must be free of charge.\n\nTHIS SOFTWARE IS"),
        BSD.partition("1.")[0],
        BSD.replace('"AS IS"', "“AS IS”"),
    ]
    assert labels_and_scores(spark, tmp_path, texts) == [
        (["mit opening", "mit-text"], 1.0),
        (["mit opening"], 0.5),
        (["bsd opening", "bsd-2-clause-text"], 1.0),
        (["bsd opening"], 0.5),
        (["bsd opening"], 0.5),
        (["bsd opening", "bsd-2-clause-text"], 1.0),
    ]


def test_held_out_languages(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    rows = document_languages(spark, path).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    rows = [("der die das und nicht", "de"), ("the of and that with", "en"), (None, "de"), ("x", None), ("", "en"), ("12 ½ _ !", "en"), ("the " * 300_000, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    profiles = learn_profiles(docs)
    found = [r.f.lang for r in docs.select(language(F.col("text"), profiles).alias("f")).collect()]
    assert sorted(profiles) == ["de", "en"]
    assert [found[k] for k in (0, 1, 2, 4, 5, 6)] == ["de", "en", "und", "und", "und", "en"]
    assert docs.select(language(F.col("text"), learn_profiles(docs.limit(0))).alias("f")).where("f.lang = 'und'").count() == len(rows)


def plain_verdict(url):
    after = (url or "").partition("://")
    host = re.split("[/?#]", after[2])[0]
    path = re.split("[?#]", after[2][len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in URL_RULES:
        name, start = rule.split("/", 1)
        if ("." + host).endswith("." + name) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_decide_before_the_model(spark, data_dir, folder):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{data_dir}/{folder}/pages.parquet").collect()}
    rows = url_verdicts(spark, f"{data_dir}/{folder}").collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain_verdict(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_names_are_split_into_likely_words():
    split = WordSplitter({"free": 50, "casino": 20, "cas": 1, "news": 40, "daily": 30}).split
    assert split("freecasino") == ["free", "casino"] and split("dailynews") == ["daily", "news"]
    assert split("qqq") == ["qqq"] and split("") == []


def test_rare_page_words_inside_hosts_are_known(spark):
    letters = "abcdefghij"
    common = " ".join("q" + "".join(letters[int(d)] for d in str(n)) for n in range(60_000))
    pages = spark.createDataFrame([(f"<b>{common}</b> {common} zebra farm",), (None,)], "html string")
    hosts = spark.createDataFrame([("zebrafarm.my-farm24.org",), ("",)], "host string")
    words = page_words(pages, "html")
    assert words.where("word = ''").first().n == 120_002
    split = {r.host: r.host_words for r in split_hosts(hosts, words).collect()}
    assert split == {"zebrafarm.my-farm24.org": "zebra farm.my farm 0.org", "": ""}


def test_frequent_and_rare_hosts_keep_all_their_addresses(spark):
    addresses = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 'hot', concat('h', id)) as host")
    hosts = addresses.groupBy("host").agg(F.count("*").alias("addresses")).withColumn("host_words", F.upper("host"))
    joined = with_host_words(addresses, hosts).collect()
    assert sorted(r.id for r in joined) == list(range(3000)) and all(r.host_words == r.host.upper() for r in joined)


def test_model_blocks_hosts_made_of_words_seen_in_blocked_ones(spark):
    text = "casino poker garden flowers shop online"
    names = {"bad": ["casinoonline", "pokercasino", "pokershop"], "good": ["gardenshop", "flowersonline", "gardenflowers"]}
    rows = [(i, f"http://{n}.{k}/x/{i}", text) for i in range(20) for k, ns in names.items() for n in ns]
    rows += [(100, "http://casinopoker.org/", text), (101, "http://flowersgarden.org/", text), (102, None, None), (103, "nothing", "")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, host int")
    judged = judge_urls(pages, [("block", "bad/"), ("allow", "good/")]).where("page_id >= 100").collect()
    assert {r.page_id: r.verdict for r in judged} == {100: "block", 101: "allow", 102: "allow", 103: "allow"}
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_unknown_names_stay_whole_and_long_words_are_found():
    long = "donaudampfschifffahrtsgesellschaft"
    splitter = WordSplitter({"cat": 5, "dog": 5, long: 1})
    assert splitter.split("zzzzzzzzzz" * 3) == ["zzzzzzzzzz" * 3]
    assert splitter.split("catdog" + long) == ["cat", "dog", long]
    assert splitter.split("catzzzzzzzzzzzzzz") == ["cat", "zzzzzzzzzzzzzz"]


def test_parts_of_a_long_text_cut_no_word(monkeypatch):
    text = "ein kleiner satz\nund noch\u3000einer  " * 50 + "x" * 40
    whole = [a.tolist() for a in language_module.text_counts(text)]
    monkeypatch.setattr(language_module, "PART", 7)
    assert len(list(language_module.stretches(text))) > 50
    assert [a.tolist() for a in language_module.text_counts(text)] == whole
