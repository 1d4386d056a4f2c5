"""Each corpus operator against a plain version or known answers, on small invented tables."""

from __future__ import annotations

import math
import random
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mvtariff.llm import decontamination, language, licences, likelihood, line_templates, main_text, mixing, near_duplicates, quality, secrets
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def table(spark, texts, langs=None, sources=None):
    rows = [(i, t, (langs or {}).get(i, "en"), (sources or {}).get(i, "a"), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Missing, empty, blank, short, repeated, accented and very long texts."""
    long = " ".join(prose(1, 30_000))
    return [None, "", " \n\t ", "x", "x", "Ünï çödé   wörd", long, long + " end", "a b c d e f g h i j k l\n" * 40, "!!! ### $$$"]


OPERATORS = {
    "lines": lambda d: line_templates.without_recurring_lines(d, "n_dropped"),
    "language": language.language_report,
    "licences": licences.licence_report,
    "mixing": mixing.mixed,
    "likelihood": likelihood.likelihood_report,
    "decontamination": lambda d: decontamination.contamination(d, d.select(F.col("doc_id").alias("item_id"), "text").where("doc_id = 3")),
    "near duplicates": near_duplicates.near_duplicates,
    "quality": quality.quality_report,
    "secrets": secrets.secret_report,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_empty_result(spark, name):
    assert OPERATORS[name](table(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_clashing_columns(spark, name):
    documents = table(spark, odd_texts())
    documents = documents.union(documents.where("doc_id in (1, 6)")).union(spark.createDataFrame([(None, "no id", None, None, None)], SCHEMA))
    for clash in ("row", "word", "label", "template", "found", "kept", "component_id", "n_words", "mix_pass", "score", "repeats", "host", "a", "b"):
        documents = documents.withColumn(clash, F.lit(1))
    found = [row.doc_id for row in OPERATORS[name](documents).select("doc_id").collect()]
    expected = [row.doc_id for row in documents.select("doc_id").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) or name == "mixing" and set(found) == set(expected)


def test_near_duplicates_match_all_pairs(spark):
    texts, draw = [], random.Random(5)
    for group in range(6):
        base = prose(group, 80)
        for _ in range(8):
            words = base.copy()
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = draw.choice(prose(draw.randrange(99), 3))
            texts.append(" ".join(words))
    texts += [None, "", "one two", "One  two", "one two three"]
    expected = brute.components(dict(enumerate(texts)))
    rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in rows} == {
        i: (expected[i], len(brute.shingles(t)), expected[i] == i) for i, t in enumerate(texts)
    }


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    base = prose(3, 60)
    texts = [" ".join(base[: 60 - i] + prose(100 + i, i)) for i in range(0, 24, 2)]
    expected = brute.components(dict(enumerate(texts)))
    rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_one_row_stays_of_each_group_without_unique_ids(spark):
    one, other, third = (" ".join(prose(i, 40)) for i in range(3))
    rows = [(1, one), (1, one), (1, other), (None, third), (None, third), (None, other), (2, one)]
    documents = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in rows], SCHEMA)
    assert sorted(r.text for r in corpus_pipeline.one_of_each(spark, documents, "").collect()) == sorted([one, other, third])


def test_components_of_a_long_path(spark):
    from mvtariff.llm.components import connected_components

    order = list(range(40))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**{i: 0 for i in range(1, 40)}, 101: 100}


def test_benchmark_passages_match_plain_search(spark, monkeypatch):
    items = {"1": " ".join(prose(1, 25)), "2": " ".join(prose(2, 12)), "3": "tiny item", "4": "!!", "5": None}
    texts = [
        "Lead, " + items["1"].upper() + " tail", " ".join(prose(1, 25)[3:14]), " ".join(prose(1, 25)[:9]), "a TINY, item tiny item",
        items["2"].replace(" ", " - ") + " " + items["1"], None, "", "clean words only",
    ]
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for size in (decontamination.PASS_BYTES, 100):
        monkeypatch.setattr(decontamination, "PASS_BYTES", size)
        for row in decontamination.contamination(table(spark, texts), benchmark).collect():
            hit, found = brute.benchmark_hits(texts[row.doc_id], items)
            assert (row.n_hit, row["items"], row.contaminated) == (len(hit), sorted(found), bool(hit))


def test_recurring_templates_go_but_copies_and_the_first_stay(spark):
    texts = ["\n".join([" ".join(prose(i, 30)), f"Posted on {i} May by user{i}", " ".join(prose(50 + i, 30))]) for i in range(12)]
    copy = "\n".join(" ".join(prose(200 + i, 20)) for i in range(3))
    rows = line_templates.without_recurring_lines(table(spark, texts + [copy] * 12), "gone").collect()
    found = {r.doc_id: (r.text, r.gone) for r in rows}
    assert found[0] == (texts[0], 0)
    assert all(found[i] == ("\n".join(texts[i].split("\n")[::2]), 1) for i in range(1, 12))
    assert all(found[i] == (copy, 0) for i in range(12, 24))


def test_all_lines_of_a_recurring_block_go(spark):
    block = [" ".join(prose(900 + i, 6)) for i in range(4)]
    own = ["\n".join(" ".join(prose(10 * i + k, 12)) for k in range(3)) for i in range(12)]
    rows = line_templates.without_recurring_lines(table(spark, ["\n".join([text, *block]) for text in own]), "gone").collect()
    assert {r.doc_id: r.text for r in rows if r.doc_id} == {i: own[i] for i in range(1, 12)}


def test_names_are_fields_wherever_they_stand_and_short_sentences_stay_apart(spark):
    names = "Ann Bob Cleo Dan Eve Finn Gus Hal Ida Jon".split()
    sentences = [f"{a} {b}" for a, b in zip(("We saw the", "They like a", "You sold my", "I want one", "She has the") * 2, names)]
    forms = ["Posted by {} in News", "{} wrote this in our forum", "Send {} a message about this page or read all the others", "{} liked it"]
    own = ["\n".join([" ".join(prose(600 + i, 20)), sentences[i]]) for i in range(10)]
    texts = ["\n".join([own[i], *(form.format(name) for form in forms)]) for i, name in enumerate(names)]
    rows = line_templates.without_recurring_lines(table(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], **{i: f"{own[i]}\n{names[i]} liked it" for i in range(1, 10)}}


def test_long_passages_recur_from_two_documents_on_and_short_lines_do_not(spark):
    passage, short = " ".join(prose(800, 50)), " ".join(prose(801, 3))
    own = [" ".join(prose(810 + i, 60)) for i in range(3)]
    figures = [" ".join(str(100 * i + k) for k in range(12)) for i in range(3)]
    texts = ["\n".join([own[i], passage, short, figures[i]]) for i in range(3)]
    rows = line_templates.without_recurring_lines(table(spark, texts), "gone").collect()
    kept = ["\n".join([own[i], short, figures[i]]) for i in range(3)]
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], 1: kept[1], 2: kept[2]}


def test_languages_of_held_out_texts(spark):
    vocabulary = {
        "en": "the and with that from which have this would their people about", "de": "der und nicht sich auch werden eine haben wurde sein durch über",
        "fr": "les des est dans pour qui avec sont cette mais nous être", "es": "los las del que para una con por más como pero está",
    }
    draw, texts, langs = random.Random(9), [], {}
    for i in range(240):
        langs[i] = draw.choice(list(vocabulary))
        texts.append(" ".join(draw.choices(vocabulary[langs[i]].split(), k=12)))
    rows = language.language_report(table(spark, texts + ["123 !!", None], langs)).collect()
    held_out = [r for r in rows if r.held_out and r.doc_id < 240]
    assert len(held_out) > 30 and sum(r.lang_pred == langs[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    assert {(r.lang_pred, r.score) for r in rows if r.doc_id >= 240} == {("und", 0.0)}


def test_texts_in_no_known_language_go(spark):
    vocabulary = {
        "en": "the and with that from which have this would their people about", "de": "der und nicht sich auch werden eine haben wurde sein durch über",
        "fr": "les des est dans pour qui avec sont cette mais nous être", "es": "los las del que para una con por más como pero está",
    }
    draw, texts, langs = random.Random(9), [], {}
    for i in range(240):
        langs[i] = draw.choice(list(vocabulary))
        texts.append(" ".join(draw.choices(vocabulary[langs[i]].split(), k=40)))
    # Made up for this test: random letters, Finnish, Russian, and short clean texts.
    others = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz   ", k=200)), "tämä on suomenkielinen lause jota ei pitäisi hyväksyä koska kieli on toinen", "это предложение написано на другом языке"]
    short = ["people have this", "werden nicht sein", "avec nous", "para una"]
    documents = table(spark, texts + others + short, langs | {i: None for i in range(240, 247)})
    documents = documents.withColumn("lang", F.when(F.col("doc_id") < 240, F.col("lang")))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, documents, "").collect()} == set(range(247)) - {240, 241, 242}


def test_mixture_reaches_its_weights_and_loses_nothing(spark):
    sizes = {"big": 900, "middle": 300, "small": 30}
    sources = dict(enumerate(s for s, n in sizes.items() for _ in range(n)))
    documents = table(spark, ["w " * 10] * len(sources), sources=sources)
    rows = mixing.mixed(documents, max_repeats=3).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids"), F.max("mix_position").alias("last")).collect()
    found = {r.source: r for r in rows}
    assert {s: r.ids for s, r in found.items()} == sizes and all(0.9 < r["last"] <= 1 for r in rows)
    assert found["big"].n == 900 and abs(found["small"].n - 90) <= 1
    assert abs(found["middle"].n / 300 - 3 ** (math.log(3) / math.log(30))) < 0.01


def test_likelihood_is_a_distribution_and_learns(spark):
    import numpy as np

    from mvtariff.llm.context_tree import DEPTH, ContextTree, sequences

    keys, counts = np.unique(sequences([b"abracadabra " * 30])[0], return_counts=True)
    tree = ContextTree.fit(keys, counts)
    for context in (b"cadab", b"zzzzz"):
        following = np.array([int.from_bytes(context[-DEPTH:] + bytes([i]), "big") for i in range(256)], np.uint64)
        assert abs((10 ** tree.log10(following)).sum() - 1) < 1e-9
    rows = likelihood.likelihood_report(table(spark, ["abracadabra " * 30] * 20 + ["qjxkvz wpqmfy " * 26])).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert scores[3] > scores[20] / 5


def test_rare_sequences_count_in_full(spark, monkeypatch):
    import numpy as np

    from mvtariff.llm.context_tree import ContextTree, sequences

    texts = [" ".join(prose(i, 60)) for i in range(12)] + ["ünseen wörds", ""]
    keys, counts = np.unique(sequences([t.encode() for t in texts[:9]])[0], return_counts=True)
    tree = ContextTree.fit(keys, counts)
    expected = {i: tree.log10(sequences([t.encode()])[0]).sum() for i, t in enumerate(texts)}
    monkeypatch.setattr(likelihood, "PART_SEQUENCES", 500)
    for held in (likelihood.FREQUENT_SEQUENCES, 100):
        monkeypatch.setattr(likelihood, "FREQUENT_SEQUENCES", held)
        rows = likelihood.likelihoods(table(spark, texts), F.col("doc_id") < 9).collect()
        assert {r.doc_id: r.score for r in rows} == pytest.approx(expected, rel=1e-5)


def test_quality_measures_and_host_verdicts(spark):
    texts = ["a b c a b c a b", "x y z", "one\none\n\n\ntwo # $", None, " ".join(prose(4, 90)), " ".join(prose(5, 9) * 9)]
    for row in quality.quality_report(table(spark, texts)).collect():
        assert row.n_repeat_words == brute.repeated_words(texts[row.doc_id])
    good, bad = [" ".join(prose(i, 80)) for i in range(60)], ["too short"] * 40
    sources = {i: "fine" if i < 50 else "poor" for i in range(100)}
    kept = {r.doc_id for r in quality.quality_report(table(spark, good + bad, sources=sources)).where("kept").collect()}
    assert kept == set(range(50))


def test_licence_places_and_passages(spark):
    texts = ["Under the MIT License, not the mit-license", "GNU General Public License", " ".join(licences.PASSAGES[4][1].split()).title(), "mit no license", None]
    rows = {r.doc_id: r for r in licences.licence_report(table(spark, texts)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (2, 2, 6, "mit")
    assert (rows[1].n_base, rows[1].first_word, rows[1].base_labels) == (1, 1, "gpl")
    assert (rows[2].n_base, rows[2].labels, rows[2].score) == (0, "bsd", 1.0)
    assert (rows[3].n_base, rows[3].labels, rows[4].n_words) == (0, "", 0)


def test_secret_places(spark):
    # Made-up credentials, for this test only.
    draw = random.Random(1)
    token = "".join(draw.choices(string.ascii_letters + string.digits, k=48))
    texts = [
        'é PASSWORD = "hunter2hunter" end', "token: abc", "AKIA" + "Q7" * 8, "x " + "0123456789abcdef" * 2, f"use {token} now",
        "see https://example.org/zzzzzzzzzzzzzzzzzzzzzzzz1zzzzzzzzzzzzzzzz", None,
    ]
    rows = {r.doc_id: r.spans for r in secrets.secret_report(table(spark, texts)).collect()}
    assert rows == {0: "assign:2:27", 1: "", 2: "access:0:20", 3: "hex:2:34", 4: "random:4:52", 5: "", 6: ""}


def test_keys_within_paths(spark):
    # Made-up keys, for this test only.
    draw = random.Random(4)
    token = "".join(draw.choices(string.ascii_letters + string.digits, k=48))
    sliced = "/".join(token[i : i + 12] for i in range(0, 48, 12))
    texts = [f"é services/my-app/{token} end", f"my-app-{sliced}", "services/my-app/some-long-name-of-a-page-1/and-more"]
    rows = {r.doc_id: r.spans for r in secrets.secret_report(table(spark, texts)).collect()}
    assert (rows[0], rows[1]) == ("random:18:66", "random:7:58")


def test_main_text_without_the_rest_of_the_page(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><div id=main><h1>Title &amp; more</h1><p>First <b>bold</b>
    text that is rather long.<p>Second&nbsp;one, also <a href=y>linked</a>.<ul><li>item 1<li>item 2</ul></div>
    <div class="comments"><p>Nice post, thanks a lot for this!</p></div><form>Search</form><footer>&copy; us</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "plain"), (4, "u", "<div>" * 3000 + "deep")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extracted(rows).collect()}
    assert found == {1: "Title & more\nFirst bold text that is rather long.\nSecond one, also linked.\nitem 1\nitem 2", 2: "", 3: "plain", 4: "deep"}


@pytest.mark.parametrize("wrapper", ["form id=aspnetForm", 'div class="elementor-widget-container"', 'div class="content has-sidebar"', "div class=widget"])
def test_main_text_inside_a_form_or_named_wrapper(wrapper):
    body = " ".join(prose(7, 60))
    comments = "".join(f"<p>{' '.join(prose(70 + i, 30))}</p>" for i in range(9))
    page = f"<body><div class=menu><a href=x>Home</a></div><{wrapper}><div><p>{body}</p><p>{body}</p></div></{wrapper.split()[0]}><div class=ad>Buy</div>"
    assert main_text.main_text(page) == f"{body}\n{body}"
    assert main_text.main_text(f"<article><p>{body}</p></article><div class=comments>{comments}</div>") == body
    assert main_text.main_text(f"<div class=ad>{body}</div><article><p>Short.</p></article>") == "Short."
    assert main_text.main_text(f"<{wrapper}><article><p>{body}</p></article></{wrapper.split()[0]}><div class=comments>{comments}</div>") == body


def test_pipeline_stages(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.columns[: len(columns)] == columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert docs.count() > 100
