"""Language identification, source mixing, licence scans and the pipeline."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from assayframe.llm.langid import UNKNOWN, in_fold, learn_prototypes, predict_language
from assayframe.llm.licenses import NOTICES, TEXTS, scan_licenses
from assayframe.llm.mixing import mix_sources, mixed_documents
from tests.llm.tables import documents

ENGLISH = "the weather was fine and they went with their friends through the old town to the river where water was cold".split()
GERMAN = "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt zum fluss wo das wasser kalt war".split()


def sentences(words: list[str], count: int) -> list[str]:
    rng = random.Random(len(words))
    return [" ".join(rng.choices(words, k=12)) for _ in range(count)]


def test_languages_of_held_out_texts(spark):
    rows = [(n, t, lang) for n, (t, lang) in enumerate(
        [(t, "en") for t in sentences(ENGLISH, 60)] + [(t, "de") for t in sentences(GERMAN, 60)])]
    docs = documents(spark, rows)
    held_out = in_fold(F.col("doc_id"), 5, 0)
    prototypes = learn_prototypes(docs.filter(~held_out))
    found = predict_language(docs.filter(held_out), prototypes).collect()
    assert found and all(r["lang_pred"] == r["lang"] and 0 < r["score"] <= 1 for r in found)
    odd = documents(spark, [(1, None), (2, ""), (3, "123 $%"), (4, "the " * 100_000), (4, "the " * 100_000)])
    assert [r["lang_pred"] for r in predict_language(odd, prototypes).collect()] == [UNKNOWN] * 3 + ["en"] * 2
    adlam = documents(spark, [(1, "\U0001E900\U0001E901\U0001E902 \U0001E903\U0001E904", "ff")])
    assert predict_language(adlam, learn_prototypes(adlam)).first()["lang_pred"] == "ff"
    assert predict_language(adlam, prototypes).first()["lang_pred"] != UNKNOWN
    assert {r["lang_pred"] for r in predict_language(docs, learn_prototypes(odd)).collect()} == {UNKNOWN}
    assert predict_language(documents(spark, []), prototypes).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    sources = ["a", "b", "c", "d", None]
    rows = [(n, "w " * rng.randint(0, 9), None, sources[min(4, n % 9)]) for n in range(3000)] + [(3000, None, None, "a")]
    docs = documents(spark, rows)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and mix_sources(docs).exceptAll(mix_sources(docs)).isEmpty()
    total = sum(r["size"] for r in found)
    by_source = {r["source"]: r for r in found}
    assert abs(sum(r["target"] for r in by_source.values()) - 1.5 * total) < 1e-6
    for source, r in by_source.items():
        own = [x for x in found if x["source"] == source]
        assert r["source_size"] == sum(x["size"] for x in own)
        assert r["target"] <= 2 * r["source_size"]
        assert abs(sum(x["size"] * x["copies"] for x in own) - r["target"]) <= 18
        assert all(x["copies"] <= 2 and (x["size"] or not x["copies"]) for x in own)
    # no source below its cap has a lower rate per weight than another
    rates = {s: by_source[s]["target"] / w for s, w in zip(sources, (5, 2, 1, 5, 2), strict=True)
             if by_source[s]["target"] < 2 * by_source[s]["source_size"] - 1e-6}
    assert max(rates.values()) - min(rates.values()) < 1e-6
    written = mixed_documents(docs)
    assert written.columns == docs.columns and written.count() == sum(r["copies"] for r in found)
    assert mix_sources(documents(spark, [])).count() == 0


def test_license_notices(spark):
    rows = [(n, f"Some words.\n{text.upper()}\nMore words.") for n, text in enumerate(NOTICES.values())]
    more = [None, "", "license", "Released under the MIT\nLicense.", "The licence of the driver was under review.",
            "word " * 50_000, "Released under the MIT License. " * 3]
    found = scan_licenses(documents(spark, rows + [(100 + n, t) for n, t in enumerate(more)])).collect()
    assert [r["license"] for r in found[:len(NOTICES)]] == list(NOTICES)
    assert all(r["dice"] == 1 and r["license_lines"] == 1 for r in found[:len(NOTICES)])
    assert [r["licenses"] for r in found[:len(NOTICES)]] == [[name] for name in NOTICES]
    assert [r["license"] for r in found[len(NOTICES):]] == [None] * 3 + ["MIT"] + [None] * 2 + ["MIT"]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_licenses_within_running_text(spark):
    # made up for the test: notices inside paragraphs, across line ends and side by side
    rows = [("Copyright 2019 The Authors. Licensed under the Apache License, Version 2.0. All rights reserved.", ["Apache-2.0"]),
            ("The tool is small. It is released under the MIT License. Have fun with it.", ["MIT"]),
            ("This work is licensed under the GNU General Public\nLicense, version 3.", ["GPL-3.0"]),
            ("This work is hereby fully licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
            (f"{NOTICES['GPL-2.0']} {NOTICES['GPL-3.0']}", ["GPL-2.0", "GPL-3.0"]),
            ("The general public may use the software under the following conditions.", [])]
    rows += [("Some words.\n# " + text.replace("\n", "\n# ") + "\nMore words.", [name]) for name, text in TEXTS]
    found = scan_licenses(documents(spark, [(n, text) for n, (text, _) in enumerate(rows)])).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == [names for _, names in rows]
    assert [r["license_lines"] for r in found] == [len(names) for _, names in rows]


def test_pipeline_stages(spark, tmp_path):
    rows = [(n, t, "en", f"s{n % 3}") for n, t in enumerate(sentences(ENGLISH, 40))]
    rows += [(100, rows[0][1], "en", "s0"), (101, None, None, None), (102, "!!! 11", "en", "s1"), (103, "", "en", "s1")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        assert after.columns == docs.columns
        docs = after
        left.append({r["doc_id"] for r in docs.collect()})
    assert left[0] == {*range(40), 100} and left[1] == {*range(40)} and left[2] <= left[1]
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.collect()} == left[2]


def test_pipeline_drops_foreign_texts(spark):
    rows = [(n, t, lang) for n, (t, lang) in enumerate(
        [(t, "en") for t in sentences(ENGLISH, 60)] + [(t, "de") for t in sentences(GERMAN, 60)])]
    rng = random.Random(3)
    foreign = ["Wczoraj wieczorem poszliśmy z przyjaciółmi nad rzekę, żeby popływać i porozmawiać o planach na lato.",
               "Вчера вечером мы пошли с друзьями к реке, чтобы поплавать и поговорить о планах на лето.",
               " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(20)),
               "Вчера вечером", "qwrtz xkcd vbnm", "שלום עולם"]
    short = ["the river", "Wasser", "They went to the old town.", "Das Wetter war schön."]
    docs = documents(spark, rows + [(1000 + n, t) for n, t in enumerate(short)] + [(2000 + n, t) for n, t in enumerate(foreign)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(120), *range(1000, 1004)]


def test_pipeline_of_an_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_mix_with_sources_without_words_and_shared_ids(spark):
    rows = [(n, "w " * 5, None, "a") for n in range(20)] + [(50 + n, t, None, "empty") for n, t in enumerate(["", None, " "])]
    rows += [(7, f"twin {n}", None, "b") for n in range(3)] + [(None, f"nameless {n}", None, "b") for n in range(3)]
    docs = documents(spark, rows)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    assert {(r["target"], r["copies"]) for r in found if r["source"] == "empty"} == {(0.0, 0)}
    assert sum(r["copies"] * r["size"] for r in found) > 1.4 * sum(r["size"] for r in found)
    texts = [r["text"] for r in mixed_documents(docs).collect()]
    assert len(texts) == sum(r["copies"] for r in found)
    for text in [f"twin {n}" for n in range(3)] + [f"nameless {n}" for n in range(3)]:
        assert texts.count(text) == 2  # source b is small and taken twice
    assert mix_sources(documents(spark, [(1, "", None, "a")])).first()["copies"] == 0


def test_passages_next_to_a_better_one_are_kept(spark):
    # made up for the test: the second notice overlaps the first and the third, which do not overlap
    notices = [("C", "one two three four five six"), ("B", "five six seven eight nine ten"), ("A", "nine ten eleven twelve")]
    docs = documents(spark, [(1, "one two three four five six seven eight nine ten eleven twelve")]).withColumnRenamed("_row", "_passages0")
    found = scan_licenses(docs, notices)
    assert found.columns[:len(docs.columns)] == docs.columns
    assert found.first()["licenses"] == ["A", "C"] and found.first()["license_lines"] == 2
