"""Corpus operators against brute force on small, partly odd rows."""

import base64
import hashlib
import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (decontamination, labels, licenses, mixing, quality_model, quality_rules, shingle_join,
                            token_store, toxicity, urls, warc)
from ledgerflow.session import work_path

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.integers(0, 500, n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120).split()
    near = base[:]
    near[60] = "changed"
    return [(1, " ".join(base), "en", "b", 1), (2, " ".join(base), "en", "b", 1), (3, " ".join(near).upper(), "en", None, 1),
            (4, None, None, None, None), (5, "", "en", "a", 0), (6, "one two", "en", "a", 7), (7, "One  two\n", "en", "c", 8),
            (8, "x#\ty$ z\n\nx#\ty$ z\nx#\ty$ z", "en", "é", 3), (9, prose(2, 9000), "en", "a", 9), (10, " \n\t ", "en", "a", 4)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_counts(documents, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    for r in quality_rules.document_quality(documents).collect():
        words, lines = SPACED.findall(texts[r.doc_id]), [x for x in texts[r.doc_id].split("\n") if SPACED.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 50 or 2 * repeated > len(words))


def test_permutation_is_a_bijection(spark):
    for n in (1, 2, 37, 64):
        places = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(9)).alias("p"))
        assert sorted(r.p for r in places.collect()) == list(range(n))


def test_mix_meets_targets(spark):
    documents = spark.createDataFrame([(i, prose(i, 400), "en", f"s{i % 4}" if i % 5 else None, 1) for i in range(60)], SCHEMA)
    source = {r.doc_id: r.source for r in documents.collect()}
    taken, first = Counter(), mixing.words_taken(documents).collect()
    for r in first:
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size
    assert sum({source[r.doc_id]: r.target for r in first}.values()) == pytest.approx(60 * 400)
    for r in first:
        assert taken[source[r.doc_id]] == pytest.approx(r.target, rel=0.03)
    assert sorted(first) == sorted(mixing.words_taken(documents.repartition(5)).collect())


def test_mixed_text_comes_from_its_document(documents, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    mixed = mixing.mixed_documents(documents, block_words=50)
    assert mixed.columns == documents.columns
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in mixed.collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.words_taken(none).count() == 0
    assert shingle_join.similar_groups(none).count() == 0
    assert quality_rules.document_quality(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert decontamination.leaked_documents(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_leaks_tolerate_replaced_words(spark):
    item = prose(7, 40).split()
    changed = item[:]
    changed[12], changed[27] = "other", "words"
    around = prose(8, 200)
    documents = spark.createDataFrame([(1, f"{around} {' '.join(item)}. {around}"), (2, f"{around}, {' '.join(changed).upper()}"),
                                       (3, around), (4, None), (5, " ".join(item[:9]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short")], "item_id long, text string")
    found = {r.doc_id: r.longest_overlap for r in decontamination.leaked_documents(documents, benchmark).collect()}
    assert found == {1: 40, 2: 38}
    assert {r.doc_id for r in decontamination.without_leaks(documents, benchmark).collect()} == {3, 4, 5}


def test_every_accepted_overlap_is_found(spark):
    item, around, texts = prose(11, 20).split(), prose(12, 8).split(), []
    for gap in range(6, 13):
        for first in range(gap):
            texts += [around[:before] + ["new" if i % gap == first else w for i, w in enumerate(item)] for before in range(4)]
    for one, other in itertools.combinations(range(13), 2):
        texts.append(["new" if i in (one, other) else w for i, w in enumerate(item[:13])])
    documents = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.leaked_documents(documents, benchmark).collect()} == set(range(len(texts)))


@pytest.mark.parametrize("percent", [80, 90])
def test_barely_similar_sets_share_a_group(percent):
    rng, known = np.random.default_rng(percent), shingle_join.Groupings(percent)
    for common in (9, 40, 250, 3000):
        differ = common * (100 - percent) // percent
        shingles = rng.integers(0, 2 ** 64, common + differ, dtype=np.uint64)
        one, other = np.sort(shingles[:common + differ // 2]), np.sort(np.delete(shingles, range(common, common + differ // 2)))
        assert len(np.intersect1d(shingle_join.signatures(one, known), shingle_join.signatures(other, known)))


@pytest.mark.parametrize("parts", [1024, 2])
def test_similar_groups(documents, monkeypatch, parts):
    monkeypatch.setattr(shingle_join, "TASK_CLASSES", parts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(documents, 3, 90).collect()}
    assert {k: v[1] for k, v in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10}
    assert (found[4][0], found[6][0], found[1][0]) == (0, 1, 118)
    kept = shingle_join.without_near_copies(documents, 3, 90)
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 8, 9, 10} and kept.columns == documents.columns


def test_finished_links_are_not_searched_again(documents, monkeypatch):
    searched = []
    monkeypatch.setattr(shingle_join, "connected_components",
                        lambda edges, real=shingle_join.connected_components: searched.append(edges) or real(edges))
    assert shingle_join.similar_groups(documents, 3, 90).where("component_id = 1").count() == 3
    assert len(searched) == 1


def test_repeated_ids_are_kept_once(spark):
    rows = [(1, prose(31, 40)), (1, prose(32, 40)), (2, prose(32, 40)), (3, prose(33, 40)), (None, prose(34, 40)), (None, "one two")]
    kept = shingle_join.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None", "None"]


def test_pages_of_one_template_are_compared_in_bounded_tasks(spark, monkeypatch):
    rng, template, texts, largest = np.random.default_rng(5), prose(21, 300).split(), [], []
    for k in range(400):
        own = template[:] if k % 20 else texts[-1][:] if texts else template[:]
        for at in rng.integers(0, 300, 7 if k % 20 else 1):
            own[at] = f"own{k}x{at}"
        texts.append(own)
    sets = [{tuple(x[i:i + 3]) for i in range(298)} for x in texts]
    expected = list(range(400))
    for one, other in itertools.combinations(range(400), 2):
        if 10 * len(sets[one] & sets[other]) >= 9 * len(sets[one] | sets[other]):
            expected = [expected[one] if x == expected[other] else x for x in expected]

    def measured(members, *rest, linked=shingle_join._linked):
        largest.append(members.groupBy("task").count().agg(F.max("count")).first()[0])
        return linked(members, *rest)

    monkeypatch.setattr(shingle_join, "TASK_CLASSES", 64)
    monkeypatch.setattr(shingle_join, "_linked", measured)
    documents = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.similar_groups(documents, 3, 90).collect()}
    assert [found[k] for k in range(400)] == expected and 300 < len(set(expected)) < 400
    assert len(largest) == 2 and max(largest) < 2 * 64


def test_license_expressions():
    assert licenses.evaluate("MIT OR GPL-3.0-only") == ({"mit", "gpl"}, True)
    assert licenses.evaluate("(MIT or GPL-2.0) and Apache-2.0 with Some-exception") == ({"mit", "gpl", "apache"}, True)
    assert licenses.evaluate("MIT and GPL-2.0") == ({"mit", "gpl"}, False)
    assert [licenses.evaluate(x) for x in ("", "MIT or", "(MIT", "MIT Apache-2.0", ")")] == [None] * 5


@pytest.mark.parametrize("text, labels, permissive", [
    ("ISC Copyright 2020 by its authors", "isc", True), ("MIT. See the file", "mit", True), ("(MIT OR GPL-2.0) */ int x", "gpl,mit", True),
    ("GPL-2.0 SPDX-License-Identifier: Zlib", "gpl,zlib", False), ("MIT OR", "mit", True), ("(MIT", "", None)])
def test_license_expression_ends_where_text_goes_on(text, labels, permissive):
    found = licenses.scan(f"SPDX-License-Identifier: {text}", licenses.phrases())
    assert (found[5], found[7]) == (labels, permissive)


def test_license_places(spark):
    text = "The MIT-License, or:\nthe Apache License\nSPDX-License-Identifier: BSD-3-Clause OR MIT\nmit license"
    documents = spark.createDataFrame([(1, text), (2, None), (2, "permit license")], "doc_id long, text string")
    one, *others = licenses.scan_licenses(documents).collect()
    assert (one.n_words, one.n_base, one.first_word, one.last_word, one.base_labels, one.labels) == (
        17, 3, 1, 15, "apache,mit", "apache,bsd,mit")
    assert [(r.n_words, r.n_base, r.first_word, r.labels) for r in others] == [(0, 0, None, ""), (2, 0, None, "")]


def test_url_rules(spark):
    pages = spark.createDataFrame([(1, "https://A.Example.net/en/x?q#f", "h"), (2, "http://b.net", "h"), (3, "http://b.net/en/", "h"),
                                   (4, None, "h"), (5, "no scheme", "h"), (3, "http://b.net/en/", "h"), (6, "x://notnet/a", "h")],
                                  "page_id long, url string, host string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, action string")
    found = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in urls.judge_urls(pages, rules).collect())
    assert found == [(1, "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "b.net", "", "", "allow"),
                     (3, "b.net", "/en/", "net/", "block"), (3, "b.net", "/en/", "net/", "block"), (4, "", "", "", "allow"),
                     (5, "", "", "", "allow"), (6, "notnet", "/a", "", "allow")]


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT", 300)
    monkeypatch.setattr(warc, "CHUNK", 70)
    pages = {1: None, 2: "", 3: "é" * 500, 4: "WARC/1.1\r\nWARC/1.1\r\n\r\n0\r\n\r\n", 5: "é" * 500, 6: "ends\r\n\r\n"}
    path = work_path(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(list(pages.items()), "page_id long, html string"), path)
    found = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    assert found.keys() == pages.keys()
    for page, html in pages.items():
        payload, r = (html or "").encode(), found[page]
        first = min(k for k, v in pages.items() if (v or "") == (html or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if page == first else ("revisit", first))
        assert r.payload is None if page != first else bytes(r.payload) == payload


def test_archive_of_repeated_pages(spark, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT", 300)
    path, long, other = work_path(spark, "archive-test"), "long page " * 90, "another version " * 60
    pages = [(1, long), (1, long), (1, other), (2, long), (2, long), (3, "short"), (3, "short")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, html string"), path)
    found = sorted((r.page_id, r.payload_bytes, r.refers_to or 0, bytes(r.payload or b"").decode()) for r in warc.read_pages(spark, path).collect())
    assert found == [(1, 900, 0, long), (1, 960, 0, other), (2, 900, 1, ""), (3, 5, 0, "short")]
    records = [r.record_id for r in warc.read_records(spark, path).collect()]
    assert len(set(records)) == len(records) == 4


def test_payloads_are_shuffled_once(spark, capsys):
    pages = spark.range(50).selectExpr("id page_id", "'http://a.example' url", "repeat('page', int(id % 7)) html")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        warc.with_responses(pages).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sum("payload#" in columns for columns in moved) == 1 < len(moved)


def test_codes_give_each_token():
    ids = np.array([0, 255, 256, 65535, 65536, 2 ** 32 - 1] * 400, np.uint32)
    levels = token_store.pack(ids)
    assert (token_store.unpack(levels) == ids).all()
    assert [token_store.token_at(levels, k) for k in range(len(ids))] == ids.tolist()


def test_token_store(spark, documents, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path, start = work_path(spark, "token-test"), 0
    token_store.write_tokens(documents, path)
    found = {r.doc_id: r for r in token_store.read_documents(spark, path).collect()}
    for doc, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(found[doc])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_ids_by_words_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    # Made up for the test: letters that are composed, expanded or taken apart, and the tokenizer's own marks.
    texts = ["İ. İİ! aİb, The the THE.", "H\u0331a. h\u0331a e\u0301t\u00e9. \u00c9t\u00e9!", "\u1112\u1161\u11ab \u0958. a\u0374b", None, "", " \n ",
             "ΣΑΣ. Жук, ß. it's IT'S, 12.5% a\tb", "word<|endoftext|>. <|endoftext|> a|", "... , .a a."] * 2
    whole = Tokenizer.from_str(content)
    assert token_store.by_words(content)
    found = [ids.tolist() for ids in token_store.WordIds(content).of(pd.Series(texts))]
    assert found == [[*whole.encode(text or "", add_special_tokens=False).ids, token_store.END_ID] for text in texts]


def test_token_store_with_a_tokenizer_that_heeds_case(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"?": 0, "Word": 5, "word": 6, "Word.": 7}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    path = work_path(spark, "token-test")
    token_store.write_tokens(spark.createDataFrame([(1, "Word word\nWord."), (2, None)], "doc_id long, text string"), path,
                             str(tmp_path / "words.json"))
    found = [tuple(r)[1:] for r in token_store.read_documents(spark, path).orderBy("doc_id").collect()]
    assert found == [(0, 4, zlib.crc32(np.array([5, 6, 7, 1], "<u4").tobytes())), (4, 1, zlib.crc32(np.array([1], "<u4").tobytes()))]


@pytest.mark.parametrize("job, label", [(toxicity.toxic_documents, "toxic"), (quality_model.good_documents, "quality")])
def test_held_out_labels(spark, data_dir, job, label):
    documents, marks = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scores = job(documents.drop("lang", "source"), marks)
    known = scores.where("held_out").join(marks, "doc_id").select("predicted", label).collect()
    assert scores.count() == documents.count() and len(known) > 50
    assert np.mean([p == y for p, y in known]) > 0.9
    assert scores.where(~F.col("score").between(0, 1)).isEmpty()


def test_labels_held_out(spark):
    ids = spark.range(50).select(F.col("id").alias("doc_id"), labels.held_out(F.col("id")).alias("held"))
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in ids.collect())


def test_records_have_the_mandatory_fields(monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT", 100)
    always = {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length"}
    more = {"response": {"WARC-Target-URI", "Content-Type"}, "revisit": {"WARC-Target-URI", "WARC-Profile"},
            "continuation": {"WARC-Target-URI", "WARC-Segment-Number", "WARC-Segment-Origin-ID"}}
    page = lambda number, url: warc.records(number, url, b"x" * 300, warc.digest(b"x" * 300), 1, "2024-01-02T03:04:05Z")
    for record in [*page(1, "http://a.example/b c"), *page(2, None)]:
        head = record.split(b"\r\n\r\n")[0].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in head[1:])
        assert head[0] == "WARC/1.1" and always | more[fields["WARC-Type"]] <= fields.keys() and " " not in fields["WARC-Target-URI"]


def test_rows_that_share_an_id_are_mixed_each(spark):
    rows = [(7, "a", prose(3, 200)), (7, "a", prose(3, 200)), (7, "a", prose(4, 500)), (None, "b", prose(5, 90)), (None, "b", prose(6, 110))]
    found = mixing.words_taken(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert sorted(r.size for r in found) == [90, 110, 200, 200, 500]
    assert all(0 < r.taken <= 3 * r.size and r.shards > 0 for r in found)
    for source_size in (900, 200):
        own = [r for r in found if r.source_size == source_size]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
