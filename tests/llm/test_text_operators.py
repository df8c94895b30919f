"""Text operators on small made-up documents, odd rows included, against plain versions.

All names, numbers, addresses and damaged archives here are made up for the tests.
"""

import collections
import gzip
import os
import random
import re


import pytest
from tokenizers import Tokenizer

from kitchenledger.llm import (bpe, class_model, decontamination, language_id, near_duplicates, pii, quality_model,
                               quality_rules, repeated_passages, warc)
from kitchenledger.llm.jobs import ready

WORDS = "the cat sat on a mat while seven small birds sang old songs near that cold river every night".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans string"
SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, size):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed"]) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 60)
    return {1: long, 2: long, 3: long.replace("river", "lake", 1) + " end", 4: None, 5: "", 6: " \n\t ", 7: "one two",
            8: "one two", 9: prose(2, 3000), 10: prose(3, 20) + " " + long[40:260] + " " + prose(4, 20), 11: "é漢😀 ΑΣ <|endoftext|>x"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    ready(spark)
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else "s", 0, "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_encoding_equals_the_library(docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spec, library = bpe.read_vocabulary(path), Tokenizer.from_file(path)
    found = by_id(bpe.encode_texts(docs, spec))
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].token_ids == ids and found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(empty, spec).count() == 0


def test_quality_counts(docs, empty, texts):
    found = by_id(quality_rules.judge(f := quality_rules.quality_features(docs), quality_rules.adaptive_cutoffs(f)))
    for i, text in texts.items():
        words = SPLIT.findall(text or "")
        seen = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(repeated))
        assert found[i].kept == (len(words) >= 20)
    assert quality_rules.keep_usual(docs).columns == docs.columns
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_quality_cutoffs_follow_the_usual(spark, docs):
    def share(i, source):  # a third of the large source is shouted junk, made up for the test
        return 0.9 if source == "loud" and i % 3 == 0 else 0.02 + i % 10 / 1000
    rows = [(f"{source}{i}", "en", source, False, 0.0, share(i, source), 0.0, 0.0)
            for source, n in (("loud", 900), ("a", 300), ("b", 300), ("small", 20)) for i in range(n)]
    rows.append(("odd", "en", "a", False, 0.0, 0.2, 0.0, 0.25))
    given = spark.createDataFrame(rows, "doc_id string, lang string, source string, base_failed boolean, "
                                  "symbol_share double, upper_share double, dup_line_share double, repeat_share double")
    lost = {r.doc_id for r in quality_rules.judge(given, quality_rules.adaptive_cutoffs(given)).where("not kept").collect()}
    assert lost == {"odd", *[f"loud{i}" for i in range(0, 900, 3)]}


def test_near_duplicate_classes(docs, empty, texts):
    found = by_id(near_duplicates.near_duplicate_classes(docs))
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts.items() if (w := SPLIT.findall(t or ""))}
    for i in texts:
        links = [j for j in sets if i in sets and j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        assert (found[i].n_links, found[i].class_id) == (len(links), min([i, *links]))
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(docs.union(docs)).select("doc_id").distinct().count() == len(texts) - 3


def test_connected_groups(spark, docs):
    chain = spark.createDataFrame([(i + 1, i) for i in range(1, 12)] + [(30, 20)], "node long, root long")
    assert {tuple(r) for r in near_duplicates.connected(chain).collect()} == {(i, 1) for i in range(2, 13)} | {(30, 20)}


def test_repeated_passages(docs, empty, texts):
    words, first = {i: SPLIT.findall(t or "") for i, t in texts.items()}, {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    found = by_id(repeated_passages.drop_repeated_passages(docs))
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        assert found[i].kept == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert found[2].n_removed == 60 and found[10].n_removed > 20
    assert repeated_passages.passage_report(empty).count() == 0


def test_benchmark_items_are_found(spark, docs, empty, texts):
    item = texts[1][45:255]
    items = spark.createDataFrame([(1, item), (2, prose(99, 30)), (3, None), (4, "")], "item_id long, text string")
    edited = spark.createDataFrame([(50, "x " + item[:90] + "Q" + item[95:] + " y")], "doc_id long, text string")
    found = decontamination.leaked_items(docs.select("doc_id", "text").union(edited), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (3, 1), (10, 1), (50, 1)}
    assert decontamination.leaked_items(empty, items).count() == 0
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == len(texts)


def test_personal_data(spark, docs, empty):
    text = "mail a.b@c.example.org or +1 (555) 555-0100 from 10.0.0.1 card 4111 1111 1111 1111 not 300.1.1.1"
    given = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    learned = pii.learn_potentials(given)
    found = by_id(pii.find_personal_data(given, learned))
    assert [s.kind for s in found[1].spans if s.by_pattern] == ["email", "phone", "ip", "card"] and found[2].spans == []
    assert "4111" not in by_id(pii.redact(given, learned))[1].text and by_id(pii.redact(given, learned))[2].text is None
    assert pii.personal_data_report(empty).count() == 0


@pytest.mark.parametrize("others", [0, 20_000])
def test_missed_repeats_of_personal_data(spark, docs, others):
    # Made-up numbers; the second mention has no plus sign, and the others are order numbers of its form.
    text = "call +1-555-555-0100 at noon, that is 1.555.555.0100 and not 1.555.555.0199 of course"
    given = spark.createDataFrame([(1, text)], "doc_id long, text string")
    numbers = spark.range(others).selectExpr("id + 2 as doc_id", "concat('order 1.555.', 100 + id % 900, '.', 1000 + id % 9000) as text")
    found = by_id(pii.find_personal_data(given, pii.learn_potentials(given.union(numbers))))[1].spans
    assert [(s.kind, text[s.start:s.stop], s.by_pattern) for s in found] == [
        ("phone", "+1-555-555-0100", True), ("phone", "1.555.555.0100", False)]


def test_languages(spark, docs, empty):
    rows = [(i, " ".join(random.Random(i).choices(w, k=60)), lang) for i in range(40)
            for lang, w in [(("en", WORDS), ("xx", "zrk ploq vrutz mnik dzor wexl".split()))[i % 2]]]
    given = spark.createDataFrame([*rows, (90, None, None), (91, "12 !", "en")], "doc_id long, text string, lang string")
    found = by_id(language_id.held_out_languages(given))
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[90].lang_pred == found[91].lang_pred == "und"
    assert language_id.held_out_languages(empty).count() == 0


def test_copies_teach_a_language_once(spark, docs):
    texts = [("a" + prose(i, 300), "en") for i in range(5)]
    plain, copied = (language_id.train_automata(spark.createDataFrame(rows, "text string, lang string"))["en"].tolist()
                     for rows in (texts, texts + texts[:1] * 100))
    assert plain == copied


def test_language_models(spark, docs, empty, texts):
    scored = by_id(class_model.held_out_scores(docs))
    assert scored[4].n_tokens == 1 and scored[9].n_tokens == 3001 and class_model.held_out_scores(empty).count() == 0
    labels = spark.createDataFrame([(i, 1, 0) for i in (1, 2, 3, 9, 10)], "doc_id long, quality int, toxic int")
    assert quality_model.classify(docs, labels).count() == len(texts)
    assert all(r.kept for r in quality_model.classify(docs, labels.limit(0)).collect())


def test_all_trusted_text_is_learned(spark, docs):
    text = "repeat(concat('a', id % 3000, ' b', id % 3000, ' c', id % 3000, ' '), 2) as text"
    given = spark.range(6000).selectExpr("id as doc_id", text, "'en' as lang")
    strange = spark.createDataFrame([(9000, "x y z", "en")], "doc_id long, text string, lang string")
    labels = spark.range(3000).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    found = by_id(quality_model.classify(given.union(strange), labels))
    known = [i for i in range(3000, 6000) if found[i].log_perplexity < found[9000].log_perplexity - 0.3]
    assert len(found) == 6001 and len(known) > 2500


def test_archives(spark, docs, scratch):
    pages = spark.createDataFrame([(1, "http://a.example/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", "")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_round_trip(pages, scratch).collect()}
    assert [(found[i].record_type, found[i].refers_to, found[i].payload_bytes) for i in (1, 2, 3, 4)] == [
        ("response", None, 9), ("revisit", 1, 9), ("response", None, 0), ("revisit", 3, 0)]
    warc.write_archives(pages, f"{scratch}/plain", compression="none")
    data = b"".join(open(os.path.join(f"{scratch}/plain", n), "rb").read() for n in sorted(os.listdir(f"{scratch}/plain")) if n.startswith("part"))
    whole = [*warc.salvage(data)]
    assert len(whole) == 4 and all(headers for _, _, headers, _ in whole)
    damaged = bytearray(data)
    damaged[whole[1][1] - 6] ^= 1
    rows = [*warc.salvage(bytes(damaged))]
    assert [bool(h) for _, _, h, _ in rows] == [True, False, True, True] and rows[1][:2] == whole[1][:2]


def test_damaged_archives_lose_one_record(spark, docs, scratch):
    pages = spark.createDataFrame([(i, "u", prose(i, 400)) for i in range(9)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{scratch}/members")
    for name in (n for n in os.listdir(f"{scratch}/members") if n.startswith("part")):
        data = open(f"{scratch}/members/{name}", "rb").read()
        whole = [*warc.salvage(data)]
        assert gzip.decompress(data).count(b"WARC/1.0") == len(whole) and all(h for _, _, h, _ in whole)
        for k, (start, end, _, _) in enumerate(whole):
            damaged = bytearray(data)
            damaged[(start + end) // 2] ^= 0xFF
            left = [h["warc-record-id"] for _, _, h, _ in warc.salvage(bytes(damaged)) if h]
            assert left == [h["warc-record-id"] for j, (_, _, h, _) in enumerate(whole) if j != k]


def test_damaged_member_keeps_what_comes_before(spark):
    text = prose(5, 900).encode()
    member = bytearray(gzip.compress(text))
    member[-8] ^= 1
    assert warc.inflate(bytes(member), 0)[0] == text
    assert [*warc.salvage(warc.EMPTY_MEMBER * 2)] == []
