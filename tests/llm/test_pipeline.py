"""Every stage of the corpus pipeline on odd rows, made up for the tests, and the whole run."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kitchenledger.llm import bpe

WORDS = "the cat sat on a mat while seven small birds sang old songs near that cold river every night".split()
ITEM = "which of these seven birds sang the oldest song near the river last night and why did it stop"
# Columns whose names operators use for their own.
CLASHING = "kept string, leaks string, n_words int, of_lang string, `x.y` int, class_id string, spans string"


def prose(seed, size):
    return " ".join(f"{word}{i % 7}" if i % 3 else word for i, word in enumerate(random.Random(seed).choices(WORDS, k=size)))


TEXTS = {1: prose(1, 80), 2: prose(1, 80), 3: prose(3, 90) + " " + ITEM, 4: prose(4, 60) + " mail made.up@site.example now", 5: None,
         6: "", 7: " \n\t", 8: "too short", 9: prose(9, 30_000), 10: prose(10, 50)}
KEPT = {"quality_rules": {1, 2, 3, 4, 9, 10}, "near_duplicates": {1, 3, 4, 5, 6, 7, 8, 9, 10}, "decontamination": set(TEXTS) - {3},
        "personal_data": set(TEXTS), "encoding": set(TEXTS)}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.table({"item_id": pa.array([1, 2], pa.int64()), "text": [ITEM, None]}), folder / "benchmark.parquet")
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, len(t or "")) for i, t in TEXTS.items()]
    columns = zip(*rows)
    pq.write_table(pa.table({n: pa.array(list(c), t) for n, c, t in zip(
        ("doc_id", "text", "lang", "source", "n_chars"), columns, (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()))}),
        folder / "documents.parquet")
    return str(folder)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_on_odd_rows(spark, root, name, stage):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    clashing = spark.createDataFrame([("a", "b", 3, "c", 4, "d", "e")], CLASHING)
    odd = docs.union(docs.where("doc_id = 10")).crossJoin(clashing)
    found = stage(spark, odd, root)
    rows = found.collect()
    assert {r.doc_id for r in rows} == KEPT[name]
    assert sum(r.doc_id == 10 for r in rows) == 2
    if name != "encoding":
        assert found.columns == odd.columns
        own = {tuple(r)[5:] for r in rows}
        assert own == {("a", "b", 3, "c", 4, "d", "e")}
        assert all(r.text == TEXTS[r.doc_id] for r in rows if r.doc_id != 4)
    assert stage(spark, odd.limit(0), root).count() == 0


def test_whole_run(spark, root):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(found) == {1, 4, 9, 10}
    text = bpe.encode_texts(spark.createDataFrame([(1, TEXTS[1])], "doc_id long, text string"), bpe.read_vocabulary()).first()
    assert found[1].token_ids == text.token_ids and found[1].n_tokens == len(text.token_ids)
