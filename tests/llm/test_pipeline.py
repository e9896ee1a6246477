"""The corpus pipeline on a small table made up for this test."""

import random
import zlib

import corpus_pipeline


def words(n, seed):
    r = random.Random(seed)
    return [f"w{chr(97 + r.randrange(26))}{r.randrange(900)}" for _ in range(n)]


def test_every_stage_keeps_what_it_should(spark, tmp_path):
    copies, passage = " ".join(words(90, 1)), words(60, 2)
    near = words(150, 3)
    rows = [(1, copies, "en"), (2, copies, "en"), (3, " ".join(near), "en"), (4, " ".join([*near[:149], "new"]), None),
            (5, " ".join(words(80, 4) + passage), "en"), (6, " ".join(passage + words(80, 5)), "en"),
            (7, None, "en"), (8, "12 34", None), (9, "", None)]
    table = spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t, lang in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    docs, left = table, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == table.columns, name
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    assert left == [[1, 2, 3, 4, 5, 6], [1, 3, 4, 5, 6], [1, 3, 5, 6], [1, 3, 5, 6]]
    assert {r["doc_id"]: len(r["text"].split()) for r in docs.collect()}[6] == 80
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r["doc_id"] for r in packed}) == [1, 3, 5, 6]
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in packed)


def test_columns_named_like_those_of_a_stage_stay_as_they_are(spark, tmp_path):
    names = ["lang_pred", "score", "n_words", "n_removed", "kept_text", "keep_id", "class_id", "kept"]
    rows = [(i, " ".join(words(90, 40 + i)), "en", None, 0, *(f"{n} {i}" for n in names)) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{n} string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
    got = {r["doc_id"]: [r[n] for n in names] for r in docs.collect()}
    assert got == {i: [f"{n} {i}" for n in names] for i in range(4)}
