"""Each pipeline stage by itself on odd rows, with columns whose names the stages use too; all texts are made up."""

import random

import corpus_pipeline
from pdulens.llm.jobs import GOOD_SCORE
from pdulens.llm.quality_model import fit_quality_model, score_quality

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, score string, _text string, n_dropped string, "
           "_copy string, copy_id string, _hit string")


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def test_stages_keep_rows_and_columns(spark, scratch):
    texts = [f"Menu\n{words(i, 60)}" for i in range(40)] + [None, "", "Menu", words(1, 60), "Menu\n" + words(1, 60) + " more"]
    rows = [(i, t, "en", "site", len(t or ""), *["own"] * 6) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3], (None, *rows[4][1:])], COLUMNS)
    spark.createDataFrame([(i, i % 2, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, words(7, 60)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), scratch).collect() == []
        kept = stage(spark, docs, scratch)
        assert kept.schema.names == docs.schema.names
        out[name] = kept.collect()
        assert all(tuple(r)[5:] == ("own",) * 6 for r in out[name])
    scored = score_quality(docs.select("doc_id", "text"), fit_quality_model(docs, spark.read.parquet(f"{scratch}/labels.parquet")))
    assert len(out["quality classifier"]) == scored.where(f"score >= {GOOD_SCORE}").count()
    lines = {r.doc_id: r for r in out["line dedup"]}
    assert len(out["line dedup"]) == len(rows) + 2 and lines[0].text == words(0, 60) and lines[0].n_chars == len(lines[0].text)
    assert lines[40].text is None and lines[41].text == lines[42].text == ""
    ids = [r.doc_id for r in out["near duplicates"]]
    assert 43 not in ids and 44 not in ids and ids.count(3) == 2 and {40, 41, 42, None} <= set(ids) and len(ids) == len(rows)
    assert sorted({*range(45)} - {r.doc_id for r in out["benchmark decontamination"]}) == [7]
