"""Corpus operators against brute force, round trips and held-out labels; all texts here are made up."""

import collections
import math
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pdulens.llm import (components, decontamination, line_dedup, lm_score, main_text, near_dedup, packing, quality_model,
                         quality_rules, secret_scan, toxicity)
from pdulens.llm.tables import id_fold, read_documents, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, _n string"


def documents(spark, texts, source="a"):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", source, len(t or ""), "own", "own") for i, t in enumerate(texts)], DOCS)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


ODD = [None, "", "  \n\t ", "one", "one", "é" * 3000, "a " * 30_000, "x\x00y \U0001F600 z"]


def test_odd_texts_pass_every_operator(spark):
    docs = documents(spark, ODD)
    docs = docs.union(docs.limit(3)).union(spark.createDataFrame([(None, "one", None, None, None, None, None)], DOCS))
    labels = spark.createDataFrame([(3, 1, 0), (3, 1, 0), (4, 0, 1), (6, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([(1, None), (2, ""), (3, "one"), (4, prose(1, 20))], "item_id long, text string")
    n = docs.count()
    for part, lab, items in ((docs, labels, bench), (docs.limit(0), labels.limit(0), bench.limit(0))):
        rows = n if part is docs else 0
        assert line_dedup.drop_boilerplate_lines(part).count() == rows
        scored = quality_model.score_quality(part, quality_model.fit_quality_model(part, lab)).collect()
        assert len(scored) == rows and all(0 <= r.score <= 1 for r in scored)
        scored = toxicity.score_toxicity(part, toxicity.fit_toxicity_index(part, lab)).collect()
        assert len(scored) == rows and all(0 <= r.toxicity.score <= 1 for r in scored)
        assert secret_scan.secret_report(part).count() == rows
        assert quality_rules.apply_quality_rules(part).count() == rows
        assert len(near_dedup.near_duplicates(part).collect()) == rows
        assert len(lm_score.score_documents(part, lab.where("quality = 1")).collect()) == rows
        assert {r.item_id for r in decontamination.find_contamination(part, items).collect()} == ({3} if rows else set())


def test_line_dedup_drops_site_boilerplate_only(spark):
    texts = [f"Menu\n{prose(i, 20)}\n  Menu \n" for i in range(20)] + ["Menu"] + ["an own text\nin two lines"] * 30
    rows = {r.doc_id: r for r in line_dedup.drop_boilerplate_lines(documents(spark, texts), ratio=0.2).collect()}
    assert rows[3].text == f"{prose(3, 20)}\n" and rows[3].n_dropped == 2
    assert rows[20].text == "" and rows[20].n_dropped == 1
    assert rows[30].text == texts[30]  # copies of one page do not make its lines boilerplate


def test_line_dedup_of_short_pages_with_long_boilerplate(spark):
    notice = prose(99, 80)
    texts = [f"{notice}\n{prose(i, 5)}\n{notice} " for i in range(20)]
    rows = line_dedup.drop_boilerplate_lines(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text, r.n_dropped) for r in rows} == {i: (prose(i, 5), 2) for i in range(20)}


def test_lines_below_the_ratio_are_not_gathered(spark):
    texts = [f"Menu\nshared by few {i // 5}\n{prose(i, 5)}" for i in range(100)]
    found = line_dedup.boilerplate_lines(documents(spark, texts), ratio=0.2)
    assert [len(r.lines) for r in found.collect()] == [1]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list") < plan.index("total")  # the filter by the site's total comes below, so before


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), list(ODD)
    for family in range(6):
        base = prose(family, rng.randint(5, 120)).split()
        for _ in range(25):
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.03, 0.05]) else "new" + str(rng.random()) for w in base]
            texts.append(" ".join(copy).upper())
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    want = [(i, len(s), root(i)) for i, s in enumerate(sets)]
    for block, rows in ((4_000_000, 50_000), (500, 5)):  # one block for each cluster and band, and many
        assert sorted(map(tuple, near_dedup.near_duplicates(documents(spark, texts), block_shingles=block, block_rows=rows).collect())) == want


@pytest.mark.parametrize("block_rows", [50_000, 60])
def test_twins_in_one_very_common_band_are_linked(spark, block_rows):
    import numpy as np
    rng = np.random.default_rng(4)
    bits = rng.integers(0, 1 << 63, (500, 4), dtype=np.uint64)
    bits[450] = bits[301]  # far apart in one band, whose rows come in many batches
    rows = [(1, i, bits[i].tobytes()) for i in range(500)] + [(2, 7, bits[7].tobytes()), (2, 8, bits[7].tobytes())]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
        got = near_dedup.candidate_links(spark.createDataFrame(rows, "band long, rep long, bits binary"), block_rows).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted(tuple(sorted(r)) for r in got) == [(7, 8), (301, 450)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(70, 71), (71, 71)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 70: 70, 71: 70}


def test_long_texts_come_in_small_batches(spark):
    docs = spark.range(0, 24, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"])

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = docs.selectExpr("doc_id AS item_id", "'a b c' AS text")
    for use in (lambda: packing.pack_documents(docs, path), lambda: decontamination.find_contamination(docs, items),
                lambda: quality_model.fit_quality_model(docs, docs.selectExpr("doc_id", "0 AS quality")),
                lambda: near_dedup.near_duplicates(docs)):
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        use()
        assert docs.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 6 << 20


def test_benchmark_search_needs_one_kind_of_python_process(spark):
    docs = documents(spark, [prose(1, 50)]).coalesce(1)
    stored_docs = stored(docs, "docs")
    found = decontamination.find_contamination(stored_docs, stored_docs.selectExpr("doc_id AS item_id", "text"))
    assert "ExistingRDD" not in found._jdf.queryExecution().toString()
    assert [tuple(r) for r in found.collect()] == [(r.doc_id, r.doc_id, 1.0) for r in docs.collect()]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's <|endoftext|> <|ENDOFTEXT|> don't! 123", *(prose(i, 400 * i % 3000) for i in range(30))]
    ids = [[*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    pieces = packing.pack_documents(documents(spark, texts), path).collect()
    used, covered = collections.defaultdict(int), collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert p.offset == used[p.sequence_id] and p.length == len(part) and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        used[p.sequence_id] += p.length
        covered.update((p.doc_id, k) for k in range(p.start, p.start + p.length))
    assert covered == collections.Counter((d, k) for d, x in enumerate(ids) for k in range(len(x)))
    assert max(used.values()) <= 2048


def test_secrets_equal_plain_search(spark):
    """Invented credentials between other text."""
    texts = ["My PASSWORD = 'abcdefgh1' token: secret = abcdefghij", "\U0001F600 AKIA" + "Z9" * 8 + " akia", "0" * 31 + " " + "ab" * 20,
             "api-key=12345678 apikey:12345678 token=short", None, "password: " + "f" * 40 + "\n" + "password: " + "e" * 40]
    plain = [("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", "(AKIA[A-Z0-9]+)", 1, 16), ("hex", "([0-9a-f]+)", 1, 32)]
    got = {r.doc_id: r.spans for r in secret_scan.secret_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = [(m.start(), n, m.end(), kind) for n, (kind, p, group, least) in enumerate(plain)
                 for m in re.finditer(p, text or "", re.I * (n == 0)) if len(m[group]) >= least]
        assert got[i] == ",".join(f"{kind}:{s}:{e}" for s, _, e, kind in sorted(found))


def test_rules_count_and_follow_their_group(spark):
    texts = [prose(i, 80) for i in range(40)] + [" ".join(w + "###" for w in prose(50, 80).split()), "a b c d a b c\na\na"]
    rows = sorted(quality_rules.apply_quality_rules(documents(spark, texts)).collect())
    assert [r.kept for r in rows] == [True] * 40 + [False, False]
    assert tuple(rows[41])[1:7] == (9, 9, 0, 1, 6, True)


def test_copies_of_benchmark_items(spark):
    item, short = prose(7, 40), prose(8, 9)
    edited = [w for i, w in enumerate(item.split()) if i % 9] + ["added"]
    texts = [prose(1, 300) + " " + item.upper(), f"{prose(2, 50)} {' '.join(edited)} {prose(3, 50)}", prose(4, 500), short]
    items = spark.createDataFrame([("x", item), ("y", short)], "item_id string, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_contamination(documents(spark, texts), items).collect()}
    assert found.keys() == {(0, "x"), (1, "x"), (3, "y")} and found[0, "x"] == 1 and 0.6 < found[1, "x"] < 1


@pytest.mark.parametrize("size", [15, 38])
def test_copies_with_every_fourth_word_changed(spark, size):
    item = prose(5, size)
    copy = " ".join("changed" if i % 4 == 2 else w for i, w in enumerate(item.split()))  # edited for the test
    docs = documents(spark, [f"{prose(6, 100)} {copy} {prose(7, 50)}", prose(8, 200)])
    found = decontamination.find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [r.doc_id for r in found] == [0] and 0.6 < found[0].score < 0.72


@pytest.mark.parametrize("size", [200, 400])
def test_copies_with_many_words_added(spark, size):
    words = prose(11, size).split()
    copy = " ".join(w + (" put in" if i % 3 == 2 else "") for i, w in enumerate(words))
    docs = documents(spark, [f"{prose(12, 900)} {copy} {prose(13, 900)}", prose(14, 3000), "just two", "two just"])
    items = spark.createDataFrame([(1, " ".join(words)), (2, "Just  TWO")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_contamination(docs, items).collect()}
    assert found.keys() == {(0, 1), (2, 2)} and 0.6 < found[0, 1] < 0.7


def test_main_text(spark):
    frame = "<div>Alpha beta gamma delta epsilon zeta</div>"
    pages = [(i, f"http://h.example/{i}", f"<html><title>t</title><body>{frame}<p>Own&nbsp;text {i} &amp;\n more<br>here<p>Next") for i in range(3)]
    pages += [(3, "http://h.example/a", f"<nav>Home</nav>{frame}<article><h1>A</h1><p>{'Alpha beta gamma delta epsilon zeta'}</p>"
               "<div class='ad'>buy</div></article><footer>f</footer>"), (4, None, None), (5, "x", "")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Own text {i} & more here\nNext" for i in range(3)}, 3: "A\nAlpha beta gamma delta epsilon zeta", 4: "", 5: ""}


def extracted(spark, pages):
    table = spark.createDataFrame([(*p, "own", "own") for p in pages], "page_id long, url string, html string, text string, host string")
    return sorted((r.page_id, r.text) for r in main_text.extract_main_text(table).collect())


def test_articles_without_a_tag_stay_where_pages_repeat_them(spark):
    frame = "<div>Read more stories from our newsroom every single day</div>"
    story = [prose(i, 60) for i in range(8)]
    pages = [(i, f"http://h.example/{i % 9}", f"{frame}<p>{story[i % 8]}</p><div>All rights reserved by the invented press group</div>") for i in range(9)]
    pages += [(20, "http://two.example/a", f"<p>{story[0]}"), (21, "http://two.example/b", f"<p>{story[0]}"), pages[0]]
    got = extracted(spark, pages)
    assert got == sorted([(i, story[i % 8]) for i in range(9)] + [(20, story[0]), (21, story[0]), (0, story[0])])
    assert extracted(spark, pages[:0]) == []


def test_words_in_class_names_of_an_article(spark):
    html = ("<article><p class='share-price'>Price <math><mi>x</mi></math> rose</p><div class='related-work'>Others</div>"
            "<section id='search-algorithms'>Trees</section><div class='share big'>Tell friends</div></article>")
    assert extracted(spark, [(1, None, html)]) == [(1, "Price x rose\nOthers\nTrees")]


@pytest.mark.parametrize("shard_tokens", [1_000_000, 100])
def test_notices_that_a_site_repeats_within_articles(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(main_text, "SHARD_TOKENS", shard_tokens)  # all articles in one task, and dealt over several
    notice = "<p>This invented story was first sent to readers of our letter</p>"
    pages = [(i, f"http://h.example/{i}", f"<article><p>{prose(i, 30)}</p>{notice}<p>{prose(i + 50, 30)}</p></article>") for i in range(8)]
    # Versions of one article are not notices of their site.
    pages += [(20 + i, f"http://two.example/{i}", f"<article><p>{prose(99, 60)}</p><p>{prose(i, 9)}</p></article>") for i in range(4)]
    assert extracted(spark, pages) == [*((i, f"{prose(i, 30)}\n{prose(i + 50, 30)}") for i in range(8)),
                                       *((20 + i, f"{prose(99, 60)}\n{prose(i, 9)}") for i in range(4))]


def test_broken_pages_take_time_by_their_length():
    for html in ("<main>" * 60_000, "<p>" * 60_000, "</b>" * 60_000, "<b>" * 30_000 + "</i>" * 30_000, "<li><p>" * 30_000):
        main_text.page_blocks(html)


def test_suffixes_are_in_order():
    import numpy as np
    tokens = np.array(random.Random(3).choices(range(3), k=200) * 2, np.uint64)
    order, shared = main_text.suffix_array(tokens, reach=512)
    suffixes = [tokens[i:].tolist() for i in order]
    assert suffixes == sorted(tokens[i:].tolist() for i in range(400))
    assert shared[1:].tolist() == [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:], strict=False)]


def test_an_index_spreads_the_keys_of_words_and_pairs():
    import numpy as np
    import pyarrow as pa

    from pdulens.llm.words import HashIndex, Words, text_buffers
    keys, _ = lm_score.word_and_pair_keys(Words(*text_buffers(pa.array([prose(1, 5000)]))))
    keys = lm_score.leading(np.unique(keys))
    index = HashIndex(keys)
    assert np.diff(index.first).max() < 12 and index.find(keys).tolist() == list(range(len(keys)))


def test_target_like_text_scores_lower(spark):
    texts = [" ".join(random.Random(i).choices(["red", "green", "blue"] if i % 2 else ["one", "two", "three"], k=50)) for i in range(40)]
    docs = documents(spark, texts)
    scored = lm_score.score_documents(docs, docs.where("doc_id % 2 = 1 AND doc_id < 30").select("doc_id"))
    score = {r.doc_id: r.loss_difference for r in scored.collect()}
    assert max(score[i] for i in range(31, 40, 2)) < min(score[i] for i in range(30, 40, 2))


@pytest.mark.parametrize("sample", [0.0, 1.0])  # no key counts as frequent, or many do
def test_losses_equal_brute_force(spark, sample):
    texts = [*ODD[:-3], *(" ".join(random.Random(i).choices(["the", "of", "and", f"w{i % 7}", f"own{i}"], k=i % 40)) for i in range(60)), "twice seen text", "twice seen text"]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 20"))
    rows = [r for r in docs.select("doc_id", "text").collect()]
    keys = {}
    for i, (_, text) in enumerate(rows):
        words = WORD.findall((text or "").lower())
        keys[i] = collections.Counter(words) + collections.Counter(zip(words, [*words[1:], None], strict=True) if words else [])
    in_target = {i: r.doc_id % 3 == 0 for i, r in enumerate(rows)}
    size = lambda picked: sum(n for i in picked for k, n in keys[i].items() if isinstance(k, str))
    everything, target = sum(keys.values(), collections.Counter()), sum((keys[i] for i in keys if in_target[i]), collections.Counter())
    want = {}
    for i, r in enumerate(rows):
        copies = sum(tuple(x) == tuple(r) for x in rows)
        total = math.log((size([j for j in keys if in_target[j]]) + 20) / (size(keys) + 20)) * size([i])
        for k, n in keys[i].items():
            own = n if copies == 1 or sample == 1.0 else n * copies  # repeated rows are one document that occurs several times
            b, t = everything[k] - own, target[k] - own * in_target[i]
            total += n * (math.log((b + 0.5) / (t + 0.5)) - (math.log((b + 20) / (t + 20)) if isinstance(k, str) else 0))
        want[r.doc_id] = (size([i]), total / size([i]) if size([i]) else None)
    got = {r.doc_id: (r.n_words, r.loss_difference) for r in lm_score.score_documents(docs, docs.where("doc_id % 3 = 0"), sample=sample).collect()}
    assert got.keys() == want.keys()
    for i in want:
        if rows[i].doc_id != 20:
            assert got[i][0] == want[i][0] and got[i][1] == pytest.approx(want[i][1], abs=1e-9)


def test_toxic_words_that_begin_like_clean_ones(spark):
    # Made-up words: the toxic one and the clean one have their first letters in common.
    texts = [f"{prose(i, 20)} {'Réelmauvais,' if i % 2 else 'réelbon'} {prose(i + 500, 20)}" for i in range(120)]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 90").selectExpr("doc_id", "doc_id % 2 AS toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_index(docs, labels)).where("doc_id >= 90").collect()
    assert [r.toxicity.score >= 0.7 for r in scored] == [r.doc_id % 2 == 1 for r in scored]


def test_every_shared_word_leads_to_examples(spark):
    # Document 40 shares a single plain word with one example, document 41 none, document 42 is empty.
    texts = [prose(i, 30) + (" Zebra," if i == 7 else "") for i in range(40)] + ["zebra zzzzzzzzzz", "zzzzzzzzzz", None]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 40").selectExpr("doc_id", "doc_id % 4 AS toxic").where("toxic < 2")
    labels = labels.union(spark.createDataFrame([(7, 0)], "doc_id long, toxic long"))
    index = toxicity.fit_toxicity_index(docs, labels, folds=1)
    found = {r.doc_id: r.toxicity.evidence for r in toxicity.score_toxicity(docs, index).collect()}
    assert found[40] == [7] and found[41] == found[42] == []
    assert all(found[i][0] == i for i in (0, 1, 4, 5, 7))  # an example is nearest to itself


def test_nearest_examples_are_exact():
    import numpy as np
    rng = np.random.default_rng(1)
    labels = (np.arange(300) % 3 == 0).astype(float)
    terms = [np.unique(np.append(rng.integers(0, 40, 8), rng.integers(50, 60, 3) + 10 * int(y))).astype(np.uint64) << np.uint64(50) for y in labels]
    index = toxicity.ExampleIndex(list(range(300)), labels, np.repeat(np.arange(300), list(map(len, terms))), np.concatenate(terms),
                                  np.ones(sum(map(len, terms)), np.int64))
    keys, dense = index.terms.keys, np.zeros((300, len(index.idf)))
    for row, i in enumerate(index.ids):
        at = np.isin(keys, terms[i])
        dense[row, at] = index.idf[at] / np.sqrt((index.idf[at] ** 2).sum())
    for row in range(0, 300, 29):
        at = np.flatnonzero(dense[row])
        best, cosine = index.nearest(at, dense[row, at])
        assert np.allclose(cosine, np.sort(dense @ dense[row])[::-1][:index.k])


@pytest.mark.parametrize("label, folds, fold, least", [("quality", 5, 0, 0.97), ("toxic", 3, 1, 0.95)])
def test_held_out_accuracy(spark, data_root, label, folds, fold, least):
    data = os.path.join(data_root, "sf0.1")
    docs, labels = read_documents(spark, data).select("doc_id", "text"), read_documents(spark, data, "labels")
    if label == "quality":
        scored = quality_model.score_quality(docs, quality_model.fit_quality_model(docs, labels)).withColumn("hit", F.col("score") >= 0.3)
    else:
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_index(docs, labels)).withColumn("hit", F.col("toxicity.score") >= 0.7)
    right = scored.join(labels, "doc_id").where(id_fold(F.col("doc_id"), folds) == fold).select((F.col("hit") == (F.col(label) == 1)).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] >= least
