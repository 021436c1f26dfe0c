"""Corpus operators against brute force, round trips and held-out accuracy.

The rows are made up for these tests and include nulls, empty texts, ties and repeats.
"""

from __future__ import annotations

import collections
import glob
import os
import random
import string

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heatwise.llm import (
    byte_bpe, components, exact_dedup, html_text, language_id, language_model, near_duplicates, repeated_text, source_mix, tables, toxicity, vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, id long, body string"


def prose(rng: random.Random, words: int, letters: str = "abcdefg") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    long = prose(rng, 300)
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(60)] + [None, "", " \n ", "one", "one", long, long, long]
    texts += [" ".join(w if k != 100 + i else "changed" for k, w in enumerate(long.split())) for i in range(12)]
    # clashing column names and nulls beside the text
    return [(i, t, None, [None, "a", "b", "é"][i % 4], None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_dedup_equals_reference_sql(docs, rows, none):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in rows])
    expected = sorted(con.execute(exact_dedup.DOCUMENT_DUPLICATES_SQL).fetchall())
    assert sorted(tuple(r) for r in exact_dedup.deduplicate(docs).collect()) == expected
    assert exact_dedup.deduplicate(none).count() == 0


def test_exact_dedup_tells_colliding_digests_apart(docs):
    collide = exact_dedup.deduplicate(docs, digest=lambda c: F.when(c.isNotNull(), F.lit("same")))
    columns = ["doc_id", "keep_id", "group_size"]
    assert sorted(collide.select(*columns).collect()) == sorted(exact_dedup.deduplicate(docs).select(*columns).collect())


def test_near_duplicates_equal_all_pairs(docs, rows, none):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = {i: {j for j, b in sets.items() if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in sets.items()}
    group = {i: i for i in sets}
    for _ in sets:
        group = {i: min([group[i], *[group[j] for j in links[i]]]) for i in sets}
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (group[i], len(links[i])) for i in sets}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_blocks_of_one_cluster_are_compared_once(docs, monkeypatch):
    whole = sorted(near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == whole


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    expected = {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
    assert dict(components.components(edges).collect()) == expected
    assert dict(components.components(edges, edges_per_task=4).collect()) == expected
    assert components.components(edges.where("a = b")).count() == 0


def test_components_over_many_tasks_equal_those_of_one(spark):
    rng = random.Random(8)
    # trees of random shape and a hub with many leaves
    pairs = [(k, rng.randrange(k // 50 * 50, k)) for k in range(1000) if k % 50] + [(5000, k) for k in range(5001, 5200)]
    rng.shuffle(pairs)
    edges = spark.createDataFrame(pairs, "a long, b long").repartition(6)
    expected = {**{k: k // 50 * 50 for k in range(1000)}, **dict.fromkeys(range(5000, 5200), 5000)}
    assert dict(components.components(edges, edges_per_task=100).collect()) == expected


def test_repeated_passages_equal_brute_force(spark, none):
    rng = random.Random(4)
    parts = ["".join(rng.choices("abé \n", k=rng.randint(20, 90))) for _ in range(12)]
    texts = ["".join(rng.choice(parts) if rng.random() < 0.6 else prose(rng, 5) for _ in range(rng.randint(0, 6))) for _ in range(150)]
    texts += [None, "a" * 500, "a" * 70, "a" * 49]
    first, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone, own = [False] * len(data), set()
        for k in range(len(data) - 49):
            own.add(data[k:k + 50])
            if data[k:k + 50] in first:
                gone[k:k + 50] = [True] * 50
        first |= own
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in repeated_text.remove_repeats(table).collect()} == expected
    assert repeated_text.remove_repeats(none).count() == 0


def test_repeats_are_found_with_little_more_than_the_texts_on_disk(spark):
    def shuffle_files() -> dict[str, int]:
        local = os.path.dirname(os.path.dirname(spark.sparkContext._temp_dir))
        return {path: os.path.getsize(path) for path in glob.glob(f"{local}/blockmgr-*/*/shuffle_*.data")}

    rng = random.Random(8)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(2000)]
    passages = [" ".join(rng.choices(words, k=150)) for _ in range(300)]
    texts = [" ".join([*rng.choices(words, k=150), rng.choice(passages), *rng.choices(words, k=50), rng.choice(passages)]) for _ in range(1500)]
    before = shuffle_files()
    found = repeated_text.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert found.agg(F.sum("n_removed")).first()[0] > sum(map(len, texts)) / 3
    written = sum(size for path, size in shuffle_files().items() if path not in before)
    assert 0 < written < 2.2 * sum(map(len, texts)), written / sum(map(len, texts))


def test_passage_far_into_a_long_text_has_the_units_it_has_alone():
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 256, 400, np.uint8)
    begin = (1 << 24) + 1000
    text = np.concatenate([rng.integers(0, 256, begin, np.uint8), passage])
    _, first, last, at, key = repeated_text.units(text, np.array([len(text)]), 50, 16)
    _, *alone = repeated_text.units(passage, np.array([len(passage)]), 50, 16)
    inside = first > begin + 50
    rest = alone[0] > 50
    assert rest.sum() > 5 and ((at >= first) & (at < last + 50)).all()
    for found, expected in zip((first - begin, last - begin, at - begin, key), alone):
        assert (found[inside] == expected[rest]).all()


def test_ranges_of_very_many_documents_are_merged():
    count = (1 << 23) + 1000
    doc = np.arange(count)
    ranges = pd.DataFrame({"doc": np.append(doc, doc[-2:]), "begin": np.append(doc % 7, [3, 90]), "end": np.append(doc % 7 + 50, [80, 99])})
    merged = repeated_text._merge_ranges(ranges)
    assert len(merged) == count + 1 and (merged["doc"].to_numpy()[:count] == doc).all()
    assert merged.iloc[-3:].to_numpy().tolist() == [[count - 2, min(3, (count - 2) % 7), 80], [count - 1, (count - 1) % 7, (count - 1) % 7 + 50], [count - 1, 90, 99]]


def test_ranges_are_compared_by_their_bytes():
    data = np.frombuffer(b"abcdefghijk-abcdefghijk-abcdefghijX-", np.uint8)
    a, b = np.array([0, 0, 0]), np.array([12, 24, 24])
    assert repeated_text.same_bytes(data, a, b, np.array([12, 11, 10])).tolist() == [True, False, True]
    assert len(repeated_text.same_bytes(data[:0], a[:0], a[:0], a[:0])) == 0


def test_tokens_equal_tiktoken_and_decode_to_the_text(docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    reference = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    pieces = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "B", "é", "1", "²", "!", "ve", "　", "\x1c", "漢", "\0", "🙂", "\xa0"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(3000)] + ["", "a" * 5000]
    ids = byte_bpe.encode_texts(texts, byte_bpe.Merges(ranks), {})
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [reference.encode_ordinary(t) for t in texts]
    back = docs.select("doc_id", byte_bpe.decode(byte_bpe.encode(F.col("text"), ranks), ranks).alias("b")).collect()
    assert {r.doc_id: bytes(r.b).decode() for r in back} == {r[0]: r[1] or "" for r in rows}
    both = docs.select("text", byte_bpe.encode_and_decode(F.col("text"), ranks).alias("t")).collect()
    assert all(bytes(r.t.decoded).decode() == (r.text or "") for r in both)
    assert all(np.frombuffer(r.t.ids, "<u4").tolist() == reference.encode_ordinary(r.text or "") for r in both)


def test_mix_meets_targets(docs, none):
    mixed = source_mix.mix(docs).toPandas()
    assert ((mixed.taken == mixed.copies * mixed["size"]) & mixed.copies.between(0, 2)).all()
    by_source = mixed.groupby(mixed.source.fillna("~null")).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert by_source.target.sum() == pytest.approx(1.5 * by_source["size"].sum())
    assert (by_source.target <= 2 * by_source["size"] + 1e-6).all()
    assert (abs(by_source.taken - by_source.target) <= 40).all()
    assert source_mix.mix(docs.repartition(2)).toPandas().set_index("doc_id").taken.to_dict() == mixed.set_index("doc_id").taken.to_dict()
    assert source_mix.mix(none).count() == 0
    silent = docs.withColumn("text", F.when(F.col("source").isNotNull(), F.col("text")))  # a source without any words
    assert source_mix.mix(silent).count() == docs.count()


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    alphabets = {"xx": "abcde", "yy": "aßdöe"}
    def sample(n):
        return [(prose(rng, 40, letters), name) for name, letters in alphabets.items() for _ in range(n)]
    model = language_id.fit(*zip(*sample(60)))
    test = [*sample(15), (None, "und"), ("", "und"), ("12 !", "und")]
    found = spark.createDataFrame(test, "text string, lang string").select("lang", language_id.language(F.col("text"), model).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in found]) > 0.95
    assert all(0 <= r.f.score <= 1 for r in found)


def test_every_language_is_learned_from_its_share(spark, monkeypatch):
    common = [(f"l{i % 9}", i) for i in range(18_000)]
    rare = [("rare", i) for i in range(18_000, 18_200)] + [(f"m{i}", 19_000 + i) for i in range(70)]
    table = spark.createDataFrame([(i, "made up", lang) for lang, i in common + rare], "doc_id long, text string, lang string")
    with monkeypatch.context() as patch:
        patch.setattr(language_id, "fit", lambda texts, langs: collections.Counter(langs))
        drawn = language_id.train(table, sample=4000)
    assert drawn == {**{f"l{i}": 50 for i in range(9)}, "rare": 50, **{f"m{i}": 1 for i in range(70)}}
    names = sorted(drawn)
    assert language_id.fit(["ab"] * len(names), names, length=2).languages == names


def test_toxic_words_are_found_in_held_out_texts(spark):
    rng = random.Random(3)
    def sample(n):
        clean = [(prose(rng, 40), 0) for _ in range(n)]
        return clean + [(f"{prose(rng, 20)} {rng.choice(['zorgon', 'zorgit'])} {prose(rng, 20)}", 1) for _ in range(n)]
    texts, labels = zip(*sample(80))
    model = toxicity.fit(list(texts), np.array(labels))
    found = spark.createDataFrame([*sample(20), (None, 0), ("", 0)], "text string, y int").select("text", "y", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    assert np.mean([(r.t.score >= 0.5) == r.y for r in found]) > 0.95
    assert {r.text[s.start:s.end] for r in found for s in r.t.spans if r.y} == {"zorgon", "zorgit"}
    empty = [r.t.score for r in found if not r.text]
    assert len(empty) == 2 and max(empty) < min(0.5, *(r.t.score for r in found if r.y))


def test_drawn_rows_are_those_of_a_full_sort(spark):
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    expected = [r.doc_id for r in ids.orderBy(tables.hash_order(F.col("doc_id"), "x"), "doc_id").limit(100).collect()]
    assert [r.doc_id for r in tables.draw(ids, "doc_id", "x", 100, 5000).collect()] == expected
    assert tables.draw(ids, "doc_id", "x", 9000, 5000).count() == 5000


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    u, log_a = rng.normal(size=7), rng.normal(size=(2, 2))
    total, ones = 0.0, np.zeros(7)
    for k in range(128):
        y = [(k >> i) & 1 for i in range(7)]
        # two sequences: the second starts at position 3
        p = np.exp(sum(u[i] * y[i] for i in range(7)) + sum(log_a[y[i - 1], y[i]] for i in range(1, 7) if i != 3))
        total, ones = total + p, ones + p * np.array(y)
    found, _ = toxicity.marginals(u, np.isin(np.arange(7), [0, 3]), log_a)
    assert found == pytest.approx(ones / total)


def test_language_model_base_score_and_order(docs, rows):
    counts = language_model.count_tokens(docs)
    model = language_model.train(docs, counts, known_words=50)
    found = {r.doc_id: r for r in language_model.score(docs, model, counts).collect()}
    seen = collections.Counter(w for r in rows for w in [*language_model.words(r[1]), b""])
    total = sum(seen.values())
    for i, text, *_ in rows:
        tokens = [*language_model.words(text), b""]
        expected = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens)
        assert (found[i].n_tokens, found[i].n_known) == (len(tokens), len(tokens))
        assert found[i].base_score == pytest.approx(expected)
        assert found[i].score < 0


def test_language_model_learns_word_order_beyond_its_first_sample(spark):
    table = spark.createDataFrame([(i, "one two three four " * 200) for i in range(400)], "doc_id long, text string").repartition(3)
    model = language_model.train(table, counts := language_model.count_tokens(table), sample=0)
    asked = spark.createDataFrame([(0, "one two three four " * 5), (1, "four three two one " * 5)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score(asked, model, counts).collect()}
    assert score[0] > score[1] + 2


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 12))
    vectors[100:160] = vectors[100]  # many copies
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in vector_search.nearest(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for q, near in found.items():
        product = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -np.round(product, 9))) if i != q][:20]
        assert len(near) == 20 and q not in near
        hits += len(set(best) & set(near))
    assert hits / (20 * len(found)) >= 0.9
    assert vector_search.nearest(df.where("vec_id >= 1000"), df).count() == 0


def test_vector_search_widens_where_lists_are_small(spark, monkeypatch):
    rng = np.random.default_rng(9)
    centres = np.repeat(rng.normal(size=(60, 40)), 10, axis=0)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(centres + 0.05 * rng.normal(size=centres.shape))], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_search, "_probes_for", lambda *_: 1)
    found = vector_search.nearest(df, df.where("vec_id % 4 = 0")).groupBy("query_id").count().collect()
    assert len(found) == 150 and {r["count"] for r in found} == {20}
    few = vector_search.nearest(df.where("vec_id < 15"), df.where("vec_id < 15")).groupBy("query_id").count().collect()
    assert len(few) == 15 and {r["count"] for r in few} == {14}


def test_page_text_by_host_votes(spark):
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use</div><div class="post post-12">
        <h2>Head &amp; more</h2><p>One <b>two</b><br>three</p><script>x</script><ul><li>a<li>b</ul><section id=comments><p>me</p></section></div>
        <aside>z</aside><form><p>q</form></body>"""
    teaser = page.replace("One", "I").replace('<aside>', '<div class="list">' + "<p>many words of other stories</p>" * 5 + "</div><aside>")
    rows = [(i, "https://h.example/a", page) for i in range(8)] + [(8, "https://H.example/b", teaser), (9, None, None), (10, "x", "<p>" * 3000 + "deep"), (11, "", "")]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Head & more\n\nOne two three\n\na\n\nb"
    assert found[8] == "Head & more\n\nI two three\n\na\n\nb"
    assert (found[9], found[10], found[11]) == ("", "deep", "")


@pytest.mark.parametrize("outer", ["article", "main", 'div class="post-7"', 'div id="content"'])
def test_page_text_keeps_headline_and_lead_beside_the_body(spark, outer):
    page = f"""<body><div class="top">Site</div><{outer}><div class="title"><h1>Head</h1></div><div class="lead"><p>Lead</p></div>
        <div class="text"><p>{'word ' * 300}</p></div><div class="share">Share</div></{outer.split()[0]}><div class="more"><p>Other</p></div></body>"""
    table = spark.createDataFrame([(i, "https://h.example/a", page) for i in range(3)], "page_id long, url string, html string")
    assert {r.text for r in html_text.extract(table).collect()} == {"Head\n\nLead\n\n" + ("word " * 300).strip()}
