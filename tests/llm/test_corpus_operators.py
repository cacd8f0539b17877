"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_bpe, conversations, divergence, language_id, neighbour_quality, packing, passages, simhash, toxicity, vector_search
from tidemark.llm.common import in_split, tokenizer_file
from tidemark.llm.components import components

RANKS = tokenizer_file(None, "byte_bpe_multi_50k.tiktoken")
WORDS = tokenizer_file(None, "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, token_ids string, key string"
ODD = [None, "", " ", "\n\n", "a", "Ab  cd\n ef\t g ", "'s 't it's", "aaaaaaaaaaaaa" * 300, "é ñ 中文 　 x", "=" * 5000, " " * 5000 + "x", "<|endoftext|> <|user|>"]


def made(spark, texts, schema=SCHEMA):
    """Documents with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "en", "s", 1, "other", "other") for i, t in enumerate(texts)], schema)


def prose(seed, n, words="the of and to in that is was for on with as by at from this be are or an".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))


def test_byte_tokens_equal_tiktoken_and_round_trip(spark):
    rng = random.Random(1)
    bits = ["th", "ing", "a", "aa", " ", "  ", "\n", "é", "中", "12", "!!", ".", ",", "'re", "\x1c", "\x85", "Word"]
    texts = ODD + ["".join(rng.choice(bits) for _ in range(rng.randrange(60))) for _ in range(300)]
    ranks = byte_bpe.BytePairVocabulary(open(RANKS, "rb").read()).ranks
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(made(spark, texts), RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


@pytest.mark.parametrize("in_one_pass", [False, True])
def test_packing_places_every_token_once(spark, in_one_pass):
    texts = ODD + [prose(i, 10 * i) for i in range(150)]
    limits = packing.Limits(tokens=512, segments=6, loss_tokens=400)
    docs = made(spark, texts)
    rows = (packing.pack_texts(docs, WORDS, 2, limits) if in_one_pass else packing.pack(packing.tokenize(docs, WORDS, 2), limits)).collect()
    plain = Tokenizer.from_file(WORDS)
    plain.encode_special_tokens = True
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, t in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.piece_ids) for r in own), "<u4").tolist()
        assert ids == [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        assert own[0].row_tokens == len(ids) and [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert len(own) <= 6 and sum(r.length for r in own) <= 400
        assert [r.offset for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])


def test_packing_limits_loss_apart_from_length(spark):
    """Instructions of many lengths, of whose tokens only the replies carry loss."""
    rng = random.Random(5)
    shares = [None, 0.0, 1.0] + [rng.choice([0.05, 0.2, 0.5, 0.9]) for _ in range(600)]
    rows = [(i, np.arange(rng.randrange(1, 300), dtype="<u4").tobytes(), s) for i, s in enumerate(shares)]
    limits = packing.Limits(tokens=1000, segments=12, loss_tokens=400)
    table = spark.createDataFrame([(i, bytearray(x), s) for i, x, s in rows], "doc_id long, token_ids binary, reply_share double").coalesce(1)
    found = packing.pack(table, limits, loss_share="reply_share").toPandas()
    assert found.groupby("doc_id")["length"].sum().to_dict() == {i: len(x) // 4 for i, x, _ in rows}
    share = found["doc_id"].map(dict(enumerate(1.0 if s is None else s for s in shares)))
    found["loss"] = np.ceil(found["length"] * share)
    full = found.groupby("sequence_id").agg(tokens=("length", "sum"), loss=("loss", "sum"), pieces=("length", "size"))
    assert full["tokens"].max() <= 1000 and full["loss"].max() <= 400 and full["pieces"].max() <= 12
    assert (full["tokens"] > 400).mean() > 0.9  # prompts fill the room that replies may not
    least = max(full["tokens"].sum() / 1000, full["loss"].sum() / 400, full["pieces"].sum() / 12)
    assert len(full) <= 1.2 * least + 1  # tokens and loss are about equally scarce here


def test_fingerprints_under_all_their_triples_are_not_broadcast(spark, capsys):
    frame = spark.createDataFrame([(x,) for x in range(9)], "fingerprint long")
    simhash.link_fingerprints(frame, 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_are_spread_before_they_become_many_rows(spark, capsys):
    frame = spark.createDataFrame([(x,) for x in range(9)], "fingerprint long").coalesce(1)
    simhash.link_fingerprints(frame, 4).explain()
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spread = [line for line in capsys.readouterr().out.splitlines() if "REPARTITION_BY_NUM" in line]
    assert spread and all(f", {parts})" in line and "hashpartitioning(fingerprint" in line for line in spread)


def test_groups_of_all_documents_are_not_broadcast(spark, capsys):
    found = simhash.near_duplicates(made(spark, [prose(i, 40) for i in range(6)]), 4, 4)
    found.collect()  # Spark settles its joins while it runs
    found.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    grown = [line for line in final.splitlines() if "Join" in line and "LeftOuter" not in line]
    assert len(grown) == 2 and all("SortMergeJoin" in line for line in grown)


def test_near_duplicates_equal_all_pairs(spark):
    texts = ODD + [prose(i % 40, 300) + (f" end{i}" if i % 3 else "") for i in range(160)]
    rows = simhash.near_duplicates(made(spark, texts), 4, 4).collect()
    bits = {r.doc_id: r.fingerprint & simhash.ALL_BITS for r in rows}
    assert len(rows) == len(texts) and bits[0] == bits[1] == bits[2] == 0
    group = {i: i for i in bits}
    for _ in range(10):
        for i, a in bits.items():
            for j, b in bits.items():
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    assert {r.doc_id: r.component_id for r in rows} == group


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 8)
    values = [(sum(1 << b for b in pair),) for pair in [(i, j) for i in range(8) for j in range(i)]] + [(1 << 62 | 1 << 40 | 7 << 50,)]
    frame = spark.createDataFrame(values, "fingerprint long")
    reached = components(simhash.link_fingerprints(frame, 4)).collect()
    assert len(reached) == len(values) - 2 and len({r.component for r in reached}) == 1


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(300, 301), (301, 301), (300, 301)], "node long, to long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 301: 300}
    assert components(links.limit(0)).count() == 0


def test_repeated_passages_are_found_and_cut(spark):
    shared, other = prose(900, 80), prose(901, 45)
    texts = ODD + [f"{prose(i, 30)} {shared} {prose(i + 50, 30 + i)}" for i in range(12)] + [f"{prose(i, 60)} {other}" for i in range(70, 74)] + [prose(99, 400)] * 2
    docs = made(spark, texts)
    found = {r.doc_id: r.passages for r in passages.repeated_passages(docs).collect()}
    first = len(ODD)
    assert set(found) == {*range(first + 1, first + 12), len(texts) - 1}
    for i in range(first + 1, first + 12):
        assert len(found[i]) == 1 and found[i][0].start <= 30 and found[i][0].end >= 110 and found[i][0].end - found[i][0].start < 84
    cut = passages.drop_repeated_passages(docs)
    kept = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == docs.columns and len(kept) == len(texts)
    assert sum(shared in (t or "") for t in kept.values()) == 1 and kept[len(texts) - 1] == "" and kept[first] == texts[first]


def repeated_places(texts, length=50):
    """Brute force: the word places of each text in runs of words that an earlier text holds."""
    seen, found = set(), {}
    for i, t in enumerate(texts):
        words = t.split()
        runs = [tuple(words[k : k + length]) for k in range(len(words) - length + 1)]
        places = {k + n for k, r in enumerate(runs) if r in seen for n in range(length)}
        seen.update(runs)
        if places:
            found[i] = places
    return found


def found_places(docs):
    return {r.doc_id: {k for p in r.passages for k in range(p.start, p.end)} for r in passages.repeated_passages(docs).collect()}


def test_a_common_line_does_not_gather_in_one_group(spark, monkeypatch):
    monkeypatch.setattr(passages, "GROUP", 8)
    compare, largest = passages._compare, []

    def measured(suffixes, kind):
        largest.append(suffixes.groupBy("gram", "part").count().agg(F.max("count")).first()[0])
        return compare(suffixes, kind)

    monkeypatch.setattr(passages, "_compare", measured)
    line = prose(902, 45)
    texts = [f"{prose(1000 + i % 190, 30)} {line} {prose(2000 + i % 190, 30)}" for i in range(200)]
    assert found_places(made(spark, texts)) == repeated_places(texts)
    assert max(largest) < 40


def test_short_copies_with_a_common_ending_are_found_whole(spark):
    endings = [prose(910 + i, 30) for i in range(5)]
    own = [f"{prose(3000 + i, 25)} {endings[i % 5]}" for i in range(150)]
    texts = own + own[:60] + [f"{prose(4000 + i, 20)} {endings[i % 5]} {prose(4100 + i % 7, i)}" for i in range(60)]
    texts += [f"{prose(i, 40)} {' '.join(['again and'] * 60)} {prose(i % 5, 60)}" for i in range(40)]
    assert found_places(made(spark, texts)) == repeated_places(texts)


def test_texts_that_repeat_themselves_keep_a_suffix_in_every_run():
    rng = random.Random(7)
    for _ in range(300):
        unit = [rng.randrange(1 << 62) for _ in range(rng.randrange(1, 45))]
        words = np.array(([rng.randrange(1 << 62) for _ in range(60)] + unit * 9 + [rng.randrange(1 << 62) for _ in range(60)]), dtype="u8")
        kept = dict(zip(*(x.tolist() for x in passages.kept_suffixes(words))))
        for start in range(len(words) - 49):
            alone = passages.kept_suffixes(words[start : start + 50])[1][0]
            assert any(kept.get(k) == alone for k in range(start, start + 39))


def test_repeated_words_equal_brute_force():
    rng = random.Random(4)
    for _ in range(500):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(50))]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
        assert divergence.repeated_words(words) == len(inside)


def test_divergence_keeps_prose_and_drops_markup(spark):
    texts = ODD + [prose(i, 150) for i in range(20)] + [" ".join(w + "###&&&" for w in prose(i, 150).split()) for i in range(3)]
    docs = made(spark, texts)
    references = divergence.language_references(docs.where((F.col("doc_id") >= len(ODD)) & (F.col("doc_id") < len(ODD) + 20)))
    rows = {r.doc_id: r for r in divergence.judge(docs, references).collect()}
    assert all(rows[i].kept for i in range(len(ODD), len(ODD) + 20))
    assert not any(rows[i].kept for i in range(len(ODD) + 20, len(texts))) and not rows[0].kept and rows[0].n_words == 0
    assert divergence.judge(docs, {}).count() == len(texts) and divergence.language_references(docs.limit(0)) == {}


def test_language_references_count_every_word(spark):
    texts = [prose(i, 30) for i in range(60)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, 1)
    try:
        found = divergence.language_references(made(spark, texts))["en"]
    finally:
        spark.conf.set(setting, usual)
    words = Counter(" ".join(texts).split())
    assert found["all"] == {"": 1800}
    assert found["word"] == dict(sorted(words.items(), key=lambda x: (-x[1], x[0]))[: divergence.COMMON_WORDS])


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=(400, 8)), np.ones((150, 8))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 256)
    whole = np.floor(x.astype("f4").astype("f8") * 256)
    found: dict[int, list] = {}
    for r in vector_search.nearest(vectors, vectors.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.id))
    for q in range(0, len(x), 50):
        best = sorted((-s, i) for i, s in enumerate((whole @ whole[q]).astype(int)) if i != q)[:5]
        assert found[q] == [(-s, i) for s, i in best]
    assert vector_search.nearest(vectors.limit(0), vectors.limit(0), 5).count() == 0
    few = vectors.where("id < 3")
    assert vector_search.nearest(few, few, 5).count() == 6


def test_vectors_go_only_to_query_blocks_that_visit_them(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 4)
    visited, sent = vector_search._visited, []

    def counted(stored, visits):
        rows = visited(stored, visits)
        sent.append((rows.count(), visits.select("block").distinct().count()))
        return rows

    monkeypatch.setattr(vector_search, "_visited", counted)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(10, 8))[np.arange(1000) % 10] * 5 + rng.normal(size=(1000, 8)) * 0.1
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = vector_search.quantised(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), 256)
    whole = np.floor(x * 256)
    found: dict[int, list] = {}
    for r in vector_search.nearest(vectors, vectors.where("id % 9 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.id))
    assert found == {q: sorted((-s, i) for i, s in enumerate((whole @ whole[q]).astype(int)) if i != q)[:5] for q in range(0, 1000, 9)}
    (at_home, blocks), (beyond, _) = sent
    assert blocks > 20 and at_home < 2 * 1000 and beyond < 0.5 * 1000 * blocks


def said(conv, *texts):
    """A made-up chat; user and assistant take turns."""
    return [(conv, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)]


def test_only_the_longest_snapshot_stays(spark):
    log = said(1, "hi") + said(2, "hi", "hello") + said(3, "hi", "hello", "bye") + said(4, "hi", "hello", "bye") + said(5, "hi", "other")
    log += said(6, None) + [(7, None, None, "x <|system|> y")] + [(None, 0, "user", "lost")] + said(5, "hi")
    chats = spark.createDataFrame(log, "conv_id long, turn long, role string, text string")
    kept = {r.conv_id: r.rendered for r in conversations.training_chats(chats).collect()}
    assert set(kept) == {3, 5, 6, 7}
    assert kept[5] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nother\n<|end|>\n" and "x <system> y" in kept[7]
    assert conversations.training_chats(chats.limit(0)).count() == 0
    assert sorted((r.part, r.turns) for r in conversations.training_chats(chats, 2).where("conv_id = 3").collect()) == [(0, 2), (1, 1)]


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_language_on_held_out_texts(spark, corpus):
    docs, _ = corpus
    held = in_split(F.col("doc_id"), 4, 2)
    model = language_id.train(docs.where(~held), per_language=200)
    found = language_id.identify(docs.where(held), model)
    right, reliable = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.avg(F.col("reliable").cast("int"))).first()
    assert right > 0.99 and reliable > 0.98
    odd = language_id.identify(made(spark, [None, "", "12 !!"]), model).collect()
    assert [(r.lang_pred, r.score, r.reliable) for r in odd] == [("und", 0.0, False)] * 3
    assert language_id.identify(docs.limit(2), language_id.train(docs.limit(0))).first().lang_pred == "und"


def test_texts_in_a_language_never_learned_are_rejected(spark, corpus):
    docs, _ = corpus
    held = in_split(F.col("doc_id"), 4, 2)
    model = language_id.train(docs.where(~held & (F.col("lang") != "fr")), per_language=200)
    found = language_id.identify(docs.where(held), model).groupBy((F.col("lang") == "fr").alias("new")).agg(F.avg(F.col("reliable").cast("int")))
    shares = dict(found.where("new IS NOT NULL").collect())
    assert shares[True] < 0.2 and shares[False] > 0.98


def test_a_language_model_that_is_never_precise_enough_rejects_everything():
    buckets, weights = np.arange(5), np.ones(5)
    model = language_id.fit([(buckets, weights, lang) for lang in "ab" * 200], precision=1.01)
    assert model.least_confidence > 1


def test_quality_on_held_out_labels(spark, corpus):
    docs, labels = corpus
    held = in_split(F.col("doc_id"), 4, 2)
    model = neighbour_quality.train(docs, labels.where(~held), per_class=400)
    found = neighbour_quality.score(docs.select("doc_id", "text").join(labels.where(held), "doc_id"), model)
    assert found.agg(F.avg(((F.col("score") >= 0.7).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.97
    odd = neighbour_quality.score(made(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert neighbour_quality.score(docs.limit(2), neighbour_quality.train(docs, labels.limit(0))).count() == 2


def test_short_texts_are_judged_by_their_words(spark, corpus):
    docs, labels = corpus
    held = labels.where(in_split(F.col("doc_id"), 4, 2)).select("doc_id", "quality")
    found = divergence.judge(docs.join(held.select("doc_id"), "doc_id"), divergence.language_references(docs))
    short = found.where("n_words BETWEEN 20 AND 99 AND NOT base_failed").join(held, "doc_id").toPandas()
    good, bad = short[short["quality"] == 1], short[short["quality"] == 0]
    assert len(good) > 50 and good["kept"].mean() > 0.97
    assert len(bad) > 5 and bad["kept"].mean() < 0.2


def test_toxicity_on_held_out_labels(spark, corpus):
    docs, labels = corpus
    held = in_split(F.col("doc_id"), 3, 1)
    model = toxicity.train(docs, labels.where(~held))
    found = toxicity.score(docs.select("doc_id", "text").join(labels.where(held), "doc_id"), model).toPandas()
    caught, toxic = found["score"] >= 0.7, found["toxic"] == 1
    assert (caught & toxic).sum() > 0.88 * toxic.sum() and (caught & ~toxic).sum() <= 0.005 * (~toxic).sum()
    assert all(r.score < 0.7 for r in toxicity.score(made(spark, ODD), model).collect())
    wrong = labels.where(~held).withColumn("toxic", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 20 == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    misled = toxicity.score(docs.select("doc_id", "text").join(labels.where(held), "doc_id"), toxicity.train(docs, wrong)).toPandas()
    caught = misled["score"] >= 0.7
    assert (caught & toxic).sum() > 0.85 * toxic.sum() and (caught & ~toxic).sum() <= 0.01 * (~toxic).sum()
    assert toxicity.score(docs.limit(2), toxicity.train(docs, labels.limit(0))).first().score < 0.7


def test_rare_vocabularies_count_as_toxic_too(spark):
    """Insults here are made-up words.  One group of texts has very many of them, the other a single one."""
    common = [f"{a}{b}zorg{c}" for a in "bdfgk" for b in "aeiou" for c in ("ul", "em")]
    rows = []
    for i in range(600):
        plain = [f"word{(i * 7 + j) % 50}" for j in range(30)]
        insults = [common[(i + 5 * j) % 50] for j in range(20)] if i % 4 == 1 else ["quintrax"] if i % 12 == 3 else []
        rows.append((i, " ".join(plain + insults), int(bool(insults))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score(docs, toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))).collect()
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in found)
