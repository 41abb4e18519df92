"""Each operator against its plain-Python counterpart, an exact round trip or held-out accuracy.

All texts are made up for the tests. The odd rows hold nulls, empty texts, repeated ids and rows.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lake_export.llm import (chat, decontamination, line_runs, ngram_join, ngram_lm, pieces, quality_model,
                             quality_rules, secret_findings, sharding)
from lake_export.llm.components import components
from lake_export.llm.texts import SLICE_BYTES

from . import plain

SCHEMA = "doc_id long, text string, source string, n_words string, _row string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = text(15).replace("é", "e").replace("ß", "s")
    out = [(i, f"{text(rng.randint(1, 90))}\n{text(12)}") for i in range(60)]
    out += [(100 + i, f"{text(30)}\n  {shared.upper() if i % 2 else shared}\t\n{text(9)}") for i in range(8)]
    long = text(400).split()
    for i in range(25):  # near copies with one to forty words changed
        copy = list(long)
        for _ in range(rng.choice([1, 3, 8, 40])):
            copy[rng.randrange(400)] = rng.choice(words)
        out.append((200 + i, " ".join(copy)))
    return out + [(300, None), (301, ""), (302, " \n\t"), (303, "one"), (303, "one"), (303, "other words"),
                  (None, "lost id of a text"), (None, None), (304, "a b c d e f g h i j k l"), (304, "x " * 3000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "s", "clash", "clash") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_line_dedup(docs, rows, empty):
    kept = line_runs.drop_repeated_lines(docs, min_docs=5, min_chars=20)
    got = counted(kept, "doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
    named = [r for r in rows if r[0] is not None]
    assert Counter({k: v for k, v in got.items() if k[0] is not None}) == plain.line_dedup(named, 5, 20)
    assert sum(got.values()) == len(rows) and sum(k[2] for k in got) >= 7
    assert line_runs.drop_repeated_lines(empty).count() == 0


def test_runs_merge_by_level(spark):
    runs = line_runs.LineRuns(spark, fanout=2)
    for doc in range(5):
        runs.add(spark.createDataFrame([(1, 1, doc), (doc, 7, doc)], "h1 long, h2 long, doc long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    lines = spark.createDataFrame([(1, 1, d) for d in range(5)] + [(3, 7, 3)], "h1 long, h2 long, doc long")
    assert counted(runs.without_repeated(lines, 5), "h1", "doc") == Counter([(1, 4), (3, 3)])


def test_batches_lose_lines_that_the_runs_know(spark):
    schema = "h1 long, h2 long, doc long"
    runs = line_runs.LineRuns(spark, fanout=2)
    first = runs.admit(spark.createDataFrame([(1, 1, d) for d in (9, 8, 7)] + [(2, 2, 9)], schema), 3)
    second = runs.admit(spark.createDataFrame([(1, 1, 6), (2, 2, 6), (2, 2, 5), (1, 1, 10)], schema), 3)
    assert first.count() == 4 and counted(second, "h1", "doc") == Counter([(2, 6), (2, 5), (1, 10)])
    rest = runs.without_repeated(first.unionByName(second), 3)
    assert counted(rest, "h1", "doc") == Counter([(1, 10), (2, 9)])


@pytest.mark.parametrize("batches", [1, 3, 9])
def test_line_dedup_does_not_depend_on_batches(docs, rows, batches):
    kept = line_runs.drop_repeated_lines(docs.where("doc_id is not null"), min_docs=5, min_chars=20, batches=batches)
    got = counted(kept, "doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
    assert got == plain.line_dedup([r for r in rows if r[0] is not None], 5, 20)


def test_chats_read_back(spark):
    said = [(1, 1, "assistant", r"a\|b <|end|>" + "\n"), (1, 0, "user", "<|start|>user"), (1, 2, "assistant", None),
            (2, 0, None, "x"), (2, 0, None, "x"), (3, None, "assistant", "\\")]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    out = chat.format_chats(turns.withColumn("parts", chat.text_part(F.col("text"))))
    read = F.array_join(F.transform(chat.read_turns(F.col("formatted")),
                                    lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = chat.trained_text(F.col("segments"))
    got = {r[0]: tuple(r[1:]) for r in out.select("conv_id", "n_turns", F.sha2(read, 256), F.length(loss), F.sha2(loss, 256)).collect()}
    assert got == plain.chats(said)


def test_parts_become_placeholders(spark):
    parts = [("text", "see |", None, None, None, None, None), ("image", None, "a.png", 28, 15, None, None),
             ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2),
             ("other", "?", None, None, None, None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id int, turn int, role string, parts {chat.PARTS}")
    row = chat.format_chats(df).first()
    assert r"see \|<|image|><|audio|><|document|><|end|>" in row["formatted"]
    assert [(a["ref"], a["tokens"]) for a in row["attachments"]] == [("a.png", 4), ("b.wav", 38), ("c.pdf", 512)]
    assert row["attachment_tokens"] == 554


def test_quality_rules(spark, docs, rows, empty):
    out = quality_rules.judge(docs)
    got = counted(out, "doc_id", *(f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))
    assert got == Counter((d, *plain.counts(t)) for d, t in rows)
    assert quality_rules.judge(empty).count() == 0
    good = [(i, " ".join(f"word{(i * 7 + j) % 97}x" for j in range(60)), 1) for i in range(40)]
    poor = [(100 + i, t.upper() if i % 2 else t.replace(" ", " ### "), 0) for i, t, _ in good[:10]]
    judged = quality_rules.judge(spark.createDataFrame(good + poor, "doc_id int, text string, label int"))
    assert judged.where(F.col("kept") != (F.col("label") == 1)).count() == 0


def test_repeated_lines_count_by_their_words(spark):
    text = lambda i, n: " ".join(f"word{(i * 7 + j) % 197}x" for j in range(n))
    plain_texts = [(i, text(i, 60)) for i in range(40)]
    made = [(100, f"Read more\n{text(3, 150)}\nRead more"), (101, "\n".join([text(5, 30)] * 3))]
    docs = spark.createDataFrame(plain_texts + made, "doc_id int, text string")
    judged = quality_rules.judge(docs).withColumn("vote", quality_rules.rule_votes(F.col("counts"))["repeated_lines"])
    got = {r["doc_id"]: (r["vote"], r["kept"]) for r in judged.where("doc_id >= 100").collect()}
    assert got == {100: (quality_rules.ABSTAIN, True), 101: (quality_rules.BAD, False)}


@pytest.mark.parametrize("block_bytes", [4 << 20, 200])
def test_benchmark_passages(spark, docs, rows, empty, block_bytes):
    long = rows[205][1] if len(rows) > 205 else rows[70][1]
    items = [(1, " ".join(long.split()[3:30])), (2, "ONE"), (3, None), (4, "c, d! e"), (4, "..."), (5, rows[5][1])]
    bench = spark.createDataFrame(items, "item_id int, text string")
    out = decontamination.find_benchmark(docs, bench, block_bytes=block_bytes)
    got = counted(out, "doc_id", F.col("n_words"), "n_hit", F.size("hit_items"), F.sha2(F.array_join("hit_items", ","), 256), "contaminated")
    assert got == plain.contamination(rows, items)
    assert decontamination.find_benchmark(docs, bench.limit(0)).where("contaminated").count() == 0
    assert decontamination.find_benchmark(empty, bench).count() == 0


def test_shards_fit(spark, docs, rows, empty):
    copies = spark.createDataFrame([(1, "same text")] * 300, "doc_id long, text string")
    for table, limit in ((docs, 3000), (copies, 100)):
        out = sharding.assign_shards(table, limit)
        sizes = out.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n"), F.count("*").alias("docs"),
                                         F.first("shard_bytes").alias("told"))
        assert out.count() == table.count()
        assert sizes.where((F.col("n") > limit) & (F.col("docs") > 1) | (F.col("n") != F.col("told"))).count() == 0
    assert sharding.assign_shards(empty).count() == 0


def test_secret_findings(spark, docs, empty):
    key = "9f14a7029c8514dfe98aba92898d323168e199da"  # made up
    texts = [(i, f'token = "{key[i:] + key[:i]}" and order {4068516892505468 + i} done', "src") for i in range(30)]
    found = secret_findings.find_candidates(spark.createDataFrame(texts, "doc_id int, text string, source string"))
    assert found.count() == 60
    label = F.col("finding").rlike("^[0-9a-f]{40}$").cast("int")
    judged = secret_findings.judge_findings(found, found.where("doc_id < 20").withColumn("label", label))
    assert judged.where(F.col("is_secret") != (label == 1)).count() == 0
    assert secret_findings.judge_findings(found, found.limit(0).withColumn("label", label)).where("probability = 0.5").count() == 60
    assert secret_findings.find_candidates(empty).count() == 0


def test_dotted_tokens_and_url_passwords_are_candidates(spark):
    token = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.c2lnbmF0dXJlLW1hZGUtdXA0"  # all made up for the test
    texts = [(1, f"Bearer {token}."), (2, "postgres://reader:pa$$w0rd!@db.local/x"), (3, "no key. 1.5 of 2.5, see a.b")]
    found = secret_findings.find_candidates(spark.createDataFrame(texts, "doc_id int, text string").withColumn("source", F.lit("")))
    assert counted(found, "doc_id", "finding", "after") == Counter([(1, token, "."), (2, "pa$$w0rd!", "@db.local/x")])


def test_clashing_columns_come_back_unchanged(spark, rows):
    names = ["body", "doc", "row", "_kept", "_lines", "_doc", "_body", "slot", "_shard", "_bits", "size", "key"]
    table = spark.createDataFrame([(*r, *(f"{n}{i}" for n in names)) for i, r in enumerate(rows)],
                                  ", ".join(["doc_id long, text string", *(f"{n} string" for n in names)]))
    own = counted(table, *names)
    lines = line_runs.drop_repeated_lines(table, min_docs=5, min_chars=20)
    assert counted(lines, *names) == own and lines.columns == [*table.columns, "n_lines", "n_dropped"]
    assert counted(sharding.assign_shards(table, 3000), *names) == own
    kept = ngram_join.keep_one(table)
    assert not counted(kept, *names) - own and 0 < kept.count() < len(rows)


def test_quality_model(spark, empty):
    rng = random.Random(2)
    make = lambda good: " ".join(("word" if good else "W!!") + rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.randint(20, 90)))
    rows = [(i, make(i % 3), int(i % 3 > 0)) for i in range(600)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.where("doc_id < 400").select("doc_id", "quality")
    out = quality_model.score_documents(table.drop("quality"), labels).join(table, "doc_id").where("doc_id >= 400").toPandas()
    assert (out["predicted"] == out["quality"]).mean() > 0.97 and out["score"].between(0, 1).all()
    assert quality_model.score_documents(table, labels.limit(0)).where("score = 0.5").count() == 601
    assert quality_model.score_documents(empty, labels).count() == 0


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, rows, empty, n, percent):
    want = plain.near_groups(rows, n, percent)
    assert counted(ngram_join.near_duplicates(docs, n, percent), "doc_id", "n_shingles", "component_id") == want
    kept = ngram_join.keep_one(docs, n, percent)
    # One row of each group, the first of its smallest id; rows without words all stay.
    leaders = Counter(k[2] for k in want if k[1])
    stays = Counter(set(leaders) | {303, 304}) + Counter(k[0] for k in want.elements() if not k[1])
    stays += Counter([303, 304])  # two unlike texts share each of these ids
    assert counted(kept, "doc_id") == Counter({(d,): c for d, c in stays.items()}) and kept.columns == docs.columns
    assert ngram_join.near_duplicates(empty, n, percent).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (100, 95), (7, 7)]
    got = counted(components(spark.createDataFrame(edges, "u long, v long")), "node", "root")
    assert got == Counter([(i, 0) for i in range(41)] + [(i, 90) for i in (90, 95, 100)])


def test_pieces_like_the_library(docs, empty):
    sentencepiece = pytest.importorskip("sentencepiece")
    from sentencepiece import sentencepiece_model_pb2

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = pieces.load_pieces(path)
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    for piece, score in zip(model.pieces, own.scores):
        piece.score = float(score)
    model.trainer_spec.model_type = 1  # the same pieces and scores as a unigram model
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ["", " ", "Hello  world ", "naïve 日本語 😀\n\tend", "the quick brown fox " * 50]
    assert [x.tolist() for x in pieces.encode_texts([t.encode() for t in texts], own, {})] == library.encode(texts)
    out = pieces.decode(pieces.encode(docs, path), path)
    assert out.where(~F.col("decoded").eqNullSafe(F.col("text"))).count() == 0
    assert pieces.decode_ids(pieces.encode_texts(["▁x▁".encode()], own, {})[0].tolist(), own) == "▁x▁"
    assert pieces.encode(empty, path).count() == 0


def test_pieces_are_given_out_in_slices():
    own = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", *[f"text {i} " * (SLICE_BYTES // 25) for i in range(6)]]
    encoded = list(pieces.encode_batches(iter([pa.array([], pa.string()), pa.array(texts)]), own))
    assert len(encoded) > 1 and sum(map(len, encoded)) == len(texts)
    decoded = list(pieces.decode_batches(iter([pa.concat_arrays(encoded), pa.array([None], pa.list_(pa.int32()))]), own))
    assert [t for batch in decoded for t in batch.to_pylist()] == ["", *texts[1:], None]
    assert max(sum(map(len, batch.drop_null().to_pylist())) for batch in decoded) <= SLICE_BYTES


@pytest.mark.parametrize("text", ["random letters", "characters", "x" * 9000, "=" * 9000, "ab" * 5000, "\U0001f600é" * 2000])
def test_long_words_are_split_like_short_ones(text):
    own = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(5)
    letters = {"random letters": "abcdefghijklmnopqrstuvwxyz0123456789+/", "characters": [chr(c) for c in range(0x4E00, 0x5E00)]}
    text = "".join(rng.choices(letters[text], k=9000)) if text in letters else text
    word = pieces.MARK + text.encode()
    whole = pieces.best_paths([word], own)[0]
    path = pieces.long_path(word, own, chunk=600)
    score = lambda ids: own.scores[np.frombuffer(ids, np.int32)].sum(dtype=float)
    assert score(path) >= score(whole) - 1e-6  # rounding may prefer another of two equal splits
    assert pieces.decode_ids(np.frombuffer(path, np.int32).tolist(), own) == text


def test_language_model(docs, rows, empty):
    training = [t for d, t in rows if (d or 0) % 5]
    out = ngram_lm.score_texts(docs, docs.where(F.coalesce("doc_id", F.lit(0)) % 5 != 0), exact_words=50)
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:4], round(r[4], 6))
    got = sorted(key(r) for r in out.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score").collect())
    assert got == sorted(key(r) for r in plain.unigram_scores(rows, training))
    near = out.where("doc_id between 200 and 224").agg(F.avg(F.col("score") - F.col("base_score"))).first()[0]
    assert near > 100 and out.where("score > 0").count() == 0
    assert ngram_lm.score_texts(docs, empty).count() == len(rows) and ngram_lm.score_texts(empty, docs).count() == 0


def test_language_model_keeps_all_counts_in_small_volumes(docs):
    scores = lambda **limit: sorted(counted(ngram_lm.score_texts(docs, docs, **limit), F.coalesce("doc_id", F.lit(-1)), "score"))
    assert scores(exact_words=50, max_bytes=4 << 10) == scores(exact_words=50) == scores(exact_words=1) == scores()


def test_language_model_knows_bigrams_seen_once(spark):
    words = [f"w{i}" for i in range(200)]
    made = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(words[::-1]))], "doc_id long, text string")
    score = dict(ngram_lm.score_texts(made, made.where("doc_id = 0").unionByName(
        made.selectExpr("doc_id", "'w1 w1 w1' AS text"))).select("doc_id", "score").collect())
    assert score[0] > score[1] + 20


def test_unigram_share_averages_to_the_unseen_share():
    histogram = [(0, 900, 900), (3, 50, 500), (9, 2, 1400)]
    shares = []
    for unseen in (0.1, 0.4, 0.8):
        m = ngram_lm.unigram_backing(histogram, unseen)
        shares.append(sum(tokens * m / (tokens / words + m) for _, words, tokens in histogram) / 2800)
    assert shares == pytest.approx([0.1, 0.4, 0.8])
    assert ngram_lm.unigram_backing([], 1.0) > 0


def test_language_model_prefers_likely_held_out_order(spark):
    rng = random.Random(4)
    follow = {f"w{i}": [f"w{rng.randrange(60)}" for _ in range(3)] for i in range(60)}

    def walk(n):
        word, out = "w0", []
        for _ in range(n):
            word = rng.choice(follow[word])
            out.append(word)
        return " ".join(out)

    made = spark.createDataFrame([(i, walk(80)) for i in range(60)], "doc_id long, text string")
    out = ngram_lm.score_texts(made, made.where("doc_id < 50")).where("doc_id >= 50")
    assert out.where("score <= base_score + 20").count() == 0 and out.count() == 10


def test_filter_never_forgets():
    grams = np.random.default_rng(3).integers(0, 2**63, 1000).astype(np.uint64)
    assert (ngram_lm.levels(np.zeros(64, np.uint8), grams) == 0).all()


def test_common_grams_are_counted_over_all_texts(spark):
    """Made-up texts: a phrase is common from the twelfth of 30,000 texts on, wherever these are."""
    texts = ["alpha beta gamma"] * 12 + ["delta epsilon zeta"] * 11 + [f"a{i} b{i} c{i}" for i in range(29_977)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ngram_join.common_grams(docs, 3)
    assert np.flatnonzero(found).tolist() == (ngram_join.gram_set(b"alpha beta gamma", 3) >> np.uint64(42)).tolist()
