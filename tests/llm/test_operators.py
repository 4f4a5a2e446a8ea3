"""Each operator against a brute-force version on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import zlib

import pytest

WORDS = ["the", "of", "stone", "river", "cloud", "amber", "quiet", "north", "paper", "lamp", "window", "seven", "Été", "ñandú"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", ".\n", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base, shared = prose(1, 300), prose(2, 120)
    rows = [(1, base), (2, base), (3, base.replace("river", "delta", 2)), (4, prose(3, 80) + " " + shared),
            (5, shared + " " + prose(4, 90)), (6, None), (7, ""), (8, "Word"), (9, "a" * 1500), (10, "two words"),
            (11, 'token = "abcd1234EFGH" and secret=token: xyzabc'), (12, "日本語 のテキスト 😀 " * 20), (None, prose(5, 50)),
            (8, "Word"), (13, " \t\n ")]
    return [(i, t, "s" if n % 3 else None, "x") for n, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    """A folder whose documents carry an extra column with a name that operators use themselves."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(texts, "doc_id long, text string, source string, lang string").selectExpr(
        "*", "1 as size", "'z' as shard").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def by_row(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def sha(raw) -> str:
    return hashlib.sha256(raw if isinstance(raw, bytes) else raw.encode()).hexdigest()


def test_repeats(spark, folder, texts):
    from balancete.llm.repeats import TASK_PASSAGES, repeat_report, repeated_passages

    raws = [(t or "").encode() for _, t, *_ in texts]
    count = collections.Counter(r[k: k + 400] for r in raws for k in range(len(r) - 399))
    want = []
    for (i, *_), r in zip(texts, raws):
        gone = set()
        for k in range(len(r) - 399):
            if count[r[k: k + 400]] > 1:
                gone.update(range(k, k + 400))
        want.append((i, len(r), len(gone), sum(k - 1 not in gone for k in gone), sha(bytes(b for k, b in enumerate(r) if k not in gone))))
    assert by_row(repeat_report(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(want, key=repr)
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def covered(limit):
        return {r["doc"]: {b for s in r["spans"] for b in range(s["start"], s["end"])} for r in repeated_passages(docs, 400, limit).collect()}
    assert covered(0) == covered(TASK_PASSAGES)


def test_tokens_match_the_library(spark, folder, texts):
    from tokenizers import Tokenizer

    from balancete.llm.bpe import token_report

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for i, t, *_ in texts:
        ids = library.encode(t or "", add_special_tokens=False).ids
        want.append((i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert by_row(token_report(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(want, key=repr)


def test_long_words_stream_like_the_library():
    from tokenizers import Tokenizer

    from balancete.llm.bpe import WordTokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own, rng = Tokenizer.from_file(path), WordTokenizer(path), random.Random(4)
    for letters in ("ae", "the", "ainorst", "aéß"):
        text = "".join(rng.choice(letters) for _ in range(2000)) + "<|endoftext|>Σ's"
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert own.decode(own.encode("Hello, WORLD it's 42")) == "hello , world it 's 4 2"


def test_fingerprints(spark, folder, texts):
    from balancete.llm.fingerprints import fingerprint_report, differing, paragraph_digests, sketches

    rows = {r["doc_id"]: r for r in fingerprint_report(spark, folder).collect()}
    order = sorted(((i, t or "") for i, t, *_ in texts if i is not None and i != 8), reverse=True)
    for (i, t), (_, after) in zip(order, order[1:]):
        if i not in (9, 1):  # their successors are the repeated row and the row without id
            edit = t[: len(t) - len(t) // 3] + after[: len(t) // 3]
            assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(t), sha(edit)), i
    assert rows[1]["fingerprint"] == rows[2]["fingerprint"] and rows[2]["near_next"] == 1.0
    many = [t for _, t, *_ in texts] + [prose(9, 5000)]
    for a in many[:5] + many[-1:]:
        for b in many:
            left, right = set(paragraph_digests(a).tolist()), set(paragraph_digests(b).tolist())
            found = differing(sketches([a]), sketches([b]))[2][0]
            assert set(found.tolist()) == left ^ right


def test_mix_comes_near_its_targets(spark):
    from balancete.llm.mixing import mix_sources

    rng = random.Random(2)
    rows = [(i, None if i % 5 == 4 else "abbcd"[i % 5], rng.randint(0, 40)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mix_sources(docs).collect()
    assert {(r["doc_id"], r["copies"]) for r in found} == {(r["doc_id"], r["copies"]) for r in mix_sources(docs.repartition(7)).collect()}
    taken, target = collections.Counter(), {r["source"]: r["target"] for r in found}
    for r in found:
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    assert math.isclose(sum(target.values()), sum(n for *_, n in rows))
    assert all(abs(taken[s] - target[s]) <= 80 for s in target)
    assert mix_sources(docs.limit(0)).count() == 0
    clashing = mix_sources(docs.selectExpr("*", "'x' as target", "7 as source_size", "0 as copies"))
    assert {r["doc_id"]: (r["target"], r["copies"]) for r in clashing.collect()} == {r["doc_id"]: (r["target"], r["copies"]) for r in found}


def test_near_duplicates(spark, folder, texts):
    from balancete.llm.near_duplicates import near_duplicate_report, without_near_duplicates

    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[k: k + 3]) for k in range(max(1, len(w) - 2))} if w else set()

    want = []
    for i, t, *_ in texts:
        own = shingles(t)
        near = [j for j, u, *_ in texts if j is not None and own and 100 * len(own & shingles(u)) >= 85 * len(own | shingles(u))]
        want.append((i, len(own), min(near, default=i)))
    found = near_duplicate_report(spark, folder)
    assert by_row(found, "doc_id", "n_shingles", "component_id") == sorted(want, key=repr)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert by_row(kept, "doc_id") == sorted([(i,) for i in (1, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, None)], key=repr)


def test_shards(spark, folder, texts):
    from balancete.llm.sharding import permute, shard_report

    for n in (1, 2, 5, 1000):
        assert sorted(permute(range(n), n)) == list(range(n))
    rows = shard_report(spark, folder).collect()
    places = sorted((r["slot"], r["shard"]) for r in rows)
    assert places == [(k // 16, k % 16) for k in range(len(texts))]
    assert {r["text_crc32"] for r in rows} == {zlib.crc32((t or "").encode()) for _, t, *_ in texts}


def test_languages_on_held_out_texts(spark):
    from balancete.llm.languages import fit, language_of

    letters = {"aa": "etaoin", "bb": "etaxyz", "cc": "ouqwrk", "dd": "аеиост"}
    rows = [(lang, " ".join("".join(random.Random(9 * k + j).choices(a, k=5)) for j in range(30)))
            for lang, a in letters.items() for k in range(40)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    odd = spark.createDataFrame([("und", None), ("und", "12 34"), ("und", "½ ² ①"), ("und", "")], "lang string, text string")
    model = fit(docs.filter("crc32(text) % 4 != 2"))
    found = docs.filter("crc32(text) % 4 = 2").union(odd).select("lang", language_of("text", model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in found) >= 0.95 * len(found)
    assert {r["p"]["lang"] for r in found if r["lang"] == "und"} == {"und"}
    assert language_of("text", fit(docs.limit(0))) is not None


def test_secrets(spark, folder):
    from balancete.llm.secret_scan import redact_secrets, secret_report, secret_spans

    rows = {r["doc_id"]: r for r in secret_report(spark, folder).collect()}
    assert (rows[11]["n_assign"], rows[11]["base_sha256"]) == (1, sha("assign:0:21")) and rows[6]["spans"] == ""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kinds = lambda t: [k for _, k, _ in secret_spans(t, path, 1.75)]
    assert 1 in kinds("key AKIA" + "Q7" * 9)
    assert 3 in kinds("see xK9vQ2mZ7pL4wR8tB3nY6cF1") and kinds("internationalization_settings") == []
    assert kinds("id 123e4567-e89b-12d3-a456-426614174000") == [] and kinds("f" * 8 + "0123456789abcdef") == [2]
    clean = {r["doc_id"]: r["text"] for r in redact_secrets(spark.read.parquet(f"{folder}/documents.parquet")).collect()}
    assert clean[11].startswith("[secret]") and clean[6] is None


def test_quality_counts(spark, folder, texts):
    from balancete.llm.quality import quality_report, repeated_window_words

    for seed in range(20):
        words = [random.Random(seed + k).choice("abc").encode() for k in range(40)]
        runs = collections.Counter(tuple(words[k: k + 5]) for k in range(36))
        inside = {k + j for k in range(36) if runs[tuple(words[k: k + 5])] > 1 for j in range(5)}
        assert repeated_window_words(words) == len(inside)
    rows = {r["doc_id"]: r for r in quality_report(spark, folder).collect()}
    for i, t, *_ in texts:
        words = (t or "").encode().split()
        lines = [x for x in (t or "").split("\n") if x.strip()]
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_dup_lines"]) == (
            len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)))
    assert rows[4]["kept"] and not rows[6]["kept"] and rows[10]["base_failed"]


def test_quality_tokenises_a_word_once_for_neighbouring_texts(monkeypatch):
    from balancete.llm import quality

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    real = quality._pieces(path)
    asked = []

    class Counting:
        def encode(self, words, **options):
            asked.append(list(words))
            return real[0].encode(words, **options)

    texts = ["the river rises", None, "", " \n\t", "the río the río 🦊", "the river\xa0rises", "x" * 90 + " the river", "the river"]
    alone = [next(quality.measure([t], path)) for t in texts]
    for t, figures in zip(texts, alone, strict=True):
        ids = [i for w in (t or "").encode().split() for i in real[0].encode(w.decode())]
        share = [n / len(ids) for n in collections.Counter(ids).values()]
        assert figures[9] == len(ids) and figures[7] == (sum(map(real[0].is_byte, ids)) / len(ids) if ids else None)
        assert figures[8] == (pytest.approx(-sum(x * math.log2(x) for x in share)) if ids else None)
    monkeypatch.setattr(quality, "_pieces", lambda path: (Counting(), *real[1:]))
    monkeypatch.setattr(quality, "_BLOCK_CHARS", 100)
    assert list(quality.measure(texts, path)) == alone
    assert [sorted(words) for words in asked] == [
        sorted({w.decode() for t in block for w in (t or "").encode().split()}) for block in (texts[:7], texts[7:])]


def test_quality_tells_junk_from_clean_labelled_texts(spark, sf_small):
    from balancete.llm.quality import quality_report

    judged = quality_report(spark, sf_small).join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id").filter("not base_failed")
    kept = {(r["quality"], r["kept"]): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert kept[0, False] > 20 and kept[1, True] > 300 and set(kept) == {(0, False), (1, True)}


def test_quality_rejects_signs_but_not_sentence_marks(spark):
    from balancete.llm.quality import good_documents

    # Made-up texts; the second and third are littered with signs on purpose.
    clean = ("\"Well,\" said the miller (an old man), \"it rains again; the river will rise!\" Nobody answered: they had "
             "heard it before - every spring, in fact. The boats were tied up at 7:30, and the lamps were lit.")
    rows = [(1, clean), (2, " | ".join(clean.split())), (3, "*** ".join(clean.split())), (4, clean + " It cost $5 & took 10%.")]
    assert {r["doc_id"] for r in good_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {1, 4}


def test_likelihoods(spark, folder, texts):
    from balancete.llm.likelihood import Lattice, likelihood_report

    tokens = [(i, (t or "").encode().lower().split() + [b""]) for i, t, *_ in texts]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    count = collections.Counter(w for i, t in tokens if not held(i) for w in t)
    total = sum(count.values()) + len(count) + 1
    want = [(i, held(i), len(t), sum(count[w] > 0 for w in t), round(sum(math.log10((count[w] + 1) / total) for w in t), 6)) for i, t in tokens]
    found = [(r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in likelihood_report(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)

    lattice = Lattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def every_way(text):
        return sum((math.exp(lattice.pieces[text[:k]]) * every_way(text[k:]) for k in range(1, len(text) + 1) if text[:k] in lattice.pieces), 0.0) if text else 1.0
    assert math.isclose(lattice.log_probability(b"stones"), math.log(every_way("▁stones")), rel_tol=1e-9)


def test_expected_pieces_match_every_segmentation():
    from balancete.llm.likelihood import Lattice

    lattice = Lattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def ways(text):
        return [[text[:k], *rest] for k in range(1, len(text) + 1) if text[:k] in lattice.pieces for rest in ways(text[k:])] if text else [[]]
    weights = [(w, math.exp(sum(lattice.pieces[p] for p in w))) for w in ways("▁stones")]
    want, found = collections.Counter(), collections.Counter()
    for way, weight in weights:
        for piece in way:
            want[piece] += 3 * weight / sum(x for _, x in weights)
    lattice.expected_counts(b"stones", 3, found)
    assert all(abs(found[p] / 2**20 - want[p]) < 1e-5 for p in {*want, *found})
    new = lattice.learned(found)
    assert math.isclose(sum(map(math.exp, [*new.pieces.values(), *new.bytes, new.end])), 1, rel_tol=1e-9)


def test_likelihood_learns_from_training_rows_only(spark):
    from balancete.llm.likelihood import score_documents

    def score(training_text, other_text):
        rows = [(1, "quartz lantern", False), (2, training_text, True), (3, other_text, False)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
        return {r["doc_id"]: r["score"] for r in score_documents(docs, docs["training"]).collect()}[1]
    plain = score("river " * 5000, "river")
    assert score("quartz lantern " * 2500, "river") > plain + 1
    assert score("river " * 5000, "quartz lantern " * 2500) == plain


def test_pipeline_over_odd_rows(spark, folder):
    import corpus_pipeline

    found = corpus_pipeline.run(spark, folder)
    assert found.columns[-2:] == ["token_ids", "decoded_text"]
    assert {r["doc_id"] for r in found.collect()} <= {1, 4, 5, 11, 12, None}
    assert all(name and callable(stage) for name, stage in corpus_pipeline.STAGES)


def test_near_duplicates_keep_different_documents_that_share_an_id(spark):
    from balancete.llm.near_duplicates import without_near_duplicates

    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("alfa", "beta", "gama"))
    rows = [(None, one), (None, two), (7, three), (7, one + " more"), (7, three), (8, three), (9, None), (9, None), (9, " ")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
        [(None, two), (7, three), (7, one + " more"), (9, None), (9, None), (9, " ")], key=repr)


def test_mixed_documents_take_what_the_mix_says(spark):
    from balancete.llm.mixing import mix_sources, mixed_documents, word_count

    rows = [(k // 2 if k < 8 else k, f"word{k // 2} " * (5 + k // 2), "ab"[k // 2 % 2]) for k in range(40)]
    rows += [(None, "no id here", None), (None, "another text without id", None), (99, None, "a"), (98, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = docs.withColumn("size", word_count())
    want = {(r.doc_id, r.text): r.n for r in mix_sources(sizes).groupBy("doc_id", "text").agg({"copies": "sum"})
            .withColumnRenamed("sum(copies)", "n").filter("n > 0").collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {(r.doc_id, r.text): r["count"] for r in mixed.groupBy("doc_id", "text").count().collect()} == want
    assert mixed_documents(docs.limit(0)).count() == 0


def test_the_mix_leaves_texts_where_they_are(spark, capsys):
    from balancete.llm.mixing import mix_sources, mixed_documents, word_count

    rows = [(k, f"word{k} " * (1 + k % 50), "abc"[k % 7 % 3]) for k in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "65536")
    try:
        mixed = mixed_documents(docs)
        mixed.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        want = {r.doc_id: r.copies for r in mix_sources(docs.withColumn("size", word_count())).filter("copies > 0").collect()}
        assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_mix_that_ends_between_repeated_rows(spark):
    from balancete.llm.mixing import mix_sources, mixed_documents, word_count

    rows = [(key, "one two three", source) for source in ("a", "b", None) for key in (1, None) for _ in range(11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    count = lambda table: {(r.doc_id, r.source): r.n for r in table.collect() if r.n}
    want = count(mix_sources(docs.withColumn("size", word_count())).groupBy("doc_id", "source").agg({"copies": "sum"}).withColumnRenamed("sum(copies)", "n"))
    assert count(mixed_documents(docs).groupBy("doc_id", "source").count().withColumnRenamed("count", "n")) == want
