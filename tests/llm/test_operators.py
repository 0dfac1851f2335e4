"""Corpus operators against plain versions, over small made-up texts with odd rows."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamenrich.llm import (
    decontaminate,
    fingerprint,
    language,
    language_model,
    near_duplicates,
    packing,
    quality,
    repeats,
    token_counts,
    toxicity,
)
from streamenrich.llm.suffixes import suffix_array

PASSAGE = "a passage of well over fifty bytes that several of the documents share word by word"
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = {1: BASE, 2: BASE, 3: BASE.replace("word59", "other"), 4: None, 5: "", 6: " \n ", 7: "short",
         8: f"Start. {PASSAGE} end", 9: f"{PASSAGE} and more", 10: "é" * 70, 11: "x" * 5000,
         12: " ".join(f"w{i * i}" for i in range(3000)), 13: "<|endoftext|>  two\n\n three"}


@pytest.fixture(scope="module")
def docs(spark):
    # score and n_tokens clash with result columns on purpose.
    return spark.createDataFrame([(i, t, "en", 0.5, "n") for i, t in TEXTS.items()],
                                 "doc_id long, text string, lang string, score double, n_tokens string")


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_empty_tables(docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert fingerprint.fingerprints(none).count() == 0
    assert language.detect(none, language.learn(none)).count() == 0
    assert language_model.score(none, language_model.learn(none), F.lit(True)).count() == 0
    one = language_model.score(docs.where("doc_id = 7"), language_model.learn(none), F.lit(True)).first()
    assert (one.n_tokens, one.n_known, one.train_tokens) == (2, 0, 0)


def test_phrases_and_near_words(spark, docs):
    items = spark.createDataFrame([("a", PASSAGE), ("b", "SHORT!"), ("c", None), ("d", "nowhere to be seen")],
                                  "item_id string, text string")
    found = rows(decontaminate.contamination(docs, items))
    assert found[8].n_hit == len(PASSAGE.split()) and found[8].items == ["a"]
    assert found[7].items == ["b"] and found[4].n_words == 0 and found[1].n_hit == 0
    index = decontaminate.build_index(docs)
    near = rows(decontaminate.find_near(index, {"q": "documents passage"}, 9))
    assert [i for i, r in near.items() if r["items"]] == []
    near = rows(decontaminate.find_near(index, {"q": "documents passage"}, 10))
    assert sorted(i for i, r in near.items() if r["items"]) == [8, 9]


def test_contamination_is_the_same_with_many_blocks_of_items(spark):
    docs = spark.createDataFrame([(1, "red green"), (1, "blue red"), (None, "red green"), (None, "red green")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", "red"), ("b", "green"), ("c", "blue")], "item_id string, text string")
    one, many = (sorted(map(str, decontaminate.contamination(docs, items, block_bytes=size).collect()))
                 for size in (1 << 20, 3))
    assert one == many and len(one) == 4


def test_short_benchmark_items_drop_documents_with_such_a_line(spark, run_dir):
    long = "één two, three four five six seven eight nine 10"
    spark.createDataFrame([("a", "Paris"), ("b", long), ("c", long[:-3]), ("d", None), ("e", "?")],
                          "item_id string, text string").write.parquet(f"{run_dir}/benchmark.parquet")
    texts = ["We met in Paris.", f"So {long}!", f"So {long[:-3]}.", f"First\n {long[:-3].replace('t', 'T')}!\n", "?",
             None, "PARIS"]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string").selectExpr(
        "*", "'en' AS lang", "'x' AS source", "length(text) AS n_chars")
    assert set(rows(corpus_pipeline.drop_contaminated(spark, docs, run_dir))) == {1, 3, 5, 6}


def test_a_document_in_three_known_languages_stays(spark, run_dir):
    texts = [("aa ab ba bb " * 9, "a"), ("cc cd dc dd " * 9, "b"), ("ee ef fe ff " * 9, "c"),
             ("aa ab ba bb " * 4 + "cc cd dc dd " * 3 + "ee ef fe ff " * 3, None), ("12 !", "a"), (None, None)]
    docs = spark.createDataFrame([(k, t, lang, "x", 1) for k, (t, lang) in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    assert set(rows(corpus_pipeline.keep_known_languages(spark, docs, run_dir))) == {0, 1, 2, 3}


def test_near_duplicates(docs):
    found = rows(near_duplicates.near_duplicates(docs))
    assert [found[i].component_id for i in (1, 2, 3)] == [1, 1, 1]
    assert all(found[i].component_id == i for i in TEXTS if i > 3)
    assert found[1].n_shingles == 56 and found[4].n_shingles == 0 and found[7].n_shingles == 1


def test_token_counts(docs):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode = SentencePieceProcessor(model_file=model).encode
    found = rows(token_counts.count_tokens(docs, model))
    assert {i: found[i].n_tokens for i in TEXTS} == {i: len(encode(t or "")) for i, t in TEXTS.items()}


def test_fingerprints(docs):
    found = rows(fingerprint.fingerprints(docs))
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint
    assert found[1].near_next == 1.0 and found[2].near_next > 0.8 and found[7].near_next == 0.0
    assert found[13].edited_text == TEXTS[13][:-(len(TEXTS[13]) // 2)] + BASE[:len(TEXTS[13]) // 2]
    a, b = fingerprint.PrefixHashes.of("xxabcdeyy"), fingerprint.PrefixHashes.of("abcdez")
    assert a.common_extension(2, b, 0) == 5 and a.span(2, 7) == b.span(0, 5)


def test_languages(spark):
    learn = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"),
                                   (3, "ignored", None)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "the dog and the cat"), (2, "die Katze und der Hund"),
                                   (3, "12 34 !"), (4, None)], "doc_id long, text string")
    found = rows(language.detect(asked, language.learn(learn)))
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]


def test_a_text_in_four_languages(spark):
    # Made-up languages without a common letter.
    source = np.random.default_rng(4)
    words = {name: ["".join(source.choice(list(letters), 5)) for _ in range(40)]
             for name, letters in (("a", "abcd"), ("b", "efgh"), ("c", "ijkl"), ("d", "mnop"), ("e", "qrst"))}
    learn = spark.createDataFrame([(k, " ".join(w * 5), name) for k, (name, w) in enumerate(words.items())],
                                  "doc_id long, text string, lang string")
    mixed = " ".join(w for name in "abcd" for w in words[name][:{"a": 40, "b": 30, "c": 20, "d": 10}[name]])
    asked = spark.createDataFrame([(1, mixed), (2, " ".join(words["e"]))], "doc_id long, text string")
    found = rows(language.detect(asked, language.learn(learn)))
    assert found[1].languages == pytest.approx({"a": 0.4, "b": 0.3, "c": 0.2, "d": 0.1}, abs=0.02)
    assert found[2].languages == pytest.approx({"e": 1.0})


def test_language_model_baseline(docs):
    tree = language_model.learn(docs.where("doc_id < 9"))
    found = rows(language_model.score(docs, tree, F.col("doc_id") < 9))
    count = Counter(w for i, t in TEXTS.items() if i < 9
                    for w in [*(t or "").encode().lower().split(), b"\n"])
    total = sum(count.values())
    for i, text in TEXTS.items():
        words = [*(text or "").encode().lower().split(), b"\n"]
        want = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert found[i].base_score == pytest.approx(want) and found[i].n_tokens == len(words)
        assert found[i].score <= 0


def plain_tree_score(texts, scored, least=8, divergence=8.0):
    """log10 chance of a text, token by token, under a suffix tree held in dictionaries."""
    split = lambda t: (*t.lower().split(), "\n")
    n = Counter(w[k - size:k + 1] for w in map(split, texts) for size in range(4)
                for k in range(size, len(w)))
    single = {g[0]: x for g, x in n.items() if len(g) == 1}
    total, unseen = sum(single.values()), max(0.6 * len(single), 1)
    own, escape = {}, {}

    def chance(context, word):
        if not context:
            return (single[word] - 0.6 if word in single else unseen) / total
        below = chance(context[1:], word)
        return own.get((*context, word), below * escape[context]) if context in escape else below

    for size in (1, 2, 3):
        told = {}
        for gram, times in n.items():
            if len(gram) == size + 1 and times >= least:
                told.setdefault(gram[:-1], []).append(gram)
        for context, grams in told.items():
            share = {g: (n[g] - 0.6) / n[context] for g in grams}
            # A run's own chance one level down, or what is told there about it.
            below = {g: chance(g[1:-1], g[-1]) for g in grams}
            rest = ((1 - min(sum(share.values()), 1 - 0.6 / n[context]))
                    / max(1 - sum(below.values()), 0.01))
            gain = sum(n[g] * math.log(share[g] / below[g]) for g in grams) + (
                n[context] - sum(n[g] for g in grams)) * math.log(rest)
            if gain >= divergence:
                escape[context] = rest
                own.update(share)
    words = split(scored)
    return sum(math.log10(chance(words[max(0, k - 3):k], w)) for k, w in enumerate(words))


def test_language_model_equals_a_plain_tree(spark):
    texts = ["the cat sat on the mat"] * 9 + ["a cat ran", "on the hill the dog sat"] * 12 + [
        "the dog ran on the mat", "never seen but once"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = F.col("doc_id") < len(texts) - 1
    found = rows(language_model.score(docs, language_model.learn(docs.where(learned)), learned))
    for i in (0, 9, 10, len(texts) - 2, len(texts) - 1):
        assert found[i].score == pytest.approx(plain_tree_score(texts[:-1], texts[i])), texts[i]


def test_language_model_keeps_contexts_in_a_large_corpus(spark):
    docs = spark.createDataFrame([(i, "alpha beta gamma delta") for i in range(9)]
                                 + [(9, "x " * 2_500_000)], "doc_id long, text string")
    found = rows(language_model.score(docs, language_model.learn(docs), F.lit(True)))
    # The first word is rare; each further one follows nearly for sure.
    assert found[0].score > math.log10(8.4 / 2_500_000) - 0.5


def test_words_are_hashed_alike_wherever_they_stand():
    texts = [b"The cat", b"", b" \n", b"a", "Ö the\tcat a\x00 ".encode(), b"x" * 3_000_000]
    token, sizes = language_model.hash_words(texts)
    words = [w for t in texts for w in [*t.lower().split(), None]]
    assert sizes.tolist() == [len(t.split()) + 1 for t in texts]
    assert len(set(zip(words, token.tolist()))) == len(set(words)) == len(set(token.tolist()))


def test_common_tokens_fill_no_bucket():
    docs = 300
    ends = language_model.chain(np.zeros(1, np.uint64), np.array([language_model.END]))
    common = language_model.Runs(ends, np.array([docs]), np.array([-1.0]))
    sieve = language_model.Sieve(16, 8, np.zeros(16, np.uint8))
    part = pa.record_batch({"text": [b"w%d" % i for i in range(docs)], "row": [*range(docs)],
                            "doc_id": [*range(docs)], "trained": [True] * docs})
    dealt = language_model.deal_runs(part, sieve, common, 16).to_pylist()
    runs = np.concatenate([np.frombuffer(r["runs"], np.uint64) for r in dealt])
    assert len(runs) == docs and ends[0] not in runs
    assert dealt[-1]["n_known"] == [1] * docs and dealt[-1]["told"] == [-1] * docs


def test_packing(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = packing.pack_documents(docs, file).collect()
    assert {r.doc_id for r in found} == set(TEXTS)
    end = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 2048 and len(end) == -(-sum(end.values()) // 2048)


def test_words_encoded_together_have_the_ids_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        units = packing.UnitIds(file.read(), limit=6)
    texts = [t or "" for t in TEXTS.values() if "<|" not in (t or "")] + ["short", "two  words\n" * 9, "y" * 70]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in units.of(texts)] == [
            units.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_repeated_passages(docs):
    found, first = rows(repeats.remove_repeats(docs)), {}
    for i, text in TEXTS.items():
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], i)
    for i, text in TEXTS.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert hashlib.sha256(found[i].kept).digest() == hashlib.sha256(kept).digest()
        assert found[i].n_removed == gone.sum()


def test_text_is_cut_at_all_white_space_and_each_run_is_kept_once():
    texts = [f"a{w}b  {w} b{w}" for w in packing.WHITE] + ["", "é\u3000漢 ’\u2009x’", " a b b b b"]
    runs, begin = packing.units_of([t.encode() for t in texts])
    assert runs[begin[-2]:].to_pylist() == [b" a", b" b", b" b", b" b", b" b"]
    assert len(runs.dictionary) == len(set(runs.to_pylist())) < len(runs)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        units = packing.UnitIds(file.read())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in units.of(texts)] == [
        units.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_passage_that_very_many_documents_have(spark):
    texts = [f"{i * i} {i * 7919 % 1000} {PASSAGE} {i * 104729 % 100_003} {i * i * i} and so on, {i}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen, found = set(), rows(repeats.remove_repeats(docs))
    for i, text in enumerate(texts):
        windows = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        assert found[i].kept.decode() == "".join(c for k, c in enumerate(text) if k not in gone)
    # The documents' own text around the passage is dealt over the shards.
    plain = docs.selectExpr("doc_id key", "doc_id row", "cast(text as binary) text")
    part = plain.toArrow().combine_chunks().to_batches()[0]
    bits, busy = repeats.repeated_anchors(plain.coalesce(1), sum(map(len, texts)))
    sizes = Counter()
    for batch in repeats.segments(part, bits, busy, 16):
        for r in batch.to_pylist():
            sizes[r["bucket"]] += sum(np.frombuffer(r["lengths"] or b"", np.uint32).tolist())
    assert max(sizes.values()) < sum(sizes.values()) / 6


def test_suffix_array():
    random = np.random.default_rng(1)
    for _ in range(200):
        text = np.append(random.integers(0, 4, random.integers(1, 60)), [1, 0]).astype(np.uint16)
        order = suffix_array(text, 257, len(text)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(2).random((4000, len(quality.MEASURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9


def test_disguised_words_are_restored():
    letters = np.full((64, 64, 64), -5.0)
    line = toxicity.symbols(" nasty ")
    for a, b, c in zip(line, line[1:], line[2:]):
        letters[a, b, c] = -0.1
    letters[0, 0, line[1]] = -0.1
    # Made-up disguises of a made-up insult.
    for text in ("n4sty", "n a s t y", "n.a.s.t.y", "naaaasty", "NA$TY"):
        assert "nasty" in toxicity.Readings(letters).of(text)


def test_disguises_at_word_ends_and_in_long_words():
    # Letters that follow each other in plain text; the insults are made up of mild words.
    line = toxicity.symbols(" such a nasty man is an idiot and has a mass of shit in a class " * 3)
    counts = np.full((64, 64, 64), 0.01)
    np.add.at(counts, (line[:-2], line[1:-1], line[2:]), 1)
    read = toxicity.Readings(np.log(counts / counts.sum(axis=2, keepdims=True))).of
    assert "idiot" in read("1d107") and "idiot" in read("you 1d10t!!!")
    assert "shit" in read("5h17") and "mass" in read("ma$$")
    assert "nasty" in read("n" + "a" * 60 + "sty") and "idiot" in read("i i i d i o t")


def test_spaced_out_words_keep_their_edges():
    line = toxicity.symbols(" such a nasty man is an idiot in a class " * 3)
    counts = np.full((64, 64, 64), 0.01)
    np.add.at(counts, (line[:-2], line[1:-1], line[2:]), 1)
    costs = {"a": 3.0, "in": 4.0, "an": 4.0, "nasty": 9.0, "idiot": 9.0, "class": 8.0, "ass": 9.0}
    read = toxicity.Readings(np.log(counts / counts.sum(axis=2, keepdims=True)), costs).of
    assert {"a", "nasty"} <= read("such a n a s t y man") and "idiot" in read("what a n 1 d i 0 t")
    assert "class" in read("in a c l a s s") and "ass" not in read("in a c l a s s")


def test_toxicity_is_learned_from_every_document(spark):
    # Made-up chatter; a made-up insult stands in few of many labelled documents.
    texts = [f"what a fine day number {i} in town" for i in range(25_000)]
    for i in range(0, 25_000, 2_500):
        texts[i] = f"you zorkish lout number {i}"
    docs = spark.createDataFrame([*enumerate(texts), (25_000, "such a z o r k i s h man"), (25_001, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int("zorkish" in t)) for i, t in enumerate(texts)],
                                   "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    # Ten of 25,000 against none of the others.
    assert model.lexicon["zorkish "] == pytest.approx(math.log((10 / 11) / (0.5 / 24_991)))
    # Unlabelled documents count as well: "such" and "man" are too rare, "a" is not.
    assert {"a", "zorkish"} <= set(model.costs) and "such" not in model.costs
    found = rows(toxicity.detect(docs.where("doc_id >= 25000"), model))
    assert found[25_000].score > found[25_001].score
