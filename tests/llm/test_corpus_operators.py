"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece

from vitalspark.llm import (
    chat_format, corpus, embedding_dedup, language_id, minhash_dedup, mixing, piece_tokens, quality_model, quality_rules, secret_scan,
    toxicity,
)

# Made-up texts: NULL, empty, blank, odd white space, markers, repeated and very long ones.
ODD_TEXTS = [None, "", " ", "\n\n", "a  b \n\nc\td  ", "▁x ▁", "ﬁ é 汉字 🙂\x00", "one two three", "one two three", "word " * 30_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, None if i % 3 == 0 else f"s{i % 3}", 0) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id bigint, text string, source string, n_words int")


def test_pieces_equal_the_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = piece_tokens.read_model(path)
    rows = piece_tokens.decode_ids(piece_tokens.encode_texts(documents, model), model).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_a_full_chunk_table_changes_nothing():
    model = piece_tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE))
    small, large = piece_tokens.ChunkTable(model, max_chunks=2), piece_tokens.ChunkTable(model)
    for text in ("a b c a", "c d e", "a b"):
        assert small.encode(text) == large.encode(text)


def test_few_texts_are_worked_on_at_once():
    texts = [f"text {i}" for i in range(2 * corpus.TEXTS_AT_ONCE + 1)]
    sizes = [corpus.TEXTS_AT_ONCE, corpus.TEXTS_AT_ONCE, 1]
    parts = list(corpus.few_texts(iter([pd.DataFrame({"text": texts}), pd.DataFrame({"text": []})])))
    assert [len(part) for part in parts] == sizes and [t for part in parts for t in part["text"]] == texts
    table = piece_tokens.ChunkTable(piece_tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE)))
    parts = list(table.encode_batches(iter([pa.array(texts), pa.array([], pa.string())])))
    assert [len(part) for part in parts] == sizes and table.encode(texts[-1]) in parts[-1][0].as_py()


def test_targets_are_capped_and_add_up(spark):
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 90, 1.0), ("d", 0, 5.0)],
                                  "source string, source_size bigint, weight double")
    targets = {r.source: r.target for r in mixing.fill_targets(sizes).collect()}
    # a may be used three times; the other 170 words are shared 2 to 1.
    assert targets == pytest.approx({"a": 30, "b": 170 * 2 / 3, "c": 170 / 3, "d": 0})


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "ab"[i % 5 == 0], "x") for i in range(400)],
                                 "doc_id bigint, text string, source string, size string")
    first, again = (Counter(r.doc_id for r in mixing.mix_documents(docs).collect()) for _ in range(2))
    assert first == again and max(first.values()) <= 3
    taken = Counter()
    for doc_id, times in first.items():
        taken["ab"[doc_id % 5 == 0]] += times * (doc_id % 7 + 1)
    total = sum(i % 7 + 1 for i in range(400))
    small = sum(i % 7 + 1 for i in range(0, 400, 5))
    assert taken["b"] == pytest.approx(min(total * 2 / 7, 3 * small), abs=7)
    assert taken["a"] == pytest.approx(total - min(total * 2 / 7, 3 * small), abs=7)


def test_mixing_keeps_columns_named_like_its_own(spark):
    names = ["whole", "cut_draw", "cut_range", "row", "target", "col"]
    docs = spark.createDataFrame([(i, "w " * 9, "a", *range(6)) for i in range(9)], f"doc_id bigint, text string, source string, {', '.join(f'{n} int' for n in names)}")
    assert {tuple(r)[3:] for r in mixing.mix_documents(docs).select(docs.columns).collect()} == {tuple(range(6))}


def test_mixing_odd_and_empty_tables(documents):
    assert mixing.mix_documents(documents).columns == documents.columns
    assert mixing.mix_documents(documents.limit(0)).count() == 0


def test_repeated_windows_by_brute_force(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(list("abc"), n)) for n in range(0, 60, 3)] + ODD_TEXTS[:-1]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in quality_rules.apply_rules(rows).collect():
        words = [w for w in (row.text or "").encode().split()]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))


def test_good_documents_keep_their_columns(spark):
    good = " ".join(f"the house{i} of street{i} is red{i}." for i in range(12))
    rows = spark.createDataFrame([(1, good, 5), (2, "### " * 60, 6), (3, None, 7)], "doc_id bigint, text string, n_words int")
    assert [tuple(r) for r in quality_rules.keep_good(rows).collect()] == [(1, good, 5)]


def test_secrets_are_found_and_blanked_out(spark):
    # Made-up credentials.
    key, digest = "AKIA" + "Q7" * 8, "0f" * 15
    texts = [f"é password = hunter22! and {key}", f"token:abc then {digest}", None, "", "nothing here"] + [f"{digest} " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = secret_scan.scan_texts(docs, [0.0] * secret_scan.STATES ** 2)
    rows = found.select("doc_id", secret_scan.describe(found.secrets).alias("spans"),
                        secret_scan.redact(found.text, found.secrets).alias("text")).orderBy("doc_id").collect()
    assert rows[0].spans == "assign:2:21,access:27:47" and rows[0].text == "é [secret]! and [secret]"
    assert rows[1].spans == "hex:15:45" and rows[1].text == "token:abc then [secret]"
    assert [r.spans for r in rows[2:5]] == ["", "", ""] and rows[2].text is None
    assert rows[5].spans.split(",")[299] == f"hex:{299 * 31}:{299 * 31 + 30}" and rows[5].text == "[secret] " * 300


def test_secret_report_equals_plain_python(spark, sf001):
    kinds = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    found = {r.doc_id: r for r in secret_scan.secret_report(spark, sf001).collect()}
    assert found.keys() == texts.keys()
    total = Counter()
    for doc_id, text in texts.items():
        spans = sorted((m.start(), i, m.end()) for i, (pattern, group, least) in enumerate(kinds.values())
                       for m in re.finditer(pattern, text) if len(m[group]) >= least)
        counts = Counter(list(kinds)[kind] for _, kind, _ in spans)
        row, listed = found[doc_id], ",".join(f"{list(kinds)[kind]}:{start}:{end}" for start, kind, end in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(counts[kind] for kind in kinds)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        total += counts
    assert total["assign"] > 5


def test_markov_models_tell_random_strings(spark):
    words = ["configuration", "repository", "documentation", "international", "transformation", "user_settings"]
    random = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(50)]
    weights = secret_scan.train_weights(spark.createDataFrame([(w, False) for w in words * 20] + [(r, True) for r in random],
                                                              "token string, is_random boolean"))
    rows = spark.createDataFrame([("configuration_documentation",), (hashlib.md5(b"x").hexdigest(),)], "token string")
    table = secret_scan.F.array(*map(secret_scan.F.lit, weights))
    assert [r[0] for r in rows.select(secret_scan.is_random(rows.token, table)).collect()] == [False, True]


def test_chats_are_read_back(spark):
    # Made-up turns with control strings, escapes and NULLs.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant ok"), (1, 1, "assistant", r"<\|im_end|> <\\|x|> <"),
             (2, 0, "assistant", None), (2, 1, "a%0A\nb", "%"), (None, 0, None, "x")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    chats = chat_format.format_conversations(rows)
    read = {r.conv_id: r for r in chats.select("conv_id", "valid_order", chat_format.read_turns(chats.formatted).alias("turns"),
                                               chat_format.trained_text(chats.segments).alias("trained")).collect()}
    for conv_id in (1, 2, None):
        assert [tuple(t) for t in read[conv_id].turns] == [(r or "", t or "") for c, _, r, t in turns if c == conv_id]
    assert read[1].trained == turns[1][3] and read[1].valid_order and not read[2].valid_order


def test_near_duplicates_by_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 5000, 200)]
    texts = list(ODD_TEXTS[:-1])
    for edits in [0, 0, 1, 2, 3, 4, 5, 8, 12, 20] * 3:
        words = list(base)
        for at in rng.integers(0, len(words), edits):
            words[at] = f"x{rng.integers(1_000_000)}"
        texts.append(" ".join(words))
    rows = minhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 3, 85).collect()
    sets = [minhash_dedup.shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = min(group[a], group[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_vectors_by_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.standard_normal(16) for _ in range(30)]
    vectors += [vectors[i % 5] + rng.standard_normal(16) * 0.1 for i in range(40)] + [vectors[0]] * 5
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)]
    rows += [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, [])]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    units = np.array([v / np.linalg.norm(v) for v in (np.array(v, np.float64) for _, v in rows[:75])])
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    counted = np.array([found[i].n_links for i in range(75)])
    assert (counted <= links).all() and counted.sum() >= 0.95 * links.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(100, 105))


def test_pairs_near_the_threshold_are_found(spark):
    rng = np.random.default_rng(5)
    first, other = rng.standard_normal((2, 4000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (first * other).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.9001 * first + np.sqrt(1 - 0.9001 ** 2) * other
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))], "vec_id bigint, embedding array<double>")
    assert embedding_dedup.near_duplicate_vectors(vectors).where("n_links > 0").count() >= 2 * 3980


def test_output_codes_learn_languages():
    codes = language_id.codewords(4, 15)
    assert min((codes[a] != codes[b]).sum() for a in range(4) for b in range(a)) >= 6


def test_models_on_held_out_labels(spark, sf001):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    languages = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}

    def accuracy(job, column, truth):
        rows = [r for r in job(spark, sf001).where("held_out").collect() if truth(r.doc_id) is not None]
        return np.mean([r[column] == truth(r.doc_id) for r in rows])

    assert accuracy(language_id.document_languages, "lang_pred", languages.get) > 0.97
    assert accuracy(quality_model.document_quality, "predicted", lambda i: labels[i].quality if i in labels else None) > 0.95
    assert accuracy(toxicity.document_toxicity, "predicted", lambda i: labels[i].toxic if i in labels else None) > 0.93


def test_most_toxic_texts_are_found(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [(toxic[r.doc_id], r.predicted) for r in toxicity.document_toxicity(spark, tables).where("held_out").collect() if r.doc_id in toxic]
    found = Counter(rows)
    assert found[1, 1] >= 0.9 * (found[1, 1] + found[1, 0]) and found[0, 1] <= 0.03 * (found[0, 1] + found[0, 0])


def test_models_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    model = quality_model.train(docs, none)
    assert [r.score for r in quality_model.score_quality(docs, model).collect()] == [0.5, 0.5]
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, toxicity.train(docs, none)).collect())
    unlabelled = docs.selectExpr("doc_id AS key", "text", "CAST(NULL AS string) AS lang")
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(unlabelled)).collect()} == {"und"}


def test_the_share_of_good_texts_is_estimated():
    rng = np.random.default_rng(6)
    good, bad = rng.normal(0, 1, (3000, 4)), rng.normal(4, 1, (600, 4))
    assert quality_model.estimate_prior(good[:1000], np.vstack([good[1000:2400], bad])) == pytest.approx(0.7, abs=0.06)


def test_disguised_insults_are_restored():
    toxic = ["you are an idiot and so on"] * 20 + ["what a stupid thing to say"] * 20
    model = toxicity.fit(toxic, ["you are right and so on", "what a thing to say"] * 20)
    scorer = toxicity.Scorer(model)
    for text in ("an 1d10t!", "s t u p i d", "so stuuuupid", "st.u.p.i.d"):
        assert scorer.text(text) > 0.5
    for text in (None, "", "a good thing", "route 66 in 1999"):
        assert scorer.text(text) < 0.5


def test_every_word_of_a_disguised_stretch_is_scored():
    # Made-up sentences.
    toxic = ["you are an idiot and so on"] * 20 + ["what a stupid thing to say"] * 20
    model = toxicity.fit(toxic, ["you are right and so on", "what a thing to say"] * 20)
    scorer = toxicity.Scorer(model)
    for text in ("what a s t u p i d thing", "y o u a r e a n i d i o t", "an i d i o t.", "an i d i o t!", "(i d i o t)",
                 "right,1d10t", "right!1d10t", "right,and,so,on," * 10 + "1d10t", "a n d s o o n " * 10 + "i d i o t"):
        assert scorer.text(text) > 0.5, text
    for text in ("y o u a r e r i g h t", "right,and,so,on," * 10 + "1999"):
        assert scorer.text(text) < 0.5, text
    assert toxicity.restore_stretch(model, "y o u a r e a n 1 d 1 0 t") == ["you", "are", "an", "idiot"]


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # Made-up sentences: one insult is in a few of many toxic texts, behind different words.
    texts = [(i, f"w{i % 50} blockhead says number {i}", 1) for i in range(6000)]
    texts += [(6000 + i, f"w{i} nincompoop says number {i}", 1) for i in range(30)]
    texts += [(7000 + i, f"w{i % 50} neighbour says number {i}", 0) for i in range(6000)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    model = toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert {"blockhead ", "nincompoop "} <= model.lexicon.keys()
    assert model.starts["  b"] == 6000
    assert not {"neighbour ", "says ", "number "} & model.lexicon.keys()
