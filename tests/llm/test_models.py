"""Tokenizer, language identification, classifiers and domain scores."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidemark.llm import domain_scoring, language_crf, piece_tokenizer, quality_network, toxicity
from tidemark.llm.text_arrays import text_slices


@pytest.fixture(scope="module")
def tokenizer():
    return piece_tokenizer.PieceModel(piece_tokenizer.model_bytes())


def test_encoding_equals_the_library(tokenizer):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(2)
    pieces = sorted(tokenizer.ids)
    letters = [*"abcdefghijklmnopqrstuvwxyzABCéßñ0123456789.,!", *" " * 12, "\n", "\t", "▁", "日", "😀", "\x00"]
    texts = ["", " ", "a", "  a  b ", "</s><unk>", " " * 43 + "x" + " " * 300, "x" * 2000, "é‍"]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 50))) for _ in range(1500)]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 10))) for _ in range(1500)]
    for text in texts:
        ids = library.encode(text)
        assert tokenizer.encode(text) == ids, text
        assert tokenizer.decode([*ids, tokenizer.end_id]) == library.decode(ids), text


def test_encoded_documents(spark):
    frame = spark.createDataFrame([(1, "Ab c"), (2, None), (3, ""), (1, "Ab c")], "doc_id long, text string")
    rows = piece_tokenizer.encode_texts(frame, piece_tokenizer.model_bytes()).collect()
    assert sorted((r.doc_id, r.decoded) for r in rows) == [(1, "Ab c"), (1, "Ab c"), (2, ""), (3, "")]
    assert {r.doc_id: r.token_ids for r in rows}[2] == [2]


def test_chain_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    bounds = [0, 5, 6, 12]
    scores, passing = rng.normal(size=(12, 3)), rng.normal(size=(3, 3))
    opens = np.isin(np.arange(12), bounds[:-1])
    found = language_crf.marginals(*language_crf.chain_sums(scores, passing, opens))
    for low, high in itertools.pairwise(bounds):
        total = np.zeros((high - low, 3))
        for labels in itertools.product(range(3), repeat=high - low):
            along = sum(scores[low + i, x] for i, x in enumerate(labels)) + sum(passing[p] for p in itertools.pairwise(labels))
            total[np.arange(high - low), labels] += np.exp(along)
        np.testing.assert_allclose(found[low:high], total / total.sum(axis=1, keepdims=True))


def _accuracy(scored, documents, column, predicted):
    rows = scored.join(documents.select("doc_id", column), "doc_id").filter("held_out")
    return rows.agg(F.avg((F.col(column) == F.col(predicted)).cast("int"))).first()[0]


def test_held_out_languages(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    found = language_crf.document_languages(spark, medium_dir)
    assert _accuracy(found, documents, "lang", "lang_pred") > 0.97
    model = language_crf.learn_languages(documents)
    odd = [(1, None, 5), (2, "", 5), (3, "12 !?", 5), (4, "The the and of that", 5)]
    rows = language_crf.identify_languages(spark.createDataFrame(odd, "doc_id long, text string, score int"), model).collect()
    assert [r.lang_pred for r in sorted(rows)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_passages_in_two_languages_are_told_apart(spark):
    english, german = "the cat and the dog of the house", "der Hund und die Katze über dem Haus"
    model = language_crf.train([english, german] * 20, ["en", "de"] * 20)
    texts = [f"({english})! {german}.", german, "", None, f"{german} {english}", "12"]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = language_crf.identify_languages(frame, model).orderBy("doc_id").collect()
    found = [[(r.text.encode()[s.start : s.end].decode(), s.language) for s in r.spans] for r in rows]
    assert found == [[(english, "en"), (german, "de")], [(german, "de")], [], [], [(german, "de"), (english, "en")], []]


def test_texts_without_a_letter_have_no_language(spark):
    model = language_crf.train(["the cat and the dog", "der Hund und die Katze"] * 20, ["en", "de"] * 20)
    texts = ["😀 😀😀", "— – …", "١٢٣ ४५", "the 😀 dog", "日本", "é"]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = [r.lang_pred for r in language_crf.identify_languages(frame, model).orderBy("doc_id").collect()]
    assert found[:4] == ["und", "und", "und", "en"] and "und" not in found[4:]


def test_held_out_quality_and_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert _accuracy(quality_network.document_quality(spark, folder), labels, "quality", "predicted") > 0.93
    assert _accuracy(toxicity.document_toxicity(spark, folder), labels, "toxic", "predicted") > 0.95


def test_the_network_reads_every_byte(monkeypatch):
    monkeypatch.setattr(quality_network, "CHUNKS_AT_ONCE", 3)
    rng = np.random.default_rng(4)
    filters = rng.normal(0, 0.3, (quality_network.WIDTH, 256, quality_network.FILTERS)).astype(np.float32)
    network = quality_network.QualityNetwork(filters, rng.normal(0, 0.3, 2 * quality_network.FILTERS).astype(np.float32), 0.2)
    texts = ["", "a", "seven b", "eight by", "nine byte", *("".join(rng.choice([*"abc é"], n)) for n in (440, 455, 456, 457, 2001))]
    expected = []
    for text in texts:
        data = text.encode().ljust(quality_network.WIDTH, b"\0")
        windows = [sum(filters[j][data[i + j]] for j in range(quality_network.WIDTH)) for i in range(len(data) - quality_network.WIDTH + 1)]
        size = quality_network.CHUNK_BYTES
        chunks = np.tanh([np.max(windows[i : i + size], axis=0) for i in range(0, len(windows), size)])
        total = np.concatenate([chunks.max(axis=0), chunks.mean(axis=0)]) @ network.weights + network.bias
        expected.append(1 / (1 + np.exp(-total)))
        data, count = quality_network._chunks(text)
        np.testing.assert_allclose(np.tanh(quality_network._strongest(network, data, count)[1]), chunks, rtol=1e-4, atol=1e-5)
    [column] = text_slices(pa.array(texts))
    np.testing.assert_allclose(network.probabilities(column), expected, rtol=1e-4)


def test_classifiers_without_labels_or_text(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "ab"), (4, "x" * 3000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    network = quality_network.learn_quality(documents, labels)
    model = toxicity.learn_toxicity(documents, labels)
    for rows in (quality_network.score_quality(documents, network), toxicity.score_toxicity(documents, model)):
        assert sorted(r.doc_id for r in rows.collect()) == [1, 2, 3, 4]
        assert all(0 <= r.score <= 1 for r in rows.collect())


def test_toxicity_names_the_examples_behind_a_score(spark):
    """The texts and labels are made up for this test."""
    rows = [(i, "vile awful slur" if i % 2 else "kind warm thanks") for i in range(200)] + [(998, "vile slur"), (999, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels)).collect()}
    nearest = found[998].nearest
    assert len(nearest) == toxicity.NEIGHBOURS and found[998].score > 0.5 and found[999].nearest == []
    assert all(e.doc_id % 2 == e.toxic == 1 and 0.5 < e.cosine < 0.99 for e in nearest)
    assert len({e.doc_id for e in nearest}) == len(nearest)


def test_nearest_examples_are_the_exact_ones():
    rng = np.random.default_rng(6)
    vectors = rng.random((500, 30)) * (rng.random((500, 30)) < 0.15)
    vectors[:, 0] += 0.01
    example, term = np.nonzero(vectors)
    index = toxicity.BlockMaxIndex.build(example, term, vectors[example, term], np.arange(500.0), 30)
    for query in vectors[:40]:
        some = np.flatnonzero(query)
        found, cosines = index.nearest(some, query[some], 10)
        exact = vectors @ query / np.linalg.norm(vectors, axis=1) / np.linalg.norm(query)
        np.testing.assert_allclose(cosines, np.sort(exact)[::-1][:10])
        np.testing.assert_allclose(exact[index.toxic[found].astype(int)], cosines)


def test_domain_scores_prefer_the_target(spark):
    rng = random.Random(7)
    prose = lambda words: " ".join(rng.choices(words, k=60))
    one, two = ["sea", "salt", "wave", "ship"], ["hill", "rock", "snow", "path"]
    rows = [(i, prose(one if i % 2 else two)) for i in range(40)] + [(98, None), (99, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in domain_scoring.score_by_domain(documents, documents.filter("doc_id % 2 = 1 and doc_id < 20")).collect()}
    assert min(found[i].score for i in range(40) if i % 2) > max(found[i].score for i in range(40) if not i % 2)
    assert found[98].n_words == found[99].n_words == 0 and found[98].score == found[99].score == 0


def test_domain_losses_count_every_pair_of_words(spark, monkeypatch):
    """Against plain counts, with more words than fit a table of 50,000."""
    monkeypatch.setattr(domain_scoring, "BUCKET_BYTES", 1 << 18)
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.1))}" for _ in range(400)) for _ in range(600)]
    texts += ["w1 w2 w1 w2 w1", "only once", texts[0]]
    rows = [*enumerate(texts), (0, texts[0]), (None, "w1 w2")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    target = documents.filter("doc_id % 3 = 0")
    models = []
    for some in ([t for _, t in rows], [t for i, t in rows if i is not None and i % 3 == 0]):
        words = [["", *t.split()] for t in some]
        models.append((Counter(w for t in words for w in t), Counter(p for t in words for p in itertools.pairwise(t))))
    vocabulary = len(models[0][0]) - 1
    assert vocabulary > 50_000

    def loss(text, single, pair):
        total = sum(single.values()) - single[""] + vocabulary
        steps = [*itertools.pairwise(["", *text.split()])]
        return np.mean([-np.log(0.5 * pair[a, b] / max(single[a], pair[a, b] + 1) + 0.5 * (single[b] + 1) / total) for a, b in steps])

    found = domain_scoring.score_by_domain(documents, target).collect()
    order = lambda r: (-1 if r[0] is None else r[0], r[1])
    expected = sorted([(i, len(t.split()), loss(t, *models[1]), loss(t, *models[0])) for i, t in rows], key=order)
    found = sorted([tuple(r)[:4] for r in found], key=order)
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    np.testing.assert_allclose([r[2:] for r in found], [r[2:] for r in expected])


def test_domain_scores_of_texts_beyond_an_arrow_batch(spark, tmp_path, monkeypatch):
    """Arrow cuts a stored table at other rows when it has more columns."""
    monkeypatch.setattr(domain_scoring, "PART_BYTES", 50_000)
    rng = random.Random(3)
    rows = [(f"{i:0200}", " ".join(f"w{rng.randrange(900)}" for _ in range(rng.choice([5, 300, 9000])))) for i in range(300)]
    spark.createDataFrame(rows, "doc_id string, text string").coalesce(2).write.parquet(str(tmp_path / "texts"))
    documents = spark.read.parquet(str(tmp_path / "texts"))
    target = documents.filter("doc_id like '%7'")
    whole = sorted(domain_scoring.score_by_domain(documents, target).collect())
    monkeypatch.setattr(domain_scoring, "PART_BYTES", 1 << 30)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "100000")
        cut = sorted(domain_scoring.score_by_domain(documents, target).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", before)
    assert [r.doc_id for r in whole] == [r.doc_id for r in cut] == [i for i, _ in rows]
    np.testing.assert_allclose([r.score for r in whole], [r.score for r in cut])
