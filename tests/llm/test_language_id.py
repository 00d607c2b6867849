import base64
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundloom.llm import queries
from fundloom.llm.byte_gru import PADDING, ByteGru
from fundloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_languages,
    sample_training_spans,
)
from fundloom.llm.words import get_utf8_buffers
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LETTERS_BY_LANG,
    TEXT_SCHEMA,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate([*LETTERS_BY_LANG] * 10)
    ]
    rows += [(98, None, "dd"), (99, "word", None)]
    return fit_language_model(make_df(DOCUMENT_SCHEMA, rows), steps=80)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(*(w.astype(float) for w in ByteGru.untrained(3, 4, rng).weights))
    sequences = rng.integers(5, size=(7, 4))
    labels = np.array([0, 1, 2, 1])
    sequences[4:, 1] = PADDING

    def compute_loss():
        probs = network.label_positions(sequences)[labels, :, range(4)].T
        return -np.log(probs[sequences != PADDING]).mean()

    for weights, gradients in zip(
        network.weights, network.gradients(sequences, labels), strict=True
    ):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradients * delta).sum(), rel=1e-4
        )
        weights += delta


def test_labels_every_position_and_pools_over_full_text(model):
    first = generate_text(1, 12, "aa").encode()
    second = generate_text(2, 12, "bb").encode()
    sequence = np.frombuffer(first + second, np.uint8)[:, None]
    labels = model.network.label_positions(sequence).argmax(axis=0).ravel()
    assert np.mean(labels == [0] * len(first) + [1] * len(second)) > 0.85
    prediction = model.predict(
        pa.array([f"{generate_text(3, 20_000, 'aa')} {generate_text(4, 40_000, 'cc')}"])
    )
    assert prediction["lang_pred"] == ["cc"] and 0.6 < prediction["score"][0] < 0.8


def reference_forward_pass(network: ByteGru, text: bytes) -> np.ndarray:
    """Return per-byte class probabilities, computed sequentially one byte at a time."""
    logits = np.tile(network.bias.astype(float), (len(text), 1))
    for direction, positions in enumerate(
        (range(len(text)), reversed(range(len(text))))
    ):
        state = np.zeros(network.inputs.shape[-1])
        for pos in positions:
            input_proj, hidden_proj = (
                network.inputs[direction, :, text[pos]],
                state @ network.recurrent[direction],
            )
            update, reset = (
                0.5 + 0.5 * x / (1 + abs(x)) for x in input_proj[:2] + hidden_proj[:2]
            )
            candidate = input_proj[2] + reset * hidden_proj[2]
            state = (1 - update) * state + update * candidate / (1 + abs(candidate))
            logits[pos] += network.readout[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


@pytest.mark.parametrize("forgets", [True, False])
def test_long_text_inference_matches_reference_forward_pass(
    model, monkeypatch, forgets
):
    monkeypatch.setattr("fundloom.llm.byte_gru.SEGMENT_BYTES", 4096)
    network = ByteGru(*(weights.copy() for weights in model.network.weights))
    network.inputs[:, 0, :PADDING] -= 0 if forgets else 400
    texts = [
        f"{generate_text(1, 900, 'aa')} {generate_text(2, 800, 'cc')}",
        "",
        "x",
        generate_text(3, 300, "bb"),
    ]
    expected = [reference_forward_pass(network, text.encode()) for text in texts]
    streamed_probs = np.hstack(
        list(network.label_stream(np.array(list(texts[0].encode()))))
    )
    assert streamed_probs.shape[1] > 10_000
    np.testing.assert_allclose(streamed_probs.T, expected[0], atol=1e-4)
    means = [probs.sum(axis=0) / max(len(probs), 1) for probs in expected]
    np.testing.assert_allclose(
        network.pool(*get_utf8_buffers(pa.array(texts))), means, atol=1e-5
    )


def test_training_spans_are_sampled_across_full_text():
    text = "".join(letter * 10_000 for letter in "abcdefghij")
    df = make_df("id long, label string, text string", [(1, "x", text)])
    spans_df = sample_training_spans(df, sample_size=9, count=500)
    assert {chr(row.stretch[0]) for row in spans_df.collect()} == set(text)


def test_ties_resolve_to_alphabetically_first_language(model):
    uniform_network = replace(
        model.network, readout=0 * model.network.readout, bias=np.zeros(3)
    )
    prediction = replace(model, network=uniform_network).predict(
        pa.array([generate_text(1, 9, "cc")])
    )
    assert (prediction["lang_pred"][0], prediction["score"][0]) == (
        "aa",
        pytest.approx(1 / 3),
    )


def test_filters_out_unseen_languages_and_scripts(spark, sample_dir):
    # The sentences and the base64 payload are synthetic test data.
    unseen_texts = [
        "Сегодня мы пошли в парк и долго гуляли вдоль реки, потому что погода была хорошая.",
        "今天天气很好，我们一起去公园散步，然后在河边的小饭馆吃了午饭。",
        "Kävelimme tänään puistossa pitkään joen vartta, koska sää oli kaunis ja aurinko paistoi.",
        "Σήμερα πήγαμε στο πάρκο και περπατήσαμε δίπλα στο ποτάμι.",
        base64.b64encode(random.Random(1).randbytes(300)).decode(),
    ]
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    corpus_model = fit_language_model(docs)
    assert filter_languages(
        make_df(TEXT_SCHEMA, list(enumerate(unseen_texts))), corpus_model
    ).isEmpty()
    assert filter_languages(docs, corpus_model).count() > 0.99 * docs.count()


def test_texts_without_letters_are_undetermined(model):
    rows = [(1, None), (2, ""), (3, "12 ?! 🙂"), (4, generate_text(9, 9, "bb"))]
    predictions_df = identify_languages(
        make_df(f"{TEXT_SCHEMA}, score string", rows), model
    )
    *undetermined, identified = collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred", "score"
    )
    assert undetermined == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert identified == (4, "bb", pytest.approx(1, abs=0.1))


def test_filter_keeps_rows_in_requested_languages_unchanged(model):
    rows = [
        *[(None, generate_text(1, 30, "aa"), "x")] * 2,
        (2, generate_text(2, 30, "bb"), "y"),
    ]
    docs = make_df(f"{TEXT_SCHEMA}, lang_pred string", [*rows, (3, None, "z")])
    assert collect_sorted_rows(filter_languages(docs, model)) == rows
    assert (
        collect_sorted_rows(filter_languages(docs, model, languages=["bb"])) == rows[2:]
    )


def test_model_fit_on_empty_input_predicts_undetermined():
    model = fit_language_model(make_df(DOCUMENT_SCHEMA, []))
    predictions_df = identify_languages(make_df(TEXT_SCHEMA, [(1, "word")]), model)
    assert collect_sorted_rows(predictions_df) == [(1, "word", "und", 0, 0)]
    docs = make_df(TEXT_SCHEMA, [(1, "word"), (2, "12"), (3, None)])
    assert collect_sorted_rows(filter_languages(docs, model)) == [(1, "word")]
    assert filter_languages(make_df(TEXT_SCHEMA, []), model).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    masked_df = docs.withColumn(
        "lang", F.when(queries.held_out(3), "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        queries.document_languages(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    )
    assert len(predictions) == docs.count() and predictions.score.between(0, 1).all()
    assert (
        np.mean((predictions.lang_pred == predictions.lang)[predictions.held_out])
        > 0.98
    )
