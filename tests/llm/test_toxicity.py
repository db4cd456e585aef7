"""Test the toxicity classifier on synthetic insults and held-out labelled documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import queries, toxicity
from airledger.llm.toxicity_network import ToxicityModel
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_table,
)

INSULTS = ["grxwob", "snarqly", "blortch", "wyzzock"]


def make_toxic_text(seed: int, suffix: str = "") -> str:
    rng = random.Random(seed)
    words = prose(seed, 80).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + suffix)
    return " ".join(words)


def labels(spark, rows):
    return make_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    suffixes = ["", "", "s", *(f"e{letter}" for letter in "abcdefghijklmnopq")]
    rows = [
        (n, prose(n, 20 + n % 200) if n % 3 else make_toxic_text(n, suffixes[n % 20]))
        for n in range(100, 400)
    ]
    label_rows = [(n, int(n % 3 == 0)) for n, _ in rows] + [
        (1, 1),
        (2, 0),
        (4, None),
        (None, 1),
        (7, 0),
        (7, 0),
        (999, 1),
    ]
    return toxicity.fit_toxicity(
        documents(spark, rows + make_edge_case_rows()), labels(spark, label_rows)
    )


def test_detects_insults_in_uppercase_unseen_forms_and_at_end_of_long_text(
    spark, model
):
    toxic_rows = [
        (20, make_toxic_text(1)),
        (21, make_toxic_text(2).upper()),
        (22, make_toxic_text(3, "ish")),
        (None, make_toxic_text(4)),
    ]
    toxic_rows.append((23, f"{prose(5, 20_000)} {make_toxic_text(5)}"))
    docs_df = documents(spark, make_edge_case_rows() + toxic_rows)
    scores = collect_rows(toxicity.score_toxicity(docs_df, model))
    expected = [(doc_id, 0) for doc_id, _ in make_edge_case_rows()] + [
        (doc_id, 1) for doc_id, _ in toxic_rows
    ]
    assert Counter((doc_id, predicted) for doc_id, _, predicted in scores) == Counter(
        expected
    )
    assert all(
        0 <= score <= 1 and (score == 0) == (doc_id in (1, 2, 3))
        for doc_id, score, _ in scores
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(row[:2] for row in collect_rows(filtered_df)) == Counter(
        make_edge_case_rows()
    )


def test_detects_short_toxic_passage_in_long_clean_text(model):
    passage = f"{prose(1, 20)} {INSULTS[0]} {prose(2, 5)} {INSULTS[1]} {prose(3, 20)}"
    before = prose(4, 60_000)
    after = prose(5, 180_000)
    texts = [
        passage,
        f"{passage} {after}",
        f"{before} {passage} {after}",
        f"{after} {passage}",
        f"{before} {after}",
    ]
    assert (model.score(pa.array(texts)) >= toxicity.THRESHOLD).tolist() == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_batch_scores_match_individual_scores(model):
    texts = [make_toxic_text(1), "", prose(2, 300), "one"]
    assert model.score(pa.array(texts)) == pytest.approx(
        [model.score(pa.array([t]))[0] for t in texts], abs=1e-5
    )


def test_attention_and_embedding_gradients_match_finite_differences():
    clean_texts = pa.array([prose(n, 150) for n in range(3)])
    toxic_texts = pa.array([make_toxic_text(n) for n in range(3, 6)])
    network = ToxicityModel().fit(
        pa.concat_arrays([clean_texts, toxic_texts]), np.repeat([0, 1], 3), steps=2
    )
    for name, weights in network.weights.items():
        initial_loss, gradients = network.loss_and_gradients(clean_texts, toxic_texts)
        weights += 0.003 * gradients[name] / np.linalg.norm(gradients[name])
        loss_delta = (
            network.loss_and_gradients(clean_texts, toxic_texts)[0] - initial_loss
        )
        assert loss_delta == pytest.approx(
            0.003 * np.linalg.norm(gradients[name]), rel=0.05
        ), name


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_is_missing_a_class(spark, marks):
    docs_df = documents(spark, [(1, make_toxic_text(1))])
    untrained_model = toxicity.fit_toxicity(docs_df, labels(spark, marks))
    assert collect_rows(toxicity.score_toxicity(docs_df, untrained_model)) == [
        (1, 0.0, 0)
    ]
    assert toxicity.score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores_pdf = queries.toxicity_predictions(spark, large_dir).toPandas()
    held_out_pdf = scores_pdf.merge(read_sample_table(large_dir, "labels")).query(
        "held_out"
    )
    assert (
        held_out_pdf.query("predicted == 1").toxic.mean() > 0.95
        and held_out_pdf.query("toxic == 1").predicted.mean() > 0.9
    )
