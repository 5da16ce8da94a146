import math
import random
import zlib

import pytest

from factorloom.llm import queries
from factorloom.llm.toxicity import (
    ToxicitySettings,
    _select_features,
    score_toxicity,
    train_toxicity,
)
from factorloom.llm.words import Words, alphanumeric_alphabet
from tests.llm.builders import make_documents_df, read_table_rows, words

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["grobnik", "snarfle", "vexbag"]
VOCABULARY = words(random.Random(0), 300)


def make_sentence(rng: random.Random, insult: str | None = None) -> str:
    tokens = rng.choices(VOCABULARY, k=8) + [insult] * bool(insult)
    return " ".join(rng.sample(tokens, len(tokens))).capitalize()


def make_document(rng: random.Random, toxic: bool) -> tuple[str, list[str]]:
    toxic_sentences = [make_sentence(rng, rng.choice(INSULTS))] * toxic
    sentences = [
        make_sentence(rng) for _ in range(rng.randint(1, 30))
    ] + toxic_sentences
    return ". ".join(rng.sample(sentences, len(sentences))) + ".", toxic_sentences


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    texts = [(doc_id, make_document(rng, toxic)[0]) for doc_id, toxic in labels]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (900, 0), (901, 1), (999, 1)]
    return make_documents_df(
        spark, [*texts, texts[0], (900, None), (901, "")]
    ), make_documents_df(spark, labels + edge_case_labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity(*corpus)


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    rng = random.Random(2)
    held_out_docs = [make_document(rng, doc_id % 2) for doc_id in range(200)]
    for row in score_toxicity(
        make_documents_df(
            spark, [(n, text) for n, (text, _) in enumerate(held_out_docs)]
        ),
        model,
    ).collect():
        text, toxic_sentences = held_out_docs[row.doc_id]
        assert (
            row.toxic == bool(toxic_sentences)
            and [text[start:end] for start, end, _ in row.offending] == toxic_sentences
        )


def test_sentence_scores_combine_by_noisy_or_and_stems_match_unseen_forms(spark, model):
    row = score_toxicity(
        make_documents_df(spark, [(1, "😀 GROBNIKS! Snarfled\nvexbags")]),
        model,
        threshold=0.01,
    ).first()
    non_toxic_prob = math.prod(1 - sentence.score for sentence in row.offending) / (
        1 + math.exp(model.leak)
    )
    assert [sentence[:2] for sentence in row.offending] == [(2, 10), (12, 20), (21, 28)]
    assert 1 - row.score == pytest.approx(non_toxic_prob, rel=1e-3)


def test_scores_edge_case_rows(spark, model):
    long_text = ". ".join(make_sentence(random.Random(3)) for _ in range(3000))
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (None, "vexbag"),
        *[(4, "vexbag")] * 2,
        (5, long_text + ". Vexbag grobnik"),
    ]
    scored_rows = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert [(row.doc_id, row.toxic) for row in scored_rows] == [
        (doc_id, "exbag" in (text or "")) for doc_id, text in rows
    ]
    assert (
        0 < scored_rows[0].score == scored_rows[1].score == scored_rows[2].score < 0.05
    )
    assert [sentence.start for sentence in scored_rows[-1].offending] == [
        len(long_text) + 2
    ]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_model_trained_without_labels_flags_no_documents(spark, corpus):
    untrained_model = train_toxicity(
        corpus[0], make_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(corpus[0], untrained_model).filter("toxic").isEmpty()


def test_sampled_training_is_independent_of_partitioning(corpus):
    settings = ToxicitySettings(max_documents=200)
    first, second = (
        train_toxicity(*(df.repartition(n) for df in corpus), settings) for n in (1, 5)
    )
    assert len(first.weights) and first.weights.tolist() == second.weights.tolist()


def test_distributed_training_matches_single_process_training(corpus):
    local_model = train_toxicity(*corpus, ToxicitySettings(steps=12))
    distributed_model = train_toxicity(
        *corpus, ToxicitySettings(steps=12, max_occurrences=150)
    )
    assert (
        len(local_model.weights)
        and distributed_model.features.hashes.tolist()
        == local_model.features.hashes.tolist()
    )
    assert distributed_model.weights == pytest.approx(local_model.weights)
    for param_name in ("bias", "length_weight", "leak"):
        assert getattr(distributed_model, param_name) == pytest.approx(
            getattr(local_model, param_name)
        )


def test_feature_selection_excludes_common_words_despite_long_non_toxic_documents(
    spark,
):
    rng = random.Random(4)
    rows = [
        (make_document(rng, n % 5 == 0)[0].replace(".", " the."), n % 5 == 0)
        for n in range(500)
    ]
    rows += [
        (" the. ".join(make_sentence(rng) for _ in range(4000)), False)
        for _ in range(3)
    ]
    features = _select_features(
        spark.createDataFrame(rows, "text string, toxic boolean"), ToxicitySettings()
    )[0]
    all_words = [*INSULTS, "the", *VOCABULARY]
    assert [
        all_words[index]
        for index in features.find(Words(all_words, alphanumeric_alphabet()).hashes())[
            0
        ]
    ] == INSULTS


def test_feature_selection_does_not_treat_repeats_within_a_document_as_independent(
    spark,
):
    # 60 of 100 toxic and 40 of 100 non-toxic documents repeat one common word; the rest repeat another.
    labeled_words = [
        ("the" if n < (60 if toxic else 40) else "der", toxic)
        for toxic in (True, False)
        for n in range(100)
    ]
    examples_df = spark.createDataFrame(
        [(f"{word} " * 64, toxic) for word, toxic in labeled_words],
        "text string, toxic boolean",
    )
    assert not len(_select_features(examples_df, ToxicitySettings())[0])


def test_toxicity_query_meets_held_out_recall_and_precision_thresholds(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.8
    )
