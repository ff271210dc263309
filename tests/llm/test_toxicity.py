"""Tests for classifier chain accuracy on held-out documents. The insults are synthetic."""

import random

from tablework.llm.queries import train_chain_from_labels
from tablework.llm.toxicity import drop_toxic, score_toxicity, train_chain
from tablework.sources.databases import FolderDatabase
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, data_dir

LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int"
CATEGORIES = ["insult", "threat", "severe"]


def generate_labelled_corpus(doc_ids):
    for doc_id in doc_ids:
        rng = random.Random(f"labels {doc_id}")
        has_insult = rng.random() < 0.3
        has_threat = rng.random() < 0.3
        toxic_words = [f"Blargh{rng.choice('aeiou')}!"] * has_insult + [
            rng.choice(["zonk", "fzap"])
        ] * has_threat
        yield (doc_id, " ".join([generate_text(doc_id, 60), *toxic_words])), (
            doc_id,
            int(has_insult),
            int(has_threat),
            int(has_insult and has_threat),
        )


def test_chain_classifies_held_out_documents_and_keeps_edge_cases(documents, frame):
    rows, labels = map(list, zip(*generate_labelled_corpus(range(600))))
    labels += [
        labels[0],
        (1000, None, None, None),
        (1004, 0, None, 0),
        (99_999, 1, 1, 1),
        (None, 1, 1, 1),
    ]
    chain = train_chain(
        documents(rows + make_edge_case_rows()),
        frame(LABELS_SCHEMA, labels),
        CATEGORIES,
    )
    assert min(chain.weights[2][-2:]) > 1

    rows, labels = map(list, zip(*generate_labelled_corpus(range(2000, 2300))))
    scored_df = score_toxicity(documents(rows), chain)
    assert_rows_equal(
        scored_df.selectExpr(
            "doc_id", *(f"int({name}_probability > 0.5)" for name in CATEGORIES)
        ),
        labels,
    )

    docs = documents(
        [*rows, *make_edge_case_rows(), (7, generate_text(7, 20_000) + " blarghy")]
    )
    filtered_df = drop_toxic(docs, chain, ["insult"])
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [row for row, label in zip(rows, labels) if not label[1]]
        + make_edge_case_rows(),
    )


def test_downstream_models_do_not_rely_on_overfit_predictions(documents, frame):
    rng = random.Random(3)
    random_labels = [(n, *[rng.randint(0, 1)] * 3) for n in range(400)]
    chain = train_chain(
        documents([(n, generate_text(n, 80)) for n in range(400)]),
        frame(LABELS_SCHEMA, random_labels),
        CATEGORIES[:2],
    )
    assert chain.weights[1][-1] < 1


def test_no_documents_are_flagged_without_positive_examples(documents, frame):
    docs = documents([(1, "some words"), (2, None)])
    for labels in ([], [(1, 0, 0, None)]):
        chain = train_chain(docs, frame(LABELS_SCHEMA, labels), CATEGORIES)
        assert drop_toxic(docs, chain, CATEGORIES).count() == 2
    assert (
        score_toxicity(
            documents([]),
            train_chain(documents([]), frame(LABELS_SCHEMA, []), CATEGORIES),
        ).collect()
        == []
    )


def test_held_out_accuracy_on_the_sample_corpus(spark):
    tables = FolderDatabase(spark, data_dir("sf0.1"))
    chain = train_chain_from_labels(
        tables["documents"], tables["labels"].filter("doc_id % 4 != 0")
    )
    held_out_df = score_toxicity(
        tables["documents"].join(tables["labels"].filter("doc_id % 4 = 0"), "doc_id"),
        chain,
    )
    flag_rate_by_label = dict(
        held_out_df.selectExpr("toxic", "int(toxic_probability >= 0.5) AS hit")
        .groupBy("toxic")
        .avg("hit")
        .collect()
    )
    assert flag_rate_by_label[1] > 0.95 and flag_rate_by_label[0] < 0.01
