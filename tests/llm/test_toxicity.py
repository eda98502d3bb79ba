"""Tests for toxicity scoring and filtering. The insults and their obfuscated spellings are synthetic test data."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import TextGenerator, check_and_drop_passthrough_columns, table
from tierline.llm import drop_toxic, fit_toxicity, restore_texts, score_toxicity
from tierline.llm.recipe import read_table

INSULTS = ["idiot", "stupid", "moron", "loser", "worthless"]
HARMLESS = "you are a good person and this book will look well in the class room hello see more lose study i it".split()
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    docs, labels = [], []
    for doc_id in range(600):
        insults = generator.choices(INSULTS, k=generator.choice([0, 0, 0, 1, 2]))
        docs.append(
            (
                doc_id,
                " ".join(
                    [*generator.choices(HARMLESS, k=30), *insults, *generator.words(3)]
                ),
            )
        )
        labels.append((doc_id, int(bool(insults))))
    # Duplicates of one toxic text must not cause its harmless words to be learned as toxic.
    docs += [(doc_id, "zebra quartz idiot") for doc_id in range(600, 630)]
    labels += [(doc_id, 1) for doc_id in range(600, 630)]
    # This insult always co-occurs with others, so the labels can be fitted without it.
    docs += [
        (doc_id, f"scum {' '.join(generator.choices(INSULTS, k=3))}")
        for doc_id in range(630, 690)
    ]
    labels += [(doc_id, 1) for doc_id in range(630, 690)]
    docs += [(None, "you"), (700, None), (701, "good"), (701, "book")]
    labels += [(None, 1), (0, None), (700, 0), (701, 1), (999, 1), labels[5]]
    return fit_toxicity(table(spark, docs * 2), table(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1d10t", "idiot"),
        ("$TUP!D!", "stupid!"),
        ("w0rth1e$$", "worthless"),
        ("m*r*n", "moron"),
        ("looooserrrr", "loser"),
        ("stuupid", "stupid"),
        ("you are a m o r o n, see", "you are a moron, see"),
        ("i.d.i.o.t", "idiot"),
        ("l-0-s-3-r", "loser"),
        ("5 t u u u p 1 d", "stupid"),
        ("id_iot", "idiot"),
        ("Hello!  A good\nbook, 1337 $5", "hello! a good book, 1337 $5"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, meant):
    assert model.spelling.restore(pa.array([written])).to_pylist() == [meant]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("idot 10!*.\n\0é漢😀", max_size=30), min_size=1, max_size=5))
def test_batch_restore_matches_per_text_restore(model, texts):
    batch_result = model.spelling.restore(pa.array(texts)).to_pylist()
    assert batch_result == [
        model.spelling.restore(pa.array([text]))[0].as_py() for text in texts
    ]


def test_scoring_and_filtering_on_edge_cases(spark, model):
    filler = " ".join(HARMLESS * 10_000)
    toxic = [
        (1, "you 1d10t"),
        (1, "you 1d10t"),
        (None, "l o s e r"),
        (2, f"{filler} m0r0n"),
        (7, "scum"),
    ]
    clean = [
        (1, "you are good"),
        (3, None),
        (4, ""),
        (5, filler),
        (6, "zebra quartz"),
        (None, "a1" * 50_000),
    ]
    docs = table(spark, toxic + clean)
    predictions = [
        (row.doc_id, row.score >= 0.5)
        for row in score_toxicity(docs, model).collect()
        if 0 < row.score < 1
    ]
    assert_same_rows(predictions, [(row[0], row in toxic) for row in toxic + clean])
    assert_same_rows(
        check_and_drop_passthrough_columns(drop_toxic(docs, model), docs), clean
    )
    assert (
        restore_texts(docs.filter("doc_id = 2"), model).first().text.endswith(" moron")
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs = table(spark, [(1, "idiot")])
    assert score_toxicity(
        docs, fit_toxicity(docs, table(spark, [], LABELS_SCHEMA))
    ).first().score == pytest.approx(0.1)
