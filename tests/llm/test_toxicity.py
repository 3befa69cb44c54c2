import random
from math import prod

import numpy as np
import pyarrow as pa
import pytest

from arrcast.llm import noisy_or, queries, toxicity
from arrcast.llm.sentences import Sentences
from arrcast.sources.warehouse import create_small_df
from tests.llm.support import (
    create_documents_df,
    get_final_plan,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)

# Nonsense words used as synthetic insults.
INSULTS = ["grubnik", "zwurfel", "blixbag"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int) -> tuple[str, str]:
    """Return ``(text, sentence)``, where the text contains the toxic sentence at a random position."""
    rng = random.Random(seed)
    sentence = f"{generate_text(seed, 1).strip('.,').title()} you {rng.choice(INSULTS)} {generate_text(-seed, 1).strip('.,')}!"
    return (
        f"{generate_text(seed, rng.randint(1, 80))}.\n{sentence} {generate_text(seed + 1, rng.randint(0, 80))}",
        sentence,
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (
            n,
            (
                make_toxic_text(n)[0]
                if n % 5 == 0
                else f"{generate_text(n, 20 + n % 150)} you"
            ),
            None,
        )
        for n in range(400)
    ]
    return create_documents_df(spark, rows), create_small_df(
        spark, [(n, int(n % 5 == 0)) for n in range(400)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.train_toxicity_model(*training)


def test_sentence_splitting_returns_spans_and_offsets():
    texts = [" One. Two?! 3.5 is\tone\r\nÉté 😀", "", "... !", "你好。再见"]
    sentences = Sentences(pa.array(texts))
    sentence_texts = [
        texts[text_index][start:end]
        for text_index, start, end in zip(sentences.texts, *sentences.spans())
    ]
    assert sentence_texts == [
        "One.",
        "Two?!",
        "3.5 is\tone",
        "Été 😀",
        "你好。",
        "再见",
    ]
    assert sentences.offsets.tolist() == [0, 4, 4, 4, 6]


def test_gradients_match_finite_differences_of_reference_loss():
    labeled_bags = [
        (1.0, [[0, 1], [], [2, 2]]),
        (0.0, [[1], []]),
        (0.5, [[], []]),
        (1.0, [[0]]),
    ]
    bags = noisy_or.Bags(
        *map(
            np.array,
            (
                [1, 0, 0.5, 1],
                [1, 1, 2, 0],
                [0, 0, 1, 3],
                [0, 0, 1, 1, 2, 3],
                [0, 1, 2, 2, 1, 0],
            ),
        )
    )

    def loss(values: np.ndarray) -> float:
        negative_probs = [
            prod(
                1 / (1 + np.exp(values[-1] + values[features].sum()))
                for features in bag
            )
            for _, bag in labeled_bags
        ]
        return -sum(
            y * np.log(1 - q) + (1 - y) * np.log(q)
            for (y, _), q in zip(labeled_bags, negative_probs)
        )

    params = np.array([0.7, 0.2, 1.1, -2.0])
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(4)
    ]
    np.testing.assert_allclose(
        np.append(*noisy_or.compute_gradients(bags, params[:-1], params[-1])),
        expected,
        rtol=1e-5,
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    toxic_texts = {n: make_toxic_text(n) for n in range(1000, 1040)}
    rows = [(n, text, None) for n, (text, _) in toxic_texts.items()] + [
        (n, generate_text(n, 300), None) for n in range(2000, 2040)
    ]
    docs = create_documents_df(spark, rows)
    offending_df = toxicity.extract_offending_sentences(docs, model)
    assert collect_sorted_tuples(offending_df, "doc_id", "sentence") == [
        (n, sentence) for n, (_, sentence) in toxic_texts.items()
    ]
    assert collect_sorted_tuples(
        toxicity.filter_toxic_documents(docs, model), "doc_id"
    ) == [(n,) for n in range(2000, 2040)]


@pytest.mark.parametrize(
    ("first", "gap", "second"), [("buzz", " ", "off"), ("走", "", "开")]
)
def test_detects_toxic_bigram_of_benign_words(spark, first, gap, second):
    def make_text(doc_id: int) -> str:
        """Build a synthetic text containing both words; only every fifth text has them as the toxic phrase."""
        benign = f"{second}{gap}{first}!" if doc_id % 2 else f"{first}! {second}!"
        return f"{generate_text(doc_id, 30)}.\n{benign if doc_id % 5 else phrase}\n{generate_text(-doc_id, 30)}"

    phrase = f"{first}{gap}{second}!"
    docs = create_documents_df(spark, [(n, make_text(n), None) for n in range(300)])
    trained_model = toxicity.train_toxicity_model(
        docs,
        create_small_df(
            spark, [(n, int(n % 5 == 0)) for n in range(200)], LABEL_SCHEMA
        ),
    )
    offending_df = toxicity.extract_offending_sentences(
        docs.filter("doc_id >= 200"), trained_model, toxicity.MIN_SCORE
    )
    assert collect_sorted_tuples(offending_df, "doc_id", "sentence") == [
        (n, phrase) for n in range(200, 300, 5)
    ]


def test_extracts_every_offending_sentence_from_long_document(spark, model):
    docs = add_conflicting_columns(
        create_documents_df(
            spark,
            [*make_edge_case_documents(), (None, "Été grubnik! " * 100_000, None)],
        ),
        "sentence",
    )
    sentence_counts_df = (
        toxicity.extract_offending_sentences(docs, model)
        .groupBy("doc_id", "sentence")
        .count()
    )
    assert collect_sorted_tuples(sentence_counts_df) == [
        (None, "Été grubnik!", 100_000)
    ]
    assert toxicity.extract_offending_sentences(
        create_documents_df(spark, []), model
    ).isEmpty()


def test_toxicity_is_the_noisy_or_of_sentence_scores(spark, model):
    docs = create_documents_df(
        spark,
        [(1, "Fine. You GRUBNIKS! Fine again", None), (2, generate_text(2, 100), None)],
        1,
    )
    for score, sentences in collect_sorted_tuples(
        toxicity.with_toxicity(docs, model, 0.0), "toxicity", "offending"
    ):
        assert len(sentences) >= 3 and score == pytest.approx(
            1 - prod(1 - sentence.score for sentence in sentences)
        )


def test_scores_all_edge_case_documents(spark, model):
    long_text = generate_text(7, 400_000)
    rows = [*make_edge_case_documents(), (7, f"{long_text}\n😀 zwurfel", "a")]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "toxicity", "offending", "found"
    )
    scored_df = toxicity.with_toxicity(docs, model)
    assert scored_df.columns == [
        "doc_id",
        "text",
        "source",
        "row",
        "a.b",
        "found",
        "toxicity",
        "offending",
    ]
    assert scored_df.filter("toxicity BETWEEN 0 AND 1").count() == len(rows)
    assert collect_sorted_tuples(scored_df.filter("toxicity = 0"), "doc_id") == [
        (1001,),
        (1002,),
        (1003,),
        (None,),
    ]
    spans_df = scored_df.selectExpr("doc_id", "inline(offending)")
    assert collect_sorted_tuples(spans_df, "doc_id", "start", "end") == [
        (7, len(long_text) + 1, len(long_text) + 10)
    ]
    assert toxicity.filter_toxic_documents(docs, model).columns == docs.columns
    assert toxicity.with_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_training_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, training, model
):
    docs, labels = training
    dirty_labels = labels.union(labels).union(
        create_small_df(spark, [(None, 1), (1, None), (10**6, 1)], LABEL_SCHEMA)
    )
    retrained_model = toxicity.train_toxicity_model(
        add_conflicting_columns(docs.union(docs).repartition(7), "label", "toxic"),
        dirty_labels,
    )
    assert (
        retrained_model.cues.tolist() == model.cues.tolist()
        and retrained_model.weights.tolist() == model.weights.tolist()
    )


@pytest.mark.parametrize(
    "labels", [[], [(1004, 0)], [(1001, 1), (1002, 1)], [(1004, 1), (1007, 1)]]
)
def test_training_succeeds_with_few_or_no_labels(spark, labels):
    docs = create_documents_df(
        spark, make_edge_case_documents(long_words=10) if labels else []
    )
    trained_model = toxicity.train_toxicity_model(
        docs, create_small_df(spark, labels, LABEL_SCHEMA)
    )
    assert (
        0
        <= trained_model.assess(pa.array(["Any text."]), 0.5)[0]["toxicity"].as_py()
        <= 1
    )


def test_held_out_accuracy_on_sample_corpus(spark, larger_source_dir):
    scores_df = queries.toxicity_scores(spark, larger_source_dir)
    assert "Exchange" not in get_final_plan(scores_df)
    held_out_df = scores_df.filter("held_out").join(
        queries.read_corpus_table(spark, larger_source_dir, "labels"), "doc_id"
    )
    confusion_matrix = {
        (toxic, predicted): n
        for toxic, predicted, n in collect_sorted_tuples(
            held_out_df.groupBy("toxic", "predicted").count()
        )
    }
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix.get(
        (1, 0), 0
    ) and confusion_matrix[0, 0] >= 30 * confusion_matrix.get((0, 1), 0)
