"""Score documents for toxicity and locate the offending sentences, using only document-level labels.

This is multiple-instance learning: a document is a bag of sentences and is toxic if any sentence is.
The model scores each sentence by its cues, which are selected word, prefix, suffix and bigram features.
No sentence-level annotations or word lists are required.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrcast.functions import literal, named
from arrcast.llm.batches import lengths_to_offsets, slice_by_bytes
from arrcast.llm.columns import pack_columns, text_or_empty, unpack_columns
from arrcast.llm.noisy_or import (
    Bags,
    FitSettings,
    hazard_to_probability,
    fit_noisy_or,
    logits_to_hazards,
)
from arrcast.llm.sentences import Sentences
from arrcast.sources.scratch import materialized

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.7
MIN_SENTENCE_SCORE = 0.2

# Feature selection thresholds: a cue needs a minimum frequency in toxic documents, a minimum lift over clean
# documents, and G-test significance at the 1% level. Only the most significant cues are passed to the fit.
MIN_CUE_DOCUMENTS = 2
MIN_CUE_LIFT = 2
MIN_CUE_G_STATISTIC = 6.63
MAX_CUES = 2**14

# Because of multiple testing, a feature with this G statistic has a 50% chance of being a false positive.
EVEN_ODDS_EVIDENCE = 12

TEXT_BATCH_BYTES = 2**20
PREFILTER_BITS = 20

# Sentence log odds used when the training data has no toxic examples.
NON_TOXIC_LOG_ODDS = -30.0

ASSESSMENT_SCHEMA = "struct<toxicity: double, offending: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model of sentence log odds: cue hashes in ascending order, their weights, and a bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def assess(self, texts: pa.Array, min_sentence_score: float) -> pa.Array:
        """Return each text's `toxicity` (the noisy-OR of its sentence scores) and its `offending` sentences."""
        sentences = Sentences(texts)
        sentence_indices, cue_indices = _find_cues(sentences, self.cues)
        hazards = logits_to_hazards(
            self.bias
            + np.bincount(sentence_indices, self.weights[cue_indices], len(sentences))
        )
        is_offending = hazard_to_probability(hazards) >= min_sentence_score
        spans = pa.StructArray.from_arrays(
            [*sentences.spans(), hazard_to_probability(hazards)],
            ["start", "end", "score"],
        )
        offending = pa.ListArray.from_arrays(
            lengths_to_offsets(is_offending)[sentences.offsets],
            spans.filter(is_offending),
        )
        toxicity = hazard_to_probability(
            np.bincount(sentences.texts, hazards, len(texts))
        )
        return pa.StructArray.from_arrays(
            [toxicity, offending], ["toxicity", "offending"]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: FitSettings = FitSettings(),
) -> ToxicityModel:
    """Train a model to predict `toxic` (0 or 1) from labels (doc_id, toxic) and full texts (doc_id, text).

    At most `max_rows` labelled documents are sampled by a hash of their ids. Cues are extracted in Spark,
    and only their occurrences are collected to the driver for the fit. Features come from the text alone.

    Labels with a null in either column or no matching document are ignored. Duplicate labels are averaged,
    and identical texts are deduplicated to one example with their mean label. Null text is treated as empty.
    With no toxic examples, as with empty input, the model scores every text near 0. Other columns are ignored.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_texts = docs.select("doc_id", _sanitize_text("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with materialized(
        labelled_texts.groupBy("text").agg(F.avg("label").alias("label"))
    ) as examples:
        total_count, toxic_count = examples.selectExpr("count(*)", "sum(label)").first()
        if not toxic_count:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), NON_TOXIC_LOG_ODDS)
        cues, g_statistics = _select_candidate_cues(
            examples, toxic_count, total_count - toxic_count
        )
        false_positive_probs = np.exp(
            -logits_to_hazards((g_statistics - EVEN_ODDS_EVIDENCE) / 2)
        )
        weights, bias = fit_noisy_or(
            _build_bags(examples, cues, max_rows), false_positive_probs, settings
        )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    min_sentence_score: float = MIN_SENTENCE_SCORE,
) -> DataFrame:
    """Add a document-level `toxicity` score from 0 to 1 and the `offending` sentences, without a shuffle.

    `offending` lists, in order, the sentences that score at least `min_sentence_score`, each with a zero-based
    `start` and exclusive `end` in code points. Text that is null or has no words scores 0 with no offending
    sentences. Duplicate rows are kept, empty input gives empty output, and existing columns with either
    name are replaced.
    """

    @F.arrow_udf(ASSESSMENT_SCHEMA)
    def assess_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            texts[row_slice] for row_slice in slice_by_bytes(texts, TEXT_BATCH_BYTES)
        ] or [texts]
        return pa.concat_arrays(
            [model.assess(chunk, min_sentence_score) for chunk in chunks]
        )

    scored = pack_columns(docs, found=assess_texts(_sanitize_text("text"))).select(
        "row", "found.*"
    )
    return unpack_columns(scored, "toxicity", "offending")


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose toxicity is below `min_score`, keeping all columns and any duplicates."""
    scored = with_toxicity(pack_columns(docs, text=F.col("text")), model)
    return unpack_columns(scored.filter(F.col("toxicity") < min_score))


def extract_offending_sentences(
    docs: DataFrame, model: ToxicityModel, min_score: float = MIN_SENTENCE_SCORE
) -> DataFrame:
    """Return (doc_id, start, end, score, sentence) for each sentence `with_toxicity` flags, for moderator review.

    Sentences are extracted while scoring, to avoid copying a long text once per sentence. Other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        offending = model.assess(batch["text"], min_score).field("offending")
        texts = batch["text"].to_pylist()
        doc_indices, (starts, ends, scores) = (
            offending.value_parent_indices(),
            offending.flatten().flatten(),
        )
        spans = zip(*(column.to_pylist() for column in (doc_indices, starts, ends)))
        sentences = pa.array(
            [texts[doc_index][start:end] for doc_index, start, end in spans],
            pa.string(),
        )
        columns = [batch["doc_id"].take(doc_indices), starts, ends, scores, sentences]
        return pa.record_batch(columns, ["doc_id", "start", "end", "score", "sentence"])

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            extract_batch(batch[row_slice])
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], TEXT_BATCH_BYTES)
        )

    sanitized = docs.select(
        F.col("doc_id").cast("long"), _sanitize_text("text").alias("text")
    )
    return sanitized.mapInArrow(
        extract_partition,
        "doc_id long, start long, end long, score double, sentence string",
    )


def _select_candidate_cues(
    examples: DataFrame, toxic_count: float, clean_count: float
) -> list[np.ndarray]:
    """Return the sorted hashes and G statistics of features significantly more common in toxic documents."""

    def aggregate_labels_by_cue(
        labels: np.ndarray, sentences: Sentences
    ) -> Iterator[pa.RecordBatch]:
        for sentence_indices, hashes in sentences.features():
            occurrences = pa.table(
                {"cue": hashes, "text": sentences.texts[sentence_indices]}
            )
            deduplicated = occurrences.group_by(
                ["cue", "text"], use_threads=False
            ).aggregate([])
            labelled = deduplicated.append_column(
                "label", [labels[deduplicated["text"].to_numpy()]]
            )
            label_stats = labelled.group_by("cue", use_threads=False).aggregate(
                [("label", "sum"), ("label", "count")]
            )
            yield from label_stats.select(
                ["cue", "label_sum", "label_count"]
            ).to_batches()

    def build_g_test_term(observed: str, margin: str, class_total: float) -> str:
        expected = f"({margin}) * {literal(class_total / (toxic_count + clean_count))}"
        return f"coalesce(({observed}) * ln(try_divide({observed}, {expected})), 0)"

    docs_with_cue = "toxic + clean"
    docs_without_cue = f"{literal(toxic_count + clean_count)} - toxic - clean"
    g_test_terms = [
        build_g_test_term(observed, margin, class_total)
        for class_name, class_total in (("toxic", toxic_count), ("clean", clean_count))
        for observed, margin in (
            (class_name, docs_with_cue),
            (f"{literal(class_total)} - {class_name}", docs_without_cue),
        )
    ]
    lift_condition = f"toxic * {literal(clean_count)} >= {MIN_CUE_LIFT} * clean * {literal(toxic_count)}"
    top_cues = (
        _map_example_slices(
            examples,
            aggregate_labels_by_cue,
            "cue long, label_sum double, label_count long",
        )
        .groupBy("cue")
        .agg(*named(toxic="sum(label_sum)", clean="sum(label_count - label_sum)"))
        .filter(f"toxic >= {MIN_CUE_DOCUMENTS} AND {lift_condition}")
        .select("cue", *named(evidence=f"2 * ({' + '.join(g_test_terms)})"))
        .filter(F.col("evidence") >= MIN_CUE_G_STATISTIC)
        .orderBy(F.desc("evidence"), "cue")
        .limit(MAX_CUES)
    )
    return [column.to_numpy() for column in top_cues.toArrow().sort_by("cue").columns]


def _build_bags(examples: DataFrame, cues: np.ndarray, max_rows: int) -> Bags:
    """Convert the examples to bags of sentences with cue indices, ordered deterministically by content."""

    def featurize(labels: np.ndarray, sentences: Sentences) -> Iterator[pa.RecordBatch]:
        sentence_indices, cue_indices = _find_cues(sentences, cues)
        order = np.lexsort((cue_indices, sentence_indices))
        sentence_indices, offsets = sentence_indices[order], np.searchsorted(
            sentence_indices[order], sentences.offsets
        )
        positions = (
            sentence_indices - sentences.offsets[sentences.texts[sentence_indices]]
        )
        list_columns = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (positions, cue_indices[order])
        )
        yield pa.record_batch(
            [labels, np.diff(sentences.offsets), *list_columns],
            ["label", "sentences", "places", "cues"],
        )

    features = _map_example_slices(
        examples,
        featurize,
        "label double, sentences long, places array<int>, cues array<int>",
    )
    table = (
        features.filter("sentences > 0")
        .orderBy(F.xxhash64(*features.columns))
        .limit(max_rows)
        .toArrow()
    )
    positions, cue_indices = (
        table[name].combine_chunks() for name in ("places", "cues")
    )
    bag_indices = positions.value_parent_indices().to_numpy().astype(np.int64)
    instance_keys, instance_indices = np.unique(
        bag_indices << 32 | positions.flatten().to_numpy(), return_inverse=True
    )
    empty_instance_counts = table["sentences"].to_numpy() - np.bincount(
        instance_keys >> 32, minlength=table.num_rows
    )
    return Bags(
        table["label"].to_numpy(),
        empty_instance_counts,
        instance_keys >> 32,
        instance_indices,
        cue_indices.flatten().to_numpy(),
    )


def _map_example_slices(
    examples: DataFrame, func: Callable[[np.ndarray, Sentences], Iterator], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], 2 * TEXT_BATCH_BYTES):
                yield from func(
                    batch["label"][row_slice].to_numpy(),
                    Sentences(batch["text"][row_slice]),
                )

    return examples.mapInArrow(map_partition, schema)


def _find_cues(sentences: Sentences, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and cue index of every cue occurrence."""
    prefilter = np.zeros(2**PREFILTER_BITS, bool)
    matches = []
    prefilter[cues >> (64 - PREFILTER_BITS)] = True
    for sentence_indices, hashes in sentences.features():
        candidates = np.flatnonzero(prefilter[hashes >> (64 - PREFILTER_BITS)])
        cue_indices = np.minimum(
            np.searchsorted(cues, hashes[candidates]), len(cues) - 1
        )
        matches.append(
            np.stack([sentence_indices[candidates], cue_indices])[
                :, cues[cue_indices] == hashes[candidates]
            ]
        )
    sentence_indices, cue_indices = np.concatenate(matches, axis=1)
    return sentence_indices, cue_indices


def _sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(text_or_empty(text))
