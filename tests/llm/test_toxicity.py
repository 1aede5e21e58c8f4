"""Test the positive-unlabelled toxicity classifier on synthetic text with fake insults and on held-out labels."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chargetrace.llm import queries
from chargetrace.llm.linear import Features, is_held_out
from chargetrace.llm.ragged import Ragged
from chargetrace.llm.toxicity import (
    drop_toxic,
    non_negative_risk,
    score_toxicity,
    train_from_labels,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    plain_hash,
    reference_hash_mix,
    generate_text,
    make_documents_with_ids,
    with_clashing_columns,
)

INSULTS = ["Grobnak", "snarfle!", "wumpish,", "BLORGÉ"]


def text_of(seed):
    """Generate a synthetic text, which is toxic if the seed is a multiple of five."""
    insults = (
        f" {INSULTS[seed % 4]} {INSULTS[(seed + 1) % 4]} " if seed % 5 == 0 else " "
    )
    return generate_text(seed, 40) + insults + generate_text(seed + 10_000, 40)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, text_of(seed)) for seed in range(900)] + [
        (None, "x"),
        (900, None),
        (0, text_of(0)),
    ]
    labelled_toxic_subset = spark.createDataFrame(
        [(None,), (0,), *((n,) for n in range(0, 900, 15))], "doc_id long"
    )
    return train_toxicity(
        with_clashing_columns(make_documents_with_ids(spark, rows)),
        labelled_toxic_subset,
        prior=0.2,
    )


def test_detects_toxic_text_when_most_positives_are_unlabelled(spark, model):
    rows = score_toxicity(
        make_documents_with_ids(
            spark, [(seed, text_of(seed)) for seed in range(1000, 1300)]
        ),
        model,
    ).collect()
    assert all(
        row.predicted == (row.doc_id % 5 == 0) == (row.score >= 0.5) for row in rows
    )


def reference_score(model, text):
    weights = dict(zip(model.columns.tolist(), model.weights))

    def hash_features(word):
        prefix_hashes = (
            reference_hash_mix(plain_hash(word[:size].encode()) + size)
            for size in (4, 5, 6)
        )
        return [hashed >> 42 for hashed in (plain_hash(word.encode()), *prefix_hashes)]

    def score_words(words):
        counts = Counter(
            feature
            for word in words
            for feature in hash_features(word)
            if feature in weights
        )
        scaled = {
            feature: count * min(500 / len(words), 1)
            for feature, count in counts.items()
        }
        length_norm = (min(max(len(words), 100), 500) / 100) ** 0.25
        return (
            sum(
                weights[feature] * min(count, math.sqrt(3 * count))
                for feature, count in scaled.items()
            )
            / length_norm
        )

    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    starts = [*range(0, len(words) - 500, 250), max(len(words) - 500, 0)]
    max_window_score = max(
        score_words(words[start : start + 500]) for start in starts
    ) - math.log(max(len(words) / 500, 1))
    return 1 / (1 + math.exp(-model.bias - max(score_words(words), max_window_score)))


def test_scores_match_reference(model):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(text_of, range(20)),
        "snarfled " * 7,
        generate_text(1, 1300) + " Grobnaks " + generate_text(2, 600),
    ]
    assert model.scores(pa.array(texts)) == pytest.approx(
        [reference_score(model, text) for text in texts], abs=1e-6
    )


@pytest.mark.parametrize("before", [0, 208, 458, 10_000, 20_000])
def test_detects_toxic_passage_at_any_position_in_long_text(spark, model, before):
    words = generate_text(7, 20_000).split()
    passages = [text_of(1), f"{generate_text(8, 40)} {' '.join(INSULTS)}"]
    texts = [
        " ".join([*words[:before], passage, *words[before:]]) for passage in passages
    ]
    rows = score_toxicity(
        make_documents_with_ids(spark, list(enumerate(texts))), model
    ).collect()
    assert {row.doc_id: row.predicted for row in rows} == {0: 0, 1: 1}


def test_risk_is_non_negative_and_gradient_matches_finite_differences():
    # The single feature is set only on labelled positives, so the uncorrected risk would be unbounded below.
    features = Features(
        Ragged(np.zeros(2, np.int32), np.array([0, 1, 2, 2, 2])), np.ones(2)
    )
    positive_mask = np.array([True, True, False, False])
    for params in map(np.array, [(0.0, 0.0), (30.0, -10.0)]):
        risk, gradient = non_negative_risk(params, features, positive_mask, 0.3)
        perturbed_risks = [
            non_negative_risk(params + step, features, positive_mask, 0.3)[0]
            for step in 1e-6 * np.eye(2)
        ]
        assert risk > 0 and np.allclose(
            (np.array(perturbed_risks) - risk) / 1e-6, gradient, atol=1e-4
        )
    assert gradient[0] > 0


def test_handles_nulls_long_texts_duplicate_rows_column_collisions_and_empty_input(
    spark, model
):
    clean = [
        (None, text_of(1)),
        (2, text_of(2)),
        (2, text_of(2)),
        (3, generate_text(3, 300_000)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    toxic = [
        (None, text_of(5)),
        (4, generate_text(3, 300_000) + f" {' '.join(INSULTS)}" * 500),
    ]
    docs = with_clashing_columns(make_documents_with_ids(spark, clean + toxic))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert Counter(
        row[:2] for row in filtered_df.where("score = 'mine'").collect()
    ) == Counter(clean)
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None), (None, 1)]])
def test_drops_no_rows_without_labelled_positives(spark, labels):
    docs = make_documents(spark, [text_of(0), text_of(1)])
    model = train_from_labels(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert drop_toxic(docs, model).count() == 2


def test_held_out_precision_and_recall_exceed_threshold(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = (
        queries.score_toxicity(spark, folder)
        .join(queries.read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.01"
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = queries.read_table(spark, str(folder), "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    original, retrained = (
        queries.train_toxicity_model(spark, str(path)) for path in (folder, tmp_path)
    )
    assert (
        original.bias == retrained.bias
        and original.weights.tolist() == retrained.weights.tolist()
    )
