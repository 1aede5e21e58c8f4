"""Test the base quality rules against reference counts, and the classifier against held-out labels."""

import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from chargetrace.llm import queries
from chargetrace.llm.linear import is_held_out
from chargetrace.llm.quality import (
    apply_base_rules,
    drop_low_quality,
    assess_quality,
    train_quality,
)
from chargetrace.llm.sql import BASE_RULE_COUNTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    with_clashing_columns,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_corrupted_text(seed):
    """Generate text that is deliberately corrupted with symbol noise."""
    return generate_text(seed, 80).replace(" ", "~~ ")


def create_labels_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 80) if seed % 3 else make_corrupted_text(seed))
        for seed in range(90)
    ] + [(None, "x"), (90, None)]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(95)] + [(None, 0), (1, None)]
    return train_quality(
        with_clashing_columns(make_documents_with_ids(spark, rows * 2)),
        create_labels_df(spark, labels * 2),
    )


def test_counts_match_reference(spark):
    rng = np.random.default_rng(1)
    texts = [
        "".join(rng.choice(["a", "b", "é#", " ", " ", "\n", "\r\n", "\xa0"], size))
        for size in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, "a b c", "a b c", generate_text(1, 300_000)]
    rows = sorted(apply_base_rules(make_documents(spark, texts)).drop("text").collect())
    assert [row[1:] for row in rows] == [reference_counts(text or "") for text in texts]


def test_base_rules_at_word_count_and_repetition_thresholds(spark):
    def make_number_text(start, stop):
        return " ".join(map(str, range(start, stop))) + " "

    repeated = make_number_text(0, 25) * 2
    texts = [
        make_number_text(0, 49),
        make_number_text(0, 50),
        repeated + make_number_text(50, 100),
        repeated + make_number_text(50, 99),
    ]
    rows = sorted(apply_base_rules(make_documents(spark, texts)).collect())
    assert [row.base_failed for row in rows] == [True, False, False, True]


def test_handles_nulls_duplicate_rows_clashing_columns_and_empty_input(spark, model):
    valid_rows = [
        (None, generate_text(100, 80)),
        (1, generate_text(101, 300)),
        (1, generate_text(101, 300)),
    ]
    docs_df = with_clashing_columns(
        make_documents_with_ids(
            spark,
            [
                *valid_rows,
                (2, make_corrupted_text(102)),
                (3, None),
                (4, ""),
                (5, generate_text(103, 30)),
            ],
        )
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(
        row[:2] for row in filtered_df.where("kept = 'mine'").collect()
    ) == Counter(valid_rows)
    assessed = assess_quality(docs_df, model).collect()
    assert len(assessed) == 7
    assert all(
        0 <= row.quality_score <= 1 and row.kept == (row.grade != "low")
        for row in assessed
    )
    assert assess_quality(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, kept", [([], 2), ([(0, 1), (1, 1)], 2), ([(0, 0), (1, 0)], 0)]
)
def test_single_class_labels_produce_constant_model(spark, labels, kept):
    docs_df = make_documents(spark, [generate_text(1, 80), make_corrupted_text(2)])
    assert (
        drop_low_quality(
            docs_df, train_quality(docs_df, create_labels_df(spark, labels))
        ).count()
        == kept
    )


def test_query_matches_reference_sql_and_held_out_labels(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    rows = queries.assess_quality(spark, sf_dir).collect()
    connection = duckdb.connect()
    connection.read_parquet(f"{sf_dir}/documents.parquet").create_view("documents")
    assert sorted(row[:7] for row in rows) == sorted(
        connection.sql(BASE_RULE_COUNTS).fetchall()
    )

    held_out_df = queries.read_table(spark, sf_dir, "labels").where(is_held_out())
    labels = dict(held_out_df.select("doc_id", "quality").collect())
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    targets, scores = np.array(
        [(labels[row.doc_id], row.quality_score) for row in eval_rows]
    ).T
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98
    assert (
        abs(scores.mean() - targets.mean()) < 0.02
        and np.mean((scores - targets) ** 2) < 0.02
    )
