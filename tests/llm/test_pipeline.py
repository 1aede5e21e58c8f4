"""End-to-end pipeline tests on a small synthetic corpus with injected defects."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from chargetrace.llm.batches import materialize_to_storage
from tests.llm.support import library_ids, generate_text, with_clashing_columns

PASSAGE = generate_text(5000, 120)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 90) for doc_id in range(300)} | {
    300: generate_text(300, 3000)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 90).replace(" ", "### ") for doc_id in range(400, 440)
}
TOXIC_DOCS = {
    doc_id: generate_text(doc_id, 90) + " grobnak snarfle" for doc_id in range(500, 540)
}
INVALID_DOCS = {600: None, 601: "", 602: "too short", 603: "round and round " * 50}
DUPLICATE_DOCS = {
    700: CLEAN_DOCS[1],
    701: CLEAN_DOCS[1].upper(),
    702: CLEAN_DOCS[300] + " more",
}
TEXTS_WITH_PASSAGE = {
    800: f"{generate_text(800, 200)}({PASSAGE})",
    801: f"[{PASSAGE}]{generate_text(801, 200)}",
}
# BRIEF has over 50 words in under 300 bytes; PHRASE is too short to count as a duplicate passage.
BRIEF = generate_text(1001, 51)
PHRASE = generate_text(1002, 20)
TEXTS_WITH_PASSAGE |= {
    802: f"{generate_text(802, 200)} < {BRIEF} >",
    803: f"{BRIEF}\n{generate_text(803, 200)}",
}
CLEAN_DOCS |= {
    804: f"{generate_text(804, 200)} {PHRASE}",
    805: f"{PHRASE} {generate_text(805, 200)}",
}
FULLY_REMOVED_TEXTS = {806: f" {BRIEF}\n"}
NULL_ID_TEXTS = {None: generate_text(900, 90)}


def write_tables(spark, output_dir, texts):
    rows = [
        (doc_id, text, "xx", None, text and len(text) or 0) for doc_id, text in texts
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    with_clashing_columns(docs_df).write.parquet(str(output_dir / "documents.parquet"))
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id, _ in texts
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows, followed by the output rows of each stage."""
    texts = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | TOXIC_DOCS
            | INVALID_DOCS
            | DUPLICATE_DOCS
            | TEXTS_WITH_PASSAGE
            | FULLY_REMOVED_TEXTS
            | NULL_ID_TEXTS
        ).items(),
        (2, CLEAN_DOCS[2]),
    ]
    corpus_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), texts)
    tables = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(
            materialize_to_storage(stage(spark, tables[-1], corpus_dir), name)
        )
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    return [table.collect() for table in tables]


def test_each_stage_drops_only_expected_documents(outputs):
    ids = [{row.doc_id for row in rows} for rows in outputs]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [
        set(LOW_QUALITY_DOCS | INVALID_DOCS),
        set(TOXIC_DOCS),
        set(DUPLICATE_DOCS),
        set(FULLY_REMOVED_TEXTS),
        set(),
    ]
    assert len(outputs[3]) == len(ids[3])


def test_removes_only_duplicate_passages(outputs):
    deduplicated_texts = {
        doc_id: text.replace(PASSAGE, "").replace(BRIEF, "")
        for doc_id, text in TEXTS_WITH_PASSAGE.items()
    }
    expected = CLEAN_DOCS | NULL_ID_TEXTS | deduplicated_texts
    assert len(BRIEF) < 300
    assert {row.doc_id: row.text for row in outputs[4]} == expected
    assert all(
        row.n_chars == len(row.text) and row.kept == "mine" for row in outputs[4]
    )


def test_packing_uses_deduplicated_texts(outputs):
    ids = {row.doc_id: np.array(library_ids(row.text), "<u4") for row in outputs[4]}
    assert sum(piece.length for piece in outputs[5]) == sum(map(len, ids.values()))
    assert all(
        zlib.crc32(ids[x.doc_id][x.start : x.start + x.length]) == x.ids_crc32
        for x in outputs[5]
    )


def test_training_sequences_contain_token_ids_of_retained_documents(
    spark, tmp_path, monkeypatch
):
    def drop_odd_ids(spark, docs_df, sf_dir):
        return docs_df.where("doc_id % 2 = 0")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", drop_odd_ids), corpus_pipeline.STAGES[-1]]
    )
    sequences = corpus_pipeline.training_sequences(
        spark, write_tables(spark, tmp_path, CLEAN_DOCS.items())
    ).collect()
    expected = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).sort("offset").collect():
        expected[piece.sequence_id] += library_ids(CLEAN_DOCS[piece.doc_id])[
            piece.start : piece.start + piece.length
        ]
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    } == expected
    assert sum(map(len, expected.values())) == sum(
        len(library_ids(CLEAN_DOCS[doc_id])) for doc_id in CLEAN_DOCS if doc_id % 2 == 0
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
