"""Compare every output column of the queries with reference implementations on the sample corpus."""

import re
import zlib
from hashlib import sha256
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pytest

from chargetrace.llm import queries
from tests.llm.support import library_ids, read_table_rows
from tests.llm.test_bpe import library
from tests.llm.test_packing import validate_and_group_pieces
from tests.llm.test_repeats import reference_remove_repeats, reference_repeated_passages
from tests.llm.test_simhash import hamming_distance, plain_fingerprint


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return {
        doc_id: text or ""
        for doc_id, text in sorted(
            read_table_rows(folder, "documents", "doc_id", "text")
        )
    }


def sorted_rows(df, schema):
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes).replace(
            "bigint", "long"
        )
        == schema
    )
    return sorted(df.collect())


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def sha256_hex(data):
    return sha256(data).hexdigest()


def test_pack_documents(spark, folder, texts):
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    rows = sorted_rows(queries.pack_documents(spark, folder), schema)
    expected = []
    for doc_id, ids in zip(texts, map(library_ids, texts.values())):
        stops = range(len(ids), 0, -2048)[::-1]
        pieces = enumerate(zip([0, *stops], stops))
        expected += [
            (doc_id, i, start, stop - start, checksum(ids[start:stop]))
            for i, (start, stop) in pieces
        ]
    assert [row[:5] for row in rows] == expected
    assert (
        len(validate_and_group_pieces(rows, 2048))
        <= sum(row.length for row in rows) / 2048 + 2
    )


def test_remove_repeated_passages(spark, folder, texts):
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, n_passage_bytes long"
    sizes = [len(text.encode()) for text in texts.values()]
    reference = zip(
        texts,
        sizes,
        reference_remove_repeats(texts.values(), 400),
        reference_repeated_passages(texts.values(), 51),
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept),
            len(spans),
            sha256_hex(kept),
            sum(stop - start for start, stop in passages),
        )
        for doc_id, size, (spans, kept), passages in reference
    ]
    assert (
        sorted_rows(queries.remove_repeated_passages(spark, folder), schema) == expected
    )
    assert any(row[3] and row[5] for row in expected)


def test_group_near_duplicates(spark, folder, texts):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    component_ids = dict(zip(texts, texts))
    edges = [
        (src, dst)
        for src in texts
        for dst in texts
        if hamming_distance(fingerprints[src], fingerprints[dst]) <= 4
    ]
    for src, dst in edges * len(texts):
        component_ids[src] = min(component_ids[src], component_ids[dst])
    expected = [
        (doc_id, f"{fingerprints[doc_id] % 2**64:016x}", component_ids[doc_id])
        for doc_id in texts
    ]
    result = queries.group_near_duplicates(spark, folder)
    assert (
        sorted_rows(result, "doc_id long, fingerprint string, component_id long")
        == expected
    )


class ReferencePageParser(HTMLParser):
    """Extract title and body text with the standard library. Assumes well-formed HTML with no hidden elements."""

    def __init__(self, html):
        super().__init__()
        self.holder = "body"
        self.texts = dict.fromkeys(["body", "noscript", "script", "style", "title"], "")
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.holder = tag if tag in self.texts else self.holder

    def handle_endtag(self, tag):
        self.holder = "body" if tag == self.holder else self.holder

    def handle_data(self, data):
        self.texts[self.holder] += data


def test_extract_page_text(spark, folder):
    def extract_letters(text):
        return re.sub(r"[\W\d]", "", text)

    rows = sorted_rows(
        queries.extract_page_text(spark, folder),
        "page_id long, url string, title string, text string",
    )
    pages = [
        (*ids, ReferencePageParser(html).texts)
        for *ids, html in read_table_rows(folder, "pages", "page_id", "url", "html")
    ]
    expected = [
        (*ids, " ".join(texts["title"].split()), extract_letters(texts["body"]))
        for *ids, texts in pages
    ]
    assert [(*row[:3], extract_letters(row.text)) for row in rows] == sorted(expected)


def test_encode_and_decode(spark, folder, texts):
    encoded = zip(texts.items(), map(library().encode_ordinary, texts.values()))
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids)).encode()),
            sha256_hex(text.encode()),
        )
        for (doc_id, text), ids in encoded
    ]
    result = queries.encode_and_decode(spark, folder)
    assert (
        sorted_rows(
            result,
            "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
        )
        == expected
    )


def test_write_and_read_tokens(spark, folder, texts):
    encoded = list(map(library_ids, texts.values()))
    lengths = list(map(len, encoded))
    expected = list(
        zip(texts, accumulate(lengths, initial=0), lengths, map(checksum, encoded))
    )
    result = queries.write_and_read_tokens(spark, folder)
    assert (
        sorted_rows(result, "doc_id long, start long, n_tokens long, ids_crc32 long")
        == expected
    )
