"""Token ids, packing and token files against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS, words
from tradelens.llm.packing import OpenWindows, pack_documents
from tradelens.llm.token_files import read_token_files, write_token_files
from tradelens.llm.tokens import PieceEncoder

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_ids(texts, name):
    encoder = Tokenizer.from_file(tokenizer_path(name))
    return [encoder.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", FILES)
def test_pieces_have_the_ids_of_whole_texts(name):
    texts = [text or "" for text in ODD_TEXTS] + [
        "it's  two   spaces\n\n and \t tabs \n", " leading", "trailing ", "It’s ÉTÉ, naïve; 3.14%",
        "before  <|endoftext|>  after", words(500, 1), " ́combining é",
        "one.\nTwo, 3,000.5 .6 ,7\n\n8.\n .. a.,b it's.\n'Tis \nLast.\n", "\nİ, क़. naïve. a\0b. c",
    ]
    encoder = PieceEncoder(tokenizer_path(name), max_pieces=50)
    for _ in range(2):  # the second time from remembered pieces
        assert [ids.tolist() for ids in encoder.encode(texts)] == whole_ids(texts, name)
    assert len(encoder.numbers) <= 50


def test_open_windows_place_best_fit_and_close_the_fullest():
    windows = OpenWindows(size=10, count=2, max_padding=1)
    assert list(windows.place("a", 6)) == []
    assert list(windows.place("b", 7)) == []
    # Three tokens fit both; b's window is filled exactly.
    assert list(windows.place("c", 3)) == [[("b", 0, 7), ("c", 0, 3)]]
    assert list(windows.place("d", 5)) == []
    # Nothing has room for 8: a's window is the fullest, and takes its first 4.
    assert list(windows.place("e", 8)) == [[("a", 0, 6), ("e", 0, 4)]]
    # Longer than a window: full windows first.
    assert list(windows.place("f", 20)) == [[("f", 0, 10)], [("f", 10, 10)]]


def check_pieces(rows, expected, size):
    """Every id is in exactly one piece, and pieces lie gapless in their sequences."""
    by_document, by_sequence = {}, {}
    for row in rows:
        ids = np.frombuffer(bytes(row["ids"]), "<u4").tolist()
        assert len(ids) == row["length"] > 0
        by_document.setdefault(row["doc_id"], []).append((row["start"], ids, row["doc_tokens"]))
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], len(ids)))
    assert by_document.keys() == expected.keys()
    for key, pieces in by_document.items():
        joined = []
        for start, ids, total in sorted(pieces):
            assert start == len(joined) and total == len(expected[key])
            joined += ids
        assert joined == expected[key]
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    return len(by_sequence)


def test_packing_keeps_every_token_with_little_padding(documents):
    texts = ODD_TEXTS + [words(n, n) for n in (5, 40, 900, 3000, *range(20, 120))]
    docs = documents(texts).repartition(7)
    expected = {k: ids + [2] for k, ids in enumerate(whole_ids(texts, FILES[0]))}
    packed = pack_documents(docs, tokenizer_path(FILES[0]), 2, size=256, open_windows=4)
    sequences = check_pieces(packed.collect(), expected, 256)
    assert sequences * 256 < 1.1 * sum(map(len, expected.values())) + 256


def test_packing_an_empty_table(documents):
    assert pack_documents(documents([]), tokenizer_path(FILES[0]), 2).count() == 0


def test_packing_repeated_rows_packs_each(documents):
    docs = documents(["same text"]).unionByName(documents(["same text"]))
    rows = pack_documents(docs, tokenizer_path(FILES[0]), 2).collect()
    assert [row["doc_id"] for row in rows] == [0, 0]


def test_token_files_round_trip(spark, documents, scratch_dir):
    texts = ODD_TEXTS + [words(n, n) for n in range(10, 200)]
    path = f"{scratch_dir}/ids"
    write_token_files(documents(texts).repartition(5), path, tokenizer_path(FILES[1]), 2)
    found = {row["doc_id"]: row for row in read_token_files(spark, path).collect()}
    start = 0
    for key, ids in enumerate(whole_ids(texts, FILES[1])):
        assert found[key]["start"] == start
        assert found[key]["ids"] == ids + [2]
        start += len(ids) + 1
    assert len(found) == len(texts)


def test_token_files_find_a_document_by_pushed_filter(spark, documents, scratch_dir):
    path = f"{scratch_dir}/ids"
    write_token_files(documents([words(5, k) for k in range(50)]), path, tokenizer_path(FILES[1]), 2)
    found = spark.read.orc(path).where("doc_id = 17")
    assert found.count() == 1
    assert "EqualTo(doc_id,17)" in found._jdf.queryExecution().toString()


def test_checksum_of_ids(spark):
    from pyspark.sql import functions as F

    from tradelens.llm.checksums import ids_crc32

    table = spark.createDataFrame([([1, 2, 70000],), ([],)], "ids array<int>")
    sums = [row[0] for row in table.select(ids_crc32(F.col("ids"))).collect()]
    assert sums == [zlib.crc32(np.array([1, 2, 70000], "<u4").tobytes()), 0]
