"""Ids and texts against the library that the model file is made for. All texts are made up for the tests."""

import os
import random

import pytest

from quotemart.llm import pieces

SCHEMA = "doc_id long, text string, ids string, size int"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def test_ids_and_texts_equal_the_library(spark, model_file, library):
    texts = [None, "", " ", "  a  b ", "\n\t\r\n", "a\x00b", "▁▁ a", "é😀 ﬁ", "<s> <0x41> </s>", "x" * 70_000, " " * 9_999, "月亮绕着地球转" * 3_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate([*texts, "same"])], SCHEMA)
    docs = docs.unionAll(docs.where("text = 'same'"))
    encoded = pieces.encode_texts(docs, model_file).unionAll(spark.createDataFrame([(0, None)], "doc_id long, ids array<int>"))
    rows = pieces.decode_ids(encoded, model_file).collect()
    assert len(rows) == len(texts) + 5
    for row in rows:
        ids = library.encode([*texts, "same"][row.doc_id] or "")
        assert (row.ids or []) == ids and row.text == library.decode(ids), row.doc_id
    assert pieces.encode_texts(docs.where("false"), model_file).count() == 0


def test_any_sequence_of_pieces_is_encoded_as_merging_does(model_file, library):
    table = pieces.PieceTable(pieces.read_model(model_file), most=500)
    rng = random.Random(6)
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    for i in range(8_000):
        letters = (names, "ab  eti\n", "a =-", [chr(c) for c in range(1, 0x3000)])[i % 4]
        text = "".join(rng.choice(letters) for _ in range(rng.randint(1, 12)))
        ids = table.encode(text).tolist()
        assert ids == library.encode(text), repr(text)
        assert table.decode(ids) == library.decode(ids)


def test_bytes_that_spell_no_character(model_file):
    table = pieces.PieceTable(pieces.read_model(model_file))
    assert table.decode([3 + 0xE6, 3 + 0x41]) == "�A"


def test_other_models_are_refused(tmp_path):
    file = tmp_path / "model"
    file.write_bytes(b"no model")
    with pytest.raises(Exception):
        pieces.read_model(str(file))
