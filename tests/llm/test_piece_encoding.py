"""Piece ids equal those of the library, with and without a character map, and spans cover the text."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from tickforge.llm.pieces import PieceEncoder, decoded_text, encode_pieces

MODEL = "piece_bpe_32k.model"
ODD = ["", " ", "  a", "a  b   c ", "▁a ▁▁b", "é ü ́é ﬁn Å ①  ㌔ ｶﾞ", "日本語 😀👩‍👩‍👧", "\n\n a\tb\r\n", "a b　c", "x" * 3000, "<s> </s> <0x41>"]


def _texts():
    """Made-up texts of letters that normalisation joins, splits or drops."""
    rng = random.Random(1)
    return ODD + ["".join(rng.choices("ab é́̈ﬁ①\n\t ▁Åｶﾞ가각한ᆨ 😀", k=rng.randint(1, 30))) for _ in range(500)]


@pytest.fixture(params=[None, ("nmt_nfkc", True), ("nmt_nfkc", False), ("nfkc_cf", True)], ids=str)
def model_path(request, tmp_path):
    """The plain model, or a copy of it with the character map of a rule set."""
    plain = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    if request.param is None:
        return plain
    rule, drop_blanks = request.param
    with open(plain, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = drop_blanks
    path = tmp_path / "mapped.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_ids_equal_the_library_and_spans_cover_the_text(model_path):
    encoder, library = PieceEncoder(model_path), SentencePieceProcessor(model_file=model_path)
    for text in _texts():
        ids, starts = encoder.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert len(starts) == len(ids) + 1 and starts[-1] == len(text.encode()) and (starts[1:] >= starts[:-1]).all()


def test_spans_name_the_source_of_replaced_characters(model_path):
    encoder = PieceEncoder(model_path)
    text = "the ﬁne day"
    ids, starts = encoder.encode(text)
    spans = [text.encode()[a:b] for a, b in zip(starts, starts[1:], strict=False)]
    assert b"".join(spans) == text.encode() and spans[0] == b"the" and spans[-1] == b" day"


def test_rows_are_encoded_and_decoded(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    library = SentencePieceProcessor(model_file=path)
    rows = [(i, text, "x") for i, text in enumerate(ODD)] + [(3, "again", "x"), (3, "again", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_pieces(docs, path).withColumn("decoded", decoded_text("ids", path))
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((str(doc_id), ids, library.decode(ids)))
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in got.collect()) == sorted(expected)
    assert got.where(F.size("starts") != F.size("ids") + 1).count() == 0
    assert encode_pieces(docs.limit(0), path).count() == 0
