"""Token counts, encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from almanac.llm import piece_encoding
from almanac.llm.piece_counts import count_tokens
from almanac.llm.piece_encoding import decode_ids, encode_and_compare, encode_text
from almanac.llm.piece_lattice import default_model


@pytest.fixture(scope="module", params=["merges", "unigram"])
def model(request, tmp_path_factory):
    """The public model, and its pieces as a unigram vocabulary with scores that add up exactly."""
    if request.param == "merges":
        return default_model()
    proto = sentencepiece_model_pb2.ModelProto()
    with open(default_model(), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece in proto.pieces:
        piece.score = round(piece.score / 1000) / 8 - 3 if piece.type == piece.NORMAL else 0
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


def test_pieces_equal_the_library(spark, texts, model):
    rng = random.Random(9)
    odd = ["  a  b", " ", "\n\n x = 10042.5\n", "<s> <0x41> </s>", "aaaaaaa 語 \U0001f600", "= ======", None, ""]
    odd += ["".join(rng.choices("abeht .\n語1", k=rng.randint(1, 40))) for _ in range(500)]
    given = dict(enumerate([t for t in texts.values() if t is None or len(t) < 5000] + odd))
    docs = spark.createDataFrame([(i, t, "old") for i, t in given.items()], "doc_id long, text string, decoded string")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = {i: None if t is None else library.encode(t) for i, t in given.items()}
    both = decode_ids(encode_text(docs, model), model).collect()
    assert {r.doc_id: r.ids for r in both} == expected
    assert {r.doc_id: r.decoded for r in both} == given
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, model).collect()} == {
        i: len(ids or []) for i, ids in expected.items()}
    compared = encode_and_compare(docs, model).collect()
    assert {r.doc_id: (r.ids, r.n_pieces) for r in compared} == {i: (ids, len(ids or [])) for i, ids in expected.items()}
    assert all(r.round_trip for r in compared)


def test_long_texts_without_spaces_are_matched_in_parts(spark, texts, monkeypatch):
    """Odd rows too: repeated ones and none at all."""
    monkeypatch.setattr(piece_encoding, "MATCHED", 50)
    model = default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoder = piece_encoding.Encoder(piece_encoding.Vocabulary(model))
    given = ["therebetween" * 100, "x" * 333, "語" * 70, " ".join(texts[0].split()), max((t or "" for t in texts.values()), key=len)]
    assert [ids.tolist() for ids in encoder.encode(given)] == library.encode(given)
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_pieces for r in encode_and_compare(rows, model).collect()) == [0, 2, 2]
    assert encode_and_compare(rows.limit(0), model).count() == count_tokens(rows.limit(0), model).count() == 0
