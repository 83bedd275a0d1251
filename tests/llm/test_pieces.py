"""Piece encoding against the sentencepiece library, spans included."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from pricelens.llm.pieces import PieceModel, decode, encode, read_model

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = [
    "", " ", "   ", "Hello world", "  two  blanks  ", "a\nb\n\n c\t\td\r\n", "▁literal ▁▁ mark", "ééé ñandú Straße", "日本語 텍스트 🙂🙃", "<s> </s> <unk> <0x41>",
    "ﬁne Ⅻ ①②  ｆｕｌｌ　width é ​﻿x y", "x" * 5000, " " * 300 + "end", "\x00\x01\x7f", "aa" * 40 + " bb" * 40, "�",
]


def random_texts():
    rng = random.Random(7)
    letters = "abcdetnrs  ..,\n▁éüß☃🙂ﬁ①"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(400)]


def models():
    """The model as it is, and with a rich character map and trimming put in."""
    plain = read_model(PATH)
    proto = sentencepiece_model_pb2.ModelProto.FromString(plain)
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc_cf")
    proto.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.NormalizerSpec.FromString(
        sentencepiece_model_pb2.ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec.SerializeToString()).precompiled_charsmap
    mapped = proto.SerializeToString()
    proto.normalizer_spec.remove_extra_whitespaces = True
    return {"plain": plain, "mapped": mapped, "trimmed": proto.SerializeToString()}


@pytest.mark.parametrize("name", ["plain", "mapped", "trimmed"])
def test_ids_spans_and_decoding_equal_the_library(name):
    serialized = models()[name]
    own, library = PieceModel(serialized), sentencepiece.SentencePieceProcessor(model_proto=serialized)
    for text in TEXTS + random_texts():
        ids, starts, ends = own.encode([text])[0]
        assert ids.tolist() == library.encode(text), repr(text)
        assert own.decode(ids) == library.decode(ids), repr(text)
        data = text.encode()
        if name == "plain":
            assert b"".join(data[a:b] for i, (a, b) in enumerate(zip(starts, ends)) if not i or (a, b) != (starts[i - 1], ends[i - 1])) == data
        assert all(0 <= a <= b <= len(data) for a, b in zip(starts, ends))


def test_decoding_broken_bytes():
    own, library = PieceModel(read_model(PATH)), sentencepiece.SentencePieceProcessor(model_file=PATH)
    for ids in [[3 + 0xE2, 3 + 0x82], [3 + 0xFF, 300, 3 + 0xC3, 1, 2, 0, 400], [259, 259]]:
        assert own.decode(ids) == library.decode(ids)


def test_tables(spark):
    rows = [(i, t, "x") for i, t in enumerate([None, *TEXTS])] + [(None, "a", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    model = read_model(PATH)
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = decode(encode(docs, model), model).collect()
    assert sorted((repr(r.doc.doc_id), r.decoded) for r in found) == sorted((repr(i), sp.decode(sp.encode(t or ""))) for i, t, _ in rows)
    assert decode(encode(docs.limit(0), model), model).count() == 0
    missing = spark.createDataFrame([(1, None), (2, [300])], "doc_id long, ids array<int>")
    assert [r.decoded for r in decode(missing, model).orderBy("doc_id").collect()] == ["", sp.decode([300])]
