"""SentencePiece ids, source spans and normalisation against the library itself."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from chatterlens.llm import pieces, words
from chatterlens.llm.character_map import CharacterMap

ODD = ["", " ", "   a  b   ", "a▁b ▁ c▁▁", "<s>hi</s> <0x41> <unk>", "\n\n x\t\ty\r\n", "日本語 🙂🙂 é é", "\x00a b", "word " * 3000]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_spans_are_the_librarys(spark, model, odd_docs, no_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(k, text) for k, text in enumerate(ODD)] + [(r.doc_id, r.text) for r in odd_docs.collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = pieces.encode(docs, model).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, r.ids) for r in got), key=key) == sorted(((k, library.encode(t or "")) for k, t in rows), key=key)
    texts = dict(rows[: len(ODD)])
    for r in got:
        if r.doc_id in texts and r.ids == library.encode(texts[r.doc_id]):
            raw = texts[r.doc_id].encode()
            assert b"".join(raw[a:b] for a, b in zip(r.begins, r.ends, strict=True)) == raw
            for i, a, b in zip(r.ids, r.begins, r.ends, strict=True):
                piece = library.id_to_piece(i).replace("▁", " ")
                assert library.is_byte(i) or raw[a:b].decode().replace("▁", " ") in (piece, piece[1:] if a == 0 else piece)
    assert pieces.encode(no_docs, model).isEmpty()


def test_decoding_is_the_librarys(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame([*enumerate(ODD), (None, None)], "doc_id long, text string")
    for r in pieces.decode(pieces.encode(docs, model), model, begin_and_end=True).collect():
        ids = library.encode("" if r.doc_id is None else ODD[r.doc_id], add_bos=True, add_eos=True)
        assert r.ids == b"".join(i.to_bytes(4, "little") for i in ids) and r.text == library.decode(ids)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trim", [False, True])
def test_compiled_maps_normalise_like_the_library(rule, trim):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=trim, escape_whitespaces=False)
    spec = sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec())
    spec.add_dummy_prefix, spec.remove_extra_whitespaces = True, trim
    rng, letters = random.Random(1), "aAeé ﬁｱﾞがが \t\ńǹ̀①½ABC  각각Ⅷ㌔ ​…"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    found = CharacterMap(spec).normalize(*words.buffers(pa.array(texts)))
    assert [found.data[a:b].tobytes().decode() for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)] == library.normalize(texts)


def test_longest_entry_counts_and_knows_its_source():
    library = sentencepiece.SentencePieceNormalizer(norm_map=[("ab", "x"), ("abc", "yy"), ("cd", "z"), ("é", "")], add_dummy_prefix=False, remove_extra_whitespaces=False)
    spec = sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec())
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
    found = CharacterMap(spec).normalize(*words.buffers(pa.array(["abcd", "éab", "cdab", None, "ab"])))
    assert found.data.tobytes() == b"yydxzxx" and found.offsets.tolist() == [0, 3, 4, 6, 6, 7]
    assert list(zip(found.begin.tolist(), found.end.tolist(), strict=True)) == [(0, 3), (0, 3), (3, 4), (6, 8), (8, 10), (10, 12), (12, 14)]
