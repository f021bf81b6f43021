"""Id files and byte-level BPE against the tokenizer libraries, by exact round trips."""

import io
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverbed.llm import byte_bpe, id_files
from riverbed.llm.planes import from_planes, pack_arrays, to_planes, unpack_arrays


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = byte_bpe.read_ranks(Path(vocabulary("byte_bpe_50k.tiktoken")).read_bytes())
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def codec(vocabulary):
    return byte_bpe.ByteBpe(Path(vocabulary("byte_bpe_50k.tiktoken")).read_bytes())


def as_ids(tokens: list[int]) -> bytes:
    return np.array(tokens, "<u4").tobytes()


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    for n in (1, 7, 8, 1000):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert (from_planes(to_planes(ids, bits), n, "<u4", bits) == ids).all()


def test_packed_arrays_round_trip():
    arrays = [np.arange(5, dtype="<u8"), np.empty(0, "<u4"), np.array([7], "<u4")]
    for a, b in zip(arrays, unpack_arrays(pack_arrays(*arrays)), strict=True):
        assert a.tolist() == b.tolist()


def test_id_file_spans_blocks(monkeypatch):
    monkeypatch.setattr(id_files, "BLOCK_IDS", 16)
    out, docs = io.BytesIO(), [(k, list(range(k * 5))) for k in range(9)]
    writer = id_files.IdFileWriter(out, bits=True)
    for doc_id, ids in docs:
        writer.add(doc_id, as_ids(ids))
    writer.close()
    found = [(d, s, ids.tolist()) for d, s, ids in id_files.read_id_file(out)]
    assert found == [(k, sum(5 * j for j in range(k)), ids) for k, ids in docs]


def test_word_encoder_equals_library(vocabulary):
    data = Path(vocabulary("word_bpe_49k.json")).read_text()
    encoder, library = id_files.WordEncoder(data), Tokenizer.from_str(data)
    library.encode_special_tokens = True
    rng = random.Random(3)
    signs = "abIT'sreé.,;|Éß Σσİ\n\t　\x1c\x85 H̱ſK日9́<|endoftext|>#"
    for _ in range(5000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 12)))
        assert encoder.encode(text.encode()) == as_ids(library.encode(text, add_special_tokens=False).ids), text


def test_new_words_of_many_texts_are_learnt_once(vocabulary, monkeypatch):
    encoder, learnt = id_files.WordEncoder(Path(vocabulary("word_bpe_49k.json")).read_text()), []
    learn = encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda words: (learnt.append(sorted(words)), learn(words)))
    one, two, none = encoder.encode_all([b"Tea, two!?", b"two!? tea", b""])
    assert learnt == [[b"Tea,", b"tea", b"two!?"]]
    assert (one, two, none) == tuple(map(encoder.encode, [b"tea , two !?", b"two !? tea", b""]))


def test_ids_written_and_read(docs, no_docs, texts, vocabulary, tmp_path):
    data = Path(vocabulary("word_bpe_49k.json")).read_text()
    library, start = Tokenizer.from_str(data), 0
    manifest = id_files.write_ids(docs, str(tmp_path / "ids"), data, end_id=2)
    rows = {r["doc_id"]: r for r in id_files.read_ids(manifest, str(tmp_path / "ids")).collect()}
    for doc_id, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[doc_id]["start"], bytes(rows[doc_id]["ids"])) == (start, as_ids(ids))
        start += len(ids)
    none = id_files.write_ids(no_docs, str(tmp_path / "none"), data)
    assert id_files.read_ids(none, str(tmp_path / "none")).count() == 0


def test_transducer_equals_library(codec, library):
    rng = random.Random(1)
    signs = "ab cdeth \n\t'sréñ0123.,!  　 \x1c\x1f日\U0001f600Ā"
    texts = ["a" * 3000, " " * 300, *("".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(5000))]
    for text in texts:
        ids = codec.encode(text.encode())
        assert ids == as_ids(library.encode_ordinary(text)), text
        assert codec.decode(ids) == text.encode()


def test_caches_may_overflow(vocabulary, library, monkeypatch, texts):
    for name, limit in (("MEMO_WORDS", 20), ("MAX_STATES", 50), ("MEMO_BYTES", 4)):
        monkeypatch.setattr(byte_bpe, name, limit)
    codec = byte_bpe.ByteBpe(Path(vocabulary("byte_bpe_50k.tiktoken")).read_bytes())
    for text in texts.values():
        assert codec.encode((text or "").encode()) == as_ids(library.encode_ordinary(text or ""))


def test_one_long_word_keeps_few_states(vocabulary, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_STATES", 100)
    codec = byte_bpe.ByteBpe(Path(vocabulary("byte_bpe_50k.tiktoken")).read_bytes())
    text = "".join(random.Random(5).choices("abcdefghijklmnop", k=3000))
    assert codec.encode(text.encode()) == as_ids(library.encode_ordinary(text))
    assert len(codec.transducer.states) <= 100


def test_short_words_take_no_states(vocabulary, library):
    codec, rng = byte_bpe.ByteBpe(Path(vocabulary("byte_bpe_50k.tiktoken")).read_bytes()), random.Random(7)
    texts = [" ".join("".join(rng.choices("abcdeéñ.\n", k=rng.randint(1, 20))) for _ in range(300)) for _ in range(20)]
    assert codec.encode_all([t.encode() for t in texts]) == [as_ids(library.encode_ordinary(t)) for t in texts]
    assert len(codec.transducer.states) == 1


def test_decoder_holds_open_characters(codec):
    ids = codec.encode("日本語 \U0001f600 é".encode())
    singles = [ids[i:i + 4] for i in range(0, len(ids), 4)]
    parts = list(byte_bpe.decode_stream(codec, singles))
    assert "".join(parts) == "日本語 \U0001f600 é" and "�" not in "".join(parts)


def test_documents_encoded(docs, no_docs, texts, vocabulary, library):
    ranks = Path(vocabulary("byte_bpe_50k.tiktoken")).read_bytes()
    for row in byte_bpe.encode_documents(docs, ranks, decode=True).collect():
        text = texts[row["doc_id"]] or ""
        assert (bytes(row["ids"]), row["decoded"]) == (as_ids(library.encode_ordinary(text)), text)
    assert byte_bpe.encode_documents(no_docs, ranks).agg(F.count("*")).first()[0] == 0
