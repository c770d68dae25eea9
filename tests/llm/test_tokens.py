"""Tokenising, counting, storing and packing against the tokenizer libraries themselves."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orchard.llm import byte_bpe, packing, token_counts, token_store

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFINITION = byte_bpe.tokenizer_file()
RANK_LINES = byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
BPE = byte_bpe.ByteBpe(DEFINITION)
RANKED = byte_bpe.ByteBpe(byte_bpe.tokenizer_from_ranks(RANK_LINES))
LIBRARY = Tokenizer.from_str(DEFINITION)
LIBRARY.encode_special_tokens = True
TIKTOKEN = tiktoken.Encoding(
    "ranks", pat_str=PATTERN, special_tokens={},
    mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(str.split, RANK_LINES.splitlines())},
)

# Made up: texts with odd spaces, signs, scripts, a control string and one very long word.
TEXTS = [
    "Plain words, twice. Plain words, twice.\nA second line\n\n\nand a late one  ", "", None, " ", "\n", "\t tabs\t\nx",
    "日本語 のテキスト。 émigré café's we'll 3½ ٣", "<|endoftext|> 🙂🙂 a\0b", "x" * 5000 + " " + "ab" * 4000, "a\xa0 b \xa0", "same", "same",
]
PIECES = [" ", "  ", "\n", "\t", "\xa0", ".", ",", "a", "The", "é", "語", "'s", "'", "1", "\x1c", "\0", "🙂", "_", "!", "ing"]


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.lists(st.sampled_from(PIECES)).map("".join)))
def test_ids_are_those_of_the_libraries(text):
    assert ids_of(BPE.encode(text)) == LIBRARY.encode(text, add_special_tokens=False).ids
    assert ids_of(RANKED.encode(text)) == TIKTOKEN.encode_ordinary(text)
    assert RANKED.decode(RANKED.encode(text)) == text.encode()


def test_character_spans_cover_split_characters():
    text = "a 🙂é"
    starts, ends = BPE.character_spans(text, BPE.encode(text))
    assert starts[0] == 0 and ends[-1] == len(text)
    assert {i for a, b in zip(starts, ends) for i in range(a, b)} == set(range(len(text)))
    expected = LIBRARY.encode("plain words here", add_special_tokens=False).offsets
    assert list(zip(*map(list, BPE.character_spans("plain words here", BPE.encode("plain words here"))))) == expected


@pytest.fixture
def docs(spark):
    """Texts in two columns that clash with names the operators use themselves."""
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 0), (3, "repeated id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, part long").repartition(3)


def expected_ids(docs) -> dict:
    rows = docs.select("doc_id", "text").collect()
    return {(i, t): LIBRARY.encode(t or "", add_special_tokens=False).ids for i, t in rows}


def test_encode_and_decode_tables(docs):
    definition = byte_bpe.tokenizer_from_ranks(RANK_LINES)
    rows = byte_bpe.decode(byte_bpe.encode(docs, definition), definition).collect()
    texts = sorted((hashlib.sha256((t or "").encode()).hexdigest() for _, t in docs.select("doc_id", "text").collect()))
    assert sorted(hashlib.sha256(r.decoded).hexdigest() for r in rows) == texts


def test_sections_add_up_to_the_document(docs):
    rows = token_counts.section_token_counts(docs.where("doc_id <> 3"), DEFINITION).collect()
    for (i, text), ids in expected_ids(docs.where("doc_id <> 3")).items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.n_tokens for r in own) == len(ids)
        lines = [(text or "")[r.start : r.end] for r in own]
        assert "".join(lines) == (text or "") and len(lines) == (text or "").count("\n") + 1
        assert all(line.endswith("\n") for line in lines[:-1])
    counts, crossing = token_counts.count_by_section(np.array([0, 2, 3]), np.array([2, 3, 6]), np.array([1, 4, 6]))
    assert counts.tolist() == [1, 2, 0] and crossing.tolist() == [1, 1, 0]


def test_byte_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=np.uint32).astype("<u4").tobytes()
    assert token_store.from_planes(token_store.to_planes(ids)) == ids
    assert token_store.from_planes(token_store.to_planes(b"")) == b""


@pytest.mark.parametrize("block_ids", [7, 1 << 18])
def test_store_gives_back_every_document(spark, docs, tmp_path, block_ids):
    folder = str(tmp_path / "store")
    token_store.write_store(docs, folder, DEFINITION, block_ids=block_ids)
    rows = sorted(token_store.read_documents(spark, folder).collect(), key=lambda r: r.start)
    expected = expected_ids(docs)
    assert sorted(map(str, (ids_of(r.ids) for r in rows))) == sorted(str(ids + [0]) for ids in expected.values())
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in expected), key=lambda i: (i is not None, i))


def test_packing_places_every_id_once(docs, tmp_path):
    pieces = packing.pack(docs, DEFINITION, str(tmp_path / "encoded"), length=16)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    assert [r.sequence_id * 16 + r.offset for r in rows] == np.cumsum([0, *(r.length for r in rows)])[:-1].tolist()
    assert all(len(r.ids) == 4 * r.length and r.offset + r.length <= 16 for r in rows)
    found: dict = {}
    stream = b"".join(r.ids for r in rows)
    at = 0
    for r in rows:
        if r.start == 0:
            found.setdefault(r.doc_id, []).append(ids_of(stream[4 * at : 4 * (at + r.doc_tokens)]))
        at += r.length
    expected: dict = {}
    for (i, _), ids in expected_ids(docs).items():
        expected.setdefault(i, []).append(ids + [0])
    assert {i: sorted(v) for i, v in found.items()} == {i: sorted(v) for i, v in expected.items()}
    padded = packing.sequences(pieces, 16).collect()
    assert all(len(r.ids) == 64 for r in padded) and sum(r.n_ids for r in padded) == at


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    assert byte_bpe.encode(none, DEFINITION).count() == 0
    assert token_counts.section_token_counts(none, DEFINITION).count() == 0
    assert packing.pack(none, DEFINITION, str(tmp_path / "encoded")).count() == 0
    token_store.write_store(none, str(tmp_path / "store"), DEFINITION)
    assert token_store.read_documents(spark, str(tmp_path / "store")).count() == 0


def test_reports_over_given_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    ids = {i: np.array(LIBRARY.encode(t, add_special_tokens=False).ids + [0], "<u4").tobytes() for i, t in texts.items()}
    for r in byte_bpe.encoding_digests(spark, folder).collect():
        own = np.array(TIKTOKEN.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(own), hashlib.sha256(own.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    for r in token_store.stored_documents(spark, folder).collect():
        assert (4 * r.n_tokens, r.ids_crc32) == (len(ids[r.doc_id]), zlib.crc32(ids[r.doc_id]))
    for r in packing.packed_pieces(spark, folder).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start : 4 * (r.start + r.length)])
    assert token_counts.document_line_tokens(spark, folder).agg({"n_tokens": "sum"}).first()[0] == sum(
        len(x) // 4 - 1 for x in ids.values()
    )
