"""Byte-level BPE encoding and decoding of document texts.

A byte-level vocabulary is written with one printable character per byte. Encoding maps a
text's UTF-8 bytes to those characters and merges them with the ``tokenizers`` library's BPE
model; decoding looks up each id's characters, reverses the byte table and joins the bytes,
so characters that were split over several tokens come back whole.

Words repeat, so each task keeps the ids of the pieces it has seen. Texts are cut into
pieces only where the split pattern of these vocabularies must also cut: between a
character that is not white space and a following space or line feed.

Null texts count as empty and encode to no ids. Repeated rows, null ids and extra columns
are no special case: the operators read the id and text columns only and return one row for
each input row.
"""

from __future__ import annotations

import base64
import json
import os
import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orchard.sources.storage import read_table

# Pieces whose ids a task remembers before it lets go of the older half, and the longest such
# piece: about 150 MB at most.
MAX_KNOWN_PIECES = 600_000
MAX_KNOWN_LENGTH = 64

_SIGNS = string.punctuation
_SPACE_RUN = re.compile(r"[ \n]\s")
_LOOSE_PIECES = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*|\s+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where Latin-1 prints it,
    else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    table = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(rest)}
    return [table[b] for b in range(256)]


class ByteBpe(dict):
    """Encoder and decoder of one vocabulary; as a dict, the ids of the pieces seen so far.

    Ids are little-endian unsigned 32-bit integers in ``bytes``.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._older: dict[str, bytes] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        characters = byte_characters()
        self._to_characters = dict(enumerate(characters))
        to_byte = {c: b for b, c in enumerate(characters)}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token)
        self.token_lengths = np.array([len(b) for b in self.token_bytes], dtype=np.int64)

    def __missing__(self, piece: str) -> bytes:
        packed = self._older.get(piece)
        if packed is None:
            packed = self._encode_piece(piece)
        if len(piece) <= MAX_KNOWN_LENGTH:
            self[piece] = packed
        return packed

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a piece: a word or a run of signs is merged as it is, a line feed before and
        signs after a word are taken off first, and anything else needs the split pattern."""
        stem = piece.rstrip(_SIGNS)
        if not stem or stem.isalpha() or stem[0] == " " and stem[1:].isalpha():
            if stem and len(stem) < len(piece):
                return self[stem] + self[piece[len(stem) :]]
            if piece.isascii():  # then only a space is not its own character
                tokens = self._merge(piece.replace(" ", self._to_characters[0x20]))
            else:
                tokens = self._merge(piece.encode().decode("latin-1").translate(self._to_characters))
            return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        if stem[0] == "\n" and stem[1:].isalpha():
            return self["\n"] + self[piece[1:]]
        ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self) > MAX_KNOWN_PIECES // 2:
            self._older = dict(self)
            self.clear()
        if "\0" in text or text[-2:].isspace() or _SPACE_RUN.search(text):
            pieces = _LOOSE_PIECES.findall(text)
        else:
            pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").removeprefix("\0").split("\0")
        return b"".join(map(self.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for; for the ids of a whole text, its UTF-8 form."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def character_spans(self, text: str, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character and end (exclusive) of each token in ``text``.

        Tokens that split a character between them all cover that character.
        """
        ends = np.cumsum(self.token_lengths[np.frombuffer(ids, "<u4")])
        starts = ends - self.token_lengths[np.frombuffer(ids, "<u4")]
        if text.isascii():
            return starts, ends
        first_bytes = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        character = np.cumsum(first_bytes) - 1
        return character[starts], character[ends - 1] + 1


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, which is $TOKENIZER_DIR by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenizer_from_ranks(rank_lines: str) -> str:
    """A ``tokenizers`` definition for a rank file (lines of base64 token and rank).

    Ranked vocabularies merge the adjacent pair whose joined bytes have the lowest rank, so
    every split of a token into two tokens becomes a merge of that token's priority; a piece
    that is itself a token is taken whole.
    """
    characters = byte_characters()
    ranks = {}
    for line in rank_lines.splitlines():
        if line.strip():
            token, rank = line.split()
            ranks["".join(characters[b] for b in base64.b64decode(token))] = int(rank)
    merges = [
        [token[:i], token[i:]]
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True}
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": byte_level, "post_processor": None, "decoder": byte_level,
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                  "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False,
                  "ignore_merges": True, "vocab": ranks, "merges": merges},
    })


def encode(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids binary) for every row; ids are little-endian unsigned 32-bit integers."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(definition.value)
        for batch in batches:
            ids = pa.array([bpe.encode(text.as_py()) for text in batch.column(1)], pa.binary())
            yield pa.record_batch([batch.column(0), ids], ["id", "ids"])

    key = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return key.mapInArrow(run, f"id {key.schema['id'].dataType.simpleString()}, ids binary").withColumnRenamed(
        "id", id_column
    )


def decode(encoded: DataFrame, tokenizer_json: str, id_column: str = "doc_id") -> DataFrame:
    """(id, ids, decoded binary) for every row of ``encode``'s result."""
    definition = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(definition.value)
        for batch in batches:
            texts = pa.array([bpe.decode(ids.as_py() or b"") for ids in batch.column(1)], pa.binary())
            yield pa.record_batch([*batch.columns, texts], ["id", "ids", "decoded"])

    key = encoded.select(F.col(id_column).alias("id"), "ids")
    schema = f"id {key.schema['id'].dataType.simpleString()}, ids binary, decoded binary"
    return key.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def encoding_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document with the multilingual ranks, decode the ids, and report both.

    One row per document: token count, SHA-256 of the ids and SHA-256 of the decoded bytes,
    which equals the text's own digest when the round trip is exact.
    """
    definition = tokenizer_from_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    both = decode(encode(read_table(spark, tables, "documents"), definition), definition)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
