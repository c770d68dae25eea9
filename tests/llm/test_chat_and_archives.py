"""Round trips of chat formatting and web archives. All chat turns and pages are made up."""

import base64
import gzip
import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orchard.llm import chat, warc
from orchard.llm.byte_bpe import tokenizer_file

TOKENIZER = chat.load_tokenizer(tokenizer_file())
SAYINGS = st.one_of(
    st.text(max_size=30),
    st.lists(st.sampled_from(["<|end|>", "<|text|>", "<|turn|>", "<|endoftext|>", "<\\|", "<", "\\", "|", "\n", " ", "ok", "é", "🙂"])).map("".join),
)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "<|end|>"]), SAYINGS), max_size=6))
def test_turns_and_loss_text_come_back(turns):
    formatted = chat.render(turns)
    assert chat.parse(formatted) == turns
    spans = np.array(TOKENIZER.encode(formatted, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)
    mask = chat.loss_mask(spans, chat.learned_spans(formatted))
    learned = "".join(text for role, text in turns if role == "assistant")
    assert chat.masked_text(formatted, spans[:, 0], spans[:, 1], mask) == learned


def test_conversation_tables(spark, tmp_path):
    rows = [(1, 1, "assistant", "B"), (1, 0, "user", "a"), (1, 1, "assistant", "B"), (2, None, None, None), (None, 3, "assistant", "x")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, mask string")
    found = {r.conv_id: r for r in chat.conversation_digests(table, str(tmp_path / "chat")).collect()}
    assert {i: (r.n_turns, r.loss_chars) for i, r in found.items()} == {1: (3, 2), 2: (1, 0), None: (1, 1)}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nB\nassistant\nB\n").hexdigest()
    assert chat.conversation_digests(table.where("false"), str(tmp_path / "none")).count() == 0


def expected_records(pages: dict) -> dict:
    first: dict = {}
    for i, html in sorted(pages.items()):
        first.setdefault(html or "", i)
    return {
        i: (len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
            "response" if first[h or ""] == i else "revisit", None if first[h or ""] == i else first[h or ""])
        for i, h in pages.items()
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archived_pages_come_back(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = warc.archived_pages(spark, folder).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == expected_records(pages) and len(rows) == len(pages)


def test_reading_filters_headers_and_skips_payloads(spark, tmp_path):
    rows = [(1, "u\r\nX: 1", "same"), (2, None, "same"), (3, "v", "longer payload " * 9000), (4, "v", None), (5, "v", "same")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    warc.write_archives(pages.repartition(2), str(tmp_path), min_revisit_bytes=1)
    archive = str(tmp_path / "archives")
    assert {r.target_uri for r in warc.read_archives(spark, archive).collect()} == {"u%0D%0AX: 1", None, "v"}
    revisits = warc.read_archives(spark, archive, type="revisit")
    assert {(r.record_id, r.refers_to, r.payload) for r in revisits.collect()} == {
        ("<urn:page:2>", "<urn:page:1>", None), ("<urn:page:5>", "<urn:page:1>", None)}
    # Spark itself is left with no comparison: the source has taken it over.
    assert "= revisit" not in revisits._jdf.queryExecution().executedPlan().toString().split("BatchScan")[0]
    headers_only = spark.read.format("warc").option("payloads", "false").load(archive)
    assert headers_only.where("payload is not null").count() == 0 and headers_only.count() == 5


def test_reading_other_archives(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Type: text/plain\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    both = record % b"resource" + record % b"metadata"
    (tmp_path / "a.warc").write_bytes(both)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(both) + gzip.compress(record % b"resource"))
    (tmp_path / "c.warc").write_bytes(b"")
    rows = warc.read_archives(spark, str(tmp_path), type="resource").collect()
    assert [bytes(r.payload) for r in rows] == [b"hello"] * 3
