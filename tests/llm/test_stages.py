"""Pipeline stages on invented documents, empty texts included."""

from __future__ import annotations

import base64
import hashlib

from martsmith.llm import stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    rows = [(at, text, "en", "s", len(text or "")) for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_documents_stay_or_go_by_their_labels(spark, tmp_path):
    texts = ["a plain sentence of words." if at % 2 else "BUY!! $$$ NOW!! 100%" for at in range(80)] + [None, ""] * 30
    docs = documents(spark, texts)
    for label in (0, 1):
        folder = str(tmp_path / str(label))
        rows = [(at, at % 2 if at < 80 else label) for at in range(140)]
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        kept = stages.keep_good_documents(spark, docs, folder)
        assert kept.schema == docs.schema
        assert {row["doc_id"] for row in kept.collect()} == {at for at in range(140) if (at % 2 if at < 80 else label)}


def test_encoding_keeps_every_document(spark, tmp_path, monkeypatch):
    ranks = "".join(f"{base64.b64encode(bytes([byte])).decode()} {byte}\n" for byte in range(256))
    (tmp_path / "byte_bpe_50k.tiktoken").write_text(ranks)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    rows = {row["doc_id"]: row for row in stages.encode(spark, documents(spark, [None, "", "aé"]), "").collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert [rows[at]["ids"] for at in range(3)] == [[], [], [97, 195, 169]]
    assert [rows[at]["decoded_sha256"] for at in range(3)] == [empty, empty, hashlib.sha256("aé".encode()).hexdigest()]
