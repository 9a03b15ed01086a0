"""Byte-level BPE with sentencepiece, from a public list of ranked byte strings.

The model is serialised directly from the ranks: each byte string becomes a piece of
characters that stand for its bytes, and scores fall with rank, so that sentencepiece
joins pairs in rank order. Texts are cut by the split pattern first, and each part is
encoded on its own; ids map back to bytes by the inverse table.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

#: How the vocabulary's authors cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern's ``\s`` means it, which ``re`` takes more widely.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words with all that adheres to them. The split pattern cuts wherever this one does.
WORDS = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED = 800_000
#: Texts whose new words are encoded in one call.
TOGETHER = 64
#: One character per byte: printable ASCII stands for itself, so that most words need no mapping.
BYTE_CHARS = [chr(byte if 32 <= byte < 127 else 0x100 + byte) for byte in range(256)]


def model_from_ranks(ranks: Iterable[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the ranks."""
    model = model_format.ModelProto()
    for rank, token in enumerate(ranks):
        model.pieces.add(piece="".join(BYTE_CHARS[byte] for byte in token), score=-float(rank))
    unknown = len(model.pieces)
    model.pieces.add(piece="<unk>", score=0.0, type=model_format.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.vocab_size = unknown + 1
    model.trainer_spec.unk_id = unknown
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def read_ranks(lines: Iterable[str]) -> list[bytes]:
    """Byte strings in rank order from lines of base64 text and rank."""
    pairs = (line.split() for line in lines if line.strip())
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    return [token for _, token in ranked]


class Codec:
    """Encodes texts to ids and decodes ids to bytes. Ids travel as decimal text."""

    def __init__(self, ranks: list[bytes]):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model_from_ranks(ranks))
        self._words = re.compile(WORDS).findall
        self._split = regex.compile(SPLIT).findall
        self._numbers = [str(rank) for rank in range(len(ranks))]
        self._bytes = dict(zip(self._numbers, ranks, strict=True))
        self._chars = dict(enumerate(BYTE_CHARS))
        self._known: dict[str, str] = {}

    def _ids(self, parts: list[str]) -> Iterator[str]:
        mapped = [
            part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self._chars)
            for part in parts
        ]
        number = self._numbers.__getitem__
        return (" ".join(map(number, ids)) for ids in self._pieces.encode(mapped, num_threads=1))

    def _learn(self, words: set[str]) -> None:
        # Letters alone are one part, by far the most frequent case.
        letters = [word for word in words if word.removeprefix(" ").isalpha()]
        mixed = list(words.difference(letters))
        parts = [self._split(word) for word in mixed]
        ids = self._ids(letters + [part for word in parts for part in word])
        self._known.update(zip(letters, ids))
        self._known.update((word, " ".join([next(ids) for _ in own])) for word, own in zip(mixed, parts, strict=True))

    def encode(self, texts: list[str]) -> list[str]:
        """For each text its ids joined by one space; empty for an empty text."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        cut = [self._words(text) for text in texts]
        if new := set().union(*cut).difference(self._known):
            self._learn(new)
        return [" ".join(map(self._known.__getitem__, words)) for words in cut]

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids.split()))


def encode_texts(documents: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encodes every whole text and decodes the ids again.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256`` (of the decoded bytes); ``with_ids`` returns the ``ids``
    themselves instead of ``ids_sha256``. Null and empty texts have no tokens. Repeated rows
    are encoded alike, and other columns are ignored.

    ``ranks_file`` is a vocabulary of some 50,000 lines that Spark can read; it travels to
    the tasks with the function.
    """
    spark = documents.sparkSession
    ranks = read_ranks(row[0] for row in spark.read.text(ranks_file).collect())
    rows = documents.select(id_col, text_col).toDF("id", "text")
    shared = spark.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(shared.value)
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            ids = [ids for at in range(0, len(texts), TOGETHER) for ids in codec.encode(texts[at : at + TOGETHER])]
            out = pd.DataFrame({"id": batch["id"], "n_tokens": [text.count(" ") + 1 if text else 0 for text in ids]})
            if with_ids:
                out["ids"] = [np.fromstring(text, np.int32, sep=" ") for text in ids]
            else:
                out["ids_sha256"] = [hashlib.sha256(text.encode()).hexdigest() for text in ids]
            out["decoded_sha256"] = [hashlib.sha256(codec.decode(text)).hexdigest() for text in ids]
            yield out

    id_type = rows.schema["id"].dataType.simpleString()
    found = "ids array<int>" if with_ids else "ids_sha256 string"
    return rows.mapInPandas(encode, f"id {id_type}, n_tokens long, {found}, decoded_sha256 string").withColumnRenamed("id", id_col)
