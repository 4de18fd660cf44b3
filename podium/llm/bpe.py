"""BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash over the bytes proposes cuts that depend on nearby content only, so a passage that
several documents share falls into the same chunks in each of them and is encoded once per worker.
A proposed cut usually lies inside a word, where encoding the two sides apart would differ from
encoding them together. Such a join is repaired by taking the whole word into the left chunk:
from the next white space on, both ways agree exactly, because the tokenizer never merges across
white space. Chunks not seen before are put together from words, which are remembered as well.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.text import row_blocks
from podium.sources.tables import read_table

WINDOW = 16
_SPACE = re.compile(rb"[\t-\r ]")
_STOP = re.compile(rb"([a-z])([.,])(?=[\t-\r ]|$)")


class _Coder:
    """Encodes chunks and remembers them and their words.

    Results are pairs (token ids as little-endian unsigned 32-bit integers, decoded bytes).
    """

    def __init__(self, tokenizer_json: str, max_words: int, max_chunk_bytes: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(self.tokenizer.get_vocab_size())]
        self.max_words, self.max_chunk_bytes = max_words, max_chunk_bytes
        self.words: dict[bytes, tuple[bytes, bytes]] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes]] = {}
        self.held = 0

    def _remember(self, word: bytes, ids: list[int]) -> None:
        self.words[word] = np.array(ids, "<u4").tobytes(), " ".join([self.pieces[i] for i in ids]).encode("utf-8")

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words in one call; each token goes to the word at its offset."""
        texts = [w.decode("utf-8", "replace") for w in words]
        joined = " ".join(texts)
        if not unicodedata.is_normalized("NFC", joined) or len(joined.lower()) != len(joined):
            for w, t in zip(words, texts):  # offsets shift where normalisation changes lengths
                self._remember(w, self.tokenizer.encode(t, add_special_tokens=False).ids)
            return
        coded = self.tokenizer.encode(joined, add_special_tokens=False)
        ids = coded.ids
        ends = np.cumsum([len(t) + 1 for t in texts])
        cuts = np.searchsorted([o[0] for o in coded.offsets], ends).tolist() if ids else [0] * len(texts)
        a = 0
        for w, b in zip(words, cuts):
            self._remember(w, ids[a:b])
            a = b

    def chunk(self, chunk: bytes) -> tuple[bytes, bytes]:
        """Ids and decoded bytes of a chunk that begins and ends at white space."""
        if (known := self.chunks.get(chunk)) is not None:
            return known
        # The tokenizer lowers case and never merges a letter with a stop after it, so "The", "the"
        # and "the," share an entry; special tokens ("<|...|>") keep their case.
        words = (chunk if b"<|" in chunk else _STOP.sub(rb"\1 \2", chunk.lower())).split()
        if new := [w for w in dict.fromkeys(words) if w not in self.words]:
            if len(self.words) + len(new) > self.max_words:
                self.words.clear()
                new = list(dict.fromkeys(words))
            self._learn(new)
        parts = [self.words[w] for w in words]
        out = b"".join([ids for ids, _ in parts]), b" ".join([text for ids, text in parts if ids])
        if self.held > self.max_chunk_bytes:
            self.chunks.clear()
            self.held = 0
        self.held += len(chunk) + len(out[0]) + len(out[1])
        self.chunks[chunk] = out
        return out


def cut_points(text: bytes, bits: int) -> list[int]:
    """Ends of the content-defined chunks: the first white space after each proposed cut.

    The rolling value at a byte covers the ``WINDOW`` bytes before it; one in ``2**bits``
    positions is proposed.
    """
    if len(text) <= WINDOW:
        return [len(text)]
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    rolling = np.zeros(len(data) - WINDOW + 1, np.uint32)
    for k in range(WINDOW):
        rolling = rolling * np.uint32(0x01000193) + data[k : k + len(rolling)]
    proposed = np.flatnonzero((rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits) == 0) + WINDOW
    cuts: list[int] = []
    for p in proposed.tolist():
        if not cuts or p > cuts[-1]:
            space = _SPACE.search(text, p)
            cuts.append(space.start() if space else len(text))
    if not cuts or cuts[-1] < len(text):
        cuts.append(len(text))
    return cuts


def encode_text(coder: _Coder, text: bytes, bits: int) -> tuple[bytes, bytes]:
    ids, decoded, a = [], [], 0
    for b in cut_points(text, bits):
        i, d = coder.chunk(text[a:b])
        if i:
            ids.append(i)
            decoded.append(d)
        a = b
    return b"".join(ids), b" ".join(decoded)


_coders: dict[tuple, _Coder] = {}


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bits: int = 10,
    max_words: int = 250_000,
    max_chunk_bytes: int = 16 << 20,
) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns (``id_col``, ``ids`` binary: little-endian unsigned 32-bit token ids, ``decoded``
    string). The result equals the tokenizers library's ``encode(text, add_special_tokens=False)``
    and ``decode(ids, skip_special_tokens=False)``. Null and empty texts have no ids and decode to
    the empty text; repeated rows give repeated results; other columns are ignored.

    ``max_words`` and ``max_chunk_bytes`` bound what a worker remembers; a full memory is emptied,
    which costs time but changes no result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (tokenizer_file, max_words, max_chunk_bytes)
        if key not in _coders:
            _coders[key] = _Coder(shared.value, max_words, max_chunk_bytes)
        coder = _coders[key]
        for block in row_blocks(batches, "text", 4 << 20):
            out = [encode_text(coder, t or b"", chunk_bits) for t in block.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array([i for i, _ in out], pa.binary()), pa.array([d.decode("utf-8") for _, d in out], pa.string())],
                ["id", "ids", "decoded"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def encode_corpus(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    return digests(encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer()))


def default_tokenizer() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
