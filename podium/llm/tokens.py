"""Token files: a corpus as shards of token ids, each a wavelet matrix in one compressed file.

Documents are dealt to tasks by ranges of their id and encoded there, so the files hold the corpus in
the order of ids. A file row keeps the ids and lengths of its documents beside the packed tokens. Documents
are read back whole; single tokens are counted and found without decoding a file. Spark writes the files,
so those of a lost or repeated task never count twice.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.text import row_blocks
from podium.llm.wavelet import pack, unpack
from podium.sources.tables import read_table
from podium.workspace import new_run_folder

SHARD_TOKENS = 1 << 20
_SHARD = "part int, nth int, n_tokens long, ids array<long>, lengths array<long>, tokens binary"
#: A space inside or at the end of a longer run of white space: there, words can't be encoded apart.
_RUN = re.compile(r" (?=\s|\Z)(?<=\s )")

#: Characters whose kind (letter, digit, other) every Unicode version gives alike.
_COMMON = re.compile("[\n!-~\u00a1-\u00ac\u00ae-\u052f\u2010-\u2027]+")
_UNITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def merge_ranks(vocabulary: dict[str, int], merges: list) -> dict[bytes, int] | None:
    """A byte-level vocabulary by its bytes, or None if its ids don't follow the order of merges."""
    pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
    order = [vocabulary["".join(pair)] for pair in pairs]
    if order != sorted(order):
        return None
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    return {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if all(c in byte_of for c in t)}


class Encoder:
    """Encodes texts as the tokenizers library does, each distinct word once.

    Byte-level tokenizers never merge over the start of a space and the word after it, so such words are
    encoded apart and remembered. Words of common characters go through tiktoken with the same vocabulary and
    merges, several times faster; all others go through the tokenizers library. It also takes whole
    texts with special tokens or runs of mixed white space, and all texts of other kinds of tokenizers.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        cut, model, added = spec.get("pre_tokenizer") or {}, spec["model"], spec.get("added_tokens") or []
        by_word = (
            cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
            and not spec.get("normalizer") and model.get("type", "BPE") == "BPE" and not model.get("dropout")
        )
        special = {t["content"]: t["id"] for t in added}
        ranks = merge_ranks({t: i for t, i in model["vocab"].items() if t not in special}, model["merges"]) if by_word and special else None
        self.fast = tiktoken.Encoding("same", pat_str=_UNITS, mergeable_ranks=ranks, special_tokens=special) if ranks else None
        self.mark = next(iter(special.items()), None)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words not met since the last half of the memory filled
        self.max_words = max_words

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Remember new words that follow a space."""
        if known := {w: self.older[w] for w in words if w in self.older}:
            self.later.update(known)
            words = words.difference(known)
        common = [w for w in words if _COMMON.fullmatch(w)]
        if common:  # in one text, kept apart by a special token
            between, between_id = self.mark
            ids = np.array(self.fast.encode(between.join([" " + w for w in common]), allowed_special={between}, disallowed_special=()), "<u4")
            held, a = ids.tobytes(), 0
            for w, b in zip(common, [*np.flatnonzero(ids == between_id).tolist(), len(ids)]):
                self.later[w] = held[4 * a : 4 * b]
                a = b + 1
        if len(common) < len(words):
            self.later.update({w: self._whole(" " + w) for w in words.difference(common)})

    def __call__(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if not self.fast or _RUN.search(text) or self.special.search(text):
            return self._whole(text)
        first, *words = text.split(" ")
        if len(self.first) + len(self.later) > self.max_words // 2:
            self.first.clear()
            self.older, self.later = self.later, {}
        if first not in self.first:
            self.first[first] = self._whole(first)
        if new := set(words).difference(self.later):
            self._learn(new)
        return self.first[first] + b"".join(map(self.later.__getitem__, words))


_encoders: dict[str, Encoder] = {}


def _build(tokenizer: Callable[[], str], end_id: int | None, shard_tokens: int) -> Callable:
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = tokenizer()
        if text not in _encoders:  # later tasks of a worker go on with its words
            _encoders.clear()
            _encoders[text] = Encoder(text)
        encode, part, nth = _encoders[text], TaskContext.get().partitionId(), 0
        ids, held, size = [], [], 0

        def shard() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(held), "<u4")
            columns = [[part], [nth], [len(tokens)], [ids], [[len(h) // 4 for h in held]], [pack(tokens)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "nth", "n_tokens", "ids", "lengths", "tokens"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for block in row_blocks(batches, "text", 4 << 20):
            for i, text in zip(block.column("id").to_pylist(), block.column("text").to_pylist()):
                ids.append(i)
                held.append(encode(text or "") + end)
                size += len(held[-1])
                if size >= 4 * shard_tokens:
                    yield shard()
                    ids, held, size, nth = [], [], 0, nth + 1
        if ids:
            yield shard()

    return run


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode all documents and write their token ids to files under ``path``, in ascending order of ids.

    ``end_id`` is added after each document. A file row holds whole documents and closes at
    ``shard_tokens`` tokens. Null texts count as empty. Null ids come first, and rows that repeat an
    id keep the order in which they were read; equal ids may be spread over many tasks. An empty
    table gives an empty folder; other columns are ignored. Returns the files as a table.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text")
    ordered.mapInArrow(_build(lambda: shared.value, end_id, shard_tokens), _SHARD).write.parquet(path)
    return docs.sparkSession.read.schema(_SHARD).parquet(path)


def _positioned(shards: DataFrame) -> DataFrame:
    """Shards with ``start``, the number of tokens before them: a sum over parts, then one within each."""
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per writing task
    parts = parts.select("part", F.coalesce(F.sum("size").over(upto), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "nth", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("inside")).join(parts, "part")
    return shards.join(starts.select("part", "nth", (F.col("before") + F.col("inside")).alias("start")), ["part", "nth"])


def read_tokens(shards: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of the token files: (``id_col``, ``start``, ``tokens``).

    ``start`` counts the tokens of all documents before it; ``tokens`` are little-endian unsigned
    32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, ids, lengths, data in zip(*(b.column(c).to_pylist() for c in ("start", "ids", "lengths", "tokens"))):
                tokens = unpack(data).tokens().astype("<u4").tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths)])
                values = [tokens[4 * a : 4 * e] for a, e in zip(ends.tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(start + ends[:-1]), pa.array(values, pa.binary())], ["id", "start", "tokens"])

    rows = _positioned(shards).select("start", "ids", "lengths", "tokens")
    return rows.mapInArrow(run, "id long, start long, tokens binary").withColumnRenamed("id", id_col)


def find_token(shards: DataFrame, token: int, id_col: str = "doc_id") -> DataFrame:
    """Where a token occurs: (``id_col``, ``at``), ``at`` counting from 0 within the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, lengths, data in zip(*(b.column(c).to_pylist() for c in ("ids", "lengths", "tokens"))):
                at = unpack(data).occurrences(token)
                starts = np.concatenate([[0], np.cumsum(lengths)])
                doc = np.searchsorted(starts, at, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()).take(pa.array(doc)), pa.array(at - starts[doc], pa.int64())], ["id", "at"])

    return shards.select("ids", "lengths", "tokens").mapInArrow(run, "id long, at long").withColumnRenamed("id", id_col)


def count_token(shards: DataFrame, token: int) -> int:
    """How often a token occurs in the token files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([unpack(d).rank(token) for d in b.column("tokens").to_pylist()], pa.int64())], ["n"])

    return shards.select("tokens").mapInArrow(run, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def corpus_token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; each
    document ends with id 2.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = write_tokens(read_table(spark, tables_dir, "documents"), new_run_folder(spark, "tokens"), tokenizer_file, end_id=2)
    return read_tokens(shards).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )
