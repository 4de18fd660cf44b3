"""Credentials in texts: candidate strings judged by a random forest.

Any long unbroken string with a digit in it may be a credential, and so may whatever is assigned to a
credential's name. Most are none: card and phone numbers, file names, digests, identifiers. A forest over the candidate's length, its transitions
between kinds of characters, the share that dictionary words cover, the path or address it stands in
and the words beside it removes these false positives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from podium.llm.text import row_blocks, text_bytes
from podium.sources.tables import read_table
from podium.workspace import cut_lineage

LEAST_LENGTH = 12
MASK = "[secret]"

_KIND = np.zeros(256, np.int64)  # 0: cannot stand in an unbroken run
for _k, _chars in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/_-"]):
    _KIND[[ord(c) for c in _chars]] = _k + 1

#: Words that stand beside credentials, and words that stand beside other long strings.
CREDENTIAL_WORDS = "token secret password passwd pwd passphrase key apikey auth bearer credential credentials private access login"
OTHER_WORDS = "commit sha md5 sha1 sha256 checksum digest hash revision uuid guid id isbn card iban tel phone fax version build example sample test"
#: Words that names and paths are made of.
NAME_WORDS = "user name file path image index data test example sample version release build page main home local http https html json page item node list table value config default config model train batch report"
_WORD = re.compile(r"[^\W_]+")
_LETTERS = re.compile(r"[A-Za-z]{4,}")

#: How names of credentials end, and what may stand between such a name and its value.
NAMES = r"(?:token|secret|passw(?:or)?d|passphrase|pwd|credential|auth(?:orization)?|(?:api|access|private|secret)[ _-]?key)s?"
_SCHEME = r"(?:(?:bearer|basic|token)\s+)?"
_ASSIGNED = rf"(?i){NAMES}[\"'`]?\s*[=:]+>?\s*[\"'`]?{_SCHEME}$"
_PLACEHOLDERS = r"none|null|nil|true|false|str|string|bytes|text|optional|required|changeme|x{3,}|\*{3,}|\.{3}|<[^<>]*>|\$\{?\w+\}?|\{\{.*\}\}|%\w+%|os\.(environ|getenv)\b.*|process\.env\b.*|the|an?|is|are|be|to|of|in|on|for|and|or|it|this|that|you|your|we|if|not|no|yes"
_NAMED = re.compile(rf"(?i){NAMES}[\"'`]?\s*[=:]*\Z".encode())
_VALUE = re.compile(
    rf"""(?i)>?\s*(?:"{_SCHEME}((?:\\.|[^"\\\r\n])+)"|'{_SCHEME}((?:\\.|[^'\\\r\n])+)'|`{_SCHEME}([^`\r\n]+)`|["'`]?{_SCHEME}(\S*[^\s"'`,;)\]}}>]))""".encode()
)

#: The user part of an address such as scheme://user:password@host, up to the password.
_USER = r"://[^\s/:@]*:"
_USER_BEFORE, _PASSWORD = re.compile(_USER.encode() + rb"\Z"), re.compile(rb"([^\s@/]+)@")


def features(text: bytes, start: int, end: int, dictionary: frozenset[str]) -> list[float]:
    """Describe a candidate by its own characters and what stands around it."""
    own = text[start:end]
    kind = _KIND[np.frombuffer(own, np.uint8)]
    moves = np.bincount(kind[:-1] * 5 + kind[1:], minlength=25) / max(len(own) - 1, 1)
    counts = np.bincount(np.frombuffer(own, np.uint8))
    share = counts[counts > 0] / len(own)
    covered = sum(len(w) for w in _LETTERS.findall(own.decode("utf-8", "ignore")) if w.lower() in dictionary) / len(own)
    before, after = text[max(0, start - 60) : start].decode("utf-8", "ignore"), text[end : end + 40].decode("utf-8", "ignore")
    near = [w.lower() for w in _WORD.findall(before)[-3:] + _WORD.findall(after)[:1]]
    return [
        float(len(own)),
        *moves.tolist(),
        float(-(share * np.log2(share)).sum()),
        covered,
        float(own.count(b"/")),
        float(before[-1:] in ("/", ".", "@", "\\", "#", "&") or after[:1] in ("@", "\\") or re.match(r"\.\w", after) is not None),
        float(re.search(rf"(?i)([=:]>?\s*[\"'`]?{_SCHEME}|\bbearer\s+)$", before) is not None),
        float(after[:1] == "@" and re.search(_USER + "$", before) is not None),
        float(any(w in CREDENTIAL_WORDS.split() for w in near)),
        float(any(w in OTHER_WORDS.split() for w in near)),
    ]


def _assigned(buf: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of the values that follow a credential's name and = or :, and of passwords in addresses."""
    sign = (buf == ord("=")) | (buf == ord(":"))
    last = np.flatnonzero(sign & ~np.append(sign[1:], False))
    row = np.searchsorted(offsets, last, "right") - 1
    text = memoryview(buf)
    for at, low, high in zip(last.tolist(), offsets[row].tolist(), offsets[row + 1].tolist()):
        if _NAMED.search(text, max(low, at - 32), at):
            value = _VALUE.match(text, at + 1, high)
            if value:
                yield value.span(value.lastindex)
        elif _USER_BEFORE.search(text, max(low, at - 256), at + 1) and (value := _PASSWORD.match(text, at + 1, high)):
            yield value.span(1)


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", dictionary: str = NAME_WORDS) -> DataFrame:
    """Strings that may be credentials.

    These are runs of at least ``LEAST_LENGTH`` letters, digits and +/_- that hold a digit, and the
    quoted or unbroken value assigned to a credential's name, or the password before the host of an
    address, whatever its length and characters. A run
    within such a value is a candidate of its own.

    Returns (``id``, ``start``, ``value``, ``before``, ``features``); ``start`` counts UTF-8 bytes.
    """
    known = frozenset(dictionary.split())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "text"):
            buf, offsets = text_bytes(block.column("text"))
            inside = np.concatenate([[False], _KIND[buf] > 0, [False]])
            inside_row = np.zeros(len(buf) + 1, bool)
            inside_row[offsets] = True  # a text's first byte begins a new run
            start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | inside_row[:-1]))
            end = np.flatnonzero(inside[1:-1] & (~inside[2:] | inside_row[1:])) + 1
            digits = np.concatenate([[0], np.cumsum(_KIND[buf] == 3)])
            keep = (end - start >= LEAST_LENGTH) & (digits[end] > digits[start])
            spans = sorted({*zip(start[keep].tolist(), end[keep].tolist()), *_assigned(buf, offsets)})
            start, end = np.array(spans, np.int64).reshape(-1, 2).T
            row = np.searchsorted(offsets, start, "right") - 1
            out = []
            for r, a, b in zip(row.tolist(), start.tolist(), end.tolist()):
                low = int(offsets[r])
                text = buf[max(low, a - 64) : min(int(offsets[r + 1]), b + 64)].tobytes()
                at = a - max(low, a - 64)
                out.append((a - low, text[at : at + b - a].decode(), text[:at].decode("utf-8", "ignore"), features(text, at, at + b - a, known)))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id").take(pa.array(row)),
                    pa.array([o[0] for o in out], pa.int64()),
                    pa.array([o[1] for o in out], pa.string()),
                    pa.array([o[2] for o in out], pa.string()),
                    pa.array([o[3] for o in out], pa.list_(pa.float64())),
                ],
                ["id", "start", "value", "before", "features"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, start long, value string, before string, features array<double>")


def known_label(value: Column, before: Column) -> Column:
    """Label findings that are surely credentials (1) or surely harmless (0); all others get null.

    Credentials have a public format, are assigned to a credential's name, follow "Bearer" or stand as the
    password in an address. Harmless
    are placeholders and plain function words, card and phone numbers, digests named as such, and paths.
    """
    issued = value.rlike(r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-[0-9A-Za-z-]{10,}$|^[sr]k_live_[0-9A-Za-z]{16,}$")
    assigned = before.rlike(_ASSIGNED) | before.rlike(r"(?i)\bbearer\s+$")
    placeholder = value.rlike(rf"(?i)^({_PLACEHOLDERS})$")
    word = value.rlike(r"^\p{L}+$")  # may be a password or prose
    number = value.rlike(r"^[0-9][0-9/_+-]*$")
    digest = value.rlike(r"^[0-9a-fA-F]{32,128}$") & before.rlike(r"(?i)(md5|sha-?[0-9]*|digest|checksum|hash|commit|revision)[\"'`]?\s*[=:]?\s*[\"'`]?$")
    path = (value.rlike("^/[^/]+/") | before.rlike(r"(^|[\s\"'`(=<])([a-z]+://|www\.|[.~]{0,2}/|[A-Za-z]:\\)\S*$")) & ~value.rlike("[A-Za-z0-9+_-]{20}")
    password = before.rlike(_USER + "$")
    return F.when(placeholder, 0.0).when(issued | password, 1.0).when(assigned & ~word, 1.0).when(~assigned & (number | digest | path), 0.0)


def train(findings: DataFrame, label_col: str = "label", trees: int = 30, depth: int = 8) -> RandomForestClassificationModel | None:
    """Fit the forest on labelled candidates; rows with a null label are left out.

    Returns None unless there are examples of both kinds.
    """
    rows = findings.filter(F.col(label_col).isNotNull()).select(F.col(label_col).cast("double").alias("label"), array_to_vector("features").alias("vector"))
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=trees, maxDepth=depth, seed=19).fit(rows)


def judge(found: DataFrame, forest: RandomForestClassificationModel | None, label_col: str = "label") -> DataFrame:
    """Add each candidate's ``score`` (0 to 1) and ``secret``, true from 0.5 on.

    Without a forest the labels are the scores, and what has none is no secret.
    """
    if forest is None:
        scored = found.withColumn("score", F.coalesce(F.col(label_col).cast("double"), F.lit(0.0)))
    else:
        scored = forest.transform(found.withColumn("vector", array_to_vector("features"))).withColumn("score", vector_to_array("probability")[1])
    return scored.withColumn("secret", F.col("score") >= 0.5)


def secret_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", labels: DataFrame | None = None) -> DataFrame:
    """Judge every candidate of the whole texts, with a forest trained on this corpus's own findings.

    ``labels`` (``value``, ``label``: 1 for a credential, 0 for none) marks findings that people have looked
    at; the others are labelled by ``known_label``.

    Returns (``id_col``, ``start``, ``value``, ``score``, ``secret``), a row per candidate. Null and
    empty texts have none; repeated rows repeat their findings; other columns are ignored.
    """
    found = candidates(docs, id_col, text_col).withColumn("label", known_label(F.col("value"), F.col("before")))
    if labels is not None:
        marks = labels.groupBy("value").agg(F.max("label").cast("double").alias("marked"))
        found = found.join(marks, "value", "left").withColumn("label", F.coalesce("marked", "label")).drop("marked")
    found = cut_lineage(found)
    return judge(found, train(found)).select(F.col("id").alias(id_col), "start", "value", "score", "secret")


def _masked(text: str, found: list[dict]) -> str:
    """Mask the found values in a text, and their repeats unless they could be ordinary words or numbers."""
    raw, spans = text.encode(), []
    for secret in found:
        value = secret["value"].encode()
        if raw.startswith(value, secret["start"]):
            spans.append((secret["start"], secret["start"] + len(value)))
        if len(value) >= LEAST_LENGTH:
            spans += [m.span() for m in re.finditer(re.escape(value), raw)]
        elif re.search(rb"\d", value) and re.search(rb"[A-Za-z]", value):
            spans += [m.span() for m in re.finditer(rb"(?<![A-Za-z0-9])" + re.escape(value) + rb"(?![A-Za-z0-9])", raw)]
    out, done = [], 0
    for start, end in sorted(spans):
        if start >= done:
            out += [raw[done:start], MASK.encode()]
        done = max(done, end)
    return b"".join([*out, raw[done:]]).decode()


@F.arrow_udf(StringType())
def _mask(texts: pa.Array, found: pa.Array) -> pa.Array:
    return pa.array([_masked(t, f) if t and f else t for t, f in zip(texts.to_pylist(), found.to_pylist())], pa.string())


def mask_secrets(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace every string judged a secret by a mark; all rows and columns stay.

    Documents without findings, and null texts and ids, are returned as they are.
    """
    per_doc = findings.filter("secret").groupBy(F.col(id_col).alias("__found_in")).agg(F.collect_set(F.struct("start", "value")).alias("__secrets"))
    joined = docs.join(per_doc, docs[id_col] == F.col("__found_in"), "left")
    return joined.select(*[_mask(docs[c], F.col("__secrets")).alias(c) if c == text_col else docs[c] for c in docs.columns])


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates found in the corpus and whether each is a secret."""
    return secret_findings(read_table(spark, tables_dir, "documents"))
