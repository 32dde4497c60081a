"""Find secrets in texts, and tell live ones from examples that many copy.

Strict formats are always taken. Generous patterns add candidates: keys of
known services, log-ins in addresses, private keys and long random words. What
decides about those is the corpus: the digest of each candidate is counted over
repositories and owners. A key that several owners have is an example from some
manual; one that a single owner has looks live.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.tables import join_frequent, settle

# A value that so many owners have is a copied example.
COPIED_BY = 3

# The strict formats: pattern, group with the value, and its least length.
_STRICT = {
    "assign": (r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}

# The generous formats.
_GENEROUS = {
    "service": (r"\b(?:gh[oprsu]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,}|AIza[\w-]{30,})", 0),
    "signed": (r"\beyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}", 0),
    "login": (r"://[^\s/:@]{1,64}:([^\s/:@]{4,64})@", 1),
    "block": (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{16,}", 0),
    "random": (r"(?<![\w+/])[A-Za-z0-9+/]{24,}={0,2}", 0),
}

KINDS = (*_STRICT, *_GENEROUS)

_ASSIGN = re.compile(_STRICT["assign"][0], re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(_STRICT["access"][0])
# whole runs only, so short ones are passed over at once
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_RANDOM = KINDS.index("random")
_OTHERS = [(KINDS.index(kind), re.compile(pattern, re.ASCII), group) for kind, (pattern, group) in _GENEROUS.items()]


def _mixed(value: str) -> bool:
    """Whether digits, capitals and small letters all occur, as in random keys."""
    return all(any(low <= sign <= high for sign in value) for low, high in ("09", "AZ", "az"))


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``(kind, start, end, value)`` of all that may be a secret, strict formats
    first. The generous patterns add only what overlaps no strict span."""
    found = []
    for kind, (pattern, (_, group, least)) in enumerate(zip((_ASSIGN, _ACCESS, _HEX), _STRICT.values())):
        matches = (match for match in pattern.finditer(text) if len(match[group]) >= least)
        found += [(kind, *match.span(), match[group]) for match in matches]
    others = [(kind, match, group) for kind, pattern, group in _OTHERS for match in pattern.finditer(text)]
    if not others:
        return found
    taken = bytearray(len(text))
    for _, start, end, _ in found:
        taken[start:end] = b"\1" * (end - start)
    for kind, match, group in others:
        start, end = match.span()
        if 1 not in taken[start:end] and (kind != _RANDOM or _mixed(match[0])):
            taken[start:end] = b"\1" * (end - start)
            found.append((kind, start, end, match[group]))
    return found


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("digest", pa.binary())])


def _candidate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [
            [
                {"kind": kind, "start": start, "end": end, "digest": xxhash.xxh3_128_digest(value.encode())}
                for kind, start, end, value in candidates(text or "")
            ]
            for text in batch.column(3).to_pylist()
        ]
        columns = [*batch.columns[:3], pa.array(spans, pa.list_(_SPAN))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "repository", "owner", "spans"])


def find_secrets(docs: DataFrame, copied_by: int = COPIED_BY) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``, which needs the columns
    ``doc_id``, ``text``, ``repository`` and ``owner``.

    ``spans`` is an array of ``(start, kind, end, owners, repositories, live)``
    in the order of the text. ``kind`` counts ``KINDS`` from 0, places count code
    points and the end is exclusive. ``owners`` and ``repositories`` are those
    that have the same value anywhere; below ``copied_by`` owners it is ``live``.
    Spans of the strict formats are always there, others only if they are live.

    Null and empty texts have no spans. Rows without an owner or repository
    share an unnamed one. Null ids and repeated rows are kept.
    """
    named = docs.select("doc_id", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("repository", "owner")), "text")
    found = settle(
        named.mapInArrow(
            _candidate_batches,
            "doc_id bigint, repository string, owner string, "
            "spans array<struct<kind:int,start:bigint,end:bigint,digest:binary>>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "secret-candidates",
    )
    spans = found.select("row", "repository", "owner", F.inline("spans"))
    spread = settle(
        spans.groupBy("digest").agg(
            F.count("*").alias("n"),
            F.countDistinct("owner").alias("owners"),
            F.countDistinct("owner", "repository").alias("repositories"),
        ),
        "secret-owners",
    )
    live = F.col("owners") < copied_by
    judged = (
        join_frequent(spans, spread, "digest")
        .where((F.col("kind") < len(_STRICT)) | live)
        .groupBy(F.col("row").alias("judged_row"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", live.alias("live")))
            ).alias("judged")
        )
    )
    none = F.array().cast(judged.schema["judged"].dataType)
    return found.join(judged, F.col("row") == F.col("judged_row"), "left").select(
        "doc_id", F.coalesce("judged", none).alias("spans")
    )
