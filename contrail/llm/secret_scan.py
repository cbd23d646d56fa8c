"""Secrets in documents, scanned once for each distinct text and set of rules.

A ledger keeps what was found in every text ever scanned, under the hash of
the text and the version of the rules.  A run hashes all documents, scans only
texts that the ledger lacks, and joins the findings back to every document
that holds the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import new_folder, saved, text_identity
from contrail.sources.tables import read_or_empty

# Raise the version with every change to the rules: older findings are then no longer used.
RULES_VERSION = 1

# Counted and digested kinds: pattern, group whose length counts, least length.
BASE_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
# Further kinds: private key blocks, signed web tokens, and tokens with a known prefix.
MORE_RULES = {
    "private_key": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----.*?-----END [A-Z ]*PRIVATE KEY-----", re.DOTALL), 0, 0),
    "web_token": (re.compile(r"\beyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}", re.ASCII), 0, 0),
    "prefixed": (re.compile(r"\b(?:ghp_|gho_|xox[abp]-|sk_live_)[A-Za-z0-9-]{16,}", re.ASCII), 0, 0),
}
KINDS = [*BASE_RULES, *MORE_RULES]

LEDGER_SCHEMA = (
    "blob binary, rules_version int, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
)


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret, by start and then kind; ends are exclusive."""
    found = []
    for place, (pattern, group, least) in enumerate([*BASE_RULES.values(), *MORE_RULES.values()]):
        found += [(m.start(), place, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, KINDS[place]) for start, place, end in sorted(found)]


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("blob", pa.binary()), ("rules_version", pa.int32())]
        + [(f"n_{kind}", pa.int64()) for kind in BASE_RULES]
        + [("base_sha256", pa.string()), ("spans", pa.string())]
    )
    for batch in batches:
        rows = []
        for blob, text in zip(batch.column("blob"), batch.column("text"), strict=True):
            spans = find_spans(text.as_py() or "")
            base = [span for span in spans if span[2] in BASE_RULES]
            counts = {f"n_{kind}": sum(span[2] == kind for span in base) for kind in BASE_RULES}
            digest = hashlib.sha256(_joined(base).encode()).hexdigest()
            rows.append(
                {"blob": blob.as_py(), "rules_version": RULES_VERSION, "base_sha256": digest, "spans": _joined(spans)} | counts
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _blob():
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def scan_documents(docs: DataFrame, ledger: str) -> DataFrame:
    """Secrets of every document; new texts are added to the ledger at ``ledger``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns, for each input row, ``doc_id``, ``text_hash`` (tells apart rows
    that share an id), the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (digest of those kinds' spans) and ``spans``, all spans as
    ``kind:start:end`` in code points, joined by commas.

    A null text counts as empty and holds none.  Null and repeated ids are
    allowed: findings belong to texts.  If a run fails before it has added to
    the ledger, the next one scans the same texts again.
    """
    spark = docs.sparkSession
    versions = saved(docs.select("doc_id", text_identity().alias("text_hash"), _blob().alias("blob")), "versions")
    known = read_or_empty(spark, ledger, LEDGER_SCHEMA).where(F.col("rules_version") == RULES_VERSION)
    unseen = versions.groupBy("blob").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    unseen = saved(unseen.join(known, "blob", "left_anti").select("blob", "first.doc_id", "first.text_hash"), "unseen")
    texts = docs.select("doc_id", text_identity().alias("text_hash"), "text")
    same = texts["doc_id"].eqNullSafe(unseen["doc_id"]) & (texts["text_hash"] == unseen["text_hash"])
    todo = texts.join(unseen.hint("shuffle_hash"), same).select("blob", "text")
    todo.mapInArrow(_scan, LEDGER_SCHEMA).dropDuplicates(["blob"]).write.mode("append").parquet(ledger)
    findings = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules_version") == RULES_VERSION)
    return versions.join(findings, "blob").drop("blob", "rules_version")


def redact(docs: DataFrame, ledger: str) -> DataFrame:
    """The documents with every secret replaced by ``[SECRET]``.

    Columns and rows stay; ``n_chars``, where present, follows the new text.
    Documents without a secret are unchanged.
    """
    found = scan_documents(docs, ledger).where("spans <> ''").select("doc_id", "text_hash", "spans").distinct()
    found = saved(found, "secrets")
    hashed = docs.withColumn("__text_hash", text_identity())
    same = hashed["doc_id"].eqNullSafe(found["doc_id"]) & (hashed["__text_hash"] == found["text_hash"])
    columns = [hashed[name] for name in docs.columns if name != "text"]
    joined = hashed.join(found.hint("shuffle_hash"), same, "left").select(*columns, hashed["text"], found["spans"])
    bounds = F.transform(
        F.split("spans", ","), lambda x: F.struct(F.split(x, ":")[1].cast("int").alias("start"), F.split(x, ":")[2].cast("int").alias("end"))
    )
    # Spans come by start; what an earlier span already covers is not copied again.
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.aggregate(
        bounds,
        start,
        lambda done, span: F.when(span["end"] <= done["at"], done).otherwise(
            F.struct(
                F.concat(
                    done["text"],
                    F.when(span["start"] >= done["at"], F.concat(F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]), F.lit("[SECRET]"))).otherwise(F.lit("")),
                ).alias("text"),
                span["end"].alias("at"),
            )
        ),
        lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))),
    )
    clean = joined.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return clean.select(*docs.columns)


def new_ledger(spark) -> str:
    """Path for a ledger that starts empty, under the session's shared folder."""
    return new_folder(spark, "secret-ledger")
