"""Incremental secret scanning and redaction, backed by a cache of previous scan results.

Each version of each path is a blob, identified by the SHA-256 of its text. The cache records which
rule versions have been run on a blob, along with their findings. A run scans only the missing
(blob, rule version) pairs and joins the findings back to every row containing the blob. The cache
stores positions, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingmill.llm.rows import (
    pack_and_join,
    content_hash,
    materialize,
    text_bytes,
    unpack_rows,
)
from ratingmill.llm.workers import apply_text_udf
from ratingmill.sources.tables import Table

REDACTED = "[REDACTED]"

_POSITION_FIELDS = ("start", "end", "secret_start", "secret_end")
_FINDINGS_SCHEMA = f"array<struct<rule: string, {', '.join(f'{name}: int' for name in _POSITION_FIELDS)}>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), **dict.fromkeys(_POSITION_FIELDS, pa.int32())})
)


class Rule(NamedTuple):
    """A detection rule that reports leftmost regex matches whose secret group is long enough.

    The pattern must behave the same in RE2, which prefilters the texts, and in Python's `re` with
    ASCII character classes.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules, plus rules for credentials with published formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    # If a match fails in a run of token characters, it also fails at every later start in that run.
    # The second alternative consumes the run without capturing a secret, keeping the scan linear.
    Rule(
        "web_token",
        r"\b(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})|\beyJ[A-Za-z0-9_-]{8,}",
        secret_group=1,
    ),
    Rule(
        "service_token",
        r"\b(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|glpat-)[A-Za-z0-9_-]{20,}",
    ),
    Rule(
        "url_password", r"://[^\s:/@]+:([^\s:/@\[\]]+)@", secret_group=1, min_length=4
    ),
)


class BlobScanCache:
    """A cache of scan results, stored in a table at `path` that a failed run can't corrupt."""

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)
        self._table = Table(
            spark, path, f"blob binary, rules array<string>, found {_FINDINGS_SCHEMA}"
        )

    def update(self, docs: DataFrame, id_columns: Sequence[str] = ("doc_id",)) -> int:
        """Scan and cache the missing (blob, rule version) pairs in `docs`, and return their count.

        `id_columns` names the columns that identify a row, such as a path and a commit. When several
        rows contain the same blob, only those with one representative id are scanned.
        """
        blob_hash = content_hash(text_bytes())
        row_hash = F.xxhash64(*id_columns, text_bytes())
        rule_versions = F.lit([rule.version for rule in self.rules])
        cached_df = (
            self._table.read()
            .groupBy("blob")
            .agg(_collect_flattened("rules").alias("seen"))
        )
        pending_rules = F.filter(
            F.sequence(F.lit(0), F.size(rule_versions) - 1),
            lambda index: F.col("seen").isNull()
            | ~F.array_contains("seen", rule_versions[index]),
        )
        pending = materialize(
            docs.groupBy(blob_hash.alias("blob"))
            .agg(F.min(row_hash).alias("key"))
            .join(cached_df, "blob", "left")
            .select("key", pending_rules.alias("unseen"))
            .filter(F.size("unseen") > 0),
            {"pairs": F.sum(F.size("unseen"))},
        )
        if pending.rows:
            texts = pack_and_join(docs, row_hash, pending, "inner").select(
                "row.text", "unseen"
            )
            rules = self.rules
            findings = apply_text_udf(
                lambda texts, rule_indices: _scan_texts(texts, rule_indices, rules),
                _FINDINGS_SCHEMA,
                text_bytes(),
                F.col("unseen"),
                slice_bytes=2**23,
            )
            scan_results = texts.select(
                blob_hash.alias("blob"),
                F.transform("unseen", lambda index: rule_versions[index]).alias(
                    "rules"
                ),
                findings.alias("found"),
            )
            self._table.append(scan_results.distinct())
            self._table.compact()
        pending.release()
        return pending.metrics["pairs"] or 0

    def with_findings(self, docs: DataFrame) -> DataFrame:
        """Add the cached `findings` for each row's text, limited to the current rule versions."""
        rule_versions = F.lit([rule.version for rule in self.rules])
        kinds = F.lit([rule.kind for rule in self.rules])
        current_findings = F.filter(
            "found", lambda finding: F.array_contains(rule_versions, finding.rule)
        )
        sortable_findings = F.transform(
            _collect_flattened("found"),
            lambda finding: F.struct(
                finding.start,
                F.array_position(rule_versions, finding.rule)
                .cast("int")
                .alias("place"),
                finding.alias("found"),
            ),
        )
        findings = F.transform(
            F.sort_array(sortable_findings),
            lambda entry: F.struct(
                F.element_at(kinds, entry.place).alias("kind"),
                *(entry.found[name].alias(name) for name in _POSITION_FIELDS),
            ),
        )
        findings_by_blob = materialize(
            self._table.read()
            .select(F.col("blob").alias("key"), current_findings.alias("found"))
            .filter(F.size("found") > 0)
            .groupBy("key")
            .agg(findings.alias("findings"))
        )
        joined_df = pack_and_join(docs, content_hash(text_bytes()), findings_by_blob)
        return unpack_rows(joined_df, findings=F.coalesce("findings", F.array()))


def scan(
    docs: DataFrame, cache: BlobScanCache, id_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Scan for secrets and add `findings` to every row, sorted by start offset and then rule order.

    A finding has its kind, the `start` and `end` of the match, and the `secret_start` and
    `secret_end` of the part to redact. Offsets are zero-based code points with exclusive ends. Null
    or empty text has no findings. Duplicate rows and null ids are allowed.
    """
    cache.update(docs, id_columns)
    return cache.with_findings(docs)


def redact(docs: DataFrame, cache: BlobScanCache) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in the documents' text with REDACTED.

    Texts without secrets, including nulls, are unchanged. `n_chars` is updated if present.
    """
    scanned_df = scan(
        docs.select("doc_id", "text", F.struct("*").alias("document")), cache
    )
    affected_text = F.when(F.size("findings") > 0, text_bytes()).otherwise(F.lit(b""))
    redacted_text = apply_text_udf(
        _redact_texts, "binary", affected_text, F.col("findings")
    ).cast("string")
    updates = {"text": F.col("hidden"), "n_chars": F.length("hidden")}
    columns = {name: F.col("document")[name] for name in docs.columns}
    for name in updates.keys() & columns.keys():
        columns[name] = F.coalesce(updates[name], columns[name])
    redacted_df = scanned_df.select("document", redacted_text.alias("hidden"))
    return redacted_df.select(*(value.alias(name) for name, value in columns.items()))


def _collect_flattened(column: str) -> Column:
    """Concatenate the arrays across a blob's rows. A blob has one row per change to the rules."""
    return F.flatten(F.collect_list(column))


def _scan_texts(
    texts: pa.Array, pending_rules: pa.ListArray, rules: Sequence[Rule]
) -> pa.Array:
    findings = [[] for _ in range(len(texts))]
    row_indices = pc.list_parent_indices(pending_rules).to_numpy()
    rule_indices = pending_rules.flatten().to_numpy()
    for rule_index, rule in enumerate(rules):
        pending_rows = row_indices[rule_indices == rule_index]
        has_match = np.asarray(
            pc.match_substring_regex(texts.take(pending_rows), rule.pattern), bool
        )
        pattern, version = re.compile(rule.pattern, re.ASCII), rule.version
        for row in pending_rows[has_match]:
            findings[row] += [
                (version, *match.span(), *match.span(rule.secret_group))
                for match in pattern.finditer(_decode_text(texts[row]))
                if len(match[rule.secret_group] or "") >= rule.min_length
            ]
    return pa.array(findings, _FINDINGS_ARROW_TYPE)


def _redact_texts(texts: pa.Array, findings: pa.ListArray) -> pa.Array:
    """Return each text with its secrets redacted, or null if it has no findings."""
    redacted = [None] * len(texts)
    for row in np.flatnonzero(pc.list_value_length(findings).to_numpy()):
        text = _decode_text(texts[row])
        parts = []
        cursor = 0
        spans = (
            (finding["secret_start"], finding["secret_end"])
            for finding in findings[row].as_py()
        )
        for start, end in sorted(spans):
            if start >= cursor:
                parts += [text[cursor:start], REDACTED]
            cursor = max(cursor, end)
        redacted[row] = "".join([*parts, text[cursor:]]).encode(
            "utf-8", "surrogateescape"
        )
    return pa.array(redacted, pa.binary())


def _decode_text(text: pa.Scalar) -> str:
    return text.as_py().decode("utf-8", "surrogateescape")
