"""Detect credentials and distinguish real secrets from widely copied examples.

A value shared by many unrelated owners is assumed to come from a tutorial. A value with a single owner, in any number
of repositories, is attributed to that owner and is *live* if it also looks random. Texts are scanned once. The scan
emits positions and SHA-256 hashes instead of raw values, so it never shuffles or stores a credential.
"""

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from granary.functions.columns import first_matching_label
from granary.llm.batches import make_text_udf
from granary.llm.corpus import store, sanitized_text
from granary.llm.spans import replace_spans
from granary.operators.joins import broadcast_if_small, lookup


class Rule(NamedTuple):
    """A regex whose capture group, or else whole match, is the secret. Values shorter than ``shortest`` are dropped."""

    pattern: str
    shortest: int = 1


RULES = {
    "assign": Rule(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": Rule(r"AKIA[A-Z0-9]+", 18),
    "hex": Rule(r"[0-9a-f]{16,}"),
    "vendor_token": Rule(
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]+",
        24,
    ),
    "bearer": Rule(r"\bBearer +([A-Za-z0-9._~+/=-]+)", 20),
    "url_password": Rule(r"://[^\s/:@]+:([^\s/@]+)@", 6),
    "private_key": Rule(
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([A-Za-z0-9+/=]+(?:\r?\n[A-Za-z0-9+/=]+)*)",
        40,
    ),
}

# Substrings that mark a value as a placeholder rather than a real credential.
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|change_?me|placeholder|your[_-]|redacted|x{4}|0{8}|1234567|abcdefg"
)
_MIN_ENTROPY_PER_CHARACTER = 2.5

_CANDIDATES_SCHEMA = """array<struct<kind:string,start:bigint,end:bigint,value_start:bigint,value_end:bigint,
    value_hash:string,looks_random:boolean>>"""
_POSITION_FIELDS = dict.fromkeys(
    ("start", "end", "value_start", "value_end"), pa.int64()
)
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        **_POSITION_FIELDS,
        "value_hash": pa.string(),
        "looks_random": pa.bool_(),
    }
)


def _looks_random(value: str) -> bool:
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    has_mixed_classes = (
        sum(
            bool(re.search(char_class, value))
            for char_class in ("[a-z]", "[A-Z]", "[0-9]")
        )
        > 1
    )
    return (
        has_mixed_classes
        and entropy >= _MIN_ENTROPY_PER_CHARACTER
        and not _PLACEHOLDER.search(value.lower())
    )


def _scan_text(text: str) -> list[tuple]:
    candidates = []
    for kind, rule in RULES.items():
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value = match[match.re.groups]
            if len(value) >= rule.shortest:
                value_hash = hashlib.sha256(value.encode()).hexdigest()
                candidates.append(
                    (
                        kind,
                        *match.span(),
                        *match.span(match.re.groups),
                        value_hash,
                        _looks_random(value),
                    )
                )
    return sorted(candidates, key=lambda candidate: candidate[1])


def _candidates(texts: pa.Array) -> pa.Array:
    """Find candidate secrets, prefiltering with one combined regex so that few texts need a rule-by-rule scan."""
    match_mask = pc.match_substring_regex(
        texts, "|".join(rule.pattern for rule in RULES.values())
    ).to_pylist()
    candidates = [
        _scan_text(texts[row].as_py()) if has_match else []
        for row, has_match in enumerate(match_mask)
    ]
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _row_key(repository_col: str, owner_col: str) -> Column:
    """Build a join key from ``doc_id`` and a content hash. Rows with equal keys have the same findings."""
    return struct(
        "doc_id", xxhash64(sanitized_text(), repository_col, owner_col).alias("content")
    )


class SecretScan:
    """Scan a corpus for credentials, and count the repositories and owners of each.

    A value's ``verdict`` is ``example`` if it has at least ``example_owners`` owners. Otherwise it is ``weak`` if
    it does not look random, ``live`` if it has one owner, and ``shared`` if it has several. Repositories are scoped by
    owner. Nulls count as a single owner, or a single repository per owner, so neither missing data nor duplicate rows
    can inflate the counts until a credential is misclassified as an example. Null and empty texts have no findings.
    """

    def __init__(
        self,
        docs: DataFrame,
        repository_col: str,
        owner_col: str,
        example_owners: int = 3,
    ) -> None:
        self._docs = docs
        self._key = _row_key(repository_col, owner_col)
        self._example_owners = example_owners
        origin = struct(
            col(owner_col).alias("owner"), col(repository_col).alias("repository")
        )
        candidates = make_text_udf(_candidates, _CANDIDATES_SCHEMA)(sanitized_text())
        self._scanned = store(
            docs.select(
                self._key.alias("key"), origin.alias("place"), candidates.alias("found")
            )
        )

    def ownership(self) -> DataFrame:
        """Return ``value_hash``, ``n_occurrences``, ``n_repositories``, ``n_owners`` and ``verdict`` per value.

        Each count is rolled up from the previous, finer-grained one, so a value in every document is not a hot key.
        """
        value_cols = ["value_hash", "looks_random"]
        occurrences = F.sum("n_occurrences").alias("n_occurrences")
        counts_df = (
            self._scanned.select("place.*", inline("found"))
            .groupBy(*value_cols, "owner", "repository")
            .agg(F.count("*").alias("n_occurrences"))
            .groupBy(*value_cols, "owner")
            .agg(occurrences, F.count("*").alias("n_repositories"))
            .groupBy(*value_cols)
            .agg(
                occurrences,
                F.sum("n_repositories").alias("n_repositories"),
                F.count("*").alias("n_owners"),
            )
        )
        n_owners = col("n_owners")
        verdicts = {
            "example": n_owners >= self._example_owners,
            "weak": ~col("looks_random"),
            "live": n_owners == 1,
        }
        return counts_df.withColumn(
            "verdict", first_matching_label(verdicts, "shared")
        ).drop("looks_random")

    def _findings_by_key(self) -> DataFrame:
        matches = self._scanned.select(
            "key", posexplode("found").alias("position", "candidate")
        ).distinct()
        joined_df = lookup(
            matches.select("key", "position", "candidate.*"),
            self.ownership(),
            ["value_hash"],
            "inner",
        )
        finding = struct(
            "kind",
            *_POSITION_FIELDS,
            "value_hash",
            "n_repositories",
            "n_owners",
            "verdict"
        )
        sorted_findings = sort_array(
            collect_list(struct("position", finding.alias("finding")))
        )
        return broadcast_if_small(
            joined_df.groupBy("key").agg(sorted_findings["finding"].alias("findings"))
        )

    def findings(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``findings``, the latter sorted by start and then in :data:`RULES` order.

        A finding has the ``kind``, ``start`` and ``end`` of the match, the ``value_start`` and ``value_end`` of the
        secret within it, and that value's hash, repository and owner counts, and verdict. Matches of the same kind do
        not overlap.
        """
        joined_df = lookup(
            self._scanned.select("key"), self._findings_by_key(), ["key"]
        )
        return joined_df.select(
            "key.doc_id", coalesce("findings", array()).alias("findings")
        )

    def redacted(
        self,
        verdicts: tuple[str, ...] = ("live", "shared"),
        replacement: str = "<secret>",
    ) -> DataFrame:
        """Redact secrets with the given verdicts from ``text``, leaving the rest of each document unchanged."""
        keyed_df = self._docs.select(struct("*").alias("doc"), self._key.alias("key"))
        spans = transform(
            F.filter("findings", lambda finding: finding["verdict"].isin(*verdicts)),
            lambda finding: finding.withField(
                "start", finding["value_start"]
            ).withField("end", finding["value_end"]),
        )
        text = when(
            col("doc.text").isNotNull(),
            replace_spans(sanitized_text("doc.text"), spans, replacement),
        )
        joined_df = lookup(keyed_df, self._findings_by_key(), ["key"])
        return joined_df.select(col("doc").withField("text", text).alias("doc")).select(
            "doc.*"
        )
