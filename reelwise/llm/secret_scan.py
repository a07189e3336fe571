"""Incremental secret scanning across all file versions, scanning each distinct text only once.

File versions are content-addressed by the SHA-256 of their text (the *blob*). A ledger table stores
the results for every (blob, rule version) pair scanned so far. Each run scans only the pairs missing
from the ledger, so a new commit scans only its new blobs and a rule change reruns only that rule.
Findings are then joined back to every path with that blob. The ledger stores offsets, never secrets.

Only built-in Spark functions are used; no Python runs on the executors.
"""

import hashlib
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.joins import skew_aware_join
from reelwise.sources.published import Table
from reelwise.sources.scratch import materialize, eager_shuffle_cleanup

_SPANS_TYPE = "array<struct<start: bigint, `end`: bigint>>"
_LEDGER_SCHEMA = f"blob binary, rule string, spans {_SPANS_TYPE}"


class SecretRule(NamedTuple):
    """A detection rule: ``group`` of the leftmost, non-overlapping matches of a Java ``pattern``.

    The capture group must end where the match ends, and the pattern must not match the empty
    string. A match whose group is shorter than ``min_length`` is discarded but still consumes its
    input. A finding spans the group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Private key headers, JSON Web Tokens, and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=6
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    versions: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger and return the ``keys`` and ``findings`` of each row.

    ``keys`` identify a file version, such as a path and a commit. Rows with a null key are dropped;
    duplicate rows are preserved. A finding has ``kind``, ``start`` and ``end``, with zero-based code
    point offsets and an exclusive end. Findings are sorted by start, then by the order of ``rules``;
    findings of different kinds may overlap. Null and empty texts have no findings.
    """
    key = F.struct(*keys).alias("key")
    return _with_findings(versions, ledger_path, keys, rules, key).select(
        "key.*", "findings"
    )


def redact_secrets(
    versions: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``mask``, preserving the columns of ``versions``.

    Returns the same rows as `find_secrets`. Overlapping findings are merged into one mask. Texts
    without findings, including nulls, are unchanged.
    """
    row = F.struct("*").alias("row")
    findings_df = _with_findings(versions, ledger_path, keys, rules, row)
    masked = _mask_findings(F.col("row.text"), F.col("findings"), mask)
    return findings_df.select(
        F.col("row").withField("text", masked).alias("row")
    ).select("row.*")


def _with_findings(
    versions: DataFrame,
    ledger_path: str,
    keys: Sequence[str],
    rules: Sequence[SecretRule],
    passthrough_col: Column,
) -> DataFrame:
    versions = versions.dropna(subset=list(keys))
    text = F.coalesce("text", F.lit(""))
    blob = F.unhex(F.sha2(text, 256)).alias("blob")
    ledger = Table(versions.sparkSession, ledger_path, schema=_LEDGER_SCHEMA)
    hashed = versions.select(
        blob, F.xxhash64(*keys).alias("holder"), text.alias("text")
    )
    with eager_shuffle_cleanup(versions.sparkSession):
        ledger.merge(_scan(_find_unscanned_blobs(hashed, ledger.read(), rules), rules))
    blob_findings = materialize(_aggregate_findings_by_blob(ledger.read(), rules))
    joined = skew_aware_join(
        versions.select(blob, passthrough_col), blob_findings, "blob", "left"
    )
    return joined.withColumn("findings", F.coalesce("findings", F.array()))


def _find_unscanned_blobs(
    hashed: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one representative ``text`` for each blob with pending rule versions (``due``)."""
    representatives = hashed.groupBy("blob").agg(F.min("holder").alias("holder"))
    scanned = ledger.groupBy("blob").agg(F.collect_list("rule").alias("scanned"))
    pending_rules = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("scanned", F.array())
    )
    pending = representatives.join(scanned, "blob", "left").select(
        "blob", "holder", pending_rules.alias("due")
    )
    return hashed.join(
        materialize(pending.filter(F.size("due") > 0)), ["blob", "holder"]
    )


def _scan(unscanned: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return new ledger rows, computing spans from a running sum of relative match offsets."""
    rule_results = F.array(
        *(
            F.when(
                F.array_contains("due", rule.version),
                F.struct(*_apply_rule(rule, F.col("text"))),
            )
            for rule in rules
        )
    )
    matches = (
        unscanned.select("blob", F.inline(rule_results))
        .dropna(subset="rule")
        .dropDuplicates(["blob", "rule"])
        .select("blob", "rule", F.posexplode_outer("steps").alias("nth", "step"))
    )
    running_window = Window.partitionBy("blob", "rule").orderBy("nth")
    span = F.struct((F.col("end") - F.col("step.length")).alias("start"), "end")
    return (
        matches.withColumn("end", F.sum("step.advance").over(running_window))
        .groupBy("blob", "rule")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("step.is_long"), span))).alias(
                "spans"
            )
        )
    )


def _apply_rule(rule: SecretRule, text: Column) -> tuple[Column, Column]:
    """Return the rule version and an array with each match's ``advance`` and finding length.

    ``advance`` is the offset of the match's end relative to the end of the previous match.
    """

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def build_step(match: Column) -> Column:
        return F.struct(
            (match["gap"] + match["whole"]).alias("advance"),
            match["whole" if rule.whole_match else "secret"].alias("length"),
            (match["secret"] >= rule.min_length).alias("is_long"),
        )

    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        get_lengths(F.split(text, pattern)).alias("gap"),
        get_lengths(F.regexp_extract_all(text, pattern, 0)).alias("whole"),
        get_lengths(F.regexp_extract_all(text, pattern, rule.group)).alias("secret"),
    )
    steps = F.when(text.rlike(rule.pattern), F.transform(matches, build_step))
    return F.lit(rule.version).alias("rule"), steps.alias("steps")


def _aggregate_findings_by_blob(
    ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    spans = ledger.select(
        "blob", rule_position.alias("place"), F.inline("spans")
    ).filter("place > 0")
    kinds = F.lit([rule.kind for rule in rules])

    def build_finding(span: Column) -> Column:
        kind = F.element_at(kinds, span["place"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "place", "end")))
    return spans.groupBy("blob").agg(
        F.transform(sorted_spans, build_finding).alias("findings")
    )


def _mask_findings(text: Column, findings: Column, mask: str) -> Column:
    """Redact ``text`` by joining the segments outside all findings with ``mask``.

    With starts and ends sorted independently, each segment runs from one end to the next start. The
    text is sliced as UTF-32, whose fixed width allows random access by code point.
    """
    segment_starts = F.array_prepend(F.sort_array(findings["end"]), 0).alias("begin")
    segment_ends = F.array_append(
        findings["start"], F.length(text).cast("bigint")
    ).alias("stop")
    segments = F.filter(
        F.arrays_zip(segment_starts, segment_ends), lambda x: x["begin"] <= x["stop"]
    )

    def join_segments(utf32_text: Column) -> Column:
        def extract_segment(segment: Column) -> Column:
            start_byte = 4 * segment["begin"] + 1
            n_bytes = 4 * (segment["stop"] - segment["begin"])
            segment_bytes = F.substr(
                utf32_text, start_byte.cast("int"), n_bytes.cast("int")
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment_bytes), "UTF-32")

        return F.array_join(F.transform(segments, extract_segment), mask)

    # Bind the text to a lambda argument so that it is encoded once, not once per segment.
    masked = F.transform(F.array(F.encode(text, "UTF-32")), join_segments)[0]
    return F.when(F.size(findings) > 0, masked).otherwise(text)
