"""Incrementally scan every version of every text for credentials, without scanning the same content twice.

Texts are content-addressed by their SHA-256 (the blob id). A ledger records which blobs were scanned with which rule
versions, and what was found; it stores only offsets, never the secrets. All processing runs in the JVM.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tillhouse.execution import literal_array, materialize, new_scratch_path
from tillhouse.functions import bind_once
from tillhouse.llm.columns import unique_column_name, text_or_empty
from tillhouse.operators.joins import salted_join
from tillhouse.operators.versions import AffectedRowFilter
from tillhouse.sources.store import TableStore

# Offsets stored in the ledger for each match.
_POSITION_FIELDS = ("match_start", "start", "end")


@dataclass(frozen=True)
class Rule:
    """A detection rule: a Java regex, matched leftmost and without overlap. It must not match the empty string.

    ``secret_group`` is the capture group holding the secret to redact; it must end where the match ends. A match is
    reported only if the secret has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule and the stored match fields, so changing either triggers a rescan of existing blobs."""
        return hashlib.sha256(
            repr((*astuple(self), *_POSITION_FIELDS)).encode()
        ).hexdigest()[:16]


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, secret_group=2, min_length=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}(-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Rule("service_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule(
        "url_password",
        r"://[^\s/:@]++:([^\s/@\[\]]++)(?=@)",
        secret_group=1,
        min_length=4,
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES

PLACEHOLDER = "[SECRET]"
MAX_BROADCAST_BLOBS = 500_000

_SCANS_TABLE = "scans"
# Indexing into a UTF-8 string scans from the start, so texts are redacted in chunks of this many characters.
_CHUNK_SIZE = 1024


def find_secrets(
    versions_df: DataFrame, ledger_dir: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a ``findings`` array of the secrets in each row's ``text``, whichever columns identify its path and version.

    A finding has the secret's ``start`` and ``end`` (0-based code points, end exclusive), its ``rule`` (an index into
    ``rules``), its ``kind``, and ``match_start``, the start of the whole match, such as the name in an assignment.
    The array is ordered by start, then rule. Null, empty and clean texts get an empty array.

    Only (blob, rule version) pairs missing from the ledger in ``ledger_dir`` are scanned, and the results are appended
    atomically. Without ``ledger_dir``, the ledger lasts for the lifetime of the application. Findings are joined back
    with a salted join to handle skew from blobs shared by many paths.
    """
    spark = versions_df.sparkSession
    ledger = TableStore(spark, ledger_dir or new_scratch_path(spark, "ledger"))
    blobs = versions_df.select(
        _blob_id().alias("blob_id"), text_or_empty().alias("text")
    )
    scans = _update_and_load_scans(ledger, blobs, rules)

    join_key = unique_column_name(versions_df, "blob_id")
    findings_df = materialize(_findings_by_blob(scans, rules)).withColumnRenamed(
        "blob_id", join_key
    )
    metadata_schema = versions_df.drop("text", "findings").schema
    salt_columns = [
        field.name
        for field in metadata_schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    joined_df = salted_join(
        versions_df.drop("findings").withColumn(join_key, _blob_id()),
        findings_df,
        [join_key],
        salt_columns,
        "left",
    )
    return joined_df.withColumn("findings", F.coalesce("findings", F.array())).drop(
        join_key
    )


def redact_secrets(
    documents: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping secrets are merged into one placeholder. Texts without findings, including nulls, are unchanged.
    """
    backup_col = unique_column_name(documents, "own_findings")
    scanned_df = find_secrets(
        documents.withColumnRenamed("findings", backup_col), ledger_dir, rules
    )
    redacted_text = F.when(F.size("findings") > 0, _redact_text(placeholder)).otherwise(
        F.col("text")
    )
    return (
        scanned_df.withColumn("text", redacted_text)
        .drop("findings")
        .toDF(*documents.columns)
    )


def _blob_id() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return literal_array([rule.version for rule in rules], "string")


def _update_and_load_scans(
    ledger: TableStore, blobs: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Append any missing scans to the ledger and return the scans for ``blobs``.

    When the blob count is small, unrelated ledger rows are filtered out as they are read and never shuffled.
    """

    def scan_and_append(unscanned_df: DataFrame) -> DataFrame:
        ledger.append(_SCANS_TABLE, _scan(unscanned_df, rules))
        ledger.publish()
        return ledger[_SCANS_TABLE]

    if _SCANS_TABLE not in ledger:
        return scan_and_append(
            blobs.dropDuplicates(["blob_id"]).withColumn(
                "rule_versions", _rule_versions(rules)
            )
        )
    ids = materialize(blobs.select("blob_id").distinct())
    blob_filter = AffectedRowFilter(ids, ["blob_id"])
    existing_scans, _ = blob_filter.split(ledger[_SCANS_TABLE])
    updated_scans, _ = blob_filter.split(
        scan_and_append(_find_unscanned_blobs(blobs, ids, existing_scans, rules))
    )
    return updated_scans


def _find_unscanned_blobs(
    blobs: DataFrame, ids: DataFrame, scans: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per blob that still needs scanning, with its missing ``rule_versions``."""
    scanned_versions_df = scans.groupBy("blob_id").agg(
        F.flatten(F.collect_list("rule_versions")).alias("seen")
    )
    missing_versions = F.array_except(
        _rule_versions(rules), F.coalesce("seen", F.array())
    ).alias("rule_versions")
    scan_status_df = ids.join(scanned_versions_df, "blob_id", "left")
    pending_df = materialize(
        scan_status_df.select("blob_id", missing_versions).filter(
            F.size("rule_versions") > 0
        )
    )
    if pending_df.count() <= MAX_BROADCAST_BLOBS:
        # Increments are usually small, so a broadcast semi join avoids shuffling texts that were already scanned.
        blobs = blobs.join(F.broadcast(pending_df.select("blob_id")), "blob_id", "semi")
    return blobs.dropDuplicates(["blob_id"]).join(pending_df, "blob_id")


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the blobs and return their ledger rows. Match end offsets are a running sum of gap and match lengths."""
    matches_df = blobs.select(
        "blob_id",
        "rule_versions",
        F.inline_outer(F.concat(*map(_steps, dict.fromkeys(rules)))),
    )
    cumulative_window = (
        Window.partitionBy("blob_id", "version")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct("version", *_POSITION_FIELDS)
    return (
        matches_df.withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        )
        .withColumns(
            {
                "match_start": F.col("end") - F.col("length"),
                "start": F.col("end") - F.col("secret"),
            }
        )
        .groupBy("blob_id", "rule_versions")
        .agg(F.collect_list(F.when(F.col("counts"), span)).alias("spans"))
    )


def _steps(rule: Rule) -> Column:
    """For each match of a pending rule, return the lengths of the match, its secret and the preceding gap."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.secret_group).alias("secret"),
    )

    def measure_segment(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("version"),
            index.alias("step"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            F.length(segment["secret"]).alias("secret"),
            (F.length(segment["secret"]) >= rule.min_length).alias("counts"),
        )

    rule_applies = F.array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return F.when(rule_applies, F.transform(segments, measure_segment)).otherwise(
        F.array()
    )


def _findings_by_blob(scans: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Collect each blob's findings for ``rules``. Spans from retired rules are ignored but stay in the ledger."""
    rule_index = (F.array_position(_rule_versions(rules), F.col("version")) - 1).cast(
        "int"
    )
    kind = F.get(literal_array([rule.kind for rule in rules], "string"), "rule").alias(
        "kind"
    )
    finding = F.struct("start", "rule", kind, "end", "match_start")
    spans_df = (
        scans.select("blob_id", F.inline("spans"))
        .withColumn("rule", rule_index)
        .filter("rule >= 0")
    )
    return spans_df.groupBy("blob_id").agg(
        F.array_sort(F.collect_list(finding)).alias("findings")
    )


def _redact_text(placeholder: str) -> Column:
    """Join the non-secret segments of ``text`` with ``placeholder``.

    With start and end offsets sorted independently, each non-secret segment lies between an end and the next start.
    """
    ends = F.array_prepend(F.array_sort("findings.end"), 0).cast("array<int>")
    starts = F.concat(
        F.array_sort("findings.start").cast("array<int>"), F.array(F.length("text"))
    )

    def join_segments(chunks: Column) -> Column:
        def extract_segment(prev_end: Column, next_start: Column) -> Column:
            first_chunk, last_chunk = (
                F.floor(offset / _CHUNK_SIZE).cast("int")
                for offset in (prev_end, next_start)
            )
            enclosing_text = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return F.when(
                next_start >= prev_end,
                enclosing_text.substr(
                    prev_end % _CHUNK_SIZE + 1, next_start - prev_end
                ),
            )

        return F.array_join(F.zip_with(ends, starts, extract_segment), placeholder)

    return bind_once(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0),
        join_segments,
    )
