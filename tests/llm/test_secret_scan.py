"""Test secret scanning against a reference built on Python's `re` module. All credentials here are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import assert_same_table, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.llm.queries import secret_findings
from tillhouse.llm.secret_scan import GENERIC_RULES, Rule, find_secrets, redact_secrets
from tillhouse.sources.store import TableStore

HEX_SECRET = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP" * 2
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "APIKEY",
    "=",
    ": ",
    "'",
    '"',
    " ",
    "\n",
    "😀",
    "é",
    "short",
    "AKIA",
    HEX_SECRET,
]
FRAGMENTS += [
    HEX_SECRET[1:],
    ACCESS_KEY,
    ACCESS_KEY[:-1],
    "long/enough+1",
    "ſecret",
    "secret = ",
]


def _reference_generic_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_counts_and_digests_match_reference_scan(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(200)]
    texts += [
        None,
        "",
        HEX_SECRET,
        HEX_SECRET,
        "token=token: abcdefghij",
        f"é token={HEX_SECRET} " * 20_000,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        to_sorted_tuples(secret_findings(spark, str(tmp_path))), texts, strict=True
    ):
        spans = _reference_generic_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(kind == rule.kind for kind, _, _ in spans) for rule in GENERIC_RULES
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    documents_df = documents(
        spark,
        [
            f'😀 Token = "{HEX_SECRET}"',
            f"{HEX_SECRET}api_key=made-up-key ftp://me:made-up@host",
        ],
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    first_spans = "assign:2:43,hex:11:43"
    second_spans = "hex:0:33,assign:32:51"
    assert to_sorted_tuples(
        secret_findings(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
    ) == [
        (0, hashlib.sha256(first_spans.encode()).hexdigest(), first_spans),
        (
            1,
            hashlib.sha256(second_spans.encode()).hexdigest(),
            f"{second_spans},url_password:61:68",
        ),
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def run_scan(history: list[tuple], rules: list[Rule]) -> tuple[list[tuple], int]:
        versions_df = create_local_df(
            spark, history, "path string, version int, text string"
        )
        findings = to_sorted_tuples(
            find_secrets(versions_df, str(tmp_path), rules),
            "path",
            "version",
            "findings.kind",
        )
        return (
            findings,
            TableStore(spark, str(tmp_path))["scans"]
            .selectExpr("sum(size(rule_versions))")
            .first()[0],
        )

    pin_rule = Rule("pin", r"pin (\d+)", 1, 4)
    longer_pin_rule = Rule("pin", r"pin (\d+)", 1, 6)
    hex_rule = GENERIC_RULES[2]
    history = [("a", 1, "pin 1234"), ("a", 2, "removed"), ("b", 1, "pin 1234")]
    initial_findings = [("a", 1, ["pin"]), ("a", 2, []), ("b", 1, ["pin"])]
    assert run_scan(history, [pin_rule, hex_rule]) == (initial_findings, 4)
    assert run_scan(history, [pin_rule, hex_rule]) == (initial_findings, 4)
    history += [("c", 1, HEX_SECRET), ("d", 1, "removed")]
    new_findings = [("c", 1, ["hex"]), ("d", 1, [])]
    assert run_scan(history, [pin_rule, hex_rule]) == (
        initial_findings + new_findings,
        6,
    )
    assert run_scan(history, [hex_rule, longer_pin_rule]) == (
        [("a", 1, []), ("a", 2, []), ("b", 1, []), *new_findings],
        9,
    )


def test_redacts_all_secrets_and_preserves_other_text(spark):
    key_block = f"-----BEGIN RSA PRIVATE KEY-----\n{'MadeUp+/' * 8}\n-----END RSA PRIVATE KEY-----"
    cases = {
        f'😀 token = "{HEX_SECRET}" é\n': '😀 token = "[SECRET]" é\n',
        f"{ACCESS_KEY} and {HEX_SECRET}": "[SECRET] and [SECRET]",
        f"secret=x{HEX_SECRET}y{HEX_SECRET}z!": "secret=[SECRET]!",
        f"before\n{key_block}\nafter": "before\n[SECRET]\nafter",
        "see ftp://me:made-up@example.com/": "see ftp://me:[SECRET]@example.com/",
        f"eyJ{'madeUp' * 2}.{'madeUp' * 2}.{'madeUp' * 2} ghp_{'madeUp' * 6}.": "[SECRET] [SECRET].",
        "password: short, http://example.com:8080/a@b": "password: short, http://example.com:8080/a@b",
    }
    redacted_df = redact_secrets(documents(spark, cases))
    assert [text for _, text in to_sorted_tuples(redacted_df)] == list(cases.values())
    assert find_secrets(redacted_df).where("size(findings) > 0").isEmpty()


def test_fully_redacts_multi_megabyte_text(spark):
    fillers = [" é😀 words\n" * (i % 700 + 1) for i in range(3000)]
    assert to_sorted_tuples(
        redact_secrets(documents(spark, [HEX_SECRET.join(fillers) + HEX_SECRET]))
    ) == [(0, "[SECRET]".join([*fillers, ""]))]


def test_redaction_preserves_clean_edge_case_rows_and_uses_no_python_udfs(odd):
    redacted_df = redact_secrets(odd)
    assert_same_table(redacted_df.drop("odd.name"), odd.drop("odd.name"))
    assert redacted_df.columns == odd.columns
    assert not re.search(
        "Python|Arrow|Pandas",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_findings_of_hot_blob_join_to_all_rows_without_skew(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    text_col = F.when(F.col("id") % 4 > 0, HEX_SECRET).otherwise(
        F.col("id").cast("string")
    )
    versions_df = spark.range(20_000).withColumns(
        {"text": text_col, "tags": F.create_map("id", "id")}
    )
    finding_counts_df = find_secrets(versions_df).select(
        F.spark_partition_id().alias("task"), F.size("findings").alias("n")
    )
    counts_per_partition = [
        n for _, n in finding_counts_df.groupBy("task").sum("n").collect()
    ]
    assert sum(counts_per_partition) == 15_000
    assert max(counts_per_partition) < 10_000
