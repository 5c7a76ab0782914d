"""Test that the cost of a small incremental secret scan depends on its input size, not on the size of the scan history."""

from tests.support import assert_same_table, to_sorted_tuples
from tillhouse.llm import secret_scan
from tillhouse.operators import versions


def _make_secret_documents(spark, start, end):
    # The passwords are fake test data.
    return spark.range(start, end).selectExpr(
        "id AS doc_id", "format_string('password=made-up-%04d', id) AS text"
    )


def test_aggregates_findings_only_for_input_blobs(spark, tmp_path, monkeypatch):
    secret_scan.find_secrets(_make_secret_documents(spark, 0, 500), str(tmp_path))
    original_findings_by_blob = secret_scan._findings_by_blob
    row_counts = []

    def spy_findings_by_blob(scans, rules):
        row_counts.append(scans.count())
        return original_findings_by_blob(scans, rules)

    monkeypatch.setattr(secret_scan, "_findings_by_blob", spy_findings_by_blob)
    pruned_df = secret_scan.find_secrets(
        _make_secret_documents(spark, 498, 503), str(tmp_path)
    )
    assert to_sorted_tuples(pruned_df, "doc_id", "findings.start", "findings.end") == [
        (n, [9], [21]) for n in range(498, 503)
    ]

    monkeypatch.setattr(versions, "MAX_BROADCAST_KEYS", 0)
    unpruned_df = secret_scan.find_secrets(
        _make_secret_documents(spark, 498, 503), str(tmp_path)
    )
    assert_same_table(
        *(
            df.selectExpr("doc_id", "inline(findings)")
            for df in (pruned_df, unpruned_df)
        )
    )
    assert row_counts == [5, 503]
