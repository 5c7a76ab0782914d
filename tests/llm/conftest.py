import pytest

from tests.llm.corpus import edge_case_documents
from tillhouse.execution import create_local_df


@pytest.fixture(scope="session")
def odd(spark):
    return edge_case_documents(spark)


def _write_synthetic_corpus(spark, output_dir, max_rows: int) -> str:
    labels = [
        (3, 1, 0),
        (3, 0, 1),
        (7, 0, 1),
        (8, 1, 0),
        (9, None, None),
        (None, 1, 1),
        (10, 1, 0),
        (999, 0, 1),
    ]
    pages = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "v", "<p>Short &amp; plain."),
    ]
    vectors = [
        (0, [1.0]),
        (100, None),
        (None, [1.0]),
        (1, [0.5]),
        (1, [0.5]),
        (2, [None]),
        (3, [float("nan")]),
    ]
    tables = {
        "documents": edge_case_documents(spark),
        "labels": create_local_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "pages": create_local_df(
            spark, pages, "page_id bigint, url string, html string"
        ).selectExpr("*", "1 AS text"),
        "benchmark": create_local_df(
            spark,
            [(1, None), (None, "Two words, ba ke")],
            "item_id bigint, text string",
        ),
        "embeddings": create_local_df(
            spark, vectors, "vec_id bigint, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        df.limit(max_rows).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    return _write_synthetic_corpus(spark, tmp_path_factory.mktemp("odd-corpus"), 100)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return _write_synthetic_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), 0)
