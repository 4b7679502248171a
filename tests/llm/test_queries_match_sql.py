"""Compare corpus queries with their reference SQL, if any. All texts and hosts are synthetic."""

import pytest

from orderlens.llm import queries
from tests.comparison import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, generate_prose, write_corpus

QUERIES_WITH_REFERENCE_SQL = (
    queries.near_duplicates,
    queries.quality_rules,
    queries.url_verdicts,
    queries.benchmark_overlap,
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    question = generate_prose("question", 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(junk, range(4)),
        f"Home\n{generate_prose(1)}\n\n{generate_prose(1)}\n© Nobody",
        f"{generate_prose(2)} — {question} WHO goes… there?",
        f"{generate_prose(3)} More.",
    ]
    null_or_duplicate_id_rows = [
        (None, generate_prose(3)),
        (None, None),
        (3, generate_prose(3)),
        (3, "word"),
        (3, "word"),
    ]
    urls = [
        None,
        "",
        "none",
        "x://WWW.Example.com/en/?q",
        "x://example.com:80/en/",
        "x://net/es/",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[*enumerate(texts), *null_or_duplicate_id_rows],
        pages=[*enumerate(urls), *[(None, "x://a.example.com/en/1")] * 2],
        benchmark=[
            (1, question),
            (1, question),
            (10, "Who goes"),
            (None, "word"),
            (4, None),
        ],
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        query(spark, data_dir), queries.get_reference_sql(query.__name__), data_dir
    )
