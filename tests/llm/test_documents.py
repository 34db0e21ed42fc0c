from tests.llm.corpus import make_skewed_documents, get_executed_plan
from zonetally.llm.documents import KEY, salt_sort_key, select_with_key, without


def test_skewed_key_is_salted_whether_kept_or_dropped(spark, no_broadcasts):
    docs = make_skewed_documents(spark)
    for condition, expected_count in (
        ("doc_id < 100", 59_950),
        ("tags['no'] = 0", 30_000),
    ):
        remaining_docs = without(docs, select_with_key(docs.filter(condition)))
        assert (remaining_docs.columns, remaining_docs.count()) == (
            docs.columns,
            expected_count,
        )
        assert "_salt" in get_executed_plan(remaining_docs)


def test_distinct_texts_with_same_id_skip_salting_and_materialization(spark):
    keyed_docs = select_with_key(
        spark.range(60_000).selectExpr("bigint(NULL) AS doc_id", "string(id) AS text")
    )
    result, sort_key = salt_sort_key(keyed_docs)
    assert result is keyed_docs and sort_key == KEY
