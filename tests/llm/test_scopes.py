import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, raise_error

from clusterframe.llm import near_duplicates, table_scope, train_language_model
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.tables import stored
from clusterframe.sources.scratch import new_folder
from tests.llm.corpora import make_documents_df, get_input_dirs, random_text


@tidy
def doubled(rows):
    return stored(stored(rows).union(rows))


def test_scope_deletes_only_tables_it_created(spark, new_tables):
    existing_df = stored(spark.range(3))
    with table_scope() as scope:
        spark.range(4).write.parquet(external_path := new_folder(spark, "corpus"))
        doubled(existing_df.union(spark.read.parquet(external_path)))
        assert len(new_tables()) == 3
        scope.keep_only()
    assert (
        len(new_tables()) == 2
        and existing_df.count() + spark.read.parquet(external_path).count() == 7
    )


def test_scope_retains_tables_referenced_by_kept_result(spark, new_tables):
    with table_scope() as scope:
        max_id = stored(spark.range(3)).agg(F.max("id")).scalar()
        result_df = doubled(doubled(spark.range(5))).filter(col("id") <= max_id)
        scope.keep_only(result_df)
    assert len(new_tables()) == 2 and result_df.count() == 12


def test_scope_deletes_tables_on_failure(spark, new_tables):
    with pytest.raises(SparkRuntimeException, match="stop"), table_scope():
        stored(stored(spark.range(3)).filter(isnull(raise_error("stop"))))
    assert not new_tables()


def test_operators_and_models_retain_only_referenced_tables(spark, new_tables):
    docs = make_documents_df(
        spark, [(doc_id, random_text(40, doc_id // 2)) for doc_id in range(9)]
    ).distinct()
    duplicates_df = near_duplicates(docs)
    model = train_language_model(docs)
    assert new_tables() == get_input_dirs(duplicates_df) | get_input_dirs(model.shards)
    assert (
        len(new_tables()) == 2
        and model.score(docs).count() == duplicates_df.count() == 9
    )
