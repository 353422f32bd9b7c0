import pytest
from pyspark.sql.functions import concat

from clusterframe.llm import compare_revisions, with_successors
from clusterframe.llm.revisions import _compute_digests_and_fingerprints
from clusterframe.sources.tables import read_table
from tests.frames import get_physical_plan
from tests.llm.brute_force import compare_edited_texts
from tests.llm.corpora import make_documents_df, to_sorted_tuples, make_edge_case_rows


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(20_000), [(1, "all alone here")], []], ids=len
)
def test_matches_brute_force_with_edge_cases_null_edits_and_conflicting_columns(
    spark, rows
):
    conflicting_columns = (
        f"'other' AS {name}" for name in ("edited", "edits", "fingerprint", "n_chars")
    )
    texts_df = with_successors(make_documents_df(spark, rows))
    texts_df = texts_df.selectExpr(
        "*", "nullif(substring(text, 9), '') AS `new.text`", *conflicting_columns
    )
    expected = compare_edited_texts(rows, lambda text, _: text[8:])
    assert to_sorted_tuples(
        compare_revisions(texts_df, "new.text")
    ) == to_sorted_tuples(expected)


def test_digests_and_fingerprints_share_one_text_shuffle(spark, data_dir):
    texts_df = with_successors(read_table(spark, data_dir, "documents"))
    result_df = _compute_digests_and_fingerprints(
        texts_df.withColumn("edited", concat("text", "next_text")), "edited"
    )
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "SinglePartition" not in final_plan
