"""Tests that job results are recoverable after executor loss."""

import pytest

from scoreframe.llm import jobs
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
        jobs.chat_transcripts,
        jobs.deduplicated_passages,
        jobs.token_round_trip,
        jobs.source_mix,
        jobs.nearest_embeddings,
        jobs.near_duplicate_groups,
    ],
)
def test_result_is_unchanged_after_losing_all_shuffle_output(
    spark, data_root, like_large_data, job
):
    result_df = job(spark, str(data_root / "sf0.001"))
    expected = result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)
