"""Test poll history and report history under repeated and out-of-order runs."""

from datetime import date
from lobbylens.plans.history import PollHistory
from lobbylens.queries import inputs
from tests.support import assert_matches_sql, rows


def test_deduplicates_polls_across_out_of_order_merges_and_compactions(
    spark, sample_dir, tmp_path
):
    responses_df = inputs.responses(spark, sample_dir)
    for batch_id, compaction_day in [(2, 4), (0, None), (2, 11), (1, 11)]:
        history = PollHistory(spark, str(tmp_path))
        history.merge(responses_df.filter(f"poll_id % 3 = {batch_id}"))
        if compaction_day:
            history.compact(date(2024, 3, compaction_day))
    assert_matches_sql(history.read(), "compact_poll_history", sample_dir)
