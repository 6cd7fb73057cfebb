from comparison import data_dir, normalized
from orderlens.plans.backfill import backfill_daily_metrics
from orderlens.sources.stored import read_archive, read_daily_table
from orderlens.streaming.consumer import DAILY_OUTPUTS


def test_rerun_replaces_its_own_output(spark, scratch):
    folder = data_dir("sf0.001")
    backfill_daily_metrics(spark, folder, scratch)
    first = {t: normalized(read_daily_table(spark, scratch, t).collect()) for t in DAILY_OUTPUTS}
    archived = read_archive(spark, scratch).count()
    backfill_daily_metrics(spark, folder, scratch)
    assert {t: normalized(read_daily_table(spark, scratch, t).collect()) for t in DAILY_OUTPUTS} == first
    assert read_archive(spark, scratch).count() == archived > 0
    assert all(first[t] for t in DAILY_OUTPUTS)
