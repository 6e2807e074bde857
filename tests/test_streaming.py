"""Streams of delivery files: whole files share a micro-batch, and later batches go on from the stored state."""

from refinery.session import fresh_dir
from refinery.sources.extracts import SCORES_SCHEMA
from refinery.streaming.catalogue import scores_table, start_scores
from refinery.streaming.keep_last import PARTITIONS, STATE_PARTITIONS, STATE_SETTINGS


def test_waiting_files_share_a_batch_and_older_files_override_nothing(spark):
    root = fresh_dir(spark, "stream")

    def land(*names):
        for name in names:
            made_up = {"anime_id": 1, "score": 5, "votes": int(name), "src_file": name, "src_line": 1}
            spark.createDataFrame([made_up], SCORES_SCHEMA).write.mode("append").parquet(f"{root}/landing")

    def stream():
        query = start_scores(spark, f"{root}/landing", root)
        query.awaitTermination()
        return [progress["numInputRows"] for progress in query.recentProgress if progress["numInputRows"]]

    before = [spark.conf.get(name, None) for name in STATE_SETTINGS]
    land("3", "5", "4")
    assert stream() == [3]
    land("2")
    assert stream() == [1]
    assert [row.votes for row in scores_table(spark, root).collect()] == [5]
    assert [spark.conf.get(name, None) for name in STATE_SETTINGS] == before


def test_state_is_split_into_few_stores_however_finely_the_session_shuffles(spark):
    root, before = fresh_dir(spark, "stream"), spark.conf.get(PARTITIONS)
    made_up = {"anime_id": 1, "score": 5, "votes": 2, "src_file": "1", "src_line": 1}
    spark.createDataFrame([made_up], SCORES_SCHEMA).write.parquet(f"{root}/landing")
    spark.conf.set(PARTITIONS, "300")
    try:
        query = start_scores(spark, f"{root}/landing", root)
        query.awaitTermination()
        assert spark.conf.get(PARTITIONS) == "300"
    finally:
        spark.conf.set(PARTITIONS, before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == STATE_PARTITIONS
    assert scores_table(spark, root).count() == 1
