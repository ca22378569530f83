from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from cupel.llm.decontamination import flag_contamination
from cupel.llm.substring_dedup import remove_repeated_passages
from cupel.llm.suffix_dedup import remove_repeated_bytes
from cupel.session import settings
from tests.llm.support import documents, generate_text, results
from tests.support import create_df

SHARED_TEXT = generate_text(1, 30)
NUM_COPIES = 600
# Disable broadcast joins and lower the AQE thresholds so a few hundred rows trigger skew splitting.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
}


def flag_shared(docs):
    benchmark = create_df(
        docs.sparkSession, [(1, SHARED_TEXT)], "item_id long, text string"
    )
    return flag_contamination(docs, benchmark)


@pytest.mark.parametrize(
    "operator, column, in_first, in_copies",
    [
        (flag_shared, "hit_words", list(range(1, 31)), list(range(30))),
        (remove_repeated_passages, "removed", [], [{"start": 0, "end": 30}]),
        (remove_repeated_bytes, "removed", [], [{"start": 0, "end": len(SHARED_TEXT)}]),
    ],
)
def test_skewed_key_is_split_across_tasks(spark, operator, column, in_first, in_copies):
    docs = documents(
        spark, [(1, f"first {SHARED_TEXT}"), *[(2, f"{SHARED_TEXT} last")] * NUM_COPIES]
    )
    with settings(spark, SKEW_JOIN_CONF):
        actual = results(
            operator(docs).withColumn("task", spark_partition_id()), column, "task"
        )
    assert [row[2] for row in actual if row[0] == 1] == [in_first]
    assert [row[2] for row in actual if row[0] == 2] == [in_copies] * NUM_COPIES
    assert max(Counter(row[3] for row in actual).values()) < NUM_COPIES / 2
