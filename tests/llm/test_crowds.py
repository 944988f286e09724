"""Large groups stay spread over tasks when, as on a large corpus, no side of a join is small."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.helpers import bag, make_df
from tests.llm.corpora import documents, generate_words
from viewtally.llm import jaccard, search
from viewtally.llm.crowds import Parts
from viewtally.llm.scratch import saved
from viewtally.operators.joins import BROADCAST_SETTING


@pytest.fixture(autouse=True)
def large_corpus_plans(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def track_rows_per_task(monkeypatch, module, step: str, *columns: str) -> Counter:
    """Count the rows that reach a module's NumPy ``step``, by some of their columns and by task."""
    seen, map_batches = Counter(), module.map_batches

    def counted(rows, task, ddl):
        if task.__name__ == step:
            seen.update(bag(rows.select(*columns, spark_partition_id())))
        return map_batches(rows, task, ddl)

    monkeypatch.setattr(module, "map_batches", counted)
    return seen


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_every_row_meets_its_group_in_one_small_part(spark, configure, broadcast_bytes):
    configure({BROADCAST_SETTING: broadcast_bytes})
    rows = spark.range(0, 9000, 1, 2).withColumn(
        "group", expr("if(id < 3000, 0, id DIV 3)")
    )
    parts = Parts(rows, "group", "part", lit(1), 50, saved)

    met = parts.dealt(rows, "id").join(
        parts.copied(rows.select("group").distinct()), parts.key
    )
    found = met.withColumn("task", spark_partition_id()).toPandas()

    assert sorted(found.id) == list(range(9000))
    assert found.groupby(parts.key).size().max() < 100
    assert found[found.group == 0].task.value_counts(normalize=True).max() < 0.3


def test_the_blocks_of_a_crowd_of_near_copies_are_multiplied_by_many_tasks(
    spark, monkeypatch
):
    rng = random.Random(0)
    blocks = track_rows_per_task(monkeypatch, jaccard, "settle")
    original = generate_words(rng, 100)
    docs = documents(
        spark, [(n, " ".join(original + generate_words(rng, 3))) for n in range(600)]
    )

    groups = jaccard.jaccard_components(docs, block_entries=3000)

    assert bag(groups, "component_id") == {(0,): 600}
    assert max(blocks.values()) < 0.3 * blocks.total()


def test_a_block_that_many_queries_want_is_read_by_several_tasks(spark, monkeypatch):
    visits = track_rows_per_task(monkeypatch, search, "visit", "block")
    vectors = make_df(
        spark, "vec_id LONG, vector ARRAY<LONG>", [(n, [1, 2]) for n in range(200)]
    )

    found = search.top_k_neighbours(
        vectors, col("vec_id") > 0, k=1, block_components=360
    )

    assert bag(found, "vec_id", "score") == {(0, 5): 199}
    assert min(Counter(block for block, _task in visits).values()) > 1
