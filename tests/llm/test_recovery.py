import corpus_pipeline
from cifhouse.llm import queries
from tests.llm.corpus import to_multiset
from tests.support.failures import losing_shuffles


def test_results_are_unchanged_after_shuffle_output_loss(spark, datasets):
    jobs = corpus_pipeline.run, queries.shard_placement, queries.nearest_vectors
    expected = [to_multiset(job(spark, datasets["small"])) for job in jobs]
    with losing_shuffles(spark) as retried_stages:
        actual = [to_multiset(job(spark, datasets["small"])) for job in jobs]
    assert retried_stages and all(actual) and actual == expected
