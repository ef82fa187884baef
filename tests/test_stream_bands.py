"""Tests that LSH bands for new sets are computed without shuffling MinHash signatures."""

from tests.comparing import rows, get_shuffle_write_bytes
from trailsift.incremental import similarity
from trailsift.operators.minhash import MinHash
from trailsift.operators.similarity import user_sets
from trailsift.settings import MAX_BLOCK_ITEMS


def test_small_sets_are_shuffled_instead_of_signatures(spark, configure):
    configure({MAX_BLOCK_ITEMS.key: 50})
    visits_df = spark.range(500).selectExpr(
        "string(id) AS client",
        "explode(sequence(20 * id, 20 * id + if(id = 0, 200, 11))) url_id",
    )
    blocks_df = user_sets(visits_df).blocks
    bytes_before = get_shuffle_write_bytes(spark)
    actual_rows = rows(similarity._compute_bands(MinHash(), blocks_df))
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 500 * 200
    assert actual_rows == rows(MinHash().bands(blocks_df))
