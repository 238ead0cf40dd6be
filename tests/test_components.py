from pyspark.sql import functions as F

from tests.running import create_isolated_session
from tillhouse.operators.components import find_component_roots


def test_does_not_broadcast_neighbours_for_many_short_chains(spark):
    session = create_isolated_session(spark, {"spark.sql.maxBroadcastTableSize": "2m"})
    edges_df = (
        session.range(80_000)
        .filter(F.col("id") % 4 > 0)
        .withColumn("previous", F.col("id") - 1)
    )
    roots_df = find_component_roots(edges_df, "id", "previous")
    assert sorted(roots_df.collect()) == [
        (node, node - node % 4) for node in range(80_000) if node % 4
    ]
