"""Connected components of a long chain of made-up ids."""

from pyspark.sql import functions as F

from ordermart.plans.graph import connected_components


def test_a_long_chain_is_one_component(spark):
    ids = spark.range(500).select("id")
    links = ids.select("id", F.explode(F.array("id", F.col("id") + 1)).alias("shared"))
    got = connected_components(ids, links, "id", "shared").collect()
    assert {(r.component_id, r.component_size) for r in got} == {(0, 500)} and len(got) == 500
