"""How often loading the catalog decodes its cells."""

from larder.plans.records import load_catalog


def test_a_catalog_cell_goes_through_one_decoding_pass(spark):
    flat = spark.createDataFrame([], "index long, source_index long, name string, ingredient array<string>, course_cuisine string, "
                                     "flavor string, small_image string, rating string, big_image string, ingredient_amount string")
    plan = load_catalog(flat.repartition(2)).recipes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
