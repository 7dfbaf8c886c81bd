from pyspark.sql import functions as F

from segwise.plans import jobs


def test_replaced_tables_give_new_results(spark, sf001, tmp_path):
    """A second run in one session sees the tables as they are then, and nothing stays cached."""
    for name in ("works", "walkin_rows"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = spark.read.parquet(f"{sf001}/signup_rows.parquet")
    sizes = []
    for part in (rows, rows.where(F.col("row_num") < 20)):
        part.write.mode("overwrite").parquet(f"{tmp_path}/signup_rows.parquet")
        sizes.append((jobs.deidentified_scores(spark, str(tmp_path)).count(), jobs.customer_metrics(spark, str(tmp_path)).count()))
    assert sizes[0][0] == sizes[0][1] > sizes[1][0] == sizes[1][1]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
