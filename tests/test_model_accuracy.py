from pyspark.sql import functions as F

from freshcast.functions.predictions import truncate_toward_zero
from freshcast.jobs import models
from freshcast.jobs.features import training_tables


def test_models_beat_the_mean_of_their_training_labels(spark, medium_dir):
    """Per horizon, the squared error on held-out lines is below that of always forecasting the mean demand."""
    held_out = models.train_and_validate_horizons(spark, medium_dir)
    error = {r.horizon: r.mse for r in held_out.groupBy("horizon").agg(
        F.avg(F.pow(F.col("demand") - truncate_toward_zero(F.col("prediction")), 2)).alias("mse")).collect()}
    tables = dict(zip(("next_week", "two_weeks"), training_tables(spark, medium_dir).values()))
    for horizon, table in tables.items():
        rows = held_out.filter(F.col("horizon") == horizon)
        learned = table.join(rows.select("line_id"), "line_id", "left_anti") if "line_id" in rows.columns else table
        mean = learned.agg(F.avg("demand")).first()[0]
        assert error[horizon] < rows.agg(F.avg(F.pow(F.col("demand") - mean, 2))).first()[0], horizon
