"""Classification analytics for labelled card-payment tables on Spark.

The package turns the classic fraud-model workflow -- read labelled exports,
split, scale, fit, score, evaluate -- into composable DataFrame operators:

* ``sources``    readers for the transaction tables, raw CSV export lines and
                 stored coefficient vectors;
* ``functions``  column expressions shared by every job (keyed uniforms,
                 stable softplus, dot products, token parsing);
* ``operators``  splits, scaling, linear objectives and trainers, forests,
                 exact nearest neighbours, model selection and metrics;
* ``plans``      the end-to-end jobs, each a function ``(spark, data_dir)``
                 returning a DataFrame;
* ``streaming``  Structured Streaming versions of ingestion and scoring.

Every pass over the data runs on Spark; only statistics, coefficients and
other results whose size does not grow with the data reach the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
