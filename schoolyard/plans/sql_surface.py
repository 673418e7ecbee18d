"""The reports as Spark SQL views.

``register_report_views`` registers the ten tables and every standard report
(with its standard parameters) as temporary views named after them, so SQL
users can write ``SELECT * FROM points_change WHERE points_change < 0`` or
join reports with tables. The views are the DataFrame plans themselves, so
Catalyst optimises a query over them as one plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..sources.tables import Tables


def register_report_views(spark: SparkSession, folder: str) -> list[str]:
    """Register tables and reports as temporary views; returns the names."""
    from .. import jobs

    Tables(spark, folder).register_views()
    names = []
    for name, df in jobs.standard_reports(spark, folder).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
