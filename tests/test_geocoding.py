"""Victims count once for each geocode row, however often a ZIP was chosen."""

from incidentlens.operators.geocoding import attach_zip


def test_a_zip_chosen_twice_counts_once(spark):
    points = spark.createDataFrame([(34.0, -118.0), (34.0, -118.0)], "lat double, lon double")
    geocodes = spark.createDataFrame([(34.0, -118.0, 90001)], "lat double, lon double, zip_code int")
    zips = spark.createDataFrame([(90001,), (90001,)], "zip_code int")
    assert attach_zip(points, geocodes, zips).count() == 2
