import csv

from pyspark.sql import functions as F

from heliotel.functions.text import csv_fields


def test_fields_equal_those_of_a_csv_reader(spark):
    lines = ['"Sunday, May 5, 2024 8:10 PM MST",1.5,---,,"x"', '"a, b",1,2,', '"a",', '"a"', "a,b,,", "", ",", '1,"b, ""c""",3', '"","",x']
    found = spark.createDataFrame(list(enumerate(lines)), "i int, line string").select("i", csv_fields(F.col("line"))).collect()
    assert {r[0]: r[1] for r in found} == {i: next(csv.reader([line]), None) or [""] for i, line in enumerate(lines)}
