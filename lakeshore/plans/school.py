"""School marks: conditional counts per student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.tables import read_table


def strong_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with fewer than ten marks of 2 and more than two marks of 5 (exact
    repeats once), from one grouped pass with conditional counts."""
    m = read_table(spark, data_dir, "student_marks").distinct()
    counts = m.groupBy("student_id").agg(F.count_if(F.col("mark") == 2).alias("num_2"),
                                         F.count_if(F.col("mark") == 5).alias("num_5"))
    return counts.where((F.col("num_2") < 10) & (F.col("num_5") > 2))


STRONG_STUDENTS_SQL = """
SELECT student_id, count(*) FILTER (WHERE mark = 2) AS num_2, count(*) FILTER (WHERE mark = 5) AS num_5
FROM (SELECT DISTINCT * FROM student_marks) GROUP BY student_id
HAVING count(*) FILTER (WHERE mark = 2) < 10 AND count(*) FILTER (WHERE mark = 5) > 2
"""
