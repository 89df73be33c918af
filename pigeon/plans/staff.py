"""The staff demo: a filter, a global aggregate and a left join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.operators.lookups import small_side
from pigeon.plans._shared import tables


def salary_threshold_filter(spark: SparkSession, folder: str, min_salary: int = 4000) -> DataFrame:
    """Employees whose salary reaches the threshold (inclusive; NULL dropped)."""
    return tables(spark, folder).employees.where(F.col("salary") >= F.lit(min_salary))


def salary_avg_max(spark: SparkSession, folder: str) -> DataFrame:
    """Average and maximum salary over all employees, NULLs ignored."""
    return tables(spark, folder).employees.agg(
        F.avg("salary").alias("avg_salary"), F.max("salary").alias("max_salary")
    )


def employees_departments_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee with its department's columns, NULL when none matches."""
    t = tables(spark, folder)
    d = small_side(
        t.departments.select(F.col("id").alias("department_id"), F.col("name").alias("department_name"))
    )
    e = t.employees
    return e.join(d, e["department"] == d["department_id"], "left").select(
        "id", "name", "salary", "department", "department_id", "department_name"
    )


def employees_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` employee rows, in no set order."""
    return tables(spark, folder).employees.limit(n)


def department_salary_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: head count, average and maximum salary, and its name.

    Employees are aggregated per department id before the join.
    """
    t = tables(spark, folder)
    per = t.employees.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
    )
    d = t.departments
    return d.join(per, d["id"] == per["department"], "left").select(
        d["id"].alias("department_id"),
        d["name"],
        F.coalesce(per["employees"], F.lit(0)).alias("employees"),
        "avg_salary",
        "max_salary",
    )


def employees_without_department(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose department is missing ('null') or unknown ('unknown')."""
    t = tables(spark, folder)
    e = t.employees
    ids = small_side(t.departments.select(F.col("id").alias("_id")))
    unknown = e.where(F.col("department").isNotNull()).join(
        ids, e["department"] == ids["_id"], "left_anti"
    )
    return e.where(F.col("department").isNull()).withColumn("reason", F.lit("null")).unionByName(
        unknown.withColumn("reason", F.lit("unknown"))
    )
