"""Jobs over what employees earn: salary history and pay by job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.landing import merge_latest, read_latest
from quarry.operators.ranking import group_medians
from quarry.plans.persons import EMPLOYEES_CTE, PERSON_CURRENT_PROFILES_SQL, TABLE, employee_updates, person_current_profiles
from quarry.session import stored, work_dir
from quarry.sources.tables import landed_lines

RECORD_KEY, RECORD_ORDER = ["name", "arrived_at"], ["path", "line_no"]


def land_salaries(lines: DataFrame, target: str) -> None:
    """Add employee lines to the salary records in ``target``: one for each name and
    arrival, the last by path and line.  Landing the same lines again changes nothing."""
    merge_latest(lines.sparkSession, employee_updates(lines), target, RECORD_KEY, RECORD_ORDER)


def salary_periods(records: DataFrame) -> DataFrame:
    """Each period in which a name's salary stayed the same, from one change to the next.

    A name has at most one record for each landed file, so even the most frequent
    name is a small window.
    """
    by_name = Window.partitionBy("name").orderBy("arrived_at")
    before = F.lag("salary").over(by_name)
    changes = records.withColumn("_new", before.isNull() | (before != F.col("salary"))).where("_new")
    return changes.select(
        "name", "salary", F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(by_name).alias("valid_to")
    )


def employee_salary_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The salary periods of every employee after landing the employee files."""
    target = target or work_dir(spark, "salary_records")
    columns = ("path", "line_no", "line", "arrived_at")
    land_salaries(landed_lines(spark, folder, TABLE, prefix="employees/", suffix=".json", columns=columns), target)
    return salary_periods(read_latest(spark, target, RECORD_KEY, RECORD_ORDER))


def pay_of(profiles: DataFrame) -> DataFrame:
    """People, paid people, mean, median and top salary, and the top earner of each job.

    ``profiles`` has one row per name with job and salary; people without a job are a
    group of their own.  Of equal top earners the first by name counts.
    """
    paid = F.col("salary").isNotNull()
    top = F.min(F.when(paid, F.struct(F.bitwise_not("salary").alias("below"), "name")))
    totals = profiles.groupBy("job").agg(
        F.count("*").alias("people"), F.count("salary").alias("paid"),
        F.sum(F.col("salary").cast("decimal(38,0)")).alias("_sum"), top.alias("_top"),
    )
    medians = group_medians(profiles, "job", "salary").withColumnRenamed("job", "_job")
    return totals.join(medians, F.col("job").eqNullSafe(F.col("_job")), "left").select(
        "job", "people", "paid",
        F.try_divide(F.col("_sum").cast("double"), "paid").alias("average_salary"),
        F.col("median").alias("median_salary"),
        F.bitwise_not("_top.below").alias("top_salary"), F.col("_top.name").alias("top_earner"),
    )


def pay_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pay of each job title over the current profiles of all people."""
    return pay_of(stored(person_current_profiles(spark, folder), work_dir(spark, "profiles")))


# --- Reference SQL (DuckDB) ------------------------------------------------------------

EMPLOYEE_SALARY_HISTORY_SQL = EMPLOYEES_CTE + """
, records AS (
  SELECT trim(name) AS name, arrived_at, salary FROM emp WHERE trim(name) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(name), arrived_at ORDER BY path DESC, line_no DESC) = 1
),
changes AS (
  SELECT * FROM records
  QUALIFY lag(salary) OVER (PARTITION BY name ORDER BY arrived_at) IS DISTINCT FROM salary
)
SELECT name, salary, arrived_at AS valid_from, lead(arrived_at) OVER (PARTITION BY name ORDER BY arrived_at) AS valid_to
FROM changes
"""

PAY_BY_JOB_SQL = f"""
SELECT job, count(*)::BIGINT AS people, count(salary)::BIGINT AS paid, avg(salary) AS average_salary,
       median(salary)::DOUBLE AS median_salary, max(salary) AS top_salary,
       first(name ORDER BY salary DESC, name) FILTER (salary IS NOT NULL) AS top_earner
FROM ({PERSON_CURRENT_PROFILES_SQL}) GROUP BY job
"""
