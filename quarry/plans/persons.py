"""Jobs over the landed person and employee lines (``person_lines``).

Every job starts from distinct lines of the relevant folder and format; the
folder/extension filter reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import json as J
from quarry.functions.aggregates import average_sql, register_average
from quarry.functions.text import literal_split, nfc, strip_whitespace
from quarry.operators.landing import append_new, merge_latest, read_latest
from quarry.operators.models import persisted
from quarry.session import work_dir
from quarry.sources import persons as P
from quarry.sources.tables import landed_lines, path_extension, path_file_date, path_folder

TABLE = "person_lines"


def _json_people(spark: SparkSession, folder: str) -> DataFrame:
    lines = landed_lines(spark, folder, TABLE, prefix="people/", suffix=".json")
    return P.json_people(lines)


def _employees(spark: SparkSession, folder: str, columns=("path", "line_no", "line")) -> DataFrame:
    lines = landed_lines(spark, folder, TABLE, prefix="employees/", suffix=".json", columns=columns)
    return P.employee_records(lines)


# --- JSON person records -------------------------------------------------------


def person_records(spark: SparkSession, folder: str, view: str = "person_records") -> DataFrame:
    """JSON person lines that are one object, typed by a declared record schema
    and registered as a named view for SQL.
    """
    recs = _json_people(spark, folder).where("is_object").select(
        "path", "line_no", "name", F.col("age").alias("age")
    )
    recs = recs.to(
        T.StructType(
            [
                T.StructField("path", T.StringType()),
                T.StructField("line_no", T.IntegerType()),
                T.StructField("name", T.StringType()),
                T.StructField("age", T.LongType()),
            ]
        )
    )
    recs.createOrReplaceTempView(view)
    return recs


def person_json_report(spark: SparkSession, folder: str) -> DataFrame:
    """Name, age, age + 1 and ``age > 21`` for every JSON person object line.

    Nulls never remove a row: a missing age gives null in both derived columns.
    """
    person_records(spark, folder, "person_records")
    return spark.sql(
        "SELECT path, line_no, name, age, try_add(age, 1) AS age_plus_one, age > 21 AS older_than_21 "
        "FROM person_records"
    )


def person_json_unparseable(spark: SparkSession, folder: str) -> DataFrame:
    """One row: count of JSON person lines left out because they are not one object."""
    return _json_people(spark, folder).agg(F.count_if(~F.col("is_object")).alias("unparseable"))


def person_age_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per age among JSON person objects; records without an integer age
    form the null group."""
    return (
        _json_people(spark, folder)
        .where("is_object")
        .groupBy("age")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def map_values(df: DataFrame, column: str, fn: Callable[[Column], Column], alias: str) -> DataFrame:
    """Apply a caller's Column function to one column, keeping the others.

    Passing a Column function keeps the work inside Spark's generated code;
    a pandas function can be wrapped with ``pandas_udf`` by the caller when no
    Column form exists.
    """
    return df.withColumn(alias, fn(F.col(column)))


def person_typed_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Bind JSON person objects to the record type (age int, name string) by
    name, then apply the caller's function ``age + 1``.
    """
    people = _json_people(spark, folder).where("is_object")
    bound = people.select("path", "line_no", F.col("age32").alias("age"), "name")
    bound = bound.select("path", "line_no", F.struct("age", "name").alias("r")).select(
        "path", "line_no", "r.*"
    )
    typed = bound.to(
        T.StructType([T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType())] + P.PERSON_RECORD.fields)
    )
    return map_values(typed, "age", lambda age: F.try_add(age, F.lit(1)), "age_next")


# --- Delimited person files ----------------------------------------------------


def person_csv_age_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average age of the ';' person files through the named SQL aggregate.

    Quotes do not protect a separator; a decimal age is truncated toward zero.
    """
    lines = landed_lines(spark, folder, TABLE, prefix="people/", suffix=".csv")
    rows = P.csv_people(lines).select("path", "line_no", P.csv_age(F.col("age_text")).alias("age"))
    rows.createOrReplaceTempView("person_csv")
    register_average(spark)
    return spark.sql(average_sql("person_csv", "age", ["path", "line_no"], "average_age"))


def average_age_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job title of the ';' person files: records, valid ages, mean and max age."""
    lines = landed_lines(spark, folder, TABLE, prefix="people/", suffix=".csv")
    rows = P.csv_people(lines).select("job", P.csv_age(F.col("age_text")).alias("age"))
    return rows.groupBy("job").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("age").alias("ages"),
        F.avg("age").alias("average_age"),
        F.max("age").alias("max_age"),
    )


def parse_named_fields(lines: DataFrame, names: str, separator: str = ",") -> tuple[DataFrame, DataFrame]:
    """Turn delimited lines into string columns named by a run-time string.

    ``names`` is a space-separated list of column names; the first field is
    kept unchanged and the others are trimmed.  Lines with fewer fields than
    names are rejected.  Returns ``(rows, rejected)``.
    """
    cols = names.split()
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in cols])
    fields = literal_split(F.col("line"), separator)
    enough = F.size(fields) >= len(cols)
    values = [F.get(fields, 0)] + [strip_whitespace(F.get(fields, i)) for i in range(1, len(cols))]
    rows = lines.where(enough).select("path", "line_no", *[v.alias(c) for v, c in zip(values, cols)])
    rows = rows.to(T.StructType([T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType())] + schema.fields))
    return rows, lines.where(~enough)


def person_text_name_query(spark: SparkSession, folder: str) -> DataFrame:
    """Text person lines as a table with run-time column names, queried by SQL."""
    lines = landed_lines(spark, folder, TABLE, prefix="people/", suffix=".txt")
    rows, _ = parse_named_fields(lines, "name age")
    rows.createOrReplaceTempView("people_text")
    return spark.sql("SELECT path, line_no, name, age FROM people_text")


def person_text_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """One row: number of text person lines with fewer than two fields."""
    lines = landed_lines(spark, folder, TABLE, prefix="people/", suffix=".txt")
    _, rejected = parse_named_fields(lines, "name age")
    return rejected.agg(F.count(F.lit(1)).alias("rejected"))


def typed_text_people(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Text person lines as typed records ``(name string, age int)``.

    Returns ``(records, rejected)``: a line needs two fields and an integer
    age within 32 bits.
    """
    lines = landed_lines(spark, folder, TABLE, prefix="people/", suffix=".txt")
    parsed = P.text_people(lines)
    age = P.integer_text_age(F.col("age_text"))
    ok = (F.col("fields") >= 2) & age.isNotNull()
    records = parsed.where(ok).select("path", "line_no", "name", age.alias("age"))
    return records, parsed.where(~ok).select("path", "line_no", "line")


def teenager_greetings(spark: SparkSession, folder: str) -> DataFrame:
    """'Name: <name>' for typed text records aged 13 to 19, selected by SQL."""
    records, _ = typed_text_people(spark, folder)
    records.createOrReplaceTempView("people_typed")
    return spark.sql(
        "SELECT path, line_no, concat('Name: ', name) AS greeting FROM people_typed "
        "WHERE age BETWEEN 13 AND 19"
    )


def teenager_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """One row: count of text person lines rejected by the typed parser."""
    _, rejected = typed_text_people(spark, folder)
    return rejected.agg(F.count(F.lit(1)).alias("rejected"))


# --- Landing ---------------------------------------------------------------------


def land_people(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Land ``people/`` lines into ``target/people`` (partitioned by file_date)
    and ``target/quarantine``.  Re-running with the same lines changes nothing.
    """
    conformed = P.conformed_people(lines)
    with persisted(conformed):
        accepted, quarantined = P.split_conformed(conformed)
        append_new(spark, accepted, f"{target}/people", ["path", "line_no"], ["file_date"])
        append_new(spark, quarantined, f"{target}/quarantine", ["path", "line_no"])


def ingest_person_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land all person files (JSON, CSV, text) into one conformed table."""
    target = target or work_dir(spark, "person_files")
    lines = landed_lines(spark, folder, TABLE, prefix="people/", columns=("path", "line_no", "line", "arrived_at"))
    land_people(spark, lines, target)
    return spark.read.parquet(f"{target}/people").select(*[f.name for f in P.PERSON_SCHEMA.fields])


def person_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Person lines rejected by the conformed-table rules, with the reason."""
    lines = landed_lines(spark, folder, TABLE, prefix="people/", columns=("path", "line_no", "line", "arrived_at"))
    return P.conform_people(lines)[1]


def employee_updates(lines: DataFrame) -> DataFrame:
    """Employee records usable for the keyed salary table (name trimmed, non-empty)."""
    recs = P.employee_records(lines)
    return recs.select(
        strip_whitespace(F.col("name")).alias("name"), "salary", "path", "line_no", "arrived_at"
    ).where(F.col("name").isNotNull() & (F.col("name") != ""))


def employee_salary_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Current salary per employee name: the latest arrival wins (then path, line)."""
    target = target or work_dir(spark, "salaries")
    lines = landed_lines(spark, folder, TABLE, prefix="employees/", suffix=".json",
                         columns=("path", "line_no", "line", "arrived_at"))
    key, order = ["name"], ["arrived_at", "path", "line_no"]
    merge_latest(spark, employee_updates(lines), f"{target}/table", key, order)
    return read_latest(spark, f"{target}/table", key, order).select("name", "salary", "path", "line_no", "arrived_at")


def latest_known(column: str) -> Column:
    """Aggregate: the non-null value of ``column`` on the latest line that has one."""
    return F.max(F.when(F.col(column).isNotNull(), F.struct("arrived_at", "path", "line_no", column)))[column].alias(column)


def current_profiles(people: DataFrame, salaries: DataFrame) -> DataFrame:
    """One row per trimmed name of either input: latest known age and job, and the salary.

    ``people`` has the landed person lines, ``salaries`` one row per name.  Order
    and repetition of the lines do not matter.
    """
    known = people.withColumns(
        {"name": strip_whitespace(F.col("name")), "job": F.when(F.col("job") != "", F.col("job"))}
    ).where("name != ''")
    latest = known.groupBy("name").agg(latest_known("age"), latest_known("job"))
    return latest.join(salaries.select("name", "salary"), "name", "full").select("name", "age", "job", "salary")


def person_current_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The current profile of every name in the person and employee files."""
    return current_profiles(ingest_person_files(spark, folder), employee_salary_upsert(spark, folder))


# --- Employee salaries -------------------------------------------------------------


def employee_salary_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average salary over all employee records via the named SQL aggregate."""
    _employees(spark, folder).createOrReplaceTempView("employees")
    register_average(spark)
    return spark.sql(average_sql("employees", "salary", ["path", "line_no"], "average_salary"))


def top_salaries(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` highest-paid employee records in a fixed order, ranked from 1."""
    top = (
        _employees(spark, folder)
        .orderBy(F.desc("salary"), F.asc_nulls_last("name"), "path", "line_no")
        .limit(n)
    )
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.desc("salary"), F.asc_nulls_last("name"), "path", "line_no"))
        .cast("int")
        .alias("rank"),
        "name",
        "salary",
        "path",
        "line_no",
    )


def highest_salary_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee record whose salary equals the largest salary, found in
    the same job through a scalar subquery."""
    _employees(spark, folder).createOrReplaceTempView("employee_salaries")
    return spark.sql(
        "SELECT path, line_no, name, salary FROM employee_salaries "
        "WHERE salary = (SELECT max(salary) FROM employee_salaries)"
    )


# --- Schema inference, names ---------------------------------------------------------


def infer_person_json_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys of the JSON person lines with their widest type and counts."""
    lines = landed_lines(spark, folder, TABLE, prefix="people/", suffix=".json")
    docs = lines.select(F.col("line"), J.parse(F.col("line")).alias("doc")).select(
        "line", "doc", J.is_object(F.col("doc")).alias("is_object")
    )
    corrupt = docs.where((F.col("line") != "") & ~F.col("is_object")).select(F.count(F.lit(1))).scalar()
    docs.where("is_object").createOrReplaceTempView("person_json_docs")
    keys = spark.sql(
        "SELECT e.key AS key_name, schema_of_variant(e.value) AS kind "
        "FROM person_json_docs, LATERAL variant_explode(doc) AS e"
    )
    numeric = F.col("kind").isin("BIGINT", "DOUBLE") | F.col("kind").startswith("DECIMAL")
    agg = keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("lines_with_key"),
        F.count_if(F.col("kind") != "VOID").alias("non_null_lines"),
        F.count_if(F.col("kind") == "BIGINT").alias("ints"),
        F.count_if(numeric).alias("numbers"),
        F.count_if(F.col("kind") == "BOOLEAN").alias("bools"),
    )
    nn = F.col("non_null_lines")
    kind = (
        F.when(nn == 0, "string")
        .when(F.col("ints") == nn, "bigint")
        .when(F.col("numbers") == nn, "double")
        .when(F.col("bools") == nn, "boolean")
        .otherwise("string")
    )
    return agg.select(
        "key_name", kind.alias("inferred_type"), "lines_with_key", "non_null_lines",
        corrupt.cast("bigint").alias("corrupt_lines"),
    )


def line_names(spark: SparkSession, folder: str) -> DataFrame:
    """The name of every person/employee line: ``source, file_date, name``.

    JSON: key "name" when a string; .csv: first ';' field, header excluded,
    quotes removed; .txt: first ',' field.  Names are trimmed, not yet
    normalised.
    """
    lines = landed_lines(spark, folder, TABLE)
    ext = path_extension(F.col("path"))
    top = path_folder(F.col("path"))
    doc = J.parse(F.col("line"))
    json_name = J.string_field(doc, "name")
    csv_name = F.get(P.csv_fields(F.col("line")), 0)
    txt_name = F.get(F.split(F.col("line"), ",", -1), 0)
    source = (
        F.when(top == "employees", "employees")
        .when(ext == "json", "json")
        .when(ext == "csv", "csv")
        .when(ext == "txt", "txt")
    )
    name = (
        F.when(ext == "json", json_name)
        .when((ext == "csv") & (F.col("line_no") != 1), csv_name)
        .when(ext == "txt", txt_name)
    )
    return lines.select(
        source.alias("source"), path_file_date(F.col("path")).alias("file_date"),
        strip_whitespace(name).alias("name"),
    ).where(F.col("source").isNotNull() & F.col("name").isNotNull() & (F.col("name") != ""))


def name_key(trimmed: Column) -> Column:
    """NFC-normalised, lower-cased name (input already trimmed)."""
    return F.lower(nfc(trimmed))


def person_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per normalised name and the number of sources it occurs in.

    Rows are first counted per exact (name, source), which collapses the
    skewed names map-side; only those distinct names pass through the
    Python normaliser.  No name has an empty key, as none is empty itself; a
    filter on the key would normalise the name of every line in the scan.
    """
    per_raw = line_names(spark, folder).groupBy("name", "source").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_raw.select(name_key(F.col("name")).alias("name_key"), "source", "n")
    return keyed.groupBy("name_key").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.countDistinct("source").cast("int").alias("sources"),
    )


def approx_distinct_person_names(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct normalised names per file date (HyperLogLog++)."""
    per_raw = line_names(spark, folder).select("file_date", "name").distinct()
    keyed = per_raw.select("file_date", name_key(F.col("name")).alias("name_key")).where(F.col("name_key") != "")
    return keyed.groupBy("file_date").agg(
        F.approx_count_distinct("name_key", rsd).cast("double").alias("distinct_names")
    )



# --- Reference SQL (DuckDB) ------------------------------------------------------------


PEOPLE_JSON_RECORDS_CTE = """
WITH lines AS (
  SELECT DISTINCT path, line_no, line FROM person_lines
  WHERE starts_with(path, 'people/') AND ends_with(path, '.json')
),
obj AS (
  SELECT path, line_no, doc AS line FROM (
    SELECT path, line_no, CASE WHEN json_valid(line) THEN line END AS doc FROM lines
  ) WHERE json_type(doc) = 'OBJECT'
),
recs AS (
  SELECT path, line_no,
         CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
         CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(line, '$.age') AS BIGINT) END AS age
  FROM obj
)
"""

PERSON_JSON_REPORT_SQL = PEOPLE_JSON_RECORDS_CTE + """
SELECT path, line_no, name, age, age + 1 AS age_plus_one, age > 21 AS older_than_21 FROM recs
"""

PERSON_AGE_COUNTS_SQL = PEOPLE_JSON_RECORDS_CTE + """
SELECT age, count(*)::BIGINT AS records FROM recs GROUP BY age
"""

PERSON_TYPED_INCREMENT_SQL = PEOPLE_JSON_RECORDS_CTE + """
SELECT path, line_no, age32 AS age, name, age32 + 1 AS age_next FROM (
  SELECT path, line_no, name,
         CASE WHEN age BETWEEN -2147483648 AND 2147483647 THEN age::INTEGER END AS age32
  FROM recs
)
"""

EMPLOYEES_CTE = """
WITH lines AS (
  SELECT DISTINCT path, line_no, line, arrived_at FROM person_lines
  WHERE starts_with(path, 'employees/') AND ends_with(path, '.json')
),
obj AS (
  SELECT path, line_no, arrived_at, doc AS line FROM (
    SELECT path, line_no, arrived_at, CASE WHEN json_valid(line) THEN line END AS doc FROM lines
  ) WHERE json_type(doc) = 'OBJECT'
),
emp_all AS (
  SELECT path, line_no, arrived_at,
         CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
         CASE WHEN json_type(line, '$.salary') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(line, '$.salary') AS BIGINT)
              WHEN json_type(line, '$.salary') = 'DOUBLE'
                THEN CAST(trunc(CAST(json_extract_string(line, '$.salary') AS DOUBLE)) AS BIGINT) END AS salary
  FROM obj
),
emp AS (SELECT * FROM emp_all WHERE salary IS NOT NULL)
"""

EMPLOYEE_SALARY_AVERAGE_SQL = EMPLOYEES_CTE + """
SELECT CAST(sum(salary) AS DOUBLE) / count(salary) AS average_salary FROM emp
"""

TOP_SALARIES_SQL = EMPLOYEES_CTE + """
SELECT row_number() OVER (ORDER BY salary DESC, name ASC NULLS LAST, path, line_no)::INTEGER AS rank,
       name, salary, path, line_no
FROM emp ORDER BY salary DESC, name ASC NULLS LAST, path, line_no LIMIT 20
"""

HIGHEST_SALARY_EMPLOYEES_SQL = EMPLOYEES_CTE + """
SELECT path, line_no, name, salary FROM emp WHERE salary = (SELECT max(salary) FROM emp)
"""

EMPLOYEE_SALARY_UPSERT_SQL = EMPLOYEES_CTE + """
SELECT name, salary, path, line_no, arrived_at FROM (
  SELECT trim(name) AS name, salary, path, line_no, arrived_at,
         row_number() OVER (PARTITION BY trim(name) ORDER BY arrived_at DESC, path DESC, line_no DESC) AS rn
  FROM emp WHERE name IS NOT NULL AND trim(name) <> ''
) WHERE rn = 1
"""

CSV_FIELDS_CTE = """
WITH lines AS (
  SELECT DISTINCT path, line_no, line FROM person_lines
  WHERE starts_with(path, 'people/') AND ends_with(path, '.csv') AND line_no <> 1 AND line <> ''
),
f AS (
  SELECT path, line_no,
         regexp_replace(trim(string_split(line, ';')[2]), '^"(.*)"$', '\\1') AS age_text,
         NULLIF(regexp_replace(trim(string_split(line, ';')[3]), '^"(.*)"$', '\\1'), '') AS job
  FROM lines
),
aged AS (
  SELECT path, line_no, job,
         CASE WHEN regexp_full_match(age_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN CAST(trunc(CAST(age_text AS DECIMAL(38, 9))) AS BIGINT) END AS age
  FROM f
)
"""

PERSON_CSV_AGE_AVERAGE_SQL = CSV_FIELDS_CTE + """
SELECT CAST(sum(age) AS DOUBLE) / count(age) AS average_age FROM aged
"""

AVERAGE_AGE_BY_JOB_SQL = CSV_FIELDS_CTE + """
SELECT job, count(*)::BIGINT AS records, count(age)::BIGINT AS ages,
       CAST(sum(age) AS DOUBLE) / count(age) AS average_age, max(age) AS max_age
FROM aged GROUP BY job
"""

TEXT_FIELDS_CTE = """
WITH lines AS (
  SELECT DISTINCT path, line_no, line FROM person_lines
  WHERE starts_with(path, 'people/') AND ends_with(path, '.txt')
),
f AS (
  SELECT path, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM lines
)
"""

PERSON_TEXT_NAME_QUERY_SQL = TEXT_FIELDS_CTE + """
SELECT path, line_no, parts[1] AS name, trim(parts[2]) AS age FROM f WHERE len(parts) >= 2
"""

TEENAGER_GREETINGS_SQL = TEXT_FIELDS_CTE + """
SELECT path, line_no, 'Name: ' || parts[1] AS greeting FROM f
WHERE len(parts) >= 2 AND regexp_full_match(trim(parts[2]), '[+-]?[0-9]+')
  AND TRY_CAST(trim(parts[2]) AS INTEGER) BETWEEN 13 AND 19
"""

INGEST_PERSON_FILES_SQL = """
WITH lines AS (
  SELECT DISTINCT path, line_no, line, arrived_at FROM person_lines
  WHERE starts_with(path, 'people/') AND line <> ''
),
docs AS (
  SELECT path, line_no, arrived_at, CASE WHEN json_valid(line) THEN line END AS doc
  FROM lines WHERE ends_with(path, '.json')
),
js AS (
  SELECT path, line_no, arrived_at, 'json' AS format,
         CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name,
         json_type(doc, '$.age') AS age_type,
         CASE WHEN json_type(doc, '$.age') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(doc, '$.age') AS INTEGER) END AS age,
         CASE WHEN json_type(doc, '$.job') = 'VARCHAR' THEN json_extract_string(doc, '$.job') END AS job
  FROM docs WHERE json_type(doc) = 'OBJECT'
),
js_ok AS (
  SELECT * FROM js WHERE name IS NOT NULL AND name <> '' AND (age_type IS NULL OR age_type = 'NULL' OR age IS NOT NULL)
),
cs AS (
  SELECT path, line_no, arrived_at, 'csv' AS format,
         regexp_replace(trim(string_split(line, ';')[1]), '^"(.*)"$', '\\1') AS name,
         NULLIF(regexp_replace(trim(string_split(line, ';')[2]), '^"(.*)"$', '\\1'), '') AS age_text,
         NULLIF(regexp_replace(trim(string_split(line, ';')[3]), '^"(.*)"$', '\\1'), '') AS job
  FROM lines WHERE ends_with(path, '.csv') AND line_no <> 1
),
tx AS (
  SELECT path, line_no, arrived_at, 'txt' AS format,
         trim(string_split(regexp_replace(line, ',+$', ''), ',')[1]) AS name,
         NULLIF(trim(string_split(regexp_replace(line, ',+$', ''), ',')[2]), '') AS age_text,
         NULL::VARCHAR AS job
  FROM lines WHERE ends_with(path, '.txt')
),
delimited AS (
  SELECT path, line_no, arrived_at, format, name,
         CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN TRY_CAST(age_text AS INTEGER) END AS age,
         age_text, job
  FROM (SELECT * FROM cs UNION ALL SELECT * FROM tx)
),
accepted AS (
  SELECT path, line_no, format, name, age, job, arrived_at FROM js_ok
  UNION ALL
  SELECT path, line_no, format, name, age, job, arrived_at FROM delimited
  WHERE name IS NOT NULL AND name <> '' AND (age_text IS NULL OR age IS NOT NULL)
)
SELECT path, line_no, format, name, age, job,
       CAST(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_date, arrived_at
FROM accepted
"""

PERSON_CURRENT_PROFILES_SQL = f"""
WITH people AS (
  SELECT * REPLACE (regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name) FROM ({INGEST_PERSON_FILES_SQL})
),
latest AS (
  SELECT name, arg_max(age, (arrived_at, path, line_no)) FILTER (age IS NOT NULL) AS age,
         arg_max(job, (arrived_at, path, line_no)) FILTER (job <> '') AS job
  FROM people WHERE name <> '' GROUP BY name
)
SELECT name, age, job, salary FROM latest FULL JOIN (SELECT name, salary FROM ({EMPLOYEE_SALARY_UPSERT_SQL})) USING (name)
"""

PERSON_NAME_COUNTS_SQL = """
WITH lines AS (
  SELECT path, line_no, line,
         CASE WHEN ends_with(path, '.json') AND json_valid(line) THEN line END AS doc
  FROM (SELECT DISTINCT path, line_no, line FROM person_lines)
),
named AS (
  SELECT CASE WHEN starts_with(path, 'employees/') THEN 'employees'
              WHEN ends_with(path, '.json') THEN 'json'
              WHEN ends_with(path, '.csv') THEN 'csv'
              WHEN ends_with(path, '.txt') THEN 'txt' END AS source,
         CASE WHEN ends_with(path, '.json') AND json_type(doc, '$.name') = 'VARCHAR'
                THEN json_extract_string(doc, '$.name')
              WHEN ends_with(path, '.csv') AND line_no <> 1
                THEN regexp_replace(trim(string_split(line, ';')[1]), '^"(.*)"$', '\\1')
              WHEN ends_with(path, '.txt') THEN string_split(line, ',')[1] END AS name
  FROM lines
),
keyed AS (
  SELECT source, lower(nfc_normalize(trim(name))) AS name_key FROM named
  WHERE source IS NOT NULL AND name IS NOT NULL
)
SELECT name_key, count(*)::BIGINT AS records, count(DISTINCT source)::INTEGER AS sources
FROM keyed WHERE name_key <> '' GROUP BY name_key
"""

INFER_PERSON_JSON_SCHEMA_SQL = """
WITH lines AS (
  SELECT DISTINCT path, line_no, line FROM person_lines
  WHERE starts_with(path, 'people/') AND ends_with(path, '.json')
),
docs AS (SELECT line, CASE WHEN json_valid(line) THEN line END AS doc FROM lines),
obj AS (SELECT doc AS line FROM docs WHERE json_type(doc) = 'OBJECT'),
kv AS (
  SELECT k AS key_name, json_type(line, '$."' || k || '"') AS t,
         json_extract_string(line, '$."' || k || '"') AS v
  FROM obj, unnest(json_keys(line)) AS u(k)
),
corrupt AS (
  SELECT count(*) AS c FROM docs
  WHERE line <> '' AND (doc IS NULL OR json_type(doc) <> 'OBJECT')
)
SELECT key_name,
       CASE WHEN count_if(t <> 'NULL') = 0 THEN 'string'
            WHEN count_if(t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v AS BIGINT) IS NOT NULL) = count_if(t <> 'NULL') THEN 'bigint'
            WHEN count_if(t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) = count_if(t <> 'NULL') THEN 'double'
            WHEN count_if(t = 'BOOLEAN') = count_if(t <> 'NULL') THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(*)::BIGINT AS lines_with_key,
       count_if(t <> 'NULL')::BIGINT AS non_null_lines,
       (SELECT c FROM corrupt)::BIGINT AS corrupt_lines
FROM kv GROUP BY key_name
"""
