"""Jobs over raw delimited record files: staff and car lines.

Parsing quarantines lines that cannot be typed; the quarantine is written next to the
results by the jobs that persist data, and is available to callers as a DataFrame.
Sampling and splitting use a seeded MD5 hash of ``line_no``, so a record's membership
never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.hashing import hash_bucket
from cinelytics.operators import features
from cinelytics.operators.ordering import dense_index
from cinelytics.session import materialize, new_work_dir
from cinelytics.sources.records import parse_cars, parse_staff
from cinelytics.sources.tables import read_table

SPLIT_SEED = 42
TEST_PERCENT = 20
#: Share of the records that a split by file order trains on.
TRAIN_PERCENT = 85
CATEGORICAL = ["cylinders", "model_year", "origin", "name"]
NUMERIC = ["displacement", "horsepower", "weight", "acceleration"]
SALARY_SQL = "SELECT * FROM EMPLOYEES WHERE SALARY > 3500"


def staff_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return parse_staff(read_table(spark, root, "staff_lines", "line_no", "line"))


def staff_records_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed (line_no, name, age, salary) staff records; rejected lines are written with a reason."""
    accepted, rejected = staff_records(spark, root)
    rejected.write.parquet(new_work_dir(spark, "staff-quarantine"))
    return accepted


def staff_salary_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Parses staff lines, filters them in SQL, stores them as Parquet and re-runs the
    filter on the stored data from a new session."""
    accepted, rejected = staff_records(spark, root)
    out = new_work_dir(spark, "staff")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    accepted.createOrReplaceTempView("employees")
    selected = spark.sql(SALARY_SQL)
    selected.write.mode("errorifexists").parquet(f"{out}/selected")
    accepted.select("age", "name", "salary", "line_no").write.mode("errorifexists").parquet(f"{out}/employees")
    fresh = spark.newSession()
    fresh.read.parquet(f"{out}/employees").createOrReplaceTempView("employees")
    return fresh.sql(SALARY_SQL).select("line_no", "name", "age", "salary")


def car_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return parse_cars(read_table(spark, root, "car_lines", "line_no", "line"))


def car_records_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed car records with nulls for NA; rejected lines are written with a reason."""
    accepted, rejected = car_records(spark, root)
    rejected.write.parquet(new_work_dir(spark, "car-quarantine"))
    return accepted


def complete_records(cars: DataFrame) -> DataFrame:
    return cars.where(F.col("mpg").isNotNull() & F.col("horsepower").isNotNull())


def complete_car_records(spark: SparkSession, root: str) -> DataFrame:
    """Car records with both mpg and horsepower present."""
    return complete_records(car_records(spark, root)[0])


def with_split(cars: DataFrame) -> DataFrame:
    """Adds ``bucket`` and ``split`` ('test' when bucket < 20) from a hash of line_no."""
    b = hash_bucket("line_no", seed=SPLIT_SEED)
    return cars.withColumn("bucket", b).withColumn(
        "split", F.when(F.col("bucket") < TEST_PERCENT, "test").otherwise("train")
    )


def car_row_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based index of the complete car records in line order."""
    return dense_index(complete_car_records(spark, root).select("line_no"), "line_no").select(
        "line_no", F.col("idx").cast("long")
    )


def car_file_order_split(spark: SparkSession, root: str) -> DataFrame:
    """Complete car records by position in the file: the first 85%, rounded down, are 'train', the rest 'test'."""
    index = materialize(car_row_index(spark, root), spark, "car-row-index")
    n_train = index.agg(F.floor(F.count("*") * TRAIN_PERCENT / 100).alias("_n_train"))
    split = F.when(F.col("idx") < F.col("_n_train"), "train").otherwise("test")
    return index.crossJoin(F.broadcast(n_train)).select("line_no", "idx", split.alias("split"))


def car_sample_20pct(spark: SparkSession, root: str) -> DataFrame:
    """Complete car records whose hash bucket of line_no is below 20."""
    return with_split(complete_car_records(spark, root)).where(F.col("bucket") < TEST_PERCENT).select(
        "line_no", "bucket"
    )


def car_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed car record labelled 'test' (bucket < 20) or 'train'."""
    return with_split(car_records(spark, root)[0]).select("line_no", "split")


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetical dense indices of the four categorical car columns."""
    return features.category_index(complete_car_records(spark, root), CATEGORICAL)


def car_one_hot_features(spark: SparkSession, root: str) -> DataFrame:
    """Four full one-hot blocks and four numeric columns per complete car record."""
    complete = complete_car_records(spark, root)
    index = materialize(features.category_index(complete, CATEGORICAL), spark, "category-index")
    return features.one_hot_features(complete, index, CATEGORICAL, NUMERIC, "mpg")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB).

STAFF_CTE = """
staff_f AS (SELECT line_no, line, string_split(line, ', ') AS f FROM staff_lines),
staff AS (
  SELECT line_no, f[1] AS name,
    CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS age,
    CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS salary
  FROM staff_f WHERE len(f) >= 3 AND line <> ''
)"""

STAFF_RECORDS_PARSE_SQL = f"""
WITH {STAFF_CTE}
SELECT line_no, name, age, salary FROM staff WHERE age IS NOT NULL AND salary IS NOT NULL
"""

STAFF_SALARY_SQL_JOB_SQL = f"""
WITH {STAFF_CTE}
SELECT line_no, name, age, salary FROM staff WHERE age IS NOT NULL AND salary IS NOT NULL AND salary > 3500
"""

CARS_CTE = """
car_f AS (SELECT line_no, list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM car_lines),
car_t AS (
  SELECT line_no,
    {fields}
  FROM car_f WHERE len(f) = 9
),
cars AS (SELECT * FROM car_t WHERE {valid})
"""


def _car_sql_parts() -> str:
    dbl, whole = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)", "[+-]?[0-9]+"
    fields, checks = [], []
    names = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin"]
    for i, n in enumerate(names, start=1):
        pattern, typ = (whole, "INTEGER") if n in ("cylinders", "model_year", "origin") else (dbl, "DOUBLE")
        fields.append(f"CASE WHEN regexp_full_match(f[{i}], '{pattern}') THEN TRY_CAST(f[{i}] AS {typ}) END AS {n}")
        checks.append(f"({n} IS NOT NULL OR f[{i}] = 'NA')")
    fields.append("f[9] AS name, f")
    return CARS_CTE.format(fields=",\n    ".join(fields), valid=" AND ".join(checks))


CARS_SQL_CTE = _car_sql_parts()
CAR_COLUMNS = "line_no, mpg, cylinders, displacement, horsepower, weight, acceleration, model_year, origin, name"
HASH_BUCKET_SQL = "(('0x' || substr(md5('42:' || line_no), 1, 8))::BIGINT % 100)::INTEGER"

CAR_RECORDS_PARSE_SQL = f"WITH {CARS_SQL_CTE} SELECT {CAR_COLUMNS} FROM cars"

COMPLETE_CAR_RECORDS_SQL = f"""WITH {CARS_SQL_CTE}
SELECT {CAR_COLUMNS} FROM cars WHERE mpg IS NOT NULL AND horsepower IS NOT NULL"""

CAR_ROW_INDEX_SQL = f"""WITH {CARS_SQL_CTE}
SELECT line_no, (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS idx
FROM cars WHERE mpg IS NOT NULL AND horsepower IS NOT NULL"""

CAR_FILE_ORDER_SPLIT_SQL = f"""WITH {CARS_SQL_CTE},
placed AS (
  SELECT line_no, (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS idx, count(*) OVER () AS n
  FROM cars WHERE mpg IS NOT NULL AND horsepower IS NOT NULL
)
SELECT line_no, idx, CASE WHEN idx < n * 85 // 100 THEN 'train' ELSE 'test' END AS split FROM placed"""

CAR_SAMPLE_20PCT_SQL = f"""WITH {CARS_SQL_CTE}
SELECT line_no, {HASH_BUCKET_SQL} AS bucket FROM cars
WHERE mpg IS NOT NULL AND horsepower IS NOT NULL AND {HASH_BUCKET_SQL} < 20"""

CAR_TRAIN_TEST_SPLIT_SQL = f"""WITH {CARS_SQL_CTE}
SELECT line_no, CASE WHEN {HASH_BUCKET_SQL} < 20 THEN 'test' ELSE 'train' END AS split FROM cars"""

CATEGORY_INDEX_SQL = f"""WITH {CARS_SQL_CTE},
complete AS (SELECT * FROM cars WHERE mpg IS NOT NULL AND horsepower IS NOT NULL),
vals AS (
  SELECT DISTINCT 'cylinders' AS "column", cylinders::VARCHAR AS value FROM complete
  UNION SELECT DISTINCT 'model_year', model_year::VARCHAR FROM complete
  UNION SELECT DISTINCT 'origin', origin::VARCHAR FROM complete
  UNION SELECT DISTINCT 'name', name FROM complete
)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value) - 1)::INTEGER AS idx
FROM vals WHERE value IS NOT NULL"""
