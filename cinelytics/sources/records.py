"""Typed parsing of raw delimited record lines, with a quarantine of rejected lines.

Each parser returns ``(accepted, rejected)``: typed records keyed by ``line_no``, and
``(line_no, line, reason)`` for every line that cannot be typed. Parsing is a single
projection with built-in expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

STAFF_SEPARATOR = ", "
CAR_FIELDS = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin", "name"]
CAR_DOUBLE_FIELDS = ["mpg", "displacement", "horsepower", "weight", "acceleration"]
CAR_INT_FIELDS = ["cylinders", "model_year", "origin"]
MISSING = "NA"


def strip(col: Column) -> Column:
    """Removes white space at both ends."""
    return F.regexp_replace(col, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def _split(df: DataFrame, sep_regex: str) -> DataFrame:
    return df.select("line_no", "line", F.split(F.col("line"), sep_regex, -1).alias("_f"))


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def parse_staff(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``name, age, salary`` lines to (line_no, name, age bigint, salary double).

    Fields are separated by a comma and one space; further fields are ignored. age is
    a whole number and salary a decimal number, each after trimming.
    """
    f = _split(lines, STAFF_SEPARATOR)
    age_text, salary_text = strip(_field(1)), strip(_field(2))
    age = F.when(age_text.rlike(WHOLE_NUMBER), age_text.try_cast("bigint"))
    salary = F.when(salary_text.rlike(DECIMAL_NUMBER), salary_text.try_cast("double"))
    reason = (
        F.when(F.col("line") == "", "empty line")
        .when(F.size("_f") < 3, "fewer than three fields")
        .when(age.isNull(), "age is not a whole number")
        .when(salary.isNull(), "salary is not a number")
    )
    typed = f.select("line_no", "line", _field(0).alias("name"), age.alias("age"), salary.alias("salary"),
                     reason.alias("reason"))
    accepted = typed.where(F.col("reason").isNull()).select("line_no", "name", "age", "salary")
    rejected = typed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return accepted, rejected


def parse_cars(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headerless car lines to typed records; ``NA`` in a numeric field is null.

    A line is split at every comma and its fields trimmed; it must have exactly nine.
    """
    f = _split(lines, ",").withColumn("_f", F.transform("_f", strip))
    cols, bad = [], []
    for i, name in enumerate(CAR_FIELDS):
        text = _field(i)
        if name == "name":
            cols.append(text.alias(name))
            continue
        pattern, typ = (DECIMAL_NUMBER, "double") if name in CAR_DOUBLE_FIELDS else (WHOLE_NUMBER, "int")
        value = F.when(text.rlike(pattern), text.try_cast(typ))
        cols.append(value.alias(name))
        bad.append(F.when((text != MISSING) & value.isNull(), F.lit(f"{name} is not a number")))
    reason = F.when(F.size("_f") != len(CAR_FIELDS), F.lit("not nine fields")).otherwise(F.coalesce(*bad))
    typed = f.select("line_no", "line", *cols, reason.alias("reason"))
    accepted = typed.where(F.col("reason").isNull()).select("line_no", *CAR_FIELDS)
    rejected = typed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return accepted, rejected
