"""User profiles flattened from user documents, with basal metabolic rate and coded attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import json as J
from vitalframe.sources.documents import latest_versions, user_of

# Age buckets: (label, code, lowest age, highest age) on the truncated age; anything else is unknown (-1).
AGE_BUCKETS = [("<20", 0, 0, 19), ("20-29", 1, 20, 29), ("30-39", 2, 30, 39), ("40+", 3, 40, 200)]
# Sex texts coded 1.0 and 0.0; any other text codes as null.
MALE_TEXTS = ["Male", "male", "M"]
FEMALE_TEXTS = ["Female", "female", "F"]


def bmr(weight: Column, height: Column, age: Column, sex: Column) -> Column:
    """Mifflin-St Jeor basal metabolic rate in kcal/day, rounded half to even; null if a measure is null."""
    female = F.lower(F.trim(sex)).isin("female", "f")
    base = F.lit(10.0) * weight + F.lit(6.25) * height - F.lit(5.0) * age
    adjusted = base + F.when(F.coalesce(female, F.lit(False)), F.lit(-161.0)).otherwise(F.lit(5.0))
    return F.when(weight.isNotNull() & height.isNotNull() & age.isNotNull(), F.bround(adjusted, 0))


def age_bucket(age: Column) -> tuple[Column, Column]:
    """(label, code) of the truncated age."""
    whole = F.when(age.isNotNull(), F.when(age < 0, F.ceil(age)).otherwise(F.floor(age)))
    label, code = F.lit("unknown"), F.lit(-1)
    for name, enc, lo, hi in reversed(AGE_BUCKETS):
        inside = (whole >= lo) & (whole <= hi)
        label = F.when(inside, F.lit(name)).otherwise(label)
        code = F.when(inside, F.lit(enc)).otherwise(code)
    return label, code.cast("int")


def sex_code(sex: Column) -> Column:
    return F.when(sex.isin(*MALE_TEXTS), F.lit(1.0)).when(sex.isin(*FEMALE_TEXTS), F.lit(0.0)).cast("double")


def user_profiles(docs: DataFrame) -> DataFrame:
    """One row per user from the newest version of the user's document."""
    latest = latest_versions(docs, "users").select(user_of(F.col("doc_path")).alias("user_id"), J.parse(F.col("doc")).alias("_v"))
    prof = J.nested(F.col("_v"), "profile")
    flat = latest.select(
        "user_id",
        J.number_or_numeric_text(prof, "age").alias("age"),
        J.text(prof, "sex").alias("sex"),
        J.number_or_numeric_text(prof, "height_cm").alias("height"),
        J.number_or_numeric_text(prof, "weight_kg").alias("weight"),
    )
    label, code = age_bucket(F.col("age"))
    return flat.select(
        "user_id", "age", "sex", "height", "weight",
        bmr(F.col("weight"), F.col("height"), F.col("age"), F.col("sex")).alias("bmr"),
        label.alias("age_bucket"), code.alias("age_bucket_enc"), sex_code(F.col("sex")).alias("sex_encoded"),
    )


def user_profiles_at(spark, root: str) -> DataFrame:
    from vitalframe.session import read_table

    return user_profiles(read_table(spark, root, "app_documents"))
