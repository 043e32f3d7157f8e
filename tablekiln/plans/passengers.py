"""Jobs over the ship-passenger table: name and family features, bands,
missing-value reports and fills, encodings, tests and a survival model."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import checkpoint_table, col, nan_to_null
from ..functions import features as feat
from ..functions import text
from ..operators import encoding, missing, models, neighbours, outliers, profile, scaling, table
from ..sources.tables import read_table

TABLE = "passengers"
KEY = "PassengerId"


def passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored passenger table with NaN read as null."""
    return nan_to_null(read_table(spark, base_dir, TABLE))


def name_features(df: DataFrame) -> dict:
    """Name length, word count, Dr-token count and title, as expressions."""
    name = col("Name")
    return {"NEW_NAME_COUNT": text.char_count(name),
            "NEW_NAME_WORD_COUNT": text.word_count(name),
            "NEW_NAME_DR": text.prefix_token_count(name, "Dr"),
            "NEW_TITLE": text.title(name)}


def family_features() -> dict:
    """Cabin flag, family size, age times class and travelling-alone label, as expressions."""
    relatives = col("SibSp") + col("Parch")
    return {"NEW_CABIN_BOOL": feat.presence_flag(col("Cabin")),
            "NEW_FAMILY_SIZE": relatives + F.lit(1),
            "NEW_AGE_PCLASS": feat.product(col("Age"), col("Pclass")),
            "NEW_IS_ALONE": F.when(relatives == 0, F.lit("YES")).when(relatives > 0, F.lit("NO"))}


# Passenger age bands: young under 18, mature [18, 56), senior from 56.
AGE_BANDS = [feat.Band("young", None, 18), feat.Band("mature", 18, 56), feat.Band("senior", 56, None)]
# Bands crossed with sex: young up to 21, mature (21, 50), senior from 50.
SEX_AGE_BANDS = [feat.Band("young", None, 21, high_closed=True),
                 feat.Band("mature", 21, 50, low_closed=False),
                 feat.Band("senior", 50, None)]


def age_features() -> dict:
    """Age band and age band crossed with sex, as expressions."""
    age, sex = col("Age"), col("Sex")
    sex_ok = F.when(sex.isin("male", "female"), sex)
    return {"NEW_AGE_CAT": feat.range_bands(age, AGE_BANDS),
            "NEW_SEX_CAT": feat.cross_category(feat.range_bands(age, SEX_AGE_BANDS), sex_ok)}


def name_feature_table(spark, base_dir) -> DataFrame:
    """Name-derived features per passenger."""
    df = passengers(spark, base_dir)
    return df.select(KEY, *[c.alias(n) for n, c in name_features(df).items()])


def family_feature_table(spark, base_dir) -> DataFrame:
    """Cabin, family and class-derived features per passenger."""
    df = passengers(spark, base_dir)
    return df.select(KEY, *[c.alias(n) for n, c in family_features().items()])


def age_bands(spark, base_dir) -> DataFrame:
    """Age band and age-by-sex band per passenger."""
    df = passengers(spark, base_dir)
    return df.select(KEY, *[c.alias(n) for n, c in age_features().items()])


def title_summary(spark, base_dir) -> DataFrame:
    """Survival rate and age statistics per title found in the names."""
    df = passengers(spark, base_dir).withColumn("NEW_TITLE", text.title(col("Name")))
    return (df.where(F.col("NEW_TITLE").isNotNull()).groupBy("NEW_TITLE")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("Survived").alias("survival_mean"),
                 F.count("Age").alias("age_count"), F.avg("Age").alias("age_mean")))


def alone_ztest(spark, base_dir) -> DataFrame:
    """Two-proportion z-test: do passengers travelling alone survive at the same rate as families?"""
    df = passengers(spark, base_dir)
    return profile.proportion_ztest(df, (col("SibSp") + col("Parch")) == 0, col("Survived"),
                                    ("n_alone", "survived_alone", "n_family", "survived_family"))


def cabin_ztest(spark, base_dir) -> DataFrame:
    """Two-proportion z-test: do passengers with a recorded cabin survive at the same rate?"""
    df = passengers(spark, base_dir)
    return profile.proportion_ztest(df, col("Cabin").isNotNull(), col("Survived"),
                                    ("n_with", "survived_with", "n_without", "survived_without"))


def null_counts(spark, base_dir) -> DataFrame:
    """Missing and present counts of every column, as behind a completeness bar chart."""
    return profile.null_counts(passengers(spark, base_dir)).drop("n_rows")


def _any_null(df: DataFrame):
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | col(c).isNull()
    return cond


def incomplete_rows(spark, base_dir) -> DataFrame:
    """Passenger rows holding at least one missing value."""
    df = passengers(spark, base_dir)
    return df.where(_any_null(df))


def complete_rows(spark, base_dir) -> DataFrame:
    """Passenger rows with no missing value."""
    df = passengers(spark, base_dir)
    return df.where(~_any_null(df))


MAY_BE_MISSING = ["Age", "Cabin", "Embarked"]


def missing_flags(spark, base_dir) -> DataFrame:
    """0/1 missing-value flags for the columns that may be missing."""
    df = passengers(spark, base_dir)
    return missing.missing_flags(df, MAY_BE_MISSING).select(
        KEY, *[f"{c}_NA_FLAG" for c in MAY_BE_MISSING])


def missing_vs_target(spark, base_dir) -> DataFrame:
    """Survival rate and count where each incomplete column is missing and where present."""
    df = passengers(spark, base_dir)
    cols = [r["column_name"] for r in profile.null_counts(df).where("n_missing > 0").collect()]
    return missing.missing_vs_target(df, col("Survived"), cols)


def impute_mean(spark, base_dir) -> DataFrame:
    """Missing ages filled with the mean age."""
    df = passengers(spark, base_dir)
    return missing.SimpleImputer(["Age"], "mean").fit(df).transform(df).select(
        KEY, col("Age").cast("double").alias("Age"))


def impute_mode(spark, base_dir) -> DataFrame:
    """Missing values of low-cardinality text columns filled with their most frequent value."""
    df = passengers(spark, base_dir)
    cols = missing.low_cardinality_text(df, 10)
    out = missing.SimpleImputer(cols, "mode").fit(df).transform(df)
    return out.select(KEY, "Sex", "Embarked")


def age_by_sex_mean(spark, base_dir) -> DataFrame:
    """Missing ages filled with the mean age of the same sex."""
    df = passengers(spark, base_dir).select(KEY, "Sex", "Age")
    return missing.GroupImputer(["Age"], ["Sex"], "mean").fit(df).transform(df)


def age_by_title_median(spark, base_dir) -> DataFrame:
    """Missing ages filled with the median age of the same title."""
    df = passengers(spark, base_dir).select(KEY, text.title(col("Name")).alias("title"), "Age")
    return missing.GroupImputer(["Age"], ["title"], "median").fit(df).transform(df)


def label_encode(spark, base_dir) -> DataFrame:
    """Sex and port coded 0..k-1 in sorted order, missing as k."""
    df = passengers(spark, base_dir)
    model = encoding.LabelEncoder(["Sex", "Embarked"]).fit(df)
    return model.transform(df).select(KEY, "Sex_code", "Embarked_code")


def label_roundtrip(spark, base_dir) -> DataFrame:
    """Sex and port coded and decoded back, showing the coding is invertible."""
    df = passengers(spark, base_dir)
    model = encoding.LabelEncoder(["Sex", "Embarked"]).fit(df)
    coded = model.transform(df)
    return coded.select(
        KEY, "Sex", "Sex_code", model.decode(F.col("Sex_code"), "Sex").alias("Sex_decoded"),
        "Embarked", "Embarked_code",
        model.decode(F.col("Embarked_code"), "Embarked").alias("Embarked_decoded"))


def one_hot(spark, base_dir) -> DataFrame:
    """Port and class as 0/1 columns, first level of each dropped."""
    df = passengers(spark, base_dir).select(KEY, "Embarked", "Pclass")
    return encoding.OneHotEncoder(["Embarked", "Pclass"], drop_first=True).fit(df).transform(df)


def distinct_counts(spark, base_dir) -> DataFrame:
    """Distinct values of every column, without and with missing counted as a value."""
    return profile.distinct_counts(passengers(spark, base_dir)).select(
        "column_name", "n_distinct", "n_distinct_with_null")


def group_survival(spark, base_dir) -> DataFrame:
    """Survival rate, count and age statistics per class and sex."""
    df = passengers(spark, base_dir).where(col("Pclass").isNotNull() & col("Sex").isNotNull())
    return df.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("n"), F.avg("Survived").alias("survival_rate"),
        F.avg("Age").alias("age_mean"), F.count("Age").alias("age_count"))


def age_scaling_summary(spark, base_dir) -> DataFrame:
    """Age beside its standard, robust and min-max scaled copies: the same shape in other units."""
    df = passengers(spark, base_dir)
    for name, scaler in (("standard", scaling.StandardScaler), ("robust", scaling.RobustScaler),
                         ("min_max", scaling.MinMaxScaler)):
        df = scaler(["Age"], output={"Age": f"Age_{name}_scaler"}).fit(df).transform(df)
    ages = table.select_by_name(df, "Age")
    return profile.numeric_summary(ages, ages.columns, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99])


@F.pandas_udf(T.StringType())
def plain_surname(names: pd.Series) -> pd.Series:
    """The surname's basic letters in lower case, so that spellings with and without accents agree."""
    apart = names.str.split(",").str[0].str.lower().str.normalize("NFD")
    return apart.str.replace("[^a-z]", "", regex=True)


@F.pandas_udf(T.StringType())
def party_key(surnames: pd.Series, tickets: pd.Series) -> pd.Series:
    """Surname and the ticket's number, or the whole ticket if it ends in none."""
    number = tickets.str.extract("([0-9]+)$", expand=False)
    return surnames + "/" + number.where(number.notna(), tickets)


def parties(spark, base_dir) -> DataFrame:
    """Passengers who share a surname and a ticket number travelled as one
    party: its size and how many of it survived, for every passenger."""
    df = passengers(spark, base_dir).select(KEY, "Name", "Ticket", "Survived")
    keyed = table.apply_rows(table.apply_values(df, "Name", plain_surname), ["Name", "Ticket"], party_key, "party")
    keyed = checkpoint_table(keyed.select(KEY, "party", "Survived"))
    sizes = keyed.groupBy("party").agg(F.count(F.lit(1)).alias("party_size"), F.sum("Survived").alias("party_survived"))
    return keyed.join(sizes, "party").select(KEY, "party", "party_size", "party_survived")


def boxplot(spark, base_dir) -> DataFrame:
    """Box-plot numbers of age and fare: quartiles, whiskers and points beyond."""
    return profile.boxplot_stats(passengers(spark, base_dir), ["Age", "Fare"])


def head_tail(spark, base_dir, n: int = 5) -> DataFrame:
    """The first and last five passengers by id."""
    raw = read_table(spark, base_dir, TABLE)
    head = raw.orderBy(F.asc(KEY)).limit(n).select(F.lit("head").alias("position"), *raw.columns)
    tail = raw.orderBy(F.desc(KEY)).limit(n).select(F.lit("tail").alias("position"), *raw.columns)
    return head.unionByName(tail)


def outlier_rows(spark, base_dir) -> DataFrame:
    """Passengers whose fare lies outside the interquartile fences, with the side."""
    df = passengers(spark, base_dir)
    f = outliers.fit_fences(df, ["Fare"])["Fare"]
    side = F.when(outliers.below(col("Fare"), f), F.lit("low")).when(
        outliers.above(col("Fare"), f), F.lit("high"))
    return df.select(KEY, "Fare", side.alias("side")).where(F.col("side").isNotNull())


RF_FEATURES = ["Pclass", "SibSp", "Parch", "Fare", "Age", "SEX_MALE"]


def random_forest(spark, base_dir) -> DataFrame:
    """Hold out 30% by keyed hash, fill Age with the training median, fit a
    100-tree forest on the rest and predict the held-out passengers."""
    df = passengers(spark, base_dir).withColumn(
        "SEX_MALE", (col("Sex") == "male").cast("int"))
    flagged = models.test_flags(df, KEY, 17, 0.3)
    train, test = flagged.where(~F.col("is_test")), flagged.where(F.col("is_test"))
    filler = missing.SimpleImputer(["Age"], "median").fit(train)
    train, test = filler.transform(train), filler.transform(test)
    _, pred = models.fit_predict(models.random_forest(), train, test, RF_FEATURES, "Survived")
    return pred.select(KEY, "Survived", F.col("prediction").cast("int").alias("prediction"))


KNN_BASE = ["Survived", "Pclass", "SibSp", "Parch", "Fare"]


def similarity_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """The key, age and features by which passengers are compared, min-max
    scaled over all rows, and the features' names."""
    enc = encoding.OneHotEncoder(["Sex", "Embarked"], drop_first=True).fit(df)
    feats = KNN_BASE + enc.output_columns()
    wide = enc.transform(df.select(KEY, "Age", *KNN_BASE, "Sex", "Embarked"))
    return scaling.MinMaxScaler(feats).fit(wide).transform(wide), feats


def knn_age_fill(spark, base_dir, k: int = 5) -> DataFrame:
    """Fill missing ages from the k most similar passengers on min-max scaled
    features (scaling fitted on all rows), shown beside the original."""
    df = passengers(spark, base_dir)
    scaled, feats = similarity_features(df)
    filled = neighbours.knn_impute(scaled, KEY, "Age", feats, k)
    rows = df.where(col("Age").isNull()).select(KEY, "Age")
    return rows.join(filled, KEY, "left").select(KEY, "Age", F.col("filled").alias("age_imputed_knn"))


FILL_METHODS = ["mean", "median", "sex_mean", "title_median", "knn"]


def age_fill_comparison(spark, base_dir, k: int = 5) -> DataFrame:
    """How far five ways of filling ages miss the known ones. Each known age is
    hidden and filled from passengers whose id ends in another digit."""
    df = passengers(spark, base_dir)
    scaled, feats = similarity_features(df)
    # An age may serve the nine digits other than its own: one copy for each.
    digit = F.abs(col(KEY) % 10).cast("int")
    known = scaled.where("Age is not null").join(
        df.select(KEY, "Sex", text.title(col("Name")).alias("title")), KEY).withColumn("digit", digit)
    known = checkpoint_table(known.withColumnRenamed("Age", "hidden").withColumn("Age", F.lit(None).cast("double")))
    others = F.expr("filter(sequence(0, 9), d -> d <> digit)")
    donors = known.withColumn("Age", F.col("hidden").cast("double")).withColumn("digit", F.explode(others))

    tested = known.select(KEY, "hidden", "digit", "Sex", "title")
    for method, by, statistic in (("mean", [], "mean"), ("median", [], "median"), ("sex_mean", ["Sex"], "mean"),
                                  ("title_median", ["title"], "median")):
        filler = missing.GroupImputer(["Age"], ["digit", *by], statistic).fit(donors)
        tested = filler.transform(tested.withColumn("Age", F.lit(None).cast("double"))).withColumnRenamed("Age", method)

    asked_and_given = known.union(known.withColumn("Age", F.col("hidden").cast("double")))
    near = neighbours.knn_impute(asked_and_given, KEY, "Age", feats, k, apart="digit")
    tested = tested.join(near.withColumnRenamed("filled", "knn"), KEY, "left")

    misses = tested.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("method"), (F.col(m) - F.col("hidden")).alias("miss")) for m in FILL_METHODS])))
    found = misses.groupBy("method").agg(
        F.count(F.lit(1)).alias("n_test"), F.count("miss").alias("n_filled"), F.avg(F.abs("miss")).alias("mae"),
        F.sqrt(F.avg(F.col("miss") * F.col("miss"))).alias("rmse"))
    return spark.createDataFrame([(m,) for m in FILL_METHODS], "method string").join(found, "method", "left") \
        .na.fill(0, ["n_test", "n_filled"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the test suite compares each job with its statement.

# Unicode white space (Java's \p{IsWhite_Space}) as an RE2 character class.
UNICODE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

PASSENGERS_CTE = """
p AS (SELECT * REPLACE (CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age,
                        CASE WHEN isnan(Fare) THEN NULL ELSE Fare END AS Fare)
      FROM passengers)"""

NAME_FEATURES_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT PassengerId, CAST(length(Name) AS INTEGER) AS NEW_NAME_COUNT,
       CAST(len(string_split(Name, ' ')) AS INTEGER) AS NEW_NAME_WORD_COUNT,
       CAST(len(list_filter(regexp_split_to_array(Name, '{UNICODE_SPACE}'), lambda t: starts_with(t, 'Dr')))
            AS INTEGER) AS NEW_NAME_DR,
       CASE WHEN regexp_matches(Name, ' ([A-Za-z]+)\\.') THEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) END
            AS NEW_TITLE
FROM p"""

FAMILY_FEATURES_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT PassengerId, CAST(Cabin IS NOT NULL AS INTEGER) AS NEW_CABIN_BOOL,
       SibSp + Parch + 1 AS NEW_FAMILY_SIZE, Age * Pclass AS NEW_AGE_PCLASS,
       CASE WHEN SibSp + Parch = 0 THEN 'YES' WHEN SibSp + Parch > 0 THEN 'NO' END AS NEW_IS_ALONE
FROM p"""

AGE_BANDS_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT PassengerId,
       CASE WHEN Age < 18 THEN 'young' WHEN Age < 56 THEN 'mature' WHEN Age >= 56 THEN 'senior' END
            AS NEW_AGE_CAT,
       CASE WHEN Sex IN ('male', 'female') THEN
            CASE WHEN Age <= 21 THEN 'young' WHEN Age < 50 THEN 'mature' WHEN Age >= 50 THEN 'senior' END
            || Sex END AS NEW_SEX_CAT
FROM p"""

TITLE_SUMMARY_SQL = f"""
WITH {PASSENGERS_CTE},
t AS (SELECT *, CASE WHEN regexp_matches(Name, ' ([A-Za-z]+)\\.')
                     THEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) END AS NEW_TITLE FROM p)
SELECT NEW_TITLE, count(*) AS n, avg(Survived) AS survival_mean, count(Age) AS age_count,
       avg(Age) AS age_mean
FROM t WHERE NEW_TITLE IS NOT NULL GROUP BY NEW_TITLE"""


def _ztest_sql(cond: str, names) -> str:
    n1, s1, n2, s2 = names
    return f"""
WITH {PASSENGERS_CTE},
g AS (SELECT count(*) FILTER (WHERE {cond}) AS {n1},
             CAST(coalesce(sum(Survived) FILTER (WHERE {cond}), 0) AS BIGINT) AS {s1},
             count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS {n2},
             CAST(coalesce(sum(Survived) FILTER (WHERE NOT coalesce({cond}, false)), 0) AS BIGINT) AS {s2}
      FROM p),
z AS (SELECT *, CASE WHEN {n1} > 0 AND {n2} > 0 AND ({s1} + {s2}) > 0 AND ({s1} + {s2}) < ({n1} + {n2})
                THEN ({s1} / {n1} - {s2} / {n2}) /
                     sqrt((({s1} + {s2}) / ({n1} + {n2})) * (1 - ({s1} + {s2}) / ({n1} + {n2}))
                          * (1.0 / {n1} + 1.0 / {n2})) END AS z FROM g),
t AS (SELECT *, 1.0 / (1.0 + 0.3275911 * abs(z) / sqrt(2)) AS t FROM z)
SELECT {n1}, {s1}, {n2}, {s2}, z,
       t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
         * exp(-(abs(z) / sqrt(2)) * (abs(z) / sqrt(2))) AS p_value
FROM t"""


ALONE_ZTEST_SQL = _ztest_sql("SibSp + Parch = 0", ("n_alone", "survived_alone", "n_family", "survived_family"))
CABIN_ZTEST_SQL = _ztest_sql("Cabin IS NOT NULL", ("n_with", "survived_with", "n_without", "survived_without"))

NULL_COUNTS_SQL = f"""
WITH {PASSENGERS_CTE},
m AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM p) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
SELECT column_name, n_missing, (SELECT count(*) FROM p) - n_missing AS n_present, n_missing > 0 AS any_missing
FROM m"""

INCOMPLETE_ROWS_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT * FROM p WHERE PassengerId IS NULL OR Survived IS NULL OR Pclass IS NULL OR Name IS NULL OR Sex IS NULL
   OR Age IS NULL OR SibSp IS NULL OR Parch IS NULL OR Ticket IS NULL OR Fare IS NULL OR Cabin IS NULL
   OR Embarked IS NULL"""

COMPLETE_ROWS_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT * FROM p WHERE NOT (PassengerId IS NULL OR Survived IS NULL OR Pclass IS NULL OR Name IS NULL
   OR Sex IS NULL OR Age IS NULL OR SibSp IS NULL OR Parch IS NULL OR Ticket IS NULL OR Fare IS NULL
   OR Cabin IS NULL OR Embarked IS NULL)"""

MISSING_FLAGS_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT PassengerId, CAST(Age IS NULL AS INTEGER) AS Age_NA_FLAG, CAST(Cabin IS NULL AS INTEGER) AS Cabin_NA_FLAG,
       CAST(Embarked IS NULL AS INTEGER) AS Embarked_NA_FLAG
FROM p"""

MISSING_VS_TARGET_SQL = f"""
WITH {PASSENGERS_CTE},
rows_ AS (SELECT Survived AS _t, * EXCLUDE (Survived), Survived FROM p),
f AS (UNPIVOT (SELECT _t, CAST(COLUMNS(* EXCLUDE (_t)) IS NULL AS INTEGER) FROM rows_)
      ON COLUMNS(* EXCLUDE (_t)) INTO NAME column_name VALUE flag),
incomplete AS (SELECT column_name FROM f GROUP BY column_name HAVING max(flag) = 1)
SELECT column_name, flag, avg(_t) AS target_mean, count(*) AS n
FROM f JOIN incomplete USING (column_name) GROUP BY column_name, flag"""

IMPUTE_MEAN_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT PassengerId, coalesce(Age, (SELECT avg(Age) FROM p)) AS Age FROM p"""

IMPUTE_MODE_SQL = f"""
WITH {PASSENGERS_CTE},
ms AS (SELECT (SELECT Sex FROM p WHERE Sex IS NOT NULL GROUP BY Sex ORDER BY count(*) DESC, Sex LIMIT 1) AS s,
              (SELECT Embarked FROM p WHERE Embarked IS NOT NULL GROUP BY Embarked
               ORDER BY count(*) DESC, Embarked LIMIT 1) AS e)
SELECT PassengerId, coalesce(Sex, s) AS Sex, coalesce(Embarked, e) AS Embarked FROM p, ms"""

AGE_BY_SEX_MEAN_SQL = f"""
WITH {PASSENGERS_CTE},
m AS (SELECT Sex, avg(Age) AS fill FROM p WHERE Sex IS NOT NULL GROUP BY Sex)
SELECT PassengerId, Sex, coalesce(Age, fill) AS Age FROM p LEFT JOIN m USING (Sex)"""

AGE_BY_TITLE_MEDIAN_SQL = f"""
WITH {PASSENGERS_CTE},
t AS (SELECT PassengerId, CASE WHEN regexp_matches(Name, ' ([A-Za-z]+)\\.')
                          THEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) END AS title, Age FROM p),
m AS (SELECT title, median(Age) AS fill FROM t WHERE title IS NOT NULL GROUP BY title)
SELECT PassengerId, title, coalesce(Age, fill) AS Age FROM t LEFT JOIN m USING (title)"""

LABEL_ENCODE_SQL = f"""
WITH {PASSENGERS_CTE},
s AS (SELECT Sex AS level, CAST(row_number() OVER (ORDER BY Sex) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT Sex FROM p WHERE Sex IS NOT NULL)),
e AS (SELECT Embarked AS level, CAST(row_number() OVER (ORDER BY Embarked) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT Embarked FROM p WHERE Embarked IS NOT NULL))
SELECT PassengerId,
       CASE WHEN p.Sex IS NULL THEN CAST((SELECT count(*) FROM s) AS INTEGER) ELSE s.code END AS Sex_code,
       CASE WHEN p.Embarked IS NULL THEN CAST((SELECT count(*) FROM e) AS INTEGER) ELSE e.code END AS Embarked_code
FROM p LEFT JOIN s ON p.Sex = s.level LEFT JOIN e ON p.Embarked = e.level"""

LABEL_ROUNDTRIP_SQL = f"""
WITH {PASSENGERS_CTE},
s AS (SELECT Sex AS level, CAST(row_number() OVER (ORDER BY Sex) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT Sex FROM p WHERE Sex IS NOT NULL)),
e AS (SELECT Embarked AS level, CAST(row_number() OVER (ORDER BY Embarked) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT Embarked FROM p WHERE Embarked IS NOT NULL))
SELECT PassengerId, p.Sex,
       CASE WHEN p.Sex IS NULL THEN CAST((SELECT count(*) FROM s) AS INTEGER) ELSE s.code END AS Sex_code,
       p.Sex AS Sex_decoded, p.Embarked,
       CASE WHEN p.Embarked IS NULL THEN CAST((SELECT count(*) FROM e) AS INTEGER) ELSE e.code END AS Embarked_code,
       p.Embarked AS Embarked_decoded
FROM p LEFT JOIN s ON p.Sex = s.level LEFT JOIN e ON p.Embarked = e.level"""

ONE_HOT_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT PassengerId, CAST(coalesce(Embarked = 'Q', false) AS INTEGER) AS Embarked_Q,
       CAST(coalesce(Embarked = 'S', false) AS INTEGER) AS Embarked_S,
       CAST(coalesce(Pclass = 2, false) AS INTEGER) AS Pclass_2,
       CAST(coalesce(Pclass = 3, false) AS INTEGER) AS Pclass_3
FROM p"""

DISTINCT_COUNTS_SQL = f"""
WITH {PASSENGERS_CTE},
d AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM p) ON COLUMNS(*) INTO NAME column_name VALUE n_distinct),
m AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM p) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
SELECT column_name, n_distinct, n_distinct + CAST(n_missing > 0 AS BIGINT) AS n_distinct_with_null
FROM d JOIN m USING (column_name)"""

GROUP_SURVIVAL_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT Pclass, Sex, count(*) AS n, avg(Survived) AS survival_rate, avg(Age) AS age_mean, count(Age) AS age_count
FROM p WHERE Pclass IS NOT NULL AND Sex IS NOT NULL GROUP BY Pclass, Sex"""

BOXPLOT_STATS_SQL = f"""
WITH {PASSENGERS_CTE},
l AS (SELECT 'Age' AS column_name, Age AS v FROM p WHERE Age IS NOT NULL
      UNION ALL SELECT 'Fare', Fare FROM p WHERE Fare IS NOT NULL),
q AS (SELECT column_name, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY column_name)
SELECT q.column_name, q.n, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_beyond
FROM q JOIN l USING (column_name) GROUP BY q.column_name, q.n, q1, median, q3"""

HEAD_TAIL_SQL = """
(SELECT 'head' AS position, * FROM passengers ORDER BY PassengerId LIMIT 5)
UNION ALL
(SELECT 'tail' AS position, * FROM passengers ORDER BY PassengerId DESC LIMIT 5)"""

OUTLIER_ROWS_SQL = f"""
WITH {PASSENGERS_CTE},
q AS (SELECT quantile_cont(Fare, 0.25) AS a, quantile_cont(Fare, 0.75) AS b FROM p),
f AS (SELECT a - 1.5 * (b - a) AS lo, b + 1.5 * (b - a) AS up FROM q)
SELECT PassengerId, Fare, CASE WHEN Fare < lo THEN 'low' ELSE 'high' END AS side
FROM p, f WHERE Fare < lo OR Fare > up"""


def rare_level_report(spark, base_dir) -> DataFrame:
    """For each categorical-role passenger column: number of levels, and each
    level's count, share of all rows and survival rate, to spot levels too
    rare to keep apart."""
    df = passengers(spark, base_dir)
    cats = [c for c in profile.role_lists(df)["categorical"] if c != "Survived"]
    return profile.rare_level_report(df, col("Survived"), cats)


RARE_LEVEL_REPORT_SQL = f"""
WITH {PASSENGERS_CTE},
rows_ AS (SELECT row_number() OVER () AS rid, * FROM p),
txt AS (UNPIVOT (SELECT rid, Survived AS _t, Name, Sex, Ticket, Cabin, Embarked FROM rows_)
        ON Name, Sex, Ticket, Cabin, Embarked INTO NAME column_name VALUE level),
num AS (UNPIVOT (SELECT rid, Survived AS _t, CAST(COLUMNS(* EXCLUDE (rid, Name, Sex, Ticket, Cabin, Embarked)) AS VARCHAR)
                 FROM rows_)
        ON COLUMNS(* EXCLUDE (rid, _t)) INTO NAME column_name VALUE level),
nd AS (SELECT column_name, count(DISTINCT level) AS n FROM txt GROUP BY column_name),
ndn AS (SELECT column_name, count(DISTINCT level) AS n FROM num GROUP BY column_name),
cats AS (SELECT column_name FROM nd WHERE n <= 20 UNION ALL SELECT column_name FROM ndn WHERE n < 10),
lv AS (SELECT * FROM txt UNION ALL SELECT * FROM num),
s AS (SELECT column_name, level, count(*) AS n, avg(_t) AS target_mean
      FROM lv JOIN cats USING (column_name) WHERE column_name <> 'Survived' GROUP BY column_name, level)
SELECT column_name, count(*) OVER (PARTITION BY column_name) AS n_levels, level, n,
       n / (SELECT count(*) FROM p) AS ratio, target_mean
FROM s"""

PARTIES_SQL = """
WITH k AS (SELECT PassengerId, Survived, regexp_replace(strip_accents(lower(split_part(Name, ',', 1))), '[^a-z]', '', 'g') || '/' ||
             coalesce(nullif(regexp_extract(Ticket, '([0-9]+)$', 1), ''), Ticket) AS party FROM passengers)
SELECT PassengerId, party, count(*) OVER p AS party_size, sum(Survived) OVER p AS party_survived
FROM k WHERE party IS NOT NULL WINDOW p AS (PARTITION BY party)"""
