"""A learned customer pair-match model on Spark ML.

Pair features (``pair_features``: edit-distance
similarities of names, company, phone and e-mail, plus exact-equality flags).
A regularized logistic regression is trained on labelled pairs outside the
held-out split; the fitted pipeline is saved so new pairs can be scored, and
held-out metrics are written next to it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.text import digits_only, strip_ws

L, R = "LeftCustomerId", "RightCustomerId"


def feature_frame(latest: DataFrame) -> DataFrame:
    """Normalized first and last name, company, phone digits and e-mail per customer id."""
    return latest.select(
        "CustomerId",
        F.lower(strip_ws("FirstName")).alias("first"),
        F.lower(strip_ws("LastName")).alias("last"),
        F.lower(F.regexp_replace(strip_ws("CompanyName"), r"[^0-9A-Za-z]", "")).alias("company"),
        digits_only("Phone").alias("phone"),
        F.lower(strip_ws("EmailAddress")).alias("email"),
    )


def similarity(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length, in [0, 1]; null when either side is null or empty."""
    longer = F.greatest(F.length(a), F.length(b))
    return F.when(a.isNotNull() & b.isNotNull() & (longer > 0),
                  F.lit(1.0) - F.levenshtein(a, b) / longer)


def pair_features(pairs: DataFrame, latest: DataFrame, left: str, right: str) -> DataFrame:
    """Similarity features of (left, right) id pairs from their latest rows."""
    f = feature_frame(latest)
    lf = f.select(*[F.col(c).alias(f"l_{c}") for c in f.columns])
    rf = f.select(*[F.col(c).alias(f"r_{c}") for c in f.columns])
    j = (pairs.join(lf, pairs[left] == lf["l_CustomerId"], "left")
         .join(rf, pairs[right] == rf["r_CustomerId"], "left"))
    phone_tail_l = F.substring(F.col("l_phone"), -7, 7)
    phone_tail_r = F.substring(F.col("r_phone"), -7, 7)
    feats = {
        "first_sim": similarity(F.col("l_first"), F.col("r_first")),
        "last_sim": similarity(F.col("l_last"), F.col("r_last")),
        "company_sim": similarity(F.col("l_company"), F.col("r_company")),
        "email_sim": similarity(F.col("l_email"), F.col("r_email")),
        "phone_sim": similarity(F.col("l_phone"), F.col("r_phone")),
        "phone_tail_eq": (phone_tail_l == phone_tail_r) & (F.length(phone_tail_l) == 7),
        "email_eq": F.col("l_email") == F.col("r_email"),
        "last_sound_eq": F.soundex(F.col("l_last")) == F.soundex(F.col("r_last")),
        "first_initial_eq": F.substring(F.col("l_first"), 1, 1) == F.substring(F.col("r_first"), 1, 1),
        "email_user_eq": F.substring_index(F.col("l_email"), "@", 1) == F.substring_index(F.col("r_email"), "@", 1),
        "company_eq": (F.col("l_company") == F.col("r_company")) & (F.length(F.col("l_company")) > 0),
        "phone_eq": (F.col("l_phone") == F.col("r_phone")) & (F.length(F.col("l_phone")) >= 7),
    }
    out = j.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in feats.items()})
    return out.select(left, right, *feats.keys())


FEATURES = ["first_sim", "last_sim", "company_sim", "email_sim", "phone_sim", "phone_tail_eq", "email_eq",
            "last_sound_eq", "first_initial_eq", "email_user_eq", "company_eq", "phone_eq"]


def held_out(df: DataFrame) -> DataFrame:
    """Pairs never trained on: (left + right) mod 5 = 0."""
    return df.where(F.pmod(F.col(L) + F.col(R), F.lit(5)) == 0)


def trainable(df: DataFrame) -> DataFrame:
    """Pairs the model may train on: all but the held-out split."""
    return df.where(F.pmod(F.col(L) + F.col(R), F.lit(5)) != 0)


def _labelled_features(labels: DataFrame, latest: DataFrame) -> DataFrame:
    # A pair reviewed twice keeps the majority label (ties count as a match).
    per_pair = labels.groupBy(L, R).agg(F.avg("IsMatch").alias("share"))
    per_pair = per_pair.withColumn("label", (F.col("share") >= 0.5).cast("double"))
    feats = pair_features(per_pair.select(L, R), latest, L, R)
    return feats.join(per_pair.select(L, R, "label"), [L, R])


def train_pair_model(labels: DataFrame, latest: DataFrame, model_path: str, metrics_path: str):
    """Fit on the trainable split, save the model, and write held-out AUC, precision and recall."""
    data = _labelled_features(labels, latest)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # A regularized logistic regression: stable on a few hundred reviewed pairs with some wrong labels.
    classifier = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.1, maxIter=100)
    model = Pipeline(stages=[assembler, classifier]).fit(trainable(data))
    model.write().save(model_path)
    scored = model.transform(held_out(data)).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(held_out(data)))
    counts = scored.agg(
        F.count_if((F.col("p") >= 0.5) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("p") >= 0.5) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("p") < 0.5) & (F.col("label") == 1)).alias("fn"),
        F.count(F.lit(1)).alias("pairs"))
    metrics = counts.select(
        F.lit(auc).alias("auc"),
        (F.col("tp") / F.greatest(F.col("tp") + F.col("fp"), F.lit(1))).alias("precision"),
        (F.col("tp") / F.greatest(F.col("tp") + F.col("fn"), F.lit(1))).alias("recall"),
        "pairs")
    metrics.coalesce(1).write.mode("errorifexists").parquet(metrics_path)
    return PipelineModel.load(model_path), metrics


def score_pairs(model: PipelineModel, pairs: DataFrame, latest: DataFrame) -> DataFrame:
    """match_probability in [0, 1] for each (LeftCustomerId, RightCustomerId)."""
    feats = pair_features(pairs, latest, L, R)
    return (model.transform(feats)
            .select(L, R, vector_to_array("probability")[1].cast("double").alias("match_probability")))
