"""Hashed term frequencies, IDF weights and naive Bayes parameters as tables."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskroute import NUM_BUCKETS
from deskroute.functions.vectors import vector_entries
from deskroute.operators.router import TF, WORDS, Router


def hashed_tf(frame: DataFrame, num_features: int = NUM_BUCKETS, key: str = "id") -> DataFrame:
    """(key, bucket, tf): counts of each row's ``_words`` per hash bucket.

    Distinct tokens that share a bucket add up; the ``tf`` of a row sums to its token
    count. Hashing is MLlib's ``HashingTF`` (MurmurHash3 x86-32 of the UTF-8 bytes,
    seed 42, non-negative modulo ``num_features``).
    """
    tf = HashingTF(numFeatures=num_features, inputCol=WORDS, outputCol=TF).transform(
        frame.select(key, WORDS)
    )
    return tf.select(key, F.inline(vector_entries(TF, "bucket", "tf")))


def token_buckets(tokens: DataFrame, token_col: str = "term", num_features: int = NUM_BUCKETS) -> DataFrame:
    """Add the hash bucket of each single token in ``token_col``."""
    one = tokens.withColumn(WORDS, F.array(F.col(token_col)))
    tf = HashingTF(numFeatures=num_features, inputCol=WORDS, outputCol=TF).transform(one)
    return tf.withColumn("bucket", vector_entries(TF, "bucket", "tf")[0]["bucket"]).drop(WORDS, TF)


def idf_table(spark: SparkSession, router: Router) -> DataFrame:
    """(bucket, df, idf) for every bucket some training row holds, from the fitted model."""
    model = router.idf_model
    idf = model.idf.toArray().tolist()
    df = model.docFreq
    rows = [(j, int(df[j]), float(idf[j])) for j in range(len(df)) if df[j] > 0]
    schema = T.StructType(
        [
            T.StructField("bucket", T.IntegerType()),
            T.StructField("df", T.LongType()),
            T.StructField("idf", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def tf_idf(frame: DataFrame, router: Router, key: str = "id") -> DataFrame:
    """(key, bucket, weight): a row's bucket counts times the router's IDF."""
    feats = router.model.stages[1].transform(frame.select(key, WORDS))
    weighted = router.idf_model.transform(feats)
    return weighted.select(key, F.inline(vector_entries(router.idf_model.getOutputCol(), "bucket", "weight")))


def naive_bayes_parameters(spark: SparkSession, router: Router) -> DataFrame:
    """(assignee, label_index, bucket, log_prior, log_likelihood) for every class and bucket.

    The parameters are read from the fitted model (K x buckets values, bounded by the
    feature width) and laid out as rows by Spark, one class per task input row.
    """
    if router.algorithm != "naive-bayes":
        raise ValueError("parameters are defined for naive Bayes routers only")
    model = router.learner_model
    pi = model.pi.toArray().tolist()
    theta = model.theta.toArray()
    rows = [
        (label, float(k), float(pi[k]), theta[k].tolist()) for k, label in enumerate(router.labels)
    ]
    schema = T.StructType(
        [
            T.StructField("assignee", T.StringType()),
            T.StructField("label_index", T.DoubleType()),
            T.StructField("log_prior", T.DoubleType()),
            T.StructField("theta", T.ArrayType(T.DoubleType())),
        ]
    )
    per_class = spark.createDataFrame(rows, schema)
    return per_class.select(
        "assignee",
        "label_index",
        F.posexplode("theta").alias("bucket", "log_likelihood"),
        "log_prior",
    ).select(
        "assignee",
        "label_index",
        F.col("bucket").cast("int"),
        "log_prior",
        "log_likelihood",
    )
