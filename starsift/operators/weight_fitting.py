"""Train the weights of the served bag-of-words model on labelled texts."""

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import CLASSES
from starsift.functions.text import ascii_words
from starsift.models.base import MAX_TOKENS
from starsift.models.word_weights import MAX_WORDS, START_TOKEN, WEIGHT_COLUMNS


def fit_word_weights(
    labelled_df: DataFrame, l2: float = 1.0, iterations: int = 50
) -> DataFrame:
    """Fit a logistic regression on all rows and return the weights for `word_weight_model`.

    The input must have `cleaned_text` and `true_label` columns. The vocabulary is built from the
    first `MAX_TOKENS` tokens of each text, ordered by descending frequency and capped at
    `MAX_WORDS`. `l2` is the L2 regularisation strength relative to the summed loss.
    """
    spark = labelled_df.sparkSession
    words = F.slice(ascii_words(F.col("cleaned_text")), 1, MAX_TOKENS)
    label = F.array_position(F.lit(list(CLASSES)), F.col("true_label")) - 1
    # Add one empty text per class to keep all logits finite, even for a class without reviews.
    priors_df = spark.range(len(CLASSES), numPartitions=1).selectExpr(
        "array_repeat('', 0)", "id"
    )
    train_df = labelled_df.select(words.alias("words"), label.alias("label")).union(
        priors_df
    )
    train_df = train_df.withColumn("words", F.array_append("words", START_TOKEN))

    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=MAX_WORDS
    ).fit(train_df)
    regression = LogisticRegression(
        family="multinomial",
        fitIntercept=False,
        standardization=False,
        regParam=l2 / train_df.count(),
        maxIter=iterations,
    )
    weights = regression.fit(vectorizer.transform(train_df)).coefficientMatrix.toArray()
    # Concatenate the tokens in the JVM; `vectorizer.vocabulary` would make one Py4J call per token.
    vocabulary = spark._jvm.scala.Predef.genericWrapArray(
        vectorizer._java_obj.vocabulary()
    )
    tokens = vocabulary.mkString(" ").split(" ")
    return spark.createDataFrame(
        pa.table({"token": tokens, **dict(zip(WEIGHT_COLUMNS, weights))})
    )
