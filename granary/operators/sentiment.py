"""Sentiment scoring with a classifier trained on labeled text."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    when,
)

NEUTRAL_SCORE = 0.5

# Terms are hashed into this many features, keeping the model size fixed regardless of vocabulary size.
TERM_FEATURES = 2**18

_WORD_OR_SYMBOL = r"[\p{L}\p{N}]++|\p{So}"
_BIGRAM_PATTERN = r"(?<![^ ])(?=([^ ]+ [^ ]+))"


def _terms(text: Column) -> Column:
    """Tokenize text into unigrams and bigrams. Bigrams distinguish "not good" from "good"."""
    tokens = regexp_extract_all(lower(text), lit(_WORD_OR_SYMBOL), 0)
    return concat(
        tokens, regexp_extract_all(array_join(tokens, " "), lit(_BIGRAM_PATTERN), 1)
    )


def with_sentiment(
    df: DataFrame, text_col: str, label_col: str, is_training: Column
) -> DataFrame:
    """Add a ``sentiment_score`` in [0, 1] from a naive Bayes model fitted to the training rows' 0/1 labels.

    The only features are binary term frequencies of the text. Class weights are balanced; otherwise every
    term, and therefore every long text, would be biased toward the majority class. All scores are 0.5
    unless the training data contains both classes.
    """
    is_positive = col(label_col) == 1
    positives, negatives = (
        df.filter(is_training)
        .agg(count_if(is_positive), count_if(~is_positive))
        .first()
    )
    if not positives or not negatives:
        return df.withColumn("sentiment_score", lit(NEUTRAL_SCORE))
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=TERM_FEATURES, binary=True
    )
    features_df = hashing_tf.transform(
        df.withColumn("_terms", _terms(coalesce(text_col, lit(""))))
    )
    weight = (
        (positives + negatives) / 2 / when(is_positive, positives).otherwise(negatives)
    )
    model = NaiveBayes(labelCol=label_col, weightCol="_weight").fit(
        features_df.filter(is_training).withColumn("_weight", weight)
    )
    return model.transform(features_df).select(
        *df.columns, vector_to_array("probability")[1].alias("sentiment_score")
    )
