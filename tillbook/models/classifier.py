"""Classify products by the words in their names.

The model is a decision list: a table with one rule per word, where the highest-confidence matching rule determines the
prediction. Because it is a table, Spark can train, store and apply it at any vocabulary size, and scoring costs one row
per word rather than one per word and category.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import first_matching_rule
from tillbook.operators.lookups import join_lookup

# Added to every name, so its rule (the most common label) is the fallback when all other words are out of vocabulary.
_WILDCARD_WORD = ""
# Pseudo-count of misclassifications added to each word, so that rare words get low confidence.
_CONFIDENCE_SMOOTHING = 2


def label_products(sales: DataFrame, test_modulus: int = 5) -> DataFrame:
    """Return each product with its most frequent sales category as ``label`` and its dataset split as ``role``.

    Products whose name length is a multiple of ``test_modulus`` are held out as the test set.
    """
    label = F.col("label")
    role_conditions = {
        "unlabelled": label.isNull(),
        "test": F.length("product") % test_modulus == 0,
    }
    return (
        sales.filter(F.col("product").isNotNull())
        .groupBy("product", F.nullif("category", F.lit("")).alias("label"))
        .count()
        .groupBy("product")
        .agg(_most_common_label().alias("label"))
        .withColumn("role", first_matching_rule(role_conditions).otherwise("train"))
    )


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Learn each ``word``'s ``predicted`` label and confidence (``trust``) from rows of ``product`` and ``label``."""
    confidence = F.when(F.col("word") == _WILDCARD_WORD, 0.0).otherwise(
        F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)
    )
    return (
        train_df.select(F.explode(_words()).alias("word"), "label")
        .groupBy("word", "label")
        .count()
        .groupBy("word")
        .agg(_most_common_label().alias("predicted"), confidence.alias("trust"))
    )


def classify(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted`` to distinct rows that have a ``product``. It is null only if there are no rules."""
    return (
        join_lookup(
            products.withColumn("word", F.explode(_words())), rules, "word", "left"
        )
        .groupBy(products.columns)
        .agg(F.max(F.struct("trust", "predicted"))["predicted"].alias("predicted"))
    )


def _words() -> Column:
    words = F.regexp_extract_all(F.lower("product"), F.lit(r"[\p{L}\p{M}]+"), 0)
    return F.array_append(F.array_distinct(words), _WILDCARD_WORD)


def _most_common_label() -> Column:
    return F.min(
        F.when(F.col("label").isNotNull(), F.struct(-F.col("count"), "label"))
    )["label"]
