"""Predict an article's sentiment from its text, using a model trained on labelled articles.

The model is a ridge regression on hashed terms. Feature hashing needs no vocabulary, so the model
size is independent of the corpus, and both fitting and scoring stay in the JVM.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from market_signals.columns import NEWS_KEY
from market_signals.functions import with_columns
from market_signals.operators import splits
from market_signals.session import materialize

IS_LABELLED = "sentiment_score BETWEEN -1 AND 1"

NUM_HASH_FEATURES = 1 << 17

# A term that occurs in about this many articles is shrunk to half its unregularised weight.
L2_PENALTY_ARTICLES = 5.0

# A token is a run of letters. Symbols and characters of unspaced scripts are one token each.
_SINGLE_CHAR_TOKEN_CLASS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{So}"
_TOKEN_PATTERN = (
    rf"[{_SINGLE_CHAR_TOKEN_CLASS}]|[\p{{L}}\p{{M}}&&[^{_SINGLE_CHAR_TOKEN_CLASS}]]+"
)


@dataclass(frozen=True)
class SentimentModel:
    """A ``regression`` fitted on the labelled articles before ``cutoff``; None if there were none."""

    regression: LinearRegressionModel | None
    cutoff: date | None

    @classmethod
    def fit(
        cls, articles: DataFrame, penalty: float = L2_PENALTY_ARTICLES
    ) -> "SentimentModel":
        """Train on only the first 80% of the dates that have a labelled article."""
        labelled = articles.filter(IS_LABELLED)
        split = splits.build_holdout_split(splits.build_calendar(labelled)).first()
        if not split or not split.train_rows:
            return cls(None, split and split.test_from)
        train_df = _add_term_features(
            labelled.filter(f"date < DATE '{split.test_from}'")
        )
        examples = train_df.selectExpr(
            "features",
            "sentiment_score AS label",
            f"xxhash64({', '.join(NEWS_KEY)}) AS key",
        )
        rebalanced = examples.hint("rebalance", "key").sortWithinPartitions("key")
        ridge = LinearRegression(
            regParam=penalty * _compute_label_stddev(train_df) / split.train_rows,
            standardization=False,
            solver="l-bfgs",
        )
        # Copying drops the training summary, which would serialize the session into tasks.
        return cls(
            ridge.fit(materialize(rebalanced, "sentiment-examples")).copy(),
            split.test_from,
        )

    def score(self, articles: DataFrame) -> DataFrame:
        """Add ``side`` and ``text_score``, and fill null ``sentiment_score`` values with the latter.

        The original score is kept as ``supplied_score``. Text is not truncated, null text is
        treated as empty, and no shuffle is needed.
        """
        prediction_expr = "double(NULL)"
        if self.regression:
            articles = self.regression.transform(_add_term_features(articles))
            prediction_expr = "greatest(-1D, least(1D, prediction))"
        side_expr = f"if(date < DATE '{self.cutoff or date.min}', 'train', 'holdout')"
        score_exprs = {
            "sentiment_score": f"coalesce(sentiment_score, {prediction_expr})",
            "side": f"if({IS_LABELLED}, {side_expr}, 'unlabelled')",
            "supplied_score": "sentiment_score",
            "text_score": prediction_expr,
        }
        return with_columns(articles, score_exprs).drop("features", "prediction")


def _compute_label_stddev(train_df: DataFrame) -> float:
    """Return the label standard deviation.

    MLlib divides the penalty by this value, since it standardises the labels.
    """
    return train_df.selectExpr("stddev_pop(sentiment_score)").first()[0]


def _add_term_features(articles: DataFrame) -> DataFrame:
    """Add ``features``: hashed title unigrams and bigrams, plus separately hashed body unigrams."""
    token_exprs = {
        f"{column}_words": f"regexp_extract_all(lower(coalesce({column}, '')), r'{_TOKEN_PATTERN}', 0)"
        for column in ("title", "article")
    }
    terms_expr = """concat(
        title_words,
        transform(title_words, (word, at) -> word || ' ' || nvl(get(title_words, at + 1), '')),
        transform(array_distinct(article_words), word -> ' ' || word))"""
    tokenized = with_columns(with_columns(articles, token_exprs), {"terms": terms_expr})
    hasher = HashingTF(numFeatures=NUM_HASH_FEATURES, binary=True, inputCol="terms")
    return (
        hasher.setOutputCol("features").transform(tokenized).drop(*token_exprs, "terms")
    )
