"""Symptom classification from free text, for cases the catalogue and keyword rules do not cover."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.cases import get_recent_incidents
from chargelake.entities.symptoms import get_symptom_catalogue
from chargelake.functions.values import map_values, sum_or_zero
from chargelake.learning.splits import hold_out_last_year
from chargelake.operators.joins import join_on
from chargelake.operators.ranking import first_per_key
from chargelake.sources.extracts import Extracts
from chargelake.sources.scratch import materialize, materialize_with_metrics

_WORD, _WORD_START = r"\p{L}++", r"(?<!\p{L})"
_N_FEATURES = 2**16
_SMOOTHING = 0.05
_MIN_ERROR_PROBABILITY = 1e-9


def _case_text() -> Column:
    return F.lower(F.concat_ws("\n", "subject", "descricao_do_problema__c")).alias(
        "text"
    )


def _extract_ngrams(lengths: range) -> Column:
    """Extract distinct word n-grams from ``text``. None spans punctuation or a line break."""
    patterns = (f"{_WORD_START}(?=({' '.join([_WORD] * n)}))" for n in lengths)
    ngrams = (F.regexp_extract_all("text", F.lit(pattern)) for pattern in patterns)
    return F.array_distinct(F.concat(*ngrams))


def with_known_class(cases_df: DataFrame, source: Extracts) -> DataFrame:
    """Return ``(id, createddate, text, known_class)``, labelled from the symptom catalogue."""
    joined_df = join_on(cases_df, get_symptom_catalogue(source), {"symptom__c": "id"})
    known_class = F.col("macro_symptom").alias("known_class")
    return joined_df.select("id", "createddate", _case_text(), known_class)


def predict_classes(train_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Predict each case's class and confidence with bag-of-words naive Bayes on its full text.

    Words within a phrase are correlated, which makes the model highly overconfident. Confidence is
    therefore calibrated as the out-of-fold accuracy of predictions in the same probability bin,
    using two-fold cross-validation over all labelled rows, split by text hash.
    """
    train_df = materialize(train_df.dropna(subset="known_class"), "labelled-cases")
    fold = F.pmod(F.xxhash64("text"), F.lit(2))
    class_folds = train_df.select("known_class", fold).distinct().collect()
    classes = sorted({name for name, _ in class_folds})
    if not classes:
        defaults = {
            "predicted_class": F.lit(rules.OTHER_SYMPTOM),
            "confidence": F.lit(0.0),
        }
        return cases_df.select("id", "known_class").withColumns(defaults)

    def predict_out_of_fold(train_fold: int) -> DataFrame:
        fold_classes = sorted(
            name for name, fold_id in class_folds if fold_id == train_fold
        )
        return _classify_naive_bayes(
            train_df.where(fold == train_fold),
            fold_classes,
            train_df.where(fold != train_fold),
        )

    accuracy_by_bin = {}
    if len({fold_id for _, fold_id in class_folds}) == 2:
        # Laplace smoothing keeps the accuracy of sparse bins away from 0 and 1.
        accuracy = F.expr(
            "(count_if(predicted_class = known_class) + 1) / (count(*) + 2)"
        )
        out_of_fold_df = predict_out_of_fold(0).union(predict_out_of_fold(1))
        accuracy_by_bin = dict(
            out_of_fold_df.groupBy("sureness").agg(accuracy).collect()
        )
    confidence = F.coalesce(
        map_values(F.col("sureness"), accuracy_by_bin, "double"), F.lit(0.5)
    )
    return (
        _classify_naive_bayes(train_df, classes, cases_df)
        .withColumn("confidence", confidence)
        .drop("sureness")
    )


def _classify_naive_bayes(
    train_df: DataFrame, classes: list[str], cases_df: DataFrame
) -> DataFrame:
    """Fit naive Bayes on ``train_df`` and predict the most likely class for each case.

    ``sureness`` bins the predicted probability by its number of leading nines (0.995 gives 2).
    """

    def hash_words(df: DataFrame) -> DataFrame:
        tokenized_df = df.withColumn(
            "words", F.regexp_extract_all("text", F.lit(_WORD), 0)
        )
        hasher = HashingTF(inputCol="words", outputCol="features", binary=True)
        return hasher.setNumFeatures(_N_FEATURES).transform(tokenized_df)

    label = F.array_position(F.lit(classes), F.col("known_class")) - 1
    model = NaiveBayes(smoothing=_SMOOTHING).fit(
        hash_words(train_df).withColumn("label", label)
    )
    error_probability = 1 - F.array_max(vector_to_array("probability"))
    return model.transform(hash_words(cases_df)).select(
        "id",
        "known_class",
        F.get(F.lit(classes), F.col("prediction").cast("int")).alias("predicted_class"),
        F.floor(-F.log10(error_probability + _MIN_ERROR_PROBABILITY))
        .cast("string")
        .alias("sureness"),
    )


def learn_symptom_class(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Predict a symptom class from text for the last year's cases, including unlabelled ones."""
    source = Extracts(spark, source_dir)
    cases_df = with_known_class(source["service_cases"], source)
    return predict_classes(*hold_out_last_year(cases_df, "createddate", run_date))


def mine_keyword_rules(
    cases_df: DataFrame,
    min_cases: int = 5,
    min_precision: float = 0.7,
    min_lift: float = 5.0,
) -> DataFrame:
    """Propose a keyword rule for each recurring topic among unclassified cases.

    An n-gram is informative if it is at least ``min_lift`` times as frequent in unclassified cases
    as in classified ones, or if the labelled cases containing it mostly share one class. Either
    test filters out greetings and boilerplate. Each unclassified case is then assigned to its
    highest-scoring n-gram, so overlapping n-grams do not duplicate a topic. A topic associated with
    a class other than ``outro`` is proposed as a keyword for that class, any other as a new class.
    """
    is_unclassified = (
        F.coalesce("known_class", F.lit(rules.OTHER_SYMPTOM)) == rules.OTHER_SYMPTOM
    )
    cases_df, totals = materialize_with_metrics(
        cases_df,
        "case-texts",
        n_cases=F.count("*"),
        n_unclassed=F.count_if(is_unclassified),
    )
    prior_odds = totals["n_unclassed"] / max(
        totals["n_cases"] - totals["n_unclassed"], 1
    )

    def explode_ngrams(df: DataFrame) -> DataFrame:
        return df.select(
            "id", "known_class", F.explode(_extract_ngrams(range(1, 6))).alias("phrase")
        )

    count, n_unclassified, n_cases = map(F.col, ("count", "n_unclassed", "n_cases"))
    is_labelled = F.isnotnull("known_class")
    has_dominant_class = (F.col("n_labelled") >= min_cases) & (
        F.col("precision") >= min_precision
    )
    top_class = F.col("top.known_class")
    informative_phrases_df = (
        explode_ngrams(cases_df)
        .groupBy("phrase", "known_class")
        .count()
        .groupBy("phrase")
        .agg(
            F.max(F.when(is_labelled, F.struct("count", "known_class"))).alias("top"),
            sum_or_zero(F.when(is_labelled, count)).alias("n_labelled"),
            sum_or_zero(F.when(is_unclassified, count)).alias("n_unclassed"),
            F.sum(count).alias("n_cases"),
        )
        .withColumn("precision", F.try_divide("top.count", "n_labelled"))
        .where(n_unclassified >= min_cases)
        .where(
            has_dominant_class
            | (n_unclassified >= min_lift * prior_odds * (n_cases - n_unclassified))
        )
        .withColumn(
            "class",
            F.when(has_dominant_class & (top_class != rules.OTHER_SYMPTOM), top_class),
        )
    )
    # The IDF term down-weights phrases that appear in nearly every case, as they carry no signal.
    score = n_cases * F.log(totals["n_cases"] / n_cases) * F.length("phrase")
    candidates_df = join_on(
        explode_ngrams(cases_df.where(is_unclassified)),
        informative_phrases_df,
        "phrase",
        "inner",
    )
    return (
        first_per_key(
            candidates_df, ["id"], [score.desc(), F.length("phrase").desc(), "phrase"]
        )
        .groupBy(
            F.col("phrase").alias("keyword"),
            F.coalesce("class", "phrase").alias("proposed_class"),
            F.isnull("class").alias("is_new_class"),
            "precision",
            "n_labelled",
        )
        .agg(F.count("*").alias("n_incidents"), F.min("id").alias("example_case_id"))
        .where(F.col("n_incidents") >= min_cases)
        .orderBy(F.desc("n_incidents"), "keyword")
    )


def discover_symptom_topics(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Find recurring topics in incidents classified as ``outro`` and propose a rule for each."""
    source = Extracts(spark, source_dir)
    return mine_keyword_rules(
        with_known_class(get_recent_incidents(source, run_date), source)
    )
