"""Jobs over the labelled review corpus: features, training, evaluation and scoring.

The classifier is trained on the corpus's ``test`` folder and evaluated on
its ``train`` folder: the sets are used the other way round from their
names, which keeps them disjoint and matches how the model has always been
fitted and scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.operators import model as ML
from reelmood.operators import text as TX
from reelmood.operators.tuning import cross_validate
from reelmood.session import code_fingerprint, content_key, shared_dir
from reelmood.sources import corpus as C
from reelmood.sources.tables import read_table
from reelmood.streaming import sinks

TRAIN_SPLIT = "test"
EVAL_SPLIT = "train"

# Model settings: document-frequency bounds of the vocabulary, the SVM penalty, and the largest
# share by which the trained objective may exceed its minimum.
MIN_DF = 3
MAX_DF = 0.95
SVM_C = 1000.0
SVM_GAP = 1e-3

# Penalties to choose from, and the folds that judge them.
CANDIDATE_C = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
FOLDS = 5

# Hand-set cue words for the fixed-weight scorer: +1 for the first list, -1 for the second.
POSITIVE_CUES = ("good", "great", "brilliant", "wonderful", "superb")
NEGATIVE_CUES = ("bad", "boring", "dull", "awful", "terrible")


def _corpus(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "review_corpus")


def labelled(spark: SparkSession, tables: str) -> DataFrame:
    return C.labelled_documents(_corpus(spark, tables))


def read_labelled_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled corpus documents with split, label and cleaned text."""
    return labelled(spark, tables)


# Corpus term tables already opened in this process, by folder.
_TERM_TABLES: dict = {}


def _corpus_key(spark: SparkSession, tables: str) -> str:
    return content_key(_corpus(spark, tables))


def corpus_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Term counts of every corpus document, written once per application and reused.

    Columns ``doc_id, split, label, term, tf``; ``label`` is null for
    unlabelled files. Every corpus job (counts, vocabulary, features,
    training, evaluation, scoring) reads this table instead of decoding and
    tokenising the texts again, and its lineage ends at the written files.
    """
    path = (
        f"{shared_dir(spark)}/reelmood/tables/{code_fingerprint()}/{spark.sparkContext.applicationId}/"
        f"{_corpus_key(spark, tables)}/corpus_terms"
    )
    if path not in _TERM_TABLES:
        if not sinks.is_committed(spark, path, 0):
            corpus = _corpus(spark, tables)
            unlabelled = C.unlabelled_documents(corpus).withColumn("label", F.lit(None).cast("string"))
            docs = C.labelled_documents(corpus).unionByName(unlabelled)
            sinks.write_batch(TX.term_counts(docs, ["doc_id", "split", "label"]), path, 0, skip_empty=False)
        _TERM_TABLES[path] = sinks.read_appended(spark, path).drop(sinks.BATCH_COL)
    return _TERM_TABLES[path]


def _counts(spark: SparkSession, tables: str, split: str | None = None, labelled_only: bool = True) -> DataFrame:
    terms = corpus_terms(spark, tables)
    terms = terms.where(F.col("label").isNotNull()) if labelled_only else terms.where(F.col("label").isNull())
    if split:
        terms = terms.where(F.col("split") == split)
    return terms.select("doc_id", "term", "tf")


def _documents(spark: SparkSession, tables: str, split: str) -> DataFrame:
    """``doc_id, label`` of the labelled documents of one split (with or without terms)."""
    return labelled(spark, tables).where(F.col("split") == split).select("doc_id", "label")


def corpus_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Term frequencies of every labelled document."""
    return _counts(spark, tables)


def vocabulary_of(spark: SparkSession, tables: str) -> DataFrame:
    """Vocabulary fitted on the training split; N counts all training documents."""
    n_docs = _documents(spark, tables, TRAIN_SPLIT).count()
    return TX.fit_vocabulary(_counts(spark, tables, TRAIN_SPLIT), n_docs, MIN_DF, MAX_DF)


def fit_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """TF-IDF vocabulary of the training split."""
    return vocabulary_of(spark, tables)


def corpus_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised TF-IDF values of all labelled documents over the training vocabulary."""
    return TX.tfidf(_counts(spark, tables), vocabulary_of(spark, tables))


def fixed_weight_model(vocabulary: DataFrame) -> DataFrame:
    """A model table with +1/-1 on the cue words present in the vocabulary, 0 elsewhere, intercept 0."""
    w = (
        F.when(F.col("term").isin(*POSITIVE_CUES), F.lit(1.0))
        .when(F.col("term").isin(*NEGATIVE_CUES), F.lit(-1.0))
        .otherwise(F.lit(0.0))
    )
    terms = vocabulary.select("term", "df", "idf", w.alias("weight"))
    intercept = vocabulary.sparkSession.createDataFrame(
        [(None, None, None, 0.0)], "term string, df bigint, idf double, weight double"
    )
    return terms.unionByName(intercept)


def score_corpus_with_fixed_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Margin and label of each evaluation document under the fixed cue-word model."""
    model = fixed_weight_model(vocabulary_of(spark, tables))
    return ML.score_documents(_documents(spark, tables, EVAL_SPLIT), _counts(spark, tables, EVAL_SPLIT), model)


def train_model(spark: SparkSession, tables: str, c: float = SVM_C) -> DataFrame:
    """Train the sentiment model on the training split."""
    vocab = vocabulary_of(spark, tables).cache()
    features = TX.tfidf(_counts(spark, tables, TRAIN_SPLIT), vocab)
    return ML.train_svm(features, _documents(spark, tables, TRAIN_SPLIT), vocab, c, SVM_GAP)


def model_params(n_train: int, c: float = SVM_C) -> dict:
    return {"min_df": MIN_DF, "max_df": MAX_DF, "c": c, "gap": SVM_GAP, "n_train_docs": n_train}


def model_path(spark: SparkSession, tables: str) -> str:
    """Where the model trained from this corpus is kept, below the shared folder.

    The folder is keyed by the library version, the application and the
    corpus files, so all jobs of one application share one trained model.
    """
    key = _corpus_key(spark, tables)
    return f"{shared_dir(spark)}/reelmood/models/{code_fingerprint()}/{spark.sparkContext.applicationId}/{key}"


def trained_model(spark: SparkSession, tables: str) -> DataFrame:
    """The saved model for this corpus, training and saving it first if there is none.

    After saving, the model is read back and checked to score the
    evaluation documents exactly as the in-memory model did.
    """
    path = model_path(spark, tables)
    if ML.is_saved(spark, path):
        return ML.load_model(spark, path)
    model = train_model(spark, tables).cache()
    n_train = _documents(spark, tables, TRAIN_SPLIT).count()
    ML.save_model(model, path, model_params(n_train))
    reloaded = ML.load_model(spark, path)
    evaluation = _documents(spark, tables, EVAL_SPLIT)
    counts = _counts(spark, tables, EVAL_SPLIT)
    before = ML.score_documents(evaluation, counts, model)
    after = ML.score_documents(evaluation, counts, reloaded)
    diff = before.join(after.withColumnRenamed("margin", "m2").withColumnRenamed("label", "l2"), "doc_id", "full")
    if diff.where((F.abs(F.col("margin") - F.col("m2")) > 1e-9) | (F.col("label") != F.col("l2"))).limit(1).count():
        raise RuntimeError("reloaded model scores differently from the trained model")
    model.unpersist()
    return reloaded


def pinned_model(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """The model that a job began with, kept in the job's own folder; the first call puts the current one there.

    A job that is resumed later, by another application or another version of the
    library, goes on with the same weights instead of training anew.
    """
    if not ML.is_saved(spark, folder):
        model = trained_model(spark, tables)
        ML.save_model(model, folder, ML.load_params(spark, model_path(spark, tables)))
    return ML.load_model(spark, folder)


def train_sentiment_model(spark: SparkSession, tables: str) -> DataFrame:
    """The trained model table: one row per vocabulary term plus the intercept row."""
    return trained_model(spark, tables)


def tune_sentiment_model(spark: SparkSession, tables: str) -> DataFrame:
    """How well each penalty does in cross-validation, and the one chosen.

    The model with the chosen penalty, trained on all training documents, is saved
    with its parameters in the folder ``tuned`` beside the default model.
    """
    labels = _documents(spark, tables, TRAIN_SPLIT).checkpoint()
    n_train = labels.count()
    found = cross_validate(_counts(spark, tables, TRAIN_SPLIT), labels, CANDIDATE_C, FOLDS, MIN_DF, MAX_DF, SVM_GAP / SVM_C)
    best = max(found, key=lambda c: (found[c], -c))
    path = f"{model_path(spark, tables)}/tuned"
    if not ML.is_saved(spark, path):
        ML.save_model(train_model(spark, tables, best), path, model_params(n_train, best))
    rows = [(c, n, n_train, n / n_train if n_train else None, c == best) for c, n in found.items()]
    return spark.createDataFrame(rows, "c double, n_correct bigint, n_total bigint, accuracy double, chosen boolean")


def evaluate_sentiment_model(spark: SparkSession, tables: str) -> DataFrame:
    """Per-label recall of the saved model on the evaluation split."""
    model = trained_model(spark, tables)
    evaluation = _documents(spark, tables, EVAL_SPLIT)
    scored = ML.score_documents(evaluation, _counts(spark, tables, EVAL_SPLIT), model).withColumnRenamed("label", "predicted")
    return ML.recall_by_label(scored.join(evaluation, "doc_id"))


def score_unlabelled_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Labels for the unlabelled corpus files from the saved model."""
    model = trained_model(spark, tables)
    docs = C.unlabelled_documents(_corpus(spark, tables)).select("doc_id")
    return ML.score_documents(docs, _counts(spark, tables, labelled_only=False), model)


def duplicate_texts(docs: DataFrame) -> DataFrame:
    """Texts held by two or more labelled files, with label counts.

    Grouping is on a SHA-256 digest of the text with the text carried along,
    so hashing and comparing keys never touches the long strings.
    """
    keyed = docs.select(F.sha2("text", 256).alias("digest"), "text", "label")
    agg = keyed.groupBy("digest").agg(
        F.any_value("text").alias("text"),
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("label") == "positive").alias("n_positive"),
        F.count_if(F.col("label") == "negative").alias("n_negative"),
    )
    return agg.where(F.col("n_files") >= 2).select(
        "text", "n_files", "n_positive", "n_negative", ((F.col("n_positive") > 0) & (F.col("n_negative") > 0)).alias("conflicting")
    )


def corpus_duplicate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Review texts saved in more than one labelled file."""
    return duplicate_texts(labelled(spark, tables))
