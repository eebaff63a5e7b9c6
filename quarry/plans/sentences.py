"""Jobs over the labelled sentence feed (``sentences``): tokens, term
statistics, vectorisers, text classifiers, topics and landing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, SQLTransformer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import collapse_whitespace, nfc, terms, tokenize, words
from quarry.operators.landing import append_new
from quarry.operators.metrics import accuracy
from quarry.operators.models import class_one_probability, persisted
from quarry.operators.ranking import top_k_per_group
from quarry.operators.sampling import keyed_split
from quarry.session import stored, work_dir
from quarry.sources.records import distinct_sentences
from quarry.sources.tables import read_table

SEED = 1234


def sentences(spark: SparkSession, folder: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct sentences (redelivered copies merged), reading only ``columns``
    (which must include ``sentence_id``) when given."""
    return distinct_sentences(read_table(spark, folder, "sentences"), columns)


def tokenized(df: DataFrame, column: str = "tokens") -> DataFrame:
    return df.withColumn(column, tokenize(F.col("text")))


def sentence_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased whitespace tokens of every sentence."""
    return tokenized(sentences(spark, folder, ("sentence_id", "text")).select("sentence_id", "text")).select("sentence_id", "tokens")


# --- Term statistics --------------------------------------------------------------


def term_counts(df: DataFrame, tokens: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per ``(sentence, term)``: ``sentence_id, *keep, term, n``, over rows of one sentence each.

    Among a sentence's sorted tokens each term is one run, whose length is its
    count, so that no token has to leave its row to be counted.
    """
    starts = F.transform("_sorted", lambda t, i: F.when((i == 0) | ~t.eqNullSafe(F.get("_sorted", i - 1)), i))
    runs = F.transform("_starts", lambda start, k: F.struct(
        F.get("_sorted", start).alias("term"),
        (F.coalesce(F.get("_starts", k + 1), F.size("_sorted")) - start).cast("bigint").alias("n"),
    ))
    return (
        df.select("sentence_id", *keep, F.sort_array(tokens).alias("_sorted"))
        .withColumn("_starts", F.array_compact(starts))
        .select("sentence_id", *keep, F.inline(runs))
    )


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per term: sentences containing it and total occurrences (empty tokens are not terms)."""
    toks = tokenized(sentences(spark, folder, ("sentence_id", "text")).select("sentence_id", "text"))
    per = term_counts(toks.withColumn("tokens", F.filter("tokens", lambda t: t != "")), "tokens")
    return per.groupBy("term").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n").cast("bigint").alias("occurrences")
    )


def top_terms_by_label(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms per label group (1.0, 0.0 and unlabelled)."""
    df = sentences(spark, folder, ("sentence_id", "label", "text")).select("sentence_id", "label", terms(F.col("text")).alias("t"))
    per = df.select("label", F.explode("t").alias("term")).groupBy("label", "term").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    top = top_k_per_group(per, ["label"], [F.desc("occurrences"), F.asc("term")], k, F.col("term"))
    return top.select("label", "rank", "term", "occurrences")


def approx_distinct_terms(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct terms per label group (HyperLogLog++)."""
    df = sentences(spark, folder, ("sentence_id", "label", "text")).select("label", F.explode(terms(F.col("text"))).alias("term"))
    return df.groupBy("label").agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))


def duplicate_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Texts posted under several sentence ids after case, whitespace and accent
    normalisation.

    Sentences are first grouped by exact text, so the Python normaliser runs
    once per distinct text; the second grouping merges texts with equal keys.
    """
    raw = (
        sentences(spark, folder, ("sentence_id", "text"))
        .where(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("n"), F.min("sentence_id").alias("first_id"))
    )
    keyed = raw.select(collapse_whitespace(F.lower(nfc(F.col("text")))).alias("text_key"), "n", "first_id")
    return (
        keyed.where(F.col("text_key") != "")
        .groupBy("text_key")
        .agg(F.sum("n").cast("bigint").alias("sentences"), F.min("first_id").alias("first_id"))
        .where(F.col("sentences") >= 2)
    )


# --- Vectorisers ---------------------------------------------------------------------


@dataclass
class TfIdfResult:
    weighted: DataFrame
    raw_counts: DataFrame


def tf_idf(spark: SparkSession, folder: str, buckets: int = 20) -> TfIdfResult:
    """Hashed term counts scaled by ``ln((m + 1) / (df + 1))`` over the corpus."""
    toks = tokenized(sentences(spark, folder, ("sentence_id", "label", "text")).select("sentence_id", "label", "text"))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(toks)
    model = IDF(inputCol="tf", outputCol="tfidf").fit(tf)
    out = model.transform(tf)
    w = F.unwrap_udt(F.col("tfidf"))
    r = F.unwrap_udt(F.col("tf"))
    return TfIdfResult(
        out.select("sentence_id", "label", w["indices"].alias("indices"), w["values"].alias("values")),
        out.select("sentence_id", r["indices"].alias("indices"), r["values"].alias("values")),
    )


def sentence_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF over 20 hash buckets per sentence, as sparse indices and values."""
    return tf_idf(spark, folder).weighted


def term_statistics(df: DataFrame, tokens: str) -> DataFrame:
    """``term, sentences, occurrences`` over rows of one sentence each.

    A sentence's sorted tokens show which is the first of its kind, so that terms are
    counted before the exchange and a sentence's own terms never travel.
    """
    marked = F.transform("_sorted", lambda t, i: F.struct(
        t.alias("term"), F.when((i > 0) & (F.get("_sorted", i - 1) == t), 0).otherwise(1).alias("first")
    ))
    return df.select(F.sort_array(tokens).alias("_sorted")).select(F.inline(marked)).groupBy("term").agg(
        F.sum("first").alias("sentences"), F.count(F.lit(1)).alias("occurrences")
    )


def learn_vocabulary(statistics: DataFrame, size: int, min_df: int) -> list[str]:
    """The ``size`` terms of ``term_statistics`` with the most occurrences found in at least ``min_df``
    sentences; ties by term (code point).  Only these reach the driver."""
    top = statistics.where(F.col("sentences") >= min_df).orderBy(F.desc("occurrences"), F.asc("term")).limit(size)
    return [r["term"] for r in top.collect()]


@dataclass
class CountVectors:
    counts: DataFrame
    vocabulary: list[str]
    model: CountVectorizerModel


def count_vectors(
    spark: SparkSession, folder: str, vocab_size: int = 3, min_df: int = 2, statistics: DataFrame | None = None
) -> CountVectors:
    """Learn a vocabulary, from the sentences' ``term_statistics`` if given, then
    count its terms in every sentence."""
    toks = tokenized(sentences(spark, folder, ("sentence_id", "text")).select("sentence_id", "text"))
    vocab = learn_vocabulary(term_statistics(toks, "tokens") if statistics is None else statistics, vocab_size, min_df)
    model = fixed_vocabulary_model(vocab)
    counts = model.transform(toks).select("sentence_id", vector_to_array("counts").alias("counts"))
    return CountVectors(counts, vocab, model)


def fixed_vocabulary_model(vocabulary: list[str]) -> CountVectorizerModel:
    """A counter for a caller-given vocabulary; unknown terms are ignored."""
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol="tokens", outputCol="counts")


def sentence_count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the 3 most frequent terms (found in 2+ sentences) per sentence."""
    return count_vectors(spark, folder).counts


SENTENCES_PER_TRAINER = 20_000
VOCABULARY_LIMIT = 2_000_000


@dataclass
class WordVectors:
    sentences: DataFrame
    words: DataFrame


def word2vec(
    spark: SparkSession, folder: str, seed: int = SEED, partitions: int | None = None, vocabulary: int = VOCABULARY_LIMIT
) -> WordVectors:
    """3-dimensional word vectors; each sentence gets the mean of its words' vectors.

    MLlib holds every distinct word on the driver and in each task, about half a
    kilobyte apiece.  The job fails before training if there are more than
    ``vocabulary`` (within 2%), a gigabyte's worth by default.

    ``partitions`` sets the training parallelism; by default one partition
    trains on ``SENTENCES_PER_TRAINER`` sentences.
    """
    df = sentences(spark, folder, ("sentence_id", "text")).select("sentence_id", words(F.col("text")).alias("words"))
    with persisted(df):
        distinct = df.select(F.explode("words").alias("word")).agg(F.approx_count_distinct("word", 0.02)).first()[0]
        if distinct > vocabulary:
            raise ValueError(f"about {distinct} distinct words; the vectors of at most {vocabulary} fit in memory")
        partitions = partitions or df.count() // SENTENCES_PER_TRAINER + 1
        model = Word2Vec(vectorSize=3, minCount=0, seed=seed, numPartitions=partitions, inputCol="words",
                         outputCol="v").fit(df)
    out = model.transform(df).select("sentence_id", vector_to_array("v").alias("vector"))
    table = model.getVectors().select("word", vector_to_array("vector").alias("vector"))
    return WordVectors(out, table)


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The learned 3-dimensional vector of every word."""
    return word2vec(spark, folder).words


def sentence_hashed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw token counts per sentence over 20 hash buckets (before IDF)."""
    return tf_idf(spark, folder).raw_counts


def sentence_word2vec(spark: SparkSession, folder: str) -> DataFrame:
    """Mean learned word vector (3 dimensions) per sentence."""
    return word2vec(spark, folder).sentences


# --- Classifiers ---------------------------------------------------------------------

TOKENS_SQL = (
    "SELECT *, CASE WHEN text IS NULL THEN array() "
    "WHEN text = '' THEN array('') "
    "WHEN regexp_replace(lower(text), '\\\\s+$', '') = '' THEN array() "
    "ELSE split(regexp_replace(lower(text), '\\\\s+$', ''), '\\\\s') END AS tokens FROM __THIS__"
)


def text_classifier(max_iter: int = 10, reg_param: float = 0.001, buckets: int = 1000) -> Pipeline:
    """Tokenizer, hashed term counts and logistic regression as one unit."""
    return Pipeline(
        stages=[
            SQLTransformer(statement=TOKENS_SQL),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=buckets),
            LogisticRegression(maxIter=max_iter, regParam=reg_param),
        ]
    )


@dataclass
class ClassifierRun:
    model_path: str
    held_out_accuracy: float
    majority_share: float


def train_sentence_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> ClassifierRun:
    """Check held-out accuracy on a keyed 70/30 split, then fit on all labelled
    sentences and save the fitted unit to ``model_path``."""
    labelled = sentences(spark, folder, ("sentence_id", "text", "label")).where(F.col("label").isNotNull()).select("sentence_id", "text", "label")
    train, test = keyed_split(labelled, [0.7, 0.3], SEED, "sentence_id")
    with persisted(labelled):
        held = text_classifier().fit(train).transform(test)
        acc = accuracy(held).first()["accuracy"]
        majority = test.agg(F.avg("label").alias("p")).first()["p"] or 0.0
        model_path = model_path or work_dir(spark, "sentence_classifier")
        text_classifier().fit(labelled).save(model_path)
    return ClassifierRun(model_path, acc, max(majority, 1 - majority))


def score_sentences(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``sentence_id, probability, prediction`` from a fitted text classifier."""
    return model.transform(df).select("sentence_id", class_one_probability().alias("probability"), "prediction")


def sentence_classifier_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the unlabelled sentences with the classifier reloaded from storage."""
    run = train_sentence_classifier(spark, folder)
    model = PipelineModel.load(run.model_path)
    unlabelled = sentences(spark, folder, ("sentence_id", "text", "label")).where(F.col("label").isNull()).select("sentence_id", "text")
    return score_sentences(model, unlabelled)


def sentence_naive_bayes_model(spark: SparkSession, folder: str, buckets: int = 1000) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on hashed token counts: log prior
    and log term probability per label and bucket."""
    labelled = tokenized(sentences(spark, folder, ("sentence_id", "text", "label")).where(F.col("label").isNotNull()).select("text", "label"))
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=buckets).transform(labelled)
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(tf)
    labels = [r[0] for r in labelled.select("label").distinct().orderBy("label").collect()]
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = [
        (float(labels[c]), b, float(pi[c]), float(theta[c, b]))
        for c in range(len(labels))
        for b in range(buckets)
    ]
    return spark.createDataFrame(rows, "label double, bucket int, log_prior double, log_theta double")


# --- Topics -------------------------------------------------------------------------------


@dataclass
class SentenceTopics:
    topics: DataFrame
    mixtures: DataFrame
    vocabulary: list[str]
    model: PipelineModel


def sentence_topics(
    spark: SparkSession, folder: str, seed: int = SEED, vocab_size: int = 1000, statistics: DataFrame | None = None
) -> SentenceTopics:
    """Topics over the most frequent terms, chosen by the sentences' ``term_statistics`` if given."""
    df = sentences(spark, folder, ("sentence_id", "text")).select("sentence_id", terms(F.col("text")).alias("tokens"))
    counted = term_statistics(df, "tokens") if statistics is None else statistics.where("term <> ''")
    vocab = learn_vocabulary(counted, vocab_size, 2)
    counter = fixed_vocabulary_model(vocab).setOutputCol("features")
    counts = counter.transform(df)
    features = counts.select("features")
    with persisted(features):
        model = LDA(k=10, maxIter=10, seed=seed).fit(features)
    vocab_col = F.array(*[F.lit(t) for t in vocab])
    topics = model.describeTopics(3).select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t"),
    ).select(
        "topic",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.element_at(vocab_col, F.col("t.termIndices") + 1).alias("term"),
        F.col("t.termWeights").alias("weight"),
    )
    mixtures = model.transform(counts).select("sentence_id", vector_to_array("topicDistribution").alias("topics"))
    return SentenceTopics(topics, mixtures, vocab, PipelineModel([counter, model]))


def sentence_lda_topics(spark: SparkSession, folder: str) -> DataFrame:
    """10 topics over the 1,000 most frequent terms; 3 heaviest terms per topic."""
    return sentence_topics(spark, folder).topics


def saved_vocabularies(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the term counter and the topic model with their vocabularies, and
    list the terms that the loaded models hold, with their frequencies.

    The models lie in ``target``, each under the name of the query that uses it.
    The terms of all sentences are counted once, for both vocabularies and the list.
    The distinct sentences are kept until the models are fitted, which read them again.
    """
    target = target or work_dir(spark, "vocabularies")
    texts = sentences(spark, folder, ("sentence_id", "text"))
    with persisted(texts):
        statistics = stored(term_statistics(tokenized(texts), "tokens"), work_dir(spark, "terms"))
        models = {
            "sentence_count_vectors": PipelineModel([count_vectors(spark, folder, statistics=statistics).model]),
            "sentence_lda_topics": sentence_topics(spark, folder, statistics=statistics).model,
        }
    rows = []
    for name, model in models.items():
        model.save(f"{target}/{name}")
        vocabulary = PipelineModel.load(f"{target}/{name}").stages[0].vocabulary
        rows += [(name, position, term) for position, term in enumerate(vocabulary)]
    listed = spark.createDataFrame(rows, "model string, position int, term string")
    return listed.join(statistics, "term").select("model", "position", "term", "sentences", "occurrences")


# --- Landing ---------------------------------------------------------------------------


def land_sentences(spark: SparkSession, feed: DataFrame, target: str) -> None:
    """Merge feed rows into ``target`` by sentence_id, partitioned by posted date.

    Rows already landed are skipped, so re-applying any batch changes nothing.
    """
    rows = feed.select(
        "sentence_id", "text", "label", "posted_at", "received_at", F.to_date("posted_at").alias("posted_date")
    )
    append_new(spark, rows, target, ["sentence_id"], ["posted_date"])


def ingest_sentence_feed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the sentence feed with each sentence exactly once."""
    target = target or work_dir(spark, "sentence_feed")
    land_sentences(spark, read_table(spark, folder, "sentences"), target)
    return spark.read.parquet(target).select(
        "sentence_id", "text", "label", "posted_at", "received_at", "posted_date"
    )


# --- Reference SQL (DuckDB) ------------------------------------------------------------

DISTINCT_SENTENCES_CTE = """
WITH s AS (SELECT DISTINCT sentence_id, text, label, posted_at, received_at FROM sentences),
tok AS (
  SELECT sentence_id, label,
         CASE WHEN text IS NULL THEN []::VARCHAR[]
              WHEN text = '' THEN ['']
              WHEN regexp_replace(lower(text), '\\s+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(lower(text), '\\s+$', ''), '\\s') END AS tokens
  FROM s
),
term_rows AS (SELECT sentence_id, label, unnest(list_filter(tokens, lambda t: t <> '')) AS term FROM tok)
"""

SENTENCE_TOKENS_SQL = DISTINCT_SENTENCES_CTE + "SELECT sentence_id, tokens FROM tok"

TERM_DOCUMENT_FREQUENCY_SQL = DISTINCT_SENTENCES_CTE + """
SELECT term, count(DISTINCT sentence_id)::BIGINT AS documents, count(*)::BIGINT AS occurrences
FROM term_rows GROUP BY term
"""

STREAMING_WORD_COUNTS_SQL = DISTINCT_SENTENCES_CTE + """
SELECT term AS word, count(*)::BIGINT AS occurrences FROM term_rows GROUP BY term
"""

TOP_TERMS_BY_LABEL_SQL = DISTINCT_SENTENCES_CTE + """
SELECT label, rank::INTEGER AS rank, term, occurrences FROM (
  SELECT label, term, occurrences,
         row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, term) AS rank
  FROM (SELECT label, term, count(*)::BIGINT AS occurrences FROM term_rows GROUP BY label, term)
) WHERE rank <= 10
"""

SENTENCE_COUNT_VECTORS_SQL = DISTINCT_SENTENCES_CTE + """
, all_tokens AS (SELECT sentence_id, unnest(tokens) AS term FROM tok),
stats AS (
  SELECT term, count(DISTINCT sentence_id) AS df, count(*) AS occurrences FROM all_tokens GROUP BY term
),
vocab AS (
  SELECT term, row_number() OVER (ORDER BY occurrences DESC, term) AS pos
  FROM stats WHERE df >= 2 ORDER BY occurrences DESC, term LIMIT 3
),
vocab_row AS (
  SELECT max(CASE WHEN pos = 1 THEN term END) AS v1, max(CASE WHEN pos = 2 THEN term END) AS v2,
         max(CASE WHEN pos = 3 THEN term END) AS v3
  FROM vocab
)
SELECT sentence_id,
       [CAST(len(list_filter(tokens, lambda t: t = v1)) AS DOUBLE),
        CAST(len(list_filter(tokens, lambda t: t = v2)) AS DOUBLE),
        CAST(len(list_filter(tokens, lambda t: t = v3)) AS DOUBLE)] AS counts
FROM tok, vocab_row
"""

SAVED_VOCABULARIES_SQL = DISTINCT_SENTENCES_CTE + """
, all_tokens AS (SELECT sentence_id, unnest(tokens) AS term FROM tok),
stats AS (
  SELECT term, count(DISTINCT sentence_id) AS sentences, count(*) AS occurrences FROM all_tokens GROUP BY term
),
ranked AS (
  SELECT 'sentence_count_vectors' AS model, 3 AS size, row_number() OVER (ORDER BY occurrences DESC, term) AS pos, *
  FROM stats WHERE sentences >= 2
  UNION ALL
  SELECT 'sentence_lda_topics', 1000, row_number() OVER (ORDER BY occurrences DESC, term), *
  FROM stats WHERE sentences >= 2 AND term <> ''
)
SELECT model, (pos - 1)::INTEGER AS position, term, sentences, occurrences FROM ranked WHERE pos <= size
"""

DUPLICATE_TEXT_GROUPS_SQL = """
WITH s AS (SELECT DISTINCT sentence_id, text FROM sentences WHERE text IS NOT NULL),
k AS (SELECT sentence_id, trim(regexp_replace(lower(nfc_normalize(text)), '\\s+', ' ', 'g')) AS text_key FROM s)
SELECT text_key, count(DISTINCT sentence_id)::BIGINT AS sentences, min(sentence_id) AS first_id
FROM k WHERE text_key <> '' GROUP BY text_key HAVING count(DISTINCT sentence_id) >= 2
"""

INGEST_SENTENCE_FEED_SQL = """
SELECT DISTINCT sentence_id, text, label, posted_at, received_at, CAST(posted_at AS DATE) AS posted_date
FROM sentences
"""

HOURLY_SENTENCE_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT sentence_id, label, posted_at, received_at FROM sentences),
w AS (
  SELECT date_trunc('hour', posted_at) AS window_start, label,
         received_at < date_trunc('hour', posted_at) + INTERVAL 3 HOUR AS on_time
  FROM s
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count_if(on_time)::BIGINT AS sentences,
       count_if(on_time AND COALESCE(label = 1.0, false))::BIGINT AS positives,
       count_if(NOT on_time)::BIGINT AS late
FROM w GROUP BY window_start
"""
