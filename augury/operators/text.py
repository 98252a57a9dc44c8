"""Text to term-count vectors with a vocabulary of the most frequent terms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import IDF, CountVectorizerModel, NGram, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augury.functions.text import tokens


def with_tokens(df: DataFrame, text_col: str, out: str = "__tokens") -> DataFrame:
    return df.withColumn(out, tokens(F.col(text_col)))


def with_words(df: DataFrame, text_col: str, out: str = "__words") -> DataFrame:
    """The tokens of a text as one string, parted by blanks; kept rows take a third of the room that arrays need."""
    return df.withColumn(out, F.array_join(tokens(F.col(text_col)), " "))


def split_words(df: DataFrame, words_col: str = "__words", out: str = "__tokens") -> DataFrame:
    """Back from :func:`with_words` to arrays of tokens."""
    words = F.when(F.col(words_col) == "", F.array().cast("array<string>")).otherwise(F.split(words_col, " "))
    return df.withColumn(out, words).drop(words_col)


def top_terms(df: DataFrame, tokens_col: str, vocab_size: int) -> DataFrame:
    """(term, doc_freq, term_index): the ``vocab_size`` terms in the most documents, ties by term.

    Terms are counted once per document with a partial aggregation; the top
    ``vocab_size`` come from a bounded top-k, never a full sort.
    """
    per_doc = df.select(F.explode(F.array_distinct(F.col(tokens_col))).alias("term"))
    freq = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    top = freq.orderBy(F.desc("doc_freq"), F.asc("term")).limit(vocab_size)
    return top


def fit_vocabulary(df: DataFrame, tokens_col: str, vocab_size: int) -> list[str]:
    """Vocabulary terms in rank order (bounded by ``vocab_size``)."""
    rows = top_terms(df, tokens_col, vocab_size).collect()
    return [r["term"] for r in sorted(rows, key=lambda r: (-r["doc_freq"], r["term"]))]


def term_counts_model(vocabulary: list[str], tokens_col: str, out: str = "features", binary: bool = False):
    """A fitted term-count transformer over a fixed vocabulary."""
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tokens_col, outputCol=out, binary=binary)


def term_rows(df: DataFrame, id_col: str, text_col: str, vocab_size: int) -> DataFrame:
    """(id, term, term_index, tf): counts of vocabulary terms per document.

    The vocabulary is the ``vocab_size`` terms found in the most documents
    (ties by term), so it is bounded and joins every (document, term) count as
    a broadcast.
    """
    toks = with_tokens(df.select(id_col, text_col), text_col).select(id_col, "__tokens")
    vocab = top_terms(toks, "__tokens", vocab_size)
    ranked = vocab.select("term", "doc_freq").collect()
    ordered = sorted(ranked, key=lambda r: (-r["doc_freq"], r["term"]))
    spark = df.sparkSession
    index = spark.createDataFrame([(r["term"], i) for i, r in enumerate(ordered)], "term string, term_index int")
    counts = toks.select(id_col, F.explode("__tokens").alias("term")).groupBy(id_col, "term").agg(
        F.count(F.lit(1)).alias("tf")
    )
    return counts.join(F.broadcast(index), "term").select(id_col, "term", "term_index", "tf")


@dataclass
class TextVectorizer:
    """A fitted text-to-vector transformer: tokens, stop words, n-grams, counts over a vocabulary, IDF."""

    text_col: str
    vocabulary: list[str]
    binary: bool = False
    stopwords: list[str] | None = None
    ngram: int = 1
    idf_model: object = None
    out: str = "features"

    def terms(self, df: DataFrame) -> DataFrame:
        return _terms(df, self.text_col, self.stopwords, self.ngram)

    def transform(self, df: DataFrame) -> DataFrame:
        counts = term_counts_model(self.vocabulary, "__terms", "__tf" if self.idf_model else self.out, self.binary)
        out = counts.transform(self.terms(df))
        if self.idf_model is not None:
            out = self.idf_model.transform(out).drop("__tf")
        return out.drop("__terms", "__tokens")


def _terms(df: DataFrame, text_col: str, stopwords: list[str] | None, ngram: int) -> DataFrame:
    col = "__tokens"
    staged = with_tokens(df, text_col).withColumn(col, F.coalesce(F.col(col), F.array().cast("array<string>")))
    if stopwords is not None:
        staged = StopWordsRemover(inputCol=col, outputCol="__kept", stopWords=list(stopwords)).transform(staged)
        staged = staged.drop(col).withColumnRenamed("__kept", col)
    if ngram > 1:
        staged = NGram(n=ngram, inputCol=col, outputCol="__terms").transform(staged)
    else:
        staged = staged.withColumn("__terms", F.col(col))
    return staged.withColumn("__terms", F.coalesce(F.col("__terms"), F.array().cast("array<string>")))


def fit_text_vectorizer(
    train: DataFrame, text_col: str, vocab_size: int = 1000, binary: bool = False, idf: bool = False,
    stopwords: list[str] | None = None, ngram: int = 1, out: str = "features",
) -> TextVectorizer:
    """Fit the vocabulary (terms in the most training rows, ties by term) and, optionally, IDF weights.

    ``stopwords`` is a list of words to drop (``StopWordsRemover.loadDefaultStopWords(lang)`` gives
    Spark's lists); ``ngram`` > 1 uses word n-grams instead of words.
    """
    staged = _terms(train, text_col, stopwords, ngram)
    vocab = fit_vocabulary(staged, "__terms", vocab_size)
    vec = TextVectorizer(text_col, vocab, binary, stopwords, ngram, None, out)
    if idf:
        counts = term_counts_model(vocab, "__terms", "__tf", binary).transform(staged)
        vec.idf_model = IDF(inputCol="__tf", outputCol=out).fit(counts)
    return vec


def fold_multinomial_scores(
    docs: DataFrame, id_col: str, tokens_col: str, label_col: str, fold_col: str, k: int, n_folds: int,
    vocab_size: int = 1000, smoothing: float = 1.0,
) -> DataFrame:
    """Out-of-fold class distributions of multinomial naive Bayes, every fold in one pass.

    For fold f the vocabulary is the ``vocab_size`` terms in the most
    documents of the other folds (ties by term) and the model is fitted on
    the other folds, exactly as separate fits would do; both come from totals
    minus the fold's own counts, so there is one aggregation per statistic
    instead of a fit per fold.  Returns (id, fold, label, ``__p``).
    """
    from pyspark.sql import Window

    from augury.functions.vectors import softmax_k

    lam = float(smoothing)
    tf = docs.select(id_col, fold_col, label_col, F.explode(tokens_col).alias("term")).groupBy(
        id_col, fold_col, label_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    per_fold = tf.groupBy(fold_col, "term").agg(
        F.count(F.lit(1)).alias("df_f"),
        *[F.sum(F.when(F.col(label_col) == c, F.col("tf")).otherwise(0)).alias(f"t{c}_f") for c in range(k)],
    ).persist()  # read several times below, each of which would count all texts anew
    totals = per_fold.groupBy("term").agg(
        F.sum("df_f").alias("df_all"), *[F.sum(f"t{c}_f").alias(f"t{c}_all") for c in range(k)]
    )
    # every (fold, term) pair: a term absent from fold f trains with all its counts
    grid = totals.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_folds))).alias(fold_col))
    train = grid.join(per_fold, [fold_col, "term"], "left").select(
        fold_col, "term", (F.col("df_all") - F.coalesce("df_f", F.lit(0))).alias("df_train"),
        *[(F.col(f"t{c}_all") - F.coalesce(f"t{c}_f", F.lit(0))).alias(f"n{c}") for c in range(k)],
    ).filter(F.col("df_train") > 0)
    ranked = train.withColumn(
        "__r", F.row_number().over(Window.partitionBy(fold_col).orderBy(F.desc("df_train"), F.asc("term"))))
    vocab = ranked.filter(F.col("__r") <= vocab_size)
    sizes = vocab.groupBy(fold_col).agg(F.count(F.lit(1)).alias("__v"),
                                        *[F.sum(f"n{c}").alias(f"tot{c}") for c in range(k)])
    theta = vocab.join(sizes, fold_col).select(
        fold_col, "term",
        *[(F.log(F.col(f"n{c}") + lam) - F.log(F.col(f"tot{c}") + lam * F.col("__v"))).alias(f"th{c}")
          for c in range(k)],
    )
    doc_counts = docs.groupBy(fold_col).agg(*[F.count_if(F.col(label_col) == c).alias(f"d{c}") for c in range(k)])
    all_counts = doc_counts.agg(*[F.sum(f"d{c}").alias(f"all{c}") for c in range(k)]).first()
    n_all = sum(all_counts[f"all{c}"] for c in range(k))
    priors = doc_counts.select(
        fold_col,
        *[(F.log(F.lit(all_counts[f"all{c}"]) - F.col(f"d{c}") + lam)
           - F.log(F.lit(n_all) - sum((F.col(f"d{j}") for j in range(k)), F.lit(0)) + k * lam)).alias(f"pi{c}")
          for c in range(k)],
    )
    # the parameter table has at most folds x vocab_size rows, so it is broadcast to the term counts
    sums = tf.join(F.broadcast(theta), [fold_col, "term"]).groupBy(id_col, fold_col).agg(
        *[F.sum(F.col("tf") * F.col(f"th{c}")).alias(f"s{c}") for c in range(k)])
    scored = docs.select(id_col, fold_col, label_col).join(sums, [id_col, fold_col], "left").join(
        F.broadcast(priors), fold_col)
    raw = F.array(*[F.col(f"pi{c}") + F.coalesce(F.col(f"s{c}"), F.lit(0.0)) for c in range(k)])
    return scored.withColumn("__raw", raw).select(id_col, fold_col, label_col,
                                                  softmax_k(F.col("__raw"), k).alias("__p"))
