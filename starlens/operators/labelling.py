"""README features, clustering and classifiers that label repositories.

Features are raw term counts of whitespace tokens hashed into 1000 buckets
(no IDF). k-means groups the training corpus; a multinomial Naive Bayes model
learns the cluster ids so new repositories can be labelled, in batch or on a
stream, by one ``PipelineModel.transform``.

Naive Bayes predicts a dense class *index*; the labeller therefore indexes the
cluster ids first and maps predictions back, so a label is always an original
cluster id even when some cluster is empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1000
NUM_CLUSTERS = 50
KMEANS_SEED = 1
KMEANS_MAX_ITER = 20
MLP_HIDDEN = [50, 50]
MLP_BLOCK_SIZE = 128
MLP_SEED = 1234
MLP_MAX_ITER = 100
MIN_README_CHARS = 3
FEATURE_COLUMNS = ["words", "features"]


def valid_repos(df: DataFrame, text_col: str = "readme") -> DataFrame:
    """Rows with no null in any column and a README longer than three characters."""
    return df.na.drop(how="any").where(F.length(F.col(text_col)) > MIN_README_CHARS)


def feature_stages(text_col: str = "readme", num_features: int = NUM_FEATURES) -> list:
    """Tokenizer (lower case, split at each whitespace character) then hashed raw counts."""
    return [
        Tokenizer(inputCol=text_col, outputCol="words"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
    ]


def featurizer(text_col: str = "readme", num_features: int = NUM_FEATURES) -> PipelineModel:
    """The feature pipeline shared by training and scoring (it has no fitted state)."""
    return PipelineModel(stages=feature_stages(text_col, num_features))


def vector_sum(col: str = "features"):
    """Sum of a vector column's values, computed in the JVM."""
    return F.aggregate(vector_to_array(F.col(col)), F.lit(0.0), lambda acc, x: acc + x)


@dataclass
class Labeller:
    """The fitted clustering model and the classifier that reproduces its labels."""

    clustering: PipelineModel
    classifier: PipelineModel

    def cluster(self, df: DataFrame) -> DataFrame:
        """Add ``words``, ``features`` and ``cluster`` (features of an earlier pass are recomputed)."""
        return self.clustering.transform(df.drop(*FEATURE_COLUMNS))

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``label`` (an original cluster id) to every row; no other corpus is needed."""
        return self.classifier.transform(df.drop(*FEATURE_COLUMNS))

    def save(self, path: str) -> None:
        self.clustering.write().overwrite().save(f"{path}/clustering")
        self.classifier.write().overwrite().save(f"{path}/classifier")

    @staticmethod
    def load(path: str) -> "Labeller":
        return Labeller(PipelineModel.load(f"{path}/clustering"), PipelineModel.load(f"{path}/classifier"))


def fit_labeller(
    corpus: DataFrame,
    k: int = NUM_CLUSTERS,
    seed: int = KMEANS_SEED,
    max_iter: int = KMEANS_MAX_ITER,
    num_features: int = NUM_FEATURES,
    text_col: str = "readme",
) -> Labeller:
    """Cluster ``corpus`` READMEs with k-means, then fit Naive Bayes on the cluster ids.

    The featurized corpus is persisted for the iterative fits and released
    afterwards; a lost cached block is recomputed from its lineage.
    """
    feats = featurizer(text_col, num_features).transform(corpus).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The row solver works on the sparse hashed counts as they are and
        # copes with a corpus of fewer distinct READMEs than clusters.
        kmeans = KMeans(
            k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster", solver="row"
        )
        kmeans_model = kmeans.fit(feats)
        clustered = kmeans_model.transform(feats)
        classifier = fit_naive_bayes(clustered, num_features, text_col)
    finally:
        feats.unpersist()
    return Labeller(PipelineModel(stages=[*feature_stages(text_col, num_features), kmeans_model]), classifier)


def fit_naive_bayes(clustered: DataFrame, num_features: int = NUM_FEATURES, text_col: str = "readme") -> PipelineModel:
    """Multinomial Naive Bayes from ``features`` to ``cluster``; it adds ``label``, a cluster id, to texts."""
    indexer = StringIndexer(inputCol="cluster", outputCol="_cluster_index", stringOrderType="alphabetAsc").fit(clustered)
    nb = NaiveBayes(
        featuresCol="features", labelCol="_cluster_index", predictionCol="_label_index",
        rawPredictionCol="_nb_raw", probabilityCol="_nb_probability", smoothing=1.0, modelType="multinomial",
    ).fit(indexer.transform(clustered))
    return PipelineModel(
        stages=[
            *feature_stages(text_col, num_features),
            nb,
            IndexToString(inputCol="_label_index", outputCol="_label_text", labels=indexer.labels),
            SQLTransformer(
                statement="SELECT * EXCEPT (_nb_raw, _nb_probability, _label_index, _label_text), "
                "CAST(_label_text AS INT) AS label FROM __THIS__"
            ),
        ]
    )


def split_by_text(rows: DataFrame, test_share: float = 0.2, seed: int = 1, text_col: str = "readme") -> DataFrame:
    """Add ``side`` ('train' or 'test'), drawn for each distinct text, so that no text is on both sides."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(text_col)), F.lit(1 << 30)) / (1 << 30)
    return rows.withColumn("side", F.when(draw < test_share, "test").otherwise("train"))


def centroid_table(spark, clustering: PipelineModel) -> DataFrame:
    """(cluster, centroid array) of a fitted clustering model; k rows."""
    centers = clustering.stages[-1].clusterCenters()
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>")


def squared_distance_to_centroid(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``sq_dist``, the squared Euclidean distance of ``features`` to the row's centroid.

    The centroid table has one row per cluster (k rows), so it is broadcast.
    """
    joined = clustered.withColumn("cluster", F.col("cluster").cast("int")).join(F.broadcast(centroids), "cluster")
    diffs = F.zip_with(vector_to_array(F.col("features")), F.col("centroid"), lambda a, b: (a - b) * (a - b))
    return joined.withColumn("sq_dist", F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)).drop("centroid")


def fit_mlp(labelled: DataFrame, label_col: str, num_labels: int, num_features: int = NUM_FEATURES,
            hidden: list[int] | None = None, block_size: int = MLP_BLOCK_SIZE, seed: int = MLP_SEED,
            max_iter: int = MLP_MAX_ITER, text_col: str = "readme") -> PipelineModel:
    """Multilayer perceptron ``[features, 50, 50, num_labels]`` on hashed README counts."""
    layers = [num_features, *(hidden or MLP_HIDDEN), num_labels]
    mlp = MultilayerPerceptronClassifier(
        layers=layers, blockSize=block_size, seed=seed, maxIter=max_iter,
        featuresCol="features", labelCol="_mlp_label", predictionCol="predicted_index",
    )
    stages = [
        *feature_stages(text_col, num_features),
        SQLTransformer(statement=f"SELECT *, CAST({label_col} AS DOUBLE) AS _mlp_label FROM __THIS__"),
        mlp,
    ]
    return Pipeline(stages=stages).fit(labelled)


def index_labels(catalog: DataFrame, label_col: str = "label") -> DataFrame:
    """Dense label indices, most frequent label first, ties by the label's decimal text.

    Columns: label, n, label_index. ``StringIndexer`` counts labels with a
    distributed aggregate; only the distinct labels reach the driver.
    """
    as_text = catalog.select(F.col(label_col).alias("label"), F.col(label_col).cast("string").alias("label_text"))
    indexer = StringIndexer(inputCol="label_text", outputCol="label_index", stringOrderType="frequencyDesc").fit(as_text)
    counts = as_text.groupBy("label", "label_text").agg(F.count(F.lit(1)).alias("n"))
    return indexer.transform(counts).select("label", "n", F.col("label_index").cast("int").alias("label_index"))


def fit_boosted_trees(
    labelled: DataFrame,
    label_col: str,
    max_iter: int = 10,
    max_categories: int = 4,
    num_features: int = NUM_FEATURES,
    text_col: str = "readme",
    seed: int = 1,
    parallelism: int = 8,
) -> PipelineModel:
    """Gradient-boosted trees on hashed README counts, one binary model per label.

    Labels are indexed first and predictions mapped back to the original
    labels (``predicted_label``). Features with at most ``max_categories``
    distinct values are treated as categorical. Boosted trees are binary,
    so several labels are learnt one-vs-rest, ``parallelism`` binary models
    at a time.
    """
    from pyspark.ml.classification import GBTClassifier, OneVsRest
    from pyspark.ml.feature import VectorIndexer

    label_text = SQLTransformer(statement=f"SELECT *, CAST({label_col} AS STRING) AS _gbt_label_text FROM __THIS__")
    indexer = StringIndexer(inputCol="_gbt_label_text", outputCol="_gbt_label", handleInvalid="keep")
    features = VectorIndexer(
        inputCol="features", outputCol="_gbt_features", maxCategories=max_categories, handleInvalid="keep"
    )
    gbt = GBTClassifier(
        featuresCol="_gbt_features", labelCol="_gbt_label", maxIter=max_iter,
        featureSubsetStrategy="auto", seed=seed,
    )
    ovr = OneVsRest(
        classifier=gbt, featuresCol="_gbt_features", labelCol="_gbt_label", predictionCol="_gbt_prediction",
        parallelism=parallelism,
    )
    fitted = Pipeline(stages=[*feature_stages(text_col, num_features), label_text, indexer, features, ovr]).fit(labelled)
    restore = IndexToString(
        inputCol="_gbt_prediction", outputCol="predicted_label", labels=fitted.stages[3].labels
    )
    return PipelineModel(stages=[*fitted.stages, restore])
